"""Skew-aware windows and joins over ordered groups.

`Window.partitionBy(route)` would send all rows of a hot route to one task. `OrderedGroups` splits
skewed groups into *segments*: contiguous sort-key ranges of similar size, estimated from a sample.
Windows and joins then run per segment and still produce exact results:

- lags: the rows just before a split point are replicated to the next segment;
- running aggregates: each segment is merged with the aggregate of the preceding segments;
- joins: the other side's row is replicated to every segment of its group.

Sampling affects only the split points, never the results. If no group is large, nothing is split
and the plans use a regular window and a regular join. The sample is also used to estimate the task
count for a large table, so that the rows per task do not grow with the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from wayclock.runtime import (
    cached,
    repartition_by_keys,
    materialize,
    estimate_task_count,
)

# Session config key for the minimum segment size, and its default.
MIN_SEGMENT_ROWS_SETTING = "spark.wayclock.minSegmentRows"
MIN_SEGMENT_ROWS = 50_000

# Segments are hash-partitioned, so several per shuffle partition are needed to balance the load.
SEGMENTS_PER_PARTITION = 8
SAMPLED_ROWS_PER_SEGMENT = 64
# Size limit and broadcast threshold for the split point table, independent of the input size.
MAX_SPLIT_POINTS = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Maximum replication of a group's split points when falling back to a salted shuffle join.
MAX_SALT_BUCKETS = 256


class RunningAggregate(NamedTuple):
    """A running aggregate of a fixed-size `value`. `merge` combines it with preceding segments.

    The frame runs from the start of the group to the current row or, if `backward` is set, from
    the current row to the end of the group.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False

    def from_the_end(self) -> Self:
        return self._replace(backward=True)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda current, prefix: current + zeroifnull(prefix)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by the SQL expressions in `order`.

    `rows` has a `segment` column, which is 0 for unsplit groups. Segments of split groups are
    numbered globally from 1. `cuts` holds the split points, one row per split group, or is None if
    no group is split. `tasks` is the partition count for a large table, and None for a small one.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lags: dict[str, tuple[str, int]] | None = None,
    ) -> Self:
        """Group `rows` and split any skewed groups. `order` must be unique within each group.

        `lags` maps the name of each lag column to add to its source column and row offset.
        """
        rows = rows.drop("segment")
        max_lag = max((offset for _, offset in (lags or {}).values()), default=0)
        splits, tasks = _find_split_points(rows, keys, order, max_lag)
        if splits is None:
            groups = cls.whole(rows.selectExpr("*", "false AS _borrowed"), keys, order)
        else:
            groups = cls(_place(rows, keys, order, splits), keys, order, splits.table)
        rows = groups.rows
        if lags:
            rows = repartition_by_keys(rows, tasks, *groups.partition)
            window = Window.partitionBy(*groups.partition).orderBy(*map(expr, order))
            rows = rows.withColumns(
                {name: lag(*args).over(window) for name, args in lags.items()}
            )
        return replace(
            groups, rows=rows.filter("NOT _borrowed").drop("_borrowed"), tasks=tasks
        )

    @classmethod
    def whole(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Group `rows` without skew detection. Use when all groups are known to be small."""
        return cls(rows.selectExpr("*", "0 AS segment"), keys, order, None)

    @property
    def partition(self) -> list[str]:
        """The shuffle partitioning columns."""
        return [*self.keys] if self.cuts is None else [*self.keys, "segment"]

    def with_rows(self, rows: DataFrame) -> Self:
        """Apply this grouping to derived `rows`, which must retain the keys and `segment`."""
        return replace(self, rows=rows)

    def join(
        self, other: DataFrame, how: str = "inner", hint: str | None = None
    ) -> Self:
        """Join `other` on the group keys, using the same partitioning as the windows.

        `hint` names a join strategy that shuffles both sides. If set, the join runs in the groups'
        `tasks` partitions.
        """
        rows, other = self.rows, self._per_segment(other)
        if hint:
            rows = repartition_by_keys(rows, self.tasks, *self.partition)
            other = other.hint(hint)
        return self.with_rows(rows.join(other, self.partition, how))

    def join_large(
        self, other: DataFrame, tasks: int | None, how: str = "inner"
    ) -> Self:
        """Join a table that needs `tasks` partitions, using the larger side's partition count."""
        tasks = max(tasks or 0, self.tasks or 0)
        rows = repartition_by_keys(self.rows, tasks, *self.partition)
        other = repartition_by_keys(self._per_segment(other), tasks, *self.partition)
        return self.with_rows(rows.join(other, self.partition, how))

    def _per_segment(self, df: DataFrame) -> DataFrame:
        if self.cuts is None:
            return df
        segments = self.cuts.selectExpr(
            *self.keys, "_first", "_first + size(_cuts) AS _last"
        )
        segment_expr = (
            "explode(sequence(zeroifnull(_first), zeroifnull(_last))) AS segment"
        )
        df = df.join(segments, [*self.keys], "left")
        return df.selectExpr("* EXCEPT (_first, _last)", segment_expr)

    def running(self, **aggs: RunningAggregate) -> Self:
        """Add running aggregate columns. Pass them all in one call so they share computation."""

        def build_window(
            agg: RunningAggregate, keys: Sequence[str], order: Sequence[str], end: int
        ):
            order = [expr(key).desc() if agg.backward else expr(key) for key in order]
            window = Window.partitionBy(*keys).orderBy(*order)
            return window.rowsBetween(Window.unboundedPreceding, end)

        local_aggs = {
            name: agg.aggregate(agg.value).over(
                build_window(agg, self.partition, self.order, 0)
            )
            for name, agg in aggs.items()
        }
        rows = repartition_by_keys(self.rows, self.tasks, *self.partition)
        if self.cuts is None:
            return self.with_rows(rows.withColumns(local_aggs))

        # Materialize these rows because both the result and the segment totals read them.
        carry_aggs = {f"_{name}": agg for name, agg in aggs.items()}
        values = {
            name: when(col("segment") > 0, agg.value)
            for name, agg in carry_aggs.items()
        }
        rows = materialize(rows.withColumns(local_aggs | values), "segments")
        prefix_aggs = {
            name: agg.aggregate(col(name)).over(
                build_window(agg, self.keys, ["segment"], -1)
            )
            for name, agg in carry_aggs.items()
        }
        prefix_df = (
            rows.filter("segment > 0")
            .groupBy(*self.partition)
            .agg(
                *(
                    agg.aggregate(col(name)).alias(name)
                    for name, agg in carry_aggs.items()
                )
            )
            .withColumns(prefix_aggs)
            .select("segment", *carry_aggs)
        )
        merged = {
            name: agg.merge(col(name), col(f"_{name}")) for name, agg in aggs.items()
        }
        # Safe to broadcast: one narrow row per segment, and at most 2 * MAX_SPLIT_POINTS segments.
        rows = rows.drop(*carry_aggs).join(broadcast(prefix_df), "segment", "left")
        return self.with_rows(rows.withColumns(merged).drop(*carry_aggs))

    def numbered(self, name: str, start: int = 0) -> Self:
        """Add a row number within each group, counting from `start`."""
        counted = self.running(**{name: running_sum(lit(1))})
        return counted.with_rows(
            counted.rows.withColumn(name, expr(f"{name} + {start - 1}"))
        )


def _sort_key(order: Sequence[str]) -> str:
    return f"struct({', '.join(f'{key} AS _{i}' for i, key in enumerate(order))})"


class _SplitPoints(NamedTuple):
    """Split points of the skewed groups.

    `table` holds each group's sorted split points (`_cuts`) and first segment ID (`_first`).
    `most` is the maximum number of split points in any group.
    """

    table: DataFrame
    most: int
    is_broadcast: bool


def _find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], max_lag: int
) -> tuple[_SplitPoints | None, int | None]:
    """Return the split points of any skewed groups, and the estimated task count for all rows.

    Every `stride`-th sampled row of a group starts a segment. A split point holds that row's sort
    key and the key of the sampled row `max_lag` positions earlier. The sample is a subset of the
    input, so that range spans at least `max_lag` input rows.
    """
    conf = rows.sparkSession.conf
    min_segment_rows = int(conf.get(MIN_SEGMENT_ROWS_SETTING, str(MIN_SEGMENT_ROWS)))
    partitions = int(conf.get("spark.sql.shuffle.partitions"))
    stride = max(min(SAMPLED_ROWS_PER_SEGMENT, min_segment_rows), max_lag + 1)
    fraction = min(1.0, stride / min_segment_rows)
    # PySpark ignores the seed unless `fraction` is also passed as a keyword argument.
    sample = rows.sample(fraction=fraction, seed=0)

    with cached(sample.selectExpr(*keys, f"{_sort_key(order)} AS start")) as sample:
        sample_size, max_group_size = (
            sample.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        tasks = estimate_task_count(rows.sparkSession, (sample_size or 0) / fraction)
        target_splits = min(
            SEGMENTS_PER_PARTITION * max(partitions, tasks or 0), MAX_SPLIT_POINTS
        )
        # Subsample large tables further, which produces larger segments.
        subsample_fraction = min(1.0, target_splits * stride / (sample_size or 1))
        if not sample_size or max_group_size * subsample_fraction < stride:
            return None, tasks
        over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY start)"
        splits_df = (
            sample.sample(fraction=subsample_fraction, seed=1)
            .selectExpr("*", f"lag(start, {max_lag}) {over_clause} AS lead_in")
            .selectExpr("*", f"row_number() {over_clause} AS place")
            .filter(f"place % {stride} = 0")
            .groupBy(*keys)
            .agg(expr("sort_array(collect_list(struct(start, lead_in))) AS _cuts"))
        )
        # At most about MAX_SPLIT_POINTS split points. Collecting also keeps them stable on retries.
        arrow_table = splits_df.toArrow()
    if not arrow_table.num_rows:
        return None, tasks
    counts = [len(group_splits) for group_splits in arrow_table["_cuts"]]
    first_segments = accumulate((count + 1 for count in counts[:-1]), initial=1)
    arrow_table = arrow_table.append_column("_first", [list(first_segments)])
    splits_df = rows.sparkSession.createDataFrame(
        arrow_table, splits_df.withColumn("_first", lit(0)).schema
    )
    can_broadcast = arrow_table.nbytes <= MAX_BROADCAST_BYTES
    return (
        _SplitPoints(
            broadcast(splits_df) if can_broadcast else splits_df,
            max(counts),
            can_broadcast,
        ),
        tasks,
    )


def _place(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], splits: _SplitPoints
) -> DataFrame:
    """Assign rows to segments by binary search, replicating lookback rows to the next segment."""
    sort_key = _sort_key(order)
    join_conditions = [f"{name} <=> _{name}" for name in keys]
    splits_df = splits.table.withColumnsRenamed({name: f"_{name}" for name in keys})
    if not splits.is_broadcast:
        salt_buckets = min(splits.most + 1, MAX_SALT_BUCKETS)
        splits_df = splits_df.selectExpr(
            "*", f"explode(sequence(0, {salt_buckets - 1})) AS _salt"
        )
        join_conditions.append(f"pmod(hash({sort_key}), {salt_buckets}) = _salt")
    joined = rows.join(
        splits_df, expr(" AND ".join(join_conditions)), "left"
    ).withColumn("_passed", lit(0))
    for power in reversed(range(splits.most.bit_length())):
        candidate = f"_passed + {2**power}"
        search_step = (
            f"if(get(_cuts, {candidate} - 1).start <= {sort_key}, {candidate}, _passed)"
        )
        joined = joined.withColumn("_passed", expr(search_step))
    segments = f"""CASE
        WHEN _cuts IS NULL THEN array(0)
        WHEN get(_cuts, _passed).lead_in <= {sort_key} THEN array(_first + _passed, _first + _passed + 1)
        ELSE array(_first + _passed) END"""
    joined = joined.selectExpr(
        *rows.columns, f"posexplode({segments}) AS (_copy, segment)"
    )
    return joined.selectExpr(*rows.columns, "segment", "_copy > 0 AS _borrowed")
