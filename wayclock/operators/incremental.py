"""Incrementally update stored lag columns for new and late-arriving readings.

Each stored reading holds the durations of the previous three. Any *suffix* of a route's readings
is therefore enough to recompute lags from that point on, since its first row supplies the earlier
values. A route whose new readings arrive in order needs only its last stored row. A route with
late readings needs only the rows from the earliest late reading onward.
"""

import math
from itertools import batched
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    isnotnull,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from wayclock.operators.features import IS_COMPLETE, time_order, with_lags
from wayclock.operators.ordered import OrderedGroups, running_sum
from wayclock.operators.ranking import top_n_per_group
from wayclock.runtime import materialize
from wayclock.schemas import LAGS, ROUTE

ROUTE_BUCKETS = 64
# With one term per bucket, evaluating the filter takes many times longer than reading the data.
MAX_FILTER_TERMS = 4


def route_bucket() -> Column:
    """Return the hash bucket that clusters stored readings, limiting scans for late data."""
    return pmod(xxhash64(*ROUTE), ROUTE_BUCKETS).cast("int")


def lagged_readings(df: DataFrame) -> DataFrame:
    """Add lag columns and `may_end`, which flags the few candidates for a route's last reading."""
    lagged = with_lags(df, next_at=("observed_at", -1)).rows
    return lagged.selectExpr(
        "* EXCEPT (next_at)", "ifnull(next_at = observed_at, true) AS may_end"
    )


def route_ends(lagged: DataFrame, version_col: str) -> DataFrame:
    """Return each route's last reading, taking the row with the highest `version_col`."""
    return top_n_per_group(
        lagged, ROUTE, [desc(key) for key in (*time_order(lagged), version_col)], 1
    )


def build_recency_predicate(bounds: list[tuple[int, str]]) -> str:
    """Build a short SQL predicate matching at least each bucket's rows from its lower bound on."""
    groups = batched(
        sorted(bounds, key=itemgetter(1)), math.ceil(len(bounds) / MAX_FILTER_TERMS)
    )
    return " OR ".join(
        f"bucket IN ({', '.join(str(bucket) for bucket, _ in group)}) "
        f"AND observed_at >= TIMESTAMP_NTZ '{group[0][1]}'"
        for group in groups
    )


def select_affected_rows(
    stored: DataFrame, last_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Select the existing rows that `new_rows` can change or depend on.

    Rows come from `stored` for routes with late readings, and from `last_rows` otherwise.
    """
    affected = (
        new_rows.groupBy(*ROUTE)
        .agg(F.min("observed_at").alias("since"))
        .join(last_rows, ROUTE)
    )
    in_order = affected.filter("observed_at < since").select(stored.columns)
    late_routes = affected.filter("observed_at >= since").select(*ROUTE, "since")
    bounds = (
        late_routes.groupBy(route_bucket()).agg(expr("string(min(since))")).collect()
    )
    if not bounds:
        return in_order
    # Literal bounds allow predicate pushdown, so the scan skips other buckets and older rows.
    recent = stored.filter(build_recency_predicate(bounds))
    recent = OrderedGroups.of(recent, ROUTE, time_order(stored)).join(late_routes).rows
    return in_order.union(recent.filter("observed_at >= since").select(stored.columns))


def recompute_lags(suffixes: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return `new_rows` with their lags, plus the rows of `suffixes` whose lags changed.

    `had_lags` indicates whether a row already had all three lags.
    """
    # Placeholder rows for the three readings before each suffix. Their null timestamps sort first.
    placeholders = (
        top_n_per_group(suffixes, ROUTE, time_order(suffixes), 1)
        .select(*ROUTE, posexplode(array(*reversed(LAGS))))
        .selectExpr(*ROUTE, "bigint(pos) AS seq", "col AS traffic_duration_mins")
        .dropna()
    )
    existing = suffixes.select(*new_rows.columns, struct(*LAGS).alias("before"))
    merged = existing.unionByName(new_rows, allowMissingColumns=True)
    merged = materialize(
        merged.unionByName(placeholders, allowMissingColumns=True), "merged"
    )
    return (
        lagged_readings(merged)
        .filter(isnotnull("observed_at") & ~struct(*LAGS).eqNullSafe(col("before")))
        .selectExpr(
            *new_rows.columns, *LAGS, "before.lag_3 IS NOT NULL AS had_lags", "may_end"
        )
    )


def route_tails(df: DataFrame, num_feature_rows: int) -> DataFrame:
    """Return the readings that can still affect each route's last `num_feature_rows` feature rows.

    The lookback extends three more complete readings. New arrivals only move this cutoff forward,
    so earlier rows are never needed again, no matter how late a reading arrives.

    `in_use` flags a bounded subset: the complete readings, the three before each, and the route's
    last three. The rest are needed only if a late complete reading falls among them.
    """
    # Project the sort keys as columns so that all windows share one sort.
    with_sort_keys = df.selectExpr(
        "*",
        f"int({IS_COMPLETE}) AS complete",
        "TIMESTAMP_NTZ '1970-01-01' - observed_at AS age",
        "seq IS NULL AS unnumbered",
        "~seq AS countdown",
    )
    newest_first = ["age", "unnumbered", "countdown"]
    next_row_specs = {f"next_{n}": ("complete", n) for n in range(1, len(LAGS) + 1)}
    in_use_expr = " OR ".join(
        f"ifnull({name}, 1) = 1" for name in ("complete", *next_row_specs)
    )
    groups = OrderedGroups.of(with_sort_keys, ROUTE, newest_first, next_row_specs)
    lookback_rows = num_feature_rows + len(LAGS)
    if groups.cuts is not None:
        # Prune rows beyond the lookback within each segment before summing across segments.
        running_count = Window.partitionBy(*groups.partition).orderBy(
            *map(expr, newest_first)
        )
        running_count = F.sum("complete").over(
            running_count.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_counts = groups.rows.withColumn("in_segment", running_count)
        groups = groups.with_rows(
            with_counts.filter(f"in_segment - complete < {lookback_rows}")
        )
    return (
        groups.running(complete_from_here=running_sum(col("complete")))
        .rows.filter(f"complete_from_here - complete < {lookback_rows}")
        .selectExpr(*df.columns, f"{in_use_expr} AS in_use")
    )


def find_routes_needing_lookback(in_use: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the routes whose `new_rows` may need lag values from readings outside `in_use`.

    Such readings are always followed by three incomplete readings that are in use.
    """
    gaps = in_use.filter(f"NOT ({IS_COMPLETE})").groupBy(*ROUTE)
    gaps = gaps.agg(F.max("observed_at").alias("until"), count("*").alias("incomplete"))
    earliest = (
        new_rows.filter(IS_COMPLETE)
        .groupBy(*ROUTE)
        .agg(F.min("observed_at").alias("since"))
    )
    late_routes = gaps.join(earliest, ROUTE).filter(
        f"since <= until AND incomplete >= {len(LAGS)}"
    )
    return late_routes.select(*ROUTE)
