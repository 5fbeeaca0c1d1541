"""Top-N per group, and exact global row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lit, spark_partition_id

from wayclock.operators.ordered import OrderedGroups
from wayclock.runtime import repartition_by_keys, materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top `n` rows per group, optionally with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("_place", row_number).filter(f"_place <= {n}")
    return (
        top_df.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_df.drop("_place")
    )


def top_n_in_ordered_groups(
    groups: OrderedGroups, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Run `top_n_per_group` with the groups' task count. `keys` must include the group keys."""
    df = groups.rows
    if groups.tasks and groups.cuts is not None:
        df = top_n_per_group(df, [*keys, "segment"], order, n)
    return top_n_per_group(
        repartition_by_keys(df, groups.tasks, *groups.keys), keys, order, n
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows of the table.

    Rows are range-partitioned by `order`, and only one subtotal per partition is collected.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    subtotals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    preceding_totals = (subtotals.get(i, 0) for i in range(max(subtotals, default=0)))
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(preceding_totals, initial=0))})"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = get(offsets, "_range") + F.sum(weight).over(window) - weight
    return partitioned.withColumn(name, prefix_sum).drop("_range")


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers across the whole table, counting from `start`."""
    return add_exclusive_prefix_sum(df, order, lit(1), name).withColumn(
        name, col(name) + start
    )


def add_global_rank_desc(
    df: DataFrame, value_col: str, id_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global rank by `value_col`, descending. Ties share a rank and leave gaps."""
    df = materialize(df, "ranked")
    ranks = add_exclusive_prefix_sum(
        df.groupBy(value_col).count(), [desc(value_col)], col("count"), name
    )
    ties = OrderedGroups.of(df, [value_col], [f"xxhash64({', '.join(id_cols)})"])
    return ties.join(ranks.selectExpr(value_col, f"{name} + 1 {name}")).rows.select(
        *df.columns, name
    )
