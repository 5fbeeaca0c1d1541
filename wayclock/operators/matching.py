"""As-of and nearest-timestamp joins within a route, without a range join.

Both sides are unioned and sorted per route, and the last right-side row is forward-filled. The
cost is a sort, regardless of how many right-side rows fall near a left-side row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from wayclock.operators.ordered import OrderedGroups, running_max, running_min
from wayclock.schemas import ROUTE


def _union_by_time(
    left: DataFrame,
    left_time: Column,
    left_id_col: str,
    right: DataFrame,
    right_cols: list[str],
) -> OrderedGroups:
    """Union both sides in timestamp order, with right rows before left rows on ties."""
    tagged_left = left.withColumns(
        {"_at": left_time, "_probe": lit(True), "_id": col(left_id_col)}
    )
    tagged_right = right.selectExpr(
        *ROUTE,
        "observed_at AS _at",
        "false AS _probe",
        f"{right_cols[0]} AS _id",
        f"struct(observed_at, {', '.join(right_cols)}) AS _row",
    )
    merged = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    return OrderedGroups.of(merged, ROUTE, ["_at", "_probe", "_id"])


def join_as_of(
    left: DataFrame,
    left_time: Column,
    left_id_col: str,
    right: DataFrame,
    right_cols: list[str],
    output_col: str,
) -> DataFrame:
    """Join each left row to its route's last right row observed at or before `left_time`.

    `output_col` holds a struct of `observed_at` and `right_cols`, or null if there is no match.
    The first of `right_cols` is a numeric tiebreaker for right rows with equal timestamps, and
    `left_id_col` is a numeric column that uniquely identifies left rows.
    """
    merged = _union_by_time(left, left_time, left_id_col, right, right_cols)
    matched = merged.running(**{output_col: running_max(col("_row"))})
    return matched.rows.filter("_probe").select(*left.columns, output_col)


def join_nearest(
    left: DataFrame,
    left_time: Column,
    left_id_col: str,
    right: DataFrame,
    right_cols: list[str],
    output_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Like `join_as_of`, but match the nearest right row within `tolerance` in either direction.

    Ties resolve to the first row in sort order.
    """
    right_sort_key = expr("if(_probe, NULL, struct(_at, ~_id AS earliness, _row))")
    matched = _union_by_time(left, left_time, left_id_col, right, right_cols).running(
        _before=running_max(right_sort_key),
        _after=running_min(col("_row")).from_the_end(),
    )
    gap_before = "_at - _before._at"
    gap_after = "_after.observed_at - _at"
    max_gap = f"INTERVAL {tolerance.total_seconds()} SECONDS"
    nearest_expr = f"""CASE WHEN {gap_before} <= least({gap_after}, {max_gap}) THEN _before._row
        WHEN {gap_after} <= {max_gap} THEN _after END AS {output_col}"""
    return matched.rows.filter("_probe").selectExpr(*left.columns, nearest_expr)
