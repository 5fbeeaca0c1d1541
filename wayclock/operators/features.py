"""The eight model features, shared by training, backtests and forecasts.

A *reading* is an observation with a route, a timestamp and a traffic duration. Lags and smoothing
are row-based, regardless of the time between readings. A *feature row* is a reading with three
preceding readings and no null measurements; other readings still contribute to later lags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, desc, expr, sort_array, struct

from wayclock.functions.times import calendar_fields
from wayclock.operators.ordered import OrderedGroups
from wayclock.operators.ranking import top_n_in_ordered_groups
from wayclock.runtime import materialize
from wayclock.schemas import FEATURES, LAGS, ROUTE

TREND_POINTS = 30

HAS_ROUTE = "origin IS NOT NULL AND destination IS NOT NULL"
HAS_TIME_AND_DURATION = "observed_at IS NOT NULL AND traffic_duration_mins IS NOT NULL"
IS_COMPLETE = "duration_mins IS NOT NULL AND distance_kms IS NOT NULL"
IS_FEATURE_ROW = f"lag_3 IS NOT NULL AND {IS_COMPLETE}"


def readings(history: DataFrame) -> DataFrame:
    return history.filter(f"{HAS_ROUTE} AND {HAS_TIME_AND_DURATION}")


def time_order(history: DataFrame) -> list[str]:
    """Return the sort keys: observation time, then arrival order.

    Each `source` has its own `seq`, so ties are broken by source name first.
    """
    return [
        name for name in ("observed_at", "source", "seq") if name in history.columns
    ]


def smoothed() -> Column:
    """Return the moving average of a reading and the two before it."""
    return expr("(traffic_duration_mins + lag_1 + lag_2) / 3")


def with_lags(
    df: DataFrame, order: list[str] | None = None, **extra_lags: tuple[str, int]
) -> OrderedGroups:
    """Group rows by route, in time order, and add the three preceding traffic durations.

    `extra_lags` maps additional output column names to `(column, offset)` pairs.
    """
    lags = {name: ("traffic_duration_mins", n) for n, name in enumerate(LAGS, start=1)}
    return OrderedGroups.of(df, ROUTE, order or time_order(df), lags | extra_lags)


def lagged_observations(history: DataFrame) -> DataFrame:
    """Add lags and smoothing to observations with a traffic duration. Null timestamps sort last."""
    observations = history.filter(f"{HAS_ROUTE} AND traffic_duration_mins IS NOT NULL")
    lagged = with_lags(observations, ["observed_at IS NULL", *time_order(observations)])
    return lagged.rows.withColumn("smoothed", smoothed())


def to_feature_rows(lagged: DataFrame) -> DataFrame:
    """Filter lagged readings to feature rows and add the remaining features."""
    derived = {"smoothed": smoothed(), **calendar_fields("observed_at")}
    return lagged.filter(IS_FEATURE_ROW).withColumns(derived)


def build_features(history: DataFrame) -> OrderedGroups:
    """Build each route's feature rows, with the columns of `history` and the eight features."""
    lagged = with_lags(readings(history))
    return lagged.with_rows(to_feature_rows(lagged.rows))


def materialize_features(features: OrderedGroups, *extra_columns: str) -> OrderedGroups:
    """Materialize the features and `extra_columns` for a job that reads them repeatedly."""
    df = features.rows.select(
        *ROUTE, "segment", *features.order, *extra_columns, *FEATURES
    )
    return features.with_rows(materialize(df, "features"))


def collect_recent_rows(
    features: OrderedGroups, count: int, *fields: Column | str
) -> DataFrame:
    """Collect each route's last `count` rows into a `recent` array, oldest first."""
    latest_rows = top_n_in_ordered_groups(
        features, ROUTE, [desc(key) for key in features.order], count
    )
    recent = sort_array(collect_list(struct(*features.order, *fields)))
    return latest_rows.groupBy(*ROUTE).agg(recent.alias("recent"))


def trends(features: OrderedGroups, points: int = TREND_POINTS) -> DataFrame:
    """Return each route's latest smoothed travel times, numbered from 1, oldest first."""
    return (
        collect_recent_rows(features, points, "smoothed")
        .selectExpr(*ROUTE, "posexplode(recent) AS (pos, point)")
        .selectExpr(
            *ROUTE,
            "pos + 1 point_no",
            "point.seq",
            "point.observed_at",
            "point.smoothed",
        )
    )
