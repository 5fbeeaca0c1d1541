"""Detect traffic incidents: periods when a route is much slower than usual for the time of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median, struct, when

from wayclock.functions.times import MAX_POLL_GAP, calendar_fields, seconds_between
from wayclock.operators.features import readings
from wayclock.operators.ordered import OrderedGroups, running_max
from wayclock.runtime import materialize
from wayclock.schemas import ROUTE

SLOW_FACTOR = 1.25
MIN_READINGS = 3


def _with_median_duration(history: DataFrame) -> DataFrame:
    """Deduplicate readings and add the median duration per route, hour and weekend flag.

    The last positive duration is kept for each route and timestamp.
    """
    group_keys = [*ROUTE, "hour", "is_weekend"]
    calendar_cols = calendar_fields("observed_at")
    deduplicated = (
        readings(history)
        .filter("traffic_duration_mins > 0")
        .groupBy(*ROUTE, "observed_at")
        .agg(F.max(struct("seq", "traffic_duration_mins")).alias("last"))
        .selectExpr(*ROUTE, "observed_at", "last.traffic_duration_mins AS minutes")
        .withColumns({name: calendar_cols[name] for name in ("hour", "is_weekend")})
    )
    deduplicated = materialize(deduplicated, "readings")
    # Durations are whole minutes, so the exact median needs only a small histogram per group.
    medians = deduplicated.groupBy(*group_keys).agg(median("minutes").alias("typical"))
    rows = (
        OrderedGroups.of(deduplicated, group_keys, ["observed_at"]).join(medians).rows
    )
    return materialize(
        rows.select(*ROUTE, "observed_at", "minutes", "typical"), "typical"
    )


def detect_incidents(
    history: DataFrame,
    slow_factor: float = SLOW_FACTOR,
    min_readings: int = MIN_READINGS,
) -> DataFrame:
    """Group consecutive slow readings into incidents, with their peak duration and mean delay.

    A reading is slow if it is at least `slow_factor` times the route's median for that hour,
    computed separately for weekdays and weekends. A non-slow reading or a missed poll ends an
    incident.
    """
    rows = _with_median_duration(history)
    rows = rows.withColumn("slow", col("minutes") >= slow_factor * col("typical"))
    lag_specs = {"was_slow": ("slow", 1), "previous_at": ("observed_at", 1)}
    route_groups = OrderedGroups.of(rows, ROUTE, ["observed_at"], lag_specs)
    gap_seconds = seconds_between(col("previous_at"), col("observed_at"))
    continues_incident = col("was_slow") & (gap_seconds <= MAX_POLL_GAP.seconds)
    incident_start = when(continues_incident, None).otherwise(col("observed_at"))
    return (
        route_groups.with_rows(route_groups.rows.filter("slow"))
        .running(started_at=running_max(incident_start))
        .rows.groupBy(*ROUTE, "started_at")
        .agg(
            expr("max(observed_at) AS ended_at"),
            expr("count(*) AS readings"),
            expr("min_by(observed_at, struct(-minutes, observed_at)) AS peak_at"),
            expr("max(minutes) AS peak_mins"),
            expr("avg(minutes - typical) AS mean_delay_mins"),
        )
        .filter(col("readings") >= min_readings)
    )
