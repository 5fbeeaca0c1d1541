"""Per-route data for the front end: position in the route picker, forecast and trend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from wayclock.functions.metrics import format_decimal
from wayclock.functions.routes import route_label, split_label
from wayclock.operators.artifacts import Artifacts
from wayclock.operators.features import (
    TREND_POINTS,
    build_features,
    collect_recent_rows,
    materialize_features,
)
from wayclock.operators.forecast import build_forecast_table
from wayclock.operators.routes import list_routes
from wayclock.schemas import ROUTE


def build_route_pages(
    history: DataFrame, artifacts: Artifacts, hour: int, label: str | None = None
) -> DataFrame:
    """Build one page per route in `history`, optionally filtered by route `label`.

    `status` is `bad_label` if the label does not parse back into the route's key columns, and
    otherwise the status of the forecast for `hour`. Forecast and trend are null unless it is `ok`.
    """
    routes, forecasters = list_routes(history), artifacts.forecasters()
    if label is not None:
        matches_label = route_label() == label
        routes, history, forecasters = (
            df.filter(matches_label) for df in (routes, history, forecasters)
        )
    features = materialize_features(build_features(history))
    is_valid_label = struct(*split_label("route_label").values()).eqNullSafe(
        struct(*ROUTE)
    )
    return (
        build_forecast_table(routes, features, forecasters, [hour])
        .join(artifacts.versions(), ROUTE, "left")
        .join(collect_recent_rows(features, TREND_POINTS, "smoothed"), ROUTE, "left")
        .withColumn(
            "status", when(is_valid_label, col("status")).otherwise("bad_label")
        )
        .selectExpr(
            *ROUTE,
            "position",
            "route_label",
            "scaler_id IS NOT NULL AS has_scaler",
            "model_id IS NOT NULL AS has_model",
            "hour",
            "status",
            "if(status = 'ok', predicted_mins, NULL) AS predicted_mins",
            "if(status = 'ok', recent.observed_at, NULL) AS trend_at",
            "if(status = 'ok', recent.smoothed, NULL) AS trend_mins",
        )
        .withColumn("shown_mins", format_decimal("predicted_mins", 2))
    )
