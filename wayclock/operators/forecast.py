"""Forecast the smoothed travel time three polls (30 minutes) ahead.

There are two kinds of input. *Hourly* forecasts serve user requests: they use the route's oldest
30 feature rows for that hour of day, so they stop changing once the hour has 30 rows.
*Latest* forecasts use the route's most recent 30 feature rows, matching the training inputs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    flatten,
    hour,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from wayclock.functions.metrics import mae, format_decimal
from wayclock.functions.routes import split_label
from wayclock.functions.scaling import (
    feature_vector,
    padding_rows,
    left_pad_vectors,
    scaled_vector,
)
from wayclock.functions.times import (
    FORECAST_LEAD,
    LEAD_TOLERANCE,
    POLL_INTERVAL,
    calendar_fields,
)
from wayclock.operators.artifacts import MERGE_JOIN_HINT
from wayclock.operators.backtest import backtest, error_margins
from wayclock.operators.features import collect_recent_rows
from wayclock.operators.matching import join_as_of, join_nearest
from wayclock.operators.ordered import OrderedGroups
from wayclock.operators.ranking import top_n_in_ordered_groups
from wayclock.operators.samples import (
    INPUT_ROWS,
    MIN_FEATURE_ROWS,
    get_samples_per_block,
    add_row_index,
    build_row_blocks,
)
from wayclock.operators.scoring import (
    PADDING,
    pack_features,
    predict_minutes,
    predict_autoregressive,
)
from wayclock.runtime import materialize
from wayclock.schemas import ANSWERS, FEATURES, REQUESTS, ROUTE, get_column_names

ROUTE_HOUR_KEYS = [*ROUTE, "hour"]

# Defaults for a route and hour that has no row in `hourly_forecasts`.
NO_INPUT_DEFAULTS = {"real_rows": 0, "status": "not_enough_data"}


def _hourly_inputs(
    features: OrderedGroups, vector: Column, padding: float
) -> DataFrame:
    sorted_rows = sort_array(
        collect_list(struct(*features.order, vector.alias("vector")))
    )
    return (
        top_n_in_ordered_groups(features, ROUTE_HOUR_KEYS, features.order, INPUT_ROWS)
        .groupBy(*ROUTE_HOUR_KEYS)
        .agg(
            expr("int(count(*)) AS real_rows"),
            expr("max(observed_at) AS last_at"),
            left_pad_vectors(sorted_rows["vector"], INPUT_ROWS, padding).alias("x"),
        )
    )


def scaled_hourly_inputs(features: OrderedGroups, scalers: DataFrame) -> DataFrame:
    """Build the 30 x 8 model input `x` for each route with a scaler and each hour with rows."""
    with_bounds = features.join(scalers.select(*ROUTE, "mins", "maxs"))
    scaled = with_bounds.with_rows(
        with_bounds.rows.withColumn("scaled", scaled_vector())
    )
    return _hourly_inputs(scaled, col("scaled"), 0.0)


def hourly_forecasts(features: OrderedGroups, forecasters: DataFrame) -> DataFrame:
    """Return `status` and `predicted_mins` for each route and hour of day with feature rows."""
    route_inputs = (
        _hourly_inputs(features, feature_vector(), PADDING)
        .groupBy(*ROUTE)
        .agg(expr("sort_array(collect_list(struct(hour, real_rows, x))) AS inputs"))
        .join(forecasters.hint(MERGE_JOIN_HINT), ROUTE, "left")
    )
    window_ends = expr(
        f"sequence({INPUT_ROWS - 1}, {INPUT_ROWS} * size(inputs), {INPUT_ROWS})"
    )
    return (
        route_inputs.withColumn(
            "predicted_mins", predict_minutes(flatten("inputs.x"), window_ends)
        )
        .selectExpr(*ROUTE, "hidden_size", "inline(arrays_zip(inputs, predicted_mins))")
        .selectExpr(
            *ROUTE,
            "inputs.hour",
            "inputs.real_rows",
            "if(hidden_size IS NULL, 'missing_artifact', 'ok') AS status",
            "predicted_mins",
        )
    )


def build_forecast_table(
    routes: DataFrame, features: OrderedGroups, forecasters: DataFrame, hours: list[int]
) -> DataFrame:
    """Return one row per route and hour, with a forecast or a `status` explaining its absence."""
    filtered = features.with_rows(features.rows.filter(col("hour").isin(hours)))
    route_hours = routes.selectExpr(
        "*", f"explode(array({', '.join(map(str, hours))})) AS hour"
    )
    return route_hours.join(
        hourly_forecasts(filtered, forecasters), ROUTE_HOUR_KEYS, "left"
    ).fillna(NO_INPUT_DEFAULTS)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add their route and `hour`. Invalid labels give a null route."""
    parsed_cols = {**split_label("route_label"), "hour": hour("requested_at")}
    return (
        requests.select(get_column_names(REQUESTS)).distinct().withColumns(parsed_cols)
    )


def look_up_answers(
    parsed_requests: DataFrame, forecasts: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Answer parsed requests by joining them to a table of hourly forecasts.

    `num_tasks` is the `estimate_task_count` result for `forecasts`.
    """
    request_groups = OrderedGroups.of(parsed_requests, ROUTE_HOUR_KEYS, ["request_id"])
    status = expr("if(origin IS NULL, 'bad_label', status)")
    return (
        request_groups.join_large(forecasts, num_tasks, "left")
        .rows.fillna(NO_INPUT_DEFAULTS)
        .withColumns(
            {"status": status, "shown_mins": format_decimal("predicted_mins", 2)}
        )
        .select(get_column_names(ANSWERS))
    )


def answer_requests(
    requests: DataFrame, features: OrderedGroups, forecasters: DataFrame
) -> DataFrame:
    """Return one answer per request. Only requested routes are scored, once per hour of day."""
    requested_routes = (
        requests.withColumns(split_label("route_label")).select(*ROUTE).distinct()
    )
    forecasts = hourly_forecasts(
        features.join(requested_routes, "left_semi"), forecasters
    )
    return look_up_answers(parse_requests(requests), forecasts, features.tasks)


def latest_forecasts(features: OrderedGroups, forecasters: DataFrame) -> DataFrame:
    """Forecast each route's travel time 30 minutes after its latest feature row."""
    vectors = left_pad_vectors("recent.features", INPUT_ROWS, PADDING)
    latest_row = element_at("recent", -1)
    return (
        collect_recent_rows(features, INPUT_ROWS, pack_features())
        .join(forecasters.hint(MERGE_JOIN_HINT), ROUTE)
        .select(
            *ROUTE,
            "model_id",
            size("recent").alias("real_rows"),
            latest_row["observed_at"].alias("latest_at"),
            latest_row["features"][0].alias("latest_smoothed"),
            (latest_row["observed_at"] + FORECAST_LEAD).alias("forecast_for"),
            predict_minutes(vectors, lit([INPUT_ROWS - 1]))[0].alias("predicted_mins"),
        )
    )


def forecasts_with_intervals(
    features: OrderedGroups, forecasters: DataFrame
) -> DataFrame:
    """Return latest forecasts with the margin that covers 90% of each route's backtest errors."""
    return (
        latest_forecasts(features, forecasters)
        .join(error_margins(backtest(features, forecasters)), ROUTE)
        .select(*ROUTE, "samples", "predicted_mins", "margin_mins")
        .selectExpr("*", "predicted_mins + margin_mins AS upper_mins")
    )


def recursive_forecasts(
    features: OrderedGroups, forecasters: DataFrame, steps: int = 12
) -> DataFrame:
    """Forecast the next `steps` polls per trainable route, feeding predictions back as readings."""

    def build_calendar_vector(timestamp: Column) -> Column:
        calendar_cols = calendar_fields(timestamp)
        return array(*(calendar_cols.get(name, lit(PADDING)) for name in FEATURES))

    latest_row = element_at("recent", -1)
    forecast_times = transform(
        expr(f"sequence(1, {steps})"),
        lambda step: latest_row["observed_at"] + step * POLL_INTERVAL,
    )
    vectors = concat(
        "recent.features", transform("forecast_for", build_calendar_vector)
    )
    last_minutes = array("lag_2", "lag_1", "traffic_duration_mins").alias("minutes")
    return (
        collect_recent_rows(features, MIN_FEATURE_ROWS, pack_features(), last_minutes)
        .filter(f"size(recent) = {MIN_FEATURE_ROWS}")
        .join(forecasters.hint(MERGE_JOIN_HINT), ROUTE)
        .withColumn("forecast_for", forecast_times)
        .withColumn(
            "predicted_mins",
            predict_autoregressive(vectors, latest_row["minutes"], steps),
        )
        .selectExpr(*ROUTE, "posexplode(arrays_zip(forecast_for, predicted_mins))")
        .selectExpr(*ROUTE, "pos + 1 AS step", "col.*")
    )


def replay_requests(
    requests: DataFrame, features: OrderedGroups, forecasters: DataFrame
) -> DataFrame:
    """Return the point-in-time latest forecast and the actual outcome for each past request.

    Each request is first mapped to the index of the last feature row available at request time.
    Requests that map to the same row share one prediction.
    """
    rows = add_row_index(features).rows
    rows = rows.select(
        *ROUTE, "segment", "row_idx", "observed_at", "smoothed", pack_features()
    )
    rows = materialize(rows, "features")

    valid_requests = (
        parse_requests(requests).select("request_id", *ROUTE, "requested_at").dropna()
    )
    request_time = col("requested_at")
    target_time = col("requested_at") + FORECAST_LEAD
    matched = join_as_of(
        valid_requests, request_time, "request_id", rows, ["row_idx"], "known"
    )
    matched = materialize(
        matched.dropna().select(*valid_requests.columns, "known.*"), "requests"
    )
    outcomes = join_nearest(
        matched.select(valid_requests.columns),
        target_time,
        "request_id",
        rows,
        ["row_idx", "smoothed"],
        "outcome",
        LEAD_TOLERANCE,
    )
    forecasts = _forecasts_at(matched, features.with_rows(rows), forecasters)
    return (
        OrderedGroups.of(matched, [*ROUTE, "row_idx"], ["request_id"])
        .join(forecasts)
        .rows.join(outcomes.select("request_id", "outcome"), "request_id")
        .selectExpr(
            *valid_requests.columns,
            "observed_at AS input_end_at",
            "predicted_mins",
            "outcome.smoothed AS actual_mins",
        )
    )


def _hourly_versions(features: OrderedGroups, forecasters: DataFrame) -> DataFrame:
    """Return forecast `versions` per route and hour: one per input row, valid from `since`."""
    sorted_rows = sort_array(collect_list(struct(*features.order, pack_features())))
    # Pad each hour to twice the input length so that no input window overlaps the previous hour.
    padded_length = 2 * INPUT_ROWS
    steps_expr = f"""flatten(transform(inputs, (input, n) -> transform(input.times, (since, row) ->
        struct(input.hour AS hour, since AS since,
            (n + 1) * {padded_length} - size(input.times) + row AS end))))"""
    return (
        top_n_in_ordered_groups(features, ROUTE_HOUR_KEYS, features.order, INPUT_ROWS)
        .groupBy(*ROUTE_HOUR_KEYS)
        .agg(
            sorted_rows["observed_at"].alias("times"),
            left_pad_vectors(sorted_rows["features"], padded_length, PADDING).alias(
                "x"
            ),
        )
        .groupBy(*ROUTE)
        .agg(expr("collect_list(struct(hour, times, x)) AS inputs"))
        .join(forecasters.hint(MERGE_JOIN_HINT), ROUTE)
        .withColumn("step", expr(steps_expr))
        .withColumn("minutes", predict_minutes(flatten("inputs.x"), col("step.end")))
        .selectExpr(*ROUTE, "inline(arrays_zip(step, minutes))")
        .groupBy(*ROUTE, "step.hour")
        .agg(
            expr(
                "sort_array(collect_list(struct(step.end, step.since, minutes))) AS versions"
            )
        )
    )


def replay_hourly_and_latest(
    requests: DataFrame, features: OrderedGroups, forecasters: DataFrame
) -> DataFrame:
    """Return the `hourly` and `latest` forecasts and the `actual` minutes for past requests.

    Both forecasts use only rows observed at or before the request time. `hourly` is null if that
    hour of day had no rows yet.
    """
    replayed = replay_requests(requests, features, forecasters)
    replayed = materialize(
        replayed.withColumn("hour", hour("requested_at")), "replayed"
    )
    hourly_expr = "try_element_at(filter(versions, v -> v.since <= requested_at), -1).minutes AS hourly"
    request_groups = OrderedGroups.of(replayed, ROUTE_HOUR_KEYS, ["request_id"])
    return request_groups.join(
        _hourly_versions(features, forecasters), "left"
    ).rows.selectExpr(
        "request_id",
        *ROUTE,
        hourly_expr,
        "predicted_mins AS latest",
        "actual_mins AS actual",
    )


def compare_hourly_and_latest(
    requests: DataFrame, features: OrderedGroups, forecasters: DataFrame
) -> DataFrame:
    """Compute the per-route MAE of hourly and latest forecasts on the same past requests.

    Only requests with both forecasts and a reading 30 minutes later are included.
    """
    return (
        replay_hourly_and_latest(requests, features, forecasters)
        .dropna()
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("requests"),
            mae("hourly").alias("hourly_mae"),
            mae("latest").alias("latest_mae"),
        )
    )


def _forecasts_at(
    end_rows: DataFrame, features: OrderedGroups, forecasters: DataFrame
) -> DataFrame:
    """Score the input window ending at each distinct route and `row_idx` in `end_rows`."""
    block_size = get_samples_per_block(end_rows)
    first_idx = expr(
        f"greatest(row_idx - {INPUT_ROWS - 1}, 0) div {block_size} * {block_size} AS first_idx"
    )
    block_indices = end_rows.groupBy(*ROUTE, first_idx).agg(
        expr("sort_array(collect_set(row_idx)) AS row_idx")
    )
    blocks = build_row_blocks(features, "features")
    blocks = blocks.with_rows(
        blocks.rows.hint(MERGE_JOIN_HINT).join(block_indices, [*ROUTE, "first_idx"])
    )
    vectors = concat(padding_rows(INPUT_ROWS, PADDING), "rows.features")
    window_ends = expr(f"transform(row_idx, i -> i - first_idx + {INPUT_ROWS})")
    return (
        blocks.join(forecasters, hint=MERGE_JOIN_HINT)
        .rows.withColumn("predicted_mins", predict_minutes(vectors, window_ends))
        .selectExpr(*ROUTE, "inline(arrays_zip(row_idx, predicted_mins))")
    )
