"""Test forecasts against brute-force reference implementations."""

from collections import Counter
from datetime import timedelta

import pytest

from tests import awkward, brute_force
from tests.brute_force import absolute_errors, make_route_row, predict, route_of
from tests.support import (
    assert_same_rows,
    group_rows,
    make_history_rows,
    rows_of,
    run_sql,
    create_df,
    omit_keys,
)
from wayclock.operators.features import build_features
from wayclock.operators.forecast import replay_hourly_and_latest
from wayclock.plans import forecasts, streams
from wayclock.plans.ingest_sql import ACCEPTED_OBSERVATIONS, EXTENDED_HISTORY
from wayclock.plans.shared_sql import cleaned
from wayclock.schemas import HISTORY, REQUESTS

HALF_HOUR = timedelta(minutes=30)
ARTIFACT_KINDS = ("scaler", "model")


def latest(service) -> list[dict]:
    return [
        make_route_row(
            route,
            model_id=service.pairs[route][1]["model_id"],
            real_rows=len(rows[-30:]),
            latest_at=rows[-1]["observed_at"],
            latest_smoothed=rows[-1]["vector"][0],
            forecast_for=rows[-1]["observed_at"] + HALF_HOUR,
            predicted_mins=predict(rows[-30:], *service.pairs[route]),
        )
        for route, rows in service.features.items()
        if rows and route in service.pairs
    ]


@pytest.mark.parametrize(
    "query", [forecasts.answer_forecast_requests, streams.stream_answer_requests]
)
def test_answers_forecast_requests(spark, service, query):
    def build_expected_row(request, route):
        forecast = omit_keys(
            service.hourly(route, request["requested_at"].hour), "real_rows"
        )
        forecast["status"] = forecast["status"] if route else "bad_label"
        return make_route_row(
            route or (None, None), request_id=request["request_id"], **forecast
        )

    expected = [
        build_expected_row(request, route) for request, route in service.requests()
    ]
    assert {row["status"] for row in expected} >= {"ok", "bad_label", "not_enough_data"}
    assert_same_rows(query(spark, service.folder), expected)


def test_hourly_forecast_lookup_table(spark, service):
    expected = [
        make_route_row(route, **service.hourly(route, hour))
        for route in service.features
        for hour in range(24)
    ]
    assert_same_rows(forecasts.forecast_by_hour(spark, service.folder), expected)


def test_latest_forecasts(spark, service):
    assert_same_rows(forecasts.forecast_latest(spark, service.folder), latest(service))


def test_final_streaming_forecasts_match_latest_forecasts(spark, service):
    expected = [
        omit_keys(row, "model_id", "latest_smoothed") for row in latest(service)
    ]
    assert_same_rows(streams.stream_live_forecast(spark, service.folder), expected)


def test_error_bands(spark, service):
    def build_expected_row(route, backtest_rows):
        predicted = predict(service.features[route][-30:], *service.pairs[route])
        margin = sorted(absolute_errors(backtest_rows))[
            -(-9 * len(backtest_rows) // 10) - 1
        ]
        band = {"predicted_mins": predicted, "margin_mins": margin}
        return make_route_row(
            route, samples=len(backtest_rows), upper_mins=predicted + margin, **band
        )

    expected = [
        build_expected_row(route, backtest_rows)
        for route, backtest_rows in service.backtests.items()
    ]
    assert_same_rows(
        forecasts.forecast_with_error_band(spark, service.folder), expected
    )


def test_recursive_two_hour_forecast(spark, service):
    expected = []
    for route in service.backtests:
        rows = list(service.features[route])
        for step in range(1, 13):
            last_row = rows[-1]
            minutes = predict(rows[-32:-2], *service.pairs[route])
            forecast_for = last_row["observed_at"] + timedelta(minutes=10)
            lags = [last_row["traffic_duration_mins"], *last_row["vector"][5:7]]
            vector = brute_force.vector(minutes, forecast_for, lags)
            rows.append(
                {
                    "observed_at": forecast_for,
                    "traffic_duration_mins": minutes,
                    "vector": vector,
                }
            )
            expected.append(
                make_route_row(
                    route, step=step, forecast_for=forecast_for, predicted_mins=minutes
                )
            )
    assert_same_rows(forecasts.forecast_two_hours(spark, service.folder), expected)


def expected_replay_rows(service) -> list[dict]:
    expected = []
    for request, route in service.requests():
        rows, requested_at = service.features.get(route, []), request["requested_at"]
        as_of_rows = [row for row in rows if row["observed_at"] <= requested_at][-30:]
        if as_of_rows and route in service.pairs:
            nearest = min(
                rows, key=lambda row: abs(row["observed_at"] - requested_at - HALF_HOUR)
            )
            within_tolerance = abs(
                nearest["observed_at"] - requested_at - HALF_HOUR
            ) <= timedelta(minutes=5)
            replay_fields = {
                "input_end_at": as_of_rows[-1]["observed_at"],
                "predicted_mins": predict(as_of_rows, *service.pairs[route]),
                "actual_mins": nearest["vector"][0] if within_tolerance else None,
            }
            expected.append(
                make_route_row(
                    route, **omit_keys(request, "route_label"), **replay_fields
                )
            )
    assert any(row["actual_mins"] for row in expected)
    return expected


def test_replay_uses_only_earlier_readings(spark, service):
    expected = expected_replay_rows(service)
    assert_same_rows(forecasts.replay_past_requests(spark, service.folder), expected)


def test_hourly_and_latest_inputs_are_compared_on_same_requests(spark, service):
    def add_hourly_forecast(row):
        route = route_of(row)
        requested_at = row["requested_at"]
        as_of_rows = [
            r for r in service.features[route] if r["observed_at"] <= requested_at
        ]
        hourly_prediction = service.hourly(route, requested_at.hour, as_of_rows)[
            "predicted_mins"
        ]
        return {**row, "hourly": hourly_prediction, "actual": row["actual_mins"]}

    comparable_rows = [
        row
        for row in map(add_hourly_forecast, expected_replay_rows(service))
        if None not in row.values()
    ]
    expected = [
        make_route_row(
            route,
            requests=len(rows),
            hourly_mae=absolute_errors(rows, "hourly").mean(),
            latest_mae=absolute_errors(rows, "predicted_mins").mean(),
        )
        for route, rows in group_rows(comparable_rows, route_of).items()
    ]
    assert_same_rows(forecasts.compare_forecast_inputs(spark, service.folder), expected)


def test_future_rows_do_not_leak_into_replayed_forecasts(spark, snapshot):
    def replay_request(future_minutes: int) -> dict:
        rows = make_history_rows(
            awkward.BUSY, [20 + n % 5 for n in range(44)] + [future_minutes] * 200
        )
        request_df = create_df(
            spark, [(1, rows[43][1], " → ".join(awkward.BUSY))], REQUESTS
        )
        features = build_features(create_df(spark, rows, HISTORY))
        (row,) = rows_of(
            replay_hourly_and_latest(
                request_df, features, snapshot.artifacts.forecasters()
            )
        )
        return row

    normal = replay_request(20)
    congested = replay_request(90)
    assert (normal.pop("actual"), congested.pop("actual")) == (20, 90)
    assert normal == congested and None not in normal.values()


def test_route_pages(spark, service):
    history = sorted(service.table("travel_history"), key=lambda row: row["seq"])
    features_by_route = brute_force.feature_rows(
        [row for row in history if all(route_of(row))]
    )
    routes_by_artifact = {
        kind: set(map(route_of, service.table(f"saved_{kind}s")))
        for kind in ARTIFACT_KINDS
    }
    expected = []
    for position, (route, rows) in enumerate(features_by_route.items(), start=1):
        label, page = " → ".join(route), omit_keys(
            service.hourly(route, 18), "real_rows"
        )
        if tuple(label.split(" → ")) != route:
            page.update(status="bad_label", predicted_mins=None)
        trend_rows = rows[-30:] if page["status"] == "ok" else []
        page["trend_at"] = [row["observed_at"] for row in trend_rows] or None
        page["trend_mins"] = [row["vector"][0] for row in trend_rows] or None
        page.update(
            {
                f"has_{kind}": route in routes_by_artifact[kind]
                for kind in ARTIFACT_KINDS
            }
        )
        expected.append(
            make_route_row(route, position=position, route_label=label, **page)
        )
    assert any(page["status"] == "ok" for page in expected)
    assert_same_rows(forecasts.serve_route_pages(spark, service.folder), expected)


def test_end_to_end_pipeline(spark, service):
    cleaned_responses_sql = cleaned(f"({ACCEPTED_OBSERVATIONS})")
    sql = f"{EXTENDED_HISTORY} UNION ALL SELECT 'responses', * FROM ({cleaned_responses_sql})"
    history = rows_of(run_sql(service.folder, sql))
    observation_counts = Counter(map(route_of, history))
    expected = [
        make_route_row(
            route,
            observations=observation_counts[route],
            feature_rows=len(rows),
            latest_at=rows[-1]["observed_at"] if rows else None,
            latest_smoothed=rows[-1]["vector"][0] if rows else None,
            **omit_keys(service.hourly(route, 9, rows), "hour", "real_rows"),
        )
        for route, rows in brute_force.feature_rows(history).items()
    ]
    assert_same_rows(forecasts.responses_to_forecasts(spark, service.folder), expected)
