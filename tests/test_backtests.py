"""Test backtests and baselines against the brute-force reference implementations."""

import numpy as np

from tests import awkward, brute_force
from tests.brute_force import absolute_errors, make_route_row, rmse, route_of
from tests.support import (
    assert_quantile,
    assert_same_rows,
    group_rows,
    make_history_rows,
    rows_of,
    use_small_partitions,
    omit_keys,
)
from wayclock.operators.samples import BLOCK_SAMPLES
from wayclock.plans import evaluation
from wayclock.schemas import FEATURES


def flatten_backtests(service) -> list[dict]:
    return [
        make_route_row(route, **row)
        for route, predictions in service.backtests.items()
        for row in predictions
    ]


def test_backtest_series_for_catalogued_routes(spark, service):
    catalogued_rows = [
        row for row in flatten_backtests(service) if route_of(row) in service.catalog
    ]
    expected = [omit_keys(row, "unchanged") for row in catalogued_rows]
    assert expected
    assert_same_rows(evaluation.backtest_series(spark, service.folder), expected)


def test_backtest_series_spanning_multiple_blocks_and_passes(spark, tmp_path):
    tables = awkward.generate_tables()
    tables["travel_history"] = make_history_rows(
        awkward.BUSY, (n * n % 47 for n in range(BLOCK_SAMPLES + 99))
    )
    service = brute_force.ReferenceService(awkward.write_snapshot(tmp_path, tables))
    expected = [omit_keys(row, "unchanged") for row in flatten_backtests(service)]
    assert_same_rows(evaluation.backtest_series(spark, service.folder), expected)


def test_route_metrics(spark, service):
    def compute_metrics(route):
        if route not in service.backtests:
            status = "not_enough_data" if route in service.pairs else "missing_artifact"
            null_metrics = dict.fromkeys(
                ["samples", "rmse", "mae", "r2", "latest_prediction"]
            )
            return make_route_row(route, status=status, **null_metrics)
        predictions = service.backtests[route]
        actuals = [row["actual"] for row in predictions]
        r2 = (
            1 - rmse(predictions) ** 2 / np.var(actuals)
            if len(set(actuals)) > 1
            else 0.0
        )
        return make_route_row(
            route,
            status="ok",
            samples=len(predictions),
            rmse=rmse(predictions),
            mae=absolute_errors(predictions).mean(),
            r2=r2 if len(predictions) > 1 else None,
            latest_prediction=predictions[-1]["predicted"],
        )

    expected = map(compute_metrics, service.catalog)
    assert_same_rows(evaluation.evaluate_route_models(spark, service.folder), expected)


def test_errors_before_and_after_model_save(spark, service):
    def get_route_period(row):
        saved_at = service.pairs[route_of(row)][1]["saved_at"]
        return route_of(row), "after" if row["label_at"] > saved_at else "before"

    expected = [
        make_route_row(
            route,
            period=period,
            samples=len(rows),
            rmse=rmse(rows),
            mae=absolute_errors(rows).mean(),
            baseline_rmse=rmse(rows, "unchanged"),
        )
        for (route, period), rows in group_rows(
            flatten_backtests(service), get_route_period
        ).items()
    ]
    assert_same_rows(
        evaluation.accuracy_since_training(spark, service.folder), expected
    )


def test_errors_by_weekday_and_hour(spark, service):
    rows_by_slot = group_rows(
        flatten_backtests(service),
        lambda row: (row["label_at"].weekday(), row["label_at"].hour),
    )
    expected = [
        {
            "day_of_week": day,
            "hour": hour,
            "routes": len(set(map(route_of, rows))),
            "samples": len(rows),
            "mean_actual": np.mean([row["actual"] for row in rows]),
            "mean_predicted": np.mean([row["predicted"] for row in rows]),
            "rmse": rmse(rows),
            "mae": absolute_errors(rows).mean(),
        }
        for (day, hour), rows in rows_by_slot.items()
    ]
    assert_same_rows(evaluation.backtest_error_by_hour(spark, service.folder), expected)


def test_each_model_version_is_scored_with_scaler_from_same_run(spark, service):
    models = service.table("saved_models")
    scalers = service.table("saved_scalers")
    latest_models = brute_force.get_latest_by_route(models, "model_id")

    def evaluate_version(model):
        route = route_of(model)
        run_scalers = [
            scaler for scaler in scalers if scaler["run_id"] == model["run_id"]
        ]
        scaler = brute_force.get_latest_by_route(run_scalers, "scaler_id").get(route)
        predictions = scaler and brute_force.backtest(
            service.features.get(route, []), scaler, model
        )
        return make_route_row(
            route,
            model_id=model["model_id"],
            run_id=model["run_id"],
            is_newest=latest_models[route] is model,
            scaler_id=scaler and scaler["scaler_id"],
            samples=len(predictions or []),
            rmse=rmse(predictions) if predictions else None,
            mae=absolute_errors(predictions).mean() if predictions else None,
        )

    expected = map(evaluate_version, models)
    assert_same_rows(evaluation.compare_model_versions(spark, service.folder), expected)


def test_largest_forecast_errors_per_route(spark, service):
    rows_by_route = group_rows(
        rows_of(evaluation.worst_forecast_misses(spark, service.folder)), route_of
    )
    assert rows_by_route.keys() == service.backtests.keys()
    for route, predictions in service.backtests.items():
        rows = sorted(rows_by_route[route], key=lambda row: row["miss_rank"])
        largest_errors = sorted(absolute_errors(predictions), reverse=True)[:5]
        assert len({row["sample_idx"] for row in rows}) == len(largest_errors)
        expected = [
            make_route_row(
                route, miss_rank=rank, abs_error=error, **predictions[row["sample_idx"]]
            )
            for rank, (row, error) in enumerate(zip(rows, largest_errors), start=1)
        ]
        assert_same_rows(rows, [omit_keys(row, "unchanged") for row in expected])


def test_error_percentiles(spark, service):
    predictions_by_date = group_rows(
        flatten_backtests(service), lambda row: row["label_at"].date()
    )
    rows = rows_of(evaluation.approx_error_percentiles(spark, service.folder))
    assert sorted(row["label_date"] for row in rows) == sorted(predictions_by_date)
    for row in rows:
        predictions = predictions_by_date[row["label_date"]]
        assert row["samples"] == len(predictions)
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}_error"],
                absolute_errors(predictions),
                percentile / 100,
                0.005,
            )


def test_linear_baseline_matches_least_squares_solution(spark, service):
    def fit_baseline(route, rows):
        scaler = brute_force.bounds(rows)
        scaled = brute_force.scaled(rows, scaler)
        target_range = brute_force.spans(scaler)[0]
        design_matrix = np.column_stack([np.ones(len(rows)), scaled])
        x, y = design_matrix[29:-4], scaled[32:-1, 0]
        weights = np.linalg.lstsq(
            np.vstack([x, np.eye(9)[1:]]), np.append(y, np.zeros(8))
        )[0]
        return make_route_row(
            route,
            samples=len(y),
            intercept=weights[0],
            coefficients=weights[1:],
            rmse=np.sqrt(np.mean((x @ weights - y) ** 2)) * target_range,
            predicted_mins=design_matrix[-1] @ weights * target_range
            + scaler["mins"][0],
        )

    expected = [
        fit_baseline(route, rows)
        for route, rows in service.features.items()
        if len(rows) > 33
    ]
    assert_same_rows(evaluation.linear_baseline(spark, service.folder), expected)


def test_feature_importance_masks_each_feature_with_its_mean(spark, tmp_path):
    tables = awkward.generate_tables()
    tables["travel_history"] = make_history_rows(
        awkward.BUSY, (n * n % 47 for n in range(100))
    )
    service = brute_force.ReferenceService(awkward.write_snapshot(tmp_path, tables))
    rows = service.features[awkward.BUSY]
    unmasked = service.backtests[awkward.BUSY]
    expected = []
    for feature_idx, feature in enumerate(FEATURES):
        vectors = np.array([row["vector"] for row in rows])
        vectors[:, feature_idx] = vectors[:, feature_idx].mean()
        masked_inputs = [
            {**row, "vector": vector} for row, vector in zip(rows, vectors)
        ]
        masked = brute_force.backtest(masked_inputs, *service.pairs[awkward.BUSY])
        predictions = [
            {**sample, "masked": masked_sample["predicted"]}
            for sample, masked_sample in zip(unmasked, masked)
        ]
        mean_shift = np.mean(
            [abs(sample["masked"] - sample["predicted"]) for sample in predictions]
        )
        metrics = {
            "rmse": rmse(predictions),
            "masked_rmse": rmse(predictions, "masked"),
            "mean_shift_mins": mean_shift,
        }
        expected.append(
            make_route_row(
                awkward.BUSY, feature=feature, samples=len(predictions), **metrics
            )
        )
    with use_small_partitions(spark):
        assert_same_rows(evaluation.feature_importance(spark, service.folder), expected)
