"""Task count scales with table size, keeping task size bounded without changing results."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_history_rows,
    rows_of,
    session_settings,
    use_small_partitions,
    create_df,
)
from wayclock.operators import artifacts, forecast, incremental
from wayclock.operators.features import build_features
from wayclock.plans import features, forecasts, streams
from wayclock.runtime import TASK_ROWS_SETTING, materialize, estimate_task_count
from wayclock.schemas import HISTORY
from wayclock.sources import feature_store
from wayclock.sources.formats import REQUESTS_JSON, ROW_GROUP_ROWS, Parquet
from wayclock.sources.store import StateStore
from wayclock.streaming import serving
from wayclock.streaming.replay import replay_as_stream
from wayclock.streaming.runner import StreamRunner
from wayclock.streaming.tails import RecentReadingsStore


@contextmanager
def small_tasks(spark):
    """Lower the size thresholds so that small tables are partitioned like very large ones."""
    with use_small_partitions(spark), session_settings(spark, {TASK_ROWS_SETTING: 60}):
        yield


@pytest.fixture
def assert_spread(spark, snapshot):
    """Assert that a result's partition count scales with the history and its rows are unchanged."""

    def check(build_df):
        expected = rows_of(build_df())
        with small_tasks(spark):
            result_df = build_df()
            assert_same_rows(result_df, expected)
            assert result_df.rdd.getNumPartitions() >= estimate_task_count(
                spark, snapshot.history.count() / 2
            )

    return check


def test_training_sequences_have_bounded_task_size(
    spark, awkward_folder, assert_spread
):
    assert_spread(lambda: features.training_sequences(spark, awkward_folder))


def test_large_parquet_file_has_multiple_row_groups(spark, tmp_path):
    Parquet("id bigint").write(
        spark.range(3 * ROW_GROUP_ROWS, numPartitions=1), str(tmp_path)
    )
    (part_file,) = tmp_path.glob("part-*")
    assert pq.read_metadata(part_file).num_row_groups == 3


def test_recent_readings_scan_only_current_batch_files(spark, tmp_path):
    store = RecentReadingsStore(spark, tmp_path, 30)
    rows = make_history_rows(("Made up", "A"), range(20))
    store.advance(create_df(spark, rows[:10], HISTORY), "first")
    recent_df = store.advance(create_df(spark, rows[10:], HISTORY), "second").rows
    assert sorted(row["seq"] for row in rows_of(recent_df)) == list(range(3, 20))
    assert {"-second/" in path for path in recent_df.inputFiles()} == {True}


def test_hourly_forecast_versions_repartition_before_scoring(spark, snapshot, capsys):
    def build_versions():
        inputs = build_features(snapshot.history), snapshot.artifacts.forecasters()
        hourly_df = forecast._hourly_versions(*inputs)
        return hourly_df.selectExpr(*forecast.ROUTE_HOUR_KEYS, "inline(versions)")

    expected = rows_of(build_versions())
    with small_tasks(spark):
        result_df = build_versions()
        result_df.explain()
        assert_same_rows(result_df, expected)
    upstream_plan = capsys.readouterr().out.split("ArrowEvalPython")[1].splitlines()
    assert "REPARTITION_BY_NUM" in next(
        line for line in upstream_plan if "Exchange" in line
    )


def test_recency_predicate_caps_terms_without_dropping_matches(spark):
    bounds = [
        (bucket, f"2024-01-{2 + bucket * 7 % 27:02} 10:00:00") for bucket in range(63)
    ]
    predicate = incremental.build_recency_predicate(bounds)
    assert predicate.count("observed_at") == incremental.MAX_FILTER_TERMS
    non_matching = [(63, "2024-02-01 10:00:00"), (5, "2024-01-01 10:00:00")]
    df = create_df(spark, bounds + non_matching, "bucket int, time string")
    filtered_df = df.selectExpr("*", "time::timestamp_ntz AS observed_at").filter(
        predicate
    )
    assert sorted(filtered_df.select("bucket", "time").collect()) == bounds


def test_hourly_forecasts_have_bounded_task_size(snapshot, assert_spread):
    forecasters = snapshot.artifacts.forecasters()
    assert_spread(
        lambda: forecast.hourly_forecasts(build_features(snapshot.history), forecasters)
    )


def test_merge_prunes_route_end_candidates(spark, tmp_path, monkeypatch):
    rows = [
        row
        for n in range(4)
        for row in make_history_rows(("Made up", str(n)), range(100), 100 * n)
    ]
    history_df = create_df(spark, rows, HISTORY)
    candidate_counts = []

    def route_ends_spy(lagged_df, version):
        candidate_counts.append(lagged_df.count())
        return incremental.route_ends(lagged_df, version)

    monkeypatch.setattr(feature_store, "route_ends", route_ends_spy)
    store = feature_store.FeatureStore(spark, tmp_path)
    with small_tasks(spark):
        store.merge(history_df.filter("seq % 100 < 70 AND seq != 50"), "history")
        store.merge(history_df.filter("seq % 100 >= 70 OR seq = 50"), "history")
        assert_same_rows(
            store.read().drop("source"), build_features(history_df).rows.drop("segment")
        )
    assert max(candidate_counts) < len(rows) / 10


def test_state_store_merge_has_bounded_task_size(spark, tmp_path):
    store = StateStore(spark, tmp_path, "id bigint, version int", ["id"])
    for version in (1, 2):
        store.upsert(spark.range(300).selectExpr("id", f"{version} AS version"))
    with small_tasks(spark):
        for result_df in (
            store.read(),
            store.rows_of(spark.range(600).selectExpr("id div 2 AS id")),
        ):
            assert sorted(result_df.collect()) == [(n, 2) for n in range(300)]
            assert result_df.rdd.getNumPartitions() >= 10


def test_route_tails_plan_has_single_sort(snapshot, capsys):
    incremental.route_tails(snapshot.history, 30).explain()
    assert capsys.readouterr().out.count("- Sort [") == 1


def test_latest_forecasts_have_bounded_task_size(spark, awkward_folder, assert_spread):
    assert_spread(lambda: forecasts.forecast_latest(spark, awkward_folder))


def test_two_hour_forecasts_have_bounded_task_size(
    spark, awkward_folder, assert_spread
):
    assert_spread(lambda: forecasts.forecast_two_hours(spark, awkward_folder))


@pytest.mark.parametrize("routes", [1, 40])
def test_weights_are_repartitioned_before_sorting(spark, monkeypatch, capsys, routes):
    monkeypatch.setattr(artifacts, "TASK_WEIGHTS", 20_000)
    df = spark.range(80).selectExpr(
        "*", "'Made up' origin", f"string(id % {routes}) destination"
    )
    scalers_df = df.selectExpr(
        "* EXCEPT (id)", "id scaler_id", "array(0d) mins", "array(1d) maxs"
    )
    models_df = df.selectExpr(
        "* EXCEPT (id)", "id model_id", "4 hidden_size", "array(id) weights"
    )
    forecasters = artifacts.Artifacts(scalers_df, models_df).forecasters()
    forecasters.explain()
    upstream_plan = capsys.readouterr().out.split("- Range")[0].split("- Sort [")[-1]
    assert "REPARTITION_BY_NUM" in upstream_plan
    assert sorted(row["model_id"] for row in rows_of(forecasters)) == list(
        range(80 - routes, 80)
    )


def test_answer_stream_materialization_has_bounded_task_size(
    spark, snapshot, monkeypatch
):
    expected = rows_of(forecasts.answer_forecast_requests(spark, snapshot.folder))
    partition_counts = []

    def materialize_spy(df, name):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df, name)

    monkeypatch.setattr(serving, "materialize", materialize_spy)
    with small_tasks(spark):
        assert_same_rows(
            streams.stream_answer_requests(spark, snapshot.folder), expected
        )
        assert partition_counts[0] >= estimate_task_count(
            spark, snapshot.history.count() / 2
        )


def test_forecast_lookup_for_few_requests_has_bounded_task_size(
    spark, snapshot, tmp_path, monkeypatch
):
    requests_df = snapshot.requests.orderBy("request_id").limit(10)
    rows_per_task = []
    inputs = build_features(snapshot.history), snapshot.artifacts.forecasters()
    expected = rows_of(forecast.answer_requests(requests_df, *inputs))

    def look_up_answers_spy(new_requests_df, hourly_df, *args):
        answers_df = forecast.look_up_answers(new_requests_df, hourly_df, *args)
        rows_per_task.append(hourly_df.count() / answers_df.rdd.getNumPartitions())
        return answers_df

    monkeypatch.setattr(serving, "look_up_answers", look_up_answers_spy)
    monkeypatch.setattr(serving, "build_features", lambda _: inputs[0])
    log_path = f"{tmp_path}/answers"
    runner = StreamRunner(f"{tmp_path}/checkpoint")
    with session_settings(spark, {TASK_ROWS_SETTING: 5}):
        stream = replay_as_stream(
            requests_df, "request_id", REQUESTS_JSON, f"{tmp_path}/landing", batches=1
        )
        query = serving.start_answer_stream(
            stream, snapshot.history, snapshot.artifacts, log_path, runner
        )
        query.awaitTermination()
    assert_same_rows(serving.answer_log(spark, log_path).read(), expected)
    assert max(rows_per_task) <= 5


def test_batch_answers_have_bounded_task_size(snapshot, assert_spread):
    def build_answers():
        inputs = build_features(snapshot.history), snapshot.artifacts.forecasters()
        return forecast.answer_requests(snapshot.requests, *inputs)

    assert_spread(build_answers)
