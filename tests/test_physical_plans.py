"""Test the physical plan properties needed to scale to large tables."""

import re

import pytest

from tests.support import use_small_partitions
from wayclock.operators import ordered
from wayclock.plans import evaluation, features, forecasts, history, routes
from wayclock.runtime import materialize


@pytest.fixture
def plan_of(spark, awkward_folder, capsys):
    def explain_query(query, **kwargs) -> str:
        query(spark, awkward_folder, **kwargs).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def nodes(plan: str, operator_name: str) -> list[str]:
    """Return the node descriptions for the given operator in a formatted plan."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {operator_name}\b", node)
    ]


def test_backtest_shuffles_history_once(plan_of):
    shuffles = nodes(plan_of(evaluation.backtest_series), "Exchange")
    assert (
        len([node for node in shuffles if re.search(r"observed_at#|\brows#", node)])
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.backtest_series,
        evaluation.compare_model_versions,
        forecasts.forecast_latest,
        forecasts.forecast_two_hours,
    ],
)
def test_weights_are_not_broadcast_and_scoring_udf_runs_once(spark, plan_of, query):
    with use_small_partitions(spark):
        plan = plan_of(query)
    broadcasts = nodes(plan, "BroadcastExchange")
    assert broadcasts and not any("weights#" in node for node in broadcasts)
    assert len(nodes(plan, "ArrowEvalPython")) == 1


@pytest.mark.parametrize(
    "query",
    [
        features.lags_and_smoothing,
        features.training_sequences,
        history.reading_30_minutes_later,
        history.late_and_repeated_rows,
        routes.select_route_history,
    ],
)
def test_windows_over_skewed_route_are_partitioned_by_segment(spark, plan_of, query):
    with use_small_partitions(spark):
        plan = plan_of(query)
    window_specs = re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", plan)
    assert window_specs and all("segment#" in spec for spec in window_specs)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [
        history.reading_30_minutes_later,
        features.training_sequences,
        evaluation.backtest_series,
    ],
)
def test_segmentation_adds_no_history_scans(spark, plan_of, monkeypatch, query):
    def count_history_scans() -> int:
        return sum(
            "travel_history" in node for node in nodes(plan_of(query), "Scan parquet")
        )

    def explain_and_materialize(df, name):
        df.explain("formatted")
        return materialize(df, name)

    monkeypatch.setattr(ordered, "materialize", explain_and_materialize)
    unsegmented_scans = count_history_scans()
    with use_small_partitions(spark):
        assert count_history_scans() == unsegmented_scans > 0


def test_window_group_limit_is_applied_before_shuffle(spark, plan_of):
    with use_small_partitions(spark):
        limits = nodes(plan_of(features.recent_trend), "WindowGroupLimit")
    assert any("Partial" in node for node in limits)


def test_route_filter_is_pushed_down_to_scan(plan_of):
    (scan,) = nodes(
        plan_of(routes.select_route_history, route=("Flat", "Road")), "Scan parquet"
    )
    assert "EqualTo(origin,Flat)" in scan and "EqualTo(destination,Road)" in scan


def test_artifact_audit_prunes_weights_column(plan_of):
    assert "weights" not in plan_of(routes.artifact_audit)
