"""Test features and samples for a route whose travel time increases by one minute per poll."""

import pytest

from tests.support import make_history_rows, rows_of, create_df
from wayclock.operators.baselines import persistence_errors
from wayclock.operators.features import build_features, trends
from wayclock.operators.samples import build_sequences
from wayclock.schemas import FEATURES, HISTORY, get_column_names

RAMP_HISTORY = make_history_rows(("Low", "High"), range(10, 50))


def build_features_from_rows(spark, rows):
    return build_features(create_df(spark, rows, HISTORY))


def test_builds_feature_vectors(spark):
    vectors = (
        build_features_from_rows(spark, RAMP_HISTORY)
        .rows.orderBy("seq")
        .select(FEATURES)
        .collect()
    )
    assert len(vectors) == 37
    assert vectors[0] == (12, 20, 4, 0, 1, 12, 11, 10)
    assert vectors[-1] == (48, 2, 5, 1, 0, 48, 47, 46)


@pytest.mark.parametrize(
    ("missing", "next_lag"),
    [("distance_kms", 20), ("traffic_duration_mins", 19), ("observed_at", 19)],
)
def test_lags_skip_rows_with_null_timestamp_or_duration(spark, missing, next_lag):
    row_with_null = tuple(
        None if name == missing else v
        for name, v in zip(get_column_names(HISTORY), RAMP_HISTORY[10])
    )
    rows = rows_of(
        build_features_from_rows(
            spark, [*RAMP_HISTORY[:10], row_with_null, *RAMP_HISTORY[11:]]
        ).rows
    )
    assert len(rows) == 36
    assert [row["lag_1"] for row in rows if row["seq"] == 11] == [next_lag]


def test_persistence_baseline_errors(spark):
    (errors,) = rows_of(
        persistence_errors(build_features_from_rows(spark, RAMP_HISTORY))
    )
    assert (errors["rmse"], errors["mae"], errors["r2"]) == pytest.approx((3, 3, -6.2))


def test_trend_returns_latest_smoothed_values(spark):
    points = rows_of(
        trends(build_features_from_rows(spark, RAMP_HISTORY)).orderBy("point_no")
    )
    assert [point["smoothed"] for point in points] == list(range(19, 49))
