"""Test reports against hand-computed results for synthetic rows on either side of each threshold."""

from datetime import datetime, timedelta

import pytest

from tests.support import create_df
from wayclock.operators import profiles, timeline
from wayclock.operators.incidents import detect_incidents
from wayclock.operators.responses import find_failure_streaks
from wayclock.schemas import CATALOG, HISTORY, ROUTE

MINUTE, HOUR, DAY = 60, 3600, 86400


def at(seconds: int) -> datetime:
    """Return the timestamp `seconds` after midnight on Monday, 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def values(df) -> list[tuple]:
    return sorted(map(tuple, df.drop(*ROUTE).collect()))


@pytest.fixture
def history(spark):
    def make_history_df(*polls: tuple[int, float | None]):
        """Build one route's history from (offset seconds, travel minutes) in arrival order."""
        rows = [
            (seq, at(offset), "A", "B", 1.0, mins, 1.0)
            for seq, (offset, mins) in enumerate(polls)
        ]
        return create_df(spark, rows, HISTORY)

    return make_history_df


def test_session_ends_when_gap_exceeds_fifteen_minutes(history):
    history_df = history((0, 1), (900, None), (1801, 1), (1801, 1))
    assert values(timeline.sessionize(history_df)) == [
        (1, at(0), at(900), 2, None),
        (2, at(1801), at(1801), 2, 901),
    ]


def test_counts_late_duplicate_and_conflicting_rows(history):
    # Duplicates and conflicts at the latest timestamp are not late. Matching nulls are duplicates.
    history_df = history((100, 5), (100, 5), (100, 6), (99, 5), (40, None), (40, None))
    assert values(timeline.summarize_arrival_quality(history_df)) == [(6, 3, 60, 2, 1)]


def test_resample_interpolates_gaps_of_at_most_two_slots(history):
    history_df = history((0, 8), (599, 12), (1800, 16), (4200, 50))
    assert values(timeline.resample(history_df)) == [
        (at(0), 2, 10),
        (at(600), 0, 12),
        (at(1200), 0, 14),
        (at(1800), 1, 16),
        (at(4200), 1, 50),
    ]


def test_failure_streak_ends_at_next_success_even_with_same_timestamp(spark):
    polls = [(1, 20, "LIMIT"), (2, 10, None), (3, 20, "OK"), (4, 20, "DENIED")]
    rows = [("A", "B", seq, at(offset), status) for seq, offset, status in polls]
    validated_df = create_df(
        spark, rows, f"{CATALOG}, seq long, fetched_at timestamp_ntz, status string"
    )
    validated_df = validated_df.selectExpr(
        "*", "if(status = 'OK', NULL, 'bad_status') AS reason"
    )
    assert values(find_failure_streaks(validated_df)) == [
        (2, at(10), at(20), 2, None, at(20)),
        (4, at(20), at(20), 1, "DENIED", None),
    ]


def test_weekly_profile_splits_at_hour_and_week_boundaries(history):
    monday_polls = (0, 10), (HOUR - 1, 10), (7 * DAY, 13), (7 * DAY + 1, 31)
    assert values(
        profiles.build_weekly_profile(
            history(*monday_polls, (HOUR, 7), (7 * DAY - 1, 9))
        )
    ) == [
        (0, 0, 4, 2, 16, 10, 11.5, 31),
        (0, 1, 1, 1, 7, 7, 7, 7),
        (6, 23, 1, 1, 9, 9, 9, 9),
    ]


def test_departure_hours_break_ties_by_earliest_and_ignore_invalid_durations(history):
    weekday_polls = (
        (HOUR, 0),
        (2 * HOUR, 30),
        (3 * HOUR, 8),
        (3 * HOUR, 12),
        (4 * HOUR, 10),
    )
    history_df = history(
        *weekday_polls, (5 * DAY - 1, 30), (5 * DAY, 20), (5 * DAY + HOUR, -5)
    )
    assert values(profiles.find_best_and_worst_hours(history_df)) == [
        (0, 4, 3, 10, 2, 30),
        (1, 1, 0, 20, 0, 20),
    ]


def test_incident_requires_three_consecutive_readings_25_percent_above_median(history):
    baseline = [(day * DAY + n * MINUTE, 20) for day in (3, 4) for n in range(6)]
    incident = (0, 25), (900, 99), (900, 30), (901, 0), (1800, 30)
    split_by_gap = (DAY, 40), (DAY + 1, 40), (DAY + 902, 40)
    split_by_normal_reading = (
        (2 * DAY, 40),
        (2 * DAY + 1, 24),
        (2 * DAY + 2, 40),
        (2 * DAY + 3, 40),
    )
    incidents_df = detect_incidents(
        history(*baseline, *incident, *split_by_gap, *split_by_normal_reading)
    )
    assert values(incidents_df) == [(at(0), at(1800), 3, at(900), 30, 25 / 3)]
