"""Test approximate aggregations against exact values."""

from tests.brute_force import route_of, vector
from tests.support import assert_quantile, group_rows, rows_of
from wayclock.plans import history


def get_timestamped_rows(service) -> list[dict]:
    rows = service.table("travel_history")
    return [row for row in rows if None not in (*route_of(row), row["observed_at"])]


def test_approx_travel_time_percentiles(spark, service):
    readings = [
        row
        for row in get_timestamped_rows(service)
        if row["traffic_duration_mins"] is not None
    ]
    groups = group_rows(
        readings, lambda row: (route_of(row), vector(0, row["observed_at"], [])[4])
    )
    rows = rows_of(history.approx_travel_time_percentiles(spark, service.folder))
    assert sorted((route_of(row), row["is_peak_hour"]) for row in rows) == sorted(
        groups
    )
    for row in rows:
        minutes = [
            r["traffic_duration_mins"]
            for r in groups[route_of(row), row["is_peak_hour"]]
        ]
        assert row["readings"] == len(minutes)
        for percentile in (50, 90, 95):
            assert_quantile(row[f"p{percentile}_mins"], minutes, percentile / 100, 0.01)


def test_approx_active_routes(spark, service):
    rows_by_date = group_rows(
        get_timestamped_rows(service), lambda row: row["observed_at"].date()
    )
    rows = rows_of(history.approx_active_routes(spark, service.folder))
    assert sorted(row["observed_date"] for row in rows) == sorted(rows_by_date)
    for row in rows:
        assert row["observations"] == len(rows_by_date[row["observed_date"]])
        for column, window_days in (("routes_day", 1), ("routes_week", 7)):
            window_dates = [
                day
                for day in rows_by_date
                if 0 <= (row["observed_date"] - day).days < window_days
            ]
            exact_count = len(
                {
                    route_of(observation)
                    for day in window_dates
                    for observation in rows_by_date[day]
                }
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)
