"""Test column expressions against hand-computed examples."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from wayclock.functions import metrics, scaling, times

# Input text -> (legacy value, corrected value).
DURATION_CASES = {
    "1 hour 20 mins": (80, 80),
    "1 hour 1 min": (61, 61),
    "2 hours": (120, 120),
    "2 hours 5 mins": (120, 125),
    "25 mins": (25, 25),
    "25 MINS": (25, 25),
    "\xa025 mins\t": (25, 25),
    "-5 mins": (-5, -5),
    "0 mins": (None, None),
    "15 minutes": (None, None),
    "1 hr 5 min": (None, None),
    "1.5 hours": (None, None),
    "1 day 2 hours": (None, 1560),
    "1 day 1 hour 5 mins": (5, 1505),
    "2 hours -120 mins": (120, None),
    "45": (None, None),
    "": (None, None),
    None: (None, None),
}
DISTANCE_CASES = {
    "12.5 km": (12.5, 12.5),
    "0 km": (0, 0),
    "7": (7, 7),
    "1.5E+1": (15, 15),
    "850 m": (None, 0.85),
    "1,234 km": (None, 1234),
    "12,5 km": (None, None),
    "3 mi": (None, None),
    "12.5 KM": (None, None),
    "5d": (None, None),
    "NaN km": (None, None),
    "1e999": (None, None),
    None: (None, None),
}


def evaluate(spark, values, data_type, *expressions) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return {row[0]: row[1:] for row in df.select("value", *expressions).collect()}


def test_parse_time_requires_exact_format_and_valid_date(spark):
    expected = {
        "2024-03-10 02:30:00": (datetime(2024, 3, 10, 2, 30), None),
        "2024-02-30 00:00:00": (None, "no_such_time"),
        "0000-01-01 00:00:00": (None, "no_such_time"),
        "2024-03-10 02:30:00\n": (None, "bad_format"),
        "2024-03-10 02:30": (None, "bad_format"),
        "": (None, None),
        None: (None, None),
    }
    expressions = times.parse_time(col("value")), times.time_parse_error(col("value"))
    assert evaluate(spark, expected, "string", *expressions) == expected


def test_strict_parsing_allows_missing_but_rejects_malformed_timestamps(spark):
    parsed_col = times.parse_time_strict(col("value"))
    assert evaluate(spark, ["", None], "string", parsed_col) == {
        "": (None,),
        None: (None,),
    }
    with pytest.raises(Exception, match="unreadable time: junk"):
        evaluate(spark, ["junk"], "string", parsed_col)


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    timestamp = datetime(2024, 3, 10, 2, 39, 59, 999_999)
    value_col = col("value")
    expressions = times.format_time(value_col), times.floor_time(
        value_col, timedelta(minutes=10)
    )
    expected = ("2024-03-10 02:39:59", datetime(2024, 3, 10, 2, 30))
    assert evaluate(spark, [timestamp], "timestamp_ntz", *expressions) == {
        timestamp: expected
    }


def test_peak_hour_boundaries(spark):
    boundaries = {(7, 59): 0, (8, 0): 1, (10, 59): 1, (11, 0): 0}
    boundaries |= {(16, 59): 0, (17, 0): 1, (20, 59): 1, (21, 0): 0}
    expected = {
        datetime(2024, 1, 7, *time): (time[0], 6, 1, is_peak)
        for time, is_peak in boundaries.items()
    }
    fields = times.calendar_fields("value").values()
    assert evaluate(spark, expected, "timestamp_ntz", *fields) == expected


def test_left_padding_keeps_last_vectors(spark):
    ones, twos, threes, zeros = ([float(n)] * 8 for n in (1, 2, 3, 0))
    df = spark.createDataFrame(
        [([ones],), ([ones, twos, threes],)], "x array<array<double>>"
    )
    padded = [row[0] for row in df.select(scaling.left_pad_vectors("x", 2)).collect()]
    assert padded == [[zeros, ones], [twos, threes]]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10.0, 12.0), (20.0, 22.0), (30.0, 32.0)], (2, 2, 0.94)),
        ([(5.0, 5.0), (5.0, 5.0)], (0, 0, 1)),
        ([(1 / 3, 4 / 3)] * 7, (1, 1, 0)),
        ([(5.0, 8.0)], (3, 3, None)),
    ],
)
def test_metrics(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "actual double, predicted double")
    assert df.agg(metrics.rmse(), metrics.mae(), metrics.r2()).first() == pytest.approx(
        expected
    )


def test_r2_detects_constant_actuals_across_partitions(spark):
    samples_df = spark.range(0, 19_600, 1, 4).selectExpr(
        "id % 100 / 3 AS actual", "1.5d AS predicted"
    )
    assert {
        row[1] for row in samples_df.groupBy("actual").agg(metrics.r2()).collect()
    } == {0}


def test_format_decimal_omits_thousands_separator(spark):
    expected = {1234.567: ("1234.57",), None: (None,)}
    assert (
        evaluate(spark, expected, "double", metrics.format_decimal("value", 2))
        == expected
    )
