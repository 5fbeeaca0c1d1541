"""Wall-clock timestamps and calendar features.

Timestamps are timezone-naive. Spark's `date_format`, `date_trunc` and `unix_timestamp` convert via
the session time zone and would shift timestamps in a daylight-saving gap, so none is used here.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    substring_index,
    weekday,
    when,
)

# Morning and evening rush hours, applied to every day of the week.
PEAK_HOURS = (8, 9, 10, 17, 18, 19, 20)
SATURDAY = 5

POLL_INTERVAL = timedelta(minutes=10)
# A longer gap between consecutive polls indicates a missed poll.
MAX_POLL_GAP = timedelta(minutes=15)
# The forecast horizon, and the tolerance for matching a reading to the target time.
FORECAST_LEAD = timedelta(minutes=30)
LEAD_TOLERANCE = timedelta(minutes=5)

_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_time(text: Column) -> Column:
    """Parse `text` as exactly `yyyy-MM-dd HH:mm:ss`, returning null for invalid timestamps."""
    is_well_formed = text.rlike(_TIMESTAMP_PATTERN) & ~text.startswith("0000")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def time_parse_error(text: Column) -> Column:
    """Return the error code (`bad_format` or `no_such_time`), or null for valid or missing text."""
    error_code = when(text.rlike(_TIMESTAMP_PATTERN), "no_such_time").otherwise(
        "bad_format"
    )
    return when((text != "") & parse_time(text).isNull(), error_code)


def parse_time_strict(text: Column) -> Column:
    """Like `parse_time`, but fail the job on unparseable text. Missing values return null."""
    parse_error = raise_error(concat(lit("unreadable time: "), text))
    return when(text != "", coalesce(parse_time(text), parse_error))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round down to a multiple of `interval`, which must be whole minutes and divide an hour."""
    minute = F.minute(timestamp)
    floored_minute = minute - minute % (interval.seconds // 60)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp), mins=floored_minute)


def is_weekend(timestamp: Column | str) -> Column:
    return when(weekday(timestamp) >= SATURDAY, 1).otherwise(0)


def is_peak_hour(timestamp: Column | str) -> Column:
    return when(hour(timestamp).isin(*PEAK_HOURS), 1).otherwise(0)


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the four calendar features in model input order. Monday is 0; flags are 0 for nulls."""
    return {
        "hour": hour(timestamp),
        "day_of_week": weekday(timestamp),
        "is_weekend": is_weekend(timestamp),
        "is_peak_hour": is_peak_hour(timestamp),
    }
