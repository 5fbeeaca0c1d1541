"""DuckDB reference queries for `wayclock.plans.streams` outputs with no batch equivalent."""

from wayclock.plans.features_sql import FEATURE_ROWS
from wayclock.plans.ingest_sql import ACCEPTED_OBSERVATIONS, CLEANED_OBSERVATIONS
from wayclock.plans.shared_sql import CHECKED_RESPONSES, SCALERS, cleaned

LATEST_READINGS = f"""
SELECT origin, destination, count(*) OVER w AS readings, seq, observed_at, duration_mins,
    traffic_duration_mins, distance_kms
FROM ({cleaned(f"({ACCEPTED_OBSERVATIONS})")}) WHERE traffic_duration_mins IS NOT NULL
WINDOW w AS (PARTITION BY origin, destination)
QUALIFY row_number() OVER (w ORDER BY observed_at DESC, seq DESC) = 1"""

POLLS_PER_WINDOW = f"""
WITH {CHECKED_RESPONSES}
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS polls,
    polls - count(reason) AS accepted, count(*) FILTER (reason = 'bad_status') AS refused,
    polls - accepted - refused AS malformed
FROM checked GROUP BY window_start"""

UNNUMBERED_FEATURE_ROWS = f"SELECT * EXCLUDE (row_idx) FROM ({FEATURE_ROWS})"

READINGS_OUT_OF_RANGE = f"""
WITH {SCALERS}
SELECT seq, origin, destination, observed_at, traffic_duration_mins, mins[6] AS saved_min,
    maxs[6] AS saved_max, if(traffic_duration_mins < mins[6], 'below', 'above') AS side
FROM ({CLEANED_OBSERVATIONS}) JOIN scalers USING (origin, destination)
WHERE traffic_duration_mins < mins[6] OR traffic_duration_mins > maxs[6]"""
