"""DuckDB SQL for the queries in `wayclock.plans.ingest`."""

from wayclock.plans import shared_sql as shared
from wayclock.plans.shared_sql import CHECKED_RESPONSES, HAS_ROUTE

POLL_URLS = """
WITH encoded AS (
    SELECT DISTINCT origin, destination, list_transform([origin, destination], lambda name:
        replace(replace(replace(url_encode(name), '%20', '+'), '%2A', '*'), '~', '%7E')) AS names
    FROM route_catalog)
SELECT origin, destination, 'https://directions.example/json?origin=' || names[1]
    || '&destination=' || names[2] || '&departure_time=now' AS url
FROM encoded"""

ACCEPTED_OBSERVATIONS = f"""
WITH {CHECKED_RESPONSES}
SELECT seq, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS observed_at, origin, destination,
    distance, duration, duration_in_traffic
FROM checked WHERE reason IS NULL"""

REJECTED_RESPONSES = f"""
WITH {CHECKED_RESPONSES}
SELECT seq, origin, destination, fetched_at, status, reason FROM checked WHERE reason IS NOT NULL"""

FAILURE_STREAKS = f"""
WITH {CHECKED_RESPONSES}, numbered AS (
    SELECT *, row_number() OVER w AS place, lead(fetched_at) OVER w AS next_at FROM checked
    WINDOW w AS (PARTITION BY origin, destination ORDER BY fetched_at, seq)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY origin, destination ORDER BY place) AS streak
    FROM numbered WHERE reason IS NOT NULL)
SELECT origin, destination, first(seq ORDER BY place) AS first_seq, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, count(*) AS failed_polls,
    first(status ORDER BY place) AS first_status, last(next_at ORDER BY place) AS recovered_at
FROM failures GROUP BY origin, destination, streak"""

CLEANED_OBSERVATIONS = shared.cleaned("raw_observations")

CLEANED_IN_TWO_RUNS = f"""
SELECT *, if(2 * seq::HUGEINT <= min(seq) OVER ()::HUGEINT + max(seq) OVER (), 1, 2) AS run_no
FROM ({CLEANED_OBSERVATIONS})"""

NUMBERED_RECORDS = """
SELECT row_number() OVER (ORDER BY seq) AS record_no, nullif(observed_at, '') AS observed_at,
    nullif(origin, '') AS origin, nullif(destination, '') AS destination,
    nullif(distance, '') AS distance, nullif(duration, '') AS duration,
    nullif(duration_in_traffic, '') AS duration_in_traffic
FROM raw_observations"""

DATED_HISTORY = """
SELECT * REPLACE (nullif(origin, '') AS origin, nullif(destination, '') AS destination),
    observed_at::DATE AS observed_date
FROM travel_history"""

EXTENDED_HISTORY = f"""
SELECT 'history' AS source, * FROM travel_history
UNION ALL SELECT 'raw', * FROM ({CLEANED_OBSERVATIONS})"""

UNPARSEABLE_TIMESTAMPS = f"""
SELECT seq, origin, destination, observed_at,
    if({shared.MATCHES_TIMESTAMP_FORMAT}, 'no_such_time', 'bad_format') AS problem
FROM raw_observations WHERE observed_at != '' AND ({shared.PARSED_TIME}) IS NULL"""

CORRECTED_OBSERVATIONS = f"""
WITH corrected AS (
    SELECT seq, {shared.corrected_minutes("duration")} AS duration_mins,
        {shared.corrected_minutes("duration_in_traffic")} AS traffic_duration_mins,
        {shared.corrected_kilometres("distance")} AS distance_kms
    FROM raw_observations)
SELECT seq, observed_at, origin, destination, c.* EXCLUDE (seq),
    c.duration_mins IS DISTINCT FROM l.duration_mins
        OR c.traffic_duration_mins IS DISTINCT FROM l.traffic_duration_mins
        OR c.distance_kms IS DISTINCT FROM l.distance_kms AS changed
FROM ({CLEANED_OBSERVATIONS}) l JOIN corrected c USING (seq)"""

DURATION_TEXT_AUDIT = f"""
SELECT duration_text, count(*) AS occurrences,
    {shared.legacy_minutes("duration_text")} AS legacy_mins,
    {shared.corrected_minutes("duration_text")} AS corrected_mins,
    legacy_mins IS DISTINCT FROM corrected_mins AS differs
FROM (SELECT unnest([duration, duration_in_traffic]) AS duration_text FROM raw_observations)
WHERE duration_text IS NOT NULL GROUP BY duration_text"""

DISTANCE_TEXT_AUDIT = f"""
SELECT distance AS distance_text, count(*) AS occurrences,
    {shared.legacy_kilometres("distance")} AS legacy_kms,
    {shared.corrected_kilometres("distance")} AS corrected_kms,
    legacy_kms IS DISTINCT FROM corrected_kms AS differs
FROM raw_observations WHERE distance IS NOT NULL GROUP BY distance"""

PROGRESS_PER_ROUTE = f"""
WITH {CHECKED_RESPONSES}, cleaned AS (
    SELECT origin, destination, count(*) AS cleaned_rows, max(observed_at) AS last_cleaned_at
    FROM travel_history GROUP BY ALL
), waiting AS (
    SELECT origin, destination, count(*) AS raw_rows FROM raw_observations GROUP BY ALL
), polled AS (
    SELECT origin, destination, count(*) - count(reason) AS accepted, count(reason) AS rejected,
        max(fetched_at) AS last_fetched_at
    FROM checked GROUP BY ALL)
SELECT origin, destination, coalesce(cleaned_rows, 0) AS cleaned_rows,
    coalesce(raw_rows, 0) AS raw_rows, coalesce(accepted, 0) AS accepted_responses,
    coalesce(rejected, 0) AS rejected_responses, last_cleaned_at, last_fetched_at
FROM cleaned FULL JOIN waiting USING (origin, destination)
    FULL JOIN polled USING (origin, destination)
WHERE {HAS_ROUTE}"""
