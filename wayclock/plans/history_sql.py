"""DuckDB SQL for the exact (non-approximate) queries in `wayclock.plans.history`."""

from wayclock.plans.shared_sql import HAS_ROUTE, READINGS

_TIMESTAMPED_HISTORY = f"timed AS (SELECT * FROM travel_history WHERE {HAS_ROUTE} AND observed_at IS NOT NULL)"

POLLING_SESSIONS = f"""
WITH {_TIMESTAMPED_HISTORY}, gaps AS (
    SELECT *, date_diff('second', lag(observed_at) OVER w, observed_at) AS gap FROM timed
    WINDOW w AS (PARTITION BY origin, destination ORDER BY observed_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 900) OVER w AS session_no FROM gaps
    WINDOW w AS (PARTITION BY origin, destination ORDER BY observed_at, seq))
SELECT origin, destination, session_no, min(observed_at) AS started_at,
    max(observed_at) AS ended_at, count(*) AS observations,
    first(gap ORDER BY observed_at, seq) AS gap_before_secs
FROM numbered GROUP BY ALL"""

ARRIVAL_QUALITY = f"""
WITH {_TIMESTAMPED_HISTORY}, judged AS (
    SELECT *, date_diff('second', observed_at, max(observed_at) OVER (
            PARTITION BY origin, destination ORDER BY seq)) AS lateness,
        seq > min(seq) OVER (PARTITION BY origin, destination, observed_at) AS shares_time,
        seq > min(seq) OVER (PARTITION BY origin, destination, observed_at,
            duration_mins, traffic_duration_mins, distance_kms) AS repeats
    FROM timed)
SELECT origin, destination, count(*) AS observations, count(*) FILTER (lateness > 0) AS late_rows,
    max(lateness) AS max_lateness_secs, count(*) FILTER (repeats) AS repeated_rows,
    count(*) FILTER (shares_time AND NOT repeats) AS conflicting_rows
FROM judged GROUP BY ALL"""

LATER_READINGS = f"""
WITH {READINGS}
SELECT r.seq, r.origin, r.destination, r.observed_at, r.traffic_duration_mins,
    l.seq AS later_seq, l.observed_at AS later_at, l.minutes AS later_mins
FROM readings r LEFT JOIN readings l ON l.origin = r.origin AND l.destination = r.destination
    AND l.observed_at >= r.observed_at + INTERVAL 25 MINUTE
    AND l.observed_at <= r.observed_at + INTERVAL 35 MINUTE
QUALIFY 1 = row_number() OVER (PARTITION BY r.seq
    ORDER BY abs(date_diff('second', r.observed_at, l.observed_at) - 1800), l.observed_at, l.seq)"""

TEN_MINUTE_SLOTS = f"""
WITH {READINGS}, slots AS (
    SELECT origin, destination, time_bucket(INTERVAL 10 MINUTE, observed_at) AS slot_start,
        count(*) AS readings, avg(minutes) AS traffic_mins
    FROM readings GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('minute', slot_start, lead(slot_start) OVER w) AS width,
        lead(traffic_mins) OVER w - traffic_mins AS rise
    FROM slots WINDOW w AS (PARTITION BY origin, destination ORDER BY slot_start))
SELECT * FROM slots
UNION ALL
SELECT origin, destination, slot_start + to_minutes(ahead), 0, traffic_mins + rise * ahead / width
FROM (SELECT *, unnest(range(10, width, 10)) AS ahead FROM gaps WHERE width IN (20, 30))"""

WEEKLY_PROFILE = f"""
WITH {READINGS}
SELECT origin, destination, day_of_week, hour, count(*) AS readings,
    count(DISTINCT observed_at::DATE) AS days, avg(minutes) AS mean_mins, min(minutes) AS min_mins,
    median(minutes) AS median_mins, max(minutes) AS max_mins
FROM readings GROUP BY ALL"""

CONGESTION_RANKING = f"""
WITH {READINGS}, totals AS (
    SELECT origin, destination, is_peak_hour, count(*) AS n,
        sum(minutes) / sum(duration_mins) AS ratio
    FROM readings WHERE minutes > 0 AND duration_mins > 0 GROUP BY ALL)
SELECT origin, destination, peak.n AS peak_readings, coalesce(other.n, 0) AS offpeak_readings,
    peak.ratio AS peak_ratio, other.ratio AS offpeak_ratio,
    rank() OVER (ORDER BY peak.ratio DESC) AS congestion_rank
FROM (SELECT * FROM totals WHERE is_peak_hour = 1) peak
    LEFT JOIN (SELECT * FROM totals WHERE is_peak_hour = 0) other USING (origin, destination)"""

DEPARTURE_HOURS = f"""
WITH {READINGS}, hourly AS (
    SELECT origin, destination, is_weekend, hour, avg(minutes) AS mean
    FROM readings WHERE minutes > 0 GROUP BY ALL)
SELECT origin, destination, is_weekend, count(*)::INT AS hours_observed,
    first(hour ORDER BY mean, hour) AS best_hour, min(mean) AS best_mins,
    first(hour ORDER BY mean DESC, hour) AS worst_hour, max(mean) AS worst_mins
FROM hourly GROUP BY ALL"""

CONGESTION_INCIDENTS = f"""
WITH {_TIMESTAMPED_HISTORY}, latest AS (
    SELECT origin, destination, observed_at, arg_max(traffic_duration_mins, seq) AS v
    FROM timed WHERE traffic_duration_mins > 0 GROUP BY ALL
), judged AS (
    SELECT *, median(v) OVER (
            PARTITION BY origin, destination, hour(observed_at), isodow(observed_at) > 5) typical,
        date_diff('second', lag(observed_at) OVER w, observed_at) AS gap
    FROM latest WINDOW w AS (PARTITION BY origin, destination ORDER BY observed_at)
), numbered AS (
    SELECT *, count(*) FILTER (v < 1.25 * typical OR gap > 900) OVER w AS breaks
    FROM judged WINDOW w AS (PARTITION BY origin, destination ORDER BY observed_at))
SELECT origin, destination, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS readings, first(observed_at ORDER BY v DESC, observed_at) AS peak_at,
    max(v) AS peak_mins, avg(v - typical) AS mean_delay_mins
FROM numbered WHERE v >= 1.25 * typical GROUP BY origin, destination, breaks HAVING count(*) >= 3"""
