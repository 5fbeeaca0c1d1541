"""DuckDB SQL for the queries in `wayclock.plans.features`."""

from wayclock.plans.ingest_sql import EXTENDED_HISTORY
from wayclock.plans.shared_sql import (
    CALENDAR,
    FEATURES,
    HAS_ROUTE,
    IS_READING,
    MODELS,
    SAMPLES,
    SCALERS,
    feature_rows,
)

_SCALED = """list_transform(vector, lambda x, i:
    (x - mins[i]) / if(maxs[i] = mins[i], 1, maxs[i] - mins[i]))"""

_BOUNDS = """bounds AS (
    SELECT origin, destination, n AS feature_rows, list(low ORDER BY i) AS mins,
        list(high ORDER BY i) AS maxs
    FROM (
        SELECT origin, destination, n, i, min(vector[i]) AS low, max(vector[i]) AS high
        FROM (SELECT *, unnest(range(1, 9)) AS i FROM features WHERE n >= 34) GROUP BY ALL)
    GROUP BY ALL)"""

_ROUTE_ROW_COUNTS = "sizes AS (SELECT DISTINCT origin, destination, n FROM features)"

CALENDAR_FIELDS = f"""
SELECT seq, observed_at, {CALENDAR} FROM travel_history WHERE traffic_duration_mins IS NOT NULL"""

LAGGED_OBSERVATIONS = f"""
SELECT seq, origin, destination, observed_at, traffic_duration_mins,
    lag(traffic_duration_mins, 1) OVER w AS lag_1, lag(traffic_duration_mins, 2) OVER w AS lag_2,
    lag(traffic_duration_mins, 3) OVER w AS lag_3,
    if(row_number() OVER w > 2, avg(traffic_duration_mins) OVER (w ROWS 2 PRECEDING), NULL) smoothed
FROM travel_history WHERE {HAS_ROUTE} AND traffic_duration_mins IS NOT NULL
WINDOW w AS (PARTITION BY origin, destination ORDER BY observed_at NULLS LAST, seq)"""

FEATURE_ROWS = f"""
WITH {FEATURES}
SELECT seq, origin, destination, observed_at, row_idx, smoothed, hour, day_of_week, is_weekend,
    is_peak_hour, lag_1, lag_2, lag_3
FROM features"""

FEATURE_CHANGES = f"""
WITH {FEATURES}, rebuilt AS ({feature_rows(f"({EXTENDED_HISTORY})", "observed_at, source, seq")})
SELECT r.source, r.seq, r.origin, r.destination, r.observed_at,
    if(f.seq IS NULL, 'insert', 'update') AS change, r.smoothed, r.lag_1, r.lag_2, r.lag_3
FROM rebuilt r LEFT JOIN (SELECT 'history' AS source, * FROM features) f
    ON f.source = r.source AND f.seq = r.seq
WHERE f.vector IS DISTINCT FROM r.vector"""

TREND_POINTS = f"""
WITH {FEATURES}
SELECT origin, destination, (row_idx - greatest(n - 30, 0) + 1)::INT AS point_no, seq, observed_at,
    smoothed
FROM features WHERE row_idx >= n - 30"""

TRAINING_ROW_FUNNEL = f"""
WITH {FEATURES}, {_ROUTE_ROW_COUNTS}, counted AS (
    SELECT origin, destination, count(*) AS observations, count(*) FILTER ({IS_READING}) AS usable
    FROM travel_history WHERE {HAS_ROUTE} GROUP BY ALL)
SELECT origin, destination, observations, observations - usable AS unusable_rows,
    least(usable, 3) AS warmup_rows, usable - warmup_rows - coalesce(n, 0) AS incomplete_rows,
    coalesce(n, 0) AS feature_rows, greatest(feature_rows - 33, 0) AS samples,
    feature_rows >= 34 AS trainable
FROM counted LEFT JOIN sizes USING (origin, destination)"""

MISSING_INPUTS = f"""
WITH {FEATURES}, counted AS (
    SELECT origin, destination, count(seq) AS feature_rows, list(DISTINCT hour) AS seen
    FROM (SELECT DISTINCT * FROM route_catalog) LEFT JOIN features USING (origin, destination)
    GROUP BY ALL)
SELECT origin, destination,
    CASE WHEN feature_rows = 0 THEN 'no_features' WHEN feature_rows < 34 THEN 'no_samples'
        ELSE 'empty_hours' END AS reason,
    feature_rows, list_filter(range(24), lambda h: NOT list_contains(seen, h))::INT[] AS empty_hours
FROM counted WHERE feature_rows < 34 OR len(seen) < 24"""

RETRAINING_QUEUE = f"""
WITH {FEATURES}, {SCALERS}, {MODELS}, counted AS (
    SELECT origin, destination, s.run_id AS scaler_run, m.run_id AS model_run, n AS feature_rows,
        count(*) FILTER (model_id IS NULL OR observed_at > m.saved_at) AS new_rows
    FROM features LEFT JOIN scalers s USING (origin, destination)
        LEFT JOIN models m USING (origin, destination)
    WHERE n >= 34 GROUP BY ALL)
SELECT origin, destination,
    CASE WHEN scaler_run IS NULL OR model_run IS NULL THEN 'missing_artifact'
        WHEN scaler_run != model_run THEN 'run_mismatch'
        WHEN new_rows > 0 THEN 'new_data' END AS reason,
    feature_rows, new_rows, rank() OVER (ORDER BY new_rows DESC) AS priority
FROM counted WHERE reason IS NOT NULL"""

FITTED_SCALERS = f"WITH {FEATURES}, {_BOUNDS} SELECT * FROM bounds"

MERGED_SCALERS = f"""
WITH {FEATURES}, {_BOUNDS}, {SCALERS}
SELECT origin, destination,
    CASE WHEN b.mins IS NULL THEN 'kept' WHEN scaler_id IS NULL THEN 'inserted'
        ELSE 'replaced' END AS action,
    scaler_id AS previous_scaler_id, coalesce(b.mins, s.mins) AS mins,
    coalesce(b.maxs, s.maxs) AS maxs
FROM bounds b FULL JOIN scalers s USING (origin, destination)"""

SCALED_ROWS = f"""
WITH {FEATURES}, {SCALERS}
SELECT seq, origin, destination, scaler_id, {_SCALED} AS scaled, smoothed AS restored_mins
FROM features JOIN scalers USING (origin, destination)"""

DRIFT_PER_FEATURE = f"""
WITH {FEATURES}, {SCALERS}
SELECT origin, destination, (i - 1)::INT AS feature_idx, n AS feature_rows, mins[i] AS saved_min,
    maxs[i] AS saved_max, min(vector[i]) AS seen_min, max(vector[i]) AS seen_max,
    count(*) FILTER (vector[i] < mins[i]) AS rows_below,
    count(*) FILTER (vector[i] > maxs[i]) AS rows_above
FROM (SELECT *, unnest(range(1, 9)) AS i FROM features JOIN scalers USING (origin, destination))
GROUP BY ALL"""

SEQUENCES = f"""
WITH {SAMPLES}, {_BOUNDS}, scaled AS (
    SELECT origin, destination, row_idx, {_SCALED} AS scaled
    FROM features JOIN bounds USING (origin, destination)
), framed AS (
    SELECT origin, destination, row_idx AS sample_idx, lead(scaled[1], 32) OVER w AS y,
        list(scaled) OVER (w ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS x
    FROM scaled WINDOW w AS (PARTITION BY origin, destination ORDER BY row_idx))
SELECT origin, destination, sample_idx, end_at, label_at, x, y
FROM samples JOIN framed USING (origin, destination, sample_idx)"""

SAMPLE_HORIZONS = f"""
WITH {SAMPLES}, gaps AS (
    SELECT *, date_diff('second', observed_at, lead(observed_at) OVER (
        PARTITION BY origin, destination ORDER BY row_idx)) AS gap
    FROM features
), inputs AS (
    SELECT origin, destination, row_idx AS sample_idx, max(gap) OVER (PARTITION BY origin,
        destination ORDER BY row_idx ROWS BETWEEN CURRENT ROW AND 28 FOLLOWING) AS longest_gap
    FROM gaps)
SELECT origin, destination, count(*) AS samples, count(*) FILTER (horizon < 1500) AS too_near,
    count(*) FILTER (horizon BETWEEN 1500 AND 2100) AS on_time,
    count(*) FILTER (horizon > 2100) AS too_far, avg(horizon) AS mean_horizon_secs,
    max(horizon) AS max_horizon_secs, count(*) FILTER (longest_gap <= 900) AS unbroken_inputs
FROM (SELECT *, date_diff('second', end_at, label_at) AS horizon FROM samples)
    JOIN inputs USING (origin, destination, sample_idx)
GROUP BY ALL"""

HOURLY_INPUTS = f"""
WITH {FEATURES}, {SCALERS}, taken AS (
    SELECT *, {_SCALED} AS scaled FROM features JOIN scalers USING (origin, destination)
    QUALIFY row_number() OVER (PARTITION BY origin, destination, hour ORDER BY row_idx) <= 30)
SELECT origin, destination, hour, count(*)::INT AS real_rows, max(observed_at) AS last_at,
    repeat([repeat([0::DOUBLE], 8)], 30 - count(*)) || list(scaled ORDER BY row_idx) AS x
FROM taken GROUP BY origin, destination, hour"""
