"""DuckDB SQL for the queries in `wayclock.plans.routes`."""

from wayclock.plans.shared_sql import HAS_ROUTE, MODELS, ROUTE_ID, SCALERS

ROUTES_IN_FIRST_SEEN_ORDER = f"""
SELECT origin, destination, row_number() OVER (ORDER BY min(seq)) AS position,
    origin || ' → ' || destination AS route_label, {ROUTE_ID} AS route_id
FROM travel_history WHERE {HAS_ROUTE} GROUP BY origin, destination"""

RESOLVED_LABELS = """
WITH picked AS (
    SELECT *, string_split(route_label, ' → ') AS pieces,
        if(len(pieces) = 2, pieces[1], NULL) AS origin,
        if(len(pieces) = 2, pieces[2], NULL) AS destination
    FROM forecast_requests WHERE route_label IS NOT NULL)
SELECT route_label, p.origin, p.destination,
    CASE WHEN p.origin IS NULL THEN 'bad_label' WHEN h.origin IS NULL THEN 'unknown'
        ELSE 'known' END AS status,
    count(DISTINCT request_id) AS requests, min(requested_at) AS first_requested_at,
    max(requested_at) AS last_requested_at
FROM picked p LEFT JOIN (SELECT DISTINCT origin, destination FROM travel_history) h
    ON h.origin = p.origin AND h.destination = p.destination
GROUP BY ALL"""

MOST_REQUESTED_HISTORY = f"""
WITH chosen AS (
    SELECT origin, destination FROM ({RESOLVED_LABELS})
    WHERE status != 'bad_label' ORDER BY requests DESC, route_label LIMIT 1)
SELECT h.*, row_number() OVER (ORDER BY observed_at NULLS LAST, seq) AS position
FROM travel_history h JOIN chosen USING (origin, destination)"""

CATALOG_COVERAGE = f"""
WITH listed AS (SELECT origin, destination, count(*) AS times FROM route_catalog GROUP BY ALL),
seen AS (
    SELECT origin, destination, count(*) AS n, count(DISTINCT observed_at::DATE) AS dates,
        min(observed_at) AS first_at, max(observed_at) AS last_at
    FROM travel_history WHERE {HAS_ROUTE} GROUP BY ALL)
SELECT origin, destination,
    CASE WHEN n IS NULL THEN 'no_history' WHEN times IS NULL THEN 'unlisted'
        ELSE 'covered' END AS status,
    coalesce(times, 0) AS times_listed, coalesce(n, 0) AS observations,
    coalesce(dates, 0) AS days_observed, first_at, last_at
FROM listed FULL JOIN seen USING (origin, destination)"""

COLLIDING_IDS = f"""
WITH routes AS (
    SELECT origin, destination FROM route_catalog
    UNION SELECT origin, destination FROM travel_history WHERE {HAS_ROUTE})
SELECT *, count(*) OVER (PARTITION BY route_id) AS same_id_routes,
    count(*) OVER (PARTITION BY translate(
        route_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS same_id_ignoring_case
FROM (SELECT *, {ROUTE_ID} AS route_id FROM routes)
QUALIFY same_id_ignoring_case >= 2"""

ARTIFACTS_PER_ROUTE = f"""
WITH {SCALERS}, {MODELS}
SELECT origin, destination, listed IS NOT NULL AS in_catalog, scaler_id IS NOT NULL AS has_scaler,
    model_id IS NOT NULL AS has_model, scaler_id, model_id, s.run_id = m.run_id AS same_run,
    'scaler_' || {ROUTE_ID} || '.save' AS scaler_name, 'model_' || {ROUTE_ID} || '.pt' AS model_name
FROM (SELECT DISTINCT *, true AS listed FROM route_catalog)
    FULL JOIN scalers s USING (origin, destination)
    FULL JOIN models m USING (origin, destination)"""
