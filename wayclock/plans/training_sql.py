"""DuckDB reference SQL for the `wayclock.plans.training` queries that do not train models."""

from wayclock.plans.shared_sql import MODELS, SCALERS

NEWEST_MODELS = f"""
WITH {MODELS}, {SCALERS}, versions AS (
    SELECT origin, destination, count(*) AS n FROM saved_models GROUP BY ALL)
SELECT origin, destination, model_id, m.run_id, m.saved_at, hidden_size,
    len(weights) AS weight_count,
    list_sum(list_transform(weights, lambda w: abs(w::DOUBLE))) AS weight_abs_sum,
    n - 1 AS replaced_models, scaler_id
FROM models m JOIN versions USING (origin, destination)
    LEFT JOIN scalers USING (origin, destination)"""
