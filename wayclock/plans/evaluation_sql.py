"""DuckDB SQL for the queries in `wayclock.plans.evaluation` that need no fitted model."""

from wayclock.plans.shared_sql import SAMPLES

PERSISTENCE_BASELINE_ERRORS = f"""
WITH {SAMPLES}
SELECT origin, destination, count(*) AS samples, avg((last_input - actual) ^ 2) AS mse,
    sqrt(mse) AS rmse, avg(abs(last_input - actual)) AS mae,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(actual) = max(actual) THEN if(mse = 0, 1, 0)
        ELSE 1 - mse / var_pop(actual) END AS r2
FROM samples GROUP BY origin, destination"""
