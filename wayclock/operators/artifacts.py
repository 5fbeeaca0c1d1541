"""Select the latest saved scalers and models, and check that they come from the same run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, zeroifnull

from wayclock.functions.routes import artifact_names
from wayclock.operators.ranking import top_n_per_group
from wayclock.runtime import repartition_by_keys, estimate_task_count
from wayclock.schemas import ROUTE

# Spark estimates table size from compressed file sizes and column types, which badly understates
# weight arrays. Joins that include weights use this hint so that they are never broadcast.
MERGE_JOIN_HINT = "merge"

# Target number of model weights per sorting and scoring task (16 MB).
TASK_WEIGHTS = 4_000_000
# A network's weight count, derived from `hidden_size` without reading the weights.
_WEIGHT_COUNT_SQL = "32d * hidden_size * hidden_size + 224d * hidden_size + 2177"

# Reason a route needs training regardless of its data. Uses the columns of `Artifacts.versions`.
ARTIFACT_ERROR_SQL = """CASE WHEN same_run IS NULL THEN 'missing_artifact'
    WHEN NOT same_run THEN 'run_mismatch' END"""


@dataclass(frozen=True)
class Artifacts:
    """All saved scalers and models. A route's latest version is the one with the highest id."""

    scalers: DataFrame
    models: DataFrame

    def newest_scalers(self) -> DataFrame:
        return top_n_per_group(self.scalers, ROUTE, [desc("scaler_id")], 1)

    def newest_models(self) -> DataFrame:
        return top_n_per_group(self.models, ROUTE, [desc("model_id")], 1)

    def forecasters(self) -> DataFrame:
        """Return the latest model and latest scaler bounds for each route that has both."""
        partitioned = self._by_route()
        bounds = partitioned.newest_scalers().select(*ROUTE, "mins", "maxs")
        return partitioned.newest_models().hint(MERGE_JOIN_HINT).join(bounds, ROUTE)

    def _by_route(self) -> "Artifacts":
        """Repartition by route, if needed, into tasks of about `TASK_WEIGHTS` weights.

        The latest artifacts are always kept; older models may be dropped.
        """
        weight_count = F.sum(expr(_WEIGHT_COUNT_SQL))
        (total_weights,) = self.models.agg(zeroifnull(weight_count)).first()
        n_tasks = estimate_task_count(
            self.models.sparkSession, total_weights, TASK_WEIGHTS
        )
        if not n_tasks:
            return self
        # Drop old versions for routes that would not fit in one task. There are fewer such routes
        # than tasks, so they are safe to broadcast.
        route_stats = self.models.groupBy(*ROUTE).agg(
            weight_count.alias("size"), expr("max(model_id) newest")
        )
        oversized_routes = broadcast(route_stats.filter(col("size") > TASK_WEIGHTS))
        models = self.models.join(oversized_routes, ROUTE, "left").filter(
            "ifnull(model_id = newest, true)"
        )
        models = models.select(self.models.columns)
        return Artifacts(
            repartition_by_keys(self.scalers, n_tasks, *ROUTE),
            repartition_by_keys(models, n_tasks, *ROUTE),
        )

    def all_forecasters(self) -> DataFrame:
        """Return every saved model with the latest scaler of its run, or nulls if there is none."""
        run_keys = [*ROUTE, "run_id"]
        bounds = top_n_per_group(self.scalers, run_keys, [desc("scaler_id")], 1).drop(
            "saved_at"
        )
        return self.models.hint(MERGE_JOIN_HINT).join(bounds, run_keys, "left")

    def versions(self) -> DataFrame:
        """Return the latest ids, model `saved_at` and `same_run` per route with either artifact."""
        scalers = self.newest_scalers().selectExpr(
            *ROUTE, "scaler_id", "run_id AS scaler_run"
        )
        models = self.newest_models().select(*ROUTE, "model_id", "run_id", "saved_at")
        return scalers.join(models, ROUTE, "full").selectExpr(
            *ROUTE,
            "scaler_id",
            "model_id",
            "saved_at",
            "scaler_run = run_id AS same_run",
        )

    def audit(self, catalog: DataFrame) -> DataFrame:
        """Report artifact status for every route that is in the catalog or has an artifact."""
        catalog_routes = (
            catalog.select(*ROUTE).distinct().selectExpr("*", "true AS listed")
        )
        route_status = catalog_routes.join(self.versions(), ROUTE, "full").selectExpr(
            *ROUTE,
            "listed IS NOT NULL AS in_catalog",
            "scaler_id IS NOT NULL AS has_scaler",
            "model_id IS NOT NULL AS has_model",
            "scaler_id",
            "model_id",
            "same_run",
        )
        return route_status.withColumns(artifact_names())
