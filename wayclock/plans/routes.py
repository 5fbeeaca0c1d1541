"""Queries for routes, route labels and model artifacts."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.operators import routes
from wayclock.sources.snapshot import Snapshot


def route_list(spark: SparkSession, folder: str) -> DataFrame:
    """List selectable routes in first-seen order, with their labels and artifact IDs."""
    return routes.list_routes(Snapshot(spark, folder).history)


def resolve_route_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve requested labels to routes and count the requests for each label."""
    snapshot = Snapshot(spark, folder)
    return routes.resolve_labels(snapshot.requests, snapshot.history)


def select_route_history(
    spark: SparkSession, folder: str, route: tuple[str, str] | None = None
) -> DataFrame:
    """Return the full history of one (origin, destination), defaulting to the most requested."""
    snapshot = Snapshot(spark, folder)
    origin, destination = route or routes.most_requested_route(snapshot.requests)
    return routes.route_history(snapshot.history, origin, destination)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the catalog with the history, flagging routes missing from either."""
    snapshot = Snapshot(spark, folder)
    return routes.coverage(snapshot.catalog, snapshot.history)


def route_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct routes whose artifact filenames would collide."""
    snapshot = Snapshot(spark, folder)
    return routes.id_collisions(snapshot.catalog, snapshot.history)


def artifact_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each route's model and scaler exist and come from the same run."""
    snapshot = Snapshot(spark, folder)
    return snapshot.artifacts.audit(snapshot.catalog)
