"""State storage for streaming jobs that need each route's most recent feature rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, lit

from wayclock.operators.features import time_order, to_feature_rows
from wayclock.operators.incremental import route_tails, find_routes_needing_lookback
from wayclock.operators.ordered import OrderedGroups
from wayclock.operators.routes import distinct_routes
from wayclock.runtime import (
    cached,
    repartition_by_keys,
    materialize,
    estimate_task_count,
)
from wayclock.schemas import HISTORY, LAGS, ROUTE
from wayclock.sources.formats import Parquet
from wayclock.sources.store import StateStore, Store


class RecentReadingsStore:
    """Store a small set of active readings per route, rewriting only the routes in each batch.

    Long runs of incomplete readings, such as those of a route without distances, are archived once
    in `set_aside`. They are reloaded only for a route whose late complete reading falls among them.
    """

    def __init__(self, spark: SparkSession, folder: str, feature_rows: int):
        self.feature_rows = feature_rows
        self.in_use = StateStore(
            spark, f"{folder}/in_use", f"{HISTORY}, set_aside boolean", ROUTE
        )
        self.set_aside = Store(spark, f"{folder}/set_aside", Parquet(HISTORY))

    def advance(self, new_df: DataFrame, batch_label: str) -> OrderedGroups:
        """Merge new readings once per `batch_label` and return feature rows for their routes."""
        if not self.in_use.find(batch_label):
            self._merge(new_df, batch_label)
        active_df = self._touched(new_df, batch_label)
        # Each route has few active readings, so its window partition does not need splitting.
        window = Window.partitionBy(*ROUTE).orderBy(*time_order(active_df))
        lag_cols = (
            lag("traffic_duration_mins", n + 1).over(window) for n in range(len(LAGS))
        )
        lagged_df = active_df.withColumns(dict(zip(LAGS, lag_cols)))
        return OrderedGroups.whole(
            to_feature_rows(lagged_df), ROUTE, time_order(active_df)
        )

    def _touched(self, new_df: DataFrame, batch_label: str) -> DataFrame:
        """Read active readings for `new_df`'s routes, directly from its batch unless compacted."""
        latest_batches = self.in_use.batches()[-1:]
        if (
            not batch_label
            or not latest_batches
            or latest_batches[0].label != batch_label
            or latest_batches[0].replaces
        ):
            return self.in_use.rows_of(distinct_routes(new_df))
        active_df = self.in_use.read_batches(latest_batches).drop("batch_no")
        return repartition_by_keys(
            active_df,
            estimate_task_count(new_df.sparkSession, latest_batches[0].rows),
            *ROUTE,
        )

    def _known(self, new_df: DataFrame, batch_label: str) -> DataFrame:
        """Load the existing readings that must be merged with `new_df`."""
        existing_df = materialize(self.in_use.rows_of(distinct_routes(new_df)), "known")
        # Exclude this batch: an interrupted attempt may have already archived some of its readings.
        prior_batches = [
            batch for batch in self.set_aside.batches() if batch.label != batch_label
        ]
        if not prior_batches:
            return existing_df
        lookback_routes = materialize(
            find_routes_needing_lookback(existing_df, new_df), "late"
        )
        if lookback_routes.isEmpty():
            return existing_df
        archived_df = self.set_aside.read_batches(prior_batches).join(
            lookback_routes, ROUTE, "left_semi"
        )
        archived_df = archived_df.withColumn("set_aside", lit(True)).drop("batch_no")
        duplicate_keys = lookback_routes.withColumn("set_aside", lit(True))
        return existing_df.join(
            duplicate_keys, [*ROUTE, "set_aside"], "left_anti"
        ).unionByName(archived_df)

    def _merge(self, new_df: DataFrame, batch_label: str) -> None:
        combined_df = self._known(new_df, batch_label).unionByName(
            new_df.withColumn("set_aside", lit(False))
        )
        with cached(route_tails(combined_df, self.feature_rows)) as recent_df:
            self.set_aside.append(
                recent_df.filter("NOT in_use AND NOT set_aside"), batch_label
            )
            self.in_use.upsert(recent_df.filter("in_use"), batch_label)
