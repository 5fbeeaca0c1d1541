"""A feature table that is updated incrementally, without a full rebuild."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from wayclock.operators.features import readings, to_feature_rows
from wayclock.operators.incremental import (
    select_affected_rows,
    lagged_readings,
    recompute_lags,
    route_bucket,
    route_ends,
)
from wayclock.runtime import (
    cached,
    repartition_by_keys,
    materialize,
    scratch_scope,
    estimate_task_count,
)
from wayclock.schemas import HISTORY, LAGGED, get_column_names
from wayclock.sources.formats import Parquet
from wayclock.sources.store import Batch, BatchFolder, keep_latest_batch_per_key

_KEY_COLUMNS = ["source", "seq"]
_LAGGED_TABLE = Parquet(
    f"source string, {LAGGED}, had_lags boolean, bucket int, may_end boolean"
)
_METADATA_COLUMNS = ["batch_no", "had_lags", "bucket", "may_end"]

# Live batch thresholds: never compact below the minimum, always compact above the maximum.
MIN_BATCHES, MAX_BATCHES = 16, 1000


def _clustering_columns() -> list[Column]:
    return [to_date("observed_at"), col("bucket")]


class FeatureStore(BatchFolder):
    """Stores all readings with their lags, since readings without a feature row also affect lags.

    Each batch has two tables: `readings` (inserted or updated rows) and `ends` (the latest rows
    of every route). Readings are clustered by date and route bucket, so a merge can skip most
    unrelated data.
    """

    def _current_readings(self) -> DataFrame:
        batches = self.live_batches()
        num_partitions = estimate_task_count(
            self.spark, sum(batch.rows for batch in batches)
        )
        versions_df = repartition_by_keys(
            self.scan(_LAGGED_TABLE, batches, "readings"), num_partitions, *_KEY_COLUMNS
        )
        return keep_latest_batch_per_key(versions_df, _KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return the current feature rows, equivalent to a full rebuild from the history."""
        return to_feature_rows(self._current_readings()).drop(*_METADATA_COLUMNS)

    def compact(self) -> None:
        """Compact the many small batches of a long-running stream into one."""
        route_ends_df = self.scan(_LAGGED_TABLE, self.live_batches()[-1:], "ends")
        current_df = self._current_readings().orderBy(*_clustering_columns(), "seq")
        with self.new_batch(replaces=True) as batch:
            batch.write(current_df, _LAGGED_TABLE, "readings")
            _LAGGED_TABLE.write(route_ends_df, f"{batch.path}/ends")

    def compact_if_due(self) -> None:
        """Compact once the table has doubled in size, which limits write amplification.

        The `MIN_BATCHES` and `MAX_BATCHES` thresholds take precedence.
        """
        row_counts = [batch.rows for batch in self.live_batches()]
        if (
            len(row_counts) > MAX_BATCHES
            or len(row_counts) >= MIN_BATCHES
            and sum(row_counts) >= 2 * row_counts[0]
        ):
            self.compact()

    def merge(self, cleaned: DataFrame, source: str) -> DataFrame:
        """Insert new readings from `source` and recompute the lags of subsequent rows.

        Returns the feature rows written, with `change` set to `insert` or `update`.
        """
        incoming_df = readings(cleaned).select(
            lit(source).alias("source"), *get_column_names(HISTORY)
        )
        existing_batches = self.live_batches()
        route_ends_df = self.scan(_LAGGED_TABLE, existing_batches[-1:], "ends")
        with scratch_scope(), self.new_batch() as batch:
            changed_df = self._changed_readings(
                incoming_df, existing_batches, route_ends_df
            )
            changed_df = changed_df.withColumn(
                "bucket", route_bucket()
            ).sortWithinPartitions(*_clustering_columns())
            batch.write(changed_df, _LAGGED_TABLE, "readings")
            if batch.rows:
                written_df = _LAGGED_TABLE.read(
                    self.spark.read, f"{batch.path}/readings"
                ).filter("may_end")
                candidates_df = route_ends_df.unionByName(
                    written_df.withColumn("batch_no", lit(batch.number))
                )
                _LAGGED_TABLE.write(
                    route_ends(candidates_df, "batch_no"), f"{batch.path}/ends"
                )
        written_df = self.scan(_LAGGED_TABLE, [batch] if batch.rows else [], "readings")
        change_type = expr("if(had_lags, 'update', 'insert')")
        return (
            to_feature_rows(written_df)
            .withColumn("change", change_type)
            .drop(*_METADATA_COLUMNS)
        )

    def _changed_readings(
        self, incoming_df: DataFrame, existing_batches: list[Batch], ends: DataFrame
    ) -> DataFrame:
        if not existing_batches:
            return lagged_readings(incoming_df).withColumn("had_lags", lit(False))
        with cached(incoming_df):
            affected_df = select_affected_rows(
                self.scan(_LAGGED_TABLE, existing_batches, "readings"),
                ends,
                incoming_df,
            )
            affected_df = materialize(
                keep_latest_batch_per_key(affected_df, _KEY_COLUMNS), "suffixes"
            )
            return recompute_lags(
                affected_df, incoming_df.join(affected_df, _KEY_COLUMNS, "left_anti")
            )
