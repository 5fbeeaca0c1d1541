"""The typed history table: all cleaned observations, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayclock.schemas import HISTORY
from wayclock.sources.formats import Parquet
from wayclock.sources.store import Store, filter_new_rows

HISTORY_TABLE = Parquet(
    f"source string, {HISTORY}, observed_date date", ("observed_date",)
)


def to_history_rows(cleaned_df: DataFrame, source: str) -> DataFrame:
    """Add the history table's `source` and `observed_date` columns to one feed's cleaned rows."""
    added_columns = {
        "source": lit(source),
        "observed_date": col("observed_at").cast("date"),
    }
    return cleaned_df.withColumns(added_columns)


class HistoryStore(Store):
    """Observation history keyed by `source` and `seq`, since each feed has its own sequence."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, HISTORY_TABLE)

    def append(self, rows: DataFrame, label: str = "") -> int:
        # Rebalance to avoid writing one file per task per date. Spark splits large date partitions.
        return super().append(rows.hint("rebalance", "observed_date"), label)

    def add(self, cleaned_df: DataFrame, source: str) -> int:
        """Append the rows from `source` that are not stored yet and return the number written."""
        if "source" in cleaned_df.columns:
            raise ValueError(
                "these rows name their own sources; add each feed by itself"
            )
        return self.append_unseen(to_history_rows(cleaned_df, source), source=source)

    def on_top_of(self, history_df: DataFrame, source: str = "history") -> DataFrame:
        """Union `history_df` with the stored rows it lacks. Missing sources default to `source`."""
        stored_df = self.read().drop("observed_date")
        if "source" not in history_df.columns:
            return (
                history_df.withColumn("source", lit(source))
                .select(stored_df.columns)
                .union(stored_df)
            )
        history_df = history_df.fillna({"source": source}).select(stored_df.columns)
        return history_df.union(filter_new_rows(stored_df, history_df, "source"))
