"""Start streaming queries that write each micro-batch to stores exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wayclock.functions.times import POLL_INTERVAL


@dataclass(frozen=True)
class StreamRunner:
    """Trigger a query every ten minutes if `live`; otherwise process available data and stop."""

    checkpoint_folder: str
    live: bool = False

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and a label that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, f"{query_id}-{batch_id}")

        interval = f"{POLL_INTERVAL.seconds} seconds"
        trigger = {"processingTime": interval} if self.live else {"availableNow": True}
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint_folder)
