"""A snapshot of the service: one folder with a Parquet table for each stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayclock import schemas
from wayclock.operators.artifacts import Artifacts


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def catalog(self) -> DataFrame:
        return self._table("route_catalog", schemas.CATALOG)

    @property
    def responses(self) -> DataFrame:
        return self._table("direction_responses", schemas.RESPONSES)

    @property
    def raw(self) -> DataFrame:
        return self._table("raw_observations", schemas.RAW)

    @property
    def history(self) -> DataFrame:
        return self._table("travel_history", schemas.HISTORY)

    @property
    def requests(self) -> DataFrame:
        return self._table("forecast_requests", schemas.REQUESTS)

    @property
    def artifacts(self) -> Artifacts:
        return Artifacts(
            self._table("saved_scalers", schemas.SCALERS),
            self._table("saved_models", schemas.MODELS),
        )
