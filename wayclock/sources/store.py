"""File-based stores with atomic batch writes.

Each write goes to a hidden staging folder, which is renamed to `batch=<number>-...` once complete.
An interrupted job therefore leaves no partial batch, and published files are immutable. A store
requires a single writer at a time and a file system with atomic folder renames.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank

from wayclock.runtime import repartition_by_keys, estimate_task_count
from wayclock.schemas import get_column_names
from wayclock.sources.folders import UniqueFolder, list_child_names
from wayclock.sources.formats import Format, Parquet

_LABEL = r"[A-Za-z0-9._-]*"
_BATCH_NAME = re.compile(rf"batch=(\d+)-(adds|replaces)-(\d+)-({_LABEL})")


@dataclass
class Batch:
    """A single write. `label` is its idempotency key; `replaces` supersedes earlier batches."""

    number: int
    path: str
    label: str = ""
    replaces: bool = False
    rows: int = 0

    def write(self, rows: DataFrame, file_format: Format, table: str = "") -> None:
        """Write rows to this unpublished batch. Multi-table batches use a subfolder per `table`."""
        observation = Observation()
        file_format.write(
            rows.observe(observation, count("*").alias("rows")), f"{self.path}/{table}"
        )
        self.rows += observation.get["rows"]


class BatchFolder:
    """A folder of numbered batches. A missing folder is treated as empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._published: list[UniqueFolder] = []

    def batches(self) -> list[Batch]:
        matches = filter(
            None, map(_BATCH_NAME.fullmatch, list_child_names(self.spark, self.folder))
        )
        return [
            Batch(
                int(m[1]), f"{self.folder}/{m[0]}", m[4], m[2] == "replaces", int(m[3])
            )
            for m in matches
        ]

    def live_batches(self) -> list[Batch]:
        """Return the batches from the most recent overwrite onwards."""
        batches = self.batches()
        start = max((batch.number for batch in batches if batch.replaces), default=0)
        return [batch for batch in batches if batch.number >= start]

    def find(self, label: str) -> Batch | None:
        """Return the batch with this label, or None. An empty label never matches."""
        return next(
            (batch for batch in self.batches() if label and batch.label == label), None
        )

    @contextmanager
    def new_batch(
        self, label: str = "", replaces: bool = False, keep_empty: bool = False
    ) -> Iterator[Batch]:
        """Yield a staged batch and publish it on success. Empty appends are skipped by default."""
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"a label may hold only letters, digits and . _ -, not {label!r}"
            )
        staging = UniqueFolder(self.spark, self.folder, "_staging")
        batch_no = max((batch.number for batch in self.batches()), default=0) + 1
        batch = Batch(batch_no, staging.path, label, replaces)
        try:
            yield batch
            if batch.rows or replaces or keep_empty:
                write_mode = "replaces" if replaces else "adds"
                name = f"batch={batch_no:08}-{write_mode}-{batch.rows}-{label}"
                staging.publish_as(name)
                self._published.append(staging)
                batch.path = f"{self.folder}/{name}"
        finally:
            staging.discard()

    def scan(
        self, file_format: Format, batches: Sequence[Batch], table: str = ""
    ) -> DataFrame:
        """Read the given batches, adding a `batch_no` column."""
        if not batches:
            return empty_table(self.spark, f"{file_format.schema}, batch_no int")
        reader = self.spark.read.option("basePath", self.folder)
        rows = file_format.read(reader, [f"{batch.path}/{table}" for batch in batches])
        batch_no = "int(substring_index(batch, '-', 1)) AS batch_no"
        return rows.selectExpr(*get_column_names(file_format.schema), batch_no)


class Store(BatchFolder):
    """A single table that supports appends and overwrites."""

    def __init__(self, spark: SparkSession, folder: str, file_format: Format):
        super().__init__(spark, folder)
        self.format = file_format

    def read_batches(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches (all live batches by default), adding a `batch_no` column."""
        return self.scan(
            self.format, self.live_batches() if batches is None else batches
        )

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch_no")

    def row_count(self) -> int:
        """Return the row count of the live batches from metadata, without a scan."""
        return sum(batch.rows for batch in self.live_batches())

    def _write(self, rows: DataFrame, label: str, replaces: bool) -> int:
        if self.find(label):
            return 0
        with self.new_batch(label, replaces) as batch:
            batch.write(rows, self.format)
        return batch.rows

    def append(self, rows: DataFrame, label: str = "") -> int:
        """Append rows, unless a batch with this label exists. Returns the number written."""
        return self._write(rows, label, replaces=False)

    def replace(self, rows: DataFrame, label: str = "") -> int:
        """Overwrite the table with `rows`. Readers see the old table until the write completes."""
        return self._write(rows, label, replaces=True)

    def append_unseen(self, rows: DataFrame, **filters: str) -> int:
        """Append only the rows not already stored, making repeated calls idempotent.

        Uses `filter_new_rows` against the stored rows that match the column values in `filters`.
        """
        if self.live_batches():
            stored_df = self.read()
            for name, value in filters.items():
                stored_df = stored_df.filter(col(name) == value)
            rows = filter_new_rows(rows.select(stored_df.columns), stored_df)
        return self.append(rows)


def filter_new_keys(
    rows: DataFrame, stored_df: DataFrame, key: str, *scope_columns: str
) -> DataFrame:
    """Anti-join `rows` with `stored_df` on `scope_columns` and a numeric `key`, keeping null keys.

    Keys mostly increase, so stored rows below the minimum incoming key are pruned before the join.
    """
    (min_key,) = rows.agg(F.min(key)).first()
    recent_df = stored_df.filter(col(key) >= lit(min_key))
    return rows.join(recent_df, [*scope_columns, key], "anti").select(rows.columns)


def filter_new_rows(
    rows: DataFrame, stored_df: DataFrame, *scope_columns: str
) -> DataFrame:
    """Return the rows missing from `stored_df`, matching on `scope_columns` and `seq`.

    Rows with a null `seq` are compared on all columns, respecting duplicate counts.
    """
    stored_null_seq_df = stored_df.filter("seq IS NULL").select(rows.columns)
    new_keyed_df = filter_new_keys(
        rows.filter("seq IS NOT NULL"), stored_df, "seq", *scope_columns
    )
    return new_keyed_df.union(rows.filter("seq IS NULL").exceptAll(stored_null_seq_df))


class KeyedStore(Store):
    """A merge-on-read Parquet table where the latest rows for a key replace earlier ones.

    An upsert writes only the incoming rows. Once there are more than `fold_after` live batches,
    the table is compacted to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        fold_after: int = 16,
    ):
        super().__init__(spark, folder, Parquet(schema))
        self.keys = list(keys)
        self.fold_after = fold_after

    def read(self) -> DataFrame:
        batches = self.live_batches()
        if len(batches) > 1:
            return keep_latest_batch_per_key(self._by_key(batches), self.keys).drop(
                "batch_no"
            )
        return self.read_batches(batches).drop("batch_no")

    def _by_key(self, batches: Sequence[Batch]) -> DataFrame:
        num_partitions = estimate_task_count(
            self.spark, sum(batch.rows for batch in batches)
        )
        return repartition_by_keys(
            self.read_batches(batches), num_partitions, *self.keys
        )

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        self.append(rows, label)
        if len(self.live_batches()) > self.fold_after:
            self.replace(self.read())


class StateStore(KeyedStore):
    """Private state for a single stream, with no other readers.

    After compaction, earlier batches from the current run are deleted to keep storage bounded.
    A stopped run leaves behind the few batches that it had not yet compacted.
    """

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, without merging rows for other keys."""
        # A semi join would be pushed below the repartition and require an extra shuffle.
        keys_df = keys_df.select(self.keys).distinct()
        matched_df = self._by_key(self.live_batches()).join(keys_df, self.keys)
        return keep_latest_batch_per_key(matched_df, self.keys).drop("batch_no")

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        self.append(rows, label)
        if len(self.live_batches()) > self.fold_after:
            # The compacted batch reuses the label so that a replay of this batch is still detected.
            with self.new_batch(label, replaces=True) as batch:
                batch.write(self.read(), self.format)
            while len(self._published) > 1:
                self._published.pop(0).withdraw()


def keep_latest_batch_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the highest `batch_no` for each key."""
    batch_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("batch_no")))
    return rows.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    fields = (field.split() for field in schema.split(","))
    return (
        spark.range(1)
        .selectExpr(*(f"NULL::{dtype} AS {name}" for name, dtype in fields))
        .limit(0)
    )


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` with `rows` and return the reloaded table."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    store = Store(rows.sparkSession, folder, Parquet(schema))
    store.replace(rows)
    return store.read()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the most recently published table in `folder`."""
    batches = BatchFolder(spark, folder).live_batches()
    if not batches:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return spark.read.parquet(*(batch.path for batch in batches))
