"""File formats: the raw and cleaned CSV layouts, landed JSON responses, and Parquet tables."""

from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import DataStreamReader

from wayclock import schemas
from wayclock.functions.times import format_time, parse_time_strict

type Reader = DataFrameReader | DataStreamReader

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
CSV_ROWS_PER_FILE = 1_000_000

# RFC 4180 without trimming. An empty field is null, and a quoted empty field is an empty string.
# The reader only distinguishes them when `nullValue` is set, here to two Unicode noncharacters.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": True, "nullValue": "\uffff\ufffe"}

# A Parquet row group is read by a single task, regardless of its compression ratio.
ROW_GROUP_ROWS = 250_000

# A row of weights exceeds 0.5 MB. Readers decode a whole row group at once, so keep groups small.
WEIGHTS_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

# The fields of the two CSV layouts, in file order, without the trailing `seq`.
RAW_FIELDS = (
    "timestamp string, origin string, destination string, "
    "distance string, duration string, duration_in_traffic string"
)
CLEANED_FIELDS = (
    "timestamp string, origin string, destination string, "
    "duration_mins double, traffic_duration_mins double, distance_kms double"
)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
    return writer.options(**WEIGHTS_OPTIONS) if "weights" in df.columns else writer


@dataclass(frozen=True)
class Parquet:
    """A Parquet table, optionally partitioned by some of its columns."""

    schema: str
    partition_by: tuple[str, ...] = ()
    extension = ".parquet"

    def write(self, df: DataFrame, folder: str) -> None:
        writer = parquet_writer(df.select(schemas.get_column_names(self.schema)))
        writer.parquet(folder, "append", partitionBy=list(self.partition_by) or None)

    def read(self, reader: Reader, paths: str | list[str]) -> DataFrame:
        return reader.load(paths, "parquet", self.schema)


@dataclass(frozen=True)
class Csv:
    """A CSV layout that stores `observed_at` as `timestamp`, with a trailing `seq` if `numbered`.

    A `typed` layout parses timestamps and numbers, and fails the read on a malformed value.
    """

    schema: str
    fields: str
    typed: bool
    numbered: bool = True
    extension = ".csv"

    @property
    def _all_fields(self) -> str:
        return f"{self.fields}, seq bigint" if self.numbered else self.fields

    def write(self, df: DataFrame, folder: str) -> None:
        timestamp = (
            format_time(col("observed_at")) if self.typed else col("observed_at")
        )
        csv_df = df.withColumn("timestamp", timestamp).select(
            schemas.get_column_names(self._all_fields)
        )
        options = {**CSV_WRITE_OPTIONS, "maxRecordsPerFile": CSV_ROWS_PER_FILE}
        csv_df.write.save(folder, "csv", "append", **options)

    def read(self, reader: Reader, paths: str | list[str]) -> DataFrame:
        options = {**CSV_READ_OPTIONS, "enforceSchema": False}
        options["mode"] = "FAILFAST" if self.typed else "PERMISSIVE"
        return self.parse(reader.load(paths, "csv", self._all_fields, **options))

    def parse(self, csv_df: DataFrame) -> DataFrame:
        """Convert CSV records to `schema`, keeping any extra columns at the end."""
        observed_at = (
            parse_time_strict(col("timestamp")) if self.typed else col("timestamp")
        )
        available_columns = (*csv_df.columns, "observed_at")
        columns = [
            name
            for name in schemas.get_column_names(self.schema)
            if name in available_columns
        ]
        extra_columns = [
            name for name in csv_df.columns if name not in (*columns, "timestamp")
        ]
        return csv_df.withColumn("observed_at", observed_at).select(
            *columns, *extra_columns
        )


@dataclass(frozen=True)
class JsonLines:
    """One JSON object per line, with microsecond-precision timestamps.

    A corrupt record becomes a row of nulls, with its raw text in the `unreadable_as` column if set.
    """

    schema: str
    unreadable_as: str | None = None
    extension = ".json"

    def write(self, df: DataFrame, folder: str) -> None:
        df.write.save(
            folder, "json", "append", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )

    def read(self, reader: Reader, paths: str | list[str]) -> DataFrame:
        if not self.unreadable_as:
            return reader.load(paths, "json", self.schema)
        schema = f"{self.schema}, _line string"
        df = reader.load(paths, "json", schema, columnNameOfCorruptRecord="_line")
        text = coalesce(self.unreadable_as, "_line")
        return df.withColumn(self.unreadable_as, text).drop("_line")


type Format = Parquet | Csv | JsonLines

RAW_CSV = Csv(schemas.RAW, RAW_FIELDS, typed=False)
CLEANED_CSV = Csv(schemas.HISTORY, CLEANED_FIELDS, typed=True)
RESPONSES_JSON = JsonLines(schemas.RESPONSES, unreadable_as="body")
REQUESTS_JSON = JsonLines(schemas.REQUESTS)


def read_folder(reader: Reader, file_format: Format, folder: str) -> DataFrame:
    """Read all files under `folder` recursively, using `spark.read` or `spark.readStream`."""
    return file_format.read(reader.option("recursiveFileLookup", True), folder)


def read_table(spark: SparkSession, path: str, *formats: Format) -> DataFrame:
    """Read a file or folder using the first of `formats` whose extension matches every file."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).inputFiles()
    for file_format in formats:
        if all(file_format.extension in PurePosixPath(name).suffixes for name in files):
            return read_folder(spark.read, file_format, path)
    expected = " or ".join(file_format.extension for file_format in formats)
    raise ValueError(f"{path} must hold only {expected} files")
