"""Ingestion queries that collect, clean and load poll data."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.jobs import ingest
from wayclock.operators import cleaning, routes
from wayclock.operators.responses import (
    validate_responses,
    find_failure_streaks,
    rejected_responses,
)
from wayclock.runtime import new_scratch_path, ensure_parallelism
from wayclock.sources.formats import CLEANED_CSV, RAW_CSV, RESPONSES_JSON
from wayclock.sources.history_store import HistoryStore
from wayclock.sources.snapshot import Snapshot
from wayclock.sources.store import Store
from wayclock.sources.unnumbered import write_unnumbered
from wayclock.streaming.replay import split_by_key_range

DIRECTIONS_SERVICE = "https://directions.example/json"


def poll_requests(
    spark: SparkSession, folder: str, service_url: str = DIRECTIONS_SERVICE
) -> DataFrame:
    """Build each catalog route's directions request URL for the next poll."""
    return routes.poll_urls(Snapshot(spark, folder).catalog, service_url)


def collect_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all responses as JSON, ingest them and return the contents of the raw CSV store."""
    work_dir = new_scratch_path(spark, "collect")
    RESPONSES_JSON.write(Snapshot(spark, folder).responses, f"{work_dir}/landing")
    ingest.collect(
        spark, f"{work_dir}/landing", f"{work_dir}/raw", f"{work_dir}/rejects"
    )
    return Store(spark, f"{work_dir}/raw", RAW_CSV).read()


def response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failed or malformed responses and return them with their status and reason."""
    quarantine = Store(spark, new_scratch_path(spark, "rejects"), ingest.REJECTS_TABLE)
    validated = validate_responses(
        ensure_parallelism(Snapshot(spark, folder).responses)
    )
    quarantine.append(rejected_responses(validated))
    return quarantine.read().drop("body")


def poll_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each route's consecutive poll failures, with their cause and recovery time."""
    return find_failure_streaks(
        validate_responses(ensure_parallelism(Snapshot(spark, folder).responses))
    )


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all raw rows as CSV, clean them and return the contents of the cleaned CSV store."""
    work_dir = new_scratch_path(spark, "clean")
    RAW_CSV.write(ensure_parallelism(Snapshot(spark, folder).raw), f"{work_dir}/raw")
    ingest.clean_csv(spark, f"{work_dir}/raw", f"{work_dir}/cleaned")
    return Store(spark, f"{work_dir}/cleaned", CLEANED_CSV).read()


def clean_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean two batches over three incremental runs and tag each row with the run that added it."""
    work_dir = new_scratch_path(spark, "clean-new")
    raw_store = Store(spark, f"{work_dir}/raw", RAW_CSV)
    cleaned_store = Store(spark, f"{work_dir}/cleaned", CLEANED_CSV)
    for batch in split_by_key_range(
        ensure_parallelism(Snapshot(spark, folder).raw), "seq", 2
    ):
        raw_store.append(batch)
        ingest.clean_new_batches(spark, raw_store.folder, cleaned_store.folder)
    ingest.clean_new_batches(spark, raw_store.folder, cleaned_store.folder)
    return cleaned_store.read_batches().withColumnRenamed("batch_no", "run_no")


def import_unnumbered_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw rows as six-column CSV and reimport them, numbering records in file order."""
    work_dir = new_scratch_path(spark, "import")
    write_unnumbered(Snapshot(spark, folder).raw, f"{work_dir}/csv")
    ingest.import_csv(spark, f"{work_dir}/csv", f"{work_dir}/raw")
    return (
        Store(spark, f"{work_dir}/raw", RAW_CSV)
        .read()
        .withColumnRenamed("seq", "record_no")
    )


def history_csv_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history as cleaned CSV and load it into a typed table partitioned by date."""
    work_dir = new_scratch_path(spark, "load")
    CLEANED_CSV.write(Snapshot(spark, folder).history, f"{work_dir}/csv")
    ingest.load_history(spark, f"{work_dir}/csv", f"{work_dir}/history")
    return HistoryStore(spark, f"{work_dir}/history").read().drop("source")


def append_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw backlog, append it to the history store and return the full history."""
    snapshot = Snapshot(spark, folder)
    store = HistoryStore(spark, new_scratch_path(spark, "history"))
    store.add(snapshot.history, "history")
    ingest.extend_history(ensure_parallelism(snapshot.raw), store.folder)
    return store.read().drop("observed_date")


def strict_time_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows with unparseable timestamps. Any such row aborts a strict load."""
    raw = Snapshot(spark, folder).raw
    return ingest.extend_history_strictly(raw, new_scratch_path(spark, "history"))


def reclean_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rows after merging in values reparsed with the corrected rules."""
    table_path = new_scratch_path(spark, "cleaned")
    ingest.reclean(ensure_parallelism(Snapshot(spark, folder).raw), table_path)
    return ingest.correctable_table(spark, table_path).read()


def duration_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare legacy and corrected parsing for each distinct duration string."""
    return cleaning.audit_durations(Snapshot(spark, folder).raw)


def distance_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare legacy and corrected parsing for each distinct distance string."""
    return cleaning.audit_distances(Snapshot(spark, folder).raw)


def ingest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report cleaned and pending poll counts and history freshness for each route."""
    snapshot = Snapshot(spark, folder)
    validated = validate_responses(ensure_parallelism(snapshot.responses))
    return routes.progress(snapshot.history, snapshot.raw, validated)
