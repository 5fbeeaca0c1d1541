"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes `(spark, docs, folder)` and processes the previous stage's full output. The folder
contains the `documents`, `labels` and `benchmark` tables. See each operator for its handling of
nulls, empty texts and duplicate rows. Empty input gives empty output; extra columns are preserved.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wayclock.llm.decontamination import drop_contaminated
from wayclock.llm.mixing import mix_sources
from wayclock.llm.quality import drop_low_quality
from wayclock.llm.queries import train_quality_model, read_table, default_mix_config
from wayclock.llm.secret_scan import mask_secrets
from wayclock.llm.simhash import drop_similar_texts
from wayclock.runtime import RollingCheckpoint, build_session, scratch_scope

# Limit the Arrow batch size: the JVM and Python hold several off-heap copies of each text batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a quality classifier on the document labels and drop documents scoring below 0.7."""
    _set_default_batch_size(spark)
    return drop_low_quality(docs, train_quality_model(docs, folder))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster, linked by SimHash distance <= 4 bits."""
    _set_default_batch_size(spark)
    return drop_similar_texts(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    _set_default_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in each text and recompute `n_chars`. No documents are dropped."""
    _set_default_batch_size(spark)
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample each source to match its weight, indexing the copies in `copy`."""
    return mix_sources(docs, default_mix_config(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply `STAGES` to the folder's documents, checkpointing each to shared scratch space."""
    docs = read_table(spark, folder, "documents")
    checkpoint = RollingCheckpoint(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, folder))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training mix of a corpus folder as a Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--corpus", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    options = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    with scratch_scope():
        run(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
