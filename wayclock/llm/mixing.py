"""Mix sources to target weights by upsampling and downsampling their documents.

Document sizes are summed per source, and a source's sampling rate is its target divided by its
size. Each document is emitted floor(rate) times, plus once more if its seeded hash falls below the
fractional part of the rate.

This meets a target only in expectation, and a source with few documents or skewed document sizes
can deviate widely. Several seeds are therefore evaluated in a single aggregation, and each source
uses the one with the lowest error (rerandomisation; Morgan and Rubin, 2012). Results are
independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wayclock.llm.joins import skew_join, unique_column_name
from wayclock.operators.ranking import add_global_row_number
from wayclock.runtime import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for allocating `budget` across sources in proportion to their weights.

    `weights` has `source` and `weight` columns. Null is treated as a regular source. Weights of
    duplicate sources are summed, and a source without a finite, positive weight is excluded.
    `budget` defaults to the total size of all documents. Each target is capped at `max_repeats`
    times the source's size, and the excess is redistributed to the other sources. If `attempts`
    is 1, only one seed is evaluated and documents are sampled independently.
    """

    weights: DataFrame
    budget: int | None = None
    max_repeats: int = 3
    seed: int = 0
    attempts: int = 32


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("bigint")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    sources = add_global_row_number(
        sources, [asc_nulls_last("source")], "place", start=0
    )
    weight = lit(list(cycle))[(col("place") % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def _size_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Return the size per unit of weight after redistributing the excess from capped sources."""
    unit_size = 0.0
    while True:
        is_capped = config.max_repeats * col("source_size") <= unit_size * col("weight")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return unit_size
        budget = total_size if config.budget is None else config.budget
        next_unit_size = (budget - config.max_repeats * capped_size) / uncapped_weight
        if next_unit_size <= unit_size:
            return unit_size
        unit_size = next_unit_size


def _document_size(size: Column | None) -> Column:
    return word_count("text") if size is None else greatest(size.cast("bigint"), lit(0))


def _surrogate_key(docs: DataFrame, size: Column | None) -> Column:
    """Return a content hash for rows with a null `doc_id`, and null for all other rows."""
    content = "text" if "text" in docs.columns else _document_size(size)
    return when(isnull("doc_id"), xxhash64(content))


def _sample_copy_count(
    rate: Column, attempt: Column, surrogate_key: Column, config: MixConfig
) -> Column:
    hashed = xxhash64(lit(config.seed), attempt, "doc_id", surrogate_key)
    uniform = shiftrightunsigned(hashed, 11) / 2.0**53
    return (floor(rate) + (uniform < rate - floor(rate)).cast("int")).cast("int")


def _select_best_attempts(
    sizes: DataFrame, rates: DataFrame, config: MixConfig
) -> DataFrame:
    def absolute_error(attempt: int) -> Column:
        copies = _sample_copy_count(col("rate"), lit(attempt), col("stand_in"), config)
        sampled_size = F.sum(col("size") * copies)
        return F.abs(sampled_size - F.max("target"))

    errors = array(*map(absolute_error, range(config.attempts))).alias("misses")
    errors_df = (
        skew_join(sizes, rates, ["source"], "doc_id").groupBy("source").agg(errors)
    )
    return errors_df.selectExpr(
        "source", "int(array_position(misses, array_min(misses)) - 1) attempt"
    )


def source_rates(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the `source_size`, `target`, `rate` and selected `attempt` for each `source`.

    `size` is the document size expression and defaults to the word count. Null and negative sizes
    are treated as 0, and a source of size 0 has rate 0.
    """
    sizes = docs.select(
        "doc_id", "source", _surrogate_key(docs, size), _document_size(size)
    )
    sizes = materialize(sizes.toDF("doc_id", "source", "stand_in", "size"), "sizes")
    weights = config.weights.selectExpr(
        "source", "0 AS size", "double(weight) AS weight"
    )
    weights = weights.filter("weight > 0 AND weight < double('inf')")
    sources = weights.union(sizes.selectExpr("source", "size", "0")).groupBy("source")
    sources = sources.agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = materialize(sources, "sources")

    allocation = _size_per_weight(sources, config) * col("weight")
    target = least(allocation, config.max_repeats * col("source_size"))
    rate = zeroifnull(try_divide(target, "source_size"))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    best_attempts = _select_best_attempts(sizes, rates, config)
    return materialize(skew_join(rates, best_attempts, ["source"], "source"), "rates")


def _with_sampling_plan(
    docs: DataFrame, config: MixConfig, size: Column | None, plan_col: str
) -> DataFrame:
    """Add the struct `plan_col` with the `source_rates` fields and the document's `copies`."""
    rates = source_rates(docs, config, size).select(
        "source", struct("*").alias(plan_col)
    )
    plan = col(plan_col)
    copies = _sample_copy_count(
        plan["rate"], plan["attempt"], _surrogate_key(docs, size), config
    )
    docs = skew_join(docs, rates, ["source"], "doc_id")
    return docs.withColumn(plan_col, plan.withField("copies", copies))


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add `size`, `copies`, `source_size`, `target` and `rate` columns to each document.

    Sampling uses a hash of `doc_id`, so it is deterministic, and rows with the same source and id
    get the same number of copies. Rows with a null id are hashed by `text`, or by size if `docs`
    has no `text` column. Null and empty texts have size 0 and are sampled like any other row.
    """
    plan_col = unique_column_name(docs, "plan")
    plan = {
        field: col(plan_col)[field]
        for field in ("source_size", "target", "rate", "copies")
    }
    planned = _with_sampling_plan(docs, config, size, plan_col)
    return planned.withColumns({"size": _document_size(size), **plan}).drop(plan_col)


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Resample documents according to `plan_mix`, adding a zero-based `copy` index."""
    plan_col = unique_column_name(docs, "plan")
    copies = col(plan_col)["copies"]
    indices = when(copies > 0, sequence(lit(0), copies - 1))
    return (
        _with_sampling_plan(docs, config, size, plan_col)
        .withColumn("copy", explode(indices))
        .drop(plan_col)
    )
