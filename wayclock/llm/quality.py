"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A document's score is the length-weighted mean of its lines' marginal probabilities of being good,
i.e. the expected fraction of good text. Features are derived from the text only. The model is
trained on a bounded sample of labelled documents, and scoring requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    lit,
    regexp_count,
    xxhash64,
    zeroifnull,
)

from wayclock.llm import batches
from wayclock.llm.crf import LinearChainCRF
from wayclock.llm.line_features import FEATURES, extract_line_features
from wayclock.runtime import materialize

QUALITY_THRESHOLD = 0.7
MAX_SAMPLE_DOCUMENTS = 5_000
MAX_SAMPLE_LINES = 100_000
_PASSAGE_LINES = 2

_SCORES_SCHEMA = "struct<score: double, lines: array<struct<length: long, score: double, good: boolean>>>"
# Without training data, accept all texts: every line is good with probability 0.88.
_FALLBACK_MODEL = LinearChainCRF(np.zeros(len(FEATURES)), bias=2.0, change_cost=0.0)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Sample labelled texts in hash (`draw`) order, within the document and line limits."""
    labels = labels.filter("doc_id IS NOT NULL AND int(quality) IN (0, 1)")
    labels = labels.selectExpr("doc_id", "int(quality) AS quality").distinct()
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "quality").limit(max_documents)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.selectExpr(
        "xxhash64(text, quality) AS draw", "text", "quality"
    ).distinct()
    examples = materialize(examples, "quality-sample")

    line_count = zeroifnull(regexp_count("text", lit("\n"))) + 1
    sizes = examples.select("draw", line_count).orderBy("draw").take(max_documents)
    selected_hashes = ["NULL"]
    for example_hash, n_lines in sizes:
        if n_lines <= max_lines:
            selected_hashes.append(f"{example_hash}L")
            max_lines -= n_lines
    return examples.filter(f"draw IN ({', '.join(selected_hashes)})")


def _splice_passages(line_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Randomly pair passages into chains, returning the line indices and chain lengths."""
    starts = np.flatnonzero(batches.ranges(0, line_counts) % _PASSAGE_LINES == 0)
    passages = np.column_stack([starts, np.diff(starts, append=line_counts.sum())])
    starts, lengths = np.random.default_rng(0).permutation(passages).T
    return batches.ranges(starts, lengths), np.add.reduceat(
        lengths, range(0, len(lengths), 2)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_lines: int = MAX_SAMPLE_LINES,
) -> LinearChainCRF:
    """Train a model on `labels` (`doc_id`, `quality`), where 1 is good and 0 is bad.

    The training sample is deterministic and contains at most `max_documents` complete documents
    and `max_lines` lines. Examples are deduplicated, and rows with a null id or label are ignored.
    If there are no examples, the returned model classifies every text as good.

    Each line inherits its document's label. Short passages from different documents are chained
    so that the model also sees label transitions and learns to segment mixed-quality text.
    """

    @arrow_udf("array<double>")
    def line_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for chunk in batches.pieces(batch):
                features, _, line_counts = extract_line_features(batch[chunk])
                offsets = batches.lengths_to_offsets(
                    line_counts * len(FEATURES)
                ).astype(np.int32)
                yield pa.ListArray.from_arrays(offsets, features.ravel())

    sample = _sample_labelled_texts(docs, labels, max_documents, max_lines)
    sample = sample.select(
        "draw", "quality", line_features("text").alias("features")
    ).toArrow()
    if not len(sample):
        return _FALLBACK_MODEL
    sample = sample.sort_by("draw")
    features = sample["features"].combine_chunks()
    line_counts = features.value_lengths().to_numpy() // len(FEATURES)
    line_indices, chain_lengths = _splice_passages(line_counts)
    return LinearChainCRF.fit(
        features=features.flatten().to_numpy().reshape(-1, len(FEATURES))[line_indices],
        labels=np.repeat(sample["quality"].to_numpy().astype(float), line_counts)[
            line_indices
        ],
        lengths=chain_lengths,
    )


def _score_texts(texts: pa.Array, model: LinearChainCRF) -> pa.StructArray:
    features, lengths, line_counts = extract_line_features(texts)
    p_good = model.marginals(features, line_counts)
    doc_idx = batches.parent_indices(line_counts)
    # Round off floating-point noise, which depends on how the texts are batched.
    score = np.round(
        np.bincount(doc_idx, p_good * lengths) / np.bincount(doc_idx, lengths), 9
    )
    lines = batches.list_of_structs(
        line_counts, length=lengths, score=p_good, good=p_good >= 0.5
    )
    return pa.StructArray.from_arrays([score, lines], ["score", "lines"])


def _quality_score_column(model: LinearChainCRF) -> Column:
    @arrow_udf(_SCORES_SCHEMA)
    def score_lines(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for chunk in batches.pieces(batch):
                yield _score_texts(batch[chunk], model)

    return score_lines("text")


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add `score` (0 to 1) and `lines`, with each line's `length`, `score` and `good` label.

    A null or empty text is scored as one blank line. Texts are never truncated, and identical
    texts get identical scores.
    """
    scores = _quality_score_column(model)
    return docs.withColumns({"score": scores["score"], "lines": scores["lines"]})


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep documents that score at least `threshold`, leaving their columns unchanged."""
    return docs.filter(_quality_score_column(model)["score"] >= threshold)
