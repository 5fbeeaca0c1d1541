"""Detect near-duplicate documents with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the similarity
search, so any number of exact duplicates counts as one row. `hamming_join` then finds the edges
between distinct fingerprints.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from wayclock.llm import batches
from wayclock.llm.batches import TextBuffer, WordBuffer
from wayclock.llm.components import deduplicate_by_group, assign_component_ids
from wayclock.llm.hamming_join import find_hamming_edges
from wayclock.llm.joins import skew_join
from wayclock.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordBuffer.of(TextBuffer.of(texts), batches.WHITESPACE_NORMALIZATION)
    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    doc_idx = batches.parent_indices(shingle_counts)
    first_word = batches.ranges(
        batches.lengths_to_offsets(words.counts)[:-1], shingle_counts
    )
    starts = words.offsets[first_word]
    ends = words.offsets[first_word + lengths[doc_idx]] - 1
    data = words.data
    hashes = (
        xxh64_intdigest(data[a:b], HASH_SEED) for a, b in zip(starts.data, ends.data)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(doc_idx)).view(np.uint8).reshape(-1, 8)

    # Building a histogram per byte takes an eighth of the work of counting each bit.
    histograms = (
        np.bincount(256 * doc_idx + byte, minlength=256 * len(texts))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than `shingle_words` forms a single shingle, and a null text or one with no
    words hashes to 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for chunk in batches.pieces(batch):
                yield pa.array(_compute_fingerprints(batch[chunk], shingle_words))

    return simhash(text)


def group_similar_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only `doc_id`, `fingerprint`, `component_id` and `kept` for each row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, so all null and
    empty texts share one group. `component_id` is the lowest `doc_id` in the connected component,
    or null if all of its ids are null. `kept` is true if that is the row's own `doc_id`.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("node")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")), "distinct"
    )
    components = assign_component_ids(nodes, find_hamming_edges(nodes, max_distance))
    return skew_join(fingerprints, components, ["node"], "doc_id").selectExpr(
        "doc_id",
        "node AS fingerprint",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_similar_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest `doc_id` in each group.

    Columns are unchanged. Null ids sort last, and ties are broken by a hash of the text.
    """
    group_fn = partial(
        group_similar_texts, shingle_words=shingle_words, max_distance=max_distance
    )
    return deduplicate_by_group(docs, group_fn, "doc_id", "text")
