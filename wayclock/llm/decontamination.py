"""Remove training documents that overlap verbatim with a benchmark.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of the benchmark items is looked up by binary search, and the occurrences are extended to
maximal exact matches. The training text is never shuffled. A benchmark too large for one task is
processed in blocks, with one pass over the documents per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
*window* is an n-gram of `window` consecutive words of an item, or the whole of a shorter item.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
)

from wayclock.llm import batches
from wayclock.llm.batches import TextBuffer, WordBuffer
from wayclock.llm.joins import unique_column_name
from wayclock.llm.spans import let
from wayclock.llm.suffix_array import find_ranges, build_suffix_array
from wayclock.operators.ranking import add_exclusive_prefix_sum
from wayclock.runtime import RollingCheckpoint

OVERLAP_SCHEMA = (
    "struct<n_words: bigint, "
    "matches: array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>>"
)
_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_PUNCTUATION_NORMALIZATION = batches.make_normalization_table(
    bytes(byte for byte in range(128) if byte not in _WORD_BYTES)
)
_SENTINEL_WORD_ID = -1
_OCCURRENCE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class ContaminationConfig:
    """A document is contaminated if matched windows cover at least 1 / `one_in` of its words.

    The document shard and benchmark block sizes limit memory use and do not affect results.
    """

    window: int = 13
    one_in: int = 20
    shard_bytes: int = 2 * 2**20
    block_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items as word IDs, each terminated by `_SENTINEL_WORD_ID`, and their windows."""

    item_ids: pa.Array
    item_offsets: np.ndarray
    words: np.ndarray
    vocabulary: pa.Array
    window_starts: np.ndarray
    window_lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> Self:
        words = WordBuffer.of(
            TextBuffer.of(items["text"].combine_chunks()), _PUNCTUATION_NORMALIZATION
        )
        word_ids, vocabulary = words.numbered()
        offsets = batches.lengths_to_offsets(words.counts + 1)
        lengths = np.minimum(words.counts, window_size)
        window_counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        return cls(
            item_ids=items["item_id"].combine_chunks(),
            item_offsets=offsets,
            words=np.insert(word_ids, np.cumsum(words.counts), _SENTINEL_WORD_ID),
            vocabulary=vocabulary,
            window_starts=batches.ranges(offsets[:-1], window_counts),
            window_lengths=np.repeat(lengths, window_counts),
        )

    def in_vocabulary(self, vocabulary: pa.Array) -> np.ndarray:
        """Map `words` to IDs in another vocabulary, using `_SENTINEL_WORD_ID` for unknown words."""
        block_word_ids = (
            pc.index_in(vocabulary, self.vocabulary)
            .fill_null(_SENTINEL_WORD_ID)
            .to_numpy()
        )
        id_mapping = np.full(len(self.vocabulary) + 1, _SENTINEL_WORD_ID)
        id_mapping[block_word_ids[block_word_ids != _SENTINEL_WORD_ID]] = (
            np.flatnonzero(block_word_ids != _SENTINEL_WORD_ID)
        )
        return id_mapping[self.words]


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[_BenchmarkBlock]:
    """Yield one or more benchmark blocks, each exceeding `block_bytes` by at most one item."""
    items = benchmark.selectExpr(
        "ifnull(string(item_id), '') AS item_id", "ifnull(text, '') text"
    )
    item_bytes = octet_length("text") + octet_length("item_id") + batches.ROW_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= config.block_bytes:
        yield _BenchmarkBlock.of(items.toArrow(), config.window)
        return
    items = add_exclusive_prefix_sum(items, ["item_id", "text"], item_bytes, "offset")
    for start in range(0, total_bytes, config.block_bytes):
        in_block = col("offset").between(start, start + config.block_bytes - 1)
        yield _BenchmarkBlock.of(items.filter(in_block).toArrow(), config.window)


def _maximal_matches(
    train_ids: np.ndarray, test_ids: np.ndarray, block: _BenchmarkBlock
) -> np.ndarray:
    """Return the training offset, test offset and length of each maximal exact match."""
    suffix_array = build_suffix_array(train_ids)
    low, high = find_ranges(
        train_ids, suffix_array, test_ids, block.window_starts, block.window_lengths
    )
    seed_matches = [np.empty((3, 0), np.int64)]
    counts = high - low
    for batch in batches.slice_by_size(counts, _OCCURRENCE_BATCH_SIZE):
        train_pos = suffix_array[batches.ranges(low[batch], counts[batch])]
        test_pos = np.repeat(block.window_starts[batch], counts[batch])
        lengths = np.repeat(block.window_lengths[batch], counts[batch])
        seed_matches.append(
            np.stack([train_pos, test_pos, lengths])[
                :, train_ids[train_pos - 1] != test_ids[test_pos - 1]
            ]
        )
    train_pos, test_pos, lengths = matches = np.concatenate(seed_matches, axis=1)
    active = np.arange(len(train_pos))
    while len(active):
        offsets = lengths[active]
        active = active[
            train_ids[train_pos[active] + offsets]
            == test_ids[test_pos[active] + offsets]
        ]
        lengths[active] += 1
    return matches[:, np.argsort(train_pos)]


def _search_shard(texts: pa.Array, block: _BenchmarkBlock) -> pa.StructArray:
    words = WordBuffer.of(TextBuffer.of(texts), _PUNCTUATION_NORMALIZATION)
    word_ids, vocabulary = words.numbered()
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    train_ids = np.insert(
        word_ids, np.cumsum(words.counts), len(vocabulary) + np.arange(len(texts))
    )
    train_pos, test_pos, lengths = _maximal_matches(
        train_ids, block.in_vocabulary(vocabulary), block
    )

    doc_offsets = batches.lengths_to_offsets(words.counts + 1)
    doc_indices = np.searchsorted(doc_offsets, train_pos, "right") - 1
    item_indices = np.searchsorted(block.item_offsets, test_pos, "right") - 1
    matches = batches.list_of_structs(
        np.bincount(doc_indices, minlength=len(texts)),
        start=train_pos - doc_offsets[doc_indices],
        length=lengths,
        item_id=block.item_ids.take(item_indices),
        item_start=test_pos - block.item_offsets[item_indices],
    )
    return pa.StructArray.from_arrays([words.counts, matches], ["n_words", "matches"])


def _search_block(block: _BenchmarkBlock, shard_bytes: int) -> Column:
    @arrow_udf(OVERLAP_SCHEMA)
    def overlap_with_benchmark(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_batches:
            for shard in batches.pieces(batch, shard_bytes):
                yield _search_shard(batch[shard], block)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on the result.
    return overlap_with_benchmark.asNondeterministic()("text")


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig, overlap_col: str
) -> DataFrame:
    """Add `overlap_col`, an `OVERLAP_SCHEMA` struct with the matches from all benchmark blocks."""
    blocks = _iter_benchmark_blocks(benchmark, config)
    docs = docs.withColumn(overlap_col, _search_block(next(blocks), config.shard_bytes))
    checkpoint = RollingCheckpoint(docs.sparkSession, "overlap")
    for block in blocks:
        block_matches = _search_block(block, config.shard_bytes)["matches"]
        merged = col(overlap_col).withField(
            "matches", concat(col(overlap_col)["matches"], block_matches)
        )
        docs = checkpoint.advance(docs).withColumn(overlap_col, merged)
    return docs


def _count_covered_words(matches: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(match["start"] + match["length"], acc["reach"])
        return make_state(
            acc["covered"] + end - greatest(match["start"], acc["reach"]), end
        )

    return aggregate(sort_array(matches), make_state(lit(0), lit(0)), merge_match)[
        "covered"
    ]


def _is_contaminated(overlap: Column, config: ContaminationConfig) -> Column:
    return let(
        _count_covered_words(overlap["matches"]),
        lambda n_covered: (n_covered > 0)
        & (config.one_in * n_covered >= overlap["n_words"]),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add columns describing the overlap of each `text` with `benchmark` (`item_id`, `text`).

    - `matches`: maximal exact matches containing a window, sorted by `start`. Offsets are in words.
    - `n_words`, `n_hit`: the total word count and the number of words covered by a match.
    - `item_ids`: the distinct IDs of the matched items, as sorted strings. A null ID becomes "".
    - `contaminated`: whether the overlap meets the threshold in `config`.

    Null or empty documents and items have no words and match nothing. Texts are never truncated,
    and duplicate rows each get their own result.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap = col(overlap_col)
    columns = {
        "matches": sort_array(overlap["matches"]),
        "n_words": overlap["n_words"],
        "n_hit": _count_covered_words(overlap["matches"]),
        "item_ids": sort_array(array_distinct(overlap["matches"]["item_id"])),
        "contaminated": _is_contaminated(overlap, config),
    }
    return (
        _with_overlap(docs, benchmark, config, overlap_col)
        .withColumns(columns)
        .drop(overlap_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving the input columns."""
    overlap_col = unique_column_name(docs, "overlap")
    docs_with_overlap = _with_overlap(docs, benchmark, config, overlap_col)
    return docs_with_overlap.filter(~_is_contaminated(col(overlap_col), config)).drop(
        overlap_col
    )


def longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each matched item's longest match and its location, from `find_contamination` output.

    Ties are broken by lowest `doc_id`, then earliest offset. `n_matches` counts all of the item's
    matches in the corpus.
    """
    matches = contamination.select("doc_id", inline("matches"))
    longest = F.min(struct(-col("length"), "doc_id", "start", "item_start", "length"))
    per_item = matches.groupBy("item_id").agg(
        longest.alias("best"), count("*").alias("n_matches")
    )
    match_cols = (
        f"best.{field}" for field in ("length", "item_start", "doc_id", "start")
    )
    return per_item.select("item_id", *match_cols, "n_matches")
