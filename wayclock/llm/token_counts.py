"""Count tokens and attribute them to the fields or sections of a document.

Counts from separately encoded sections would not sum to the document's count, because tokens merge
across section boundaries. Each document is therefore encoded once, in full. Its tokens are mapped
to character spans, which are joined to the sections by merging sorted intervals within the task.
Tokens are never exploded into rows, and no shuffle is needed.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    ifnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    zip_with,
)

from wayclock.llm import batches
from wayclock.llm.joins import unique_column_name
from wayclock.llm.spans import let, offsets_of, span

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex of the common byte-level vocabularies. Matching whitespace in blocks gives
# the same splits, but keeps very long whitespace runs from overflowing the backtracking stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"
)

# Map a token's first and last character indices to the anchor that determines its section.
BOUNDARY_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last + 1) // 2,
    "last": lambda first, last: last,
}
_COUNTS_SCHEMA = "struct<n_tokens: bigint, n_crossing: bigint, n_outside: bigint, section_tokens: array<bigint>>"
_COUNT_NAMES = ["n_tokens", "n_crossing", "n_outside", "section_tokens"]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. It is serialized with the tasks, so executors need no file."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a tiktoken rank file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = (
            line.rpartition(b" ") for line in path.read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self.encoding = tiktoken.Encoding(
            "counts",
            pat_str=vocabulary.pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def character_spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character index in the concatenated `texts`."""
        tokens = [
            self.encoding.encode_to_numpy(text, disallowed_special=()) for text in texts
        ]
        byte_offsets = batches.lengths_to_offsets(
            self.token_bytes[np.concatenate(tokens)]
        )
        utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
        byte_to_char = np.cumsum(utf8_bytes >> 6 != 0b10) - 1
        return byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions in any `[start, end)` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _count_section_tokens(
    texts: pa.Array, sections: pa.Array, encoder: _Encoder, boundary_rule: str
) -> pa.Array:
    texts = texts.fill_null("").to_pylist()
    first, last = encoder.character_spans(texts)
    anchors = BOUNDARY_RULES[boundary_rule](first, last)
    lengths = np.array([len(text) for text in texts])
    text_offsets = batches.lengths_to_offsets(lengths)

    section_counts = sections.value_lengths().fill_null(0).to_numpy()
    doc_indices = batches.parent_indices(section_counts)
    bounds = sections.flatten().flatten()
    has_bounds = pc.and_(*(bound.is_valid() for bound in bounds))
    start, end = (
        pc.if_else(has_bounds, bound, 0).to_numpy().clip(0, lengths[doc_indices])
        for bound in bounds
    )
    batch_bounds = np.stack([start, np.maximum(start, end)]) + text_offsets[doc_indices]

    start_token, end_token = np.searchsorted(anchors, batch_bounds)
    boundaries = batch_bounds[:, start < end].ravel()
    is_crossing = _coverage_mask(
        np.searchsorted(last, boundaries),
        np.searchsorted(first, boundaries),
        len(first),
    )
    is_outside = ~_coverage_mask(start_token, end_token, len(first))
    token_offsets = np.searchsorted(first, text_offsets)
    totals = (
        np.diff(batches.lengths_to_offsets(mask)[token_offsets])
        for mask in (is_crossing, is_outside)
    )
    section_tokens = pa.ListArray.from_arrays(
        batches.lengths_to_offsets(section_counts), end_token - start_token
    )
    return pa.StructArray.from_arrays(
        [np.diff(token_offsets), *totals, section_tokens], _COUNT_NAMES
    )


def _consecutive_spans(strings: Column, gap: int = 0) -> Column:
    """Return the spans of consecutive strings separated by `gap` characters."""

    def lengths_to_spans(lengths: Column) -> Column:
        starts = offsets_of(transform(lengths, lambda length: length + gap))
        starts = F.slice(starts, 1, F.size(lengths))
        return zip_with(
            starts, lengths, lambda start, length: span(start, start + length)
        )

    return let(transform(strings, lambda value: F.length(value)), lengths_to_spans)


def sentence_sections(text: Column | str) -> Column:
    """Split a text into spans, each ending after a `.`, `!`, `?` or newline and any whitespace."""
    return _consecutive_spans(
        regexp_extract_all(text, lit(r"(?s)(?=.)[^.!?\n]*+[.!?\s]*+"), 0)
    )


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Add `text`, the `fields` joined by `separator`, and their spans as `sections`.

    Null fields are treated as empty strings. Separators are not part of any section.
    """
    values = array(*(ifnull(col(field).cast("string"), lit("")) for field in fields))
    text = array_join(values, separator)
    sections = _consecutive_spans(values, len(separator))
    return records.withColumns({"text": text, "sections": sections})


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    boundary_rule: str = "middle",
) -> DataFrame:
    """Add the token counts of `text` and of `sections`, an array of spans in code points.

    - `n_tokens`: tokens in the whole text. Special token strings are encoded as ordinary text.
    - `section_tokens`: for each section, tokens whose first, middle or last character it contains,
      depending on `boundary_rule`. If there are two middle characters, the later one is used.
    - `n_crossing`: tokens that cross the start or end of a section.
    - `n_outside`: tokens not assigned to any section.

    Sections may overlap, repeat and come in any order; if they do not overlap, their counts and
    `n_outside` sum to `n_tokens`. They are clipped to the text, and those with reversed or null
    bounds are treated as empty. A null text or null `sections` array is also treated as empty.
    """
    if boundary_rule not in BOUNDARY_RULES:
        raise ValueError(f"boundary_rule must be one of {', '.join(BOUNDARY_RULES)}")

    @arrow_udf(_COUNTS_SCHEMA)
    def attribute_tokens(
        arrow_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = None
        for texts, spans in arrow_batches:
            encoder = encoder or _Encoder(vocabulary)
            for chunk in batches.pieces(texts):
                yield _count_section_tokens(
                    texts[chunk], spans[chunk], encoder, boundary_rule
                )

    bounds_col = unique_column_name(docs, "bounds")
    docs = docs.withColumn(
        bounds_col,
        transform(sections, lambda section: span(section["start"], section["end"])),
    )
    counts = attribute_tokens(make_valid_utf8("text"), bounds_col)
    return docs.withColumns({name: counts[name] for name in _COUNT_NAMES}).drop(
        bounds_col
    )
