"""Process Arrow text batches as flat NumPy arrays, in chunks that bound per-task memory."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 128
SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. Oversized items get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pieces(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about `limit` bytes without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, limit
    )


def make_normalization_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases ASCII and maps `separators` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_NORMALIZATION = make_normalization_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of newline-terminated UTF-8 texts. Nulls are treated as empty strings."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*values, b""]),
            lengths_to_offsets([len(value) + 1 for value in values]),
        )

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def lines(self) -> Self:
        """Return a buffer over the same bytes with one entry per line."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n")) + 1
        return TextBuffer(self.data, np.concatenate([[0], ends]))


@dataclass(frozen=True)
class WordBuffer:
    """A contiguous buffer of space-terminated words, with the word count of each text."""

    data: bytes
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, table: bytes) -> Self:
        """Normalize `texts` with a `table` from `make_normalization_table` and split on spaces."""
        normalized = texts.translated(table)
        in_word = normalized != SPACE
        is_boundary = np.diff(in_word, prepend=False)
        starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        counts = np.diff(np.searchsorted(starts, texts.offsets))
        return cls(
            normalized[in_word | is_boundary].tobytes(),
            lengths_to_offsets(ends - starts + 1),
            counts,
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def list_of_structs(
    counts: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group the flat `fields` arrays, in order, into lists of `counts[i]` structs."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), structs
    )
