"""Line-level features for the quality classifier. None depends on a language's vocabulary."""

import string

import numpy as np
import pyarrow as pa

from wayclock.llm import batches
from wayclock.llm.batches import TextBuffer, WordBuffer

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(set(string.punctuation) - set(_SENTENCE_PUNCTUATION + "!?")),
}
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, chars in enumerate(_CHAR_CLASSES.values(), 1) if chr(byte) in chars),
        0,
    )
    for byte in range(256)
)
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)
_BASE_FEATURES = (
    *_CHAR_CLASSES,
    *_WORD_RATIO_FEATURES,
    "log_length",
    "share_of_text",
    "is_blank",
)
FEATURES = (
    *_BASE_FEATURES,
    *(f"{side}_{name}" for side in ("previous", "next") for name in _BASE_FEATURES),
)

# Smoothing terms added to ratio denominators, since ratios are noisy on short lines.
_PRIOR_BYTES, _PRIOR_WORDS = 12, 2
# Long lines need less context. Neighbour weights decay with this half-life, in characters.
_CONTEXT_LENGTH = 30
_PHRASE_WORDS = 4
_HASH_MULTIPLIER = 0x5851F42D4C957F2D


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def _compute_word_ratios(
    lines: TextBuffer, line_to_doc: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the `_WORD_RATIO_FEATURES` values and the word count of each line."""
    words = WordBuffer.of(lines, batches.WHITESPACE_NORMALIZATION)
    word_ids, _ = words.numbered()
    word_to_line = batches.parent_indices(words.counts)
    lengths = np.diff(words.offsets) - 1
    line_word_keys = word_to_line << 32 | word_ids
    word_to_doc = line_to_doc[word_to_line]

    last_offset = _PHRASE_WORDS - 1
    starts = np.flatnonzero(word_to_doc[last_offset:] == word_to_doc[:-last_offset])
    ngram_hashes = word_to_doc[starts]
    for offset in range(_PHRASE_WORDS):
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + word_ids[starts + offset]

    repeats_previous = np.diff(line_word_keys, prepend=-1) == 0
    selectors = (
        lengths <= 3,
        lengths >= 10,
        repeats_previous,
        _is_duplicated(line_word_keys),
        starts[_is_duplicated(ngram_hashes)],
    )
    counts = (
        np.bincount(word_to_line[selector], minlength=len(line_to_doc))
        for selector in selectors
    )
    return [count / (words.counts + _PRIOR_WORDS) for count in counts], words.counts


def _with_context_features(
    base_features: np.ndarray, lengths: np.ndarray, line_to_doc: np.ndarray
) -> np.ndarray:
    """Append weighted feature deltas for the previous and next lines; 0 at document boundaries."""
    deltas = np.pad(
        np.diff(base_features, axis=0) * (np.diff(line_to_doc) == 0)[:, None],
        [(1, 1), (0, 0)],
    )
    weight = np.exp2(-lengths / _CONTEXT_LENGTH)[:, None]
    return np.hstack([base_features, -deltas[:-1] * weight, deltas[1:] * weight])


def extract_line_features(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of `FEATURES` per line, the line lengths, and each text's line count.

    Lengths are in code points and include the line terminator. A null or empty text is treated as
    one blank line.
    """
    texts = TextBuffer.of(batch)
    lines = texts.lines()
    line_counts = np.diff(np.searchsorted(lines.offsets, texts.offsets))

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), lines.offsets))

    data = np.frombuffer(lines.data, np.uint8)
    classes = lines.translated(_BYTE_TO_CLASS)
    lengths = np.diff(lines.offsets) - count_per_line(data >> 6 == 0b10)
    char_ratios = [
        count_per_line(classes == n + 1) / (lengths + _PRIOR_BYTES)
        for n in range(len(_CHAR_CLASSES))
    ]
    line_to_doc = batches.parent_indices(line_counts)
    word_ratios, word_counts = _compute_word_ratios(lines, line_to_doc)
    length_features = (
        np.log(lengths),
        lengths / np.bincount(line_to_doc, lengths)[line_to_doc],
    )
    base_features = np.column_stack(
        [*char_ratios, *word_ratios, *length_features, word_counts == 0]
    )
    return (
        _with_context_features(base_features, lengths, line_to_doc),
        lengths,
        line_counts,
    )
