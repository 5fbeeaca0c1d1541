"""Column expressions over spans: structs with a `start` and an exclusive `end`, in code points.

Spark's `substring` and `array_append` are both linear in the size of their whole input. These
helpers process their input in blocks to avoid quadratic time on long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BLOCK_VALUES = 128
_PAGE_CHARS = 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of non-negative integers, with a leading zero."""

    def scan(block: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        return aggregate(block, F.array(initial), accumulate)

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_BLOCK_VALUES))
        return transform(starts, lambda start: F.slice(array, start, _BLOCK_VALUES))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        scans = zip_with(blocks, F.slice(scan(totals, lit(0)), 1, size(blocks)), scan)
        return flatten(
            transform(scans, lambda scanned: F.slice(scanned, 1, _BLOCK_VALUES))
        )

    return let(let(values, split_into_blocks), scan_blocks)


def offsets_of(lengths: Column) -> Column:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return running(lengths, lambda acc, length: acc + length)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return `start`, `end` and `value` for the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A null text has no matches.
    """

    def locate_matches(matches: Column) -> Column:
        def to_spans(offsets: Column) -> Column:
            def match_span(value: Column, index: Column) -> Column:
                end = offsets[index + 1]
                start = end - F.length(value)
                return struct(
                    start.alias("start"), end.alias("end"), value.alias("value")
                )

            return transform(matches, match_span)

        gaps = F.slice(split(text, pattern), 1, size(matches))
        deltas = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return when(size(matches) > 0, let(offsets_of(deltas), to_spans)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each span. A span may extend past the end of the text."""

    def extract_from_text(bounds: Column) -> Column:
        return substring(text, bounds["start"] + 1, bounds["end"] - bounds["start"])

    def extract_from_pages(pages: Column) -> Column:
        def extract_span(bounds: Column) -> Column:
            first_page, last_page = (
                floor(bounds[field] / _PAGE_CHARS) for field in ("start", "end")
            )
            page_text = array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return substring(
                page_text,
                bounds["start"] % _PAGE_CHARS + 1,
                bounds["end"] - bounds["start"],
            )

        return transform(spans, extract_span)

    pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    is_long = octet_length(text) > 4 * _PAGE_CHARS
    return when(is_long, let(pages, extract_from_pages)).otherwise(
        transform(spans, extract_from_text)
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace spans, sorted by start, with `replacement(span, width)`. A null text stays null.

    Where spans overlap, each replaces the `width` characters that no earlier span covers.
    """

    def rewrite(sorted_spans: Column) -> Column:
        def build_text(max_ends: Column) -> Column:
            def gap_span(max_end: Column, index: Column) -> Column:
                next_start = coalesce(get(sorted_spans, index)["start"], F.length(text))
                return span(max_end, greatest(max_end, next_start))

            def replace_span(bounds: Column, index: Column) -> Column:
                width = bounds["end"] - greatest(bounds["start"], max_ends[index])
                return when(width > 0, replacement(bounds, width))

            gap_texts = extract_span_texts(text, transform(max_ends, gap_span))
            pairs = zip_with(
                gap_texts,
                transform(sorted_spans, replace_span),
                lambda a, b: F.array(a, b),
            )
            return array_join(flatten(pairs), "")

        max_ends = running(sorted_spans["end"], lambda acc, end: greatest(acc, end))
        return when(size(sorted_spans) > 0, let(max_ends, build_text)).otherwise(text)

    return let(spans, rewrite)
