import re
from itertools import accumulate

from pyspark.sql.functions import col, format_string

from tests.llm.support import collect_column, documents
from tests.support import create_df
from wayclock.llm.spans import (
    extract_span_texts,
    find_regex_spans,
    offsets_of,
    replace_spans,
)


def test_offsets_cross_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 256, 1000)]
    df = create_df(spark, enumerate(arrays), "doc_id int, lengths array<int>")
    actual = collect_column(
        df.withColumn("offsets", offsets_of(col("lengths"))), "offsets"
    )
    assert actual == [list(accumulate(values, initial=0)) for values in arrays]


def test_finds_and_extracts_matches_by_code_point(spark):
    texts = [None, "", "none", "7", "12😀345\n6", "😀é 42\n" * 9000]
    spans_df = documents(spark, texts).withColumn(
        "found", find_regex_spans(col("text"), "[0-9]+")
    )
    spans_df = spans_df.withColumn("cut", extract_span_texts(col("text"), col("found")))
    matches_per_text = [list(re.finditer("[0-9]+", text or "")) for text in texts]
    assert collect_column(spans_df, "found") == [
        [{"start": m.start(), "end": m.end(), "value": m[0]} for m in matches]
        for matches in matches_per_text
    ]
    assert collect_column(spans_df, "cut") == [
        [m[0] for m in matches] for matches in matches_per_text
    ]


def test_overlapping_spans_are_fully_replaced(spark):
    spans_per_doc = [
        [],
        [(0, 10)],
        [(1, 3), (3, 4)],
        [(1, 6), (2, 3), (4, 8)],
        [(0, 1), (9, 10)],
    ]
    rows = [(doc_id, "0123456789", spans) for doc_id, spans in enumerate(spans_per_doc)]
    df = create_df(
        spark, rows, "doc_id int, text string, at array<struct<start int, end int>>"
    )
    replaced_text = replace_spans(
        col("text"), col("at"), lambda _, length: format_string("<%d>", length)
    )
    assert collect_column(df.withColumn("text", replaced_text), "text") == [
        "0123456789",
        "<10>",
        "0<2><1>456789",
        "0<5><2>89",
        "<1>12345678<1>",
    ]
