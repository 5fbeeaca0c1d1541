import os
import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    read_sample_rows,
)
from tests.support import rows_of, create_df
from wayclock.llm import queries
from wayclock.llm.token_counts import (
    Vocabulary,
    count_tokens,
    join_fields,
    sentence_sections,
)

SECTIONED_TEXT_SCHEMA = "text string, sections array<struct<start: int, end: int>>"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def token_spans():
    """Return a function giving token character ranges, using a reference library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: [range(*span) for span in tokenizer.encode(text or "").offsets]


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_token_attribution_matches_brute_force(spark, vocabulary, token_spans, rule):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "Unbelievable tokenisation<|endoftext|> 日本語 it's",
        f"a{' ' * 131}b\n\n",
    ]
    offsets = [None, *range(-2, 45)]
    rows = [
        (
            text,
            [(rng.choice(offsets), rng.choice(offsets)) for _ in range(section_count)]
            or None,
        )
        for text in texts
        for section_count in range(8)
    ]
    counts_df = count_tokens(
        create_df(spark, rows, SECTIONED_TEXT_SCHEMA), col("sections"), vocabulary, rule
    )
    for row in rows_of(counts_df):
        tokens = token_spans(row["text"])
        bounds = [tuple(section.values()) for section in row["sections"] or []]
        sections = [range(0) if None in pair else range(*pair) for pair in bounds]
        boundaries = [
            offset
            for section in sections
            if section
            for offset in (section.start, section.stop)
        ]
        anchors = [
            t[{"first": 0, "middle": len(t) // 2, "last": -1}[rule]] for t in tokens
        ]
        assert row["n_tokens"] == len(tokens)
        assert row["section_tokens"] == [
            sum(a in section for a in anchors) for section in sections
        ]
        assert row["n_outside"] == sum(
            all(a not in s for s in sections) for a in anchors
        )
        assert row["n_crossing"] == sum(
            any(boundary in t[1:] for boundary in boundaries) for t in tokens
        )


def test_token_with_leading_space_is_attributed_to_field_containing_its_word(
    spark, vocabulary
):
    records_df = create_df(
        spark, [("Say it", "Hello world"), (None, "Hello")], "ask string, a string"
    )
    concatenated_df = join_fields(records_df, ["ask", "a"], " ")
    counts_df = count_tokens(concatenated_df, col("sections"), vocabulary)
    assert sorted(
        counts_df.select("text", "section_tokens", "n_crossing").collect()
    ) == [
        (" Hello", [0, 1], 1),
        ("Say it Hello world", [2, 2], 1),
    ]


def test_counts_very_long_texts_without_truncation(spark, vocabulary):
    docs_df = documents(spark, ["Go on. " * 100_000, " " * 1_500_000 + "x"])
    counts_df = count_tokens(docs_df, sentence_sections("text"), vocabulary)
    assert collect_column(counts_df, "section_tokens") == [
        [3] * 99_999 + [4],
        [1_500_000],
    ]


def test_sentence_token_counts_sum_to_document_total(spark, sample_folder, token_spans):
    report = rows_of(queries.sentence_token_counts(spark, sample_folder))
    docs = read_sample_rows(sample_folder, "documents")
    expected = {doc["doc_id"]: len(token_spans(doc["text"])) for doc in docs}
    assert {row["doc_id"]: row["n_tokens"] for row in report} == expected
    assert {row["doc_id"]: sum(row["section_tokens"]) for row in report} == expected
