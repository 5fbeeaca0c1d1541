import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    lower_ascii,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    rows_of,
    run_sql,
    create_df,
)
from wayclock.llm import queries, queries_sql
from wayclock.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from wayclock.llm.suffix_array import build_suffix_array

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_matches(
    words: list[str], items: list[tuple], window: int
) -> tuple[set, set]:
    matched_positions, item_ids = set(), set()
    for item_id, text in items:
        item_words = tokenize_words(text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[n : n + width])
            for n in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add("" if item_id is None else str(item_id))
    return matched_positions, item_ids


@settings(deadline=None)
@given(st.lists(st.integers(0, 2)), st.integers(1, 40), st.sampled_from([3, 2**40]))
def test_suffixes_are_sorted(pattern, repeats, sentinel):
    symbols = [*pattern * repeats, sentinel]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 1500}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice(" _\n,") for _ in range(n_words)
        )

    items = [
        *enumerate(
            [
                *(make_text(n) for n in (3, 4, 5, 9, 20, 20, 30)),
                *EDGE_CASE_TEXTS,
                "b " * 40,
            ]
        )
    ]
    items += [items[3], (3, make_text(8)), (None, make_text(6))]
    texts = [
        *(make_text(rng.randrange(60)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        "b " * 200,
    ]
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    config = ContaminationConfig(window=5, one_in=4, **sizes)
    actual = rows_of(find_contamination(documents(spark, texts), benchmark, config))
    assert len(actual) == len(texts)
    assert {row["contaminated"] for row in actual} == {True, False}
    for row in actual:
        words = tokenize_words(row["text"])
        matched_positions, item_ids = brute_force_matches(words, items, 5)
        assert (row["n_words"], row["n_hit"]) == (len(words), len(matched_positions))
        assert row["item_ids"] == sorted(item_ids)
        assert row["contaminated"] == (0 < len(matched_positions) >= len(words) / 4)


def test_drops_at_five_percent_overlap_and_reports_match_offsets(spark):
    item_words = generate_text(1, 30).split()
    texts = [
        f"{generate_text(2, 247)} {' '.join(item_words[4:17]).upper()}",
        f"{generate_text(2, 248)} {' '.join(item_words[4:17])}",
        " ".join(item_words[:12]),
        " ".join(item_words[12:24]),
        f"{generate_text(3, 400_000)} {', '.join(item_words[2:])} end",
    ]
    docs = documents(spark, texts)
    benchmark = create_df(spark, [(7, " ".join(item_words))], BENCHMARK_SCHEMA)
    assert collect_column(drop_contaminated(docs, benchmark), "doc_id") == [1, 2, 3, 4]
    expected = {
        "item_id": "7",
        "length": 28,
        "item_start": 2,
        "doc_id": 4,
        "start": 400_000,
    }
    actual = longest_matches(find_contamination(docs, benchmark))
    assert_same_rows(actual, [{**expected, "n_matches": 3}])


def test_empty_benchmark_drops_no_documents(spark):
    clean_docs = drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_column(clean_docs, "text") == EDGE_CASE_TEXTS


def test_benchmark_overlap_matches_sql_reference(spark, sample_folder):
    actual = queries.benchmark_overlap(spark, sample_folder).toArrow()
    assert any(actual["n_hit"].to_pylist())
    assert_same_table(actual, run_sql(sample_folder, queries_sql.BENCHMARK_OVERLAP))
