import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    reference_components,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, create_df
from wayclock.llm import hamming_join, queries
from wayclock.llm.simhash import drop_similar_texts, fingerprint


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)


def generate_clustered_fingerprints(count: int, max_flips: int) -> np.ndarray:
    """Generate distinct fingerprints, mostly by flipping up to `max_flips` bits of an earlier one."""
    rng = random.Random(max_flips)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(1, 9)),
        "A b  C\nd e " * 9,
        generate_text(0, 250_000),
    ]
    fingerprints = collect_column(
        documents(spark, texts).withColumn("bits", fingerprint("text")), "bits"
    )
    assert [bits % 2**64 for bits in fingerprints] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "distance, task_leaves", [(0, 9999), (4, 9999), (4, 60), (9, 9999)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_leaves):
    fingerprints = generate_clustered_fingerprints(1500, distance + 2)
    nodes_df = create_df(spark, zip(fingerprints.tolist()), "node bigint")
    edges = hamming_join.find_hamming_edges(nodes_df, distance, task_leaves).collect()
    expected = reference_components(
        fingerprints.tolist(),
        fingerprints[brute_force_close_pairs(fingerprints, distance)].tolist(),
    )
    assert reference_components(fingerprints.tolist(), edges) == expected


def test_skewed_key_range_is_split_to_task_size_limit(spark):
    nodes_df = spark.range(600).selectExpr("shiftleft(id, 42) AS node")
    leaves_df = hamming_join._rotated_keys(nodes_df, 4).filter("rotation = 0")
    levels = hamming_join._task_sized_pairs(leaves_df, 12, 4, task_leaves=50)
    task_sizes = [
        row["count"]
        for level_df in levels
        for row in level_df.groupBy("left", "right").count().collect()
    ]
    assert 0 < max(task_sizes) <= 50


def test_deduplication_keeps_lowest_id_per_group(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (9, long_text),
        (5, f"{long_text} more"),
        (7, long_text.upper()),
        (None, long_text),
        (3, None),
        (4, " "),
    ]
    rows += [(2, "alone")] * 2 + [
        (n, "a large group of copies") for n in range(10, 2000)
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn("kept", lit("mine"))
    assert sorted(drop_similar_texts(docs_df).collect()) == [
        (2, "alone", "mine"),
        (3, None, "mine"),
        (5, f"{long_text} more", "mine"),
        (10, "a large group of copies", "mine"),
    ]


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    first, second, third, fourth = (generate_text(n, 50) for n in range(4))
    rows = [(1, first), (2, first.upper()), (2, second), (2, second.upper())]
    rows += [
        (None, first),
        (None, third),
        (None, third.upper()),
        (None, fourth),
        (None, fourth),
    ]
    deduplicated = drop_similar_texts(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).collect()
    expected = [(first, 1), (second, 2), (third, None), (fourth, None)]
    assert Counter((text.lower(), doc_id) for doc_id, text in deduplicated) == Counter(
        expected
    )


def test_report_matches_brute_force(spark, sample_folder):
    docs = read_sample_rows(sample_folder, "documents")
    ids = np.array([doc["doc_id"] for doc in docs])
    fingerprints = np.array(
        [reference_fingerprint(doc["text"]) for doc in docs], np.uint64
    )
    component_ids = reference_components(
        ids.tolist(), ids[brute_force_close_pairs(fingerprints, 4)].tolist()
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{bits:016x}",
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for (doc_id, component_id), bits in zip(
            component_ids.items(), fingerprints.tolist()
        )
    ]
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.simhash_groups(spark, sample_folder), expected)
