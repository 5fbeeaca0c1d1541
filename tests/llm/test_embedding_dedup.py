import math

import numpy as np
import pyarrow as pa

from tests.llm.support import collect_column, reference_components
from tests.support import assert_same_rows, assert_same_table, run_sql, create_df
from wayclock.llm import queries, queries_sql
from wayclock.llm.embedding_dedup import (
    _TileComparison,
    _SearchParams,
    drop_similar_vectors,
    group_similar_vectors,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_links_near_similarity_threshold_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 24)) * 0.85 ** np.arange(24)
    vectors = centres[rng.integers(60, size=900)] + rng.normal(size=(900, 24)) * 0.13
    vectors = np.concatenate([vectors, np.tile(vectors[5], (450, 1))])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        {
            "vec_id": n,
            "n_links": int(adjacency[n].sum()) - 1,
            "component_id": root,
            "kept": n == root,
        }
        for n, root in component_ids.items()
    ]
    assert 50 < len(set(component_ids.values())) < 800
    df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert_same_rows(group_similar_vectors(df, tile_values=24 * 50), expected)


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    collinear = [[1.0, 2.0], [1e300, 2e300], [1e-300, 2e-300]]
    rows = [*enumerate([*invalid, *invalid, *collinear, [1.0, 2.0, 0.0], [-1.0, -2.0]])]
    df = create_df(spark, [*rows, rows[12], (None, [2.0, 4.0])], EMBEDDINGS_SCHEMA)
    expected = [(n, 0, n, True) for n in (*range(12), 15, 16)]
    expected += [(n, 4, 12, n == 12) for n in (12, 12, 13, 14, None)]
    actual = map(tuple, group_similar_vectors(df).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert collect_column(drop_similar_vectors(df), "vec_id", "vec_id") == [
        *range(13),
        15,
        16,
    ]


def test_groups_high_dimensional_duplicates_without_increasing_search_dimension(spark):
    long_vector = [0.5] * 200_000
    df = create_df(
        spark,
        enumerate([long_vector, [1.0, 2.0], [2.0, 4.0], long_vector]),
        EMBEDDINGS_SCHEMA,
    )
    actual = sorted(group_similar_vectors(df).drop("kept").collect())
    assert actual == [(0, 1, 0), (1, 1, 1), (2, 1, 1), (3, 1, 0)]


def test_groups_only_vectors_of_equal_dimension(spark):
    rng = np.random.default_rng(1)
    vectors = []
    for dim, count in ((3, 40), (8, 150), (30, 40), (200_000, 4)):
        centres = rng.normal(size=(2, dim))
        vectors += list(
            centres[np.arange(count) % 2] + 0.32 * rng.normal(size=(count, dim))
        )
    unit_vectors = [vector / np.linalg.norm(vector) for vector in vectors]
    adjacency = np.array(
        [
            [len(a) == len(b) and a @ b >= 0.9 for a in unit_vectors]
            for b in unit_vectors
        ]
    )
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [(n, adjacency[n].sum() - 1, root) for n, root in component_ids.items()]
    assert expected[-1] == (233, 1, 231)
    df = create_df(
        spark, enumerate(vector.tolist() for vector in vectors), EMBEDDINGS_SCHEMA
    )
    assert (
        sorted(group_similar_vectors(df, tile_values=400).drop("kept").collect())
        == expected
    )


def test_vectors_with_duplicate_or_null_ids_are_evaluated_individually(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [0.0, 1.0])]
    rows += [(None, [0.0, 2.0]), (None, [-1.0, 0.0]), (None, [-1.0, 0.0])]
    actual = map(
        tuple, drop_similar_vectors(create_df(spark, rows, EMBEDDINGS_SCHEMA)).collect()
    )
    assert sorted(actual, key=repr) == [rows[0], rows[2], rows[4]]


def test_prunes_dissimilar_vectors_by_leading_dimensions():
    vectors = pa.array(np.random.default_rng(0).normal(size=(100, 64)).tolist())
    comparison = _TileComparison(vectors, _SearchParams(np.eye(64), (36, 50), 0.9))
    comparison.exact = None
    assert [
        len(side) for side in comparison.links(np.arange(50), np.arange(50, 100))
    ] == [0, 0]


def test_embedding_groups_matches_sql_reference(spark, sample_folder):
    actual = queries.embedding_groups(spark, sample_folder).toArrow()
    assert_same_table(actual, run_sql(sample_folder, queries_sql.EMBEDDING_GROUPS))
