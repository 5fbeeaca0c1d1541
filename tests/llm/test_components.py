import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import reference_components, get_physical_plan
from tests.support import session_settings, create_df
from wayclock.llm import bloom
from wayclock.llm.components import UnionFind, find_roots, deduplicate_by_group
from wayclock.llm.joins import skew_join


def random_edges(seed: int, nodes: range, count: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)]


@pytest.mark.parametrize("seed", range(5))
def test_union_find_returns_min_node_per_component(seed):
    nodes = np.random.default_rng(seed).permutation(200)
    edges = random_edges(seed, range(200), 120)
    union_find = UnionFind(nodes)
    for batch in np.array_split(np.array(edges), 3):
        union_find.link(*batch.T)
    expected = reference_components(nodes, [(nodes[a], nodes[b]) for a, b in edges])
    assert dict(zip(nodes, union_find.lowest_nodes())) == expected


def test_find_roots_on_chain_star_and_random_graphs(spark):
    chain = list(pairwise(range(-70, 0)))
    star = [(1999, leaf) for leaf in range(1000, 1999)]
    edges = [*chain, *star, *random_edges(0, range(80), 70), (500, 500)]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_roots(create_df(spark, edges, "node bigint, other bigint"))
    assert sorted(roots.collect()) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_skew_join_spreads_hot_key_across_partitions_without_aqe(spark):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key", "1 AS _key"
    )
    lookup = create_df(spark, [(None, "hot"), (1, "one")], "key bigint, name string")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        joined = skew_join(df, lookup, ["key"], "id")
        partition_counts = (
            joined.groupBy(spark_partition_id()).agg(F.count("name")).collect()
        )
        assert dict(joined.groupBy("name").count().collect()) == {
            "hot": 3000,
            "one": 1,
            None: 5999,
        }
    assert joined.columns == ["id", "key", "_key", "name"]
    assert max(count for _, count in partition_counts) < 1000


def test_skew_join_skips_salting_for_broadcast_lookup(spark):
    df = spark.range(9000).selectExpr("id", "id % 2 AS key")
    lookup = create_df(spark, [(1, "odd")], "key bigint, name string")
    plan = get_physical_plan(skew_join(df, lookup, ["key"], "id"))
    assert "BroadcastHashJoin" in plan and "Generate" not in plan


@pytest.mark.parametrize(
    ("filter_words", "most_suspects"), [(2**22, 1100), (1, 10_000)]
)
def test_dedup_is_exact_despite_bloom_false_positives(
    spark, monkeypatch, filter_words, most_suspects
):
    monkeypatch.setattr(bloom, "MAX_FILTER_WORDS", filter_words)
    df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS id", "'a' AS text", "id % 10 > 0 kept"
    )
    candidates = df.filter(bloom.bloom_might_contain(df.filter("NOT kept"), "id"))
    assert 1000 <= candidates.count() <= most_suspects
    deduplicated = deduplicate_by_group(df, lambda marked: marked, "id", "text")
    assert deduplicated.groupBy("kept").count().collect() == [(True, 9000)]
