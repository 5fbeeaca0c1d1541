"""Group near-duplicates by computing the connected components of their similarity graph."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from wayclock.llm.bloom import bloom_might_contain
from wayclock.llm.joins import HotKeys, skew_join, unique_column_name
from wayclock.runtime import RollingCheckpoint, materialize


class UnionFind:
    """Tracks connected components within a task, so the task need not emit every edge."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of node indices in `left` and `right`."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def lowest_nodes(self) -> np.ndarray:
        """Return the minimum node ID in each node's component."""
        min_nodes = self.nodes.copy()
        np.minimum.at(min_nodes, self.roots, self.nodes)
        return min_nodes[self.roots]


def find_roots(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to its component's minimum node, `root`.

    Root nodes have no output row. Each iteration makes a node's minimum neighbour its parent,
    points the node at its grandparent, and moves its other edges to the parents (Liu and Tarjan,
    2019), so long chains converge quickly. Each iteration is checkpointed to shared scratch space.
    """

    def canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        endpoints = greatest(src_col, dst_col).alias("high"), least(
            src_col, dst_col
        ).alias("low")
        without_self_loops = df.filter(col(src_col) != col(dst_col))
        return without_self_loops.groupBy(*endpoints).agg(F.max("moved").alias("moved"))

    spark = edges.sparkSession
    edge_checkpoint = RollingCheckpoint(spark, "links")
    parent_checkpoint = RollingCheckpoint(spark, "parents")
    edges = canonicalize_edges(edges.withColumn("moved", lit(True)), "node", "other")
    while True:
        progress = Observation()
        edges = edge_checkpoint.advance(
            edges.observe(progress, count_if("moved").alias("moved"))
        )
        if not progress.get["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
        parents = parent_checkpoint.advance(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        hot_keys = HotKeys(
            edges.selectExpr("explode(array(high, low)) AS node"), ["node"]
        )
        edges = skew_join(edges, parents, ["high"], "low", hot=hot_keys)
        edges = skew_join(
            edges, parents.toDF("low", "above_low"), ["low"], "high", hot=hot_keys
        )
        updated_edges = edges.selectExpr(
            "if(low = parent, high, parent) AS one",
            "coalesce(above_low, low) AS other",
            "low != parent OR above_low IS NOT NULL AS moved",
        )
        edges = canonicalize_edges(updated_edges, "one", "other")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component."""
    with_roots = nodes.join(find_roots(edges), "node", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "node")), "rooted"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(with_roots, component_ids, ["root"], "node").drop(
        "root", "first_id"
    )


def deduplicate_by_group(
    df: DataFrame,
    group_fn: Callable[[DataFrame], DataFrame],
    id_col: str,
    content_col: str,
) -> DataFrame:
    """Deduplicate `df`, returning the rows that `group_fn` marks as `kept`.

    `group_fn` receives a composite key in `id_col` that sorts nulls last and ends in a hash of
    `content_col`, which distinguishes rows with duplicate or null IDs. Exact duplicates are kept
    once. Only rows that match a Bloom filter are joined, so most content is not shuffled.
    """
    key_col = unique_column_name(df, "identity")
    composite_key = struct(
        isnull(id_col).alias("missing"), id_col, xxhash64(content_col).alias("hash")
    )
    grouped = group_fn(df.withColumn(id_col, composite_key)).groupBy(
        col(id_col).alias(key_col)
    )
    key_stats = grouped.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    duplicate_keys = materialize(key_stats.filter("NOT kept OR rows > 1"), "affected")

    is_candidate = bloom_might_contain(
        duplicate_keys.select(f"{key_col}.{id_col}"), id_col
    )
    candidates = df.filter(is_candidate).withColumn(key_col, composite_key)
    # Drop exact duplicates first to avoid hot keys in the join.
    if not duplicate_keys.filter("rows > 1").isEmpty():
        candidates = candidates.dropDuplicates([key_col, content_col])
    deduplicated = candidates.join(
        duplicate_keys.filter("NOT kept"), key_col, "anti"
    ).drop(key_col)
    return df.filter(~is_candidate).union(deduplicated)
