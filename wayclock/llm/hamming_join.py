"""Match 64-bit fingerprints within a Hamming distance using a self-join of their binary trie.

Pairs of trie nodes are traversed together, and a pair is pruned as soon as the Hamming distance
between its prefixes exceeds the limit for that depth. Spark traverses the top of the trie until
each remaining pair has few enough fingerprints for one task, and tasks traverse the rest. Dense
regions of the trie keep being split, however skewed the data is.

Allowing the full distance from the root would prune almost nothing near the top. However, if the
bits are split into `max_distance + 1` blocks, then for any two matching fingerprints some rotation
of the blocks has fewer than j differences in its first j blocks, for every j (Qin and Xiao, 2018).
So there is one trie per rotation, with a limit that starts at zero and grows by one per block.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
)

from wayclock.llm.components import UnionFind
from wayclock.llm.joins import HotKeys, skew_join
from wayclock.runtime import materialize

FINGERPRINT_BITS = 64
MAX_LEAVES_PER_TASK = 2**15
_LEVELS_PER_STEP = 6
_PAIR_BATCH_SIZE = 2**17


def _max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between the first `depth` bits of two keys."""
    return max(depth * (max_distance + 1) - 1, 0) // FINGERPRINT_BITS


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)


@dataclass(frozen=True)
class _Trie:
    """A path-compressed trie. Leaves are stored first, then the root and other internal nodes.

    All keys in a node's subtree match its `key`, except in the lowest `open_bits` bits.
    """

    key: np.ndarray
    open_bits: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a trie level by level from two or more distinct, sorted keys."""
        size = 2 * len(keys) - 1
        trie = cls(
            np.resize(keys, size),
            np.zeros(size, np.uint8),
            np.zeros((2, size), np.int64),
        )
        first = np.array([0])
        last = np.array([len(keys) - 1])
        internal_nodes = np.array([len(keys)])
        while len(internal_nodes):
            trie.key[internal_nodes] = keys[first]
            trie.open_bits[internal_nodes] = bits = _bit_lengths(
                keys[first] ^ keys[last]
            )
            split = np.searchsorted(keys, keys[last] >> bits - 1 << bits - 1)
            first = np.concatenate([first, split])
            last = np.concatenate([split - 1, last])
            is_internal = first < last
            children = np.where(
                is_internal, internal_nodes[-1] + np.cumsum(is_internal), first
            )
            trie.children[:, internal_nodes] = children.reshape(2, -1)
            first = first[is_internal]
            last = last[is_internal]
            internal_nodes = children[is_internal]
        return trie

    def walk(self, pairs: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
        """Traverse `pairs` of disjoint subtrees and yield leaf pairs within the distance limits."""
        limits = np.array(
            [
                _max_prefix_distance(FINGERPRINT_BITS - bits, max_distance)
                for bits in range(FINGERPRINT_BITS + 1)
            ]
        )
        stack = [pairs]
        while stack:
            left, right = pairs = stack.pop()
            if len(left) > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            left_is_shallower = self.open_bits[left] >= self.open_bits[right]
            shallower, deeper = pairs = np.where(left_is_shallower, pairs, pairs[::-1])
            open_bits = self.open_bits[shallower]
            prefix_distances = np.bitwise_count(
                (self.key[shallower] ^ self.key[deeper]) >> open_bits
            )
            within_limit = prefix_distances <= limits[open_bits]
            yield pairs[:, within_limit & (open_bits == 0)]
            shallower, deeper = pairs[:, within_limit & (open_bits > 0)]
            if len(shallower):
                stack.append(
                    np.stack([self.children[:, shallower].ravel(), np.tile(deeper, 2)])
                )


def _link_subtree_pair(leaves: pa.Table, max_distance: int) -> pa.Table:
    """Match the `leaves` of one subtree pair and return a spanning forest of the edges."""
    keys = leaves["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    union_find = UnionFind(leaves["node"].to_numpy()[order])
    trie = _Trie.of(keys[order])
    # A self-pair compares the children of every internal node. Two distinct subtrees are the
    # children of the root, so only that pair is needed.
    siblings = trie.children[:, len(keys) :]
    is_self_pair = leaves["left"][0] == leaves["right"][0]
    for edges in trie.walk(siblings if is_self_pair else siblings[:, :1], max_distance):
        union_find.link(*edges)
    min_nodes = union_find.lowest_nodes()
    return pa.table({"node": union_find.nodes, "other": min_nodes}).filter(
        union_find.nodes != min_nodes
    )


def _rotated_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    shifts = (
        FINGERPRINT_BITS * block // (max_distance + 1)
        for block in range(max_distance + 1)
    )
    keys = (
        expr(f"shiftleft(node, {n}) | shiftrightunsigned(node, {FINGERPRINT_BITS - n})")
        for n in shifts
    )
    return nodes.select("node", posexplode(array(*keys)).alias("rotation", "key"))


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("key", FINGERPRINT_BITS - depth)


def _child_pairs(
    pairs: DataFrame, leaves: DataFrame, depth: int, child_depth: int, max_distance: int
) -> DataFrame:
    """Expand `pairs` to their descendants at `child_depth` that are within the distance limit."""
    children = leaves.groupBy("rotation", _prefix(depth), _prefix(child_depth)).count()
    for side in ("left", "right"):
        side_children = children.toDF("rotation", side, f"{side}_child", f"{side}_size")
        pairs = pairs.join(side_children, ["rotation", side])
    within_limit = f"bit_count(left_child ^ right_child) <= {_max_prefix_distance(child_depth, max_distance)}"
    pairs = pairs.filter(within_limit).filter(
        "left != right OR left_child <= right_child"
    )
    size_expr = "left_size + if(left_child = right_child, 0, right_size) AS size"
    return pairs.selectExpr(
        "rotation", "left_child AS left", "right_child AS right", size_expr
    )


def _task_sized_pairs(
    leaves: DataFrame, depth: int, max_distance: int, task_leaves: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the leaves of each pair (`left`, `right`) that fits in one task."""
    join_keys = ["rotation", "prefix"]
    pair_prefixes = explode(array_distinct(array("left", "right"))).alias("prefix")
    pairs = leaves.groupBy("rotation", _prefix(depth).alias("left")).count()
    pairs = pairs.selectExpr("rotation", "left", "left AS right", "count AS size")
    while True:
        pairs = materialize(pairs.filter("size > 1"), "node-pairs")
        small_pairs = pairs.filter(f"size <= {task_leaves}")
        large_pairs = pairs.filter(f"size > {task_leaves}")
        leaves = leaves.withColumn("prefix", _prefix(depth))
        hot_keys = HotKeys(leaves, join_keys)
        small_pairs = small_pairs.select(
            "rotation", lit(depth).alias("depth"), "left", "right", pair_prefixes
        )
        yield skew_join(leaves, small_pairs, join_keys, "node", "inner", hot_keys).drop(
            "prefix"
        )
        if large_pairs.isEmpty():
            return
        remaining_leaves = skew_join(
            leaves,
            large_pairs.select("rotation", pair_prefixes),
            join_keys,
            "node",
            "semi",
            hot_keys,
        )
        leaves = materialize(remaining_leaves, "leaves")
        child_depth = min(depth + _LEVELS_PER_STEP, FINGERPRINT_BITS)
        pairs = _child_pairs(large_pairs, leaves, depth, child_depth, max_distance)
        depth = child_depth


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, task_leaves: int = MAX_LEAVES_PER_TASK
) -> DataFrame:
    """Return edges (`node`, `other`) among the distinct fingerprints in the bigint column `node`.

    The edges give the same connected components as all pairs within `max_distance` bits, but are
    far fewer. `task_leaves` limits the fingerprints per task and does not affect the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or task_leaves < 2:
        raise ValueError(
            f"distance must be from 0 to {FINGERPRINT_BITS - 1}, and task_leaves at least 2"
        )
    # In the first block a node pairs only with itself, so traversal can start at any depth in it.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_subtrees = max(n_partitions, 2 * nodes.count() // task_leaves)
    depth = min(target_subtrees.bit_length(), FINGERPRINT_BITS // (max_distance + 1))
    levels = _task_sized_pairs(
        _rotated_keys(nodes, max_distance), depth, max_distance, task_leaves
    )
    pairs = functools.reduce(lambda acc, level: acc.unionByName(level), levels)
    return pairs.groupBy("rotation", "depth", "left", "right").applyInArrow(
        lambda leaves: _link_subtree_pair(leaves, max_distance),
        "node bigint, other bigint",
    )
