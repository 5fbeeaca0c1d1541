"""Exact near-duplicate detection for vectors by cosine similarity.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates their energy in the leading dimensions. They are sorted along the first axis and split
into tiles of bounded size, and each task compares two tiles that are close enough on that axis.
Dot products are accumulated over the leading dimensions first. The remaining dimensions contribute
at most the product of the two suffix norms, so the task prunes vectors that can no longer reach
the threshold and exits early when none remain.

Identical vectors are deduplicated first, and tasks return counts and a spanning forest instead of
all pairs. The number of tile pairs depends on the data: without a dominant axis, nearly all pairs
are compared.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    mode,
    posexplode,
    sequence,
    sha2,
    size,
    unhex,
    when,
)

from wayclock.llm.components import (
    UnionFind,
    deduplicate_by_group,
    assign_component_ids,
)
from wayclock.llm.joins import skew_join
from wayclock.operators.ranking import add_global_row_number
from wayclock.runtime import materialize

SIMILARITY_THRESHOLD = 0.9
TILE_VALUES = 2**21
# Dimensions beyond this are not rotated. Every suffix norm includes them, so results stay exact.
MAX_AXES = 4096
_BLOCK_ROWS = 512
# Bounds are computed in single precision. This tolerance is well above their rounding error.
_BOUND_TOLERANCE = 1e-3


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fixed_width_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Normalize vectors of any length, then truncate or zero-pad them to `width` dimensions."""
    unit_vectors = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        unit_vectors[mask, :length] = _normalize_rows(
            _to_scaled_matrix(vectors.filter(mask))
        )[:, :width]
    return unit_vectors


@dataclass(frozen=True)
class _SearchParams:
    """Principal `axes`, as columns, and the dimension counts (`stops`) at which to check bounds."""

    axes: np.ndarray
    stops: tuple[int, ...]
    threshold: float

    @property
    def reach(self) -> float:
        """The maximum distance along any axis between two unit vectors that meet the threshold."""
        return math.sqrt(2 - 2 * self.threshold) + _BOUND_TOLERANCE


def _fit_search_params(vectors: DataFrame, threshold: float) -> _SearchParams:
    """Fit principal axes from uncentred second moments, since centring would change cosines.

    The number of axes follows the most common vector length, so a few very long vectors are cheap.
    """
    (width,) = vectors.agg(mode("length", deterministic=True)).first()
    width = min(width or 1, MAX_AXES)

    def partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _fixed_width_unit_vectors(batch["embedding"], width)
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"axis": np.arange(width), "sums": list(moments)})

    entries = vectors.select("embedding").mapInArrow(
        partial_moments, "axis long, sums array<double>"
    )
    entries = (
        entries.select("axis", posexplode("sums"))
        .groupBy("axis", "pos")
        .agg(F.sum("col"))
    )
    row, column, total = (values.to_numpy() for values in entries.toArrow().columns)
    moments = np.zeros((width, width))
    moments[row, column] = total
    eigenvalues, axes = np.linalg.eigh(moments)
    # A bound check is worthwhile once the residual energy is well below the threshold, and again
    # each time it halves.
    residual_energy = eigenvalues.sum() - np.cumsum(eigenvalues[::-1])
    stops = {
        1 + int(np.sum(residual_energy[:-1] > eigenvalues.sum() * threshold / 2**n))
        for n in (1, 2, 3)
    }
    return _SearchParams(axes[:, ::-1].copy(), tuple(sorted(stops)), threshold)


class _TileComparison:
    """Compares the equal-length vectors of two tiles, sorted along the first principal axis."""

    def __init__(self, vectors: pa.ListArray, params: _SearchParams):
        self.search = params
        self.exact = _to_scaled_matrix(vectors)
        self.squares = np.einsum("ij,ij->i", self.exact, self.exact)
        head, tail = np.hsplit(_normalize_rows(self.exact), [len(params.axes)])
        self.rotated = np.hstack(
            [head @ params.axes[: head.shape[1]], tail], dtype=np.float32
        )
        self.suffix = {
            n: np.linalg.norm(self.rotated[:, n:], axis=1) for n in params.stops
        }

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs from two index blocks that meet the threshold and have row < column."""
        no_edges = rows[:0], columns[:0]
        gap = self.rotated[columns[0], 0] - self.rotated[rows[-1], 0]
        if columns[-1] <= rows[0] or gap > self.search.reach:
            return no_edges
        partial_dot = np.float32(0)
        for start, stop in pairwise((0, *self.search.stops)):
            leading = self.rotated[:, start:stop]
            partial_dot = partial_dot + leading[rows] @ leading[columns].T
            upper_bound = np.outer(self.suffix[stop][rows], self.suffix[stop][columns])
            upper_bound += partial_dot
            is_candidate = upper_bound >= self.search.threshold - _BOUND_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                return no_edges
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_dot = partial_dot[row_mask][:, column_mask]
        norms = np.sqrt(np.outer(self.squares[rows], self.squares[columns]))
        is_similar = (
            self.exact[rows] @ self.exact[columns].T / norms >= self.search.threshold
        )
        row, column = np.nonzero(is_similar & (rows[:, None] < columns))
        return rows[row], columns[column]


def _compare_tiles(tiles: pa.Table, params: _SearchParams) -> pa.Table:
    """Return each matched vector's edge count and minimum connected node within a tile pair."""

    def split_into_blocks(side: str) -> list[np.ndarray]:
        indices = np.flatnonzero(tiles["tile"].to_numpy() == tiles[side][0].as_py())
        return np.split(indices, range(_BLOCK_ROWS, len(indices), _BLOCK_ROWS))

    tiles = tiles.sort_by("node")
    comparison = _TileComparison(tiles["embedding"].combine_chunks(), params)
    copies = tiles["copies"].to_numpy()
    union_find = UnionFind(tiles["node"].to_numpy())
    edge_counts = np.zeros(len(tiles), np.int64)
    for rows, columns in product(split_into_blocks("left"), split_into_blocks("right")):
        src, dst = comparison.links(rows, columns)
        np.add.at(edge_counts, src, copies[dst])
        np.add.at(edge_counts, dst, copies[src])
        union_find.link(src, dst)
    edges = pa.table(
        {
            "node": union_find.nodes,
            "other": union_find.lowest_nodes(),
            "n_links": edge_counts,
        }
    )
    return edges.filter(edge_counts > 0)


def _rank_by_first_axis(vectors: DataFrame, params: _SearchParams) -> DataFrame:
    """Add each vector's first-axis `position`, and its rank by length and position as `node`."""
    width, axis = len(params.axes), params.axes[:, 0]

    @arrow_udf("double")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(_fixed_width_unit_vectors(embeddings, width) @ axis)

    # Materialize because rounding depends on the batch and task retries must sort identically.
    projected = materialize(
        vectors.withColumn("position", project("embedding")), "positions"
    )
    return add_global_row_number(
        projected, ["length", "position", "digest"], "node", start=0
    )


def _tile_pairs(tiled: DataFrame, max_distance: float) -> DataFrame:
    """Band-join tiles (`left`, `right`) of one `length` within `max_distance` on the first axis."""
    extents = tiled.groupBy("length", "tile").agg(
        F.min("position"), F.max("position") + max_distance
    )
    left, right = (
        extents.toDF("length", side, "low", "high") for side in ("left", "right")
    )
    first_band, last_band = (
        floor(col(bound) / max_distance) for bound in ("low", "high")
    )
    left = left.withColumn("band", explode(sequence(first_band, last_band))).drop("low")
    pairs = left.join(
        right.withColumn("band", first_band).drop("high"), ["length", "band"]
    )
    return pairs.filter("left <= right AND low <= high").select(
        "length", "left", "right"
    )


def _cluster_vectors(
    distinct_vectors: DataFrame, threshold: float, tile_values: int
) -> DataFrame:
    """Return the `digest`, `n_links` and `component_id` of each distinct vector."""
    params = _fit_search_params(distinct_vectors, threshold)
    # Use the largest tiles that fit in memory and still give enough pairs to fill all partitions.
    n_partitions = int(
        distinct_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    parallelism_row_limit = distinct_vectors.count() // (
        math.isqrt(2 * n_partitions) + 1
    )
    memory_row_limit = f"{tile_values} div greatest(length, {len(params.axes)})"
    tile = expr(f"node div (least({memory_row_limit}, {parallelism_row_limit}) + 1)")
    tiled = _rank_by_first_axis(distinct_vectors, params).withColumn("tile", tile)
    pair_tiles = explode(array_distinct(array("left", "right")))
    pairs = materialize(
        _tile_pairs(tiled, params.reach).withColumn("tile", pair_tiles), "tile-pairs"
    )
    tile_vectors = tiled.select("length", "tile", "node", "copies", "embedding")
    pair_keys = ["length", "left", "right"]
    pair_vectors = tile_vectors.join(pairs, ["length", "tile"])
    pair_vectors = pair_vectors.repartition(n_partitions, *pair_keys).groupBy(
        *pair_keys
    )
    edges = pair_vectors.applyInArrow(
        lambda tiles: _compare_tiles(tiles, params),
        "node bigint, other bigint, n_links bigint",
    )
    edges = materialize(edges, "vector-links")

    nodes = assign_component_ids(
        tiled.select("node", "digest", "copies", "first_id"), edges
    )
    nodes = nodes.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("near")), "node", "left"
    )
    return nodes.selectExpr(
        "digest", "copies - 1 + zeroifnull(near) AS n_links", "component_id"
    )


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows match if their cosine similarity, in double precision, is at least `threshold`.
    `n_links` counts the other rows that match directly, including duplicates. `component_id` is the
    minimum `vec_id` in the connected component, and `kept` is true if that is the row's own ID.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, never match.
    Neither do vectors of different lengths. `tile_values` limits the number of values per tile.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = col("embedding")
    digest = when(_is_valid_vector(vector), unhex(sha2(vector.cast("string"), 256)))
    hashed = embeddings.select("vec_id", "embedding", digest.alias("digest"))
    aggregates = count("*").alias("copies"), F.min("vec_id").alias("first_id")
    distinct_vectors = (
        hashed.filter(_is_valid_vector(vector))
        .groupBy("digest", "embedding")
        .agg(*aggregates)
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("length", size(vector)), "vectors"
    )
    nodes = _cluster_vectors(distinct_vectors, threshold, tile_values)
    grouped = skew_join(
        hashed.drop("embedding"), nodes, ["digest"], "vec_id"
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return grouped.withColumn("kept", expr("vec_id <=> component_id"))


def drop_similar_vectors(
    embeddings: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest `vec_id` per near-duplicate group, preserving its columns.

    Null IDs sort last, and ties are broken by a hash of the vector.
    """
    group_fn = functools.partial(group_similar_vectors, threshold=threshold)
    return deduplicate_by_group(embeddings, group_fn, "vec_id", "embedding")
