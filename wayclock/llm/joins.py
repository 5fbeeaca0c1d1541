"""Equi-joins that handle skewed join keys."""

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Sampling only determines which keys are salted. It never affects the join result.
SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 10
MAX_HOT_KEYS = 1000
# Salts are hashed to shuffle partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 16


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}").lower() in existing_names:
        pass
    return name


class HotKeys:
    """A DataFrame's most frequent join keys, detected lazily and cached."""

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self._rows, self._keys = rows, join_keys

    @functools.cached_property
    def _salts_by_hash(self) -> dict[int, int]:
        sample = self._rows.sample(fraction=SAMPLE_FRACTION, seed=0)
        counts = (
            sample.select(xxhash64(*self._keys).alias("hash")).rollup("hash").count()
        )
        frequent_keys = counts.filter(col("count") >= MIN_SAMPLED_ROWS).orderBy(
            desc("count")
        )
        counts_by_hash = dict(frequent_keys.take(MAX_HOT_KEYS + 1))
        sample_size = counts_by_hash.pop(None, 0)
        n_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts_per_row = SALTS_PER_PARTITION * n_partitions / max(sample_size, 1)
        return {
            key: math.ceil(count * salts_per_row)
            for key, count in counts_by_hash.items()
            if count * salts_per_row > 1
        }

    def exist(self) -> bool:
        return bool(self._salts_by_hash)

    def salts(self, columns: Sequence[str]) -> Column:
        """Return the salt count for the key in `columns`: proportional to frequency, or 1."""
        hash_expr = f"xxhash64({', '.join(columns)})"
        hashes = ", ".join(f"{key_hash}L" for key_hash in self._salts_by_hash)
        entries = ", ".join(
            f"{key_hash}L, {n_salts}"
            for key_hash, n_salts in self._salts_by_hash.items()
        )
        return expr(f"if({hash_expr} IN ({hashes}), map({entries})[{hash_expr}], 1)")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, which has few rows per key, using null-safe equality.

    A small `lookup` is broadcast. Otherwise, rows with a hot key are salted by a hash of the
    `salt_by` column, and the matching lookup rows are replicated for each salt. Non-key columns of
    `lookup` replace columns of the same name in `rows`. `how` is left, inner, semi or anti.
    """
    hot = hot or HotKeys(rows, join_keys)
    key_aliases = {key: unique_column_name(rows, key) for key in join_keys}
    rows = rows.drop(*(column for column in lookup.columns if column not in join_keys))
    lookup = lookup.withColumnsRenamed(key_aliases)
    temp_cols = list(key_aliases.values())
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if _is_broadcastable(lookup):
        lookup = broadcast(lookup)
    elif hot.exist():
        salt_col = unique_column_name(rows, "salt")
        lookup = lookup.withColumn(
            salt_col, explode(sequence(lit(0), hot.salts(temp_cols) - 1))
        )
        conditions.append(pmod(F.hash(salt_by), hot.salts(join_keys)) == col(salt_col))
        temp_cols.append(salt_col)
    return rows.join(lookup, functools.reduce(operator.and_, conditions), how).drop(
        *temp_cols
    )
