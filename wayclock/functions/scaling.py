"""Feature vectors and min-max scaling based on a scaler's `mins` and `maxs` columns.

A feature x scales to (x - min) / range, without clipping. Constant features use a range of 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, concat, expr, lit

from wayclock.schemas import FEATURES


def _feature_range(index: int) -> str:
    return f"if(maxs[{index}] = mins[{index}], 1d, maxs[{index}] - mins[{index}])"


def feature_vector() -> Column:
    """Assemble the eight feature columns into an array of doubles."""
    return array(*FEATURES)


def _scaled_vector_sql(prefix: str) -> str:
    scaled = (
        f"({prefix}{name} - mins[{i}]) / {_feature_range(i)}"
        for i, name in enumerate(FEATURES)
    )
    return f"array({', '.join(scaled)})"


def scaled_vector() -> Column:
    """Return the eight min-max scaled features as an array."""
    return expr(_scaled_vector_sql(""))


def scaled_rows(rows_expr: str) -> Column:
    """Map an array of feature rows to structs of `observed_at` and the `scaled` vector."""
    return expr(
        f"transform({rows_expr}, r -> struct(r.observed_at, {_scaled_vector_sql('r.')} AS scaled))"
    )


def unscale_target(scaled: Column) -> Column:
    """Convert a scaled target back to minutes."""
    return scaled * expr(_feature_range(0)) + expr("mins[0]")


def padding_rows(count: Column | int, fill_value: float) -> Column:
    """Return `count` feature vectors filled with `fill_value`."""
    return array_repeat(array_repeat(lit(fill_value), len(FEATURES)), count)


def left_pad_vectors(
    vectors: Column | str, length: int, fill_value: float = 0.0
) -> Column:
    """Return the last `length` vectors, left-padded if there are fewer."""
    return F.slice(concat(padding_rows(length, fill_value), vectors), -length, length)
