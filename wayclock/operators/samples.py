"""Training samples: sliding windows of 30 feature rows, labelled by the third row after them.

With a route's n feature rows indexed from 0, sample i has input rows i to i+29 and label row
i+32. A sample is only included if another row follows its label, so there are n-33 samples.

Consecutive samples share all but one row, so materializing them would copy the history 30 times.
They are packed into *blocks* instead: one table row for up to `BLOCK_SAMPLES` consecutive samples,
storing each of their feature rows once. A route with a long history produces many blocks, which
are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from wayclock.functions.scaling import scaled_rows
from wayclock.operators.artifacts import MERGE_JOIN_HINT
from wayclock.operators.ordered import OrderedGroups
from wayclock.schemas import FEATURES, ROUTE

INPUT_ROWS = 30
HORIZON_ROWS = 3
# The difference between a route's feature row count and its sample count.
OVERLAP_ROWS = INPUT_ROWS + HORIZON_ROWS
MIN_FEATURE_ROWS = OVERLAP_ROWS + 1

# Session config key for the number of samples per block, and its default.
BLOCK_SAMPLES_SETTING = "spark.wayclock.blockSamples"
BLOCK_SAMPLES = 4096


def get_samples_per_block(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_SAMPLES_SETTING, str(BLOCK_SAMPLES)))


def add_row_index(features: OrderedGroups) -> OrderedGroups:
    """Add a 0-based `row_idx` within each route, unless the column already exists."""
    return (
        features if "row_idx" in features.rows.columns else features.numbered("row_idx")
    )


def build_row_blocks(
    features: OrderedGroups, *fields: Column | str, size: int | None = None
) -> OrderedGroups:
    """Pack all feature rows into overlapping blocks. `size` defaults to the session config.

    A block's `rows` array holds `fields` of the feature rows starting at index `first_idx`.
    """
    size = size or get_samples_per_block(features.rows)
    block_ids = f"sequence(greatest(row_idx - {OVERLAP_ROWS}, 0) div {size}, row_idx div {size})"
    packed = sort_array(collect_list(struct("row_idx", *fields)))
    blocks = (
        add_row_index(features)
        .rows.selectExpr("*", f"explode({block_ids}) AS block")
        .groupBy(*ROUTE, expr(f"block * {size} AS first_idx"))
        .agg(F.min("segment").alias("segment"), packed.alias("rows"))
    )
    return OrderedGroups(blocks, ROUTE, ["first_idx"], features.cuts, features.tasks)


def build_sample_blocks(
    features: OrderedGroups,
    *fields: Column | str,
    keep_last: bool = False,
    size: int | None = None,
) -> OrderedGroups:
    """Build the blocks that contain at least one sample, with the sample count in `samples`.

    `keep_last` also includes the sample whose label is the route's final row.
    """
    size = size or get_samples_per_block(features.rows)
    blocks = build_row_blocks(features, *fields, size=size)
    extra_rows = OVERLAP_ROWS - 1 if keep_last else OVERLAP_ROWS
    sample_count = f"least(size(rows) - {extra_rows}, {size}) AS samples"
    return blocks.with_rows(
        blocks.rows.selectExpr("*", sample_count).filter("samples > 0")
    )


def split_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """Split sample blocks into smaller blocks of at most `size` samples."""
    return blocks.selectExpr(
        "* EXCEPT (first_idx, samples, rows)",
        f"""inline(transform(sequence(0, samples - 1, {size}), skipped -> struct(
            first_idx + skipped AS first_idx,
            least(samples - skipped, {size}) AS samples,
            slice(rows, skipped + 1, {size + OVERLAP_ROWS}) AS rows)))""",
    )


def unpack_samples(
    blocks: DataFrame, *keep_cols: str, **sample_arrays: Column
) -> DataFrame:
    """Explode blocks to one row per sample, with `sample_idx` and `last_input` and `label` structs.

    `keep_cols` are block columns to copy to each row. `sample_arrays` hold one value per sample.
    """
    arrays = {
        "last_input": expr(f"slice(rows, {INPUT_ROWS}, samples)"),
        "label": expr(f"slice(rows, {OVERLAP_ROWS}, samples)"),
        **sample_arrays,
    }
    return (
        blocks.withColumns(arrays)
        .select(*ROUTE, *keep_cols, "first_idx", posexplode(arrays_zip(*arrays)))
        .selectExpr(*ROUTE, *keep_cols, "first_idx + pos AS sample_idx", "col.*")
    )


def build_sequences(
    features: OrderedGroups, scalers: DataFrame, keep_last: bool = False
) -> DataFrame:
    """Return one row per sample, with its scaled 30 x 8 input `x` and scaled label `y`."""
    blocks = build_sample_blocks(
        features, "observed_at", *FEATURES, keep_last=keep_last
    )
    blocks = blocks.join(
        scalers.select(*ROUTE, "mins", "maxs"), hint=MERGE_JOIN_HINT
    ).rows
    blocks = blocks.withColumn("rows", scaled_rows("rows")).drop("mins", "maxs")
    # Each row is copied 30 times, so use small blocks to limit the size of any one array.
    blocks = split_blocks(blocks, 64).withColumn("vectors", col("rows.scaled"))
    inputs = expr(
        f"transform(sequence(1, samples), i -> slice(vectors, i, {INPUT_ROWS}))"
    )
    return unpack_samples(blocks, x=inputs).selectExpr(
        *ROUTE,
        "sample_idx",
        "last_input.observed_at AS end_at",
        "label.observed_at AS label_at",
        "x",
        "label.scaled[0] AS y",
    )
