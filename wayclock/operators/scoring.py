"""Arrow UDFs for batch inference with saved models over blocks of feature rows.

Spark groups, sorts and packs the rows and joins them to their route's *forecaster*: a model row
with its scaler's `mins` and `maxs`. Weights are thus sent to Python once per block, not per sample.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, flatten, struct

from wayclock.functions.scaling import feature_vector
from wayclock.operators import lstm
from wayclock.operators.samples import HORIZON_ROWS, INPUT_ROWS
from wayclock.schemas import FEATURES, LAGS

# Sentinel for rows that left-pad a short input. They are fed to the network as zeros, unscaled.
PADDING = float("nan")

# Input counts are padded by repetition to a multiple of this, so more routes share a batch shape.
WIDTH_STEP = 8
# Maximum number of weights, across all routes, in one forward pass.
WEIGHTS_PER_PASS = 250_000
# Number of blocks whose masked copies are held in memory at once.
MASKED_BLOCKS = 16

_FORECASTER_COLUMNS = ["hidden_size", "input_rows", "weights", "mins", "maxs"]
_MINUTE_FEATURE_INDICES = [FEATURES.index(name) for name in ("smoothed", *LAGS)]


def pack_features() -> Column:
    """Return the `features` field that blocks require for scoring and training."""
    return feature_vector().alias("features")


def predict_minutes(vectors: Column | str, ends: Column) -> Column:
    """Return an array of predictions from the row's forecaster, or an empty array if it has none.

    `vectors` are unscaled feature vectors in time order. `ends` holds the 0-based index of the
    last row of each input window.
    """
    return _apply_forecaster_udf(_predict_blocks, vectors, ends.alias("ends"))


def predict_with_feature_ablation(
    vectors: Column | str, ends: Column, means: Column
) -> Column:
    """Return the `predict_minutes` baseline, then predictions with each feature masked in turn.

    Masking replaces a feature with its mean. A feature that already equals its mean in every row
    reuses the baseline instead of being scored again.
    """

    def ablate_batch(blocks: tuple[dict, ...]) -> Iterator[np.ndarray]:
        varying = [np.flatnonzero((_rows(b) != b["means"]).any(axis=0)) for b in blocks]
        for features, minutes in zip(
            varying, _predict_blocks([*map(_concat_masked_copies, blocks, varying)])
        ):
            copy_indices = np.zeros(1 + len(FEATURES), int)
            copy_indices[1 + features] = 1 + np.arange(len(features))
            yield minutes.reshape(1 + len(features), -1)[copy_indices].ravel()

    def ablate_blocks(blocks: list[dict]) -> list[np.ndarray]:
        return [
            minutes
            for batch in batched(blocks, MASKED_BLOCKS)
            for minutes in ablate_batch(batch)
        ]

    return _apply_forecaster_udf(
        ablate_blocks, vectors, ends.alias("ends"), means.alias("means")
    )


def _concat_masked_copies(block: dict, features: np.ndarray) -> dict:
    """Concatenate the original block with one masked copy for each of `features`."""
    copies = np.tile(_rows(block), (1 + len(features), 1, 1))
    for copy, feature in zip(copies[1:], features):
        copy[:, feature] = block["means"][feature]
    ends = block["ends"] + copies.shape[1] * np.arange(len(copies))[:, None]
    return {**block, "series": copies, "ends": ends.ravel()}


def predict_autoregressive(vectors: Column, last_minutes: Column, steps: int) -> Column:
    """Predict the last `steps` rows of `vectors`, for which only calendar features are known.

    Each prediction is fed back as its row's reading. `last_minutes` holds the three preceding
    readings, oldest first.
    """

    def roll_forward(routes: list[dict]) -> list[list[float]]:
        for route in routes:
            route.update(series=_rows(route).copy(), minutes=list(route["minutes"]))
        # The forecast horizon is three rows, so each iteration can predict three steps.
        for indices in batched(range(-steps, 0), HORIZON_ROWS):
            ends = np.array(indices) - HORIZON_ROWS
            blocks = [
                {**route, "ends": len(route["series"]) + ends} for route in routes
            ]
            for route, predictions in zip(routes, _predict_blocks(blocks)):
                for idx, minutes in zip(indices, predictions):
                    route["minutes"].append(minutes)
                    route["series"][idx, _MINUTE_FEATURE_INDICES] = route["minutes"][
                        :-5:-1
                    ]
        return [route["minutes"][-steps:] for route in routes]

    return _apply_forecaster_udf(roll_forward, vectors, last_minutes.alias("minutes"))


def iter_arrow_records(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over the rows of an Arrow batch as dicts, converting lists to NumPy arrays."""

    def convert_scalar(scalar: pa.Scalar):
        is_list = isinstance(scalar, pa.ListScalar) and scalar.is_valid
        return (
            scalar.values.to_numpy(zero_copy_only=False) if is_list else scalar.as_py()
        )

    names = batch.schema.names
    return (dict(zip(names, map(convert_scalar, row))) for row in zip(*batch.columns))


def scale_series(record: dict) -> np.ndarray:
    """Reshape a record's flat `series` into rows of eight features and min-max scale them."""
    scaled = (_rows(record) - record["mins"]) / _scaler_ranges(record)
    return np.where(np.isnan(scaled), 0.0, scaled)


def _rows(record: dict) -> np.ndarray:
    return record["series"].reshape(-1, len(FEATURES))


def _scaler_ranges(record: dict) -> np.ndarray:
    return np.where(
        record["maxs"] == record["mins"], 1.0, record["maxs"] - record["mins"]
    )


def _apply_forecaster_udf(
    predict_fn: Callable[[list[dict]], list], vectors: Column | str, *extra_cols: Column
) -> Column:
    def predict(rows: pa.Array) -> pa.Array:
        results = predict_fn(
            list(iter_arrow_records(pa.RecordBatch.from_struct_array(rows)))
        )
        return pa.array(results, pa.list_(pa.float64()))

    inputs = struct(*_FORECASTER_COLUMNS, flatten(vectors).alias("series"), *extra_cols)
    return arrow_udf(predict, "array<double>")(inputs)


def _predict_blocks(blocks: list[dict]) -> list[np.ndarray]:
    """Predict the minutes for each block.

    Most routes have few inputs, so chunks of the same shape are batched into one forward pass.
    """
    results, chunks_by_shape = [], defaultdict(list)
    for block in blocks:
        if block["weights"] is None:
            results.append(np.empty(0))
            continue
        results.append(np.empty(len(block["ends"])))
        size = lstm.get_unmasked_samples_per_pass(block["hidden_size"])
        for start in range(0, len(block["ends"]), size):
            ends = block["ends"][start : start + size]
            minutes = results[-1][start : start + size]
            width = (
                len(ends)
                if len(ends) < WIDTH_STEP
                else len(ends) + -len(ends) % WIDTH_STEP
            )
            shape = block["hidden_size"], block["input_rows"] or INPUT_ROWS, width
            chunks_by_shape[shape].append((block, ends, minutes))
    networks = {
        hidden_size: lstm.Network(hidden_size) for hidden_size, _, _ in chunks_by_shape
    }
    for (hidden_size, seq_len, width), chunks in chunks_by_shape.items():
        chunks_per_pass = lstm.get_unmasked_samples_per_pass(hidden_size) // width
        chunks_per_pass = min(
            chunks_per_pass, WEIGHTS_PER_PASS // chunks[0][0]["weights"].size
        )
        for batch in batched(chunks, max(chunks_per_pass, 1)):
            _predict_in_place(batch, networks[hidden_size], seq_len, width)
    return results


def _build_scaled_inputs(block: dict, ends: np.ndarray, seq_len: int) -> np.ndarray:
    """Build input windows, scaling only this pass's rows to avoid copying the whole batch."""
    start = max(ends.min() + 1 - seq_len, 0)
    scaled = scale_series({**block, "series": _rows(block)[start : ends.max() + 1]})
    return lstm.build_input_windows(scaled, ends - start, seq_len)


def _predict_in_place(
    chunks: tuple[tuple, ...], network: lstm.Network, seq_len: int, width: int
) -> None:
    weights = np.stack([block["weights"] for block, _, _ in chunks], dtype=np.float64)
    x = [
        _build_scaled_inputs(block, np.resize(ends, width), seq_len)
        for block, ends, _ in chunks
    ]
    outputs = network.load(weights).forward(np.dstack(x)).reshape(-1, width)
    for (block, ends, minutes), scaled in zip(chunks, outputs):
        minutes[:] = scaled[: len(ends)] * _scaler_ranges(block)[0] + block["mins"][0]
