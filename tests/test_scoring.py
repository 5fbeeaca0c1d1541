"""Test scoring of feature row blocks within a Spark task."""

import tracemalloc

import numpy as np
from pyspark.sql.functions import col, lit

from tests.brute_force import run_reference_network
from tests.support import create_df
from wayclock.operators import lstm, scoring

WEIGHTS = lstm.init_weights(2, np.random.default_rng(0))


def test_ablation_preserves_order_of_constant_and_varying_features(spark):
    vectors = np.random.default_rng(1).random((31, 8))
    vectors[:, [2, 3]] = 1.0
    means = vectors.mean(axis=0)
    bounds = ([0.0] * 8, [1.0] * 8)
    block_df = create_df(
        spark,
        [(2, 30, WEIGHTS.tolist(), *bounds, vectors.tolist(), means.tolist())],
        "hidden_size int, input_rows int, weights array<float>, mins array<double>, "
        "maxs array<double>, vectors array<array<double>>, means array<double>",
    )
    predictions_col = scoring.predict_with_feature_ablation(
        "vectors", lit([29, 30]), col("means")
    )
    ablations = [
        np.where(np.arange(8) == feature, means, vectors) for feature in range(-1, 8)
    ]
    inputs = [
        ablation[start : start + 30] for ablation in ablations for start in (0, 1)
    ]
    expected = [run_reference_network(np.float64(WEIGHTS), 2, x) for x in inputs]
    np.testing.assert_allclose(
        block_df.select(predictions_col).first()[0], expected, rtol=1e-10
    )


def test_scoring_does_not_hold_full_batch_copy_in_memory():
    series = np.random.default_rng(1).random(4096 * 8)
    block = {"hidden_size": 2, "input_rows": None, "weights": WEIGHTS, "series": series}
    block |= {"mins": np.zeros(8), "maxs": np.ones(8), "ends": np.arange(29, 4096, 256)}
    blocks = [dict(block) for _ in range(800)]
    tracemalloc.start()
    try:
        scoring._predict_blocks(blocks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(blocks) * series.nbytes / 4
