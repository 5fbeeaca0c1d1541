"""Baseline forecasts used to benchmark the neural networks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, count, expr, max_by, struct

from wayclock.functions import metrics
from wayclock.operators.ordered import OrderedGroups
from wayclock.operators.samples import build_sample_blocks, unpack_samples
from wayclock.operators.scalers import feature_bounds
from wayclock.schemas import FEATURES, ROUTE

RIDGE_PENALTY = 1.0

_LINEAR_FIT_SCHEMA = (
    "intercept double, coefficients array<double>, rmse double, predicted_mins double"
)


def persistence_errors(features: OrderedGroups) -> DataFrame:
    """Compute per-route error metrics for a forecast that repeats the last input value."""
    return (
        unpack_samples(build_sample_blocks(features, "smoothed").rows)
        .selectExpr(
            *ROUTE, "label.smoothed AS actual", "last_input.smoothed AS predicted"
        )
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("samples"),
            metrics.mse().alias("mse"),
            metrics.rmse().alias("rmse"),
            metrics.mae().alias("mae"),
            metrics.r2().alias("r2"),
        )
    )


def fit_linear_baselines(features: OrderedGroups) -> DataFrame:
    """Fit a per-route ridge regression of the scaled label on the scaled last input row.

    Spark reduces each route to the sums of products of its features and label, and only the
    8 x 8 equations are solved in Python. `predicted_mins` applies the fit to the last feature row.
    """
    # Three times a smoothed value is an integer, so the sums are exact in any aggregation order.
    tripled = expr("traffic_duration_mins + lag_1 + lag_2 AS tripled")
    samples = unpack_samples(build_sample_blocks(features, tripled, *FEATURES[1:]).rows)
    inputs = [f"double(last_input.{name})" for name in ("tripled", *FEATURES[1:])]
    terms = [*inputs, "label.tripled", "1d"]
    products = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    )
    sums = samples.groupBy(*ROUTE).agg(
        count("*").alias("samples"), expr(f"array({', '.join(products)}) AS products")
    )
    last_features = max_by(array(*FEATURES), struct(*features.order)).alias("last")
    bounds = feature_bounds(features.rows, extra=[last_features])
    fit = arrow_udf(_solve_ridge, _LINEAR_FIT_SCHEMA)(
        "products", "mins", "maxs", "last"
    )
    return (
        sums.join(bounds, ROUTE)
        .withColumn("fit", fit)
        .select(*ROUTE, "samples", "fit.*")
    )


def _solve_ridge(
    products: pa.Array, mins: pa.Array, maxs: pa.Array, last: pa.Array
) -> pa.Array:
    """Solve the ridge regressions for a batch of routes.

    `products` is the upper triangle of the Gram matrix of the inputs, the label and a constant,
    in that order.
    """
    products, mins, maxs, last = (
        column.flatten().to_numpy().reshape(len(column), -1)
        for column in (products, mins, maxs, last)
    )
    n = len(FEATURES)
    gram, (i, j) = np.empty((len(products), n + 2, n + 2)), np.triu_indices(n + 2)
    gram[:, i, j] = gram[:, j, i] = products
    n_samples = gram[:, -1, -1]
    totals = gram[:, -1, :-1]
    means = totals / n_samples[:, None]
    scatter = gram[:, :-1, :-1] - means[:, :, None] * totals[:, None, :]

    ranges = np.where(maxs == mins, 1.0, maxs - mins)
    scaler_indices = [*range(n), 0]
    multipliers = np.where(np.equal(scaler_indices, 0), 3.0, 1.0)
    scales = ranges[:, scaler_indices] * multipliers
    means = (means - mins[:, scaler_indices] * multipliers) / scales
    scatter /= scales[:, :, None] * scales[:, None, :]

    penalised = scatter[:, :n, :n] + RIDGE_PENALTY * np.eye(n)
    coefficients = np.linalg.solve(penalised, scatter[:, :n, n:])[:, :, 0]
    intercept = means[:, n] - np.vecdot(coefficients, means[:, :n])
    residual_weights = np.column_stack([coefficients, -np.ones(len(coefficients))])
    squared_error = np.maximum(
        np.einsum("ri,rij,rj->r", residual_weights, scatter, residual_weights), 0
    )
    predicted = intercept + np.vecdot(coefficients, (last - mins) / ranges)
    fields = {
        "intercept": intercept,
        "coefficients": pa.array(list(coefficients), pa.list_(pa.float64())),
        "rmse": np.sqrt(squared_error / n_samples) * ranges[:, 0],
        "predicted_mins": predicted * ranges[:, 0] + mins[:, 0],
    }
    return pa.record_batch(fields).to_struct_array()
