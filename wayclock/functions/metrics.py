"""Regression metrics comparing a prediction column with `actual`, and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    format_string,
    isnotnull,
    sqrt,
    var_pop,
    when,
)


def absolute_error(prediction_col: str = "predicted") -> Column:
    return expr(f"abs({prediction_col} - actual)")


def mse(prediction_col: str = "predicted") -> Column:
    error = absolute_error(prediction_col)
    return avg(error * error)


def rmse(prediction_col: str = "predicted") -> Column:
    return sqrt(mse(prediction_col))


def mae(prediction_col: str = "predicted") -> Column:
    return avg(absolute_error(prediction_col))


def r2(prediction_col: str = "predicted") -> Column:
    """Return 1 - SSE/SST. Null for one sample; with constant actuals, 1 for a perfect fit, else 0."""
    # Merged partial variances of a constant column are not exactly zero, so compare max and min.
    error = mse(prediction_col)
    has_variance = F.max("actual") > F.min("actual")
    score = (
        when(has_variance, 1 - error / var_pop("actual"))
        .when(error == 0, 1.0)
        .otherwise(0.0)
    )
    return when(count("actual") > 1, score)


def format_decimal(number: Column | str, decimals: int) -> Column:
    """Format `number` with a fixed number of decimal places, preserving nulls."""
    return when(isnotnull(number), format_string(f"%.{decimals}f", number))
