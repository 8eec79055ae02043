"""Soft sensor that estimates power from pressure and flow when a machine's power sensor fails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.learning.linear import store
from signalmill.learning.windows import (
    FLOW,
    POWER,
    PRESSURE,
    WINDOW_KEY,
    complete_windows,
    split_by_time,
)
from signalmill.workspace import materialize

MIN_WINDOWS = 10
# Pressure and flow are correlated, so a small ridge penalty stabilizes their coefficients.
RIDGE = 0.01


def fit_sensors(windows: DataFrame) -> DataFrame:
    """Fit one ridge regression per controller, solved from covariances in a single aggregation."""
    # The epsilon gives a zero-variance feature a coefficient of 0.
    pressure_var, flow_var = (
        F.var_pop(name) * (1 + RIDGE) + 1e-12 for name in (PRESSURE, FLOW)
    )
    pressure_flow_cov = F.covar_pop(PRESSURE, FLOW)
    pressure_power_cov = F.covar_pop(PRESSURE, POWER)
    flow_power_cov = F.covar_pop(FLOW, POWER)
    determinant = pressure_var * flow_var - pressure_flow_cov**2
    pressure_coef = (
        pressure_power_cov * flow_var - flow_power_cov * pressure_flow_cov
    ) / determinant
    flow_coef = (
        flow_power_cov * pressure_var - pressure_power_cov * pressure_flow_cov
    ) / determinant
    intercept = F.avg(POWER) - pressure_coef * F.avg(PRESSURE) - flow_coef * F.avg(FLOW)
    return windows.groupBy("controller").agg(
        intercept.alias("intercept"),
        pressure_coef.alias("per_pressure"),
        flow_coef.alias("per_flow"),
        F.count("*").alias("n_training"),
    )


def estimate_power(windows: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add a `predicted` power column to windows that have pressure and flow."""
    weighted_sum = F.col("per_pressure") * F.col(PRESSURE) + F.col("per_flow") * F.col(
        FLOW
    )
    predicted = (F.col("intercept") + weighted_sum).alias("predicted")
    return windows.join(coefficients, "controller").select(*windows.columns, predicted)


def train_and_test(readings: DataFrame, output: str) -> DataFrame:
    """Train on each controller's earlier windows; save the model and its holdout predictions."""
    windows = materialize(complete_windows(readings, [PRESSURE, FLOW, POWER]))
    examples = split_by_time(windows, MIN_WINDOWS)
    coefficients = store(fit_sensors(examples.filter("is_training")), f"{output}/model")
    predictions = estimate_power(examples.filter("NOT is_training"), coefficients)
    return store(
        predictions.select(*WINDOW_KEY, F.col(POWER).alias("actual"), "predicted"),
        f"{output}/predictions",
    )
