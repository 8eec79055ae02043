"""Multivariate anomaly detection on windows of machine signals, using Mahalanobis distance."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.learning import windows as win
from signalmill.workspace import materialize

SIGNALS = [win.PRESSURE, win.FLOW, win.POWER, win.VIBRATION]
MIN_WINDOWS = 20
MIN_DETERMINANT = 1e-9
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47


def _invert_matrix(matrix: Column) -> Column:
    """Invert a correlation matrix stored in row-major order; return null if it is near-singular."""

    @F.pandas_udf("array<double>")
    def invert(matrices: pd.Series) -> pd.Series:
        def try_invert(flat_matrix: np.ndarray) -> np.ndarray | None:
            square_matrix = np.reshape(flat_matrix, (len(SIGNALS), len(SIGNALS)))
            is_invertible = np.linalg.det(square_matrix) >= MIN_DETERMINANT
            return np.linalg.inv(square_matrix).ravel() if is_invertible else None

        return matrices.map(try_invert, na_action="ignore")

    return invert(matrix)


def fit_baselines(windows: DataFrame) -> DataFrame:
    """Compute each controller's signal means, sample standard deviations and inverse correlation.

    `inverse` is null if there are too few windows, a constant signal or a near-singular matrix.
    """
    is_usable = F.count("*") >= MIN_WINDOWS
    for name in SIGNALS:
        is_usable &= F.min(name) < F.max(name)

    def correlation(a: str, b: str) -> Column:
        if a == b:
            return F.lit(1.0)
        return F.try_divide(
            F.covar_samp(*sorted([a, b])), F.stddev_samp(a) * F.stddev_samp(b)
        )

    matrix = F.array([correlation(a, b) for a in SIGNALS for b in SIGNALS])
    return (
        windows.groupBy("controller")
        .agg(
            *(F.avg(name).alias(f"mean_{name}") for name in SIGNALS),
            *(F.stddev_samp(name).alias(f"scale_{name}") for name in SIGNALS),
            F.when(is_usable, matrix).alias("correlations"),
        )
        .withColumn("inverse", _invert_matrix(F.col("correlations")))
    )


def score_windows(readings: DataFrame) -> DataFrame:
    """Score each complete window by squared Mahalanobis distance from its controller's baseline."""
    windows = materialize(win.complete_windows(readings, SIGNALS))
    products = [win.z_score(a) * win.z_score(b) for a in SIGNALS for b in SIGNALS]
    score = sum(F.col("inverse")[i] * product for i, product in enumerate(products))
    return (
        windows.join(materialize(fit_baselines(windows)), "controller")
        .select(*win.WINDOW_KEY, score.alias("score"))
        .withColumn(
            "is_anomaly", F.coalesce(F.col("score") > ANOMALY_THRESHOLD, F.lit(False))
        )
    )
