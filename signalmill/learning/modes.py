"""Identify the fleet's operating modes by clustering pressure, flow and power."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.learning import windows as win
from signalmill.learning.linear import store
from signalmill.workspace import materialize

SIGNALS = [win.PRESSURE, win.FLOW, win.POWER]
FEATURES = [f"z_{name}" for name in SIGNALS]
N_MODES = 4
SEED = 1


def build_standardized_windows(readings: DataFrame) -> DataFrame:
    """Return complete windows with each signal as a per-controller z-score (0 if constant)."""
    windows = materialize(win.complete_windows(readings, SIGNALS))
    z_scores = [F.zeroifnull(win.z_score(name)).alias(f"z_{name}") for name in SIGNALS]
    profiles = materialize(win.profiles(windows, SIGNALS))
    return windows.join(profiles, "controller").select(*win.WINDOW_KEY, *z_scores)


def fit_centroids(windows: DataFrame, n_modes: int = N_MODES) -> list[list[float]]:
    """Return k-means centroids by ascending power, capped at the number of distinct windows."""
    if windows.isEmpty():
        return []
    vectors = windows.select(array_to_vector(F.array(FEATURES)).alias("features"))
    model = KMeans(k=n_modes, seed=SEED, maxIter=50, tol=1e-3).fit(vectors)
    return sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda z: z[::-1],
    )


def nearest_mode(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to a standardized window."""
    distances = F.array(
        [
            sum((F.col(name) - z) ** 2 for name, z in zip(FEATURES, centroid))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int")


def discover_modes(
    readings: DataFrame, output: str, n_modes: int = N_MODES
) -> DataFrame:
    """Assign every window to a mode and save the centroids. Mode 1 has the lowest mean power."""
    windows = materialize(build_standardized_windows(readings))
    centroids = fit_centroids(windows, n_modes)
    # K-means stops before exact convergence, so order modes by their assigned windows' mean power.
    power_by_mode = (
        windows.groupBy(nearest_mode(centroids)).agg(F.avg(FEATURES[-1])).collect()
    )
    centroids = [
        centroids[mode - 1]
        for mode, _ in sorted(power_by_mode, key=lambda row: row[::-1])
    ]

    centroid_array = F.array([F.lit(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    exploded = readings.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(centroid_array)
    )
    coordinates = [F.col("col")[i].alias(name) for i, name in enumerate(FEATURES)]
    store(
        exploded.select((F.col("pos") + 1).alias("mode_no"), *coordinates),
        f"{output}/centres",
    )
    return windows.withColumn("mode_no", nearest_mode(centroids))
