"""Each query trains a model, saves it, and returns its per-window predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.learning import anomalies, forecast, modes, soft_sensor
from signalmill.operators.ordered import compute_slice_boundaries
from signalmill.plans import data
from signalmill.workspace import materialize, new_scratch_path


def soft_sensor_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power from pressure and flow for held-out windows, alongside the measured power."""
    return soft_sensor.train_and_test(
        data.load_readings(spark, data_dir), new_scratch_path(spark, "sensor")
    )


def signal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast mean power over the next ten seconds for held-out windows."""
    return forecast.train_and_evaluate(
        data.load_readings(spark, data_dir), new_scratch_path(spark, "forecast")
    )


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window to one of four fleet-wide operating modes."""
    return modes.discover_modes(
        data.load_readings(spark, data_dir), new_scratch_path(spark, "modes")
    )


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window by its deviation from the normal covariance of its machine's signals."""
    return anomalies.score_windows(data.load_readings(spark, data_dir))


def _load_readings_and_feedback(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return data.load_readings(spark, data_dir), data.table(
        spark, data_dir, "operator_feedback"
    )
