"""Batch queries that thin archived samples and analyze polling behavior."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.analytics import health, thresholds
from signalmill.operators import intervals, thinning
from signalmill.operators.settings import DEFAULTS
from signalmill.plans import data


def _load_samples_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return data.samples(spark, data_dir), data.settings(spark, data_dir)


def signal_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective settings for each signal, with defaults applied."""
    return data.settings(spark, data_dir)


def publish_policy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples kept by the publish policy, each with its reason.

    Samples are processed in event-time order, including late arrivals.
    """
    return thinning.apply_publish_policy(*_load_samples_and_settings(spark, data_dir))


def deadband_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep samples that differ by at least five percent from the last kept sample."""
    return thinning.apply_deadband(
        data.samples(spark, data_dir), DEFAULTS["variation_threshold"]
    )


def heartbeat_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one sample per signal and heartbeat interval, measured from the last kept sample."""
    return thinning.apply_heartbeat(data.samples(spark, data_dir))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples at which a status signal changes."""
    return thinning.detect_status_changes(*_load_samples_and_settings(spark, data_dir))


def sample_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each signal at its poll interval by forward-filling the stored changes."""
    return intervals.resample(
        data.load_readings(spark, data_dir), data.settings(spark, data_dir)
    )


def publish_reduction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the publish policy reduces each signal's traffic, broken down by rule."""
    return thresholds.compute_traffic_reduction(
        *_load_samples_and_settings(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five deadband thresholds per measurement by samples kept and resulting error."""
    return thresholds.compare_thresholds(*_load_samples_and_settings(spark, data_dir))


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a deadband threshold for each measurement that reduces its traffic to one fifth."""
    return thresholds.tune_thresholds(*_load_samples_and_settings(spark, data_dir))


def poll_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each signal's actual poll intervals with its configured interval."""
    return health.summarize_poll_intervals(*_load_samples_and_settings(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect measurement flatlines of a minute or more, which the deadband would hide."""
    return health.detect_flatlines(*_load_samples_and_settings(spark, data_dir))
