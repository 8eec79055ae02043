"""Batch reports on health, data quality, machine operation and value distributions."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.analytics import (
    correlation,
    dashboards,
    distributions,
    estimates,
    health,
    operation,
)
from signalmill.model import RAW_TOPIC, SCALED_TOPIC
from signalmill.plans import data

PANEL_NAMES = ("p_main", "flow")


def liveness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the configured signals and controllers as live, silent or never seen."""
    return health.liveness(
        data.load_readings(spark, data_dir), data.settings(spark, data_dir)
    )


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the settings and the latest readings in the long table."""
    return health.detect_settings_drift(
        data.load_readings(spark, data_dir), data.settings(spark, data_dir)
    )


def outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past gaps in each series and flag controller-wide outages."""
    return health.detect_outages(data.load_readings(spark, data_dir))


def dashboard_recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest pressure and flow readings from the last ten seconds."""
    return dashboards.get_recent_readings(
        data.load_readings(spark, data_dir), PANEL_NAMES
    )


def dashboard_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the full history of each series to 2,000 chart buckets, preserving peaks."""
    return dashboards.downsample(data.load_readings(spark, data_dir))


def time_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute time-weighted means, which change-only publishing does not bias."""
    return operation.compute_time_weighted_means(data.load_readings(spark, data_dir))


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on and off intervals of each status series."""
    return operation.compute_on_off_intervals(data.load_readings(spark, data_dir))


def daily_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily run time, stopped time, utilization and start count."""
    return operation.compute_daily_run_time(data.load_readings(spark, data_dir))


def measurements_by_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measurement by run state (running or stopped)."""
    return operation.summarize_by_run_state(data.load_readings(spark, data_dir))


def energy_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumption from each machine's energy counter, accounting for resets."""
    return operation.compute_daily_consumption(data.load_readings(spark, data_dir))


def daily_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's daily range, mean, spread and exact percentiles."""
    return distributions.compute_daily_summary(data.load_readings(spark, data_dir))


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect measurements that are outliers relative to the preceding minute of their series."""
    return distributions.detect_spikes(data.load_readings(spark, data_dir))


def clipped_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's normal range by iteratively removing outliers."""
    return distributions.compute_normal_ranges(data.load_readings(spark, data_dir))


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each machine's signals."""
    return correlation.compute_pairwise_correlations(
        data.load_readings(spark, data_dir)
    )


def correlated_signal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of highly correlated signals, which are candidates for a coarser tier."""
    return correlation.find_correlated_groups(data.load_readings(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurement's percentiles, for choosing chart ranges and alarm limits."""
    return estimates.estimate_value_quantiles(data.load_readings(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of delivery latency to the broker, for choosing a lateness bound."""
    return estimates.estimate_delivery_latency(
        data.load_messages(spark, data_dir, RAW_TOPIC, SCALED_TOPIC)
    )


def approx_wide_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wide table row and cell counts per site and resolution, for choosing tiers."""
    return estimates.estimate_wide_table_sizes(data.load_readings(spark, data_dir))
