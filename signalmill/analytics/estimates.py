"""Planning estimates from mergeable sketches: single-pass, with bounded state even for hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.time import bucket, elapsed_micros
from signalmill.functions.values import is_valid_measurement
from signalmill.model import RESOLUTIONS
from signalmill.operators import messages as wire

# Quantiles have a relative rank error of at most 1/5000; distinct counts a standard error of 0.6%.
QUANTILE_ACCURACY = 5000
DISTINCT_SKETCH_BITS = 15


def _approx_percentiles(value: Column, percentiles: dict[str, int]) -> list[Column]:
    probabilities = [percentile / 100 for percentile in percentiles.values()]
    estimates = F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(percentiles)]


def estimate_value_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the p01, p50 and p99 of valid measurements per code."""
    estimates = _approx_percentiles(
        F.col("value").cast("double"), {"p01": 1, "p50": 50, "p99": 99}
    )
    return (
        readings.filter(is_valid_measurement())
        .groupBy("code")
        .agg(F.count("*").alias("n_readings"), *estimates)
    )


def estimate_delivery_latency(messages: DataFrame) -> DataFrame:
    """Estimate latency percentiles from event time to broker receipt, per topic and controller."""
    latency = elapsed_micros("ts", "received_at")
    estimates = _approx_percentiles(
        latency, {"p50_delay_us": 50, "p95_delay_us": 95, "p99_delay_us": 99}
    )
    return (
        wire.decode(messages, ["controller", "ts"])
        .dropna(subset=["controller", "ts"])
        .groupBy("topic", "controller")
        .agg(
            F.count("*").alias("n_messages"),
            *estimates,
            F.max(latency).alias("max_delay_us")
        )
    )


def estimate_wide_table_sizes(readings: DataFrame) -> DataFrame:
    """Estimate the row and non-null cell counts of each site's wide table at each resolution."""

    def approx_distinct(*columns: Column | str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), DISTINCT_SKETCH_BITS)
        )

    sizes = [
        F.struct(
            F.lit(resolution).alias("resolution"),
            F.count("*").alias("n_readings"),
            approx_distinct(bucket("ts", width_us)).alias("est_rows"),
            approx_distinct(bucket("ts", width_us), "code").alias("est_cells"),
        )
        for resolution, width_us in RESOLUTIONS.items()
    ]
    sizes_by_site = readings.groupBy("site").agg(F.array(*sizes).alias("sizes"))
    return sizes_by_site.select("site", F.inline("sizes"))
