"""Summary statistics, normal ranges and outlier detection for measurements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.aggregates import decimal_mean
from signalmill.functions.time import utc_day
from signalmill.functions.values import is_sentinel, is_valid, is_valid_measurement
from signalmill.model import MINUTE, SERIES_KEY
from signalmill.operators import ordered
from signalmill.operators.percentiles import exact_percentiles
from signalmill.workspace import materialize

_FIXED_POINT_SCALE = 1_000_000


def _sample_stddev(sum_squares: Column, n: Column, all_equal: Column) -> Column:
    """Compute the sample standard deviation from a sum of squared deviations; null if n < 2."""
    stddev = F.sqrt(F.greatest(sum_squares, F.lit(0.0)) / (n - 1))
    return F.when(n > 1, F.when(all_equal, 0.0).otherwise(stddev))


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute min, max, mean, stddev, and exact median and p95 per measurement and UTC day."""
    keys = [*SERIES_KEY, "day"]
    valid_value = F.when(is_valid(), F.col("value"))
    measurements = readings.filter(~F.col("is_run_status")).withColumn(
        "day", utc_day("ts")
    )
    n = F.count(valid_value)
    all_equal = F.min(valid_value) == F.max(valid_value)
    daily_stats = measurements.groupBy(keys).agg(
        n.alias("n_valid"),
        F.count_if(is_sentinel()).alias("n_sentinels"),
        F.min(valid_value).alias("min_value"),
        F.max(valid_value).alias("max_value"),
        decimal_mean(valid_value).alias("mean_value"),
        _sample_stddev(n * F.var_pop(valid_value), n, all_equal).alias("stddev_value"),
    )
    percentiles = {"median_value": 50, "p95_value": 95}
    daily_percentiles = exact_percentiles(
        measurements.filter(is_valid()), keys, "value", percentiles
    )
    return daily_stats.join(daily_percentiles, keys, "left")


def detect_spikes(
    readings: DataFrame,
    lookback_us: int = MINUTE,
    min_baseline_size: int = 20,
    z_threshold: float = 4,
) -> DataFrame:
    """Return measurements whose absolute z-score against a trailing window exceeds `z_threshold`.

    A sliding window frame would re-aggregate the entire baseline for every row. Instead, each
    baseline is the difference of two cumulative sums, stored in fixed point (millionths) to avoid
    catastrophic cancellation.
    """
    measurements = readings.filter(is_valid_measurement()).select(
        *SERIES_KEY, "id", "code", "ts", "value", F.unix_micros("ts").alias("us")
    )
    series_window = Window.partitionBy(*SERIES_KEY, "slice_no").orderBy("us")

    def baseline_sum(term: Column) -> Column:
        running_sum, expired_sum = (
            F.sum(term).over(
                series_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
            for frame_end in (0, -lookback_us - 1)
        )
        return running_sum - F.zeroifnull(expired_sum) - term

    scaled_value = (F.col("value") * _FIXED_POINT_SCALE).cast("decimal(15,0)")
    sum_terms = {
        "n_baseline": F.lit(1),
        "total": scaled_value,
        "squares": scaled_value * scaled_value,
    }
    n, total = F.col("n_baseline"), F.col("total")
    truncated_mean = F.call_function("div", total, n)
    remainder = total % n
    shifted_sum_squares = F.col("squares") - truncated_mean * (total + remainder)
    mean_correction = remainder.cast("double") / n
    stddev = F.sqrt(
        (shifted_sum_squares.cast("double") - n * mean_correction**2) / (n - 1)
    )
    z_score = F.try_divide(
        (scaled_value - truncated_mean).cast("double") - mean_correction, stddev
    )
    return (
        ordered.with_overlap(measurements, look_back=lookback_us)
        .withColumns({name: baseline_sum(term) for name, term in sum_terms.items()})
        .withColumn(
            "z_score",
            F.when(~F.col("is_copy") & (n >= max(min_baseline_size, 2)), z_score),
        )
        .filter(F.abs("z_score") > z_threshold)
        .withColumn("baseline_mean", total.cast("double") / n / _FIXED_POINT_SCALE)
        .select("id", "code", "ts", "value", "n_baseline", "baseline_mean", "z_score")
    )


def _sigma_clip(
    histogram: DataFrame, ranges: DataFrame, max_deviation: Column
) -> DataFrame:
    """Recompute `ranges`, excluding values more than `max_deviation` from their series mean."""
    value, weight = F.col("value"), F.col("count")
    in_range = value.between(F.col("low_value"), F.col("high_value"))
    # Centre on the median before squaring, since it is robust to outliers.
    centred = (value - F.col("median")).cast("double")
    n = F.sum(weight)
    sum_squares = F.sum(weight * centred**2) - F.sum(weight * centred) ** 2 / n
    return (
        histogram.join(ranges, SERIES_KEY)
        .filter(in_range & (F.abs(value - F.col("mean_value")) <= max_deviation))
        .groupBy(*SERIES_KEY, "n_readings", "median")
        .agg(
            n.alias("n_kept"),
            (F.max("n_rounds") + 1).alias("n_rounds"),
            (F.sum(value * weight).cast("double") / n).alias("mean_value"),
            _sample_stddev(sum_squares, n, F.min(value) == F.max(value)).alias(
                "stddev_value"
            ),
            F.min(value).alias("low_value"),
            F.max(value).alias("high_value"),
        )
    )


def compute_normal_ranges(
    readings: DataFrame, n_sigma: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute each measurement's range after removing outliers by iterative sigma clipping.

    Each iteration scans a value histogram instead of the raw readings and skips converged series.
    """
    measurements = readings.filter(is_valid_measurement())
    histogram = materialize(measurements.groupBy(*SERIES_KEY, "value").count())
    ranges = measurements.groupBy(SERIES_KEY).agg(
        F.count("*").alias("n_readings"),
        F.percentile_approx("value", 0.5, 100).alias("median"),
        F.count("*").alias("n_kept"),
        F.lit(0).alias("n_rounds"),
        decimal_mean().alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
    )
    # A small tolerance prevents rounding errors from clipping values exactly on the boundary.
    max_deviation = n_sigma * (1 + 1e-12) * F.col("stddev_value")
    low = F.col("low_value")
    mean = F.col("mean_value")
    high = F.col("high_value")
    has_outliers = (low < high) & (F.greatest(high - mean, mean - low) > max_deviation)
    for _ in range(max_iterations):
        ranges = materialize(ranges)
        unconverged = ranges.filter(has_outliers)
        if unconverged.isEmpty():
            break
        ranges = ranges.filter(~has_outliers).unionByName(
            _sigma_clip(histogram, unconverged, max_deviation)
        )
    return ranges.drop("median")
