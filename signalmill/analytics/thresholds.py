"""Traffic reduction metrics for the publish policy, and per-signal deadband tuning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import is_finite
from signalmill.model import HEARTBEAT, SIGNAL_KEY, VALUE_LIMIT, WARMUP_SAMPLES
from signalmill.operators import thinning
from signalmill.operators.blocks import split_into_blocks
from signalmill.operators.thinning_tasks import REASONS
from signalmill.workspace import materialize

CANDIDATE_THRESHOLDS = (0.005, 0.01, 0.02, 0.05, 0.1)

# Eight bisection steps, four for each pass over the samples.
_TUNING_PASSES = 2
_STEPS_PER_PASS = 4

_NUMBERED_SIGNAL_KEY = [*SIGNAL_KEY, "signal_no"]


def compute_traffic_reduction(samples: DataFrame, settings: DataFrame) -> DataFrame:
    """Count the samples published by each policy rule, and those suppressed, per polled signal."""
    blocks = split_into_blocks(samples)
    configured = blocks.signals.join(settings, SIGNAL_KEY)
    n_samples = F.col("n_samples")
    policy_lanes = thinning.make_policy_lanes(configured.filter("NOT publish_all"))
    n_warmup = F.least(n_samples, F.lit(WARMUP_SAMPLES))
    publish_all_stats = configured.filter("publish_all").select(
        *SIGNAL_KEY,
        n_samples.alias("n_kept"),
        n_warmup.alias("n_warmup"),
        (n_samples - n_warmup).alias("n_all"),
    )
    thinning_stats = thinning.compute_thinning_stats(
        blocks.of_signals(policy_lanes), policy_lanes
    ).drop("n_samples")
    combined_stats = thinning_stats.unionByName(
        publish_all_stats, allowMissingColumns=True
    )
    n_published = F.zeroifnull("n_kept")
    return blocks.signals.join(combined_stats, SIGNAL_KEY, "left").select(
        *SIGNAL_KEY,
        F.col("n_kept").isNotNull().alias("configured"),
        "n_samples",
        *(F.zeroifnull(f"n_{reason}").alias(f"n_{reason}") for reason in REASONS),
        (F.col("n_samples") - n_published).alias("n_suppressed"),
        (n_published / F.col("n_samples")).alias("published_share"),
    )


def _build_threshold_lanes(
    signals: DataFrame, thresholds: Column, **lane_options: int
) -> DataFrame:
    exploded = signals.select(*_NUMBERED_SIGNAL_KEY, F.posexplode(thresholds))
    return thinning.make_lanes(
        exploded, lane_no=F.col("pos"), threshold=F.col("col"), **lane_options
    )


def compare_thresholds(
    samples: DataFrame,
    settings: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute the retained sample count and sample-and-hold error per measurement and threshold."""
    valid_samples = samples.filter(F.abs("value") < VALUE_LIMIT)
    blocks = split_into_blocks(valid_samples, settings.filter("NOT is_run_status"))
    candidates = F.lit(sorted(set(thresholds)))
    lanes = _build_threshold_lanes(blocks.signals, candidates, heartbeat_us=HEARTBEAT)
    mean_error = (F.col("error_sum") / F.col("n_samples")).alias("mean_error")
    return thinning.compute_thinning_stats(blocks, lanes).select(
        *SIGNAL_KEY, "threshold", "n_samples", "n_kept", mean_error, "max_error"
    )


def tune_thresholds(
    samples: DataFrame,
    settings: DataFrame,
    reduction_factor: int = 5,
    max_threshold: float = 0.5,
) -> DataFrame:
    """Bisect for a per-measurement deadband that keeps at most one in `reduction_factor` samples.

    Scanning the samples costs more than evaluating a threshold, so each pass evaluates every
    candidate the next four bisection steps could visit. Those steps then look up the results.
    """
    blocks = split_into_blocks(
        samples.filter(is_finite("value")), settings.filter("NOT is_run_status")
    )
    n_trials = 2**_STEPS_PER_PASS

    def meets_target(n_kept: Column) -> Column:
        return reduction_factor * n_kept <= F.col("n_samples")

    def bisect_step(low: Column, step_size: Column) -> Column:
        mid_trial = F.col("trials")[low + step_size - 1]
        return F.when(meets_target(mid_trial["n_kept"]), low).otherwise(low + step_size)

    step_sizes = F.lit([n_trials >> step for step in range(1, _STEPS_PER_PASS + 1)])
    best_trial = F.col("trials")[F.aggregate(step_sizes, F.lit(0), bisect_step)].alias(
        "chosen"
    )
    best_thresholds, spacing = (
        blocks.signals.withColumn("threshold", F.lit(max_threshold)),
        max_threshold,
    )
    for _ in range(_TUNING_PASSES):
        spacing /= n_trials
        candidates = F.array(
            [F.col("threshold") - step * spacing for step in range(n_trials)]
        )
        best_thresholds = materialize(
            thinning.compute_thinning_stats(
                blocks, _build_threshold_lanes(best_thresholds, candidates)
            )
            .groupBy(*_NUMBERED_SIGNAL_KEY, "n_samples")
            .agg(
                F.sort_array(F.collect_list(F.struct("threshold", "n_kept"))).alias(
                    "trials"
                )
            )
            .select(*_NUMBERED_SIGNAL_KEY, "n_samples", best_trial)
            .select(
                *_NUMBERED_SIGNAL_KEY, "chosen.threshold", "n_samples", "chosen.n_kept"
            )
        )
    configured_threshold = F.col("variation_threshold").alias("configured_threshold")
    return (
        blocks.signals.select(*SIGNAL_KEY, configured_threshold)
        .join(best_thresholds.drop("signal_no"), SIGNAL_KEY)
        .withColumn("target_met", meets_target(F.col("n_kept")))
    )
