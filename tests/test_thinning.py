"""Test that thinning matches a sequential reference, regardless of block boundaries."""

import math
import tracemalloc
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmill.analytics.thresholds import tune_thresholds
from signalmill.model import HEARTBEAT
from signalmill.operators import thinning
from signalmill.operators import thinning_tasks as tasks
from signalmill.operators.blocks import BLOCK_KEY, BLOCK_ROWS_SETTING, split_into_blocks
from signalmill.operators.settings import resolve_settings
from tests.support import make_config, create_df, node, sample, to_sorted_tuples

NAN, INF = math.nan, math.inf


def brute_force_thinning(
    points, threshold=None, on_change=False, keep_all=False, heartbeat=None, warmup=1
):
    """Thin (time, value) points sequentially and return (position, reason) for each one kept."""
    retained, last_time, last_value = [], None, None
    for position, (time, value) in enumerate(points):
        is_comparable = value is not None and last_value is not None
        relative_change = (
            abs(value - last_value) / (abs(last_value) + 1e-9) if is_comparable else NAN
        )
        is_failed_read = (
            threshold is not None and value is None and last_value is not None
        )
        if len(retained) < warmup:
            reason = "warmup"
        elif keep_all:
            reason = "all"
        elif on_change and not (is_comparable and value == last_value):
            reason = "change"
        elif threshold is not None and relative_change >= threshold:
            reason = "deadband"
        elif (
            heartbeat is not None
            and time - last_time >= heartbeat
            and not is_failed_read
        ):
            reason = "heartbeat"
        else:
            continue
        retained.append((position, reason))
        last_time, last_value = time, value
    return retained


def thin_in_blocks(points, split_positions, lane):
    table = pa.table(
        {
            "seq": range(len(points)),
            "ts": [time for time, _ in points],
            "value": pa.array([value for _, value in points], pa.float64()),
        }
    )
    boundaries = sorted(
        {0, *(position % len(points) for position in split_positions), len(points)}
    )
    blocks = [tasks.Block(table[start:end]) for start, end in pairwise(boundaries)]
    with patch.object(tasks, "OUTLINE_ROUTES", 1):
        route_rows = pa.concat_tables(
            tasks.routes(block, [lane]) for block in blocks
        ).to_pylist()
    start_states = [{"needs_routes": False, "is_guess": True}] * len(blocks)
    while any(state["is_guess"] for state in start_states):
        input_rows = [
            (
                row | {"routes": None}
                if row["outline"] and not state["needs_routes"]
                else row
            )
            for row, state in zip(route_rows, start_states)
        ]
        (state_batch,) = tasks.follow_routes(
            [pa.RecordBatch.from_pylist(input_rows, tasks.ROUTES_SCHEMA)]
        )
        start_states = state_batch.to_pylist()
    return pa.concat_tables(
        tasks.kept_rows(block, [state]) for block, state in zip(blocks, start_states)
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    steps=st.lists(
        st.tuples(
            st.sampled_from([0, 1, 1, 2, 9]),
            st.one_of(
                st.floats(90, 115),
                st.floats(-3, 3),
                st.sampled_from([None, NAN, INF, -INF, 0.0, 1.0, 1.0, 1e308, -1e308]),
            ),
        ),
        min_size=1,
        max_size=60,
    ),
    cuts=st.lists(st.integers(0, 60), max_size=6),
    threshold=st.sampled_from(
        ["on change", None, -1.0, 0.0, 0.03, 0.1, 0.5, 1.0, 3.0, NAN]
    ),
    keep_all=st.sampled_from([False] * 9 + [True]),
    heartbeat=st.sampled_from([None, 3, 12]),
    warmup=st.integers(1, 5),
)
def test_blockwise_thinning_matches_sequential_reference(
    steps, cuts, threshold, keep_all, heartbeat, warmup
):
    points = [
        (sum(step for step, _ in steps[: n + 1]), steps[n][1])
        for n in range(len(steps))
    ]
    on_change = threshold == "on change"
    threshold = None if on_change else threshold
    lane = dict.fromkeys(tasks.LANE_SCHEMA.names) | {
        "threshold": threshold,
        "on_change": on_change,
        "keep_all": keep_all,
        "heartbeat_us": heartbeat,
        "warmup_left": warmup,
        "n_skipped": 0,
    }
    actual = thin_in_blocks(points, cuts, lane)
    expected = brute_force_thinning(
        points, threshold, on_change, keep_all, heartbeat, warmup
    )
    assert to_sorted_tuples(actual, "seq", "reason") == expected
    expected_skip_counts = [
        curr - prev - 1 for prev, curr in pairwise([-1, *dict(expected)])
    ]
    assert actual["n_skipped"].to_pylist() == expected_skip_counts


@pytest.mark.parametrize("heartbeat, followed", [(60, "routes"), (None, "outline")])
def test_route_count_for_increasing_counter_is_independent_of_block_size(
    heartbeat, followed
):
    lane = dict.fromkeys(tasks.LANE_SCHEMA.names)
    lane |= {
        "threshold": 0.05,
        "heartbeat_us": heartbeat,
        "warmup_left": 1,
        "n_skipped": 0,
    }

    def count_routes(n_rows):
        table = pa.table(
            {"ts": range(n_rows), "value": [1e9 + n for n in range(n_rows)]}
        )
        return len(tasks.routes(tasks.Block(table), [lane])[followed][0])

    assert count_routes(1000) == count_routes(100_000) <= tasks.OUTLINE_ROUTES


def test_large_block_thinning_is_exact_and_uses_linear_memory():
    rng, n_rows = Random(3), 100_001
    values = [100 + 30 * math.sin(n / 9000) + rng.random() for n in range(n_rows)]
    block = tasks.Block(pa.table({"ts": range(n_rows), "value": values}))
    lane = dict.fromkeys(tasks.LANE_SCHEMA.names) | {"warmup_left": 1, "n_skipped": 0}
    thresholds = [0.01, 0.05, 0.3, 0.5]

    tracemalloc.start()
    try:
        results = [
            tasks.find_kept_positions(block, lane | {"threshold": threshold})
            for threshold in thresholds
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 150 * n_rows
    for threshold, positions in zip(thresholds, results):
        assert positions.tolist() == list(
            dict(brute_force_thinning(enumerate(values), threshold))
        )


def test_slow_counter_thinning_with_outlines_matches_reference(set_conf, monkeypatch):
    set_conf(BLOCK_ROWS_SETTING, 200)
    monkeypatch.setattr(tasks, "OUTLINE_ROUTES", 4)
    points = [(n, 2000.0 + n % 1300) for n in range(2000)]
    samples_df = create_df(
        [sample(seq, *point) for seq, point in enumerate(points)], "poll_samples"
    )
    expected = [(position,) for position, _ in brute_force_thinning(points, 0.05)]
    assert (
        to_sorted_tuples(thinning.apply_deadband(samples_df, 0.05), "seq") == expected
    )


def test_publish_all_signals_bypass_python_udf(monkeypatch):
    monkeypatch.setattr(tasks, "kept_rows", lambda block, lanes: 1 / 0)
    points = [(2, 1.0), (0, None), (1, 1.0)]
    assert get_keep_reasons(points, publish_all=True) == ["all", "warmup", "warmup"]


def get_keep_reasons(points, **node_options):
    samples_df = create_df(
        [sample(seq, *point) for seq, point in enumerate(points)], "poll_samples"
    )
    policy_df = resolve_settings(
        create_df(make_config(node(**node_options)), "controller_config")
    )
    reason_by_seq = dict(
        to_sorted_tuples(
            thinning.apply_publish_policy(samples_df, policy_df, warmup=2),
            "seq",
            "reason",
        )
    )
    return [reason_by_seq.get(seq) for seq in range(len(points))]


def test_drift_accumulates_and_failed_reads_are_suppressed_until_heartbeat():
    expected_by_point = {
        (0, 100.0): "warmup",
        (1, 100.0): "warmup",
        (2, 100.6): None,
        (3, 101.0): None,
        (4, 101.2): "deadband",
        (63, 101.2): None,
        (64, 101.2): "heartbeat",
        (65, NAN): None,
        (124, NAN): "heartbeat",
        (125, 500.0): None,
        (184, None): None,
        (185, 500.0): "heartbeat",
    }
    assert get_keep_reasons(expected_by_point, variation_threshold=0.01) == list(
        expected_by_point.values()
    )


def test_run_status_is_published_on_change():
    points = list(enumerate([1.0, 1.0, 1.0, 0.0, 0.0, None, None]))
    expected = ["warmup", "warmup", None, "change", None, "change", "change"]
    assert get_keep_reasons(points, is_run_status=True) == expected


def test_block_size_is_bounded_with_bursty_duplicate_and_outlier_timestamps(set_conf):
    set_conf(BLOCK_ROWS_SETTING, 100)
    offsets_s = [
        -1.7e9,
        *range(0, 3000, 10),
        *(500 + n / 1000 for n in range(600)),
        *[2000] * 450,
    ]
    skewed_samples = [
        sample(seq, offset_s, 1.0 + seq % 7) for seq, offset_s in enumerate(offsets_s)
    ]
    blocks = split_into_blocks(
        create_df([*skewed_samples, sample(-1, 0, 1.0, "quiet")], "poll_samples")
    )

    block_sizes = [
        size
        for (size,) in to_sorted_tuples(blocks.cut.groupBy(BLOCK_KEY).count(), "count")
    ]
    assert max(block_sizes) <= 100 and sum(block_sizes) == len(skewed_samples)
    assert to_sorted_tuples(blocks.whole, "seq") == [(-1,)]

    skewed_samples.sort(key=lambda row: (row["ts"], row["seq"]))
    points = [(row["ts"].timestamp(), row["value"]) for row in skewed_samples]
    expected = [
        skewed_samples[position]["seq"]
        for position, _ in brute_force_thinning(points, 0.8, heartbeat=60)
    ]
    lanes = thinning.make_lanes(blocks.signals, threshold=0.8, heartbeat_us=HEARTBEAT)
    assert to_sorted_tuples(thinning.thin(blocks, lanes), "seq") == sorted(
        zip([-1, *expected])
    )


def test_threshold_tuning_matches_reference_bisection(set_conf):
    set_conf(BLOCK_ROWS_SETTING, 150)
    rng = Random(2)
    series = {
        "noisy": [rng.gauss(100, 4) for _ in range(500)] + [None, NAN, INF],
        "ramp": [1.01**n for n in range(120)],
        "flat": [5.0] * 20,
        "wild": [(-1.0) ** n for n in range(30)],
        "single": [0.0],
        "broken": [None, NAN],
    }
    poll_rows = [
        (n // 2, value, name)
        for name, values in series.items()
        for n, value in enumerate(values)
    ]
    samples_df = create_df(
        [sample(seq, *fields) for seq, fields in enumerate(poll_rows)], "poll_samples"
    )
    policy_df = resolve_settings(
        create_df(make_config(*map(node, series)), "controller_config")
    )

    expected = []
    for name, values in series.items():
        points = [
            (0, value) for value in values if value is not None and math.isfinite(value)
        ]
        low, high = 0, 0.5
        for _ in range(8):
            mid = (low + high) / 2
            meets_target = 5 * len(brute_force_thinning(points, mid)) <= len(points)
            low, high = (low, mid) if meets_target else (mid, high)
        if n_kept := len(brute_force_thinning(points, high)):
            tuning_result = high, len(points), n_kept, 5 * n_kept <= len(points)
            expected.append(("plc", 2, f"cell/{name}", 0.05, *tuning_result))
    assert to_sorted_tuples(tune_thresholds(samples_df, policy_df)) == sorted(expected)
