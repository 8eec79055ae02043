"""Tests that sliced operations match their unsliced equivalents over all rows of each key."""

import math
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalmill.model import SECOND
from signalmill.operators import intervals, ordered
from signalmill.operators.percentiles import exact_percentiles
from tests.support import at, create_df, to_sorted_tuples

SCHEMA = "key string, ts timestamp, id bigint, state int"


@pytest.fixture(scope="module")
def history():
    """Return sorted rows spanning many slices, with timestamp ties and both short and long runs."""
    rng, rows = Random(3), []
    for key, n_rows, change_probability in [
        ("busy", 900, 0.3),
        ("lone", 1, 0),
        ("steady", 600, 0.01),
    ]:
        seconds = state = 0
        for _ in range(n_rows):
            seconds += rng.choice([0, 1, 30, 60] * 20 + [61, 5000])
            state = rng.randrange(3) if rng.random() < change_probability else state
            rows.append(
                {"key": key, "ts": at(seconds), "id": len(rows) ** 2, "state": state}
            )
    return rows


def create_shuffled_df(rows):
    return create_df(Random(4).sample(rows, len(rows)), SCHEMA)


def compute_expected_runs(rows, max_gap_s=math.inf, min_duration_s=0):
    runs = []
    for row in rows:
        prev_row = runs[-1][-1] if runs else {}
        same_key_and_state = (prev_row.get("key"), prev_row.get("state")) == (
            row["key"],
            row["state"],
        )
        if (
            not same_key_and_state
            or (row["ts"] - prev_row["ts"]).total_seconds() > max_gap_s
        ):
            runs.append([])
        runs[-1].append(row)
    return [
        (
            run[0]["id"],
            run[0]["key"],
            run[0]["state"],
            run[0]["ts"],
            run[-1]["ts"],
            len(run),
        )
        for run in runs
        if (run[-1]["ts"] - run[0]["ts"]).total_seconds() >= min_duration_s
    ]


def collect_runs(runs_df):
    return to_sorted_tuples(
        runs_df, "id", "key", "state", "start_ts", "end_ts", "n_rows"
    )


def test_sliced_windows_match_unsliced_windows(history):
    df = create_shuffled_df(history)
    key_window = Window.partitionBy("key").orderBy("ts", "id")
    sliced_df = ordered.apply_sliced_window(
        df,
        ["key"],
        ["ts", "id"],
        ordered.time_slice(),
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
        so_far=ordered.running_sum(F.col("state")),
        total=ordered.key_total(F.col("state")),
    )
    expected_df = df.select(
        "id",
        F.lag("id").over(key_window),
        F.lead("id").over(key_window),
        F.sum("state").over(key_window),
        F.sum("state").over(Window.partitionBy("key")),
    )
    actual_df = sliced_df.selectExpr(
        "id", "before.id AS a", "after.id AS b", "so_far", "total"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_runs_merge_across_slices_and_split_on_gaps(history):
    runs_df = intervals.collapse_runs(
        create_shuffled_df(history), ["key"], ["state"], "id", 60 * SECOND
    )
    assert collect_runs(runs_df) == compute_expected_runs(history, max_gap_s=60)


def test_min_duration_applies_to_runs_merged_across_slice_boundaries(history):
    df = create_shuffled_df(history)
    runs_df = intervals.collapse_runs(
        df, ["key"], ["state"], "id", min_duration=120 * SECOND
    )
    assert collect_runs(runs_df) == compute_expected_runs(history, min_duration_s=120)


def test_slowly_changing_runs_match_reference_implementation(history):
    runs_df = intervals.collapse_slowly_changing_runs(
        create_shuffled_df(history), ["key"], ["state"], "id"
    )
    assert collect_runs(runs_df) == compute_expected_runs(history)


def test_ranks_are_consecutive_for_sparse_positions():
    positions = [-(2**63), -5, *range(100), *(2**62 + n for n in range(100)), 2**63 - 1]
    df = create_df(
        [{"seq": position} for position in reversed(positions)], "seq bigint"
    )
    ranks = range(1, len(positions) + 1)
    assert to_sorted_tuples(ordered.with_rank(df, "seq", "rank")) == list(
        zip(positions, ranks)
    )


def test_exact_percentiles_use_nearest_rank():
    rng = Random(5)
    values = [
        *(
            ("spread", rng.uniform(-1, 1) * 10 ** rng.randint(-6, 8))
            for _ in range(501)
        ),
        *(("narrow", 1e6 + rng.random()) for _ in range(200)),
        *(("tied", float(rng.randrange(2))) for _ in range(40)),
        ("single", 0.0),
    ]
    percentiles = {"median": 50, "p95": 95, "top": 100}
    expected = []
    for key, group in groupby(sorted(values), itemgetter(0)):
        sorted_values = [value for _, value in group]
        ranks = [
            math.ceil(len(sorted_values) * percentile / 100)
            for percentile in percentiles.values()
        ]
        expected.append((key, *(sorted_values[rank - 1] for rank in ranks)))
    df = create_df([{"key": key, "x": x} for key, x in values], "key string, x double")
    assert (
        to_sorted_tuples(exact_percentiles(df, ["key"], "x", percentiles)) == expected
    )
