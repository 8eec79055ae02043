"""One boundary-condition test per report, with hand-calculated expected results."""

import json
import math
from datetime import date

import pytest

from signalmill.model import RAW_TOPIC, SECOND
from signalmill.plans.index import all_queries
from tests import support
from tests.support import (
    ABSENT,
    at,
    make_config,
    make_message,
    node,
    make_reading,
    make_record,
    make_rule,
)

# Midnight is at second 600.
DAY_1, DAY_2 = date(2025, 3, 3), date(2025, 3, 4)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on input tables and checks the given space-separated columns."""

    def assert_query_result(query_name, columns, expected, **tables):
        result_df = all_queries()[query_name](
            spark, support.write_data_folder(tmp_path / query_name, **tables)
        )
        support.assert_same_rows(
            support.to_sorted_tuples(result_df, *columns.split()), expected
        )

    return assert_query_result


def make_readings(**series):
    """Build readings from a {seconds: value} mapping per signal name, assigning ids in input order."""
    points = [
        (*point, name) for name, values in series.items() for point in values.items()
    ]
    return [make_reading(row_id, *point) for row_id, point in enumerate(points)]


def make_samples(**series):
    """Build samples from a list of (seconds, value) pairs per signal name, in input order."""
    points = [(*point, name) for name, values in series.items() for point in values]
    return [support.sample(seq, *point) for seq, point in enumerate(points)]


def test_run_time_splits_at_midnight_and_start_requires_recent_stopped_state(expect):
    readings = make_readings(run={540: 0, 610: -9999, 660: 1, 781: 0, 902: 1})
    expected = [
        (DAY_1, 0, 60 * SECOND, 0.0, 0),
        (DAY_2, 240 * SECOND, 180 * SECOND, 4 / 7, 1),
    ]
    columns = "day running_us standing_us utilization n_starts"
    expect("daily_run_time", columns, expected, readings=readings)


def test_status_interval_tolerates_gap_of_exactly_two_heartbeats(expect):
    readings = make_readings(run={0: 1, 5: -9999, 120: 2, 240: 0, 361: 0})
    expected = [
        (at(0), at(240), True, "change", 2),
        (at(240), at(240), False, "silence", 1),
        (at(361), at(361), False, "silence", 1),
    ]
    expect(
        "status_intervals",
        "start_ts end_ts is_on ended_by n_readings",
        expected,
        readings=readings,
    )


def test_energy_consumption_counts_from_zero_after_midnight_counter_reset(expect):
    readings = make_readings(energy={0: 10, 599: 12, 600: 1, 700: -9999, 800: 4})
    expected = [(DAY_1, 0, 2, 12), (DAY_2, 1, 4, 4)]
    expect(
        "energy_consumption",
        "day n_resets consumption closing_value",
        expected,
        readings=readings,
    )


def test_run_state_applies_from_its_timestamp_through_two_heartbeats(expect):
    readings = make_readings(
        run={10: 1, 200: 0}, p={9: 1, 10: 2, 130: 4, 130.000001: 8, 200: 7}
    )
    expected = [("running", 2, 3.0), ("standing", 1, 7.0), ("unknown", 2, 4.5)]
    expect(
        "measurements_by_run_state",
        "run_state n_readings mean_value",
        expected,
        readings=readings,
    )


def test_sentinel_ends_hold_and_adds_no_time_coverage(expect):
    readings = make_readings(p={0: 10, 15: 20, 30: -9999, 90: 6})
    buckets = [(0, 30, 15.0), (60, 30, 6.0), (120, 60, 6.0), (180, 30, 6.0)]
    expected = [(at(start), seconds * SECOND, mean) for start, seconds, mean in buckets]
    expect(
        "time_weighted_means",
        "ts covered_us weighted_mean",
        expected,
        readings=readings,
    )


def test_daily_percentiles_are_discrete_and_null_for_sentinel_only_days(expect):
    readings = make_readings(
        p={0: 6, 1: 1, 2: 3, 3: 2, 4: -9993, 600: -9999}, run={0: 1}
    )
    expected = [
        (DAY_1, 4, 1, 3.0, math.sqrt(14 / 3), 2, 6),
        (DAY_2, 0, 1, None, None, None, None),
    ]
    columns = "day n_valid n_sentinels mean_value stddev_value median_value p95_value"
    expect("daily_signal_report", columns, expected, readings=readings)


def test_forward_fill_does_not_propagate_filled_values(expect):
    points = [(0.5, 3, "flow"), (120, 1, "p_main"), (121, 2, "p_main")]
    readings = [
        make_reading(n, *point, controller="press_01") for n, point in enumerate(points)
    ]
    expected = [(at(0), 3.0, None), (at(120), 3.0, 1.0), (at(121), None, 2.0)]
    expect(
        "forward_filled_pivot_1s",
        "ts press_01_flow press_01_p_main",
        expected,
        readings=readings,
    )


def test_downsample_reports_earliest_timestamp_of_max_per_pixel(expect):
    readings = make_readings(p={0: 5, 0.1: 9, 0.2: 9, 1: 1, 2000: 2, 5000: -9999})
    expected = [(0, 5, 1, 9, at(0.1)), (1999, 2, 2, 2, at(2000))]
    columns = "pixel first_value last_value max_value max_ts"
    expect("dashboard_downsample", columns, expected, readings=readings)


def test_anomaly_baseline_lookback_is_exactly_one_minute(expect):
    baseline = {second: 1 + 2 * (second % 2) for second in range(20)}
    readings = make_readings(p=baseline | {60: 12}, q=baseline | {60.000001: 12})
    expected = [("plc_P", 20, 2.0, 10 / math.sqrt(20 / 19))]
    expect(
        "rolling_anomalies",
        "code n_baseline baseline_mean z_score",
        expected,
        readings=readings,
    )


def test_correlation_requires_ten_shared_buckets_and_nonzero_variance(expect):
    rising = {10 * n: n for n in range(10)}
    falling = {s: -2 * n for s, n in rising.items()}
    too_short = {10 * n: n for n in range(9)}
    readings = make_readings(
        a=rising, b=falling, c=dict.fromkeys(rising, 4), d=too_short
    )
    expected_pairs = [
        ("plc_A", "plc_B", -1.0),
        ("plc_A", "plc_C", None),
        ("plc_B", "plc_C", None),
    ]
    expect(
        "signal_correlation",
        "code_a code_b correlation",
        expected_pairs,
        readings=readings,
    )
    expected_groups = [("plc_A", 2), ("plc_A", 2), ("plc_C", 1), ("plc_D", 1)]
    expect(
        "correlated_signal_groups",
        "group_code group_size",
        expected_groups,
        readings=readings,
    )


def test_clipping_removes_masked_outlier_in_second_iteration(expect):
    readings = make_readings(p=dict(enumerate([1, 3] * 10 + [50, 5000])))
    columns = "n_kept n_rounds mean_value low_value high_value"
    expect("clipped_normal_ranges", columns, [(20, 2, 2.0, 1, 3)], readings=readings)


def test_outage_gaps_exclude_readings_within_one_heartbeat_of_boundaries(expect):
    other_series = dict.fromkeys([180, 180.000001, 260, 300.4, 300.5], 1)
    readings = make_readings(p={0: 1, 120: 1, 360.5: -9999}, q=other_series)
    expected = [(at(120), at(360.5), 3)]
    expect(
        "outage_gaps", "gap_start gap_end n_other_readings", expected, readings=readings
    )


def test_sample_and_hold_expires_at_two_heartbeats(expect):
    config = make_config(node(update_interval_ms=60_000))
    expected = [(at(0), 1), (at(60), 1), (at(180), -9999), (at(240), -9999)]
    readings = make_readings(p={0: 1, 130: -9999}, q={0: 5})
    expect(
        "sample_and_hold",
        "ts value",
        expected,
        readings=readings,
        controller_config=config,
    )


def test_config_drift_uses_latest_reading_by_timestamp(expect):
    readings = [
        make_reading(2, 0, 1),
        make_reading(1, 9, 1, tier="1M"),
        make_reading(3, 0, 1, "z"),
    ]
    tables = {
        "readings": readings,
        "controller_config": make_config(node(tier="1S"), node("q")),
    }
    expected = [
        ("tier", "1S", "1M"),
        ("never_stored", None, None),
        ("not_configured", None, None),
    ]
    expect("config_drift", "finding configured stored", expected, **tables)


def test_sensor_is_stuck_after_one_minute_at_constant_nonzero_value(expect):
    values = [(0, 5), (60, 5), (61, None), (62, 5), (121.999999, 5), (122, 0), (200, 0)]
    tables = {
        "poll_samples": make_samples(p=values),
        "controller_config": make_config(node()),
    }
    expect("stuck_sensors", "start_ts end_ts n_samples", [(at(0), at(60), 2)], **tables)


def test_stall_and_pause_thresholds_are_exclusive(expect):
    values = [(second, 1) for second in (0, 0, 1, 3, 5.000001, 125.000002)]
    tables = {
        "poll_samples": make_samples(p=values),
        "controller_config": make_config(node()),
    }
    columns = "n_polls n_repeats n_pauses n_stalls median_step_us max_step_us"
    expect(
        "poll_timing_report",
        columns,
        [(5, 1, 1, 1, 2 * SECOND, 2 * SECOND + 1)],
        **tables,
    )


def test_consecutive_nan_statuses_each_count_as_a_change(expect):
    values = list(enumerate([1, 1, math.nan, math.nan, 1, 1, 2]))
    config = make_config(node(is_run_status=True))
    tables = {"poll_samples": make_samples(p=values), "controller_config": config}
    expect("status_changes", "seq", zip([0, 2, 3, 4, 6]), **tables)


def test_publish_reduction_counts_each_sample_under_one_reason(expect):
    values = [*((second, 100) for second in range(11)), (11, 106), (71, 106)]
    config = make_config(node("p"), node("q", publish_all=True))
    tables = {
        "poll_samples": make_samples(p=values, q=values, z=values),
        "controller_config": config,
    }
    expected = [(True, 10, 0, 1, 1, 1), (True, 10, 3, 0, 0, 0), (False, 0, 0, 0, 0, 13)]
    columns = "configured n_warmup n_all n_deadband n_heartbeat n_suppressed"
    expect("publish_reduction_report", columns, expected, **tables)


def test_wider_deadband_retains_fewer_samples_with_higher_error(expect):
    values = list(enumerate([100, 101.5, 107, 1e9]))
    tables = {
        "poll_samples": make_samples(p=values),
        "controller_config": make_config(node()),
    }
    expected = [
        (0.005, 3, 0.0),
        (0.01, 3, 0.0),
        (0.02, 2, 1.5),
        (0.05, 2, 1.5),
        (0.1, 1, 7.0),
    ]
    expect("threshold_sweep", "threshold n_kept max_error", expected, **tables)


def test_insert_missing_preserves_existing_row_with_all_null_values(expect):
    staged = [
        {"ts": at(second), "press_01_flow": 1.0, "mill_03_vibr": 2.0}
        for second in (0, 1)
    ]
    tables = {"wide_1s": [{"ts": at(0)}], "wide_1s_staged": staged}
    expected = [(at(0), None, None), (at(1), 1.0, 2.0)]
    expect("wide_insert_missing", "ts press_01_flow mill_03_vibr", expected, **tables)


def test_audit_distinguishes_mismatched_missing_and_orphaned_cells_from_pending(expect):
    readings = [
        make_reading(n, n, 1, "flow", controller="press_01") for n in (0, 1, 2, 4)
    ]
    wide_rows = [
        {"ts": at(second), "press_01_flow": value}
        for second, value in [(0, 1), (1, 2), (3, 1)]
    ]
    columns = "n_right n_wrong n_missing n_unbacked"
    expect(
        "wide_table_audit",
        columns,
        [(1, 1, 1, 1)],
        readings=readings,
        wide_1s=wide_rows,
    )


def test_tier_retaining_exactly_90_percent_is_recommended(expect):
    evenly_spaced = dict.fromkeys(range(8), 1)
    readings = make_readings(
        p=evenly_spaced | {8: 1, 8.5: 1}, q=evenly_spaced | {7.5: 1}
    )
    expected = [("plc_P", "1S"), ("plc_Q", "500mS")]
    expect("tier_advice", "code advised_tier", expected, readings=readings)


def test_signal_overview_includes_codes_from_either_table(expect):
    readings = [
        make_reading(-second, second, second, "run", controller="press_01")
        for second in (1, 2)
    ]
    tables = {"readings": readings, "signal_catalog": [make_reading(0, 0, 0)]}
    expected = [("plc_P", True, False, 0, None), ("press_01_RUN", False, True, 2, 2)]
    expect(
        "sql_signal_overview",
        "code in_catalog in_wide n_readings last_value",
        expected,
        **tables,
    )


def test_rule_coverage_counts_only_complete_raw_messages(expect):
    rule_specs = [
        ("p", None),
        ("p", "Int32"),
        ("q", "float"),
        ("z", None),
        (None, None),
        (None, None),
    ]
    payloads = [
        make_record(),
        make_record(value=None),
        make_record(name="q"),
        make_record(name="z", tier=ABSENT),
    ]
    tables = {
        "transform_rules": [
            make_rule(order, *fields, 2.0) for order, fields in enumerate(rule_specs)
        ],
        "broker_messages": [
            make_message(seq, payload, RAW_TOPIC)
            for seq, payload in enumerate(payloads)
        ],
    }
    states = ["active", "shadowed", "pass_through", "unused", "unused", "unused"]
    expected = zip(range(6), states, [2, 0, 1, 0, 0, 0])
    expect("rule_coverage", "rule_order state n_messages", expected, **tables)


def test_conversion_audit_counts_literal_sentinel_only_when_written_as_float(expect):
    values = [-9996.0, math.nan, -9996, "nan", " ", None, [], "1.5"]
    messages = [
        make_message(seq, make_record(value=value)) for seq, value in enumerate(values)
    ]
    expected = [("float", -9996, 2), ("string", -9996, 1), ("string", -9995, 1)]
    expect(
        "conversion_audit",
        "source_kind sentinel n_messages",
        expected,
        broker_messages=messages,
    )


def test_backup_file_check_stops_at_first_incomplete_record(expect):
    # These test files are intentionally malformed.
    file_contents = {
        "backup_a.json": json.dumps(
            [make_record(tier=ABSENT), make_record(ts=ABSENT), {}]
        ),
        "backup_b.json": "[]",
        "backup_c.json": "[{",
        "backup_d.json": "7",
        "Backup_e.json": "[]",
    }
    files = [{"file_name": name, "body": body} for name, body in file_contents.items()]
    defects = ["incomplete_record", None, "undecodable", "not_records", "other_name"]
    expected = zip(file_contents, defects, [2, None, None, None, None])
    expect(
        "backup_file_check",
        "file_name defect bad_record_no",
        expected,
        spool_files=files,
    )
