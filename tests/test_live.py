"""Test streaming tables across restarts and crashes, including readings that arrive days late."""

import logging

import pytest

from signalmill import filesystem
from signalmill.jobs.refresh import CatalogTable
from signalmill.model import RAW_TOPIC
from signalmill.sources.long_table import STORED_SCHEMA, LongTable
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.tables import LiveTable
from signalmill.sources.wide_table import WideTable
from signalmill.streaming import closed_means, monitors, sessions, trends, wide
from tests.support import (
    at,
    crashing,
    append_parquet_file,
    create_df,
    make_message,
    make_reading,
    make_record,
    run_once,
    to_sorted_tuples,
)

DAY_S = 86_400


@pytest.fixture
def options(tmp_path):
    return {name: str(tmp_path / name) for name in ("source", "output", "checkpoint")}


@pytest.fixture
def follow(spark, options):
    """Append batches of (seconds, value) to a long table, running a streaming query after each."""
    table = LongTable(spark, options["source"])

    def process_batches(start_query, *batches, **extra_options):
        for batch in batches:
            rows = [
                make_reading(0, *fields, seq=seq) for seq, fields in enumerate(batch)
            ]
            table.append_new(create_df(rows, STORED_SCHEMA))
            run_once(start_query, **options, **extra_options)

    return process_batches


@pytest.fixture
def send(tmp_path):
    return lambda *messages: append_parquet_file(
        tmp_path / "source", messages, "broker_messages"
    )


def test_monitor_preserves_counts_across_restarts_and_logs_totals(
    spark, options, send, caplog
):
    caplog.set_level(logging.INFO, "signalmill")
    send(make_message(1, make_record(9, 1)), make_message(2, make_record(0, 2, "q")))
    run_once(monitors.start_message_monitor, **options)
    send(make_message(3, make_record(5, "none")))
    run_once(monitors.start_message_monitor, **options)

    assert to_sorted_tuples(
        monitors.open_last_messages(spark, options["output"]).read()
    ) == [
        ("p", 1, 2, 3, "plc", at(5), -9994.0, True),
        ("q", 2, 1, 2, "plc", at(0), 2.0, False),
    ]
    assert "3 records of 2 browse names" in caplog.text


def test_older_reading_does_not_overwrite_current_value(spark, options, follow):
    follow(monitors.start_current_values, [(1, 5), (2, -9996)], [(-DAY_S, 7)])
    current_df = monitors.open_current_values(spark, options["output"]).read()
    assert [row[4:] for row in to_sorted_tuples(current_df)] == [
        ("plc_P", at(2), -9996, True, at(1), 5, 3)
    ]


def test_late_reading_merges_sessions_across_midnight(spark, options, follow):
    follow(
        sessions.start_sessions, [(480, 1), (720, 1), (3 * DAY_S, 1)], [(600, 1, "q")]
    )
    assert to_sorted_tuples(sessions.read_sessions(spark, options["output"])) == [
        ("plc", at(480), at(720), 3, 2),
        ("plc", at(3 * DAY_S), at(3 * DAY_S), 1, 1),
    ]


def test_late_reading_updates_trend_windows_exactly_once(spark, options, follow):
    follow(trends.start_trends, [(0, 1), (3 * DAY_S, -9999)], window_minutes=2)
    with crashing(filesystem, "publish", after=3):
        follow(trends.start_trends, [(60, 3)], window_minutes=2)
    run_once(trends.start_trends, **options, window_minutes=2)
    replayed_df = create_df([make_reading(0, 60, 3)], "readings")
    trends.add_readings(
        spark, options["output"], replayed_df, batch=1, window_minutes=2
    )
    windows_df = trends.read_trends(spark, options["output"])
    expected = [(at(-60), 1, 1.0), (at(0), 2, 2.0), (at(60), 1, 3.0)]
    assert (
        to_sorted_tuples(windows_df, "window_start", "n_readings", "mean_value")
        == expected
    )


def test_closed_buckets_are_written_after_watermark_passes(spark, options, follow):
    batches = [(0.1, 1), (5, 9)], [(0.2, 3), (20, 9)], [(0.3, 100)]
    follow(wide.start_closed_buckets, *batches, codes=["plc_P"], max_delay_s=10)
    assert to_sorted_tuples(spark.read.parquet(options["output"])) == [
        (at(0), 2.0),
        (at(5), 9.0),
    ]


def test_each_reading_is_aggregated_once_or_marked_late_or_pending(
    spark, tmp_path, options, follow
):
    late_options = {"late": str(tmp_path / "late"), "max_delay_s": 10}
    follow(closed_means.start_closed_means, [(0.1, 1), (10.999999, 9)], **late_options)
    with crashing(LiveTable, "replace"):
        follow(
            closed_means.start_closed_means,
            [(0.2, 3), (11, 9), (0.3, 100), (1, 5)],
            **late_options,
        )
    follow(closed_means.start_closed_means, [(0.4, 200), (12, 9)], **late_options)

    means_df = closed_means.open_means(spark, options["output"]).read()
    assert to_sorted_tuples(means_df, "ts", "value", "n_readings") == [
        (at(0), 2.0, 2),
        (at(1), 5.0, 1),
    ]
    late_df = closed_means.open_late_readings(spark, late_options["late"]).read()
    assert to_sorted_tuples(late_df, "value") == [(100,), (200,)]


def test_live_pivot_deduplicates_and_quarantines_late_messages(
    spark, tmp_path, options, send
):
    options |= {"codes": ["plc_P"], "quarantine": str(tmp_path / "quarantine")}
    send(
        make_message(1, make_record(0.1, 1)),
        make_message(2, make_record(DAY_S, 8), received=DAY_S),
    )
    with crashing(WideTable, "merge"):
        run_once(wide.start_live_pivot, **options)
    send(
        make_message(3, make_record(0.1, 100)),
        make_message(4, make_record(0, 3), received=300),
        make_message(5, make_record(0.5, 100), received=301),
    )
    run_once(wide.start_live_pivot, **options)

    assert to_sorted_tuples(WideTable(spark, options["output"]).read()) == [
        (at(0), 2.0),
        (at(DAY_S), 8.0),
    ]
    quarantined_df = Quarantine(spark, options["quarantine"]).read()
    assert to_sorted_tuples(quarantined_df, "seq", "reason") == [(5, "untimely")]


def test_wide_table_adds_column_for_new_signal(spark, tmp_path, options, send):
    options |= {
        name: str(tmp_path / name) for name in ("table", "catalog", "quarantine")
    }
    options["rules"] = append_parquet_file(tmp_path / "rules", [], "transform_rules")
    send(make_message(1, make_record(0, 1), RAW_TOPIC))
    run_once(wide.start_raw_to_wide, **options)
    bodies = [
        make_record(1, 3),
        make_record(60, 5, "a"),
        make_record(2, 9, "z", tier="slow"),
    ]
    send(
        *(
            make_message(seq, body, RAW_TOPIC)
            for seq, body in enumerate(bodies, start=2)
        )
    )
    run_once(wide.start_raw_to_wide, **options)

    wide_df = WideTable(spark, options["output"]).read()
    assert wide_df.columns == ["ts", "plc_A", "plc_P"]
    assert to_sorted_tuples(wide_df) == [(at(0), None, 2.0), (at(60), 5.0, None)]
    catalog_df = CatalogTable(spark, options["catalog"]).read()
    assert to_sorted_tuples(catalog_df, "code") == [("plc_A",), ("plc_P",)]
