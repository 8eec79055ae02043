"""Test that sorting a larger batch increases the number of tasks, not the rows per task."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalmill.model import RAW_TOPIC
from signalmill.operators.settings import resolve_settings
from signalmill.session import TASK_ROWS_SETTING
from signalmill.sources.long_table import STORED_SCHEMA, LongTable
from signalmill.streaming.extract import Publisher
from signalmill.streaming.load import start_load
from signalmill.streaming.transform import start_transform
from tests import support
from tests.support import (
    make_config,
    create_df,
    make_message,
    node,
    make_reading,
    make_record,
    sample,
    to_sorted_tuples,
)

N_ROWS, TASK_ROWS = 2000, 100


@pytest.fixture(autouse=True)
def small_tasks(set_conf):
    set_conf(TASK_ROWS_SETTING, TASK_ROWS)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)


def count_rows_per_file(directory):
    return [pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")]


def count_rows_per_partition(df):
    return [
        count
        for (count,) in to_sorted_tuples(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]


def assert_balanced_partitions(row_counts):
    assert sum(row_counts) == N_ROWS and max(row_counts) <= 3 * TASK_ROWS


def test_large_append_balances_partitions_and_preserves_session_conf(spark, tmp_path):
    readings = [
        make_reading(0, seq % N_ROWS / 10, seq) | {"seq": seq}
        for seq in range(N_ROWS + 50)
    ]
    table = LongTable(spark, str(tmp_path))
    readings = create_df(readings, STORED_SCHEMA)
    initial_conf = spark.conf.getAll
    table.append(readings)

    assert_balanced_partitions(count_rows_per_file(tmp_path))
    assert [seq for _, seq in to_sorted_tuples(table.read(), "id", "seq")] == list(
        range(N_ROWS)
    )
    assert spark.conf.getAll == initial_conf


def test_publisher_balances_partitions_for_large_sample_batch(tmp_path):
    samples_df = create_df(
        [sample(seq, seq / 10, 1.0) for seq in range(N_ROWS)], "poll_samples"
    )
    settings_df = resolve_settings(
        create_df(make_config(node(publish_all=True)), "controller_config")
    )
    with Publisher(settings_df, str(tmp_path)).publishing(samples_df, 0) as messages_df:
        assert_balanced_partitions(
            count_rows_per_partition(messages_df.repartitionByRange("seq"))
        )


def test_transform_balances_partitions_for_raw_message_backlog(tmp_path):
    paths = {name: tmp_path / name for name in ("source", "output", "checkpoint")}
    (rules_path := tmp_path / "rules.json").write_text("[]")
    backlog = [
        make_message(seq, make_record(seq / 10), RAW_TOPIC) for seq in range(N_ROWS)
    ]
    support.append_parquet_file(paths["source"], backlog, "broker_messages")
    support.run_once(start_transform, rules=rules_path, **paths)
    assert_balanced_partitions(count_rows_per_file(paths["output"]))


def test_load_balances_partitions_for_backlog_within_one_flush_interval(
    tmp_path, monkeypatch, set_conf
):
    # Disable automatic broadcast joins because a real backlog is too large to broadcast.
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    row_counts, batch_assignments = [], []

    def fake_append(table, df):
        row_counts.extend(count_rows_per_partition(df))
        batch_assignments.extend(to_sorted_tuples(df, "seq", "batch_no"))

    monkeypatch.setattr(LongTable, "append", fake_append)
    names = "source", "table", "quarantine", "spool", "checkpoint"
    backlog = [
        make_message(seq, make_record(seq / 10), received=0) for seq in range(N_ROWS)
    ]
    support.append_parquet_file(tmp_path / "source", backlog, "broker_messages")
    support.run_once(
        start_load, batch_rows=300, **{name: tmp_path / name for name in names}
    )

    assert_balanced_partitions(row_counts)
    assert batch_assignments == [(seq, seq // 300 + 1) for seq in range(N_ROWS)]
