"""Test the read and write guarantees of the storage tables."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from signalmill import filesystem, workspace
from signalmill.sources.inputs import read_readings
from signalmill.sources.long_table import (
    STORED_SCHEMA,
    LongTable,
    TableNotWritableError,
    filter_after_id,
)
from signalmill.sources.named_tables import create_database
from signalmill.sources.points_table import PointsTable
from signalmill.sources.pruning import Periods
from signalmill.sources.tables import BatchLog, Journal
from signalmill.sources.wide_table import WideTable
from tests.support import (
    at,
    crashing,
    list_data_files,
    create_df,
    make_reading,
    to_sorted_tuples,
)

DAY_S = 86_400


def create_incoming_df(*rows):
    """Build a DataFrame to append from (seq, seconds, value) tuples."""
    return create_df(
        [make_reading(0, *fields, seq=seq) for seq, *fields in rows], STORED_SCHEMA
    )


def create_wide_df(columns, *rows):
    schema = ", ".join(["ts timestamp", *(f"`{name}` double" for name in columns)])
    return create_df(
        [{"ts": at(row[0]), **dict(zip(columns, row[1:]))} for row in rows], schema
    )


def test_batch_log_write_is_idempotent_per_batch_id(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().isEmpty() and log.latest().isEmpty()
    log.write(spark.range(2), batch=0)
    log.write(spark.range(5), batch=0)
    log.write(spark.range(7, 8))
    assert to_sorted_tuples(log.read()) == [(0,), (1,), (7,)]
    assert to_sorted_tuples(log.latest()) == [(7,)]


def test_journal_returns_latest_value(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.read(default="nothing") == "nothing"
    for value in range(10):
        journal.write({"ü": value})
        assert journal.read() == {"ü": value}


def test_long_table_keeps_first_row_per_key_and_assigns_increasing_ids(spark, tmp_path):
    table = LongTable(spark, str(tmp_path))
    table.import_readings(create_df([make_reading(500, 0, 1.0)], "readings"))
    batch_df = create_incoming_df(
        (9, 0, 2.0), (8, DAY_S, 3.0), (3, DAY_S, 4.0), (5, -DAY_S, 5.0)
    )
    table.append(batch_df)
    table.append(batch_df)

    ids, seqs, values = zip(*to_sorted_tuples(table.read(), "id", "seq", "value"))
    assert (seqs, values) == ((None, 3, 5), (1, 4, 5))
    assert ids[0] == 500 and ids[-1] == table.last_id() and len(set(ids)) == 3


@pytest.mark.parametrize("step", range(2))
def test_failed_append_is_not_visible_to_readers(spark, tmp_path, step):
    table = LongTable(spark, str(tmp_path))
    table.append(create_incoming_df((1, 0, 1.0)))
    with crashing(filesystem, "publish", after=step):
        table.append(create_incoming_df((2, 1, 2.0), (3, DAY_S, 3.0)))
    with pytest.raises(TableNotWritableError):
        LongTable(spark, table.path, read_only=True).append(
            create_incoming_df((4, 2, 4.0))
        )
    with pytest.raises(FileExistsError):
        table.import_readings(create_df([make_reading(1, 3, 5.0)], "readings"))
    for df in (table.read(), spark.read.parquet(table.path)):
        assert to_sorted_tuples(df, "value") == [(Decimal(1),)]
    table.append(create_incoming_df((2, 1, 2.0)))
    assert to_sorted_tuples(table.read(), "value") == [(1,), (2,)]


def append_batches(table, offsets_s):
    """Populate the table with one batch per time offset, given in seconds."""
    rows = [
        make_reading(n, offset_s, n, upto_id=n)
        for n, offset_s in enumerate(offsets_s, start=1)
    ]
    table.import_batches(create_df(rows, f"{STORED_SCHEMA}, upto_id bigint"))


def test_append_reads_only_overlapping_batches_and_leaves_no_orphan_files(
    spark, tmp_path
):
    table = LongTable(spark, str(tmp_path))
    append_batches(table, range(0, 200 * 900, 900))
    assert len(table.read_near(create_incoming_df((1, 900, 0.0))).inputFiles()) == 1

    initial_files = set(tmp_path.rglob("*"))
    table.append(create_incoming_df((1, 900, 0.0)))
    assert set(tmp_path.rglob("*")) == initial_files


@pytest.mark.parametrize("step", range(2))
def test_compaction_preserves_rows_and_allows_late_appends(spark, tmp_path, step):
    table = LongTable(spark, str(tmp_path))
    append_batches(table, [-DAY_S, 0, DAY_S, DAY_S + 1])
    table.append(create_incoming_df((1, 1, 5.0)))
    initial_rows = to_sorted_tuples(table.read().drop("upto_id"))
    last_refreshed_id = 4
    with crashing(filesystem, "publish", after=step):
        table.compact()
    assert to_sorted_tuples(table.read().drop("upto_id")) == initial_rows

    assert table.compact() == [at(0).date()] and table.compact() == []
    assert to_sorted_tuples(table.read().drop("upto_id")) == initial_rows
    assert len(table.read().inputFiles()) == 4 and len(table.retired_files()) == 2
    table.append(create_incoming_df((2, 0, 6.0), (3, 2, 7.0)))
    assert to_sorted_tuples(
        filter_after_id(table.read(), last_refreshed_id), "value"
    ) == [(5,), (7,)]


def test_compacted_files_are_close_to_target_row_count(spark, tmp_path):
    table = LongTable(spark, str(tmp_path))
    for start in (0, 1):
        table.append(
            create_incoming_df(*((n, n, 1.0) for n in [*range(start, 600, 2), DAY_S]))
        )
    table.compact(rows_per_file=200)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(tmp_path / "_rewritten")
    ]
    assert row_counts == pytest.approx([200] * 3, rel=0.2)


@pytest.mark.parametrize("step", range(2))
def test_replace_values_is_atomic(spark, tmp_path, step):
    table = LongTable(spark, str(tmp_path))
    table.append(create_incoming_df((1, 0, 1.0), (2, 1, 2.0), (3, DAY_S, 3.0)))
    updates_df = table.read().filter("seq != 2").withColumn("value", F.lit(Decimal(9)))
    with crashing(filesystem, "publish", after=step):
        table.replace_values(updates_df)
    assert to_sorted_tuples(table.read(), "seq", "value") == [(1, 1), (2, 2), (3, 3)]
    table.replace_values(updates_df)
    assert to_sorted_tuples(read_readings(spark, table.path), "value") == [
        (2,),
        (9,),
        (9,),
    ]


def test_append_fails_when_batches_exist_without_index(spark, tmp_path):
    (tmp_path / "upto_id=7").mkdir()
    with pytest.raises(TableNotWritableError, match="no index"):
        LongTable(spark, str(tmp_path)).append(create_incoming_df((1, 0, 1.0)))


def test_read_near_uses_broadcast_join_and_partition_pruning(spark, tmp_path):
    table = LongTable(spark, str(tmp_path))
    table.import_readings(
        create_df([make_reading(n, n * 3600, 1.0) for n in range(72)], "readings")
    )
    matched_df = table.read_near(
        create_incoming_df((1, 3600, 2.0), (2, 3 * 3600 + 1, 2.0))
    )
    assert to_sorted_tuples(matched_df, "id") == [(1,)]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "PartitionFilters: []" not in plan


def test_pruning_keeps_affected_periods_and_skips_long_gaps():
    df = create_df([{"ts": at(300 * step)} for step in range(-1, 1000)], "ts timestamp")

    def get_retained_timestamps(*steps):
        affected_df = create_df(
            [{"ts": at(300 * step)} for step in steps], "ts timestamp"
        )
        return {ts for (ts,) in to_sorted_tuples(Periods.of(affected_df).narrow(df))}

    assert get_retained_timestamps() == set()
    assert get_retained_timestamps(0, 900) == {
        at(300 * step) for step in (-1, 0, 1, 899, 900, 901)
    }
    retained = get_retained_timestamps(*range(0, 200, 6), 900)
    assert retained >= {
        at(300 * (step + offset)) for step in range(0, 200, 6) for offset in (-1, 1)
    }
    assert at(300 * 500) not in retained


def test_upsert_overwrites_with_nulls_and_rewrites_only_affected_quarter_hours(
    spark, tmp_path
):
    table = WideTable(spark, str(tmp_path))
    table.merge(
        create_wide_df(["kept", "b"], (-DAY_S, 1.0, 2.0), (0, 3.0, 4.0), (1, 5.0, 6.0))
    )
    initial_files = list_data_files(tmp_path)
    for _ in range(2):
        table.merge(create_wide_df(["b", "a.x"], (0, None, 7.0), (2, 8.0, None)))
    table.merge(create_wide_df(["never"]))

    assert table.read().columns == ["ts", "a.x", "b", "kept"]
    assert to_sorted_tuples(table.read()) == [
        (at(-DAY_S), None, 2.0, 1.0),
        (at(0), 7.0, None, 3.0),
        (at(1), None, 6.0, 5.0),
        (at(2), None, 8.0, None),
    ]
    rewritten_df = spark.read.parquet(
        *map(str, list_data_files(tmp_path) - initial_files)
    )
    assert set(to_sorted_tuples(rewritten_df, "ts")) == {(at(0),), (at(1),), (at(2),)}
    assert len(table.retired_files()) == 1


def test_widen_preserves_existing_files_and_column_types(spark, tmp_path):
    table = WideTable(spark, str(tmp_path))
    table.merge(create_wide_df(["b"], (0, 1.0)))
    initial_files = list_data_files(tmp_path)
    column_types = {"a": "string", "b": "string", "B": "double"}
    assert [column.label for column in table.widen(column_types)] == ["B", "a"]
    assert table.widen(column_types) == []
    assert table.read().dtypes[1:] == [
        ("B_", "double"),
        ("a", "string"),
        ("b", "double"),
    ]
    assert (
        to_sorted_tuples(table.cells()) == [(at(0), "b", 1.0)]
        and list_data_files(tmp_path) == initial_files
    )


def test_expired_points_are_deleted_from_data_files(spark, tmp_path):
    table = PointsTable(spark, f"{create_database(spark, str(tmp_path))}.points")
    offsets_s = [-3 * DAY_S, -DAY_S - 0.000001, -DAY_S, -DAY_S, 0]
    table.append(
        create_df([{"ts": at(offset_s)} for offset_s in offsets_s], "metric_points"),
        batch=0,
    )

    def expire_and_read(now_s):
        table.expire(at(now_s), keep=timedelta(days=1))
        return to_sorted_tuples(spark.read.parquet(str(tmp_path / "points")), "ts")

    assert (
        expire_and_read(0)
        == expire_and_read(0)
        == [(at(offset_s),) for offset_s in offsets_s[2:]]
    )
    assert expire_and_read(1) == [(at(0),)]


def test_expire_restores_cutoff_partition_after_crash_during_overwrite(spark, tmp_path):
    table = PointsTable(spark, f"{create_database(spark, str(tmp_path))}.points")
    table.append(
        create_df([{"ts": at(offset_s)} for offset_s in (0, 2, 2)], "metric_points"),
        batch=0,
    )
    with crashing(DataFrameWriter, "insertInto"):
        table.expire(at(1), keep=timedelta(0))
    # An overwrite deletes the old files first. Simulate a crash right after that step.
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (day='2025-03-03')")
    table.append(create_df([{"ts": at(3)}], "metric_points"), batch=1)
    table.expire(at(1), keep=timedelta(0))
    assert to_sorted_tuples(table.read(), "ts") == [(at(2),), (at(2),), (at(3),)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope():
        files = workspace.materialize(spark.range(3)).inputFiles()
        paths = [Path(file.removeprefix("file://")) for file in files]
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert paths and all(
            path.is_relative_to(checkpoint_dir) and path.exists() for path in paths
        )
    assert not any(path.exists() for path in paths)


def test_cluster_requires_checkpoint_dir():
    with patch("pyspark.sql.SparkSession") as mock_spark:
        mock_spark.sparkContext.master = "yarn"
        mock_spark.conf.get.return_value = (
            mock_spark.sparkContext.getCheckpointDir.return_value
        ) = None
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(mock_spark)
