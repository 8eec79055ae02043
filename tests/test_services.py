"""Test the services across restarts, crashes and outages. Malformed input is synthetic."""

import json
import math
import os
import time
from pathlib import Path

import pytest

from signalmill import commands, filesystem
from signalmill.model import MESSAGE_FIELDS, RAW_TOPIC, REJECTED_TOPIC, SCALED_TOPIC
from signalmill.plans.services.queries import load_service
from signalmill.sources import inputs, plant_lists
from signalmill.sources.long_table import LongTable
from signalmill.sources.named_tables import create_database
from signalmill.sources.points_table import PointsTable
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.spool import Spool
from signalmill.sources.tables import BatchLog, LiveTable
from signalmill.streaming.extract import start_extract
from signalmill.streaming.ingest import start_ingest
from signalmill.streaming.load import Loader, MessageBuffer, start_load
from signalmill.streaming.metrics import open_line_files, start_metrics
from signalmill.streaming.running import replay_in_order, start_foreach_batch
from signalmill.streaming.transform import start_transform
from tests import support
from tests.support import (
    ABSENT,
    crashing,
    append_parquet_file,
    make_message,
    node,
    make_record,
    run_once,
    sample,
    to_sorted_tuples,
)


@pytest.fixture
def config(tmp_path):
    nodes = [node("p"), node("run", is_run_status=True)]
    path = tmp_path / "controllers.json"
    path.write_text(
        json.dumps([{"controller": "plc", "site": "north", "nodes": nodes}])
    )
    return str(path)


@pytest.fixture
def rules(tmp_path):
    path = tmp_path / "rules.yaml"
    path.write_text("- {browse_name: p, factor: 2}\n- {browse_name: p, factor: 3}\n")
    return str(path)


@pytest.fixture
def points_table(spark, tmp_path):
    return f"{create_database(spark, str(tmp_path / 'database'))}.points"


@pytest.fixture
def places(tmp_path):
    """Return a function that maps option names to temporary directories of the same name."""
    return lambda *names: {name: str(tmp_path / name) for name in names}


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads the given long table columns, ordered by id."""
    table = LongTable(spark, str(tmp_path / "table"))
    return lambda *columns: [
        row[1:] for row in to_sorted_tuples(table.read(), "id", *columns)
    ]


@pytest.fixture
def refused(spark, tmp_path):
    return lambda: to_sorted_tuples(
        Quarantine(spark, str(tmp_path / "quarantine")).read(), "seq", "reason"
    )


FIRST_POLLS = [
    sample(1, 0, 100.0),
    sample(2, 0.000001, 1.0, "run"),
    sample(3, 0, 1.0, "unknown"),
]
SECOND_POLLS = [sample(4, 1, 100.0), sample(5, 10, 103.0), sample(6, 1, None, "run")]
THIRD_POLLS = [
    sample(7, 9, 900.0),
    sample(8, 11, 106.0),
    sample(9, 70, 106.0),
    sample(10, 71, math.nan),
    sample(11, 131, 1e12),
]
PUBLISHED_SEQS = [1, 2, 4, 6, 8, 10, 11]


def test_extract_restores_per_signal_state_on_restart(spark, tmp_path, config, places):
    options = places("source", "output", "checkpoint") | {"config": config, "warmup": 2}
    append_parquet_file(tmp_path / "source", FIRST_POLLS, "poll_samples")
    run_once(start_extract, **options)
    append_parquet_file(tmp_path / "source", SECOND_POLLS, "poll_samples")
    with crashing(LiveTable, "replace"):
        run_once(start_extract, **options)
    append_parquet_file(tmp_path / "source", THIRD_POLLS, "poll_samples")
    run_once(start_extract, **options)

    raw_df = inputs.read_messages(spark, options["output"], RAW_TOPIC)
    seqs, payloads = zip(*to_sorted_tuples(raw_df, "seq", "payload"))
    records = [json.loads(payload) for payload in payloads]
    assert list(seqs) == PUBLISHED_SEQS and all(
        set(record) == set(MESSAGE_FIELDS) for record in records
    )
    values = json.dumps([record["value"] for record in records[:-1]])
    assert values == "[100.0, true, 100.0, null, 106.0, NaN]"
    assert records[1]["ts"] == "2025-03-03T23:50:00.000001Z"


def test_ingest_matches_chained_extract_transform_load(
    spark, tmp_path, config, rules, points_table, places, stored, refused
):
    options = places("source", "table", "quarantine", "checkpoint")
    options |= {
        "config": config,
        "rules": rules,
        "points_table": points_table,
        "warmup": 2,
    }
    append_parquet_file(tmp_path / "source", FIRST_POLLS + SECOND_POLLS, "poll_samples")
    with crashing(LiveTable, "replace"):
        run_once(start_ingest, **options)
    append_parquet_file(tmp_path / "source", THIRD_POLLS, "poll_samples")
    run_once(start_ingest, **options)

    assert stored("seq", "value") == list(
        zip(PUBLISHED_SEQS, [200, 1, 200, -9999, 212, -9996])
    )
    assert refused() == [(11, "out_of_range")]
    assert to_sorted_tuples(PointsTable(spark, points_table).read(), "seq") == list(
        zip(PUBLISHED_SEQS)
    )

    polls_dir, raw_dir, scaled_dir, table_dir, *service_dirs = (
        str(tmp_path / "chain" / str(n)) for n in range(9)
    )
    Path(polls_dir).mkdir(parents=True)
    load_options = {
        "quarantine": service_dirs[3],
        "spool": service_dirs[4],
        "interval_s": 1,
    }
    queries = [
        start_extract(
            spark,
            source=polls_dir,
            config=config,
            output=raw_dir,
            checkpoint=service_dirs[0],
            warmup=2,
        ),
        start_transform(
            spark,
            source=raw_dir,
            rules=rules,
            output=scaled_dir,
            checkpoint=service_dirs[1],
        ),
        start_load(
            spark,
            source=scaled_dir,
            table=table_dir,
            checkpoint=service_dirs[2],
            **load_options,
        ),
    ]
    try:
        append_parquet_file(
            Path(polls_dir), FIRST_POLLS + SECOND_POLLS + THIRD_POLLS, "poll_samples"
        )
        deadline = time.monotonic() + 180
        while LongTable(spark, table_dir).is_empty() and time.monotonic() < deadline:
            for query in queries:
                query.awaitTermination(0.2)
    finally:
        for query in queries:
            query.stop()
    columns = ["seq", "ts", "code", "value", "site", "data_type", "tier"]
    assert to_sorted_tuples(LongTable(spark, table_dir).read(), *columns) == stored(
        *columns
    )


def test_ingest_recovers_from_executor_loss_before_each_write(
    spark, tmp_path, config, rules, points_table, places, stored, refused, monkeypatch
):
    jsc = spark.sparkContext._jsc
    staging_path = filesystem.staging_path

    def simulate_executor_loss(folder):
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return staging_path(folder)

    monkeypatch.setattr(filesystem, "staging_path", simulate_executor_loss)
    options = places("source", "table", "quarantine", "checkpoint") | {"warmup": 2}
    append_parquet_file(
        tmp_path / "source", FIRST_POLLS + SECOND_POLLS + THIRD_POLLS, "poll_samples"
    )
    run_once(
        start_ingest, config=config, rules=rules, points_table=points_table, **options
    )
    assert stored("seq") == list(zip(PUBLISHED_SEQS[:-1])) and refused() == [
        (11, "out_of_range")
    ]


def test_transform_resumes_and_treats_unreadable_rules_as_empty(
    spark, tmp_path, rules, places
):
    options = places("source", "output", "checkpoint") | {"rules": rules}
    first_batch = [
        make_message(1, make_record(), RAW_TOPIC),
        make_message(2, "{", RAW_TOPIC),
        make_message(3, make_record()),
    ]
    append_parquet_file(tmp_path / "source", first_batch, "broker_messages")
    run_once(start_transform, **options)
    Path(rules).write_text("- {browse_name: p")
    append_parquet_file(
        tmp_path / "source",
        [make_message(4, make_record(), RAW_TOPIC)],
        "broker_messages",
    )
    run_once(start_transform, **options)

    output_df = spark.read.parquet(options["output"])
    value_expr = "get_json_object(payload, '$.value')"
    assert to_sorted_tuples(
        output_df.selectExpr("seq", "topic", f"coalesce(reason, {value_expr})")
    ) == [
        (1, SCALED_TOPIC, "3.0"),
        (2, REJECTED_TOPIC, "malformed"),
        (4, SCALED_TOPIC, "1.5"),
    ]


def test_transform_reads_external_json_lines_feed(spark, tmp_path, rules, places):
    record = make_record(value=ABSENT, Reading=4)
    lines = [
        json.dumps(make_message(1, record, topic), default=str)
        for topic in ("line/1", "line/2")
    ]
    (tmp_path / "source").write_text("\n".join(lines))
    feed_options = {
        "source_format": "json",
        "topics": ["line/1"],
        "wire_keys": {"value": "Reading"},
    }
    run_once(
        start_transform,
        rules=rules,
        **places("source", "output", "checkpoint"),
        **feed_options,
    )

    scaled_df = inputs.read_messages(spark, str(tmp_path / "output"), SCALED_TOPIC)
    assert [
        json.loads(payload) for (payload,) in to_sorted_tuples(scaled_df, "payload")
    ] == [make_record(value=8.0)]


@pytest.mark.parametrize(
    "name", ["absent.json", "absent.parquet", "bad.json", "bad.parquet"]
)
def test_only_read_rules_or_empty_tolerates_missing_or_corrupt_files(
    spark, tmp_path, name
):
    if name.startswith("bad"):
        (tmp_path / name).write_text("[{")
    assert plant_lists.read_rules_or_empty(spark, str(tmp_path / name)).isEmpty()
    with pytest.raises(Exception, match="(?i)exist|expecting|read_file"):
        plant_lists.read_rules(spark, str(tmp_path / name))


def test_load_writes_each_row_exactly_once(tmp_path, places, stored, refused):
    options = places("source", "table", "quarantine", "spool", "checkpoint") | {
        "batch_rows": 1
    }
    first_batch = [
        make_message(3, make_record(0, 3)),
        make_message(1, make_record(0, 1)),
        make_message(2, make_record(1, "")),
    ]
    append_parquet_file(
        tmp_path / "source", [*first_batch, make_message(4, "[]")], "broker_messages"
    )
    with crashing(BatchLog, "write"):
        run_once(start_load, **options)
    run_once(start_load, **options)
    assert stored("batch_no") == [(1,), (2,)]

    other_feed = [
        make_message(5, make_record(1, 5)),
        make_message(6, make_record(2, 6)),
        make_message(7, make_record(tier=1)),
    ]
    source = append_parquet_file(tmp_path / "other", other_feed, "broker_messages")
    run_once(start_load, **options | {"source": source, "checkpoint": tmp_path / "new"})
    assert stored("seq", "value") == [(1, 1), (2, -9995), (6, 6)]
    assert refused() == [(4, "malformed"), (7, "unreadable")]


def test_message_buffer_flushes_on_size_or_timeout(spark, places, stored):
    table_dir, quarantine_dir, spool_dir, checkpoint_dir = places(
        "table", "quarantine", "spool", "at"
    ).values()
    tables = (
        LongTable(spark, table_dir),
        Quarantine(spark, quarantine_dir),
        Spool(spark, spool_dir),
    )

    def receive_and_read(batch_id, *seqs, interval_s=3600, fast_start_s=0):
        batch_df = support.create_df(
            [make_message(seq, make_record(seq)) for seq in seqs], "broker_messages"
        )
        fast_start_deadline = time.monotonic() + fast_start_s
        loader = Loader(*tables, 3, interval_s)
        MessageBuffer(loader, checkpoint_dir, fast_start_deadline).receive(
            batch_df, batch_id
        )
        return [seq for (seq,) in stored("seq")]

    assert (
        receive_and_read(0, 1) == receive_and_read(1, 2) == receive_and_read(1, 2) == []
    )
    assert (
        receive_and_read(2, 3)
        == receive_and_read(3)
        == receive_and_read(4, 4, 5)
        == [1, 2, 3]
    )
    assert receive_and_read(5, interval_s=0.001) == [1, 2, 3, 4, 5]
    assert (
        receive_and_read(6, 6, fast_start_s=600)
        == receive_and_read(7, 7)
        == [1, 2, 3, 4, 5, 6]
    )


def test_backlog_is_loaded_in_batches_of_ten_thousand(spark, tmp_path):
    backlog = [make_message(seq, make_record(seq / 1000)) for seq in range(25_000)]
    loaded_df = load_service(
        spark, support.write_data_folder(tmp_path, broker_messages=backlog)
    )
    batch_counts_df = (
        spark.read.parquet(*loaded_df.inputFiles())
        .groupBy("window_start", "batch_no")
        .count()
    )
    assert to_sorted_tuples(batch_counts_df) == [
        (support.at(0), *batch) for batch in [(1, 10_000), (2, 10_000), (3, 5000)]
    ]


def test_services_preserve_order_with_single_file_batches_and_renamed_keys(
    spark, tmp_path, config, rules, places, stored, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw_dir, scaled_dir, *checkpoints = (
        str(tmp_path / "chain" / str(n)) for n in range(5)
    )
    key_mapping = {"value": "Reading", "ts": "Read at"}
    polls_dir = append_parquet_file(
        tmp_path / "polls", [sample(n, n // 2, n) for n in (2, 1, 0)], "poll_samples"
    )
    run_once(
        start_extract,
        source=polls_dir,
        config=config,
        output=raw_dir,
        checkpoint=checkpoints[0],
        output_keys=key_mapping,
    )
    key_options = {"wire_keys": key_mapping, "output_keys": key_mapping}
    run_once(
        start_transform,
        source=raw_dir,
        rules=rules,
        output=scaled_dir,
        checkpoint=checkpoints[1],
        **key_options,
    )
    load_options = places("table", "quarantine", "spool") | {
        "wire_keys": key_mapping,
        "max_batch_bytes": 1,
    }
    run_once(start_load, source=scaled_dir, checkpoint=checkpoints[2], **load_options)

    assert all(
        '"Read at":' in payload
        for (payload,) in to_sorted_tuples(spark.read.parquet(scaled_dir), "payload")
    )
    assert (
        stored("seq", "value") == [(0, 0), (2, 4)] and len(set(stored("upto_id"))) == 2
    )


@pytest.mark.parametrize("files", [([1, 2], [3]), ([3], [1, 2]), ([1, 3], [2])])
def test_replay_copies_archive_only_if_files_are_out_of_order(spark, tmp_path, files):
    sources, batches = [], []

    def start_service(spark, source, checkpoint, once):
        sources.append(source)
        stream_df = inputs.stream_samples(spark, source, max_batch_bytes=1)
        return start_foreach_batch(
            stream_df,
            lambda df, _: batches.append(to_sorted_tuples(df)),
            checkpoint,
            1,
            once,
        )

    for file_no, seqs in enumerate(files, start=1):
        archive = append_parquet_file(
            tmp_path, [sample(seq, 0, 0) for seq in seqs], "poll_samples"
        )
        os.utime(tmp_path / f"{file_no}.parquet", (file_no, file_no))
    replay_in_order(spark, start_service, archive, "seq")
    assert [row[0] for rows in batches for row in rows] == [1, 2, 3] and len(
        batches
    ) > 1
    assert (sources == [archive]) == (files == ([1, 2], [3]))


def test_load_spools_during_outage_and_replays_after_successful_write(
    spark, tmp_path, places, stored, refused
):
    options = places("source", "table", "quarantine", "spool", "checkpoint")
    spool = Spool(spark, options["spool"])
    blocking_file = tmp_path / "a_file"
    blocking_file.touch()
    outage_messages = [
        make_message(1, make_record(0, 1)),
        make_message(2, make_record(1, 2, tier=ABSENT)),
        make_message(3, "{}"),
        make_message(4, make_record(0, 4), received=120),
        make_message(5, make_record(1, 5), received=120),
    ]
    append_parquet_file(tmp_path / "source", outage_messages, "broker_messages")
    run_once(start_load, **options | {"table": blocking_file / "table"})
    for message in (make_message(6, None), make_message(7, make_record(-1, 7))):
        append_parquet_file(tmp_path / "source", [message], "broker_messages")
        run_once(start_load, **options, table_offline=True)
    assert spool.pending() == [0, 2] and stored() == []

    append_parquet_file(
        tmp_path / "source", [make_message(8, make_record(2, 8))], "broker_messages"
    )
    run_once(start_load, **options)
    backup_name, earlier_backup_name = (
        f"backup_{support.format_timestamp(start_s)}_{support.format_timestamp(end_s)}.json"
        for start_s, end_s in [(0, 1), (-1, -1)]
    )
    expected_retired = [
        (1, backup_name, 2, 1, 1),
        (4, backup_name, 2, 1, 0),
        (7, earlier_backup_name, 1, 1, 0),
    ]
    assert (
        spool.pending() == []
        and to_sorted_tuples(spool.retired.read()) == expected_retired
    )
    assert stored("seq") == [(8,), (7,), (1,), (5,)]
    assert refused() == [(2, "unreadable"), (3, "missing_key"), (6, "malformed")]


def test_archive_is_fully_loaded_when_last_write_fails(spark, tmp_path, monkeypatch):
    def fail_once(*args, **kwargs):
        monkeypatch.undo()
        raise OSError("simulated outage")

    monkeypatch.setattr(LongTable, "append", fail_once)
    data_dir = support.write_data_folder(
        tmp_path, broker_messages=[make_message(1, make_record())]
    )
    assert to_sorted_tuples(load_service(spark, data_dir), "seq") == [(1,)]


def test_backups_load_in_name_order_and_invalid_files_are_kept_for_retry(
    spark, tmp_path, places, stored, refused
):
    def write_and_replay(**backups):
        for name, records in backups.items():
            (tmp_path / "source" / f"backup_12:00 {name}.json").write_text(
                json.dumps(records)
            )
        options = places("source", "table", "ledger", "quarantine")
        return [
            row[1:]
            for row in to_sorted_tuples(commands.replay_backups(spark, **options))
        ]

    (tmp_path / "source").mkdir()
    incomplete_backup = [make_record(2, 5), make_record(site=ABSENT)]
    complete_backups = {
        "b": [make_record(0, 1), make_record(1, 2)],
        "a": [make_record(1, 3), make_record(0, 1e9)],
    }
    outcomes = write_and_replay(**complete_backups, c=incomplete_backup)
    assert outcomes == [("retired", 2, None)] * 2 + [("kept", 0, "incomplete_record")]
    assert write_and_replay(c=incomplete_backup[:1]) == [("retired", 1, None)]
    assert stored("value") == [(3,), (1,), (5,)] and refused() == [(2, "out_of_range")]


def test_reprocessing_updates_only_values_and_is_idempotent(
    spark, tmp_path, rules, places, stored, refused
):
    options = places("source", "table", "quarantine") | {"rules": rules}
    existing_readings = [
        support.make_reading(10, 0, 1, tier="1M"),
        support.make_reading(11, 1, 7),
    ]
    LongTable(spark, options["table"]).import_readings(
        support.create_df(existing_readings, "readings")
    )
    records = [
        make_record(0, 1),
        make_record(0, 9),
        make_record(2, 2),
        make_record(3, None),
    ]
    raw_messages = [
        make_message(seq, record, RAW_TOPIC) for seq, record in enumerate(records)
    ]
    append_parquet_file(tmp_path / "source", raw_messages, "broker_messages")

    def reprocess():
        return to_sorted_tuples(
            commands.reprocess_raw(spark, **options), "seq", "outcome"
        )

    assert reprocess() == [(0, "updated"), (2, "inserted")]
    assert reprocess() == [(0, "unchanged"), (2, "unchanged")]
    assert refused() == [(3, "unscalable_value")]
    assert stored("value", "tier") == [(2, "1M"), (7, "1S"), (4, "1S")]


def test_metrics_writes_no_duplicate_points_after_crash(
    spark, tmp_path, points_table, places
):
    options = places("source", "lines", "checkpoint")
    options |= {"points_table": points_table, "tags": ["site"]}
    point = {"ts": support.format_timestamp(0), "value": 0.5, "site": "north"}
    append_parquet_file(
        tmp_path / "source",
        [make_message(1, point), make_message(2, "{}")],
        "broker_messages",
    )
    with crashing(BatchLog, "write"):
        run_once(start_metrics, **options)
    append_parquet_file(
        tmp_path / "source", [make_message(3, point)], "broker_messages"
    )
    run_once(start_metrics, **options)

    assert to_sorted_tuples(
        PointsTable(spark, points_table).read(), "seq", "value"
    ) == [(1, 0.5), (3, 0.5)]
    line = "telemetry,site=north value=0.5 1741045800000000000"
    assert to_sorted_tuples(open_line_files(spark, options["lines"]).read()) == [
        (line,),
        (line,),
    ]
