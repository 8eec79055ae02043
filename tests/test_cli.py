"""End-to-end CLI tests, from importing readings to querying results."""

import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import signalmill
from signalmill import cli
from signalmill.sources.named_tables import create_database
from signalmill.sources.wide_table import WideTable
from tests.support import (
    at,
    make_config,
    append_parquet_file,
    make_message,
    node,
    make_reading,
    make_record,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command in the test session, expanding `~` to `tmp_path`."""

    def run_command(command):
        args = [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        cli.execute(spark, cli.build_parser().parse_args(args))

    return run_command


@pytest.fixture
def answer(spark, tmp_path_factory, run):
    """Run a CLI command with `--save` and return the saved rows."""

    def run_and_collect(command, *columns):
        output_dir = tmp_path_factory.mktemp("answer") / "rows"
        run(f"{command} --save {output_dir}")
        return to_sorted_tuples(spark.read.parquet(str(output_dir)), *columns)

    return run_and_collect


@pytest.fixture
def long_table(tmp_path, run):
    rows = [
        make_reading(1, 0, 1),
        make_reading(2, 0.5, 2),
        make_reading(3, 200, 5, "q", tier="1M"),
    ]
    append_parquet_file(tmp_path / "old", rows, "readings")
    run("import-readings --source ~/old --table ~/table")


def test_every_command_prints_help(capsys):
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert f"usage: signalmill {name}" in capsys.readouterr().out


def test_sql_queries_refreshed_tables(long_table, run, answer):
    path_args = "--table ~/table --catalog ~/catalog --wide ~/wide"
    run(f"refresh {path_args} --resolutions 1S --no-by-tier")
    rows = answer(f"sql {path_args} --text 'SELECT * FROM wide_1s'")
    assert rows == [(at(0), 1.5, None), (at(200), None, 5.0)]
    views = answer(f"sql {path_args} --text 'SHOW VIEWS'", "viewName")
    assert {("readings",), ("signal_catalog",), ("wide_1s",)} <= set(views)


def test_imports_and_resumes_existing_wide_table(spark, tmp_path, long_table, run):
    append_parquet_file(
        tmp_path / "signals", [make_reading(0, 0, 0, "gone")], "signal_catalog"
    )
    append_parquet_file(
        tmp_path / "rows", [{"ts": at(0), "plc_p": 1.0}], "ts timestamp, plc_p double"
    )
    run("import-catalog --source ~/signals --catalog ~/catalog")
    run("refresh-catalog --table ~/table --catalog ~/catalog")
    run("merge-wide --source ~/rows --output ~/wide")
    run("resume-wide --table ~/table --catalog ~/catalog --output ~/wide")
    rows = to_sorted_tuples(
        WideTable(spark, str(tmp_path / "wide")).read(), "ts", "plc_gone", "plc_p"
    )
    assert rows == [(at(0), None, 1.5), (at(200), None, None)]


def test_liveness_respects_now_and_max_silence_options(tmp_path, long_table, answer):
    append_parquet_file(
        tmp_path / "config",
        make_config(node("p"), node("q"), node("r")),
        "controller_config",
    )
    command = "liveness --table ~/table --config ~/config"
    columns = ["state", "controller_down"]
    assert answer(command, *columns) == [
        ("live", False),
        ("never_seen", False),
        ("silent", False),
    ]
    later_states = answer(
        f"{command} --now 2025-03-03T23:53:26Z --max-silence-s 5", *columns
    )
    assert later_states == [("never_seen", True), ("silent", True), ("silent", True)]


def test_queries_summarizes_and_exports_long_table(
    spark, tmp_path, long_table, run, answer
):
    recent = answer(
        "recent --table ~/table --names p q --lookback-s 200 --limit 2", "value"
    )
    assert recent == [(2,), (5,)]

    database = create_database(spark, str(tmp_path / "database"))
    for name, flag in (("stored", ""), ("live", "--as-view")):
        run(
            f"peaks --table ~/table --peaks-table {database}.{name} --codes plc_P {flag}"
        )
        assert to_sorted_tuples(spark.table(f"{database}.{name}")) == [
            (at(0), 2),
            (at(200), None),
        ]

    run("export-warehouse --table ~/table --output ~/warehouse")
    assert spark.read.parquet(str(tmp_path / "warehouse/hours")).count() == 2


def test_single_batch_table_has_nothing_to_compact_or_retire(long_table, answer):
    assert answer("compact --table ~/table") == []
    assert answer("list-retired --table ~/table --wide ~/wide") == []


def test_unknown_query_error_lists_available_queries(run):
    with pytest.raises(ValueError, match="deadband_filter"):
        run("query --name nonsense --data ~")


def test_points_persist_across_processes(tmp_path, monkeypatch):
    def run_in_subprocess(cli_args):
        command = [
            sys.executable,
            "-m",
            "signalmill",
            "--master",
            "local[2]",
            *cli_args.split(),
        ]
        result = subprocess.run(command, cwd=tmp_path, capture_output=True, timeout=300)
        assert result.returncode == 0, result.stderr.decode()[-3000:]

    monkeypatch.setenv(
        "PYTHONPATH", str(Path(signalmill.__file__).parents[1]), prepend=":"
    )
    messages = [
        make_message(1, make_record(-2 * 86_400)),
        make_message(2, make_record(0)),
    ]
    append_parquet_file(tmp_path / "log", messages, "broker_messages")
    run_in_subprocess(
        "metrics --source log --points-table points --lines text --checkpoint at --once"
    )
    run_in_subprocess(
        "expire-points --points-table points --now 2025-03-04 --keep-days 1"
    )
    partitions = [
        folder.name for folder in tmp_path.glob("spark-warehouse/points/day=*")
    ]
    assert partitions == ["day=2025-03-03"]
