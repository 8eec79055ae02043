"""Command-line interface. Options are generated from each command's keyword-only parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalmill import commands
from signalmill.jobs import takeover
from signalmill.plans.index import all_queries
from signalmill.session import build_session, is_local_mode
from signalmill.streaming import (
    closed_means,
    extract,
    ingest,
    load,
    metrics,
    monitors,
    sessions,
    transform,
    trends,
    wide,
)
from signalmill.workspace import scratch_scope

COMMANDS = {
    "extract": extract.start_extract,
    "transform": transform.start_transform,
    "load": load.start_load,
    "metrics": metrics.start_metrics,
    "ingest": ingest.start_ingest,
    "monitor": monitors.start_message_monitor,
    "current-values": monitors.start_current_values,
    "trends": trends.start_trends,
    "sessions": sessions.start_sessions,
    "live-pivot": wide.start_live_pivot,
    "closed-buckets": wide.start_closed_buckets,
    "closed-means": closed_means.start_closed_means,
    "raw-to-wide": wide.start_raw_to_wide,
    "import-lists": takeover.import_plant_lists,
    "take-over": takeover.take_over_feed,
    "import-readings": commands.import_readings,
    "compact": commands.compact_readings,
    "list-retired": commands.list_retired,
    "import-catalog": commands.import_catalog,
    "refresh": commands.refresh_tables,
    "refresh-catalog": commands.refresh_catalog,
    "merge-wide": commands.merge_wide,
    "resume-wide": commands.resume_wide,
    "peaks": commands.keep_peaks,
    "replay-spool": commands.replay_spool,
    "replay-backups": commands.replay_backups,
    "reprocess": commands.reprocess_raw,
    "expire-points": commands.expire_points,
    "export-lines": commands.export_lines,
    "export-database": commands.export_database,
    "export-warehouse": commands.export_warehouse,
    "liveness": commands.check_liveness,
    "recent": commands.show_recent,
    "sql": commands.run_sql,
    "retrain": commands.retrain,
    "query": commands.run_query,
}

_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}
_OPTION_HELP = {
    "source": "the input file or folder",
    "source_format": "the format of the input files, such as json or csv",
    "output": "the folder of the result",
    "checkpoint": "the folder in which the stream records its progress",
    "config": "the controller list, as Parquet, JSON or YAML",
    "rules": "the scaling rules, as Parquet, JSON or YAML",
    "table": "the folder of the long table",
    "catalog": "the folder of the signal catalog",
    "wide": "the folder that holds the wide tables",
    "quarantine": "the folder for refused messages",
    "spool": "the folder for batches that the long table did not take",
    "points_table": "the name of the metric points table in the metastore",
    "lines": "the folder for line-protocol text",
    "wire_keys": "the source's own names for message keys",
    "output_keys": "other names to write the message keys under",
    "field_names": "the files' own names for fields",
    "max_batch_bytes": "the most input for one batch; by default 128 MiB per core",
    "interval_s": "the seconds between two batches",
    "once": "stop when the input that is there has been handled",
}
# These options refer to metastore tables, so they require a persistent Spark catalog.
_CATALOG_OPTIONS = {"points_table", "peaks_table"}


def _get_docstring_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_required = parameter.default is parameter.empty
    has_default = not is_required and parameter.default is not None
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=is_required,
        default=None if is_required else parameter.default,
        help=_OPTION_HELP.get(parameter.name, "")
        + (" (%(default)s)" if has_default else ""),
        **_OPTION_TYPES[parameter.annotation],
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "signalmill", description="Industrial telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        signature = inspect.signature(handler)
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=inspect.getdoc(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in signature.parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--show", type=int, default=50, help="the rows to print (50)"
            )
            subparser.add_argument(
                "--save", help="a new folder to write all rows to instead"
            )
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name:28}{_get_docstring_summary(query)}"
        for name, query in all_queries().items()
    )
    return parser


def _check_warehouse(spark: SparkSession) -> None:
    is_default = (
        spark.conf.get("spark.sql.warehouse.dir")
        == f"file:{Path.cwd()}/spark-warehouse"
    )
    if is_default and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.sql.warehouse.dir to a folder that all executors can reach"
        )


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query or show or save its DataFrame."""
    handler = COMMANDS[args.command]
    if _CATALOG_OPTIONS & set(vars(args)):
        _check_warehouse(spark)
    parameters = inspect.signature(handler).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    with scratch_scope():
        result = handler(spark, **options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    if _CATALOG_OPTIONS & set(vars(args)):
        spark_conf.setdefault("spark.sql.catalogImplementation", "hive")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("signalmill").setLevel(logging.INFO)
    with build_session(f"signalmill {args.command}", args.master, spark_conf) as spark:
        execute(spark, args)
