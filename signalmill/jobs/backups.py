"""Replay backup files, each a JSON array of messages, into the long table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions import strict_json
from signalmill.functions.columns import with_columns_evaluated_once
from signalmill.model import KEYS_TO_LOAD, NameMapping
from signalmill.operators import loading
from signalmill.operators import messages as wire
from signalmill.sources.long_table import LongTable
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.spool import NAME_PREFIX, NAME_SUFFIX
from signalmill.sources.tables import BatchLog
from signalmill.workspace import cached


def open_ledger(spark: SparkSession, path: str) -> BatchLog:
    """Open the log of per-file replay states: 'retired' (loaded) or 'kept' (has a `defect`)."""
    return BatchLog(
        spark, path, "file_name string, state string, n_records bigint, defect string"
    )


def _is_backup() -> Column:
    file_name = F.col("file_name")
    return file_name.startswith(NAME_PREFIX) & file_name.endswith(NAME_SUFFIX)


def _parse_backup_files(files_df: DataFrame, wire_keys: NameMapping) -> DataFrame:
    """Parse each file, adding `records`, `bad_record_no` and any `defect` that blocks replay."""
    body, records = F.col("body"), F.col("records")
    has_required_keys = F.transform(
        records, lambda record: wire.has_keys(KEYS_TO_LOAD, record)
    )
    parse_error = F.when(strict_json.is_json(body), "not_records").otherwise(
        "undecodable"
    )
    defect = (
        F.when(~_is_backup(), "other_name")
        .when(records.isNull(), parse_error)
        .when(F.col("bad_record_no").isNotNull(), "incomplete_record")
    )
    df = strict_json.with_parsed_json(
        files_df, "records", body, f"array<{wire.wire_schema(wire_keys)}>"
    )
    df = df.withColumn("records", records.cast(f"array<{wire.BODY_TYPE}>"))
    validated_df = df.withColumn(
        "bad_record_no", F.nullifzero(F.array_position(has_required_keys, False))
    )
    return with_columns_evaluated_once(validated_df, defect=defect)


def check_backup_files(files_df: DataFrame, wire_keys: NameMapping = None) -> DataFrame:
    """Validate files without loading them, reporting each file's defect and first bad record."""
    n_records = F.array_size("records").alias("n_records")
    return _parse_backup_files(files_df, wire_keys).select(
        "file_name", "defect", n_records, "bad_record_no"
    )


def _explode_records(files_df: DataFrame, wire_keys: NameMapping) -> DataFrame:
    """Return one row per record. An empty or invalid file yields one row with a null `seq`."""
    replayable_records = F.when(F.col("defect").isNull(), F.col("records"))
    return (
        _parse_backup_files(files_df, wire_keys)
        .select(
            F.col("file_name").alias("origin"),
            "defect",
            F.posexplode_outer(replayable_records).alias("seq", "body"),
        )
        .withColumn("seq", F.col("seq") + 1)
    )


def replay_backup_files(
    files_df: DataFrame,
    table: LongTable,
    ledger: BatchLog,
    quarantine: Quarantine,
    wire_keys: NameMapping = None,
) -> None:
    """Append records from files not yet marked 'retired', ordered by file name and position.

    A file with a malformed or incomplete record is skipped entirely and marked 'kept' for repair.
    A complete record that fails validation is quarantined without blocking the rest of its file.
    """
    retired_df = ledger.read().filter("state = 'retired'")
    pending_df = files_df.filter(_is_backup()).join(
        retired_df, "file_name", "left_anti"
    )
    payload = F.when(F.col("reason").isNotNull(), wire.reencode(wire_keys))
    validated_df = loading.validate_parsed(_explode_records(pending_df, wire_keys))
    validated_df = with_columns_evaluated_once(validated_df, payload=payload)
    with cached(loading.select_output_columns(validated_df, "defect")) as cached_df:
        records_df = cached_df.filter(F.col("seq").isNotNull())
        table.append(loading.filter_valid(records_df), order=["origin", "seq"])
        quarantine.add_new("backup", loading.filter_rejected(records_df))
        file_status_df = cached_df.groupBy(
            F.col("origin").alias("file_name"), "defect"
        ).agg(
            F.when(F.col("defect").isNull(), "retired")
            .otherwise("kept")
            .alias("state"),
            F.count("seq").alias("n_records"),
        )
        ledger.write(file_status_df)
