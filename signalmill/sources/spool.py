"""Spool for failed writes to the long table, stored as JSON for later replay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalmill.model import FLUSH_ROWS, FLUSH_SECONDS, NameMapping
from signalmill.operators import loading
from signalmill.operators import messages as wire
from signalmill.sources.long_table import LongTable
from signalmill.sources.pruning import Periods
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.tables import BatchLog
from signalmill.workspace import cached

NAME_PREFIX = "backup_"
NAME_SUFFIX = ".json"

_BATCH_KEY = ["spool_name", "first_seq"]
_RECORD_SCHEMA = "seq bigint, payload string, spool_name string, first_seq bigint"
_REPLAYED_SCHEMA = (
    "first_seq bigint, spool_name string, n_records bigint, n_appended bigint, "
    "n_quarantined bigint"
)


def to_records(messages: DataFrame, wire_keys: NameMapping = None) -> DataFrame:
    """Convert messages to spool records, setting `reason` on malformed or incomplete ones."""
    ts_string = F.when(F.col("ts").isNotNull(), F.col("body.ts").try_cast("string"))
    validated_df = loading.validate_structure(wire.decode(messages, ["ts"], wire_keys))
    return validated_df.withColumns(
        {"time_text": ts_string, "origin": F.col("topic")}
    ).select(
        "origin", "seq", "received_at", "payload", "time_text", "reason", "field_name"
    )


class Spool:
    """Stores each failed write under its batch ID, split into flush batches.

    Flush batches are partitioned by a name built from their first and last timestamps, then by
    first seq to avoid name collisions. Replay deletes nothing: it records each batch and its row
    counts in the `retired` table. Payloads keep their source's `wire_keys`.
    """

    def __init__(self, spark: SparkSession, path: str, wire_keys: NameMapping = None):
        self.wire_keys = wire_keys
        self.saved = BatchLog(
            spark, f"{path}/saved", _RECORD_SCHEMA, "json", _BATCH_KEY
        )
        self.retired = BatchLog(spark, f"{path}/retired", _REPLAYED_SCHEMA)

    def pending(self) -> list[int]:
        """Return the IDs of the spooled batches after the last replayed one."""
        first_pending_id = self.retired.next_batch()
        return [
            batch_id
            for batch_id in self.saved.batches()
            if batch_id >= first_pending_id
        ]

    def save(
        self,
        records: DataFrame,
        batch_id: int,
        batch_rows: int = FLUSH_ROWS,
        interval_s: float = FLUSH_SECONDS,
    ) -> None:
        """Spool the complete messages of a failed write, in the format returned by `to_records`."""
        if records.isEmpty():
            return
        batch_window = (
            Window.partitionBy("window_start", "batch_no")
            .orderBy("seq")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        first, last = (
            F.coalesce(
                agg_fn("time_text", ignorenulls=True).over(batch_window), F.lit("")
            )
            for agg_fn in (F.first, F.last)
        )
        partition_cols = {
            "spool_name": F.concat(
                F.lit(NAME_PREFIX), first, F.lit("_"), last, F.lit(NAME_SUFFIX)
            ),
            "first_seq": F.min("seq").over(batch_window),
        }
        batched_df = loading.with_flush_batches(records, batch_rows, interval_s)
        self.saved.write(batched_df.withColumns(partition_cols), batch_id)

    def replay(self, table: LongTable, quarantine: Quarantine) -> None:
        """Append all pending batches at once, ordered by name and seq, and mark them replayed."""
        pending_ids = self.pending()
        if not pending_ids:
            return
        # File sizes are heavily skewed, so rebalance the records before parsing.
        spooled_df = self.saved.read(pending_ids).withColumnRenamed(
            "spool_name", "origin"
        )
        parsed_df = loading.validate_payloads(
            spooled_df.hint("rebalance", "seq"), self.wire_keys
        )
        with cached(loading.select_output_columns(parsed_df, "first_seq")) as output_df:
            table.append(loading.filter_valid(output_df), order=["origin", "seq"])
            quarantine.add_new("replay", loading.filter_rejected(output_df))
            self.retired.write(_summarize_replay(output_df, table), pending_ids[-1])


def _summarize_replay(validated_df: DataFrame, table: LongTable) -> DataFrame:
    """Return the total, appended and quarantined row counts for each flush batch.

    Appended rows are counted from the table, so the counts are correct after an interrupted replay.
    """
    stored_df = table.read(Periods.of(validated_df)).filter(
        F.col("origin").startswith(NAME_PREFIX)
    )
    return (
        validated_df.join(
            stored_df.select("origin", "seq", "id"), ["origin", "seq"], "left"
        )
        .groupBy(F.col("origin").alias("spool_name"), "first_seq")
        .agg(
            F.count("*").alias("n_records"),
            F.count("id").alias("n_appended"),
            F.count("reason").alias("n_quarantined"),
        )
    )
