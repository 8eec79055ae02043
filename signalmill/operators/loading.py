"""From scaled messages to rows of the long table: sanitize, check, deduplicate and number."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions import values
from signalmill.functions.columns import floor_div, with_columns_evaluated_once
from signalmill.functions.time import bucket
from signalmill.model import (
    FLUSH_ROWS,
    FLUSH_SECONDS,
    KEYS_TO_LOAD,
    KEYS_TO_SCALE,
    READING_COLUMNS,
    READING_KEY,
    SECOND,
    TEXT_LIMITS,
    VALUE_LIMIT,
    VALUE_TYPE,
    NameMapping,
)
from signalmill.operators import messages as wire
from signalmill.operators import ordered
from signalmill.operators.scaling import scale_decoded
from signalmill.session import get_num_tasks
from signalmill.workspace import materialize

ROW_COLUMNS = [name for name in READING_COLUMNS if name != "id"]

# Slices reach their tasks by hash, and only several to a task spread evenly.
_SLICES_PER_TASK = 8


def sanitize(messages: DataFrame) -> DataFrame:
    """Add `value`, a finite double for a value of any kind, and `quality`, which explains it."""
    number, quality, value = _sanitize_expressions()
    judged = with_columns_evaluated_once(messages, number=number).withColumn(
        "quality", quality
    )
    return with_columns_evaluated_once(judged, value=value).drop("number")


@cache
def _sanitize_expressions() -> tuple[Column, Column, Column]:
    number = F.col("number")
    value = values.stored_value(number, F.col("quality"))
    return values.numeric_value(), values.value_quality(number), value


@cache
def _first_constraint_violation() -> Column:
    """The first thing that the long table refuses about a row, as 'reason:field', or null."""
    required = sorted(key for key in KEYS_TO_SCALE if key != "value")
    return F.coalesce(
        *(F.when(F.isnull(name), f"unreadable:{name}") for name in required),
        *(
            F.when(F.length(name) > most, f"too_long:{name}")
            for name, most in TEXT_LIMITS.items()
        ),
        F.when(F.abs("value") >= VALUE_LIMIT, "out_of_range"),
    )


def validate_messages(messages: DataFrame, refused_for: Column) -> DataFrame:
    """Turn typed messages into rows for the long table, each with a `reason` if it is refused.

    `field_name` names the offending field, if there is one. `refused_for` is a reason found by
    an earlier stage; it takes precedence. Storable rows have a null reason.
    """
    refusal = F.coalesce(refused_for, _first_constraint_violation())
    rows = _with_rejection_reason(
        sanitize(messages).withColumn("code", values.signal_code()), refusal
    )
    return rows.withColumn("value", F.col("value").try_cast(VALUE_TYPE))


def _with_rejection_reason(rows: DataFrame, refusal: Column) -> DataFrame:
    """Add `reason` and `field_name` from a 'reason:field' text."""
    parts = {"reason": F.get("refusal", 0), "field_name": F.get("refusal", 1)}
    return (
        with_columns_evaluated_once(rows, refusal=F.split(refusal, ":"))
        .withColumns(parts)
        .drop("refusal")
    )


@cache
def _structure_error() -> Column:
    first_missing = F.substring_index(wire.missing_keys(KEYS_TO_LOAD), ",", 1)
    return F.when(~wire.is_object(), "malformed").when(
        ~wire.has_keys(KEYS_TO_LOAD), F.concat(F.lit("missing_key:"), first_missing)
    )


def validate_structure(parsed: DataFrame) -> DataFrame:
    """Give a `reason` to just the messages that are malformed or incomplete."""
    return _with_rejection_reason(parsed, _structure_error())


def validate_parsed(parsed: DataFrame) -> DataFrame:
    """Like `screen`, starting from a parsed `body` that may be malformed or incomplete."""
    return validate_messages(
        wire.read_fields(parsed, KEYS_TO_SCALE), _structure_error()
    )


def validate_payloads(messages: DataFrame, wire_keys: NameMapping = None) -> DataFrame:
    """Like `screen`, starting from each message's JSON `payload`."""
    return validate_parsed(wire.parse_payloads(messages, wire_keys))


def scale_and_validate_raw(
    raw: DataFrame, rules: DataFrame, wire_keys: NameMapping = None
) -> DataFrame:
    """Scale and screen raw payloads in one pass, without JSON in between."""
    return validate_messages(
        scale_decoded(wire.decode(raw, KEYS_TO_SCALE, wire_keys), rules),
        F.col("reason"),
    )


def select_output_columns(screened: DataFrame, *extra: str) -> DataFrame:
    """Just what the table and the quarantine need of screened messages that have an `origin`."""
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    return screened.select(
        "origin", "seq", *ROW_COLUMNS, "reason", "field_name", payload, *extra
    )


def filter_valid(screened: DataFrame) -> DataFrame:
    """The screened messages that the long table takes."""
    return screened.filter(F.col("reason").isNull())


def filter_rejected(screened: DataFrame) -> DataFrame:
    """The screened messages that belong in the quarantine."""
    return screened.filter(F.col("reason").isNotNull())


def filter_to_matching_timestamps(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The `stored` readings that could share a reading key with one of `rows`.

    The times of a live batch are few enough to broadcast, so a join on the key that follows does
    not have to shuffle the table. Those of a backfill are not, and are joined by a shuffle.
    """
    return stored.join(rows.select("ts").distinct(), "ts", "left_semi")


def deduplicate_new_readings(
    rows: DataFrame, stored: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """The first of `rows` for each reading key that `stored` does not have yet."""
    return ordered.first_per_key(rows, READING_KEY, order).join(
        stored, READING_KEY, "left_anti"
    )


def with_consecutive_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Give `rows` ids without gaps in `seq` order, continuing after the last id in `stored`."""
    last_id = stored.agg(F.max("id")).first()[0] or 0
    ranked = ordered.with_rank(materialize(rows), "seq", "id")
    return ranked.withColumn("id", F.col("id") + last_id)


def get_all_rejections(screened: DataFrame, stored: DataFrame) -> DataFrame:
    """Every screened message that would not be appended, key conflicts included.

    A conflict is `already_stored`, or a `duplicate` of the message whose seq is `kept_seq`.
    """
    fit = filter_valid(screened)
    taken = (
        filter_to_matching_timestamps(stored, fit)
        .select(*READING_KEY, F.lit(True).alias("stored"))
        .distinct()
    )
    # As a table, these keys are broadcast if few, and otherwise a hot one can be split.
    contested = materialize(
        fit.groupBy(*READING_KEY)
        .agg(F.min("seq").alias("kept_seq"), F.count("*").alias("n_messages"))
        .join(taken, READING_KEY, "left")
        .filter(F.col("stored") | (F.col("n_messages") > 1))
    )
    conflicts = (
        fit.join(contested, READING_KEY)
        .filter(F.col("stored") | (F.col("seq") > F.col("kept_seq")))
        .select(
            "seq",
            F.when(F.col("stored"), "already_stored")
            .otherwise("duplicate")
            .alias("reason"),
            F.when(F.col("stored").isNull(), F.col("kept_seq")).alias("kept_seq"),
        )
    )
    unfit = filter_rejected(screened).select("seq", "reason", "field_name")
    return unfit.unionByName(conflicts, allowMissingColumns=True)


def audit_conversions(screened: DataFrame) -> DataFrame:
    """Count per code the strings and fractional numbers that are stored as an error code."""
    is_text = F.col("value_kind") == "string"
    is_float = (F.col("value_kind") == "number") & (F.col("value_type") != "BIGINT")
    return (
        filter_valid(screened)
        .filter(values.is_sentinel() & (is_text | is_float))
        .groupBy(
            "code",
            F.when(is_text, "string").otherwise("float").alias("source_kind"),
            F.col("value").cast("int").alias("sentinel"),
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def filter_buffered(
    messages: DataFrame, keys: Sequence[str], wire_keys: NameMapping = None
) -> DataFrame:
    """The messages that enter the loader's buffer, with the fields `keys` read."""
    complete = wire.parse_payloads(messages, wire_keys).filter(
        wire.has_keys(KEYS_TO_LOAD)
    )
    return wire.read_fields(complete, keys)


def is_buffered() -> Column:
    """Whether a screened message is complete, and so takes a place in a flush batch."""
    return F.col("reason").isNull() | ~F.col("reason").isin("malformed", "missing_key")


def with_flush_batches(
    messages: DataFrame, batch_rows: int = FLUSH_ROWS, interval_s: float = FLUSH_SECONDS
) -> DataFrame:
    """Add `window_start` and `batch_no`: each interval's messages, cut every `batch_rows`.

    A backlog can put any number of messages in one interval, so they are counted in slices of
    `seq`. The input is read several times.
    """
    n_slices = get_num_tasks(messages.sparkSession, _SLICES_PER_TASK * messages.count())
    cuts = ordered.compute_slice_boundaries(messages, "seq", n_slices)
    placed = ordered.apply_sliced_window(
        ordered.with_range_slices(messages, "seq", cuts, "slice_no").withColumn(
            "window_start", bucket("received_at", round(interval_s * SECOND))
        ),
        keys=["window_start"],
        order=["seq"],
        slice_no=F.col("slice_no"),
        place=ordered.running_sum(F.lit(1)),
    )
    batch_no = floor_div(F.col("place") - 1, batch_rows) + 1
    return placed.withColumn("batch_no", batch_no.cast("int")).drop("place", "slice_no")


def summarize_flush_batches(
    messages: DataFrame, batch_rows: int = FLUSH_ROWS, interval_s: float = FLUSH_SECONDS
) -> DataFrame:
    """What each flush batch holds, and whether its size or its time closes it."""
    contents = filter_buffered(messages, ["browse_name", "ts"])
    slim = materialize(contents.select("seq", "received_at", "browse_name", "ts"))
    return (
        with_flush_batches(slim, batch_rows, interval_s)
        .groupBy("window_start", "batch_no")
        .agg(
            F.count("*").alias("n_records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_distinct("browse_name").alias("n_browse_names"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
            F.when(F.count("*") == batch_rows, "size")
            .otherwise("time")
            .alias("flushed_by"),
        )
    )
