"""Batch queries that decode, validate and audit archived messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.values import is_invalid_value
from signalmill.model import RAW_TOPIC, READING_KEY, SCALED_TOPIC
from signalmill.operators import loading, scaling
from signalmill.operators import messages as wire
from signalmill.plans import data
from signalmill.sources.quarantine import Quarantine
from signalmill.workspace import cached, materialize, new_scratch_path


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw and scaled topics into typed rows, quarantining non-object payloads."""
    decoded_df = wire.decode(
        data.load_messages(spark, data_dir, RAW_TOPIC, SCALED_TOPIC)
    )
    columns = ["seq", "topic", *wire.DECODED_COLUMNS]
    reason = wire.non_object_verdict().alias("reason")
    failure = F.when(~wire.is_object(), F.struct(reason, "payload"))
    flagged_df = materialize(decoded_df.select(*columns, failure.alias("failure")))
    Quarantine(spark, new_scratch_path(spark, "quarantine")).of_stage("decode").write(
        flagged_df.filter("failure IS NOT NULL").select(
            "seq", F.col("topic").alias("origin"), "failure.*"
        )
    )
    return flagged_df.filter("failure IS NULL").select(columns)


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each message has the keys its next stage requires, and report failure reasons."""
    validated_df = wire.validate(
        data.load_messages(spark, data_dir, RAW_TOPIC, SCALED_TOPIC)
    )
    return validated_df.select("seq", "topic", "verdict", "missing")


def sanitize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each scaled message's value to the number or error code it is stored as."""
    decoded_df = wire.decode(
        data.load_messages(spark, data_dir, SCALED_TOPIC), ["value"]
    )
    sanitized_df = loading.sanitize(decoded_df.filter(wire.has_keys(["value"])))
    return sanitized_df.select(
        "seq", "value", "quality", is_invalid_value().alias("is_invalid")
    )


def conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per code, the float and string values that the loader converts to error codes."""
    validated_df = loading.validate_payloads(
        data.load_messages(spark, data_dir, SCALED_TOPIC)
    )
    return loading.audit_conversions(validated_df)


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the scaled messages that the long table rejects and return those records."""
    messages_df = data.load_messages(spark, data_dir, SCALED_TOPIC)
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    validated_df = loading.validate_payloads(messages_df).select(
        "seq", *READING_KEY, "reason", "field_name"
    )
    with cached(validated_df):
        rejected_df = loading.get_all_rejections(
            validated_df, data.load_readings(spark, data_dir)
        )
        payloads_df = messages_df.select(
            "seq", F.col("topic").alias("origin"), "payload"
        )
        quarantine.of_stage("audit").write(rejected_df.join(payloads_df, "seq"))
    return quarantine.read().select("seq", "reason", "field_name", "kept_seq")


def assign_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids, in arrival order, to the readings the scaled topic would add."""
    existing_df = data.load_readings(spark, data_dir)
    valid_df = loading.filter_valid(
        loading.validate_payloads(data.load_messages(spark, data_dir, SCALED_TOPIC))
    )
    new_df = loading.deduplicate_new_readings(valid_df, existing_df).select(
        "seq", "code", "ts"
    )
    return loading.with_consecutive_ids(new_df, existing_df).select(
        "seq", "id", "code", "ts"
    )


def flush_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loader's input as flush batches, split by time and size."""
    return loading.summarize_flush_batches(
        data.load_messages(spark, data_dir, SCALED_TOPIC)
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which scaling rules apply to the raw messages."""
    rules_df = data.table(spark, data_dir, "transform_rules")
    return scaling.rule_usage(rules_df, data.load_messages(spark, data_dir, RAW_TOPIC))
