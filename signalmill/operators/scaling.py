"""Scale raw values to engineering units using the first rule that matches their browse name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import with_columns_evaluated_once
from signalmill.functions.values import numeric_value
from signalmill.model import KEYS_TO_SCALE, REJECTED_TOPIC, SCALED_TOPIC, NameMapping
from signalmill.operators import messages as wire
from signalmill.operators.ordered import first_per_key

SCALING_TYPES = ("Float", "Int32")
DEFAULT_TYPE = "Float"
DEFAULT_FACTOR = 1.0


def resolve_rules(rules: DataFrame) -> DataFrame:
    """Return the first rule for each browse name, with defaults applied."""
    named_rules = rules.filter(F.col("browse_name").isNotNull())
    return first_per_key(named_rules, ["browse_name"], ["rule_order"]).select(
        "browse_name",
        "rule_order",
        F.coalesce("data_type", F.lit(DEFAULT_TYPE)).alias("rule_type"),
        F.coalesce("factor", F.lit(DEFAULT_FACTOR)).alias("factor"),
    )


def scale_values(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Scale typed messages and mark them processed; add `is_scaled` and a rejection `reason`.

    A Float rule multiplies by its factor. An Int32 rule truncates toward zero first, passes NaN
    through and rejects infinities. Both pass non-numeric text through, and reject nulls, arrays
    and objects. Values with any other rule type, or no rule, are unchanged.
    """
    scaling_rules = resolve_rules(rules).filter(F.col("rule_type").isin(*SCALING_TYPES))
    messages_with_rules = with_columns_evaluated_once(
        messages.join(scaling_rules.drop("rule_order"), "browse_name", "left"),
        operand=F.when(F.col("rule_type").isNotNull(), numeric_value()),
    )
    operand = F.col("operand")
    is_scaled = F.col("is_scaled")
    is_int_rule = F.col("rule_type") == "Int32"
    is_unscalable = F.col("value_kind").isin("null", "array", "object")
    reason = F.when(
        F.col("rule_type").isNotNull() & is_unscalable, "unscalable_value"
    ).when(is_int_rule & (F.abs(operand) == float("inf")), "infinite_integer")
    scaled_value = F.when(is_int_rule, operand - operand % 1).otherwise(
        operand
    ) * F.col("factor")
    return (
        messages_with_rules.withColumns(
            {
                "reason": reason,
                "is_scaled": operand.isNotNull() & ~(is_int_rule & F.isnan(operand)),
            }
        )
        .withColumns(
            {
                "value_kind": F.when(is_scaled, "number").otherwise(
                    F.col("value_kind")
                ),
                "value_number": F.when(is_scaled, scaled_value).otherwise(
                    F.col("value_number")
                ),
                "value_text": F.when(~is_scaled, F.col("value_text")),
                "processed": F.lit(True),
            }
        )
        .drop("operand", "rule_type", "factor")
    )


def scale_decoded(decoded: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply `scale_values` to decoded payloads, also rejecting malformed and incomplete ones."""
    reason = (
        F.when(~wire.is_object(), "malformed")
        .when(~wire.has_keys(KEYS_TO_SCALE), "missing_key")
        .otherwise(F.col("reason"))
    )
    return scale_values(decoded, rules).withColumn("reason", reason)


def scale_payloads(
    raw_messages: DataFrame,
    rules: DataFrame,
    wire_keys: NameMapping = None,
    output_keys: NameMapping = None,
) -> DataFrame:
    """Scale each raw message, or route it unchanged to the rejected topic."""
    parsed = wire.parse_payloads(raw_messages, wire_keys)
    scaled = scale_decoded(wire.read_fields(parsed, ["browse_name", "value"]), rules)
    is_accepted = F.col("reason").isNull()
    value_json = F.when(
        F.col("is_scaled"), F.col("value_number").cast("string")
    ).otherwise(wire.field_text("value"))
    payload = wire.reencode(output_keys, value=value_json, processed=F.lit("true"))
    return scaled.select(
        "seq",
        "received_at",
        F.when(is_accepted, payload).otherwise(F.col("payload")).alias("payload"),
        "reason",
        F.when(is_accepted, SCALED_TOPIC).otherwise(REJECTED_TOPIC).alias("topic"),
    )


def rule_usage(rules: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Report each rule's matching raw traffic and state: shadowed, unused, pass_through, active."""
    traffic = (
        wire.decode(raw_messages, ["browse_name", "controller"])
        .filter(wire.has_keys(KEYS_TO_SCALE))
        .groupBy("browse_name")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("controller").alias("n_controllers"),
        )
    )
    effective_rules = (
        resolve_rules(rules).join(traffic, "browse_name", "left").drop("browse_name")
    )
    state = (
        F.when(
            F.col("browse_name").isNotNull() & F.col("rule_type").isNull(), "shadowed"
        )
        .when(F.col("n_messages").isNull(), "unused")
        .when(~F.col("rule_type").isin(*SCALING_TYPES), "pass_through")
        .otherwise("active")
    )
    return rules.join(effective_rules, "rule_order", "left").select(
        "rule_order",
        "browse_name",
        state.alias("state"),
        F.zeroifnull("n_messages").alias("n_messages"),
        F.zeroifnull("n_controllers").alias("n_controllers"),
    )
