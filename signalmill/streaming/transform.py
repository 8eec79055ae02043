"""Transform service that converts raw messages to scaled messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalmill.model import RAW_TOPIC, NameMapping
from signalmill.operators.scaling import scale_payloads
from signalmill.session import get_num_tasks
from signalmill.sources import inputs, plant_lists
from signalmill.sources.message_log import open_message_log
from signalmill.streaming.running import start_foreach_batch


def start_transform(
    spark: SparkSession,
    *,
    source: str,
    rules: str,
    output: str,
    checkpoint: str,
    source_format: str = "parquet",
    topics: Sequence[str] = (RAW_TOPIC,),
    wire_keys: NameMapping = None,
    output_keys: NameMapping = None,
    keep_order: bool = True,
    interval_s: float = 1,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Validate and scale raw messages, and publish them to the scaled topic.

    Rejected payloads go to a separate topic in the same log, with a `reason`. Both topics are
    committed together, so each message is written exactly once. `wire_keys` maps message keys to
    source field names, and `output_keys` maps them to output field names. Disabling `keep_order`
    avoids the shuffle, but a loader that reads only part of a batch may receive it out of order.
    """
    scaling_rules = plant_lists.read_rules_or_empty(spark, rules)
    message_log = open_message_log(spark, output)

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        if keep_order:
            raw_df = raw_df.repartitionByRange(
                get_num_tasks(spark, raw_df.count()), "seq"
            )
        message_log.write(
            scale_payloads(raw_df, scaling_rules, wire_keys, output_keys), batch_id
        )

    stream = inputs.stream_messages(
        spark, source, topics, source_format, max_batch_bytes
    )
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, [message_log]
    )
