"""Extract service: apply the publish policy to polled samples and emit raw messages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.model import (
    HEARTBEAT,
    RAW_TOPIC,
    SECOND,
    SIGNAL_KEY,
    WARMUP_SAMPLES,
    NameMapping,
)
from signalmill.operators import messages as wire
from signalmill.operators import thinning
from signalmill.operators.blocks import split_into_blocks
from signalmill.operators.settings import to_messages
from signalmill.session import tune_shuffle_partitions
from signalmill.sources import inputs, plant_lists
from signalmill.sources.message_log import open_message_log
from signalmill.sources.tables import LiveTable
from signalmill.streaming.running import start_foreach_batch
from signalmill.workspace import cached

_STATE_SCHEMA = (
    "controller string, namespace_index int, route_name string, n_published bigint, "
    "newest_us bigint, held_us bigint, held_value double"
)


class Publisher:
    """Applies the publish policy to each micro-batch, maintaining per-signal state.

    The state has one row per signal and is saved with the checkpoint after every batch. It uses a
    table because a state store pins each signal to one task, whereas the backlog of a single
    high-volume signal must be distributed across many tasks.
    """

    def __init__(
        self,
        settings: DataFrame,
        checkpoint: str,
        warmup: int = WARMUP_SAMPLES,
        heartbeat: int = HEARTBEAT,
    ):
        self.settings = settings
        self.checkpoint = checkpoint
        self.warmup, self.heartbeat = warmup, heartbeat

    @contextmanager
    def publishing(self, samples: DataFrame, batch: int) -> Iterator[DataFrame]:
        """Yield a batch's typed messages, then commit the state if the `with` block succeeds."""
        state_df = self._state_after(batch - 1).read()
        settings_with_state = self.settings.join(state_df, SIGNAL_KEY, "left")
        blocks = split_into_blocks(samples, settings_with_state, by_arrival=True)
        policy_lanes = thinning.make_policy_lanes(
            blocks.signals,
            heartbeat=self.heartbeat,
            warmup_left=F.greatest(self.warmup - F.zeroifnull("n_published"), F.lit(0)),
            **{name: F.col(name) for name in ("newest_us", "held_us", "held_value")},
        )
        with (
            tune_shuffle_partitions(samples.sparkSession, blocks.total),
            cached(
                thinning.publish(blocks, policy_lanes).select(thinning.SAMPLE_COLUMNS)
            ) as published_df,
        ):
            yield to_messages(published_df, self.settings)
            self._state_after(batch).replace(
                _update_state(state_df, blocks.signals, published_df)
            )

    def _state_after(self, batch: int) -> LiveTable:
        """Return the table that holds the signal state after `batch`.

        Two tables alternate, so a retried batch can still read the previous batch's state.
        """
        path = f"{self.checkpoint}/signals_{batch % 2}"
        return LiveTable(self.settings.sparkSession, path, _STATE_SCHEMA)


def _update_state(
    state_df: DataFrame, signals_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    last_seen_df = signals_df.select(*SIGNAL_KEY, F.col("last_us").alias("newest_us"))
    publish_stats_df = published_df.groupBy(SIGNAL_KEY).agg(
        F.count("*").alias("n_published"),
        F.max(F.unix_micros("ts")).alias("held_us"),
        F.max_by("value", "seq").alias("held_value"),
        F.lit(True).alias("is_new"),
    )
    return (
        state_df.withColumn("is_new", F.lit(False))
        .unionByName(last_seen_df, allowMissingColumns=True)
        .unionByName(publish_stats_df, allowMissingColumns=True)
        .groupBy(SIGNAL_KEY)
        .agg(
            F.sum("n_published").alias("n_published"),
            F.max("newest_us").alias("newest_us"),
            F.max("held_us").alias("held_us"),
            F.max_by("held_value", "is_new").alias("held_value"),
        )
    )


def start_extract(
    spark: SparkSession,
    *,
    source: str,
    config: str,
    output: str,
    checkpoint: str,
    source_format: str = "parquet",
    output_keys: NameMapping = None,
    warmup: int = WARMUP_SAMPLES,
    heartbeat_s: float = HEARTBEAT / SECOND,
    interval_s: float = 1,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Publish the samples selected by the publish policy as JSON messages on the raw topic.

    The policy selects each signal's warm-up samples, value changes or moves beyond its deadband,
    and one sample per heartbeat. Out-of-order samples and samples without settings are skipped.
    `output_keys` renames the message keys for consumers that expect different names.
    """
    settings = plant_lists.read_settings(spark, config)
    publisher = Publisher(settings, checkpoint, warmup, round(heartbeat_s * SECOND))
    message_log = open_message_log(spark, output)

    def process_batch(samples: DataFrame, batch: int) -> None:
        with publisher.publishing(samples, batch) as messages:
            output_df = messages.repartitionByRange("seq").select(
                "seq",
                F.current_timestamp().alias("received_at"),
                wire.encode(output_keys).alias("payload"),
                F.lit(RAW_TOPIC).alias("topic"),
            )
            message_log.write(output_df, batch)

    stream = inputs.stream_samples(spark, source, source_format, max_batch_bytes)
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, [message_log]
    )
