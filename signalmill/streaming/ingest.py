"""End-to-end ingestion in a single stream: downsample, scale, sanitize and store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.model import FLUSH_SECONDS, HEARTBEAT, SECOND, WARMUP_SAMPLES
from signalmill.operators import loading
from signalmill.operators import messages as wire
from signalmill.operators.points import messages_to_points
from signalmill.operators.scaling import scale_values
from signalmill.sources import inputs, plant_lists
from signalmill.sources.long_table import LongTable
from signalmill.sources.points_table import PointsTable
from signalmill.sources.quarantine import Quarantine
from signalmill.streaming.extract import Publisher
from signalmill.streaming.running import start_foreach_batch
from signalmill.workspace import cached

ORIGIN = "samples"


def start_ingest(
    spark: SparkSession,
    *,
    source: str,
    config: str,
    rules: str,
    table: str,
    points_table: str,
    quarantine: str,
    checkpoint: str,
    source_format: str = "parquet",
    warmup: int = WARMUP_SAMPLES,
    heartbeat_s: float = HEARTBEAT / SECOND,
    interval_s: float = FLUSH_SECONDS,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Ingest polled samples into the long table and the metric points table in a single job.

    Equivalent to chaining the extract, transform, load and metrics services, but messages remain
    typed rows throughout. No spool is needed because a failed batch is reread from the source.
    """
    settings = plant_lists.read_settings(spark, config)
    publisher = Publisher(settings, checkpoint, warmup, round(heartbeat_s * SECOND))
    scaling_rules = plant_lists.read_rules_or_empty(spark, rules)
    readings_sink = LongTable(spark, table)
    points_sink = PointsTable(spark, points_table)
    quarantine_log = Quarantine(spark, quarantine).of_stage("ingest")

    def process_batch(samples: DataFrame, batch: int) -> None:
        with publisher.publishing(samples, batch) as messages:
            scaled_df = scale_values(messages, scaling_rules)
            points_sink.append(
                messages_to_points(scaled_df.filter(F.col("reason").isNull())), batch
            )
            validated_df = loading.validate_messages(
                scaled_df, F.col("reason")
            ).withColumns({"origin": F.lit(ORIGIN), "payload": wire.encode()})
            with cached(loading.select_output_columns(validated_df)) as output_df:
                readings_sink.append(loading.filter_valid(output_df))
                quarantine_log.write(loading.filter_rejected(output_df), batch)

    stream = inputs.stream_samples(spark, source, source_format, max_batch_bytes)
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, [quarantine_log]
    )
