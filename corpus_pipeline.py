"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. All stages except the last preserve the documents schema. Usage:

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from signalmill import filesystem
from signalmill.llm import importance, mixing, near_duplicates, packing, secret_scan
from signalmill.llm.queries import STANDARD_MIX, read_documents, read_high_quality_ids
from signalmill.session import build_session
from signalmill.workspace import new_scratch_path, scratch_scope


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents resembling those labelled high quality, using importance resampling."""
    return importance.resample(
        docs, importance.fit_models(docs, read_high_quality_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mixing.mix_documents(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with its position and ids."""
    return packing.list_pieces(packing.pack_documents(docs))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Output is written under `output_dir`, or a new shared scratch directory by default. Stages
    whose output already exists are skipped, so an interrupted run can be resumed.
    """
    docs = read_documents(spark, sf_dir)
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        output_path = f"{base_dir}/{name}"
        if not filesystem.exists(spark, output_path):
            with scratch_scope(), filesystem.staging(spark, base_dir) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
                filesystem.publish(spark, staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
