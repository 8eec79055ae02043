"""Test that each stage of the corpus pipeline is applied. The credential is fake."""

from collections import Counter
from random import Random

import corpus_pipeline
from signalmill.workspace import materialize
from tests.llm.corpus import random_text, documents_from_rows, with_conflicting_columns
from tests.llm.test_packing import reference_token_ids
from tests.support import crashing, to_sorted_tuples


def write_documents(spark, data_dir, docs_df):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.range(20).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_rows = [
        (n, random_text(rng, 200), ["a", "b", None][n % 3]) for n in range(39)
    ]
    dirty_rows = [
        (39, f"{random_text(rng, 20_000)} token = 'q7Zk2Vx9LpR4mWc8'", "a"),
        *[
            clean_rows[0],
            (40, clean_rows[1][1], "b"),
            (41, f"{clean_rows[2][1]} end", "a"),
        ],
        *[
            (50, "$$$ win! " * 300, "a"),
            (51, None, "b"),
            (52, "", "b"),
            (None, clean_rows[3][1], "a"),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents_from_rows(clean_rows + dirty_rows), "kept", "spans", "size", "ids"
    )
    data_dir = write_documents(spark, tmp_path, docs_df)
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    selected, deduplicated, redacted, mixed = (
        to_sorted_tuples(df, "doc_id", "text") for df in results[1:-1]
    )

    assert {doc_id for doc_id, _ in selected} == {*range(42), None}
    assert [doc_id for doc_id, _ in deduplicated] == list(range(40))
    assert redacted[:39] == deduplicated[:39] and redacted[39][1].endswith(" [SECRET]'")
    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (redacted, mixed)
    ]
    assert (
        abs(word_counts[0] - word_counts[1]) <= 1 and max(Counter(mixed).values()) > 1
    )
    n_packed_tokens = sum(
        len(ids) // 4 for (ids,) in to_sorted_tuples(results[-1], "ids")
    )
    assert n_packed_tokens == sum(len(reference_token_ids(text)) for _, text in mixed)


def test_handles_empty_corpus_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    io_dirs = write_documents(spark, tmp_path, documents_from_rows([])), str(
        tmp_path / "results"
    )
    with crashing(corpus_pipeline.packing, "pack_documents"):
        corpus_pipeline.run(spark, *io_dirs)
    monkeypatch.delattr(corpus_pipeline.importance, "resample")
    assert corpus_pipeline.run(spark, *io_dirs).isEmpty()
