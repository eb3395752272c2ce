"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from dockhop.llm import queries
from dockhop.runtime import materialize
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, group_duplicates_brute_force


def test_stages_individually_and_end_to_end(spark, small_dir):
    results = [queries.read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], small_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, deduplicated, mixed = (
        rows(result, "doc_id", "text") for result in results[:-1]
    )

    assert set(filtered) < set(raw)
    labels = corpus.sample(small_dir, "labels", "doc_id", "quality")
    assert all((doc_id in dict(filtered)) == bool(label) for doc_id, label in labels)
    assert (
        deduplicated
        == [
            row
            for row, group in zip(filtered, group_duplicates_brute_force(filtered))
            if group[3]
        ]
        != filtered
    )
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    assert rows(results[-1], "doc_id", "round_trip") == [
        (doc_id, True) for doc_id, _ in mixed
    ]
    assert rows(corpus_pipeline.run(spark, small_dir)) == rows(results[-1])


@pytest.mark.parametrize("texts", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_edge_case_tables_drop_only_sources_without_words(spark, tmp_path, texts):
    docs_df = corpus.with_extra_columns(
        corpus.documents(spark, texts), "score", "copy", "ids", "n_tokens"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(4, 1), (None, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    actual = rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "round_trip")
    assert set(actual) == {
        (doc_id, True) for doc_id, _, source in texts if source is not None
    }
