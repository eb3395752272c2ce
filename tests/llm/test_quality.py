"""Test the quality classifier's held-out accuracy and its Gaussian discriminant formula."""

import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from dockhop.llm import quality, queries
from dockhop.llm.quality import fit_quality, filter_by_quality, score_quality
from dockhop.llm.text_statistics import STATISTICS, compute_statistics
from tests.compare import assert_same_rows, rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_is_high_for_both_classes(spark, medium_dir):
    labels = dict(corpus.sample(medium_dir, "labels", "doc_id", "quality"))
    scored = rows(queries.quality_scores(spark, medium_dir))
    assert len(scored) == len(corpus.sample(medium_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label in (0, 1):
        is_correct = [
            row[3] == label for row in scored if row[1] and labels.get(row[0]) == label
        ]
        assert len(is_correct) > 5 and np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flip_expr = f"if({queries.IS_HELD_OUT}, 1 - quality, quality) AS quality"
    labels = queries.read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    expected = queries.quality_scores(spark, small_dir)
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_log_densities_match_reference_formula(spark, small_dir, broadcast):
    session = spark if broadcast else corpus.create_constrained_session(spark)
    tables = (
        queries.read_table(session, small_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(*tables, pooling=0.25, shrinkage=0.2)
    texts = dict(corpus.sample(small_dir, "documents", "doc_id", "text"))
    ids, labels = map(
        np.array, zip(*corpus.sample(small_dir, "labels", "doc_id", "quality"))
    )
    features = compute_statistics(pa.array([texts[doc_id] for doc_id in ids]))
    class_features = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_features
    ) / len(features)
    for samples, gaussian in zip(class_features, (model.bad, model.good)):
        covariance = 0.8 * (0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_cov)
        covariance += 0.2 * np.diag(features.var(axis=0) + 1e-4)
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_det = np.linalg.slogdet(covariance).logabsdet
        expected = np.log(len(samples) / len(features)) - (log_det + mahalanobis_sq) / 2
        np.testing.assert_allclose(gaussian.log_density(features), expected, rtol=1e-6)


def test_statistics_cover_full_text_and_are_independent_of_batching():
    texts = ["go go go STOP!! | end.", "end. " * 3, None, ""]
    batch_stats = compute_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        np.vstack([compute_statistics(pa.array([x], "str")) for x in texts]),
    )
    actual_counts = dict(zip(STATISTICS, np.sin(batch_stats[0]) ** 2 * 6))
    expected_counts = {
        "stutter": 2,
        "top_word": 2,
        "shouted_words": 1,
        "bare_symbols": 1,
        "plain_words": 4,
    }
    assert {
        name: round(actual_counts[name]) for name in expected_counts
    } == expected_counts


def test_edge_case_rows(spark):
    df = corpus.with_extra_columns(
        corpus.documents(spark, EDGE_CASE_DOCUMENTS), "score", "quality"
    )
    labels = [(4, 1), (4, 1), (-7, 1), (9, 0), (2, 0), (2, 1)]
    labels += [(1, None), (None, 0), (3, 5), (99, 0)]
    model = fit_quality(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored = rows(score_quality(df, model), "doc_id", "score", "predicted", "quality")
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row[1] <= 1 for row in scored
    )
    assert (
        len({round(score, 9) for doc_id, score, *_ in scored if doc_id in (1, 2, 3)})
        == 1
    )
    filtered_df = filter_by_quality(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert rows(filtered_df, "doc_id", "score") == [
        (row[0], "score") for row in scored if row[2]
    ]


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_missing_class(spark, labels, score):
    df = corpus.documents(spark, [(1, "some words")])
    model = fit_quality(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert rows(score_quality(df, model), "score") == [(score,)]


def test_warns_when_labels_match_no_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "warnings", mock_warnings := Mock())
    labels = spark.createDataFrame([(7, 0), (8, 1)], LABELS_SCHEMA)
    fit_quality(corpus.documents(spark, [(1, "some words")]), labels)
    assert "only 0 good and 0 bad documents" in mock_warnings.warn.call_args.args[0]


def test_empty_table(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_quality(
        empty_df, spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert score_quality(empty_df, model).collect() == []
