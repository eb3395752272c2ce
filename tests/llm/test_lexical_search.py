"""Tests that signature search matches exhaustive BM25 ranking. All texts are synthetic."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockhop.llm import lexical_search, queries
from dockhop.llm.lexical_search import Bm25, search_documents
from dockhop.llm.signatures import SignatureIndex, build_signatures
from dockhop.llm.statements import LEXICAL_SEARCH_SQL
from tests.compare import assert_same_rows, rows
from tests.llm import corpus

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text: str | None) -> Counter:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def rank_bm25_reference(
    documents, items, k: int, k1: int = 12, b: int = 75
) -> list[tuple]:
    indexed_docs = [(row[0], tf) for row in documents if (tf := count_terms(row[1]))]
    total_terms = sum(tf.total() for _, tf in indexed_docs)
    doc_freq = Counter(x for _, tf in indexed_docs for x in tf)

    def score(query_tf: Counter, tf: Counter) -> int:
        damping = k1 * (100 - b + b * tf.total() * len(indexed_docs) // total_terms)
        return sum(
            query_tf[term]
            * math.floor(
                1000 * math.log((2 * len(indexed_docs) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + damping))
            for term in query_tf.keys() & tf.keys()
        )

    results = []
    for item_id, text in set(items):
        query_tf = count_terms(text)
        ranked = sorted(
            (-score(query_tf, tf), doc_id)
            for doc_id, tf in indexed_docs
            if doc_id is not None
        )
        results += [
            (item_id, rank, doc_id, -x)
            for rank, (x, doc_id) in enumerate(ranked[:k], 1)
            if x
        ]
    return corpus.sort_rows(results)


def generate_zipf_texts(rng: random.Random, count: int, max_words: int) -> list[tuple]:
    """Generate texts of widely varying length with Zipf-distributed words."""
    words = corpus.random_words(random.Random(0), 3000)
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    lengths = (int(max_words ** rng.uniform(0.3, 1)) for _ in range(count))
    return list(enumerate(" ".join(rng.choices(words, weights, k=n)) for n in lengths))


def test_scores_match_hand_computed_values(spark):
    docs = [(1, "Cat, cat; DOG"), (2, "dog"), (3, "?!"), (4, "Émile_émile")]
    items_df = spark.createDataFrame([(7, "cat dog dog"), (8, "ÉMILE")], ITEMS_SCHEMA)
    index = build_signatures(corpus.documents(spark, docs))
    assert (index.n_documents, index.n_terms) == (3, 6)
    assert rows(search_documents(index, items_df, ranking=Bm25(12, 25))) == [
        (7, 1, 1, 980 * 598_086 + 2 * 470 * 426_621),
        (7, 2, 2, 2 * 470 * 489_236),
        (8, 1, 4, 980 * 454_545),
    ]


@pytest.mark.parametrize(
    ("bits", "k", "k1", "b"),
    [(12, 5, 12, 75), (0.5, 3, 12, 25), (12, 2000, 20, 100), (4, 1, 0, 0)],
)
def test_random_texts_match_reference_for_any_signature_size(spark, bits, k, k1, b):
    rng = random.Random(3)
    docs = generate_zipf_texts(rng, 600, 2000)
    items = generate_zipf_texts(rng, 25, 40)
    docs += [(-i, items[0][1]) for i in range(1, 700)]
    index = build_signatures(corpus.documents(spark, docs), bits_per_term=bits)
    result_df = search_documents(
        index, spark.createDataFrame(items, ITEMS_SCHEMA), k, Bm25(k1, b)
    )
    assert rows(result_df) == rank_bm25_reference(docs, items, k, k1, b)


def test_multi_pass_search_on_saved_index_without_broadcast(spark, tmp_path):
    rng = random.Random(4)
    session = corpus.create_constrained_session(spark)
    docs = generate_zipf_texts(rng, 150, 300)
    items = generate_zipf_texts(rng, 500, 600)
    docs_df = corpus.documents(session, docs)
    build_signatures(docs_df, f"{tmp_path}/index")
    index = SignatureIndex.open(docs_df, f"{tmp_path}/index")
    result_df = search_documents(
        index, session.createDataFrame(items, ITEMS_SCHEMA), 3, pass_bytes=250_000
    )
    assert rows(result_df) == rank_bm25_reference(docs, items, 3)


def test_rescores_only_a_small_fraction_of_documents(spark, monkeypatch):
    rng = random.Random(5)
    original_rescore = lexical_search._rescored
    candidate_counts = []

    def rescore_spy(index, scorer, candidates_df):
        candidate_counts.append(candidates_df.select("doc_id").distinct().count())
        return original_rescore(index, scorer, candidates_df)

    monkeypatch.setattr(lexical_search, "_rescored", rescore_spy)
    docs = generate_zipf_texts(rng, 5000, 500)
    items = generate_zipf_texts(rng, 10, 40)
    index = build_signatures(corpus.documents(spark, docs))
    result_df = search_documents(index, spark.createDataFrame(items, ITEMS_SCHEMA), k=5)
    assert rows(result_df) == rank_bm25_reference(docs, items, 5)
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 0.05 * len(docs)


def test_item_with_large_vocabulary_is_scored_on_all_terms(spark):
    docs = [
        (n, " ".join(f"w{40 * n + x // 2}" for x in range(n % 200))) for n in range(600)
    ]
    items = [
        (1, "w40 w81"),
        (2, " ".join(f"w{n}" for n in range(25_000))),
        (3, "w8040"),
    ]
    index = build_signatures(corpus.documents(spark, docs))
    result_df = search_documents(index, spark.createDataFrame(items, ITEMS_SCHEMA), k=7)
    assert rows(result_df) == rank_bm25_reference(docs, items, 7)


def test_peak_memory_does_not_scale_with_query_terms_times_batch_size():
    n_docs, words_per_doc = 500, 400
    words = np.array([f"w{n}" for n in range(n_docs * words_per_doc)])
    term_ids = np.arange(len(words))
    ones = np.ones(len(words), np.int64)
    chunk = lexical_search._QueryChunk.of(
        pa.array(words).cast(pa.large_binary()), ones - 1, term_ids, ones
    )
    scorer = lexical_search._Scorer(
        [chunk], ones[:1], Bm25(), (n_docs, len(words)), k=1
    )
    texts = [" ".join(doc_words) for doc_words in words.reshape(n_docs, words_per_doc)]
    columns = {"doc_id": term_ids[:n_docs], "text": texts, "chunks": [[0]] * n_docs}
    tracemalloc.start()
    try:
        (top_scores,) = scorer.highest_scores([pa.record_batch(columns)])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert top_scores.to_pylist() == [
        {"query": 0, "doc_id": 0, "score": words_per_doc * 454_545}
    ]
    assert peak_bytes < n_docs * len(words)


def test_damping_does_not_overflow_for_long_document_in_large_corpus():
    damping = Bm25(12, 75).damping(
        np.array([10**7, 500]), documents=10**11, terms=500 * 10**11
    )
    assert damping.tolist() == [12 * (25 + 75 * 20_000), 1200]


def test_edge_case_rows(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "ONE"),
        (3, "ONE"),
        (3, "text"),
        (None, "漢字 it S ΟΔΟΣ"),
    ]
    items += [(4, "unheard"), (5, corpus.EDGE_CASE_DOCUMENTS[-2][1]), (6, "x" * 20_000)]
    docs_df = corpus.with_extra_columns(
        corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS), "chunks", "score"
    )
    items_df = corpus.with_extra_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "query", "rank", "doc_id"
    )
    actual = rows(search_documents(build_signatures(docs_df), items_df))
    assert actual == rank_bm25_reference(corpus.EDGE_CASE_DOCUMENTS, items, 10)
    assert {row[0] for row in actual} == {None, 3, 5, 6}


@pytest.mark.parametrize(
    ("given", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_tables(spark, given, items):
    index = build_signatures(corpus.documents(spark, given))
    assert (
        search_documents(index, spark.createDataFrame(items, ITEMS_SCHEMA)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = corpus.run_reference_sql(
        LEXICAL_SEARCH_SQL, medium_dir, "documents", "benchmark"
    )
    assert_same_rows(queries.lexical_search(spark, medium_dir), expected)
