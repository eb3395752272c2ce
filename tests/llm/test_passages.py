"""Tests that repeated passages are removed and other text is preserved. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockhop.llm import passages, queries
from dockhop.llm.passages import remove_repeated_passages
from dockhop.llm.statements import REPEATED_PASSAGES_SQL
from tests.compare import assert_same_rows, rows
from tests.llm import corpus


def deduplicate_passages_reference(docs, window: int) -> list[tuple]:
    """Return ``(doc_id, kept words, n_words, removed positions)`` using exact window counts."""
    tokenized = [corpus.split_words(row[1]) for row in docs]
    doc_ngrams = [
        [tuple(x[i : i + window]) for i in range(len(x) - window + 1)]
        for x in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for row, words, ngrams in zip(docs, tokenized, doc_ngrams):
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        results.append((row[0], kept_words, len(words), sorted(removed)))
    return corpus.sort_rows(results)


def collect_cleaned_rows(cleaned_df) -> list[tuple]:
    results = []
    for row in cleaned_df.collect():
        removed = [i for start, end in row.removed_spans for i in range(start, end)]
        assert row.n_removed == len(removed)
        results.append((row.doc_id, corpus.split_words(row.text), row.n_words, removed))
    return corpus.sort_rows(results)


def test_output_matches_hand_computed_values(spark):
    docs = [
        (1, "  keep\tthis a b c\n\nd end "),
        (2, "a  b c d"),
        (3, "x x x x and A b c"),
        (4, "one two"),
        (5, "three\r\n one two three"),
    ]
    assert rows(remove_repeated_passages(corpus.documents(spark, docs), window=3)) == [
        (1, "  keep\tthis end ", 7, 4, [(2, 6)]),
        (2, "", 4, 4, [(0, 4)]),
        (3, "and A b c", 8, 4, [(0, 4)]),
        (4, "one two", 2, 0, []),
        (5, "three\r\n one two three", 4, 0, []),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"window": 1},
        {"window": 9},
        {"window": 35, "bundle_bytes": 500},
        {"window": 8, "depth": 1, "counters_per_window": 0.001},
    ],
)
def test_random_texts_match_reference_for_any_sketch_config(spark, options):
    rng = random.Random(1)
    shared_passages = [
        corpus.random_words(rng, length) for length in (7, 8, 9, 34, 35, 36, 60)
    ]

    def generate_text() -> str:
        unique = corpus.random_words(rng, rng.randrange(50))
        repetitive = rng.choices("ab", k=12)
        return " ".join(
            sum(
                rng.sample([unique, repetitive, *rng.choices(shared_passages, k=2)], 3),
                [],
            )
        )

    docs = list(
        enumerate([generate_text() for _ in range(200)] + 150 * [generate_text()])
    )
    cleaned_df = remove_repeated_passages(corpus.documents(spark, docs), **options)
    assert collect_cleaned_rows(cleaned_df) == deduplicate_passages_reference(
        docs, options["window"]
    )


def test_keeps_duplicates_created_by_removal(spark):
    docs = [(1, "a X Y b"), (2, "X Y"), (3, "a b")]
    cleaned_df = remove_repeated_passages(corpus.documents(spark, docs), window=2)
    assert rows(cleaned_df, "doc_id", "text") == [(1, "a b"), (2, ""), (3, "a b")]


@pytest.mark.parametrize("window", [1, 35])
def test_edge_case_rows(spark, window):
    docs = corpus.EDGE_CASE_DOCUMENTS + 2500 * [(5, "a mass of equal rows", "a")]
    df = corpus.with_extra_columns(
        corpus.documents(spark, docs), "bundle", "copies", "n_words"
    )
    cleaned_df = remove_repeated_passages(df, window)
    assert collect_cleaned_rows(cleaned_df) == deduplicate_passages_reference(
        docs, window
    )
    assert rows(cleaned_df.filter("doc_id IN (1, 2)"), "text") == [(None,), ("",)]


def test_empty_table(spark):
    assert remove_repeated_passages(corpus.documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, small_dir):
    cleaned_df = remove_repeated_passages(
        queries.read_table(spark, small_dir, "documents")
    )
    cleaned_df.collect()
    final_plan = corpus.get_physical_plan(cleaned_df).split("== Initial Plan ==")[0]
    assert (
        len(re.findall("FileScan", final_plan)) == 1 and "Broadcast" not in final_plan
    )


def test_count_min_sketch_never_underestimates():
    hashes = np.random.default_rng(0).integers(0, 5000, 20_000).astype(np.uint32)
    counts = np.bincount(hashes)[hashes]
    assert (passages.count_min_estimates(hashes, depth=2, width=300) >= counts).all()
    assert (
        passages.count_min_estimates(hashes, depth=4, width=500_000) == counts
    ).all()


def test_candidates_include_few_unique_windows_and_two_copies_of_a_hot_window():
    rng = random.Random(2)
    texts = [" ".join(corpus.random_words(rng, 204)) for _ in range(100)] + 5000 * [
        "v w x y z"
    ]
    ones = [1] * len(texts)
    bundle = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "copies": ones, "bundle": ones}
    )
    tasks = passages._PassageDedupTasks(
        window=5, shards=1, depth=3, counters_per_window=4
    )
    candidates = tasks.suspects(bundle, tasks.estimate(tasks.sketch(bundle)))
    assert (
        2
        < len(passages._deserialize_entries(candidates, passages._CANDIDATE_DTYPE)[0])
        < 0.02 * 100 * 200
    )
    assert len(passages._deserialize_entries(tasks.confirm(candidates), "<u4")[0]) == 2


def test_query_matches_reference_sql(spark, medium_dir):
    expected = corpus.run_reference_sql(REPEATED_PASSAGES_SQL, medium_dir, "documents")
    assert 0 < np.count_nonzero(expected["n_removed"]) < len(expected)
    assert_same_rows(queries.repeated_passages(spark, medium_dir), expected)
