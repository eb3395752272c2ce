"""Tests that near-duplicate groups match an all-pairs comparison. All texts are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from dockhop.llm import near_duplicates, queries, shingles
from dockhop.llm.components import connected_components
from dockhop.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from dockhop.llm.statements import NEAR_DUPLICATES_SQL
from tests.compare import assert_same_rows, rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    group_duplicates_brute_force,
    sort_rows,
    random_words,
)

SMALL_TILES = SimilarityConfig(block_shingles=6000)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        random_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def generate_edge_case_texts(seed: int) -> list[tuple]:
    """Generate dense, sparse and chained clusters, shared boilerplate, and borderline pairs.

    The borderline pairs fall on either side of the 0.75 Jaccard similarity threshold.
    """
    rng = random.Random(seed)
    dense_base, sparse_base, chain, boilerplate = (
        random_words(rng, count) for count in (150, 100, 700, 60)
    )
    texts = [apply_random_edits(rng, dense_base, 1) for _ in range(80)] + [
        dense_base
    ] * 30
    texts += [apply_random_edits(rng, sparse_base, 2) for _ in range(80)]
    texts += [chain[start : start + 100] for start in range(0, 600, 12)]
    with_boilerplate = [
        boilerplate + random_words(rng, rng.randint(5, 60)) for _ in range(80)
    ]
    texts += with_boilerplate + [
        apply_random_edits(rng, words, 1) for words in with_boilerplate[:15]
    ]
    for prefix_length in (78, 79) * 10:
        words = random_words(rng, 104)
        texts += [words, words[:prefix_length]]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    "seed, rule", [(1, SimilarityConfig()), (2, SMALL_TILES), (3, SMALL_TILES)]
)
def test_edge_case_groups_match_brute_force(spark, seed, rule):
    docs = generate_edge_case_texts(seed)
    result_df = find_near_duplicate_groups(corpus.documents(spark, docs), rule)
    assert rows(result_df) == sort_rows(group_duplicates_brute_force(docs))


def test_groups_match_brute_force_without_broadcast(spark):
    docs = generate_edge_case_texts(4)
    result_df = find_near_duplicate_groups(
        corpus.documents(corpus.create_constrained_session(spark, 500), docs),
        SMALL_TILES,
    )
    assert rows(result_df) == sort_rows(group_duplicates_brute_force(docs))


def test_query_matches_reference_sql(spark, medium_dir):
    expected = corpus.run_reference_sql(NEAR_DUPLICATES_SQL, medium_dir, "documents")
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_edge_case_rows(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (0, "oNE"),
        (20, "A  TEXT\nwithout an id"),
        (21, "É"),
        (22, "é"),
    ]
    df = corpus.with_extra_columns(
        corpus.documents(spark, docs), "node", "kept", "id_key", "digest"
    )
    actual = rows(find_near_duplicate_groups(df))
    assert actual == sort_rows(group_duplicates_brute_force(docs))
    assert {
        (2, 0, 2, True),
        (4, 1, 0, False),
        (None, 1, 20, False),
        (22, 1, 22, True),
    } < set(actual)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = [
        (5, "a b"),
        (5, "a b"),
        (5, "A b"),
        (7, "a  b"),
        (None, "c"),
        (None, "c"),
        (8, ""),
    ]
    df = corpus.with_extra_columns(
        corpus.documents(spark, [*docs, (9, None)]), "leads", "text_key"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert rows(deduplicated_df, "doc_id", "leads") == [
        (id_, "leads") for id_ in (None, 5, 8, 9)
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).count() == 0
    assert drop_near_duplicates(corpus.documents(spark, [])).count() == 0


def test_connected_components_contracts_path_and_star_graphs_over_multiple_iterations(
    spark,
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2)]
    )
    result = connected_components(
        corpus.create_constrained_session(spark, 60).createDataFrame(
            edges, "a long, b long"
        )
    )
    nodes_by_component = {}
    for node, component in rows(result.frame):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(151)),
        list(range(1000, 1100)),
    ]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 4))
    left, right = (
        shingles.min_max_signatures(list(subset), 32)
        for subset in (hashes[:, :3], hashes[:, 1:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / 64


def test_rejects_invalid_similarity_config():
    for options in ({"bands": 3}, {"percent": 0}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            SimilarityConfig(**options)


def test_candidate_group_that_fits_one_task_is_still_tiled_without_losing_pairs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    candidates_df = session.range(600).selectExpr(
        "0L AS meeting",
        "id AS node",
        "id AS component",
        "20L AS size",
        "id < 500 AS roams",
    )
    nodes_by_tile = defaultdict(list)
    for node, tiles in rows(
        near_duplicates._assign_tiles(candidates_df, SimilarityConfig()),
        "node",
        "tiles",
    ):
        for tile in tiles:
            nodes_by_tile[tile].append(node)
    assert len(nodes_by_tile) >= 32 and max(map(len, nodes_by_tile.values())) <= 600 / 4
    compared_pairs = {
        pair for nodes in nodes_by_tile.values() for pair in combinations(nodes, 2)
    }
    assert compared_pairs >= {(a, b) for a, b in combinations(range(600), 2) if a < 500}
