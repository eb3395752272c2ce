"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from dockhop.llm import exact_search, prefix_forest, queries, segments
from dockhop.llm.exact_search import build_approximation_files, exact_top_k
from dockhop.llm.prefix_forest import build_forest, nearest_neighbours
from dockhop.llm.statements import EXACT_NEIGHBOURS_SQL
from dockhop.runtime import BROADCAST_BYTES
from tests.compare import assert_same_rows, rows
from tests.llm import corpus

VALID_VECTORS = [
    (0, [1.0, 2.0]),
    (1, [1.0, 2.0]),
    (-2, [3.0]),
    (3, [-1.0, -1.0, 9.0]),
    (4, [0.5, 0.25]),
]
ZERO_NORM_VECTORS = [(5, [0.0, -0.0]), (6, [])]
IGNORED_VECTORS = [
    (0, [1.0, 2.0]),
    (4, [7.0, 7.0]),
    (None, [5.0, 5.0]),
    (7, None),
    (8, [1.0, None]),
    (9, [math.nan, 1.0]),
    (10, [1.0, -math.inf]),
]


def search_brute_force(vectors: list[tuple], step: int, k: int) -> list[tuple]:
    """Return the top-k rows for each id divisible by ``step``, summing dot products in order."""
    dimension = max(len(vector) for _, vector in vectors)
    ids = np.array([vec_id for vec_id, _ in vectors])
    matrix = np.array(
        [[*vector, *[0] * (dimension - len(vector))] for _, vector in vectors]
    )
    results = []
    for query_id, query in zip(ids[ids % step == 0], matrix[ids % step == 0]):
        scores = np.cumsum(matrix * query, axis=1)[:, -1]
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(results)


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Assert that ranks are complete and return recall, counting only rows with exact scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(row[0], *row[2:]) for row in actual} & {(r[0], *r[2:]) for r in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    "element, bits", [(pa.int64(), 1), (pa.int64(), 6), (pa.float64(), 4)]
)
def test_exact_search_across_tiles_with_ties_and_many_duplicates(spark, element, bits):
    matrix = np.random.default_rng(bits).integers(-4, 5, (900, 6))
    matrix[::3] = matrix[0]
    vectors = list(
        enumerate((matrix if element == pa.int64() else matrix / 3).tolist())
    )
    df = corpus.vectors(spark, vectors, element)
    index = build_approximation_files(df, bits, segment_values=64 * 200)
    result_df = exact_top_k(
        index, df.filter("vec_id % 10 = 0"), 5, block_values=64 * 30
    )
    assert rows(result_df) == search_brute_force(vectors, 10, 5)


@pytest.mark.parametrize("indexed", [600, 0])
def test_queries_above_broadcast_threshold_use_tiled_join(spark, indexed):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-4, 5, (600, 6)).tolist())
    )
    df = corpus.vectors(session, vectors, pa.int64())
    index = build_approximation_files(
        df.filter(f"vec_id < {indexed}"), segment_values=64 * 200
    )
    result_df = exact_top_k(
        index, df.filter("vec_id % 10 = 0"), 5, block_values=64 * 30
    )
    assert rows(result_df) == (search_brute_force(vectors, 10, 5) if indexed else [])


def test_exact_query_matches_reference_sql(spark, medium_dir):
    expected = corpus.run_reference_sql(EXACT_NEIGHBOURS_SQL, medium_dir, "embeddings")
    assert_same_rows(queries.exact_neighbours(spark, medium_dir), expected)


def test_integer_scores_exceed_double_precision_and_saturate_on_overflow(spark):
    vectors = enumerate([[2**31, 1], [2**31, 2], [2**31, 3], [2**40, 0], [-(2**40), 0]])
    df = corpus.vectors(spark, vectors, pa.int64())
    result_df = exact_top_k(build_approximation_files(df), df.filter("vec_id = 0"), 5)
    expected = [
        (1, 3, 2**63 - 1),
        (2, 2, 2**62 + 3),
        (3, 1, 2**62 + 2),
        (4, 4, 1 - 2**63),
    ]
    assert rows(result_df, "rank", "vec_id", "score") == expected


def test_approximate_query_has_high_recall(spark, medium_dir):
    expected = search_brute_force(
        corpus.sample(medium_dir, "embeddings", "vec_id", "embedding"), 20, 20
    )
    assert (
        compute_recall(
            rows(queries.approximate_neighbours(spark, medium_dir)), expected
        )
        >= 0.9
    )


def test_saved_forest_handles_varying_norms_and_many_duplicates(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 16)) * rng.lognormal(size=(3000, 1))
    matrix[::3] = 5 * matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    df = corpus.vectors(spark, vectors)
    build_forest(df, segment_values=64 * 1000).write.parquet(str(tmp_path / "forest"))
    forest = spark.read.parquet(str(tmp_path / "forest"))
    result_df = nearest_neighbours(
        forest, df.filter("vec_id % 20 = 0"), 10, block_values=64 * 80
    )
    assert compute_recall(rows(result_df), search_brute_force(vectors, 20, 10)) >= 0.9


def test_edge_case_rows(spark):
    df = corpus.vectors(spark, VALID_VECTORS + ZERO_NORM_VECTORS + IGNORED_VECTORS)
    df = corpus.with_extra_columns(df, "score", "rank", "number", "task")
    exact_df = exact_top_k(build_approximation_files(df), df, 9)
    assert rows(exact_df) == search_brute_force(VALID_VECTORS + ZERO_NORM_VECTORS, 1, 9)
    assert rows(nearest_neighbours(build_forest(df), df, 9)) == search_brute_force(
        VALID_VECTORS, 1, 9
    )


@pytest.mark.parametrize(
    "indexed, asked",
    [([], VALID_VECTORS), (VALID_VECTORS, []), (VALID_VECTORS[:1], VALID_VECTORS[:1])],
)
def test_returns_empty_result_without_candidate_pairs(spark, indexed, asked):
    indexed = corpus.vectors(spark, indexed)
    asked = corpus.vectors(spark, asked)
    assert exact_top_k(build_approximation_files(indexed), asked, 3).collect() == []
    assert nearest_neighbours(build_forest(indexed), asked, 3).collect() == []


@pytest.mark.parametrize(
    "value, width",
    [(-128, 1), (128, 2), (2**15, 4), (2**53 + 1, 8), (0.5, 4), (0.1, 8), (1e300, 8)],
)
def test_vectors_are_serialized_with_smallest_lossless_dtype(value, width):
    vectors = np.full((100, 100), value)
    serialized = segments.serialize_arrays({"vectors": vectors})
    assert len(serialized) // vectors.size == width
    np.testing.assert_array_equal(
        segments.unpacked(serialized)["vectors"], vectors, strict=True
    )


def generate_clustered_vectors(count: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    matrix = rng.normal(np.tile(rng.normal(size=(count, 32)), (cluster_size, 1)), 0.2)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def search_segment_forest(
    matrix: np.ndarray,
    step: int,
    trees: int,
    k: int,
    target_recall: float,
    array_type=np.ndarray,
):
    """Search a single-segment forest and return ``(query_id, vec_id, score)`` rows."""
    ids = np.arange(len(matrix))
    segment = {"vectors": matrix, "ids": ids, "id_offsets": np.arange(len(matrix) + 1)}
    segment = prefix_forest._build_segment_forest(segment, trees, 0) | {
        "vectors": matrix.view(array_type)
    }
    query_block = {
        "vectors": matrix[::step],
        "vec_id": ids[::step],
        "bar": ids[::step] - math.inf,
    }
    return [
        row
        for batch in prefix_forest._search_segment(
            segment, query_block, k, target_recall
        )
        for row in zip(*batch)
    ]


def test_forest_traversal_reads_few_exact_vectors():
    matrix = generate_clustered_vectors(200, 20)
    read_indices = []

    class ReadTrackingArray(np.ndarray):
        def take(self, indices, axis):
            read_indices.extend(indices)
            return matrix.take(indices, axis)

    assert (
        len(search_segment_forest(matrix, 101, 64, 5, 0.9, ReadTrackingArray)) == 40 * 5
    )
    assert len(read_indices) < 0.02 * 40 * 4000


def test_forest_search_is_exact_at_full_recall():
    matrix = np.random.default_rng(1).integers(-9, 10, (700, 12)).astype(float)
    expected = search_brute_force(list(enumerate(matrix.tolist())), 10, 7)
    assert search_segment_forest(matrix, 10, 4, 7, 1.0) == [
        (row[0], *row[2:]) for row in expected
    ]


def test_search_prunes_most_vectors_and_segments(spark, monkeypatch):
    original_fetch = exact_search._fetched
    original_visit = prefix_forest._visit
    fetch_counts = []
    visit_counts = []

    def spy_fetch(vectors_df, query_df, pairs):
        fetch_counts.append(pairs.count())
        return original_fetch(vectors_df, query_df, pairs)

    def spy_visit(forest, visits, **options):
        visit_counts.append(visits.count())
        return original_visit(forest, visits, **options)

    monkeypatch.setattr(exact_search, "_fetched", spy_fetch)
    monkeypatch.setattr(prefix_forest, "_visit", spy_visit)
    vectors = list(enumerate(generate_clustered_vectors(80, 200).tolist()))
    df = corpus.vectors(spark, vectors)
    expected = search_brute_force(vectors, 161, 5)
    query_df = df.filter("vec_id % 161 = 0")
    index_options = {"segment_values": 64 * 500}
    assert (
        rows(exact_top_k(build_approximation_files(df, **index_options), query_df, 5))
        == expected
    )
    assert sum(fetch_counts) < 0.01 * 100 * len(vectors)
    forest = build_forest(df, **index_options)
    assert (
        compute_recall(rows(nearest_neighbours(forest, query_df, 5)), expected) >= 0.9
    )
    assert forest.count() == 32 and sum(visit_counts) < 6 * 100


def test_high_dimensional_outlier_does_not_change_other_segments(spark):
    rng = np.random.default_rng(2)
    vectors = list(enumerate(rng.normal(size=(200, 64)).tolist()))
    vectors.append((-50, rng.normal(size=20_000).tolist()))
    baseline_df = corpus.vectors(spark, vectors[:-1])
    df = corpus.vectors(spark, vectors)
    exact_index = build_approximation_files(df)
    forest = build_forest(df)
    baseline_indexes = build_approximation_files(baseline_df).cells, build_forest(
        baseline_df
    )
    for index, baseline in zip((exact_index.cells, forest), baseline_indexes):
        unchanged_segment, added_segment = rows(index)
        assert [unchanged_segment] == rows(baseline) and sum(
            map(len, added_segment[1:])
        ) < 3 * 8 * 20_000
    query_df = df.filter("vec_id % 50 = 0")
    expected = search_brute_force(vectors, 50, 150)
    assert rows(exact_top_k(exact_index, query_df, 150)) == expected
    assert rows(nearest_neighbours(forest, query_df, 150, recall=1)) == expected


def test_hot_segment_is_searched_by_multiple_tasks(spark):
    vectors = list(enumerate(generate_clustered_vectors(1, 300).tolist()))
    df = corpus.vectors(corpus.create_constrained_session(spark), vectors)
    forest = build_forest(df, segment_values=64 * 150)
    result_df = nearest_neighbours(
        forest, df.filter("vec_id % 3 = 0"), 4, 1, block_values=64 * 8
    )
    assert rows(result_df) == search_brute_force(vectors, 3, 4)
