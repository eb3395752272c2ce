"""Approximate nearest neighbours by inner product with an LSH forest (Bawa et al. 2005).

Each tree is a sorted array of random-hyperplane hash codes, one per vector. A query descends each
tree to its longest matching prefix. All trees then ascend together, one bit at a time, adding the
vectors that share the shorter prefix as candidates. The ascent stops once any vector that beats the
current k-th score would have been found with the target probability (Aumüller et al. 2019), so the
recall guarantee is independent of the data's distribution and size.

An extra coordinate gives all vectors in a segment the same norm (Neyshabur and Srebro 2015), which
reduces maximum inner product search to angular search.

Each segment has its own forest. Segments are range-partitioned by a separate hash code, so similar
vectors fall into few segments, and each segment is summarised by a small set of bounding balls. A
query first searches its home segment, the one with the best-scoring ball centre. The k-th score
found there becomes its score threshold (``bar``), which is used to prune segments whose balls
cannot reach it and to stop the ascent early. If the vectors are not clustered, no segment is pruned
and routing saves nothing.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from dockhop.functions.expressions import columns, to_aliased_columns
from dockhop.llm import batches, segments
from dockhop.llm.frames import Lookup
from dockhop.llm.segments import Arrays, lengths
from dockhop.runtime import materialize

HASH_BITS = 32
_QUERIES_PER_BATCH = 32
_DIMENSIONS_PER_DRAW = 1024
_MOST_BALLS, _LEAST_PER_BALL = 256, 4
_SEGMENTS_PER_TILE = 64
# If a segment has more query blocks than this, repartition so that blocks run in separate tasks.
_BLOCKS_PER_TASK = 4
# Relax thresholds and radii by this fraction of the maximum possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-11


def _compute_hash_codes(points: np.ndarray, extra, trees: int, seed: int) -> np.ndarray:
    """Return one integer per tree and point: the tree index followed by the point's hash bits.

    Hyperplanes are generated on demand from the seed, starting with the ``extra`` coordinate.
    """
    codes = np.empty((trees, len(points)), np.int64)
    for tree in range(trees):
        rng = np.random.RandomState([seed, tree])
        projections = np.zeros((len(points), 1)) + np.outer(
            extra, rng.normal(size=HASH_BITS)
        )
        for start in range(0, points.shape[1], _DIMENSIONS_PER_DRAW):
            chunk = points[:, start : start + _DIMENSIONS_PER_DRAW]
            projections += chunk @ rng.normal(size=(chunk.shape[1], HASH_BITS))
        codes[tree] = np.packbits(projections > 0, axis=1).view(">u4").ravel()
    return codes | np.arange(trees)[:, None] << HASH_BITS


def _build_segment_forest(segment: Arrays, trees: int, seed: int) -> Arrays:
    norms = lengths(segment["vectors"])
    radius = norms.max()
    extra = np.sqrt(1 - np.square(norms / radius))
    codes = _compute_hash_codes(segment["vectors"] / radius, extra, trees, seed)
    order = np.argsort(codes, axis=1, kind="stable")
    return segment | {
        "strings": np.take_along_axis(codes, order, axis=1).astype(np.uint32),
        "places": order.astype(np.min_scalar_type(len(norms))),
        "radius": radius,
        "seed": seed,
    }


def _build_bounding_balls(segment: Arrays) -> Arrays:
    """Cover all vectors with bounding balls using farthest-first traversal (Gonzalez 1985)."""
    scale = lengths(segment["vectors"]).max()
    points = segment["vectors"] / scale
    points_f32 = points.astype(np.float32)
    sq_norms = np.einsum("ij,ij->i", points, points)
    labels = np.zeros(len(points), np.intp)
    min_sq_dist = np.full(len(points), np.inf)
    for ball_id in range(min(_MOST_BALLS, math.ceil(len(points) / _LEAST_PER_BALL))):
        farthest = min_sq_dist.argmax()
        sq_dist = (
            sq_norms - 2 * (points_f32 @ points_f32[farthest]) + sq_norms[farthest]
        )
        labels[sq_dist < min_sq_dist], min_sq_dist = ball_id, np.minimum(
            sq_dist, min_sq_dist
        )
    _, labels, counts = np.unique(labels, return_inverse=True, return_counts=True)
    centres = np.zeros((len(counts), points.shape[1]))
    radii = np.zeros(len(counts))
    np.add.at(centres, labels, points / counts[labels, None])
    np.maximum.at(
        radii, labels, lengths(points - centres[labels]) + _ROUNDING_TOLERANCE
    )
    return {"centres": centres * scale, "radii": radii * scale}


def _max_ball_scores(balls: Arrays, block: Arrays, radius_scale: float) -> np.ndarray:
    """Return each query's maximum score over all balls, with radii scaled by ``radius_scale``."""
    dim = min(block["vectors"].shape[1], balls["centres"].shape[1])
    queries = block["vectors"][:, :dim]
    scores = queries @ balls["centres"][:, :dim].T
    return (scores + np.outer(radius_scale * lengths(queries), balls["radii"])).max(
        axis=1
    )


def _min_cosine_for_recall(depth: int, trees: int, recall: float) -> float:
    """Return the minimum cosine at which some tree matches ``depth`` bits with probability ``recall``."""
    if not depth:
        return -math.inf
    bit_collision_prob = (1 - (1 - recall) ** (1 / trees)) ** (1 / depth)
    return math.cos(math.pi * (1 - bit_collision_prob))


def _iter_prefix_ranges(
    strings: np.ndarray, query_codes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield decreasing depths with the ranges of ``strings`` matching ``query_codes`` to that depth.

    Iteration starts at the longest prefix that half of the query codes share with a different
    indexed code. The few longer matches are contained in these first ranges.
    """
    adjacent = np.searchsorted(strings, [query_codes, query_codes + 1])
    adjacent[0] -= 1
    min_xor = (strings.take(adjacent, mode="clip") ^ query_codes).min(axis=0)
    for shift in range(
        min(int(np.median(min_xor)).bit_length(), HASH_BITS), HASH_BITS + 1
    ):
        prefixes = query_codes >> shift
        yield HASH_BITS - shift, np.searchsorted(
            strings, [prefixes << shift, prefixes + 1 << shift]
        )


def _search_bottom_up(
    forest: Arrays, queries: np.ndarray, query_codes, bars, rows: int, recall: float
):
    """Return the top candidates from each query's own ascent, as vector and query index arrays.

    A query's threshold in ``bars`` rises to the ``rows``-th best score among the rows it has
    visited. The query stops at the first depth that meets the recall target for that threshold.
    Each visited vector is read only once and scored against all queries in one matrix product.
    """
    vectors = forest["vectors"]
    id_counts = np.diff(forest["id_offsets"])
    trees = len(query_codes)
    max_scores = np.maximum(lengths(queries) * forest["radius"], np.finfo(float).tiny)
    scores = np.zeros((len(vectors), len(queries)))
    scored = np.zeros(len(vectors), bool)
    bars = bars - _ROUNDING_TOLERANCE * max_scores
    active = np.ones(len(queries), bool)
    candidates = np.zeros(0, int)
    range_query_idx = np.tile(np.arange(len(queries)), 2 * trees)
    low = high = np.searchsorted(forest["strings"], query_codes)
    for depth, (next_low, next_high) in _iter_prefix_ranges(
        forest["strings"], query_codes
    ):
        range_sizes = (np.array([low - next_low, next_high - high]) * active).ravel()
        visited_idx = forest["places"].take(
            batches.concat_ranges(np.ravel([next_low, high]), range_sizes)
        )
        low, high, unscored = next_low, next_high, ~scored
        if unscored.any():
            scored[visited_idx] = True
            new_idx = np.flatnonzero(scored & unscored)
            scores[new_idx] = (
                vectors.take(new_idx, axis=0)[:, : queries.shape[1]] @ queries.T
            )
        pair_idx = visited_idx * len(queries) + range_query_idx.repeat(range_sizes)
        candidates = np.union1d(
            candidates,
            pair_idx[
                scores.take(pair_idx) >= bars[range_query_idx].repeat(range_sizes)
            ],
        )

        candidates = candidates[
            np.lexsort((-scores.take(candidates), candidates % len(queries)))
        ]
        vector_idx, query_idx = np.divmod(candidates, len(queries))
        rows_before = batches.lengths_to_offsets(id_counts[vector_idx])[:-1]
        rows_before = rows_before - rows_before[np.searchsorted(query_idx, query_idx)]
        is_cutoff = (rows_before < rows) & (rows_before + id_counts[vector_idx] >= rows)
        bars[query_idx[is_cutoff]] = scores.take(candidates[is_cutoff])
        candidates = candidates[scores.take(candidates) >= bars[query_idx]]
        active &= bars < max_scores * _min_cosine_for_recall(depth, trees, recall)
        if not active.any():
            break
    return np.divmod(candidates, len(queries))


def _search_segment(
    segment: Arrays, block: Arrays, k: int, recall: float
) -> Iterator[list]:
    trees = len(segment["strings"])
    queries = block["vectors"][:, : segment["vectors"].shape[1]]
    forest = segment | {
        "strings": (
            segment["strings"] | np.arange(trees)[:, None] << HASH_BITS
        ).ravel(),
        "places": segment["places"].ravel().astype(np.intp),
    }
    query_codes = _compute_hash_codes(queries, 0, trees, int(segment["seed"]))
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        # Search for k + 1 rows because a query may match itself.
        batch_args = (
            queries[batch_slice],
            query_codes[:, batch_slice],
            block["bar"][batch_slice],
        )
        vector_idx, query_idx = _search_bottom_up(forest, *batch_args, k + 1, recall)
        products = (
            segment["vectors"][vector_idx, : queries.shape[1]]
            * queries[start + query_idx]
        )
        ids, candidate_idx = segments.get_smallest_ids(segment, vector_idx, k + 1)
        scores = np.cumsum(products, axis=1)[candidate_idx, -1]
        yield segments.select_top_k_rows(
            block["vec_id"][start + query_idx[candidate_idx]], ids, scores, k
        )


def _visit(
    forest: DataFrame, visits: DataFrame, k: int, recall: float, block_values: int
):
    """Search the segment ``number`` assigned to each query for matches scoring at least ``bar``."""

    def search_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            pair for batch in rows for pair in zip(batch["trees"], batch["block"])
        ):
            for matches in _search_segment(
                *(segments.unpacked(x.as_py()) for x in pair), k, recall
            ):
                yield pa.record_batch(matches, ["query_id", "vec_id", "score"])

    visits = materialize(visits.withColumns(columns(breadth=segments.PADDED_DIMENSION)))
    group_keys = ["number", "breadth"]
    count_exprs = to_aliased_columns(shares=f"ceil(sum(breadth) / {block_values})")
    block_counts = Lookup.of(visits.groupBy(*group_keys).agg(*count_exprs))
    bucketed = block_counts.joined_to(visits, group_keys).withColumns(
        columns(share="pmod(hash(vec_id), shares)")
    )
    blocks = bucketed.groupBy(*group_keys, "share")
    blocks = Lookup.of(
        blocks.applyInArrow(segments.packed_block, "number long, block binary")
    )
    pairs = blocks.joined_to(forest.select("number", "trees"), ["number"])
    if not block_counts.frame.filter(f"shares > {_BLOCKS_PER_TASK}").isEmpty():
        pairs = pairs.repartition(blocks.rows, xxhash64("block"))
    return pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )


def _select_nonzero_vectors(df: DataFrame) -> DataFrame:
    valid_df = segments.filter_valid_vectors(df, "double")
    return segments.deduplicate_by_id(valid_df.filter("exists(embedding, x -> x != 0)"))


def build_forest(
    vectors: DataFrame,
    trees: int = 64,
    seed: int = 0,
    segment_values: int = segments.SEGMENT_VALUES,
) -> DataFrame:
    """Build an LSH forest over ``vec_id`` and ``embedding``. More ``trees`` mean fewer candidates.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Shorter vectors are treated as zero-padded, and a very long vector does not increase
    the storage of the others. Duplicate ids keep the lexicographically smallest vector. Other
    columns are ignored, and an empty table gives an index that returns no matches.
    ``segment_values`` is the number of vector components per task.
    """
    if trees < 1:
        raise ValueError("a forest needs a tree")

    @arrow_udf("long")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        values, offsets = batches.from_lists(embeddings)
        values, dims = values.to_numpy(), np.diff(offsets)
        codes = np.zeros(len(dims), np.int64)
        for dim in np.unique(dims):
            row_idx = np.flatnonzero(dims == dim)
            points = values[offsets[row_idx, None] + np.arange(dim)]
            codes[row_idx] = _compute_hash_codes(points, 0, 1, seed + 1)[0]
        return pa.array(codes)

    builders = {
        "trees": partial(_build_segment_forest, trees=trees, seed=seed),
        "balls": _build_bounding_balls,
    }
    return segments.build_segments(
        _select_nonzero_vectors(vectors),
        segment_values,
        hash_embeddings("embedding"),
        **builders,
    )


def nearest_neighbours(
    forest: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.9,
    block_values: int = segments.QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each true neighbour is found with probability at least ``recall``; 1 makes the search exact.
    Queries are filtered and deduplicated like indexed rows, never match their own id, and match all
    other rows if there are fewer than ``k``. The score is the exact inner product in double
    precision. Ranks start at 1, and ties are broken by the smaller ``vec_id``. An empty ``queries``
    table returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall must lie in (0, 1]")

    def score_centres(segment_id: int, balls: Arrays, block: Arrays) -> Iterator[list]:
        yield [
            block["vec_id"],
            np.full(len(block["vec_id"]), segment_id),
            _max_ball_scores(balls, block, 0),
        ]

    def filter_by_upper_bound(
        segment_id: int, balls: Arrays, block: Arrays
    ) -> Iterator[list]:
        mask = ~(_max_ball_scores(balls, block, 1) < block["bar"]) & (
            block["home"] != segment_id
        )
        yield [
            block["vec_id"][mask],
            np.full(mask.sum(), segment_id),
            block["bar"][mask],
        ]

    def route_queries(query_df: DataFrame, scan_fn, value_col: str) -> DataFrame:
        balls = forest.select("number", "balls")
        schema = f"vec_id long, number long, {value_col} double"
        return segments.scan_summaries(
            balls, query_df, scan_fn, schema, block_values, _SEGMENTS_PER_TILE
        )

    queries = _select_nonzero_vectors(queries)
    search_segments = partial(_visit, k=k, recall=recall, block_values=block_values)
    home_exprs = to_aliased_columns(home="max(struct(promise, number)).number")
    home_segments = (
        route_queries(queries, score_centres, "promise")
        .groupBy("vec_id")
        .agg(*home_exprs)
    )
    routed = materialize(queries.join(home_segments, "vec_id"))
    home_routes = routed.selectExpr(
        "vec_id", "embedding", "home AS number", "double('-inf') AS bar"
    )
    home_matches = materialize(search_segments(forest, home_routes))

    thresholds = home_matches.groupBy("query_id").agg(
        *to_aliased_columns(bar=f"if(count(*) = {k}, min(score), NULL)")
    )
    with_thresholds = routed.join(
        thresholds.toDF("vec_id", "bar"), "vec_id", "left"
    ).fillna(-math.inf, ["bar"])
    remaining_routes = route_queries(
        materialize(with_thresholds), filter_by_upper_bound, "bar"
    ).join(queries, "vec_id")
    return segments.rank_top_k(
        home_matches.union(search_segments(forest, remaining_routes)), k
    )
