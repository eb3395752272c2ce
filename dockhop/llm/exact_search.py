"""Exact top-k search by inner product with vector-approximation files (Weber et al. 1998).

Each dimension is quantized into cells of roughly equal frequency. A vector is approximated by its
cell codes (one byte each) and the norm of its quantization error. Scanning the approximations gives
an upper bound on each vector's score, i.e. a lower bound on its distance (negated inner product).

The exact vectors are stored in a separate table that scans never read. Each query fetches the
candidates with the highest upper bounds across all segments. The result is final if the last
candidate's bound is below the k-th score; otherwise a second pass fetches every remaining vector
that could still outrank the k-th result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegralType

from dockhop.llm import batches, segments
from dockhop.llm.frames import Lookup
from dockhop.llm.segments import Arrays
from dockhop.runtime import materialize

_INT64_MAX = np.iinfo(np.int64).max
_QUERIES_PER_SCAN = 64
_OVERFETCH_FACTOR = 3
# Upper bounds are padded by this fraction of the largest possible product to cover rounding error.
_ROUNDING_TOLERANCE = 1e-11
_UPPER_BOUND_SCHEMA = "query_id long, vec_id long, score double"


class ApproximationFiles(NamedTuple):
    """VA-file index: quantized ``cells`` (one row per segment) and the exact ``vectors``."""

    cells: DataFrame
    vectors: DataFrame


def _element_type(df: DataFrame) -> str:
    element_type = df.select("embedding").schema[0].dataType.elementType
    return "bigint" if isinstance(element_type, IntegralType) else "double"


def _quantize_segment(segment: Arrays, bits: int) -> Arrays:
    """Quantize each value to the nearest centroid, using per-dimension quantiles as centroids."""
    vectors = segment["vectors"].astype(float)
    quantiles = np.linspace(0, len(vectors) - 1, min(1 << bits, len(vectors))).astype(
        np.int64
    )
    centroids = np.sort(vectors, axis=0)[quantiles]
    boundaries = centroids[:-1] / 2 + centroids[1:] / 2
    cells = np.column_stack(list(map(np.searchsorted, boundaries.T, vectors.T)))
    errors = segments.lengths(vectors - np.take_along_axis(centroids, cells, axis=0))
    errors += _ROUNDING_TOLERANCE * (errors + segments.lengths(vectors))
    id_arrays = {name: segment[name] for name in ("ids", "id_offsets")}
    return id_arrays | {
        "centres": centroids,
        "cells": cells.astype(np.uint8),
        "misses": errors,
    }


def _iter_upper_bounds(
    segment: Arrays, block: Arrays
) -> Iterator[tuple[Arrays, np.ndarray]]:
    """Yield each batch of queries with its score upper bounds for every vector in the segment."""
    dim = min(block["vectors"].shape[1], segment["cells"].shape[1])
    approx = segment["centres"][segment["cells"][:, :dim], np.arange(dim)]
    approx = np.column_stack([approx, segment["misses"]])
    for start in range(0, len(block["vec_id"]), _QUERIES_PER_SCAN):
        batch = {
            name: values[start : start + _QUERIES_PER_SCAN]
            for name, values in block.items()
        }
        queries = batch["vectors"][:, :dim]
        bounds = np.column_stack([queries, segments.lengths(queries)]) @ approx.T
        if queries.dtype.kind == "i":
            np.maximum(np.floor(bounds, out=bounds), -_INT64_MAX, out=bounds)
        yield batch, np.fmin(bounds, np.inf, out=bounds)


def _scan_top_candidates(
    _number: int, segment: Arrays, block: Arrays, count: int
) -> Iterator[list]:
    for batch, bounds in _iter_upper_bounds(segment, block):
        cutoff_idx = max(bounds.shape[1] - count - 1, 0)
        query_idx, vector_idx = np.nonzero(
            bounds >= np.partition(bounds, cutoff_idx)[:, [cutoff_idx]]
        )
        ids, pair_idx = segments.get_smallest_ids(segment, vector_idx, count + 1)
        query_idx, bounds = query_idx[pair_idx], bounds[query_idx, vector_idx][pair_idx]
        yield segments.select_top_k_rows(batch["vec_id"][query_idx], ids, bounds, count)


def _scan_remaining_candidates(
    _number: int, segment: Arrays, block: Arrays, k: int
) -> Iterator[list]:
    """Yield rows that could outrank each query's k-th result (score ``bar``, id ``bar_id``)."""
    for batch, bounds in _iter_upper_bounds(segment, block):
        query_idx, vector_idx = np.nonzero(bounds >= batch["bar"][:, None])
        ids, pair_idx = segments.get_smallest_ids(segment, vector_idx, k + 1)
        query_idx, bounds = query_idx[pair_idx], bounds[query_idx, vector_idx][pair_idx]
        is_candidate = (bounds > batch["bar"][query_idx]) | (
            ids < batch["bar_id"][query_idx]
        )
        yield [
            batch["vec_id"][query_idx][is_candidate],
            ids[is_candidate],
            bounds[is_candidate],
        ]


def _exact_inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute exact inner products, summed in order. Integer results saturate on overflow."""
    products = np.cumsum(vectors * queries, axis=1)[:, -1]
    if products.dtype.kind == "f":
        return products
    approx = np.einsum("ij,ij->i", vectors.astype(float), queries.astype(float))
    overflowed = np.abs(approx - products) > _INT64_MAX / 2
    return np.where(overflowed, np.where(approx > 0, _INT64_MAX, -_INT64_MAX), products)


def _fetched(vectors: DataFrame, queries: Lookup, pairs: DataFrame) -> DataFrame:
    """Compute the exact ``score`` of each pair, fetching each distinct vector only once."""

    @arrow_udf(_element_type(vectors))
    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        operands = [
            (x.to_numpy(), offsets)
            for x, offsets in map(batches.from_lists, (left, right))
        ]
        common_dims = np.minimum(*(np.diff(offsets) for _, offsets in operands))
        scores = np.zeros(len(left), operands[0][0].dtype)
        for dim in np.unique(common_dims[common_dims > 0]):
            rows = np.flatnonzero(common_dims == dim)
            scores[rows] = _exact_inner_products(
                *(x[offsets[rows, None] + np.arange(dim)] for x, offsets in operands)
            )
        return pa.array(scores)

    candidate_vectors = Lookup.of(pairs.select("vec_id").distinct()).joined_to(
        vectors, ["vec_id"]
    )
    joined_df = queries.joined_to(
        Lookup.of(candidate_vectors).joined_to(pairs, ["vec_id"]), ["query_id"]
    )
    return joined_df.select(
        "query_id", "vec_id", score("embedding", "query").alias("score")
    )


def build_approximation_files(
    vectors: DataFrame, bits: int = 8, segment_values: int = segments.SEGMENT_VALUES
) -> ApproximationFiles:
    """Build an index over ``vec_id`` and ``embedding`` with ``2 ** bits`` cells per dimension.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded, and a very long vector does not inflate the storage of the
    others. For duplicate ids, the minimum vector is kept. Other columns are ignored, and searching
    an empty index returns no rows. ``segment_values`` is the number of components indexed per task.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must lie between 1 and 8")
    valid_df = segments.deduplicate_by_id(
        segments.filter_valid_vectors(vectors, _element_type(vectors))
    )
    cells = segments.build_segments(
        valid_df, segment_values, cells=partial(_quantize_segment, bits=bits)
    )
    return ApproximationFiles(cells, valid_df)


def exact_top_k(
    index: ApproximationFiles,
    queries: DataFrame,
    k: int,
    block_values: int = segments.QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are validated and deduplicated like indexed rows, and never match their own id. Ranks
    start at 1, with ties broken by the smaller ``vec_id``. Integer vectors get exact long scores
    that saturate at plus or minus the maximum long; other vectors get double scores. Empty
    ``queries`` return no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    if _element_type(index.vectors) != (element_type := _element_type(queries)):
        raise TypeError(
            "index and queries must both hold integers or both hold fractions"
        )
    queries = segments.deduplicate_by_id(
        segments.filter_valid_vectors(queries, element_type)
    )
    query_lookup = Lookup.of(queries.toDF("query_id", "query"))
    count = _OVERFETCH_FACTOR * k

    def scan_index(query_df: DataFrame, scan_fn) -> DataFrame:
        return segments.scan_summaries(
            index.cells, query_df, scan_fn, _UPPER_BOUND_SCHEMA, block_values
        )

    candidates = segments.rank_top_k(
        scan_index(queries, partial(_scan_top_candidates, count=count)), count
    )
    candidates = materialize(candidates)
    top_k = materialize(
        segments.rank_top_k(_fetched(index.vectors, query_lookup, candidates), k)
    )

    thresholds = top_k.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS bar", "vec_id AS bar_id"
    )
    unresolved = thresholds.join(
        candidates.filter(f"rank = {count}"), "query_id"
    ).filter("score >= bar")
    unresolved = unresolved.selectExpr(
        "query_id AS vec_id", "double(bar) AS bar", "bar_id"
    )
    unresolved = materialize(queries.join(unresolved, "vec_id"))
    if unresolved.isEmpty():
        return top_k
    remaining = scan_index(unresolved, partial(_scan_remaining_candidates, k=k)).filter(
        "query_id != vec_id"
    )
    remaining = materialize(
        remaining.join(candidates, ["query_id", "vec_id"], "left_anti")
    )
    return segments.rank_top_k(
        _fetched(index.vectors, query_lookup, remaining).union(top_k.drop("rank")), k
    )
