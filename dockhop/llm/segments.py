"""Partition vector tables into bounded-size segments and scan them with blocks of queries.

Each segment is indexed by one task and stored as one row, so an index can be saved like any other
table. Only vectors of similar dimension share a segment, and the number of segments per dimension
bucket is based on that bucket's total component count. Queries are partitioned into blocks in the
same way. Memory per task is bounded regardless of the number of vectors, queries or duplicates.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockhop.functions.expressions import to_aliased_columns
from dockhop.llm import batches
from dockhop.llm.frames import Lookup
from dockhop.operators.skew import rank_rows
from dockhop.runtime import materialize

Arrays = dict[str, np.ndarray]

SEGMENT_VALUES = 1 << 20
QUERY_BLOCK_VALUES = 1 << 17
# Vector dimension rounded up to a power of two. The minimum of 64 covers per-row index overhead.
PADDED_DIMENSION = "shiftleft(1L, length(bin(greatest(size(embedding), 64) - 1)))"
_MAX_TASKS = 100_000
_NON_FINITE_VALUES = "array(double('nan'), double('inf'), double('-inf'))"
# Storage dtypes for vectors, keyed by NumPy dtype kind and ordered narrowest first.
_STORAGE_DTYPES = {
    "i": (np.int8, np.int16, np.int32, np.int64),
    "f": (np.float32, np.float64),
}


def filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where both are non-null and all components are finite."""
    # arrays_overlap returns null for a null component, so those rows are dropped too.
    is_finite = (
        f"NOT arrays_overlap(cast(embedding AS array<double>), {_NON_FINITE_VALUES})"
    )
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS embedding",
    )
    return typed_df.where(f"vec_id IS NOT NULL AND {is_finite}")


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest embedding per ``vec_id`` and materialize the result."""
    vectors = materialize(vectors)
    if vectors.selectExpr("count(*) = count(DISTINCT vec_id)").first()[0]:
        return vectors
    return materialize(
        vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute the Euclidean norm of each row without intermediate overflow or underflow."""
    return np.hypot.reduce(vectors, axis=1, initial=0.0, dtype=float)


def serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize arrays to bytes, downcasting any ``vectors`` to the narrowest lossless dtype."""
    if (vectors := arrays.get("vectors")) is not None:
        with np.errstate(over="ignore"):
            candidates = map(vectors.astype, _STORAGE_DTYPES[vectors.dtype.kind])
            arrays = arrays | {
                "vectors": next(x for x in candidates if np.array_equal(x, vectors))
            }
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def unpacked(saved: bytes) -> Arrays:
    """Deserialize arrays from bytes, upcasting any ``vectors`` to int64 or float64."""
    arrays = dict(np.load(io.BytesIO(saved)))
    if (vectors := arrays.get("vectors")) is not None:
        arrays["vectors"] = vectors.astype(_STORAGE_DTYPES[vectors.dtype.kind][-1])
    return arrays


def rows_to_arrays(table: pa.Table) -> Arrays:
    """Convert columns to arrays sorted by ``vec_id``, with embeddings as zero-padded ``vectors``."""
    table = table.sort_by("vec_id")
    values, offsets = batches.from_lists(table["embedding"].combine_chunks())
    values, dims = values.to_numpy(), np.diff(offsets)
    matrix = np.zeros((len(dims), max(dims.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = values
    other_cols = table.drop_columns("embedding")
    return {"vectors": matrix} | {
        name: other_cols[name].to_numpy() for name in other_cols.column_names
    }


def _group_evenly(df: DataFrame, key: str, count: int):
    """Group by a zero-based integer key, distributing the groups round-robin across partitions."""
    n_partitions = min(max(count, 1), _MAX_TASKS)
    assigned_df = df.withColumn("task", (col(key) % n_partitions).cast("int"))
    return assigned_df.repartitionById(n_partitions, "task").groupBy("task", key)


def _group_into_segments(
    vectors: DataFrame, max_values: int, order: Column | None = None
):
    """Group by a zero-based segment ``number``, assigned by ranges of ``order`` or else by hash."""
    vectors = vectors.withColumn("breadth", expr(PADDED_DIMENSION))
    bucket_template = "pmod(xxhash64(vec_id), {count})"
    cases = ["WHEN 0 THEN 0L"]
    offset = 0
    dim_counts = sorted(vectors.groupBy("breadth").count().collect())
    if order is not None and any(
        dim * n_rows > max_values for dim, n_rows in dim_counts
    ):
        sort_keys = materialize(vectors.select("vec_id", "breadth", order.alias("key")))
        ranks = rank_rows(sort_keys, ["breadth"], ["key", "vec_id"], "rank").select(
            "vec_id", "rank"
        )
        vectors = Lookup.of(ranks).joined_to(vectors, ["vec_id"])
        bucket_template = "(rank - 1) div {each}"
    for dim, n_rows in dim_counts:
        n_segments = min(n_rows, math.ceil(n_rows * dim / max_values))
        bucket_expr = bucket_template.format(
            count=n_segments, each=math.ceil(n_rows / n_segments)
        )
        cases.append(f"WHEN {dim} THEN {offset} + {bucket_expr}")
        offset += n_segments
    numbered_df = vectors.withColumn(
        "number", expr(f"CASE breadth {' '.join(cases)} END")
    )
    return _group_evenly(numbered_df.drop("breadth", "rank"), "number", offset)


def build_segments(
    vectors: DataFrame,
    max_values: int,
    order: Column | None = None,
    **builders: Callable[[Arrays], Arrays],
) -> DataFrame:
    """Return one row per segment, with its ``number`` and a binary column for each of ``builders``.

    The input must come from ``deduplicate_by_id``. Each builder receives the segment's distinct
    ``vectors`` and their ``ids``, which are sorted per vector and delimited by ``id_offsets``.
    """

    def index_segment(table: pa.Table) -> pa.Table:
        ids, matrix = map(rows_to_arrays(table).get, ("vec_id", "vectors"))
        row_bytes = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
        _, first_idx, inverse = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        segment = {
            "vectors": matrix[first_idx],
            "ids": ids[np.argsort(inverse, kind="stable")],
            "id_offsets": batches.lengths_to_offsets(np.bincount(inverse)),
        }
        serialized = {
            name: [serialize_arrays(build(segment))] for name, build in builders.items()
        }
        return pa.table({"number": table["number"][:1], **serialized})

    schema = ", ".join(["number long", *(f"{name} binary" for name in builders)])
    return materialize(
        _group_into_segments(vectors, max_values, order).applyInArrow(
            index_segment, schema
        )
    )


def get_smallest_ids(
    segment: Arrays, vector_idx: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected vector's ``limit`` smallest ids, and each id's index into ``vector_idx``."""
    starts = segment["id_offsets"][vector_idx]
    id_counts = np.minimum(segment["id_offsets"][vector_idx + 1] - starts, limit)
    return segment["ids"][batches.concat_ranges(starts, id_counts)], np.arange(
        len(vector_idx)
    ).repeat(id_counts)


def select_top_k_rows(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list:
    """Select each query's top ``k`` rows, excluding self-matches and breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[ids[order] != query_ids[order]]
    sorted_query_ids = query_ids[order]
    order = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return [query_ids[order], ids[order], scores[order]]


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def packed_block(queries: pa.Table) -> pa.Table:
    """Pack a group of queries into one row: its ``number`` and serialized arrays as ``block``."""
    return pa.table(
        {
            "number": queries["number"][:1],
            "block": [serialize_arrays(rows_to_arrays(queries))],
        }
    )


def _group_into_tiles(bundles: DataFrame, blocks: DataFrame):
    """Create one group (tile) per summary bundle and query block pair, with one row from each side."""
    bundle_count, block_count = (
        (df.agg(F.max("number")).first()[0] or 0) + 1 for df in (bundles, blocks)
    )
    tile_count = bundle_count * block_count
    bundle_tiles_expr = (
        f"explode(sequence(number, {tile_count - 1}L, {bundle_count}L)) AS tile"
    )
    block_tiles_expr = (
        f"explode(sequence(number * {bundle_count}, (number + 1) * {bundle_count} - 1))"
    )
    tiled_df = bundles.selectExpr(bundle_tiles_expr, "summaries").unionByName(
        blocks.selectExpr(f"{block_tiles_expr} AS tile", "block"),
        allowMissingColumns=True,
    )
    return _group_evenly(tiled_df, "tile", tile_count)


def scan_summaries(
    summaries: DataFrame,
    queries: DataFrame,
    scan_fn: Callable[[int, Arrays, Arrays], Iterable[list]],
    schema: str,
    block_values: int,
    segments_per_tile: int = 1,
) -> DataFrame:
    """Apply ``scan_fn(number, summary, block)`` to every pair of segment and query block.

    If the blocks fit the broadcast budget, they are broadcast and ``summaries`` is not shuffled.
    Otherwise both sides are shuffled into tiles of one block and ``segments_per_tile`` summaries.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    blocks = _group_into_segments(queries, block_values).applyInArrow(
        packed_block, "number long, block binary"
    )
    blocks = Lookup.of(blocks)
    summaries = summaries.toDF("number", "summary")

    def scan_blocks(
        summary_rows: list[dict], serialized_blocks: list[bytes]
    ) -> Iterator[pa.RecordBatch]:
        for row in summary_rows:
            summary = unpacked(row["summary"])
            for block in map(unpacked, serialized_blocks):
                for result_cols in scan_fn(row["number"], summary, block):
                    yield pa.record_batch(result_cols, schema=arrow_schema)

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, record_batches):
            yield from scan_blocks(
                batch.drop_columns("blocks").to_pylist(), batch["blocks"][0].as_py()
            )

    def scan_tile(tile: pa.Table) -> pa.Table:
        tile_bundles, tile_blocks = (
            tile[name].drop_null().to_pylist() for name in ("summaries", "block")
        )
        return pa.Table.from_batches(
            scan_blocks(sum(tile_bundles, []), tile_blocks), arrow_schema
        )

    if blocks.is_broadcast:
        all_blocks = blocks.frame.agg(collect_list("block")).scalar().alias("blocks")
        return summaries.select("*", all_blocks).mapInArrow(scan_partition, schema)
    bundles = summaries.groupBy(
        *to_aliased_columns(bundle=f"number div {segments_per_tile}")
    )
    bundles = bundles.agg(collect_list(struct("number", "summary"))).toDF(
        "number", "summaries"
    )
    return _group_into_tiles(bundles, blocks.frame).applyInArrow(scan_tile, schema)
