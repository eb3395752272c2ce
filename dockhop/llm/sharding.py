"""Size-balanced sharding using histogram sort (Kale and Krishnan 1993).

Each pass builds an exact global histogram of the bytes between candidate key boundaries. Only the
buckets in which a splitter is still too far from its target are subdivided for the next pass. These
passes scan a narrow table of keys and sizes; the full rows are shuffled once, at the end.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    xxhash64,
)

from dockhop.llm.frames import pack_row, unpack_row
from dockhop.runtime import materialize

SortKey = tuple[int, ...]

_INT64_MIN = -(1 << 63)
_PROBES_PER_SPLITTER = 16
_MIN_PROBES = 4096
# Bounds the size of the histograms collected to the driver; past this limit, partitions get larger.
_MAX_PARTS = 32_768
# Splitters within a shard only balance tasks, so they may be off by this fraction of a partition.
_PART_TOLERANCE = 0.2


@dataclass(frozen=True, order=True)
class _KeyRange:
    """A histogram bucket: an inclusive key range with its total size and row count."""

    least: SortKey
    greatest: SortKey
    size: int
    rows: int


def _to_sortable_bytes(keys: np.ndarray) -> np.ndarray:
    """Encode rows of longs as order-preserving byte strings."""
    return (keys ^ _INT64_MIN).astype(">i8").view(f"S{8 * keys.shape[1]}").ravel()


def _lookup_by_range(boundaries: Sequence[SortKey], values: Sequence[int]) -> Column:
    """Return ``values[n]``, where ``n`` counts the sorted ``boundaries`` <= the row's key."""
    if not boundaries:
        return lit(values[0]).cast("long")
    edges, values = _to_sortable_bytes(np.array(boundaries, np.int64)), np.array(
        values, np.int64
    )
    key_width = len(boundaries[0])

    @arrow_udf("long")
    def look_up(key_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in key_batches:
            keys = _to_sortable_bytes(keys.flatten().to_numpy().reshape(-1, key_width))
            yield pa.array(values[np.searchsorted(edges, keys, side="right")])

    return look_up("key")


def _generate_probes(bucket: _KeyRange, count: int) -> set[SortKey]:
    """Return probe keys evenly spaced over the first field in which the bucket's keys differ."""
    field = next(
        i
        for i, bounds in enumerate(zip(bucket.least, bucket.greatest))
        if bounds[0] != bounds[1]
    )
    span = bucket.greatest[field] - bucket.least[field]
    padding = (_INT64_MIN,) * (len(bucket.least) - field - 1)
    split_points = (
        bucket.greatest[field] - span * step // count for step in range(count)
    )
    return {(*bucket.least[:field], point, *padding) for point in split_points}


def _build_histogram(keys_df: DataFrame, probes: set[SortKey]) -> list[_KeyRange]:
    """Return the non-empty buckets between the probes, in key order."""
    by_bucket = keys_df.groupBy(
        _lookup_by_range(sorted(probes), range(len(probes) + 1)).alias("cell")
    )
    stats = by_bucket.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).collect()
    return sorted(
        _KeyRange(tuple(low), tuple(high), *totals) for _, low, high, *totals in stats
    )


@dataclass(frozen=True)
class _Splitters:
    """The start key of each partition after the first, and the row offset of every partition."""

    keys: list[SortKey]
    rows_before: list[int]
    parts_per_shard: int
    blocked_by_ties: bool


def _refine_histogram(
    keys_df: DataFrame,
    buckets: list[_KeyRange],
    targets: list[tuple],
    can_split: Callable[[_KeyRange], bool],
) -> tuple[list[_KeyRange], list[int], bool]:
    """Split buckets until each ``(target, max_error)`` has an edge in range or cannot be improved.

    Returns the buckets, the index of the first bucket after each edge, and whether duplicate keys
    made a target unreachable.
    """
    while True:
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        edges, target_buckets, unresolved = [], [], []
        for target, max_error in targets:
            upper = max(1, bisect_left(offsets, target))
            edges.append(
                upper
                if offsets[upper] - target < target - offsets[upper - 1]
                else upper - 1
            )
            target_buckets.append(upper - 1)
            if abs(offsets[edges[-1]] - target) > max_error and can_split(
                buckets[upper - 1]
            ):
                unresolved.append(upper - 1)
        splittable = [i for i in unresolved if buckets[i].least != buckets[i].greatest]
        if not splittable:
            return buckets, edges, any(buckets[i].rows > 1 for i in unresolved)
        retained_edges = {*target_buckets, *(i + 1 for i in target_buckets)} - {
            len(buckets)
        }
        probes = {buckets[i].least for i in retained_edges}
        probes_per_target = max(_PROBES_PER_SPLITTER, _MIN_PROBES // len(splittable))
        for i, count in zip(*np.unique(splittable, return_counts=True)):
            probes |= _generate_probes(buckets[i], probes_per_target * int(count))
        buckets = _build_histogram(keys_df, probes)


def _find_splitters(
    keys_df: DataFrame,
    key_width: int,
    shards: int,
    tolerance: float,
    part_size: int,
    grouped: int,
) -> _Splitters:
    """Find shard boundaries, which respect groups, then partition boundaries, which need not."""
    full_range = _KeyRange((_INT64_MIN,) * key_width, (~_INT64_MIN,) * key_width, 0, 0)
    if not (
        buckets := _build_histogram(keys_df, _generate_probes(full_range, _MIN_PROBES))
    ):
        return _Splitters([], [0], 1, False)
    mean_shard_size = sum(bucket.size for bucket in buckets) / shards
    oversized_groups = set()

    def can_split(bucket: _KeyRange) -> bool:
        group = bucket.least[:grouped]
        if not grouped or group != bucket.greatest[:grouped]:
            return True
        if bucket.size > mean_shard_size:
            oversized_groups.add(group)
        return group in oversized_groups

    max_error = min(tolerance / 2, _PART_TOLERANCE) * mean_shard_size
    targets = [(shard * mean_shard_size, max_error) for shard in range(1, shards)]
    buckets, edges, has_ties = _refine_histogram(keys_df, buckets, targets, can_split)

    parts_per_shard = max(
        1, min(math.ceil(mean_shard_size / part_size), _MAX_PARTS // shards)
    )
    if parts_per_shard > 1:
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        targets = []
        for low, high in pairwise(offsets[edge] for edge in (0, *edges, len(buckets))):
            step = (high - low) / parts_per_shard
            targets += [
                (low + n * step, _PART_TOLERANCE * step) for n in range(parts_per_shard)
            ]
        buckets, edges, has_part_ties = _refine_histogram(
            keys_df, buckets, targets[1:], lambda bucket: True
        )
        has_ties |= has_part_ties
    row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
    edges = [edge for edge in edges if edge < len(buckets)]
    rows_before = [0, *(row_offsets[edge] for edge in edges)]
    return _Splitters(
        [buckets[edge].least for edge in edges], rows_before, parts_per_shard, has_ties
    )


def shard_rows(
    df: DataFrame,
    shards: int,
    order: Sequence[Column],
    size: Column,
    tolerance: float = 0.001,
    part_size: int = 128 << 20,
    grouped: int = 0,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and consecutive ``slot`` within that shard.

    Shards and slots are sorted by the integer columns in ``order``, nulls first. Each shard's size
    is within ``tolerance`` of the mean, or as close as whole rows and groups allow. A group is the
    set of rows that match on the first ``grouped`` columns, and is split only if it exceeds the
    mean shard size. Ties on all columns are broken by input position. A null or negative size
    counts as 0, and an empty input returns no rows.

    A shard larger than ``part_size`` is sorted by multiple tasks. Each output partition holds a
    contiguous range of slots from one shard. Existing columns with the output names are replaced.
    ``df`` is evaluated twice and must be deterministic.
    """
    if shards < 1 or tolerance < 0 or part_size < 1:
        raise ValueError(
            "shards and part_size must be positive, and tolerance not negative"
        )
    key_cols = [coalesce(col.cast("long"), lit(_INT64_MIN)) for col in order]
    keyed_df = pack_row(
        df, key=array(*key_cols), size=F.greatest(size.cast("long"), lit(0))
    )
    split_args = (shards, tolerance, part_size, grouped)
    splitters = _find_splitters(
        materialize(keyed_df.drop("row")), len(key_cols), *split_args
    )
    if splitters.blocked_by_ties:
        position = monotonically_increasing_id()
        keyed_df = materialize(
            keyed_df.withColumn("key", array_append("key", position))
        )
        splitters = _find_splitters(
            materialize(keyed_df.drop("row")), len(key_cols) + 1, *split_args
        )

    parts_per_shard = splitters.parts_per_shard
    rows_before = splitters.rows_before
    first_slots = [
        rows - rows_before[part - part % parts_per_shard]
        for part, rows in enumerate(rows_before)
    ]
    assigned_df = keyed_df.withColumns(
        {
            "part": _lookup_by_range(splitters.keys, range(len(rows_before))).cast(
                "int"
            ),
            "first_slot": _lookup_by_range(splitters.keys, first_slots),
        }
    )
    position = row_number().over(Window.partitionBy("part").orderBy("key"))
    sharded_df = assigned_df.repartitionById(len(rows_before), "part").withColumns(
        {
            "shard": expr(f"int(part div {parts_per_shard})"),
            "slot": F.col("first_slot") + position - 1,
        }
    )
    return unpack_row(sharded_df, "size", "shard", "slot")


def shard_documents(
    documents: DataFrame, shards: int, header_bytes: int = 8, **options
):
    """Apply ``shard_rows`` to documents, sized by UTF-8 length (0 if null) plus ``header_bytes``.

    Rows are ordered by text hash, then ``doc_id``, so each shard is a representative sample of the
    corpus and duplicate texts land in the same shard unless they are too large to fit in one.
    """
    size = coalesce(octet_length("text").cast("long"), lit(0)) + header_bytes
    order = [xxhash64("text"), F.col("doc_id")]
    return shard_rows(documents, shards, order, size, grouped=1, **options)
