"""Repeated passage removal with a count-min sketch prefilter (Cormode and Muthukrishnan 2005).

A window is a run of consecutive words. Most windows are unique, and the sketch rules those out at
four bytes each, so only the remaining candidates need to be grouped by full fingerprint.

1. Documents are hash-partitioned into bundles of bounded size. This is the only shuffle of the text.
2. Each bundle sketches its windows. A useful sketch grows with the corpus, so it is sharded, and
   each bundle sends each shard a sparse partial sketch: the addresses to count.
3. Each shard merges its partial sketches and tells each bundle which windows may be repeated.
4. Those candidates are grouped by fingerprint, again per shard, to confirm which are repeated.
5. Each bundle removes the words covered by its repeated windows.

Counts are capped at two per bundle, so even a passage that makes up a third of the corpus causes no
shard skew. Nothing is broadcast or collected, and every step is independent of row order.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from dockhop.llm import batches
from dockhop.llm.tokens import Tokens, token_byte_mask, compute_digests, splitmix64

_WORD_BYTES = token_byte_mask(b" \t\n\v\f\r")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
_BUNDLES_PER_TASK = 8
_BUNDLES_PER_SHARD = 4
_MESSAGE_SCHEMA = "bundle int, shard int, entries binary"
_CANDIDATE_DTYPE = np.dtype([("check", "<u8"), ("address", "<u4"), ("place", "<u4")])
_CLEANED_SCHEMA = """doc_id {}, copies long, text string, n_words long, n_removed long,
    removed_spans array<struct<start: long, end: long>>"""


def hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` words by repeatedly doubling the window length."""
    hashes, current_length = word_hashes, 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = splitmix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_length += step
    return hashes


def count_min_estimates(addresses: np.ndarray, depth: int, width: int) -> np.ndarray:
    """Return each address's count-min estimate, which is never below its true count."""
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for row in range(depth):
        cells = splitmix64(addresses + np.uint64(row << 32)) % np.uint64(width)
        counters = np.zeros(width, np.uint32)
        cells = cells.view(np.int64)
        np.add.at(counters, cells, np.uint32(1))
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _first_two_per_key_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first two entries in each run of equal keys."""
    mask = np.ones(len(sorted_keys[0]), bool)
    mask[2:] = np.any([keys[2:] != keys[:-2] for keys in sorted_keys], axis=0)
    return mask


def _deserialize_entries(
    messages: pa.Table, dtype, column: str = "entries"
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.from_binary(messages[column].combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _serialize_entries(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return batches.to_binary(entries.view(np.uint8), offsets * entries.itemsize).cast(
        pa.binary()
    )


def _build_shard_messages(
    bundle: pa.Table, shard_ids: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Build one message for each run of equal ``shard_ids``."""
    starts = np.flatnonzero(batches.run_start_mask(shard_ids))
    return pa.table(
        {
            "bundle": pa.repeat(bundle["bundle"][0], len(starts)),
            "shard": shard_ids[starts].astype(np.int32),
            "entries": _serialize_entries(entries, np.append(starts, len(shard_ids))),
        }
    )


def _in_order(bundle: pa.Table) -> tuple[pa.Table, Tokens]:
    """Sort and tokenize a bundle so that word positions are the same on every read."""
    bundle = bundle.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return bundle, Tokens.of(bundle["text"].combine_chunks(), _WORD_BYTES)


@dataclass(frozen=True)
class _PassageDedupTasks:
    """Executor-side steps of passage deduplication.

    A window's key holds its shard id in the high bits and its address in the low 32 bits.
    """

    window: int
    shards: int
    depth: int
    counters_per_window: float

    def _windows(self, bundle: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start position and key, and a secondary hash of every word."""
        bundle, words = _in_order(bundle)
        vocabulary, indices = words.encoded()
        key_hashes, check_hashes = (
            compute_digests(vocabulary, xxhash.xxh3_128_digest).reshape(-1, 2).T
        )
        window_counts = np.maximum(np.diff(words.offsets) - self.window + 1, 0)
        capped_copies = np.minimum(bundle["copies"].to_numpy(), 2)
        positions = batches.concat_ranges(
            words.offsets[:-1].repeat(capped_copies),
            window_counts.repeat(capped_copies),
        )
        keys = hash_windows(key_hashes[indices], self.window)[positions] % np.uint64(
            self.shards << 32
        )
        return positions, keys, check_hashes[indices]

    def sketch(self, bundle: pa.Table) -> pa.Table:
        keys = np.sort(self._windows(bundle)[1])
        keys = keys[_first_two_per_key_mask(keys)]
        return _build_shard_messages(bundle, keys >> np.uint64(32), keys.astype("<u4"))

    def estimate(self, partial_sketches: pa.Table) -> pa.Table:
        """Return one bitmap per partial sketch, flagging the addresses that may be repeated."""
        addresses, offsets = _deserialize_entries(partial_sketches, "<u4")
        width = math.ceil(len(addresses) * self.counters_per_window)
        masks = np.split(
            count_min_estimates(addresses, self.depth, width) > 1, offsets[1:-1]
        )
        bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
        return partial_sketches.drop_columns("entries").append_column(
            "entries", bitmaps
        )

    def suspects(self, bundle: pa.Table, bitmaps: pa.Table) -> pa.Table:
        """Return the fingerprints of candidate windows, at most two copies of each.

        Additional copies are known duplicates and need no grouping. Their positions are passed
        through in ``settled``, spread evenly across the messages.
        """
        positions, keys, word_hashes = self._windows(bundle)
        order = np.argsort(keys)
        sent_mask = _first_two_per_key_mask(keys[order])
        shard_counts = np.unique(
            keys[order[sent_mask]] >> np.uint64(32), return_counts=True
        )[1]
        bits, offsets = _deserialize_entries(bitmaps.sort_by("shard"), np.uint8)
        is_candidate = np.unpackbits(bits).view(bool)[
            batches.concat_ranges(8 * offsets[:-1], shard_counts)
        ]
        candidate_indices = order[is_candidate[np.cumsum(sent_mask) - 1]]

        positions = positions[candidate_indices]
        keys = keys[candidate_indices]
        entries = np.empty(len(candidate_indices), _CANDIDATE_DTYPE)
        entries["check"] = hash_windows(word_hashes, self.window)[positions]
        entries["address"], entries["place"] = keys, positions
        order = np.lexsort((entries["check"], keys))
        entries, keys = entries[order], keys[order]
        sent_mask = _first_two_per_key_mask(keys, entries["check"])
        messages = _build_shard_messages(
            bundle, keys[sent_mask] >> np.uint64(32), entries[sent_mask]
        )
        duplicate_positions = entries["place"][~sent_mask]
        split_offsets = np.linspace(
            0, len(duplicate_positions), len(messages) + 1
        ).astype(np.int64)
        return messages.append_column(
            "settled", _serialize_entries(duplicate_positions, split_offsets)
        )

    @staticmethod
    def confirm(messages: pa.Table) -> pa.Table:
        """Return, for each bundle, the positions of windows whose fingerprint is repeated."""
        entries, offsets = _deserialize_entries(messages, _CANDIDATE_DTYPE)
        order = np.lexsort((entries["address"], entries["check"]))
        check = entries["check"][order]
        address = entries["address"][order]
        equals_previous = (check[1:] == check[:-1]) & (address[1:] == address[:-1])
        is_repeated = np.zeros(len(entries), bool)
        is_repeated[order[1:][equals_previous]] = is_repeated[
            order[:-1][equals_previous]
        ] = True
        positions = _serialize_entries(
            entries["place"][is_repeated],
            batches.lengths_to_offsets(is_repeated)[offsets],
        )
        return messages.set_column(
            messages.column_names.index("entries"), "entries", positions
        )

    def cut(self, bundle: pa.Table, duplicates: pa.Table) -> pa.Table:
        bundle, words = _in_order(bundle)
        positions = [
            _deserialize_entries(duplicates, "<u4", column)[0]
            for column in ("entries", "settled")
        ]
        positions = np.sort(np.concatenate(positions)).astype(np.int64)
        rows = np.searchsorted(words.offsets, positions, side="right") - 1
        is_span_start = batches.run_start_mask(rows) | (
            np.diff(positions, prepend=0) > self.window
        )
        rows = rows[is_span_start]
        starts = positions[is_span_start]
        ends = positions[np.roll(is_span_start, -1)] + self.window
        span_offsets = np.searchsorted(rows, np.arange(len(bundle) + 1))

        next_word_starts = np.append(words.starts, len(words.data))[ends]
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(next_word_starts, words.text_offsets[rows + 1])
        run_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(words.data),
        )
        kept_bytes = words.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        texts = batches.to_binary(
            kept_bytes,
            words.text_offsets
            - batches.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        spans = [starts - words.offsets[rows], ends - words.offsets[rows]]
        spans = pa.StructArray.from_arrays(spans, ["start", "end"])
        return pa.table(
            {
                "doc_id": bundle["doc_id"],
                "copies": bundle["copies"],
                "text": pc.if_else(
                    bundle["text"].is_valid(),
                    texts.cast(pa.binary()).view(pa.string()),
                    None,
                ),
                "n_words": np.diff(words.offsets),
                "n_removed": batches.row_sums(ends - starts, span_offsets),
                "removed_spans": batches.to_lists(spans, span_offsets),
            }
        )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    depth: int = 3,
    counters_per_window: float = 4.0,
    bundle_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are delimited by spaces and the control characters from tab to carriage return, and are
    compared without normalization. Repeats within a document count, and all occurrences are
    removed, including the first. Repeats are detected on the original input, not on the remaining
    text. Two windows are considered equal if their shard and 96 additional hash bits match.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and ``removed_spans``, as ``[start, end)`` word offsets. Each word is removed with its trailing
    whitespace and all other bytes are preserved, so a text without repeats is unchanged.

    The sketch has ``depth`` rows with ``counters_per_window`` counters per window. These and
    ``bundle_bytes`` only affect performance; the defaults give a false positive rate of about 1%.

    A null text stays null and, like an empty text, has no words. Texts are never split or
    truncated. Ids may be null or duplicated; identical rows count as repeats of each other. Other
    columns are ignored, and empty input returns no rows.
    """
    if min(window, depth, bundle_bytes) < 1 or counters_per_window <= 0:
        raise ValueError(
            "window, depth, counters_per_window and bundle_bytes must be positive"
        )
    df = documents.select("doc_id", col("text").cast("string"))
    stats_exprs = (
        "nvl(sum(nvl(octet_length(text), 0) + 32L), 0)",
        "count(*) > count(DISTINCT doc_id)",
    )
    total_bytes, has_duplicate_ids = df.selectExpr(*stats_exprs).first()
    if has_duplicate_ids:
        # Hash partitioning cannot spread identical rows, so collapse them into a count instead.
        df = df.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    else:
        df = df.withColumn("copies", lit(1).cast("long"))

    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, math.ceil(total_bytes / bundle_bytes / _BUNDLES_PER_TASK)
    )
    num_bundles = num_partitions * _BUNDLES_PER_TASK
    tasks = _PassageDedupTasks(
        window, num_bundles // _BUNDLES_PER_SHARD, depth, counters_per_window
    )

    def group_by(key: str, input_df: DataFrame):
        return input_df.repartitionById(num_partitions, key).groupBy(key)

    def bundle_texts():
        """Group texts by bundle. Every call builds the same exchange, so Spark reuses it."""
        bundle_id = pmod(xxhash64("doc_id", "text"), lit(num_bundles)).cast("int")
        return group_by(
            "bundle", df.withColumn("bundle", bundle_id).toDF(*df.columns, "bundle")
        )

    candidate_schema = f"{_MESSAGE_SCHEMA}, settled binary"
    sketches = bundle_texts().applyInArrow(
        lambda bundle: tasks.sketch(bundle), _MESSAGE_SCHEMA
    )
    bitmaps = group_by("shard", sketches).applyInArrow(
        lambda shard: tasks.estimate(shard), _MESSAGE_SCHEMA
    )
    cogrouped = bundle_texts().cogroup(group_by("bundle", bitmaps))
    candidates = cogrouped.applyInArrow(
        lambda bundle, messages: tasks.suspects(bundle, messages), candidate_schema
    )
    duplicates = group_by("shard", candidates).applyInArrow(
        tasks.confirm, candidate_schema
    )
    cleaned = (
        bundle_texts()
        .cogroup(group_by("bundle", duplicates))
        .applyInArrow(
            lambda bundle, messages: tasks.cut(bundle, messages),
            _CLEANED_SCHEMA.format(dict(df.dtypes)["doc_id"]),
        )
    )
    if has_duplicate_ids:
        explode_chunks_expr = "explode(sequence(0L, copies - 1, 1000L)) AS first"
        explode_copies_expr = (
            "explode(sequence(first, least(first + 999, copies - 1))) AS copy"
        )
        cleaned = cleaned.selectExpr("*", explode_chunks_expr).selectExpr(
            "*", explode_copies_expr
        )
    return cleaned.drop("copies", "first", "copy")
