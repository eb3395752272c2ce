"""Bit-sliced Bloom signatures of documents (Roberts 1979; Goodwin et al. 2017).

A document's signature is a Bloom filter of its terms. Signatures of equal width are grouped into
blocks and stored transposed: slice ``i`` holds bit ``i`` of every signature. ANDing a term's few
slices gives a bitmap of the documents that may contain it, with no false negatives.

A term is inserted once for each threshold in ``LEVELS`` that its count reaches, so signatures also
give an upper bound on term frequency. Widths scale with document size to avoid saturation.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from dockhop.llm import batches
from dockhop.llm.tokens import Tokens, token_byte_mask, compute_digests, splitmix64
from dockhop.runtime import new_scratch_path

LEVELS = (1, 2, 3, 4, 5, 7, 10, 15, 25, 50)
BLOCK_DOCUMENTS = 512
_NUM_PROBES = 6
_BATCH_BYTES = 8 << 20
_ASCII_IN_TERMS = (string.ascii_letters + string.digits).encode()
_TERM_BYTES = token_byte_mask(bytes(range(128)).translate(None, _ASCII_IN_TERMS))
_INDEX_SCHEMA = """n_documents long, n_terms long, terms array<binary>, holders array<long>,
    blocks array<struct<doc_ids: array<long>, lengths: array<long>, slices: binary>>"""


class TermCounts(NamedTuple):
    """Sparse counts by row: ``vocabulary[term[i]]`` occurs ``count[i]`` times in text ``row[i]``.

    Entries are sorted by row.
    """

    vocabulary: pa.Array
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        """Count terms: runs of ASCII letters (lowercased), digits and non-ASCII characters."""
        tokens = Tokens.of(pc.ascii_lower(texts), _TERM_BYTES)
        vocabulary, term_ids = tokens.encoded()
        pairs = batches.offsets_to_row_indices(tokens.offsets) << 32 | term_ids
        pairs, count = np.unique(pairs, return_counts=True)
        return cls(
            vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, count, np.diff(tokens.offsets)
        )


def hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return the 64-bit hash that determines each term's slices."""
    return compute_digests(vocabulary, xxhash.xxh3_64_digest)


def _iter_probe_slices(
    hashes: np.ndarray, level: int, width: int
) -> Iterator[np.ndarray]:
    """Yield each term's slice indices at a level by double hashing; ``width`` is a power of two."""
    base_hash = splitmix64(hashes + np.uint64(level)).view(np.int64)
    stride = base_hash >> 32 | 1
    return ((base_hash + probe * stride) & (width - 1) for probe in range(_NUM_PROBES))


class Block(NamedTuple):
    """A block of documents: their ids, their lengths in terms, and one bitmap per slice."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    slices: np.ndarray

    @classmethod
    def all_in(cls, record_batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        """Deserialize the blocks in record batches of ``SignatureIndex.blocks``."""
        for batch in record_batches:
            for ids, lengths, bits in zip(
                batch["doc_ids"], batch["lengths"], batch["slices"]
            ):
                slices = np.frombuffer(bits.as_buffer(), np.uint8).reshape(
                    -1, (len(ids) + 7) // 8
                )
                yield cls(ids.values.to_numpy(), lengths.values.to_numpy(), slices)

    def holders(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per level, the terms that may reach it and a 0/1 term-by-document match matrix.

        The third value is each document's maximum frequency for a term that stops at this level.
        """
        term_ids = np.arange(len(hashes))
        bitmaps = np.full((len(hashes), self.slices.shape[1]), 0xFF, np.uint8)
        for level, next_level in zip(LEVELS, (*LEVELS[1:], np.iinfo(np.int64).max)):
            for slice_indices in _iter_probe_slices(
                hashes[term_ids], level, len(self.slices)
            ):
                bitmaps &= self.slices.take(slice_indices, axis=0)
            has_match = bitmaps.any(axis=1)
            term_ids = term_ids[has_match]
            bitmaps = bitmaps[has_match]
            matches = np.unpackbits(bitmaps, axis=1, count=len(self.doc_ids))
            yield term_ids, matches, np.minimum(self.lengths, next_level - 1)


def _build_signature_blocks(
    doc_ids: pa.Array, counts: TermCounts, bits_per_term: float
) -> Iterator[dict]:
    hashes = hash_terms(counts.vocabulary)
    offsets = np.searchsorted(counts.row, np.arange(len(doc_ids) + 1))
    num_inserts = batches.row_sums(
        np.searchsorted(LEVELS, counts.count, side="right"), offsets
    )
    log2_widths = np.ceil(np.log2(np.maximum(num_inserts * bits_per_term, 8))).astype(
        int
    )
    is_indexable = (num_inserts > 0) & doc_ids.is_valid().to_numpy(zero_copy_only=False)
    for log2_width in np.unique(log2_widths[is_indexable]).tolist():
        same_width = np.flatnonzero(is_indexable & (log2_widths == log2_width))
        for rows in np.split(
            same_width, range(BLOCK_DOCUMENTS, len(same_width), BLOCK_DOCUMENTS)
        ):
            sizes = np.diff(offsets)[rows]
            entries = batches.concat_ranges(offsets[rows], sizes)
            columns = np.arange(len(rows)).repeat(sizes)
            bits = np.zeros((1 << log2_width, len(rows)), bool)
            for level in LEVELS:
                meets_level = counts.count[entries] >= level
                entries = entries[meets_level]
                columns = columns[meets_level]
                for slice_indices in _iter_probe_slices(
                    hashes[counts.term[entries]], level, len(bits)
                ):
                    bits[slice_indices, columns] = True
            yield {
                "doc_ids": doc_ids.take(rows).to_numpy(),
                "lengths": counts.lengths[rows],
                "slices": np.packbits(bits, axis=1).tobytes(),
            }


def iter_bounded_batches(
    record_batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes`` of ``text`` each, without splitting rows."""
    for batch in record_batches:
        start = 0
        for texts in batches.iter_bounded_slices([batch["text"]], max_bytes):
            yield batch.slice(start, len(texts))
            start += len(texts)


@dataclass(frozen=True)
class SignatureIndex:
    """Signatures and exact term statistics for ``documents``, which are referenced, not copied.

    ``n_documents`` counts documents with at least one term; ``n_terms`` counts term occurrences.
    """

    documents: DataFrame
    stored: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> "SignatureIndex":
        """Load the index that ``build_signatures`` wrote for these documents."""
        index_df = documents.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path)
        totals = index_df.selectExpr(
            "nvl(sum(n_documents), 0)", "nvl(sum(n_terms), 0)"
        ).first()
        return cls(_select_id_and_text(documents), index_df, *totals)

    @property
    def blocks(self) -> DataFrame:
        """One row per block; the other index columns are pruned from the scan."""
        return self.stored.select(inline("blocks"))

    def document_frequencies(self, terms: pa.Array) -> DataFrame:
        """Return the exact document frequency ``df`` of each ``term`` (an index into ``terms``)."""

        def sum_frequencies(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(terms), np.int64)
            for batch in record_batches:
                term_ids = pc.index_in(
                    batch["terms"].flatten(), terms.cast(pa.binary())
                )
                doc_counts = batch["holders"].flatten().filter(term_ids.is_valid())
                np.add.at(
                    totals, term_ids.drop_null().to_numpy(), doc_counts.to_numpy()
                )
            yield pa.record_batch(
                {"term": np.flatnonzero(totals), "df": totals[totals > 0]}
            )

        partial_sums = self.stored.select("terms", "holders").mapInArrow(
            sum_frequencies, "term long, df long"
        )
        return partial_sums.groupBy("term").agg(F.sum("df").alias("df"))


def _select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def build_signatures(
    documents: DataFrame, path: str | None = None, bits_per_term: float = 12
) -> SignatureIndex:
    """Index the full ``text`` of each document, without a shuffle, into a new Parquet directory.

    ``path`` defaults to a directory in shared scratch storage. A lower ``bits_per_term`` gives a
    smaller index with more false positives, but never changes results. A null text has no terms. A
    document with a null ``doc_id`` counts in the statistics but is never matched. Duplicate rows
    are separate documents, other columns are ignored, and an empty input gives an empty index.
    """
    if bits_per_term <= 0:
        raise ValueError("bits_per_term must be positive")
    long_list_type = pa.list_(pa.int64())
    block_fields = {
        "doc_ids": long_list_type,
        "lengths": long_list_type,
        "slices": pa.binary(),
    }

    def index_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(record_batches, _BATCH_BYTES):
            counts = TermCounts.of(batch["text"])
            list_offsets = np.array([0, len(counts.vocabulary)])
            blocks = list(
                _build_signature_blocks(batch["doc_id"], counts, bits_per_term)
            )
            yield pa.record_batch(
                {
                    "n_documents": [np.count_nonzero(counts.lengths)],
                    "n_terms": [counts.lengths.sum()],
                    "terms": batches.to_lists(
                        counts.vocabulary.cast(pa.binary()), list_offsets
                    ),
                    "holders": batches.to_lists(np.bincount(counts.term), list_offsets),
                    "blocks": pa.array([blocks], pa.list_(pa.struct(block_fields))),
                }
            )

    path = path or new_scratch_path(documents.sparkSession, "signatures")
    index_df = _select_id_and_text(documents).mapInArrow(index_partition, _INDEX_SCHEMA)
    # Keep row groups small: each row is megabytes, and a reader may load a whole row group at once.
    index_df.write.option("parquet.block.row.count.limit", 4).parquet(path)
    return SignatureIndex.open(documents, path)
