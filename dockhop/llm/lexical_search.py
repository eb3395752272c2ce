"""Exact BM25 ranking that uses signatures to prune most documents without reading their text.

Weighted sums of signature slices give an upper bound on each document's score. The documents with
the highest bounds are scored exactly, giving each query a threshold that ``k`` documents are known
to reach. Documents whose bound is below the threshold can be safely pruned. The rest are scored
exactly from their text, so the signatures affect only performance, never the results.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from dockhop.llm import batches
from dockhop.llm.frames import Lookup
from dockhop.llm.signatures import (
    BLOCK_DOCUMENTS,
    Block,
    SignatureIndex,
    TermCounts,
    iter_bounded_batches,
    hash_terms,
)
from dockhop.runtime import materialize

_TERMS_PER_CHUNK = 8192
_TERMS_PER_SUM = 512
_SCORES_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, reproducible across engines. k1 is in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    @staticmethod
    def weight(documents: int) -> str:
        """Return SQL for a term's non-negative IDF in thousandths, based on the ``df`` column."""
        return f"floor(1000 * ln({2 * documents + 2}D / (2 * df + 1)))"

    def damping(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return k1 times each document's length normalization factor, in thousandths."""
        b = self.b_percent
        # For a long document in a large corpus the product can overflow int64; the quotient cannot.
        relative_lengths = (
            lengths.astype(object) * (b * documents) // max(terms, 1)
        ).astype(np.int64)
        return self.k1_tenths * (100 - b + relative_lengths)

    @staticmethod
    def worth(counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency (TF) in millionths, non-decreasing in ``counts``."""
        return 1_000_000_000 * counts // np.maximum(1000 * counts + length_norms, 1)


@dataclass(frozen=True)
class _QueryTerms:
    """Sparse weights over a bounded vocabulary: ``query[i]`` has ``term[i]`` at ``weight[i]``."""

    vocabulary: pa.Array
    hashes: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls,
        vocabulary: pa.Array,
        query: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
    ):
        terms, term = np.unique(term, return_inverse=True)
        local_vocabulary = vocabulary.take(terms)
        return cls(local_vocabulary, hash_terms(local_vocabulary), query, term, weight)

    def add_to(self, scores: np.ndarray, terms: np.ndarray, worth: np.ndarray) -> None:
        """Add weighted TF scores to ``scores`` in place. ``worth`` has one row per matched term."""
        term_to_row = np.full(len(self.hashes), -1)
        term_to_row[terms] = np.arange(len(terms))
        matched_idx = np.flatnonzero(term_to_row[self.term] >= 0)
        for start in range(0, len(matched_idx), _TERMS_PER_SUM):
            batch_idx = matched_idx[start : start + _TERMS_PER_SUM]
            query_starts = np.flatnonzero(batches.run_start_mask(self.query[batch_idx]))
            weighted = (
                worth[term_to_row[self.term[batch_idx]]] * self.weight[batch_idx, None]
            )
            scores[self.query[batch_idx[query_starts]]] += np.add.reduceat(
                weighted, query_starts
            )


@dataclass(frozen=True)
class _QueryChunk:
    """Queries scored together. A very long query splits the terms into multiple ``parts``."""

    queries: np.ndarray
    parts: list[_QueryTerms]

    @classmethod
    def of(
        cls,
        vocabulary: pa.Array,
        query: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
    ):
        queries, query = np.unique(query, return_inverse=True)
        num_parts = max(len(term) // _TERMS_PER_CHUNK, 1)
        splits = np.array_split(np.stack([query, term, weight]), num_parts, axis=1)
        return cls(queries, [_QueryTerms.of(vocabulary, *split) for split in splits])

    def sums(self, documents: int, tf_fn: Callable[[_QueryTerms], tuple]) -> np.ndarray:
        """Return query-by-document scores. ``tf_fn`` gives a part's matched terms and TF scores."""
        scores = np.zeros((len(self.queries), documents), np.int64)
        for part in self.parts:
            part.add_to(scores, *tf_fn(part))
        return scores


@dataclass(frozen=True)
class _Scorer:
    """Task-side scorer for a bounded set of queries. ``bars`` holds each query's minimum score."""

    chunks: list[_QueryChunk]
    bars: np.ndarray
    ranking: Bm25
    corpus: tuple[int, int]
    k: int

    def _most_worth(
        self, block: Block, length_norms: np.ndarray, part: _QueryTerms
    ) -> tuple:
        levels = block.holders(part.hashes)
        terms, mask, max_counts = next(levels)
        level_tf = self.ranking.worth(max_counts, length_norms).astype(np.int32)
        tf_bounds = mask * level_tf
        for level_terms, mask, max_counts in levels:
            prev_tf = level_tf
            level_tf = self.ranking.worth(max_counts, length_norms).astype(np.int32)
            tf_bounds[np.searchsorted(terms, level_terms)] += mask * (
                level_tf - prev_tf
            )
        return terms, tf_bounds

    @staticmethod
    def _exact_worth(
        counts: TermCounts, earned: np.ndarray, part: _QueryTerms
    ) -> tuple:
        vocabulary_idx = pc.index_in(counts.vocabulary, part.vocabulary).fill_null(-1)
        term_idx = vocabulary_idx.to_numpy()[counts.term]
        terms, row_idx = np.unique(term_idx[term_idx >= 0], return_inverse=True)
        tf_scores = np.zeros((len(terms), len(counts.lengths)), np.int32)
        tf_scores[row_idx, counts.row[term_idx >= 0]] = earned[term_idx >= 0]
        return terms, tf_scores

    def _bounds(self, rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in Block.all_in(rows):
            length_norms = self.ranking.damping(block.lengths, *self.corpus)
            tf_fn = partial(self._most_worth, block, length_norms)
            for chunk_id, chunk in enumerate(self.chunks):
                yield chunk_id, block.doc_ids, chunk.sums(len(block.doc_ids), tf_fn)

    def _scores(self, rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_bounded_batches(rows, batches.MAX_SLICE_VALUES):
            for start in range(0, len(batch), BLOCK_DOCUMENTS):
                docs = batch.slice(start, BLOCK_DOCUMENTS)
                counts = TermCounts.of(docs["text"])
                length_norms = self.ranking.damping(counts.lengths, *self.corpus)
                tf_scores = self.ranking.worth(counts.count, length_norms[counts.row])
                tf_fn = partial(self._exact_worth, counts, tf_scores)
                for chunk_id in np.unique(docs["chunks"].flatten()):
                    scores = self.chunks[chunk_id].sums(len(docs), tf_fn)
                    yield chunk_id, docs["doc_id"].to_numpy(), scores

    def _best(self, scored_batches: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        """Yield a task's top ``k`` per query, raising thresholds as it goes to keep sorts small."""
        thresholds, top_k_by_chunk = self.bars.copy(), {}
        for chunk_id, doc_ids, scores in scored_batches:
            queries = self.chunks[chunk_id].queries
            query_idx, doc_idx = np.nonzero(scores >= thresholds[queries, None])
            hits = np.stack(
                [queries[query_idx], doc_ids[doc_idx], scores[query_idx, doc_idx]]
            )
            hits = np.hstack([hits, top_k_by_chunk.get(chunk_id, hits[:, :0])])
            hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
            rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
            thresholds[hits[0, rank == self.k]] = hits[2, rank == self.k]
            top_k_by_chunk[chunk_id] = hits[:, rank <= self.k]
        for hits in top_k_by_chunk.values():
            yield pa.record_batch(list(hits), ["query", "doc_id", "score"])

    def highest_bounds(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self._best(self._bounds(blocks))

    def highest_scores(
        self, texts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self._best(self._scores(texts))

    def contenders(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield, per chunk, the documents whose upper bound meets any of its query thresholds."""
        for chunk_id, doc_ids, bounds in self._bounds(blocks):
            candidate_ids = doc_ids[
                (bounds >= self.bars[self.chunks[chunk_id].queries, None]).any(axis=0)
            ]
            yield pa.record_batch(
                {
                    "doc_id": candidate_ids,
                    "chunk": np.full(len(candidate_ids), chunk_id),
                }
            )


def _build_scorer(
    index: SignatureIndex, texts: pa.Array, ranking: Bm25, k: int
) -> _Scorer:
    counts = TermCounts.of(texts)
    doc_freqs = index.document_frequencies(counts.vocabulary)
    idf_table = doc_freqs.selectExpr(
        "term", f"{ranking.weight(index.n_documents)} AS w"
    ).toArrow()
    weights = np.zeros(len(counts.vocabulary), np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["w"].to_numpy()
    entries = np.stack([counts.row, counts.term, weights[counts.term] * counts.count])
    entries = entries[:, entries[2] > 0]
    chunk_ids = np.searchsorted(entries[0], entries[0]) // _TERMS_PER_CHUNK
    splits = np.split(
        entries, np.flatnonzero(batches.run_start_mask(chunk_ids)), axis=1
    )[1:]
    chunks = [_QueryChunk.of(counts.vocabulary, *split) for split in splits]
    corpus_stats = index.n_documents, index.n_terms
    return _Scorer(chunks, np.ones(len(texts), np.int64), ranking, corpus_stats, k)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    return scores.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _rescored(index: SignatureIndex, scorer: _Scorer, wanted: DataFrame) -> DataFrame:
    """Rank the ``wanted`` documents by exact score, reading each text once for all its chunks."""
    chunks_by_doc = Lookup.of(
        wanted.groupBy("doc_id").agg(collect_set("chunk").alias("chunks"))
    )
    texts = chunks_by_doc.joined_to(index.documents, ["doc_id"])
    return _rank_top_k(
        texts.mapInArrow(scorer.highest_scores, _SCORES_SCHEMA), scorer.k
    )


def _search(index: SignatureIndex, items: pa.Table, ranking: Bm25, k: int) -> DataFrame:
    scorer = _build_scorer(index, items["text"].combine_chunks(), ranking, k)
    chunk_ids = np.zeros(len(items), np.int64)
    for chunk_id, chunk in enumerate(scorer.chunks):
        chunk_ids[chunk.queries] = chunk_id
    query_data = {
        "query": np.arange(len(items)),
        "item_id": items["item_id"],
        "chunk": chunk_ids,
    }
    query_df = broadcast(
        index.stored.sparkSession.createDataFrame(pa.table(query_data))
    )

    top_bounds = _rank_top_k(
        index.blocks.mapInArrow(scorer.highest_bounds, _SCORES_SCHEMA), k
    )
    kth_results = (
        _rescored(index, scorer, top_bounds.join(query_df, "query"))
        .filter(f"rank = {k}")
        .toArrow()
    )
    thresholds = scorer.bars.copy()
    thresholds[kth_results["query"].to_numpy()] = kth_results["score"].to_numpy()
    scorer = replace(scorer, bars=thresholds)
    candidates = index.blocks.mapInArrow(scorer.contenders, "doc_id long, chunk long")
    top_k = _rescored(index, scorer, candidates).join(query_df, "query")
    return top_k.select("item_id", "rank", "doc_id", "score")


def search_documents(
    index: SignatureIndex,
    items: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    pass_bytes: int = 4 << 20,
) -> DataFrame:
    """Return up to ``k`` documents with the highest positive scores for each item's ``text``.

    The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``, with ties broken by
    ``doc_id``. The score sums ``weight * worth`` (IDF times saturated TF) over the item's terms,
    including repeats. Texts are never truncated. Items are processed in passes of about
    ``pass_bytes`` of text, which bounds the data collected to the driver or sent to each task.

    Items with null or empty text have no matches. Duplicate rows are removed, different texts with
    the same ``item_id`` are ranked separately, and null is a valid id. Other columns are ignored.
    The result is empty if there are no items or no documents.
    """
    if k < 1 or pass_bytes < 1:
        raise ValueError("k and pass_bytes must be positive")
    items = Lookup.of(items.selectExpr("item_id", "string(text) AS text").distinct())
    num_passes = max(math.ceil(items.size_in_bytes / pass_bytes), 1)
    pass_id = pmod(xxhash64("item_id", "text"), lit(num_passes))
    item_batches = (
        items.frame.filter(pass_id == i).toArrow() for i in range(num_passes)
    )
    results = (_search(index, batch, ranking, k) for batch in item_batches)
    return (
        next(results)
        if num_passes == 1
        else reduce(DataFrame.union, map(materialize, results))
    )
