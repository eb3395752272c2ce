"""Predefined corpus queries: functions of ``(spark, data_dir)`` that run over full tables.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``NAME.parquet``.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    monotonically_increasing_id,
    transform,
)

from dockhop.llm import batches
from dockhop.llm.conversation_repair import (
    repair_conversations,
    compute_transcript_digests,
)
from dockhop.llm.exact_search import build_approximation_files, exact_top_k
from dockhop.llm.lexical_search import Bm25, search_documents
from dockhop.llm.licenses import scan_licenses
from dockhop.llm.mixing import mix_sources, compute_source_rates, word_count
from dockhop.llm.near_duplicates import find_near_duplicate_groups
from dockhop.llm.passages import remove_repeated_passages
from dockhop.llm.pieces import PieceModel, encode_pieces
from dockhop.llm.prefix_forest import build_forest, nearest_neighbours
from dockhop.llm.quality import QualityModel, fit_quality, score_quality
from dockhop.llm.segments import filter_valid_vectors
from dockhop.llm.sharding import shard_documents
from dockhop.llm.signatures import build_signatures
from dockhop.llm.token_files import read_token_files, write_token_files
from dockhop.runtime import new_scratch_path, materialize

IS_HELD_OUT = "nvl(crc32(string(doc_id)) % 4 = 2, false)"
MIX_OPTIONS = {"weights": (5, 2, 1), "volume": 1.5, "most_repeats": 2}
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on the labelled documents, excluding the 25% holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality(documents, labels.filter(f"NOT {IS_HELD_OUT}"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify_pieces(read_table(spark, data_dir, "documents"))


def encode_and_verify_pieces(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``ids``, the token and byte-token counts, and ``round_trip``."""
    encoded = encode_pieces(
        documents, PieceModel.load(get_tokenizer_path(PIECE_MODEL)), verify=True
    )
    n_tokens = "bigint(size(ids)) AS n_tokens"
    return encoded.selectExpr(
        "doc_id", "source", "ids", n_tokens, "n_byte_ids", "round_trip"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality_model(documents, data_dir))
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, and checksum each text.

    A null text is treated as empty, so its checksum is 0.
    """
    return shard_documents(
        read_table(spark, data_dir, "documents"), shards=24
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 by inner product for every 50th vector, quantised in steps of 1/256."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"), "double")
    quantised = vectors.withColumn(
        "embedding", transform("embedding", lambda x: floor(256 * x))
    )
    return exact_top_k(
        build_approximation_files(quantised), quantised.filter("vec_id % 50 = 0"), k=5
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC, then read them back to report offsets and checksums."""

    @arrow_udf("long")
    def compute_checksums(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches.iter_bounded_slices(id_batches):
            ids, offsets = batches.from_lists(id_lists)
            ids = ids.to_numpy().astype("<u4")
            yield pa.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
            )

    documents = read_table(spark, data_dir, "documents")
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        documents,
        output_path,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        by_word=True,
    )
    tokens = read_token_files(spark, output_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", compute_checksums("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    extra_cols = {
        "size": word_count(col("text")),
        "serial": monotonically_increasing_id(),
    }
    doc_sizes = materialize(
        documents.withColumns(extra_cols).select("doc_id", "source", *extra_cols)
    )
    mixed = mix_sources(
        doc_sizes,
        compute_source_rates(doc_sizes, **MIX_OPTIONS, size=col("size")),
        explain=True,
    )
    by_document = mixed.groupBy("serial", "doc_id", "size", "source_size", "target")
    return by_document.agg(expr("sum(if(copy > 0, size, 0))").alias("taken")).drop(
        "serial"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 by inner product for every 20th vector, using an LSH forest."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_forest(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = build_signatures(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark")
    return search_documents(
        index, items, k=20, ranking=Bm25(k1_tenths=12, b_percent=25)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a checksum of each remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalised_text = (
        r"trim(regexp_replace(nvl(text, ''), r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )


def repair_with_checksums(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the repair report for ``expected`` conversations, with repaired-transcript checksums."""
    repair = repair_conversations(turns, expected)
    joined = repair.report.join(
        compute_transcript_digests(repair.turns), "conv_id", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (sha256)", "nvl(sha256, sha2('', 256)) AS repaired_sha256"
    )
