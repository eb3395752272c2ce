"""Read and write token ids as ORC files sorted by ``doc_id``.

A store has two directories. ``tokens`` holds one file per range of documents. ORC run-length
encodes and bit-packs the ids into stripes that tasks read in parallel, and its row indexes and
Bloom filters on ``doc_id`` let a lookup skip all but one row group. ``manifest`` records each
file's offset in the global token stream, so write tasks do not need each other's token counts.
"""

import re
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from dockhop.llm import batches
from dockhop.llm.frames import Lookup

_TOKENS_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = (
    "part int, first_doc_id long, last_doc_id long, n_tokens long, start long"
)
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHED_WORD = 160
_WHITESPACE_TEST_TEXT = " One  two,\nthree\t's 4 5 \r\n"
# The Latin, Greek and Cyrillic Unicode blocks, whose letters never combine with each other.
_ALPHABETS = "".join(map(chr, range(0x530)))


class _WordIdCache(dict[str, bytes]):
    """A lazily populated cache from words to their packed token ids.

    Most words are letters with optional trailing punctuation. The tokenizer is probed once for how
    it normalizes each letter and which punctuation it splits on, so that such words can be passed
    directly to its model.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            pre_tokenizer = tokenizer.pre_tokenizer
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        added_token_initials = {
            x.content[:1].lower() for x in tokenizer.get_added_tokens_decoder().values()
        }
        letter_map = {
            letter: "".join(pre_tokenize(letter))
            for letter in filter(str.isalpha, _ALPHABETS)
        }
        safe_letters = "".join(
            letter
            for letter, normalized in letter_map.items()
            if pre_tokenize(f"{letter}a{letter}") == [f"{normalized}a{normalized}"]
            and letter.lower() not in added_token_initials
        )
        delimiters = (
            re.escape(x)
            for x in string.punctuation
            if pre_tokenize(f"a{x}") == ["a", *pre_tokenize(x)]
        )
        self.stem_of = re.compile(
            rf"[ {safe_letters}]+(?={'|'.join([*delimiters, '$'])})"
        ).match
        self.spelling = str.maketrans(letter_map)
        self.tokenize = tokenizer.model.tokenize
        self.tokenizer, self.size = tokenizer, 0

    def __missing__(self, word: str) -> bytes:
        prefix = self.stem_of(word)
        if prefix is None:
            ids = array(
                "i", self.tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif prefix.end() < len(word):
            ids = self[prefix[0]] + self[word[prefix.end() :]]
        else:
            ids = array(
                "i", [x.id for x in self.tokenize(word.translate(self.spelling))]
            ).tobytes()
        self.size += _BYTES_PER_CACHED_WORD + 2 * len(ids)
        if self.size > _MAX_CACHE_BYTES:
            self.clear()
            self.size = 0
        self[word] = ids
        return ids


class _Encoder:
    """A per-task encoder that tokenizes texts either whole or word by word."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = _WordIdCache(self.tokenizer) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets into them."""
        if self.known is None:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            ids, offsets = batches.from_lists(id_lists)
            return ids.to_numpy(), offsets
        vocabulary, word_ids, offsets = batches.split_words(texts)
        packed_ids = list(
            map(self.known.__getitem__, vocabulary.to_numpy(zero_copy_only=False))
        )
        data, byte_offsets = batches.from_binary(
            pa.array(packed_ids, pa.large_binary()).take(word_ids)
        )
        ids = data.view(np.int32)
        return ids, byte_offsets[offsets] // ids.itemsize


def _validate_by_word_encoding(tokenizer_json: str) -> None:
    sample = pa.array([_WHITESPACE_TEST_TEXT])
    full_text_ids, by_word_ids = (
        _Encoder(tokenizer_json, by_word).encode(sample)[0] for by_word in (False, True)
    )
    if not np.array_equal(full_text_ids, by_word_ids):
        raise ValueError(
            "by_word needs a tokenizer that splits at white space and drops it"
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    files: int | None = None,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize the full ``text`` of each row, append ``end_id``, and write the ids to a new store.

    ``tokenizer_path`` is a JSON file for the tokenizers library. If that tokenizer discards
    whitespace, ``by_word`` produces the same ids several times faster, because each task caches
    the ids of its words. ``files`` defaults to the session's number of shuffle partitions.

    A null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null ``doc_id``
    values sort first. Rows with a duplicate ``doc_id`` are all written, ordered by text hash. Other
    columns are ignored, and an empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        _validate_by_word_encoding(tokenizer_json)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def encode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for batch in record_batches:
            encoder = encoder or _Encoder(tokenizer_broadcast.value, by_word)
            for texts in batches.iter_bounded_slices([batch["text"]]):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][: len(texts)],
                        "part": batch["part"][: len(texts)],
                        "part_start": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": batches.to_lists(ids, offsets),
                    }
                )
                batch = batch.slice(len(texts))
                tokens_written = tokens_written + len(ids)

    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    # Salt with the input partition id: it spreads out duplicate rows and is stable on task retries.
    keyed_df = documents.select(
        col("doc_id").cast("long"), text.alias("text")
    ).withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1.0,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    (
        keyed_df.repartitionByRange(files, "doc_id", "digest", "origin")
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", "text", spark_partition_id().alias("part"))
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(**options)
        .orc(f"{path}/tokens")
    )
    _write_manifest(spark, path)


def _write_manifest(spark: SparkSession, path: str) -> None:
    """Write one manifest row per file from the stored token counts, without reading ``ids``."""
    by_part = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens").groupBy("part")
    totals_df = by_part.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    totals_df.withColumn("start", start).write.orc(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    manifest_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .orc(f"{path}/manifest")
        .select("part", "start")
    )
    tokens_df = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    joined_df = Lookup.of(manifest_df).joined_to(tokens_df, ["part"])
    return joined_df.selectExpr(
        "doc_id", "start + part_start AS start", "n_tokens", "ids"
    )
