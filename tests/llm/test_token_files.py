"""Test that token files match full-text tokenization, preserve order and support pruning."""

import struct
import zlib
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from dockhop.llm import queries
from dockhop.llm.token_files import _Encoder, read_token_files, write_token_files
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows

WORDS = queries.WORD_TOKENIZER
BYTES = "byte_bpe_50k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(queries.get_tokenizer_path(name))


def encode_text(text: str | None, name: str = WORDS) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


@cache
def word_encoder() -> _Encoder:
    return _Encoder(tokenizer(WORDS).to_str(), by_word=True)


# Characters that Unicode normalisation composes, decomposes, reorders or drops.
UNICODE_EDGE_CASE_CHARS = (
    " \n\xa0\u2000aE'sİΣ\u0301\u0323\u0344\u0958\u1100\u1161\u212b\U0001d160"
)


@given(
    st.lists(
        st.text(
            st.sampled_from(UNICODE_EDGE_CASE_CHARS) | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = word_encoder().encode(pa.array(texts))
    assert [[*ids[a:b], 1] for a, b in pairwise(offsets)] == [
        encode_text(text) for text in texts
    ]


def test_query_returns_offsets_and_checksums(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(corpus.sample(small_dir, "documents", "doc_id", "text")):
        ids = encode_text(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert rows(queries.token_files(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "name, by_word", [(WORDS, True), (WORDS, False), (BYTES, False)]
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name, by_word):
    texts = [
        *EDGE_CASE_DOCUMENTS,
        (5, "a<|endoftext|>b <|endoftext|> ́x \x1c\x85y", None),
    ]
    df = corpus.with_extra_columns(
        corpus.documents(spark, texts), "ids", "part", "start", "digest"
    )
    write_token_files(
        df, str(tmp_path), queries.get_tokenizer_path(name), 1, by_word, files=4
    )
    actual = rows(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    expected = sort_rows((doc_id, encode_text(text, name)) for doc_id, text, _ in texts)
    assert sort_rows(row[2:] for row in actual) == expected
    assert [row[2] for row in actual] == [doc_id for doc_id, _ in expected]
    end_offsets = list(accumulate(len(row[3]) for row in actual))
    assert [start + count for start, count, *_ in actual] == end_offsets


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    df = session.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    tokenizer_path = queries.get_tokenizer_path(WORDS)
    write_token_files(
        df, str(tmp_path), tokenizer_path, 1, files=1, stripe_bytes=64 << 10
    )
    (path,) = (tmp_path / "tokens").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes > 2 and orc_file.row_index_stride == 1000
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 40_000, 2))
    tokens_df = read_token_files(session, str(tmp_path))
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert "EqualTo(doc_id,778)" in corpus.get_physical_plan(
        tokens_df.filter("doc_id = 778")
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = session.read.orc(str(path)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(778) <= 1000
    assert count_scanned_rows(779) == 0


def test_empty_table(spark, tmp_path):
    write_token_files(
        corpus.documents(spark, []), str(tmp_path), queries.get_tokenizer_path(WORDS), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_by_word_rejects_whitespace_sensitive_tokenizer(spark, tmp_path):
    df = corpus.documents(spark, [])
    tokenizer_path = queries.get_tokenizer_path(BYTES)
    with pytest.raises(ValueError, match="white space"):
        write_token_files(df, str(tmp_path), tokenizer_path, 1, by_word=True)
