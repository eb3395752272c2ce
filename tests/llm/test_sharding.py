"""Test that shards are balanced, ordered and contiguous, even with mostly duplicate rows. All texts are synthetic."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit

from dockhop.llm import queries
from dockhop.llm.sharding import shard_documents, shard_rows
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows


def assert_balanced_shards(
    assignments: list[tuple], num_shards: int, tolerance: float = 0.001
) -> None:
    """Assert that ``(shard, slot, size, ...)`` rows have contiguous slots and balanced shard sizes."""
    sizes = Counter()
    mean_size = sum(row[2] for row in assignments) / num_shards
    for shard in range(num_shards):
        members = [row for row in assignments if row[0] == shard]
        assert sorted(row[1] for row in members) == list(range(len(members)))
        sizes[shard] = sum(row[2] for row in members)
    assert {row[0] for row in assignments} <= set(sizes)
    max_deviation = max(tolerance * mean_size, *(row[2] for row in assignments))
    assert all(abs(size - mean_size) <= max_deviation for size in sizes.values())


def test_query_assigns_every_document_to_a_shard(spark, medium_dir):
    sharded_df = queries.balanced_shards(spark, medium_dir)
    assignments = rows(
        sharded_df,
        "shard",
        "slot",
        "size",
        "doc_id",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert_balanced_shards(assignments, 24)
    assert sorted(row[2:] for row in assignments) == sorted(
        (len(text.encode()) + 8, doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus.sample(medium_dir, "documents", "doc_id", "text")
    )
    assert len({(row[4], row[0]) for row in assignments}) == len(
        {row[4] for row in assignments}
    )
    assert corpus.get_physical_plan(sharded_df).count("Exchange") == 1


@pytest.mark.parametrize("part_size", [1 << 30, 30_000])
def test_shards_match_reference_sort_and_group_prefix_sum(spark, medium_dir, part_size):
    documents = queries.read_table(spark, medium_dir, "documents")
    sized_df = documents.selectExpr(
        "xxhash64(text) AS key", "doc_id", "octet_length(text) + 8 AS n"
    )
    sorted_rows = rows(sized_df)
    groups = [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]
    prefix_sums = [0, *accumulate(sum(row[2] for row in group) for group in groups)]
    targets = (prefix_sums[-1] * shard / 24 for shard in range(25))
    boundaries = [
        min(range(len(prefix_sums)), key=lambda i: abs(prefix_sums[i] - target))
        for target in targets
    ]
    rows_by_shard = (
        sum(groups[boundaries[shard] : boundaries[shard + 1]], [])
        for shard in range(24)
    )
    expected = [
        (n, slot, row[1])
        for n, members in enumerate(rows_by_shard)
        for slot, row in enumerate(members)
    ]
    sharded_df = shard_documents(documents, 24, tolerance=0, part_size=part_size)
    assert (
        len(groups) < len(sorted_rows)
        and rows(sharded_df, "shard", "slot", "doc_id") == expected
    )


def test_null_text_has_checksum_of_empty_string(spark, tmp_path):
    corpus.documents(spark, [(1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(
        queries.balanced_shards(spark, str(tmp_path)), "size", "text_crc32"
    ) == [(8, 0)]


@pytest.mark.parametrize("part_size", [1 << 30, 20_000])
def test_clustered_keys_are_sorted_and_balanced_within_tolerance(spark, part_size):
    key_expr = (
        "if(id % 3 = 0, id, if(id % 3 = 1, xxhash64(id), shiftleft(id, 30))) AS key"
    )
    df = spark.range(30_000, numPartitions=5).selectExpr(key_expr, "id % 17 AS weight")
    sharded_df = shard_rows(df, 3, [col("key")], col("weight"), part_size=part_size)
    assignments = rows(sharded_df, "shard", "slot", "size", "key")
    assert_balanced_shards(assignments, 3)
    assert [row[3:] for row in assignments] == rows(df, "key")
    assert sharded_df.rdd.getNumPartitions() == (3 if part_size > 20_000 else 12)


@pytest.mark.parametrize("same_id", [False, True])
def test_large_duplicate_group_is_split_across_shards(spark, same_id):
    duplicates = [(0 if same_id else -i, "one text") for i in range(2000)]
    df = corpus.documents(
        spark, duplicates + [(n, f"text {n}") for n in range(1, 1000)]
    )
    assignments = rows(shard_documents(df, 8), "shard", "slot", "size")
    assert len(assignments) == 2999
    assert_balanced_shards(assignments, 8)


def test_small_groups_are_colocated_regardless_of_input_partitioning(spark):
    texts = [(i, f"text {i % 700}") for i in range(2100)]
    results = []
    for num_partitions in (1, 6):
        random.Random(num_partitions).shuffle(texts)
        sharded_df = shard_documents(corpus.documents(spark, texts, num_partitions), 6)
        results.append(rows(sharded_df, "text", "shard", "slot", "doc_id"))
    assert results[0] == results[1]
    assert len({row[:2] for row in results[0]}) == 700


@pytest.mark.parametrize("shards", [1, 24])
def test_edge_case_rows(spark, shards):
    df = corpus.with_extra_columns(
        corpus.documents(spark, EDGE_CASE_DOCUMENTS), "SHARD", "key", "part"
    )
    assignments = rows(
        shard_documents(df, shards), "shard", "slot", "size", "doc_id", "text", "key"
    )
    assert_balanced_shards(assignments, shards)
    expected = [
        (len((text or "").encode()) + 8, id_, text, "key")
        for id_, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(row[2:] for row in assignments) == sort_rows(expected)


def test_empty_table_and_null_weights(spark):
    assert shard_documents(corpus.documents(spark, []), 24).collect() == []
    null_weight_df = shard_rows(spark.range(5), 3, [col("id")], lit(None))
    assert_balanced_shards(rows(null_weight_df, "shard", "slot", "size"), 3)
