"""Test that a clustered table samples rows only when a day is too large for one task."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from dockhop.runtime import ROWS_PER_TASK
from dockhop.sources.arranged import ClusteredTable, choose_day_partition_count
from tests.compare import rows
from tests.tables import at
from tests.test_scale import create_configured_session

COLUMNS = "id long, seen_at timestamp_ntz"
REGULAR_ROWS = [(n * 7 % 10, at(24 * day)) for day in range(20) for n in range(10)]
EDGE_CASE_ROWS = [
    (None, at()),
    (3, at()),
    (3, at()),
    (4, None),
    (None, None),
    (5, datetime(1969, 12, 30)),
]


def make_arranged_table(spark, table_dir) -> ClusteredTable:
    return ClusteredTable(spark, str(table_dir), "seen_at", "day", ["id"], ["id"])


@pytest.mark.parametrize("busy, passes", [(0, 2), (400, 3)])
def test_samples_rows_only_to_split_a_skewed_day(spark, tmp_path, busy, passes):
    session = create_configured_session(spark, {ROWS_PER_TASK: 50})
    rows_read = spark.sparkContext.accumulator(0)

    @udf("long", useArrow=False)
    def track_read(value: int) -> int:
        rows_read.add(1)
        return value

    input_rows = REGULAR_ROWS + [(n, at()) for n in range(busy)]
    df = session.createDataFrame(input_rows, COLUMNS).withColumn("id", track_read("id"))
    make_arranged_table(session, tmp_path).replace(df)
    assert rows_read.value == passes * len(input_rows)
    ids_by_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.glob("*/day=*/*.parquet")
    ]
    assert all(ids == sorted(ids) and len(ids) < 100 for ids in ids_by_file)


@pytest.mark.parametrize(
    "given", [REGULAR_ROWS + EDGE_CASE_ROWS, EDGE_CASE_ROWS, EDGE_CASE_ROWS[3:5], []]
)
def test_preserves_null_and_duplicate_rows(spark, tmp_path, given):
    df = spark.createDataFrame(given, COLUMNS)
    table = make_arranged_table(spark, tmp_path)
    table.replace(df)
    assert rows(table.read()) == rows(df)


def test_day_partition_count_keeps_tasks_balanced():
    assert choose_day_partition_count(dict.fromkeys(range(-6, 6), 10), 4) == 4
    assert choose_day_partition_count(dict.fromkeys(range(10), 10), 4) == 5
    assert choose_day_partition_count({0: 10, 1: 10, 2: 11}, 3) == 3
    assert choose_day_partition_count({0: 10, 1: 10, 2: 40}, 3) is None
    assert choose_day_partition_count({0: 10, 12: 10}, 2) is None
