"""Table writes are atomic and leave unaffected day partitions unchanged."""

from pathlib import Path

import pytest

from dockhop.sources.store import CSV, Table
from tests.compare import rows
from tests.tables import at

SCHEMA = "id int, time timestamp_ntz, value string"


@pytest.fixture(scope="module")
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


def make_saved_table(make_df, folder) -> Table:
    three_days_df = make_df(
        (1, at(1), "a"), (2, at(25), "b"), (3, at(26), "c"), (4, at(49), "d")
    )
    table = Table(three_days_df.sparkSession, str(folder), day_of="time")
    table.replace(three_days_df, run=1)
    return table


def test_merge_upserts_and_deletes_only_in_affected_partitions(frame, tmp_path):
    table = make_saved_table(frame, tmp_path)
    first_partition = table.folders()[0]
    changes = frame((2, at(25), "B"), (5, at(80), "e"))
    affected_keys = changes.union(frame((4, at(49), None))).select("id", "time")
    for _ in range(2):
        table.merge(changes, affected_keys)
        assert rows(table.read(), "id", "value") == [
            (1, "a"),
            (2, "B"),
            (3, "c"),
            (5, "e"),
        ]
    assert table.folders()[0] == first_partition
    assert rows(table.read({"2014-05-02"}), "id") == [(2,), (3,)]


def test_failed_write_leaves_table_unchanged(frame, tmp_path):
    table = make_saved_table(frame, tmp_path)
    before = rows(table.read())
    failing_df = table.read().selectExpr(
        "id", "time", "if(id = 4, raise_error('lost'), 'x') AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, run=2)
    assert (rows(table.read()), table.notes) == (before, {"run": 1})


def test_replace_preserves_existing_files_and_reader_snapshots(frame, tmp_path):
    table = make_saved_table(frame, tmp_path)
    (Path(table.path) / "notes.txt").write_text("left here by someone else")
    files = set(Path(table.path).rglob("*"))
    snapshot_df = table.read()
    table.replace(frame())
    assert (table.read().count(), snapshot_df.count()) == (0, 4)
    assert files < set(Path(table.path).rglob("*"))


def test_append_batch_is_idempotent(frame, tmp_path):
    table = make_saved_table(frame, tmp_path)
    for batch_id in (0, 0, 1, 1):
        table.append_batch(frame((9, at(1), "new")), batch_id)
    assert table.read().filter("id = 9").count() == 2


def test_reading_missing_table_requires_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), schema=SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_rejects_different_file_format(frame, tmp_path):
    table = make_saved_table(frame, tmp_path)
    with pytest.raises(ValueError, match="holds parquet"):
        Table(table.spark, table.path, CSV).append(table.read())
