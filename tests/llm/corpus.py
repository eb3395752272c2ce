"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockhop.runtime import BROADCAST_BYTES, ROWS_PER_TASK

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Synthetic data: null, blank, non-ASCII, duplicate and very long texts with edge-case IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, "One", "b"),
    (4, "One", "b"),
    (4, "the same id with another text", "b"),
    (None, "a text without an id", "É"),
    (None, None, None),
    (-7, "  Ünï cödé 漢字 🙂 ▁marker\x00 é \n\n ΟΔΟΣ it's 42 ", ""),
    (2**62, " ".join(f"long{i % 9973}" for i in range(60_000)), "a"),
    (9, "x" * 20_000, "b"),
]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).coalesce(num_partitions)


def vectors(
    spark: SparkSession, rows, element_type: pa.DataType = pa.float64()
) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding)`` rows."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, and one that needs quoting."""
    return df.withColumns(
        {name: lit(name) for name in ("row", "salt", "a.b`c", *column_names)}
    )


def create_constrained_session(
    spark: SparkSession, rows_per_task: int = 20
) -> SparkSession:
    """Create a session with broadcasts disabled and few rows per task to simulate large tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(ROWS_PER_TASK, str(rows_per_task))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sample(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_reference_sql(sql: str, data_dir: str, *table_names: str) -> pa.Table:
    """Run a DuckDB query against the given sample tables and return the result."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in table_names:
            connection.from_arrow(
                pq.read_table(Path(data_dir) / f"{name}.parquet")
            ).create(name)
        return connection.sql(sql).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words; duplicates are rare."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def build_shingles(text: str | None) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def group_duplicates_brute_force(rows) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows using all-pairs comparison."""
    shingle_sets = [build_shingles(row[1]) for row in rows]
    groups = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and groups[i] is not groups[j]:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= 75 * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            ):
                merged = groups[i] | groups[j]
                for idx in merged:
                    groups[idx] = merged
    min_ids = [
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingles), id_, row[0] == id_)
        for row, shingles, id_ in zip(rows, shingle_sets, min_ids)
    ]


def sort_rows(rows) -> list[tuple]:
    """Sorted like ``tests.compare.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
