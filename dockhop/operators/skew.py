"""Skew-tolerant joins, row numbering and medians, for data where one key holds most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, desc, expr, lit
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from dockhop.functions.expressions import columns, to_aliased_columns
from dockhop.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    get_tuning_value,
    materialize,
)

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)
_MAX_SPLIT_FACTOR = 10
_MAX_HOT_KEYS = 100_000


def estimate_size_bytes(frame: DataFrame, row_count: int | None = None) -> int:
    """Estimate the size of a fixed-width DataFrame, counting rows unless ``row_count`` is given."""
    variable_width_cols = [
        f.name for f in frame.schema if not isinstance(f.dataType, _FIXED_WIDTH_TYPES)
    ]
    if variable_width_cols:
        raise TypeError(
            f"a row count proves no size for the column(s) {', '.join(variable_width_cols)}"
        )
    return (
        (frame.count() if row_count is None else row_count)
        * 8
        * (len(frame.columns) + 2)
    )


def choose_rows_per_task(spark: SparkSession, row_count: int, max_rows: int) -> int:
    """Return ``max_rows``, reduced to as little as a tenth if cores would otherwise be idle."""
    return min(
        max_rows,
        max(
            row_count // spark.sparkContext.defaultParallelism,
            max_rows // _MAX_SPLIT_FACTOR,
            1,
        ),
    )


def find_large_groups(
    frame: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows as a broadcast, or ``None`` if none exist.

    A shuffle join against the result would concentrate the same keys it is meant to spread. To stay
    broadcastable it is capped at the ``_MAX_HOT_KEYS`` largest; any other key holds too small a
    fraction of the rows to matter.
    """
    return find_large_groups_from_counts(
        frame.groupBy(*keys).agg(*to_aliased_columns(rows="count(*)")), threshold
    )


def find_large_groups_from_counts(
    counts: DataFrame, threshold: int
) -> DataFrame | None:
    """Like ``find_large_groups``, but for precomputed counts in a ``rows`` column."""
    above_threshold = counts.filter(f"rows > {threshold}")
    large_groups = materialize(
        above_threshold.orderBy(desc("rows")).limit(_MAX_HOT_KEYS)
    )
    return broadcast(large_groups) if estimate_size_bytes(large_groups) else None


def _find_hot_keys(
    frame: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the keys with too many rows for one task, and the number of ``salts`` each needs."""
    spark = frame.sparkSession
    large_groups = find_large_groups(frame, keys, rows_per_task // _MAX_SPLIT_FACTOR)
    if large_groups is None:
        return None
    (row_count,) = large_groups.selectExpr("sum(rows)").first()
    salt_count_expr = (
        f"ceil(rows / {choose_rows_per_task(spark, row_count, rows_per_task)}) AS salts"
    )
    return large_groups.selectExpr(*keys, salt_count_expr)


def _with_salt(
    frame: DataFrame, hot_keys: DataFrame | None, keys: Sequence[str], salt_expr: str
) -> DataFrame:
    if hot_keys is None:
        return frame.withColumn("salt", lit(0))
    with_salt_counts = frame.join(hot_keys, list(keys), "left").fillna(1, ["salts"])
    return with_salt_counts.withColumn("salt", expr(salt_expr)).drop("salts")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_bytes: int,
    salt_by: Sequence[str],
    rows_per_task: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a large, possibly skewed DataFrame to a smaller one of known size.

    A lookup within the broadcast threshold is broadcast, so the facts are not shuffled. Otherwise
    both sides are shuffled, the fact rows of hot keys are salted, and the lookup rows of only those
    keys are replicated per salt. The salt hashes ``salt_by`` and the row's input partition, so it
    also splits large sets of identical rows and stays deterministic across task retries.
    """
    spark = facts.sparkSession
    if lookup_bytes <= get_tuning_value(spark, BROADCAST_BYTES):
        return facts.join(broadcast(lookup), list(on), how)
    hot_keys = _find_hot_keys(
        facts, on, rows_per_task or get_tuning_value(spark, ROWS_PER_TASK)
    )
    salt_expr = f"pmod(xxhash64({', '.join(salt_by)}, spark_partition_id()), salts)"
    salted_facts = _with_salt(facts, hot_keys, on, salt_expr)
    replicated_lookup = _with_salt(
        lookup, hot_keys, on, "explode(sequence(0L, salts - 1))"
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )


def _add_offsets(
    numbered: DataFrame, partition_stats: DataFrame, keys: Sequence[str], name: str
):
    """Convert each row's position (``place``) within its ``part`` to a row number for the key."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offset_expr = f"sum(size) OVER ({partition_clause} ORDER BY part) - size - first_place + 1 AS offset"
    offsets = materialize(partition_stats.selectExpr(*keys, "part", offset_expr))
    joined = lookup_join(
        numbered, offsets, [*keys, "part"], estimate_size_bytes(offsets), ["place"]
    )
    return joined.withColumn(name, expr("offset + place")).drop(
        "part", "place", "offset"
    )


def number_rows(
    frame: DataFrame, keys: Sequence[str], row_id: str, name: str
) -> DataFrame:
    """Number the rows of each key from 1 without gaps, in an arbitrary but deterministic order."""
    hot_keys = _find_hot_keys(
        frame, keys, get_tuning_value(frame.sparkSession, ROWS_PER_TASK)
    )
    if hot_keys is None:
        row_number_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {row_id})"
        )
        return frame.withColumn(name, expr(f"bigint({row_number_expr})"))
    salted = _with_salt(frame, hot_keys, keys, f"pmod(xxhash64({row_id}), salts)")
    salted = salted.withColumnRenamed("salt", "part")
    partition_stats = salted.groupBy(*keys, "part").agg(
        *to_aliased_columns(size="count(*)", first_place="1")
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)}, part ORDER BY {row_id})"
    )
    return _add_offsets(
        salted.withColumn("place", expr(row_number_expr)), partition_stats, keys, name
    )


def rank_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Compute ``row_number`` per key in ascending ``order``, spreading large keys across tasks.

    The rows are range-partitioned and sorted once; only the row counts per key and partition are
    then combined. Ties are broken arbitrarily. Keys must not be null.
    """
    sort_cols = [expr(term) for term in (*keys, *order)]
    position_cols = columns(
        part="spark_partition_id()", place="monotonically_increasing_id()"
    )
    sorted_df = frame.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = materialize(sorted_df.withColumns(position_cols))
    partition_stats = numbered.groupBy(*keys, "part").agg(
        *to_aliased_columns(size="count(*)", first_place="min(place)")
    )
    return _add_offsets(numbered, partition_stats, keys, name)


def count_below(
    frame: DataFrame, array_col: str, value_col: str, max_length: int, name: str
) -> DataFrame:
    """Count the elements of the sorted ``array_col`` below ``value_col``, using binary search.

    ``max_length`` bounds the array's length. The search is unrolled into one projection per step,
    which keeps it in generated code, whereas a higher-order function would be interpreted.
    """
    frame = frame.withColumn(name, lit(0))
    for power in reversed(range(max_length.bit_length())):
        next_count = f"{name} + {1 << power}"
        step_expr = f"if(get({array_col}, {next_count} - 1) < {value_col}, {next_count}, {name})"
        frame = frame.withColumn(name, expr(step_expr))
    return frame


def exact_median(frame: DataFrame, key: str, value_col: str, name: str) -> DataFrame:
    """Compute the exact median of ``value_col`` per key without collecting a key in one task.

    A quantile sketch gives lower and upper bounds on the median. Clamping all values to that range
    preserves the median but leaves few distinct values, whose cumulative counts then locate it.
    """
    accuracy = 10_000
    margin = 3 / accuracy
    values = frame.selectExpr(key, f"{value_col} AS value").filter("value IS NOT NULL")
    sketch_expr = (
        f"approx_percentile(value, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})"
    )
    bounds = materialize(
        values.groupBy(key)
        .agg(*to_aliased_columns(total="count(*)", edges=sketch_expr))
        .selectExpr(
            key,
            "total",
            f"if(total > {2 * accuracy}, edges[0], NULL) AS low",
            f"if(total > {2 * accuracy}, edges[1], NULL) AS high",
        )
    )
    return (
        lookup_join(values, bounds, [key], estimate_size_bytes(bounds), ["value"])
        .groupBy(
            key, "total", *to_aliased_columns(value="least(greatest(value, low), high)")
        )
        .agg(*to_aliased_columns(copies="count(*)"))
        .withColumn(
            "through", expr(f"sum(copies) OVER (PARTITION BY {key} ORDER BY value)")
        )
        .filter("2 * through >= total AND 2 * (through - copies) <= total")
        .groupBy(key)
        .agg(avg("value").alias(name))
    )
