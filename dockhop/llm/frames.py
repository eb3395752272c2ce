"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from dockhop.functions.expressions import columns, to_aliased_columns
from dockhop.operators.skew import find_large_groups, lookup_join
from dockhop.runtime import BROADCAST_BYTES, get_tuning_value, materialize

# A hash table uses a multiple of its raw row size, and an operator holds several in memory at once.
_BROADCAST_OVERHEAD = 8
# A key is hot if it occurs more than _SIGHTINGS times in a 1-in-_ROWS_PER_SIGHTING sample.
_SIGHTINGS, _ROWS_PER_SIGHTING = 3, 64


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions; add ``working_cols``."""
    aliased_cols = (value.alias(name) for name, value in working_cols.items())
    return df.select(struct(*map(column, df.columns)).alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    input_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(col("row").getField(name).alias(name) for name in input_cols), *result_cols
    )


def with_group_aggregates(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Add exact per-``key`` ``aggregates`` to every row. The key must not be null.

    Designed for skewed data with many rare keys and a few hot ones, and shuffles the rows once.
    Rare keys are aggregated with a window. Hot keys are salted and get their values from a partial
    aggregation via a size-bounded broadcast join. Sampling is used only to detect hot keys. The
    input is read three times.
    """
    row_hash = xxhash64(*df.columns)
    sample = df.filter(pmod(row_hash, lit(_ROWS_PER_SIGHTING)) == 0)
    hot_keys = find_large_groups(sample, [key], _SIGHTINGS)
    agg_cols = columns(**aggregates)
    if hot_keys is None:
        return df.withColumns(
            {x: agg_cols[x].over(Window.partitionBy(key)) for x in agg_cols}
        )
    hot_key_or_null = when(isnotnull("rows"), col(key)).alias(key)
    hot_key_aggs = df.join(hot_keys, key, "left").groupBy(hot_key_or_null)
    hot_key_aggs = materialize(
        hot_key_aggs.agg(struct(*to_aliased_columns(**aggregates)).alias("known"))
    )
    salt = when(isnotnull("known"), row_hash)
    window = Window.partitionBy(key, "salt")
    return (
        df.join(broadcast(hot_key_aggs), key, "left")
        .withColumn("salt", salt)
        .withColumns(
            {x: coalesce(col("known")[x], agg_cols[x].over(window)) for x in agg_cols}
        )
        .drop("known", "salt")
    )


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table of known size, for joins to larger, possibly skewed tables."""

    frame: DataFrame
    rows: int
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint and measure a DataFrame of numeric, string, binary and numeric array types."""
        df = materialize(df)
        row_bytes = lit(8 * (len(df.columns) + 1)).cast("long")
        for field in df.schema:
            if isinstance(field.dataType, (StringType, BinaryType)):
                row_bytes += coalesce(octet_length(field.name), lit(0))
            elif isinstance(field.dataType, ArrayType):
                row_bytes += 8 * coalesce(array_size(field.name).cast("long"), lit(0))
        row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
        return cls(df, row_count, total_bytes or 0)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast, avoiding a shuffle of the other side."""
        threshold = get_tuning_value(self.frame.sparkSession, BROADCAST_BYTES)
        return self.size_in_bytes * _BROADCAST_OVERHEAD <= threshold

    def joined_to(
        self, fact_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Broadcast join within the session's threshold; otherwise shuffle and salt hot keys."""
        estimated_bytes = self.size_in_bytes * _BROADCAST_OVERHEAD
        return lookup_join(
            fact_df, self.frame, on, estimated_bytes, salt_by=on, how=how
        )
