"""Top-N rows per key, with the limit applied in each task before the shuffle, for any N."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# For limits up to this threshold, Spark itself pushes a rank filter below the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key within each partition, in ascending ``order``.

    Spark sorts the rows, spilling if needed, and a streaming pass then counts them, so memory use
    is independent of the limit. ``keys`` are column names; rows with a null key are always kept.
    """

    def limit_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_key_count = None, 0
        for batch in filter(len, batches):
            key_batch = batch.select(list(keys))
            positions = np.arange(len(batch))
            is_group_start = np.zeros(len(batch), bool)
            is_group_start[0] = last_key is None or not key_batch[:1].equals(last_key)
            for key in key_batch.columns:
                key_changed = pc.not_equal(key[1:], key[:-1]).fill_null(True)
                is_group_start |= np.append(
                    not key[0].is_valid, key_changed.to_numpy(zero_copy_only=False)
                )
            index_in_group = positions - np.maximum.accumulate(
                np.where(is_group_start, positions, -last_key_count)
            )
            last_key = key_batch[-1:]
            last_key_count = index_in_group[-1] + 1
            yield batch.filter(index_in_group < limit)

    return df.sortWithinPartitions(*keys, *map(expr, order)).mapInArrow(
        limit_per_key, df.schema
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key. No task shuffles more than that for any key."""
    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = top_n_per_partition(df, keys, order, limit)
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        df.withColumn("place", expr(row_number_expr))
        .filter(f"place <= {limit}")
        .drop("place")
    )
