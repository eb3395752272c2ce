"""Date-partitioned tables whose rows are clustered for data skipping.

Parquet stores min/max statistics for every column in each row group, and Spark skips the row groups
that a filter excludes. This is only effective if similar rows are stored together and each day has
many row groups, so these tables control both the sort order and the row group size.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, unix_date

from dockhop.functions.expressions import columns, to_aliased_columns
from dockhop.runtime import ROWS_PER_TASK, get_tuning_value
from dockhop.sources.store import Table

ROW_GROUPS_PER_DAY = 256
_FEWEST_ROWS, _MOST_ROWS = 128, 500_000
_ZONE_MAPS = "zones"


def choose_row_group_size(day_sizes: Sequence[int]) -> int:
    """Return the row-weighted median day size divided by ``ROW_GROUPS_PER_DAY``.

    The result is clamped to the range of row group sizes that read efficiently.
    """
    sizes = sorted(day_sizes)
    half_total = sum(day_sizes) / 2
    median_size = next(
        (size for size, total in zip(sizes, accumulate(sizes)) if total >= half_total),
        0,
    )
    return min(max(median_size // ROW_GROUPS_PER_DAY, _FEWEST_ROWS), _MOST_ROWS)


def choose_day_partition_count(
    day_sizes: Mapping[int, int], num_tasks: int
) -> int | None:
    """Return the smallest partition count that avoids skew when days are assigned by modulo.

    Counts from ``num_tasks`` to ``2 * num_tasks`` are tried. No partition may get more rows than an
    even split over ``num_tasks`` would give it. Returns None if no count qualifies.
    """
    max_partition_rows = math.ceil(sum(day_sizes.values()) / num_tasks)
    if max(day_sizes.values()) > max_partition_rows:
        return None
    for num_partitions in range(num_tasks, 2 * num_tasks + 1):
        partition_sizes = Counter()
        for day, row_count in day_sizes.items():
            partition_sizes[day % num_partitions] += row_count
        if max(partition_sizes.values()) <= max_partition_rows:
            return num_partitions
    return None


def _checksum_exprs(column_names: Sequence[str]) -> dict[str, str]:
    """Return order-independent aggregates that detect missing, duplicated or modified rows."""
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in column_names)
    return {
        "rows": "count(*)",
        "checksum": f"sum(cast(xxhash64({hash_inputs}) AS decimal(28)))",
    }


class ClusteredTable(Table):
    """A date-partitioned table with each partition sorted by the expressions in ``order``.

    A write scans its input twice, and a third time only if it must range-partition skewed days. The
    output is read back and verified against the input before the commit. The same pass builds the
    zone maps: the min and max of the ``zoned`` columns for each row group.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_of: str,
        day_column: str,
        order: Sequence[str],
        zoned: Sequence[str] = (),
    ):
        super().__init__(spark, path, day_of=day_of, day_column=day_column)
        self.order = order
        self.zoned = zoned

    def zones(self) -> DataFrame:
        """Return each row group's ``rows`` count and ``min_``/``max_`` of the ``zoned`` columns."""
        versions = sorted({folder.rpartition("/")[0] for folder in self.folders()})
        if not versions:
            return self._zones(self.read().selectExpr("*", "'' AS file", "0L AS group"))
        zone_maps_df = self.spark.read.parquet(
            *(f"{version}/{_ZONE_MAPS}" for version in versions)
        )
        folder = substring_index(substring_index("file", "/", -3), "/", 2)
        return zone_maps_df.filter(folder.isin(self._head()["folders"]))

    def _zones(self, stored_df: DataFrame) -> DataFrame:
        min_max_exprs = {
            f"{agg}_{name}": f"{agg}({name})"
            for name in self.zoned
            for agg in ("min", "max")
        }
        data_columns = [
            name
            for name in stored_df.columns
            if name not in ("file", "group", self.day_column)
        ]
        day = to_aliased_columns(day=f"string(date({self.day_of}))")
        return stored_df.groupBy(*day, "file", "group").agg(
            *to_aliased_columns(**_checksum_exprs(data_columns), **min_max_exprs)
        )

    def _in_order(self, df: DataFrame, day_sizes: Mapping[int, int]) -> DataFrame:
        """Add the day column, repartition, and sort within partitions.

        Partitioning by whole days is preferred because it needs only their row counts, whereas
        range partitioning needs a sampling pass over all rows.
        """
        min_tasks = min(self.spark.sparkContext.defaultParallelism, len(day_sizes))
        num_tasks = max(
            math.ceil(
                sum(day_sizes.values()) / get_tuning_value(self.spark, ROWS_PER_TASK)
            ),
            min_tasks,
        )
        sort_keys = columns(
            **{f"order_{index}": expr for index, expr in enumerate(self.order)}
        )
        dated_df = df.withColumn(self.day_column, F.expr(f"date({self.day_of})"))
        if num_partitions := choose_day_partition_count(day_sizes, num_tasks):
            partitioned_df = dated_df.repartitionById(
                num_partitions, unix_date(self.day_column)
            ).withColumns(sort_keys)
        else:
            partitioned_df = dated_df.withColumns(sort_keys).repartitionByRange(
                num_tasks, self.day_column, *sort_keys
            )
        return partitioned_df.sortWithinPartitions(self.day_column, *sort_keys).drop(
            *sort_keys
        )

    def _write(self, df: DataFrame, version: str) -> list[str]:
        df = df.drop(self.day_column)
        location = f"{self.path}/{version}"
        daily_stats_df = df.groupBy(
            *to_aliased_columns(day=f"date({self.day_of})")
        ).agg(*to_aliased_columns(**_checksum_exprs(df.columns)))
        daily_stats = daily_stats_df.selectExpr(
            "string(day) AS day", "rows", "checksum", "nvl(unix_date(day), 0) AS day_no"
        ).collect()
        if not daily_stats:
            return []
        day_sizes = Counter()
        for stats in daily_stats:
            day_sizes[stats.day_no] += stats.rows
        row_group_size = choose_row_group_size([stats.rows for stats in daily_stats])
        writer = self._in_order(df, day_sizes).write
        writer.option("parquet.block.row.count.limit", row_group_size).parquet(
            location, partitionBy=self.day_column
        )

        stored_df = self.spark.read.schema(df.schema).parquet(location)
        row_group_exprs = (
            "_metadata.file_path AS file",
            f"_metadata.row_index div {row_group_size} AS group",
        )
        self._zones(stored_df.selectExpr("*", *row_group_exprs)).write.parquet(
            f"{location}/{_ZONE_MAPS}"
        )
        zone_maps_by_day = self.spark.read.parquet(f"{location}/{_ZONE_MAPS}").groupBy(
            "day"
        )
        expected = {(stats.day, stats.rows, stats.checksum) for stats in daily_stats}
        if (
            mismatches := set(zone_maps_by_day.sum("rows", "checksum").collect())
            ^ expected
        ):
            raise RuntimeError(
                f"{location} does not hold the rows of {mismatches.pop()[0]}"
            )
        return [
            f"{version}/{name}" for name in self._files.names_in(version) if "=" in name
        ]
