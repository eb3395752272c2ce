"""Import tables with arbitrary column names into the common schema using a column mapping."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampNTZType

from dockhop.functions.expressions import to_aliased_columns
from dockhop.sources.store import Table
from dockhop.sources.tables import (
    COMMON_COLUMN_NAMES,
    SCHEMAS,
    STATION_COLUMNS,
    with_metadata_columns,
)

# The input tables that each imported table can serve as.
_SOURCE_TABLE_NAMES = {
    "stations": ("stations", "live_stations"),
    "readings": ("station_status", "live_status"),
    "trips": ("taxi_trips",),
}
_OPTIONAL_COLUMNS = ("trip_id", "received_at")
_COMPATIBLE_TYPES = {
    "bigint": IntegralType,
    "int": IntegralType,
    "double": NumericType,
    "string": StringType,
    "timestamp_ntz": TimestampNTZType,
}


class MappedSource(NamedTuple):
    """A Parquet file or folder, with a mapping from common column names to its own column names."""

    path: str
    columns: Mapping[str, str]


def get_common_column_mapping(name: str) -> dict[str, str]:
    """Map each common column name to its name in the input table's declared schema."""
    if name in _SOURCE_TABLE_NAMES["stations"]:
        return dict(zip(STATION_COLUMNS, SCHEMAS[name]))
    return {COMMON_COLUMN_NAMES.get(column, column): column for column in SCHEMAS[name]}


def _read_mapped_source(
    spark: SparkSession, table_name: str, source: MappedSource
) -> DataFrame:
    if table_name not in _SOURCE_TABLE_NAMES:
        raise ValueError(
            f"unknown table {table_name!r}; choose among {', '.join(_SOURCE_TABLE_NAMES)}"
        )
    schema_name = _SOURCE_TABLE_NAMES[table_name][0]
    expected_types = {
        common_name: SCHEMAS[schema_name][declared_name]
        for common_name, declared_name in get_common_column_mapping(schema_name).items()
    }
    df = spark.read.parquet(source.path)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = [
        f"{common_name} is no common column"
        for common_name in source.columns
        if common_name not in expected_types
    ]
    selected_columns = []
    for common_name, expected_type in expected_types.items():
        if (source_name := source.columns.get(common_name)) is None:
            errors += (
                []
                if common_name in _OPTIONAL_COLUMNS
                else [f"{common_name} is not mapped"]
            )
        elif (actual_type := actual_types.get(source_name.lower())) is None:
            errors.append(f"{common_name} is mapped to {source_name}, which is missing")
        elif not isinstance(actual_type, _COMPATIBLE_TYPES[expected_type]):
            errors.append(
                f"{common_name} needs {expected_type}, but {source_name} is {actual_type.simpleString()}"
            )
        else:
            selected_columns.append(
                col("`" + source_name.replace("`", "``") + "`").alias(common_name)
            )
    if errors:
        raise ValueError(f"cannot import {table_name}: {'; '.join(errors)}")
    return df.select(*selected_columns)


def _count_column_values(
    df: DataFrame, table_name: str, source: MappedSource
) -> DataFrame:
    """Return row, null and distinct counts per column, using one single-column scan for each."""
    stats_dfs = (
        df.agg(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(source.columns[column]).alias("source_column"),
            *to_aliased_columns(
                row_count="count(*)",
                null_count=f"count(*) - count({column})",
                distinct_count=f"count(DISTINCT {column})",
            ),
        )
        for column in df.columns
    )
    return reduce(DataFrame.union, stats_dfs)


def import_sources(
    spark: SparkSession, sources: Mapping[str, MappedSource], folder: str
):
    """Overwrite ``stations``, ``readings`` and ``trips``, using the common column names.

    All rows are kept with their values unchanged. Nothing is written if a required column is
    unmapped, missing or of an incompatible type; ``trip_id`` and ``received_at`` are optional.
    Returns each saved column's source column and its exact row, null and distinct counts.
    """
    validated_dfs = {
        table_name: _read_mapped_source(spark, table_name, source)
        for table_name, source in sources.items()
    }
    stats_dfs = []
    for table_name, df in validated_dfs.items():
        target_table = Table(spark, f"{folder}/{table_name}")
        target_table.replace(df, columns=dict(sources[table_name].columns))
        stats_dfs.append(
            _count_column_values(target_table.read(), table_name, sources[table_name])
        )
    return reduce(DataFrame.union, stats_dfs)


@dataclass(frozen=True)
class ImportedSource:
    """A source that serves the tables saved by ``import_sources`` in either input layout."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        saved_name = next(
            (
                table_name
                for table_name, input_names in _SOURCE_TABLE_NAMES.items()
                if name in input_names
            ),
            name,
        )
        df = Table(self.spark, f"{self.folder}/{saved_name}").read()
        cast_exprs = (
            f"cast({common_name} AS {SCHEMAS[name][declared_name]}) AS {declared_name}"
            for common_name, declared_name in get_common_column_mapping(name).items()
            if common_name in df.columns
        )
        return with_metadata_columns(name, df.selectExpr(*cast_exprs))
