"""Parquet row group skipping for ``timestamp_ntz`` columns.

Spark evaluates filters on these columns at the scan but does not push them down to Parquet, which
then decodes every row group. The reader options built here set the Parquet predicate directly. Any
filter that Spark does push down on another column overrides them, unless it is blocked with
``restrict_filter_pushdown``. The options are only an optimization and never replace a filter.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dockhop.operators.windows import Span

_EPOCH = datetime(1970, 1, 1)
# Each file stores its timestamps in one of these units.
_TIMESTAMP_UNITS = (timedelta(milliseconds=1), timedelta(microseconds=1))
_INT_LIMIT = 1 << 31
# Rows are stored roughly in arrival order, so a time filter of up to a month skips more data than
# any area or state filter.
_MAX_SHORT_SPAN = timedelta(days=32)


def build_data_skipping_options(
    spark: SparkSession, spans: Mapping[str, Sequence[Span]]
) -> dict[str, str]:
    """Return Parquet reader options that skip row groups outside any timestamp column's spans."""
    apache = spark._jvm.org.apache
    filter_api = apache.parquet.filter2.predicate.FilterApi
    and_ = getattr(filter_api, "and")
    or_ = getattr(filter_api, "or")

    def build_range_predicate(column, span: Span, unit: timedelta):
        low, high = ((timestamp - _EPOCH) // unit for timestamp in span)
        # Py4J passes values that fit in 32 bits as Integer rather than Long, so widen such bounds.
        low = low if abs(low) > _INT_LIMIT else -_INT_LIMIT - 1
        high = high if abs(high) > _INT_LIMIT else _INT_LIMIT + 1
        return and_(filter_api.gtEq(column, low), filter_api.ltEq(column, high))

    def build_column_predicate(column_name: str):
        column = filter_api.longColumn(column_name)
        return reduce(
            or_,
            (
                build_range_predicate(column, span, unit)
                for span in spans[column_name]
                for unit in _TIMESTAMP_UNITS
            ),
        )

    hadoop_conf = apache.hadoop.conf.Configuration(False)
    predicate = reduce(and_, map(build_column_predicate, spans))
    apache.parquet.hadoop.ParquetInputFormat.setFilterPredicate(hadoop_conf, predicate)
    return dict(hadoop_conf.getPropsWithPrefix(""))


def is_brief(spans: Sequence[Span]) -> bool:
    """Return whether the spans are short enough to skip more data than any other filter."""
    return sum((end - start for start, end in spans), timedelta()) <= _MAX_SHORT_SPAN


def restrict_filter_pushdown(
    df: DataFrame, timestamp_columns: Collection[str]
) -> DataFrame:
    """Block filter pushdown on all columns except ``timestamp_columns``, using a no-op coalesce."""
    select_exprs = (
        name if name in timestamp_columns else f"coalesce({name}, {name}) AS {name}"
        for name in df.columns
    )
    return df.selectExpr(*select_exprs)
