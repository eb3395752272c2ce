"""Daily and weekly seasonality shared by all forecasts, estimated by aggregation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import columns, timestamp_literal, to_aliased_columns
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.runtime import materialize

# Models train on the windows that start before this time and forecast the rest.
TRAINING_CUTOFF = datetime(2014, 7, 1)

SLOT_KEY = ("hour_of_day", "weekend")

# Round forecasts to this many decimals so they do not depend on floating-point summation order.
DECIMALS = 6


def with_slot(df: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Add the window's ``SLOT_KEY`` columns and a ``training`` flag."""
    return df.withColumns(
        columns(
            hour_of_day="hour(window_start)",
            weekend="weekday(window_start) >= 5",
            training=f"window_start < {timestamp_literal(training_cutoff)}",
        )
    )


def with_seasonal_effect(
    samples_df: DataFrame,
    residual_expr: str,
    prior_weight: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the samples to forecast with ``effect``, the mean training residual of their slot.

    Means are shrunk towards zero by ``prior_weight`` pseudo-observations. The same hour on the
    other day type (weekday or weekend) contributes at most that much weight, so an unseen slot
    falls back on it. An hour with no training data has zero effect.
    """
    keys = [*group_cols, *SLOT_KEY]
    weight = f"if(weekend = seen_at_weekend, seen, least(seen, {prior_weight}) / 2)"
    effects_df = materialize(
        samples_df.filter("training")
        .groupBy(
            *group_cols, "hour_of_day", *to_aliased_columns(seen_at_weekend="weekend")
        )
        .agg(
            *to_aliased_columns(
                seen=f"count({residual_expr})", mean=f"avg({residual_expr})"
            )
        )
        .withColumn("weekend", expr("explode(array(false, true))"))
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                effect=f"sum({weight} * mean) / (sum({weight}) + {prior_weight})"
            )
        )
    )
    test_df = samples_df.filter("NOT training")
    joined_df = lookup_join(
        test_df,
        effects_df,
        keys,
        estimate_size_bytes(effects_df),
        test_df.columns,
        how="left",
    )
    return joined_df.fillna(0.0, ["effect"])
