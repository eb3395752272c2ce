"""Pickup volume, duration and fare models for eligible trips."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.clock import seconds_between
from dockhop.functions.expressions import to_aliased_columns, double_literal
from dockhop.functions.geo import PICKUP, grid_cell
from dockhop.functions.tours import WINDOW_KEY
from dockhop.models.seasonal import (
    DECIMALS,
    SLOT_KEY,
    TRAINING_CUTOFF,
    with_seasonal_effect,
    with_slot,
)
from dockhop.runtime import materialize

_CELL_KEY = ("lat_cell", "lon_cell")
# Smoothing pseudo-count: a cell's observed share of a slot dominates above this many pickups.
_PRIOR_PICKUPS = 15
_PRIOR_TRIPS = 10
MAX_TRIP_SECONDS = 10_800
# Fallback pace when there is not enough training data: 12 miles per hour.
_DEFAULT_SECONDS_PER_MILE = 300.0


def forecast_supply(
    trips_df: DataFrame, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual, baseline and predicted pickups per forecast window and grid cell.

    Only cells seen in training are included. The baseline is the cell's mean over all training
    windows. The forecast is the slot's median total (robust to outliers) times the cell's share.
    """
    cell_cols = to_aliased_columns(
        lat_cell=grid_cell(PICKUP.lat), lon_cell=grid_cell(PICKUP.lon)
    )
    counts_df = trips_df.groupBy(*WINDOW_KEY, *cell_cols).agg(
        *to_aliased_columns(pickups="count(*)")
    )
    counts_df = materialize(with_slot(counts_df, training_cutoff))
    train_df = counts_df.filter("training")
    test_df = counts_df.filter("NOT training")
    totals_df = train_df.groupBy(*WINDOW_KEY, *SLOT_KEY).agg(
        *to_aliased_columns(total="sum(pickups)")
    )
    num_windows, num_pickups = totals_df.selectExpr(
        "greatest(count(*), 1)", "nvl(sum(total), 1)"
    ).first()

    hour_stats_df = totals_df.groupBy("hour_of_day").agg(
        *to_aliased_columns(usual_at_hour="median(total)")
    )
    slot_stats_df = totals_df.groupBy(*SLOT_KEY).agg(
        *to_aliased_columns(usual="median(total)", slot_pickups="sum(total)")
    )
    cell_slots_df = (
        train_df.groupBy(*_CELL_KEY)
        .agg(*to_aliased_columns(cell_pickups="sum(pickups)"))
        .withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
        .withColumn("weekend", expr("explode(array(false, true))"))
        .join(
            train_df.groupBy(*_CELL_KEY, *SLOT_KEY).agg(
                *to_aliased_columns(seen="sum(pickups)")
            ),
            [*_CELL_KEY, *SLOT_KEY],
            "left",
        )
    )
    share = f"cell_pickups / {num_pickups}"
    expected = f"{share} * nvl(slot_pickups, 0)"
    lift = f"(nvl(seen, 0) + {_PRIOR_PICKUPS}) / ({expected} + {_PRIOR_PICKUPS})"
    total = f"coalesce(usual, usual_at_hour, {num_pickups} / {num_windows})"
    return (
        test_df.select(*WINDOW_KEY, *SLOT_KEY)
        .distinct()
        .join(slot_stats_df, list(SLOT_KEY), "left")
        .join(hour_stats_df, "hour_of_day", "left")
        .join(cell_slots_df, list(SLOT_KEY))
        .join(
            test_df.select(*WINDOW_KEY, *_CELL_KEY, "pickups"),
            [*WINDOW_KEY, *_CELL_KEY],
            "left",
        )
        .selectExpr(
            *WINDOW_KEY,
            *_CELL_KEY,
            "nvl(pickups, 0L) AS actual_trips",
            f"cell_pickups / {num_windows} AS baseline_trips",
            f"round({total} * {share} * {lift}, {DECIMALS}) AS predicted_trips",
        )
    )


def predict_durations(
    trips_df: DataFrame, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted seconds of each post-cutoff trip with a valid duration.

    The model is a linear regression on straight-line miles, scaled by a traffic factor per slot.
    It needs only a start time and two positions, so it can also estimate the duration of a detour.
    """
    durations_df = trips_df.withColumn(
        "seconds", expr(seconds_between("pickup_at", "dropoff_at"))
    )
    valid_df = durations_df.filter(f"seconds >= 1 AND seconds <= {MAX_TRIP_SECONDS}")
    features_df = valid_df.select(*WINDOW_KEY, "trip_id", "orig_distance", "seconds")
    samples_df = with_slot(features_df, training_cutoff)
    coef_exprs = (
        f"round(regr_{coef}(seconds, orig_distance), 3)"
        for coef in ("intercept", "slope")
    )
    intercept, slope = samples_df.filter("training").selectExpr(*coef_exprs).first()
    if slope is None:
        intercept, slope = 0.0, _DEFAULT_SECONDS_PER_MILE
    base_seconds = f"greatest({double_literal(intercept)} + {double_literal(slope)} * orig_distance, 1D)"
    return with_seasonal_effect(
        samples_df, f"ln(seconds / {base_seconds})", _PRIOR_TRIPS
    ).selectExpr(
        "trip_id",
        "seconds AS actual_seconds",
        f"round(greatest({base_seconds} * exp(round(effect, {DECIMALS})), 1D), {DECIMALS})"
        " AS predicted_seconds",
    )


def fit_fares(trips_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fare on straight-line miles per hour of day, with its RMSE.

    The slope is the revenue per mile, which is a guide for setting ``vot``. Very short trips and
    fares outside 0 to 200 dollars are excluded. The fit is null for hours with fewer than three
    trips or only one distinct distance.
    """
    valid_df = trips_df.filter("orig_distance >= 0.1D AND fare > 0 AND fare <= 200")
    moments_df = valid_df.groupBy(
        *to_aliased_columns(hour_of_day="hour(window_start)")
    ).agg(
        *to_aliased_columns(
            trips="count(*)",
            has_line="count(*) >= 3 AND min(orig_distance) < max(orig_distance)",
            mean_fare="avg(fare)",
            mean_miles="avg(orig_distance)",
            fare_variance="var_pop(fare)",
            miles_variance="var_pop(orig_distance)",
            covariance="covar_pop(fare, orig_distance)",
        )
    )
    slope = "if(has_line, try_divide(covariance, miles_variance), NULL)"
    return moments_df.selectExpr(
        "hour_of_day",
        "trips",
        f"mean_fare - {slope} * mean_miles AS base_fare",
        f"{slope} AS dollars_per_mile",
        f"sqrt(abs(fare_variance - {slope} * covariance)) AS rmse",
    )
