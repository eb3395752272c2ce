"""One-window-ahead forecasts for each station.

Both forecasts start from the station's last valid reading in the previous window, which is more
recent than that window's mean, and add the station's seasonal drift for that slot of the week.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import interval_literal
from dockhop.functions.tours import WINDOW_KEY
from dockhop.models.seasonal import (
    DECIMALS,
    TRAINING_CUTOFF,
    with_seasonal_effect,
    with_slot,
)
from dockhop.operators.stations import station_occupancy, with_targets
from dockhop.plans.planning import Planning
from dockhop.runtime import materialize

# Faulty sensors report -1, 255 or no docks at all.
_IS_VALID_READING = (
    "least(bikes, docks) >= 0 AND greatest(bikes, docks) < 255 AND bikes + docks > 0"
)
_PRIOR_CASES = 2


def _build_lagged_samples(planning: Planning, training_cutoff: datetime) -> DataFrame:
    """Pair each station's window (``now``) with the immediately preceding one (``before``)."""
    last_valid_reading = (
        f"max(struct(observed_at, bikes, docks)) FILTER (WHERE {_IS_VALID_READING})"
    )
    occupancy_df = station_occupancy(
        planning.readings,
        level="avg(bikes)",
        sound_level=f"avg(bikes) FILTER (WHERE {_IS_VALID_READING})",
        sound_lead=f"avg(bikes - docks) FILTER (WHERE {_IS_VALID_READING})",
        last_bikes=f"{last_valid_reading}.bikes",
        last_docks=f"{last_valid_reading}.docks",
    )
    role = "if(surplus > 0, 'surplus', if(deficit > 0, 'deficit', 'balanced'))"
    previous_state = "lag(now) OVER (PARTITION BY station_id ORDER BY window_start)"
    current_state = f"""struct(window_start, level, sound_level, sound_lead, last_bikes,
        last_bikes - last_docks AS last_lead, {role} AS role)"""
    samples_df = (
        with_targets(planning.located(occupancy_df), planning.settings.tiers)
        .selectExpr(*WINDOW_KEY, "station_id", f"{current_state} AS now")
        .withColumn("before", expr(previous_state))
        .filter(
            f"window_start - before.window_start = {interval_literal(planning.settings.schedule.step)}"
        )
    )
    return materialize(with_slot(samples_df, training_cutoff))


def forecast_bikes(
    planning: Planning, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual, previous and predicted mean bikes per station and forecast window."""
    samples_df = _build_lagged_samples(planning, training_cutoff).filter(
        "now.level + before.level IS NOT NULL"
    )
    drift = "now.sound_level - before.last_bikes"
    predicted = "greatest(coalesce(before.last_bikes, before.level) + effect, 0D)"
    return with_seasonal_effect(
        samples_df, drift, _PRIOR_CASES, ["station_id"]
    ).selectExpr(
        *WINDOW_KEY,
        "station_id",
        "now.level AS actual_bikes",
        "before.level AS previous_bikes",
        f"round({predicted}, {DECIMALS}) AS predicted_bikes",
    )


def predict_roles(
    planning: Planning, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual, previous and predicted role per station and forecast window.

    The prediction follows the sign of the forecast of bikes minus docks. If that is zero or null,
    the previous role is carried forward.
    """
    samples_df = _build_lagged_samples(planning, training_cutoff)
    drift = "now.sound_lead - before.last_lead"
    imbalance = f"round(before.last_lead + effect, {DECIMALS})"
    predicted = (
        f"if({imbalance} > 0, 'surplus', if({imbalance} < 0, 'deficit', before.role))"
    )
    return with_seasonal_effect(
        samples_df, drift, _PRIOR_CASES, ["station_id"]
    ).selectExpr(
        *WINDOW_KEY,
        "station_id",
        "now.role AS actual_role",
        "before.role AS previous_role",
        f"{predicted} AS predicted_role",
    )
