"""Identify surplus and deficit stations from status readings, and pair nearby ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import columns, to_aliased_columns, double_literal
from dockhop.functions.geo import DEFICIT, STATION, SURPLUS, in_area, miles_between
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators.grid import Grid
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.settings import TIERS, Area

Tiers = Sequence[tuple[float, int]]

# Marks an operational station in a reading's free-text state column.
ACTIVE_STATE = "Active"

_FILL_RATIO_EXPR = "CASE WHEN max_bikes > max_docks THEN pct_bikes WHEN max_docks > max_bikes THEN pct_docks END"


def filter_area(stations: DataFrame, area: Area) -> DataFrame:
    """Keep stations inside the area, boundary included. Those without coordinates are dropped."""
    return stations.filter(in_area(STATION, area))


def is_active(exact: bool = False) -> str:
    """Return a SQL predicate for ``state`` containing ``Active``, or equalling it if ``exact``.

    The default substring match also accepts ``Not Active``.
    """
    return (
        f"state = '{ACTIVE_STATE}'" if exact else f"contains(state, '{ACTIVE_STATE}')"
    )


def filter_active(status: DataFrame, exact: bool = False) -> DataFrame:
    """Keep the readings that satisfy ``is_active``."""
    return status.filter(is_active(exact))


def locate_status(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` to each reading. Readings from unknown stations are dropped."""
    coordinates = stations.select("station_id", *STATION)
    size_bytes = estimate_size_bytes(coordinates)
    return lookup_join(status, coordinates, ["station_id"], size_bytes, ["observed_at"])


def station_occupancy(
    readings: DataFrame, keys: Sequence[str] = WINDOW_KEY, **extra_aggs: str
) -> DataFrame:
    """Aggregate bike and dock counts per station and window. Also supports streaming input.

    ``pct_bikes`` and ``pct_docks`` divide the maximum count by the station's mean size, so both can
    exceed one half and either can exceed 1; a mean size of 0 makes them null. Every aggregate is
    partially computed before the shuffle, so a station with many readings causes no skew.
    ``extra_aggs`` adds aggregates to the same pass.
    """
    aggs = to_aliased_columns(
        readings="count(*)",
        min_bikes="min(bikes)",
        max_bikes="max(bikes)",
        min_docks="min(docks)",
        max_docks="max(docks)",
        mean_size="avg(bikes + docks)",
        **extra_aggs,
    )
    return with_fill_ratios(readings.groupBy(*keys, "station_id").agg(*aggs))


def with_fill_ratios(totals: DataFrame) -> DataFrame:
    """Add ``pct_bikes`` and ``pct_docks``: each maximum count divided by ``mean_size``."""
    return totals.withColumns(
        columns(
            pct_bikes="try_divide(max_bikes, mean_size)",
            pct_docks="try_divide(max_docks, mean_size)",
        )
    )


def imbalanced_stations(occupancy: DataFrame, tiers: Tiers = TIERS) -> DataFrame:
    """Keep stations whose strictly larger fill ratio, bikes or docks, exceeds the lowest tier."""
    return occupancy.filter(f"{_FILL_RATIO_EXPR} > {double_literal(min(tiers)[0])}")


def with_targets(occupancy: DataFrame, tiers: Tiers = TIERS) -> DataFrame:
    """Add the bikes to remove (``surplus``) and to deliver (``deficit``); both are 0 if balanced.

    The percentage uses decimal arithmetic and rounds half away from zero: 33% of 50 is 17.
    """
    tier_cases = " ".join(
        f"WHEN {_FILL_RATIO_EXPR} > {double_literal(ratio)} THEN {int(percent)}"
        for ratio, percent in sorted(tiers, reverse=True)
    )
    to_move_expr = f"bigint(round(greatest(max_bikes, max_docks) * CASE {tier_cases} ELSE 0 END * 0.01BD))"
    return (
        occupancy.withColumn("to_move", expr(to_move_expr))
        .withColumns(
            columns(
                surplus="if(max_bikes > max_docks, to_move, 0L)",
                deficit="if(max_docks > max_bikes, to_move, 0L)",
            )
        )
        .drop("to_move")
    )


def station_targets(occupancy: DataFrame, tiers: Tiers = TIERS) -> DataFrame:
    """Return the imbalanced stations with their targets, including targets that round to 0."""
    return with_targets(imbalanced_stations(occupancy, tiers), tiers)


def station_roles(targets: DataFrame) -> DataFrame:
    """Return the stations that have bikes to move, with their ``role`` and ``target``."""
    return targets.filter("surplus > 0 OR deficit > 0").withColumns(
        columns(
            role="if(surplus > 0, 'surplus', 'deficit')", target="surplus + deficit"
        )
    )


def station_pairs(
    targets: DataFrame,
    grid: Grid,
    max_miles: float | str,
    keys: Sequence[str] = WINDOW_KEY,
) -> DataFrame:
    """Pair each surplus station with every deficit station in its window within ``max_miles``.

    Only stations in neighbouring grid cells are joined. ``max_miles`` may name a column of
    ``targets``. The surplus station's ``cell`` is kept so ``partner_lists`` needs no extra shuffle.
    """

    def select_role(role: str, *extra_exprs: str) -> DataFrame:
        aliased_cols = (
            f"station_id AS {role}_id",
            f"lat AS {role}_lat",
            f"lon AS {role}_lon",
        )
        return targets.filter(f"{role} > 0").selectExpr(
            *keys, role, *aliased_cols, *extra_exprs, *grid.carried
        )

    surplus_stations = grid.place(
        select_role("surplus", f"{double_literal(max_miles)} AS radius"), SURPLUS
    )
    deficit_stations = grid.around(
        select_role("deficit", f"{double_literal(max_miles)} AS reach"),
        DEFICIT,
        "reach",
    )
    return (
        surplus_stations.join(deficit_stations, [*keys, "cell"])
        .selectExpr(
            "* EXCEPT (reach)", f"{miles_between(SURPLUS, DEFICIT)} AS distance"
        )
        .filter("distance <= radius")
        .drop("radius")
    )


def partner_lists(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect pairs into one row per surplus station, with an array of its ``partners``.

    The array's length is bounded by the number of stations within the pair radius. ``extra_cols``
    names additional columns that vary per pair.
    """
    pair_cols = ("deficit_id", "deficit", *DEFICIT, "distance", *extra_cols)
    station_cols = [name for name in pairs.columns if name not in pair_cols]
    aggs = to_aliased_columns(partners=f"collect_list(struct({', '.join(pair_cols)}))")
    return pairs.groupBy(*station_cols).agg(*aggs).drop("cell")


def listed_pairs(lists: DataFrame) -> DataFrame:
    """Explode the output of ``partner_lists`` back into one row per pair."""
    return lists.selectExpr("* EXCEPT (partners)", "inline(partners)")


def explode_by_station(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each pair or tour into one row per ``role``, with ``station_id`` and ``quota``."""
    exploded = df.selectExpr("*", "explode(array(true, false)) AS gives")
    return exploded.selectExpr(
        *keep_cols,
        "if(gives, surplus_id, deficit_id) AS station_id",
        "if(gives, 'surplus', 'deficit') AS role",
        "if(gives, surplus, deficit) AS quota",
    )


def station_quotas(pairs: DataFrame, keys: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Return one row per paired station with its ``role``, ``quota`` and count of ``partners``."""
    pair_stations = explode_by_station(pairs, *keys)
    return pair_stations.groupBy(*keys, "station_id", "role", "quota").agg(
        *to_aliased_columns(partners="count(*)")
    )


def with_station_names(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``surplus_name`` and ``deficit_name``, which are omitted during planning."""
    for role in ("surplus", "deficit"):
        names = stations.selectExpr(f"station_id AS {role}_id", f"label AS {role}_name")
        pairs = pairs.join(names, f"{role}_id")
    return pairs
