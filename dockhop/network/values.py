"""Dual values (shadow prices) of trips and station targets, used to find a plan's bottlenecks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockhop.functions.expressions import exact_sum, to_aliased_columns, double_literal
from dockhop.functions.tours import WINDOW_KEY, gain
from dockhop.network.districts import MAX_DISTRICT_STATIONS, Network, solve_until_proven
from dockhop.network.parts import filter_profitable_tours
from dockhop.network.prices import BIKES, StationPriceSolver, Options
from dockhop.operators.assignment import DECISION_INPUT_COLUMNS, sort_tours, score_tours
from dockhop.runtime import materialize
from dockhop.settings import Terms
from dockhop.solver.greedy import Tours
from dockhop.solver.relaxation import LPRelaxation


def _solve_window_dual(table: pa.Table, terms: Terms) -> pa.Table:
    """Return the station duals of the LP relaxation for a window that fits in one task."""
    tours = Tours.from_arrow(sort_tours(table))
    num_stations = len(tours.targets)
    max_load = min(terms.capacity, tours.targets.max())
    options = Options.of(tours, terms, range(1, max_load + 1), BIKES)
    limits = np.append(tours.targets / max_load, np.ones(tours.trip.max() + 1))
    resource_indices = np.vstack([options.limit, num_stations + options.trip])
    usage = np.vstack([options.use, np.ones(len(options.trip))])
    tightest_row = np.argmin([limits[np.unique(row)].sum() for row in resource_indices])
    relaxation = LPRelaxation(
        options.gain, resource_indices, usage, limits, tightest_row
    )
    relaxation.solve(floor=0)
    # Reduced cost of each target's slack variable; infinite if the target already has slack.
    slack_costs = relaxation.regret[len(options.gain) :][:num_stations]
    unit_values = np.where(np.isfinite(slack_costs), slack_costs.clip(0), 0) / max_load
    result = table.select(list(WINDOW_KEY)).take(np.zeros(num_stations, np.int64))
    result = result.append_column("station_id", pa.array(tours.station_ids))
    return result.append_column("unit_value", pa.array(unit_values))


def _compute_station_values(
    network: Network, terms: Terms, tolerance: float, district_size: int
) -> DataFrame:
    price_solver = None

    def solve_directly(subnetwork: Network) -> DataFrame:
        windows = subnetwork.spread(
            subnetwork.tours.select(*WINDOW_KEY, *DECISION_INPUT_COLUMNS)
        ).groupBy(*WINDOW_KEY)
        schema = "window_start timestamp_ntz, station_id bigint, unit_value double"
        return windows.applyInArrow(
            lambda table: _solve_window_dual(table, terms), schema
        )

    def update_prices(
        subnetwork: Network, district_size: int, round_no: int
    ) -> tuple[DataFrame, DataFrame]:
        """Run one pricing round and return the station values and the converged windows.

        By weak duality, the gain of a fractional plan that respects every station's quota is a
        lower bound on the total value.
        """
        nonlocal price_solver
        price_solver = price_solver or StationPriceSolver(
            subnetwork, terms, 1, BIKES, district_size
        )
        prices = materialize(price_solver.trade(subnetwork, round_no))
        feasible_gain = exact_sum("earned * (quota / greatest(used, quota) - 0.5D)")
        lower_bounds = prices.groupBy(*WINDOW_KEY).agg(
            *to_aliased_columns(reached=feasible_gain)
        )
        bounds = price_solver.upper_bounds(subnetwork, prices).join(
            lower_bounds, list(WINDOW_KEY)
        )
        converged = materialize(
            bounds.filter(f"upper_bound <= {double_literal(1 + tolerance)} * reached")
        )
        value_per_bike = "bikes_price / top_load AS unit_value"
        return prices.selectExpr(*WINDOW_KEY, "station_id", value_per_bike), converged

    return materialize(
        solve_until_proven(network, district_size, solve_directly, update_prices)
    )


def bottleneck_values(
    tours: DataFrame,
    quotas: DataFrame,
    terms: Terms,
    tolerance: float = 0.02,
    district_stations: int = 2 * MAX_DISTRICT_STATIONS,
) -> DataFrame:
    """Compute a ``unit_value`` for each trip in ``tours`` and per bike of each station's ``quota``.

    The values are dual feasible: for every tour and load, the combined value of the trip and bikes
    is at least the tour's gain. A window's sum of ``quota * unit_value`` is therefore an upper
    bound on the gain of any plan. That sum is minimal for windows with up to ``district_stations``
    stations, and otherwise guaranteed to be within ``tolerance`` of the minimum. A high value
    indicates a bottleneck; 0 indicates a non-binding constraint.

    ``tours`` must include the coordinates of both stations and is read twice.
    """
    network = Network.of(
        filter_profitable_tours(tours, terms, least_load=1), WINDOW_KEY
    )
    station_values = _compute_station_values(
        network, terms, tolerance, district_stations
    )
    stations = quotas.join(
        station_values, [*WINDOW_KEY, "station_id"], "left"
    ).selectExpr(
        *WINDOW_KEY,
        "role",
        "station_id AS resource_id",
        "quota",
        "nvl(unit_value, 0D) AS unit_value",
    )
    value_per_bike = "(nvl(surplus_unit_value, 0) + nvl(deficit_unit_value, 0))"
    residual_gains = ", ".join(
        f"{gain(terms, load)} - {load} * {value_per_bike}" for load in ("1", "max_load")
    )
    trips = (
        network.look_up(score_tours(tours, terms), station_values, how="left")
        .groupBy(*WINDOW_KEY, "trip_id")
        .agg(*to_aliased_columns(unit_value=f"max(greatest(0D, {residual_gains}))"))
    )
    return stations.union(
        trips.selectExpr(*WINDOW_KEY, "'trip'", "trip_id", "1L", "unit_value")
    )
