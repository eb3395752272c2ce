"""Lagrangian prices on stations and trips, which give an upper bound on a problem's gain.

Each tour is charged for the bikes it uses from its stations' targets, and each trip is valued at
its best tour net of those charges. For any station prices, the priced targets plus the trip values
are at least the gain of any plan. Good prices make this bound tight.

Each trip belongs to one district, so districts share only stations. Prices are coordinated by
consensus ADMM (Boyd et al. 2011): each district holds a share of each of its stations and computes
a local price (its bid), the mean bid becomes the consensus price, and shares shift to districts
that bid above it. Bids are computed in one task per district; prices, shares and the bound are
DataFrame aggregations.

With variable loads, each station has a second constraint, as in the single-task search. If its
target is a number of full taxi loads plus a remainder, the total by which its loads exceed that
remainder is limited to what those full loads hold beyond it. Both constraints are measured in taxi
loads.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import (
    columns,
    exact_sum,
    to_aliased_columns,
    over,
    extend_schema_ddl,
)
from dockhop.functions.tours import ROLES, gain
from dockhop.network.districts import Network
from dockhop.operators.assignment import DECISION_INPUT_COLUMNS, sort_tours
from dockhop.operators.stations import explode_by_station
from dockhop.runtime import materialize
from dockhop.settings import Terms
from dockhop.solver.greedy import Tours

BIKES = ("bikes",)
BIKES_AND_EXCESS = ("bikes", "excess")
_LIMIT_EXPRS = {"bikes": "quota / top_load", "excess": "double(quota div top_load)"}

# These are relative to a problem's top gain and were tuned on synthetic cities. They affect the
# speed of convergence, never the validity of the bound.
_INITIAL_PRICE = 0.375
_FIRST_BLUR, _LAST_BLUR = 0.125, 0.004
_SMOOTHING_DECAY = 0.9
_PENALTY_WEIGHT = 1.2
_STEPS_PER_SUBPROBLEM = 60
_MOMENTUM = 0.85


class Options(NamedTuple):
    """Profitable (tour, load) pairs. Option ``j`` uses ``use[:, j]`` of limits ``limit[:, j]``."""

    trip: np.ndarray
    gain: np.ndarray
    limit: np.ndarray
    use: np.ndarray

    @classmethod
    def of(
        cls, tours: Tours, terms: Terms, loads: range, limits: Sequence[str]
    ) -> "Options":
        """Build the options, indexing limits by type, then station. ``loads`` ends at a full taxi."""
        max_loads = np.minimum(tours.targets[tours.giver], tours.targets[tours.taker])
        gains = terms.price * np.array(loads) - terms.vot * tours.detour[:, None]
        tour_idx, load_idx = np.nonzero(
            (np.array(loads) <= max_loads[:, None]) & (gains > 0)
        )
        load, full_load = loads[0] + load_idx, loads[-1]
        limit_idx = np.array([tours.giver[tour_idx], tours.taker[tour_idx]])
        usage = np.tile(load / full_load, (2, 1))
        if "excess" in limits:
            remainder = tours.targets[limit_idx] % full_load
            usage = np.vstack(
                [
                    usage,
                    (remainder > 0)
                    * np.maximum(load - remainder, 0)
                    / (full_load - remainder),
                ]
            )
            limit_idx = np.vstack([limit_idx, limit_idx + len(tours.targets)])
        return cls(tours.trip[tour_idx], gains[tour_idx, load_idx], limit_idx, usage)


def _solve_district_prices(
    options: Options, price, share, penalty, temperatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prices at which a district's demand matches its shares, and the option weights.

    Each trip is distributed over its options by a softmax of net gain, which sharpens as the
    temperature falls. Bidding above the consensus ``price`` increases the district's effective
    share by ``penalty`` times the difference.
    """
    order = np.argsort(options.trip, kind="stable")
    trip, gains, limit_idx, usage = (
        np.ascontiguousarray(x[..., order]) for x in options
    )
    _, offsets, counts = np.unique(trip, return_index=True, return_counts=True)
    bid = prev_bid = price
    for temperature in temperatures:
        lookahead = np.maximum(bid + _MOMENTUM * (bid - prev_bid), 0)
        logits = (
            gains - np.einsum("kj,kj->j", lookahead.take(limit_idx), usage)
        ) / temperature
        max_logits = np.maximum(np.maximum.reduceat(logits, offsets), 0)
        weights = np.exp(np.maximum(logits - max_logits.repeat(counts), -50))
        weights /= (np.add.reduceat(weights, offsets) + np.exp(-max_logits)).repeat(
            counts
        )
        demand = np.bincount(limit_idx.ravel(), (usage * weights).ravel(), len(price))
        supply = share + penalty * (lookahead - price)
        curvature = (
            2 * np.maximum(np.maximum(demand, supply), 1e-3) / temperature + penalty
        )
        prev_bid = bid
        bid = np.maximum(lookahead + (demand - supply) / curvature, 0)
    return bid, weights[np.argsort(order)]


class StationPriceSolver:
    """Iterative solver for a network's station prices. Each call to ``trade`` refines them."""

    def __init__(
        self,
        network: Network,
        terms: Terms,
        least_load: int,
        limits: Sequence[str],
        size: int,
    ):
        self.keys, self.terms = network.keys, terms
        self.least_load, self.limits = least_load, limits
        keys = network.keys
        districts_df = network.districts(size, turn=0)
        tours_df = network.look_up(network.tours, districts_df, ["surplus"])
        nearest_district = f"min_by(surplus_district, struct(detour, surplus_id)) {over([*keys, 'trip_id'])}"
        tours_df = tours_df.selectExpr(
            *keys, *DECISION_INPUT_COLUMNS, f"{nearest_district} AS district"
        )
        self._tours = materialize(tours_df)

        initial_exprs = {}
        for name in limits:
            penalty = f"{_PENALTY_WEIGHT}D * sqrt(weight) * greatest({_LIMIT_EXPRS[name]}, 0.25D) / top_gain"
            initial_exprs[f"{name}_pull"] = f"if(weight < 1, {penalty}, 0D)"
            initial_exprs[f"{name}_share"] = f"weight * {_LIMIT_EXPRS[name]}"
            initial_exprs[f"{name}_price"] = (
                f"{_INITIAL_PRICE * (name == 'bikes')}D * top_gain"
            )
        self._claims = (
            explode_by_station(self._tours, *keys, "district")
            .groupBy(*keys, "district", "station_id")
            .count()
            .withColumn(
                "weight", expr(f"count / sum(count) {over([*keys, 'station_id'])}")
            )
            .join(network.stations, [*keys, "station_id"])
            .withColumns(columns(**initial_exprs))
            .drop("count", "lat", "lon")
        )
        self._terms_of_trade = self._claims.columns

    def trade(self, network: Network, iteration: int) -> DataFrame:
        """Run one consensus iteration and return one row per station with its updated prices.

        ``worth`` is the value of the station's target at those prices. ``used`` and ``earned`` are
        the bikes and the gain of its tours in the fractional solution that produced the bids.
        """
        terms = self.terms
        least_load = self.least_load
        limits = self.limits
        min_temperature = _LAST_BLUR * _SMOOTHING_DECAY**iteration
        temperatures = np.geomspace(
            4 * min_temperature if iteration else _FIRST_BLUR,
            min_temperature / 2,
            _STEPS_PER_SUBPROBLEM,
        ).clip(min_temperature)

        def compute_bids(tours: pa.Table, state: pa.Table) -> pa.Table:
            state = state.sort_by("station_id")
            full_load = state["top_load"][0].as_py()
            top_gain = state["top_gain"][0].as_py()
            district_tours = Tours.from_arrow(sort_tours(tours))
            options = Options.of(
                district_tours, terms, range(least_load, full_load + 1), limits
            )
            state_arrays = (
                np.concatenate([state[f"{name}_{field}"].to_numpy() for name in limits])
                for field in ("price", "share", "pull")
            )
            bids, weights = _solve_district_prices(
                options, *state_arrays, top_gain * temperatures
            )
            results = dict(
                zip((f"{name}_bid" for name in limits), np.split(bids, len(limits)))
            )
            for name, amounts in (
                ("used", full_load * options.use[0]),
                ("earned", options.gain),
            ):
                results[name] = np.bincount(
                    options.limit[:2].ravel(), np.tile(amounts * weights, 2)
                )
            return pa.table(dict(zip(state.column_names, state.columns)) | results)

        def group_by_district(df: DataFrame):
            partitioned_df = network.spread(network.among(df), "district")
            return partitioned_df.toDF(*partitioned_df.columns).groupBy(
                *self.keys, "district"
            )

        state_df = self._claims.select(*self._terms_of_trade)
        result_cols = (*(f"{name}_bid" for name in limits), "used", "earned")
        schema = extend_schema_ddl(
            state_df, *(f"{name} double" for name in result_cols)
        )
        bids_df = (
            group_by_district(self._tours)
            .cogroup(group_by_district(state_df))
            .applyInArrow(compute_bids, schema)
        )

        station_window = over([*self.keys, "station_id"])
        total_weight = exact_sum("sqrt(weight)", station_window)
        price_exprs = {
            f"{name}_price": f"{exact_sum(f'sqrt(weight) * {name}_bid', station_window)} / {total_weight}"
            for name in limits
        }
        share_exprs = {
            f"{x}_share": f"{x}_share + {x}_pull * ({x}_bid - {x}_price)"
            for x in limits
        }
        priced_df = bids_df.withColumns(columns(**price_exprs))
        self._claims = materialize(priced_df.withColumns(columns(**share_exprs)))

        target_value = " + ".join(
            f"{name}_price * {_LIMIT_EXPRS[name]}" for name in limits
        )
        agg_cols = to_aliased_columns(
            worth=target_value, used=exact_sum("used"), earned=exact_sum("earned")
        )
        by_station = self._claims.groupBy(
            *self.keys, "station_id", "quota", "top_load", *price_exprs
        )
        return by_station.agg(*agg_cols)

    def charged(
        self, network: Network, prices_df: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Return the tours with their best ``net`` gain at the prices, plus station ``extra_cols``.

        Net gain is piecewise linear in the load, with a breakpoint at each station's remainder, so
        the best load is a breakpoint, the minimum load or the maximum load.
        """
        lookup_cols = [
            *self.keys,
            "station_id",
            "top_load",
            *(f"{x}_price" for x in self.limits),
            *extra_cols,
        ]
        full_load = "surplus_top_load"
        candidate_loads = [str(self.least_load), "max_load"]
        remainders = {
            role: f"({role} % {full_load})" for role in ROLES if "excess" in self.limits
        }
        candidate_loads += [
            f"least(greatest({x}, {self.least_load}), max_load)"
            for x in remainders.values()
        ]

        def net_gain_expr(load: str) -> str:
            charges = [f"{role}_bikes_price * {load} / {full_load}" for role in ROLES]
            for role, remainder in remainders.items():
                excess = f"sign({remainder}) * greatest({load} - {remainder}, 0) / ({full_load} - {remainder})"
                charges.append(f"{role}_excess_price * {excess}")
            return " - ".join([gain(self.terms, load), *charges])

        tours_df = network.look_up(network.tours, prices_df.select(*lookup_cols))
        return tours_df.withColumn(
            "net", expr(f"greatest({', '.join(map(net_gain_expr, candidate_loads))})")
        )

    def upper_bounds(self, network: Network, prices_df: DataFrame) -> DataFrame:
        """Return each problem's ``upper_bound`` at the prices, recomputed from all its tours."""
        by_trip = self.charged(network, prices_df).groupBy(*self.keys, "trip_id")
        trip_values_df = by_trip.agg(
            *to_aliased_columns(worth="greatest(max(net), 0)")
        ).drop("trip_id")
        all_values_df = trip_values_df.union(prices_df.select(*self.keys, "worth"))
        return all_values_df.groupBy(*self.keys).agg(
            *to_aliased_columns(upper_bound=exact_sum("worth"))
        )
