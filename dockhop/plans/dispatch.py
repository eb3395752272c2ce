"""Online dispatch: each taxi decides at pickup time, using only the previous window's targets."""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import (
    interval_literal,
    to_aliased_columns,
    double_literal,
    extend_schema_ddl,
)
from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY, gain
from dockhop.operators.assignment import DECISION_INPUT_COLUMNS, score_tours
from dockhop.operators.top import top_n_per_key
from dockhop.plans.planning import Planning
from dockhop.settings import Terms
from dockhop.solver.greedy import Tours

_PICKUP_ORDER = ("pickup_at", *TOUR_KEY)


def _dispatch_chunk(
    chunk: pa.Table, remaining_by_station: dict[int, int], terms: Terms
) -> pa.Table:
    """Dispatch a chunk's trips in order and return their moves, updating ``remaining_by_station``.

    Targets only decrease, so a tour that becomes unprofitable is dropped permanently.
    """
    tours = Tours.from_arrow(chunk)
    station_ids = tours.station_ids.tolist()
    remaining = np.array(
        list(map(remaining_by_station.get, station_ids, tours.targets.tolist()))
    )
    bikes = np.zeros(len(chunk), dtype=np.int64)
    pending = np.arange(len(chunk))
    while True:
        loads = np.minimum(
            remaining[tours.giver[pending]], remaining[tours.taker[pending]]
        )
        loads = np.minimum(loads, terms.capacity)
        gains = terms.price * loads - terms.vot * tours.detour[pending]
        is_profitable = (loads > 0) & (gains > 0)
        pending = pending[is_profitable]
        loads = loads[is_profitable]
        gains = gains[is_profitable]
        if not len(pending):
            remaining_by_station.update(zip(station_ids, remaining.tolist()))
            return chunk.append_column("bikes", pa.array(bikes)).filter(bikes > 0)
        num_trip_tours = np.count_nonzero(tours.trip[pending] == tours.trip[pending[0]])
        best = np.floor(gains[:num_trip_tours] * 1e9 + 0.5).argmax()
        bikes[pending[best]] = loads[best]
        remaining[[tours.giver[pending[best]], tours.taker[pending[best]]]] -= loads[
            best
        ]
        pending = pending[num_trip_tours:]


def _chunk_by_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield sorted tours in roughly batch-sized chunks that never split a trip or span windows."""
    buffered = []
    for batch in filter(len, batches):
        tours = pa.Table.from_batches([*buffered, batch])
        window_starts, trip_ids = (
            tours[name].to_numpy() for name in (*WINDOW_KEY, "trip_id")
        )
        is_new_window = window_starts[1:] != window_starts[:-1]
        last_trip_offset = (
            np.flatnonzero(is_new_window | (trip_ids[1:] != trip_ids[:-1])).max(
                initial=-1
            )
            + 1
        )
        for start, end in pairwise(
            sorted({0, *(np.flatnonzero(is_new_window) + 1), last_trip_offset})
        ):
            yield tours[start:end]
        buffered = tours[last_trip_offset:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _dispatch_partitions(tours: DataFrame, terms: Terms) -> DataFrame:
    """Return the moves for tours partitioned by window, streaming each partition in batches."""

    def dispatch_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, window_chunks in groupby(
            _chunk_by_trip(batches), key=lambda chunk: chunk["window_start"][0]
        ):
            remaining_by_station = {}
            for chunk in window_chunks:
                yield from _dispatch_chunk(
                    chunk, remaining_by_station, terms
                ).to_batches()

    schema = extend_schema_ddl(tours, "bikes bigint")
    return tours.sortWithinPartitions(*WINDOW_KEY, *_PICKUP_ORDER).mapInArrow(
        dispatch_partition, schema
    )


def _max_moves_per_window(planning: Planning) -> int:
    """Return an upper bound on moves per window: each is a full load or exhausts a station's quota."""
    quota_sums = ", ".join(
        f"sum(quota) FILTER (WHERE role = '{role}')" for role in ("surplus", "deficit")
    )
    max_moves_expr = (
        f"count(*) + least({quota_sums}) DIV {planning.settings.terms.capacity}"
    )
    window_bounds = planning.quotas.groupBy(*WINDOW_KEY).agg(
        *to_aliased_columns(moves=max_moves_expr)
    )
    return window_bounds.selectExpr("nvl(max(moves), 1)").first()[0]


def _filter_earliest_tours(tours: DataFrame, terms: Terms, max_moves: int) -> DataFrame:
    """Keep the earliest ``max_moves`` tours per window, station pair and minimum profitable load.

    Later tours can never be selected: if a trip takes a tour, the same pair and load were available
    to every earlier trip in its group, so each of those has also made a move.
    """
    break_even_load = f"nvl(floor(try_divide({double_literal(terms.vot)} * detour, {double_literal(terms.price)})), 0)"
    keyed_tours = tours.withColumn("needed", expr(break_even_load))
    group_key = [*WINDOW_KEY, "surplus_id", "deficit_id", "needed"]
    return top_n_per_key(
        keyed_tours, group_key, ["pickup_at", "trip_id"], max_moves
    ).drop("needed")


def replay_dispatch(planning: Planning) -> DataFrame:
    """Simulate online dispatch and return each move with its ``bikes``, ``detour`` and ``gain``.

    Each window starts from the previous window's pairs and targets. Trips are processed in pickup
    order, and each takes the available tour with the highest gain; ties go to lower station ids. A
    normal-sized window is dispatched in the task that finds its tours. For a skewed window, each
    task first prunes tours that can never be selected, so the stations bound how many are shuffled.
    """
    terms = planning.settings.terms
    step = interval_literal(planning.settings.schedule.step)
    lagged_lists = planning.partner_lists.withColumn(
        "window_start", expr(f"window_start + {step}")
    )
    search = planning.search_for(planning.trips, lagged_lists)

    def find_profitable_tours(trips: DataFrame) -> DataFrame:
        scored = score_tours(search.candidates(trips), terms).filter(
            "max_load_gain > 0"
        )
        return scored.select(*WINDOW_KEY, "pickup_at", *DECISION_INPUT_COLUMNS)

    normal_trips, skewed_trips = search.split()
    tour_dfs = [] if normal_trips is None else [find_profitable_tours(normal_trips)]
    if skewed_trips is not None:
        tour_dfs.append(
            search.by_window(
                _filter_earliest_tours(
                    find_profitable_tours(skewed_trips),
                    terms,
                    _max_moves_per_window(planning),
                )
            )
        )
    moves = reduce(
        DataFrame.union, (_dispatch_partitions(tours, terms) for tours in tour_dfs)
    )
    return moves.selectExpr(
        "trip_id",
        *WINDOW_KEY,
        "surplus_id",
        "deficit_id",
        "bikes",
        "detour",
        f"{gain(terms)} AS gain",
    )
