"""Sequential planning with carryover, so that bikes already moved are not moved again.

Recorded readings never reflect planned moves, so independent windows address the same imbalance
every hour. Here, a station's net moves in the last ``memory`` windows are subtracted from its target.

This makes each window depend on the previous ones. To preserve parallelism, the schedule is split
into blocks, which are first planned concurrently assuming no carryover. Blocks whose actual
carryover differs from the assumed one are replanned until a fixed point is reached. The first block
is correct after one pass, the second after two, and so on, so the result is identical to a
sequential run. In practice, differences die out within a block and two or three passes suffice.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dockhop.functions.expressions import (
    timestamp_literal,
    interval_literal,
    to_aliased_columns,
)
from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY, gain
from dockhop.operators.assignment import sort_tours
from dockhop.plans.planning import Planning
from dockhop.runtime import ROWS_PER_TASK, get_tuning_value, materialize
from dockhop.settings import Terms
from dockhop.solver.greedy import Tours, greedy_assign

# The number of windows for which a move still counts against a target.
LOOKBACK_WINDOWS = 2
# Preferred minimum block size as a multiple of the lookback, so carryover errors die out in a block.
_WARMUP_FACTOR = 8

_CARRYOVER_COLUMNS = ("window_no", "surplus_id", "deficit_id", "bikes")


def _apply_carryover(tours: Tours, recent_moves: pa.Table) -> Tours:
    """Subtract each station's net moves from its target if they are in the direction it now needs."""
    net_outflow = dict.fromkeys(tours.station_ids.tolist(), 0)
    for surplus_id, deficit_id, bikes in zip(
        *(recent_moves[name].to_pylist() for name in _CARRYOVER_COLUMNS[1:])
    ):
        net_outflow[surplus_id] = net_outflow.get(surplus_id, 0) + bikes
        net_outflow[deficit_id] = net_outflow.get(deficit_id, 0) - bikes
    fulfilled = np.array(
        [net_outflow[station_id] for station_id in tours.station_ids.tolist()]
    )
    fulfilled[np.unique(tours.taker)] *= -1
    return tours._replace(targets=tours.targets - fulfilled.clip(0, tours.targets))


def _plan_blocks(
    tours: DataFrame, carryover: DataFrame, terms: Terms, memory: int
) -> DataFrame:
    def plan_block(block: pa.Table, block_carryover: pa.Table) -> pa.Table:
        recent_moves = block_carryover.select(_CARRYOVER_COLUMNS)
        results = []
        block = block.sort_by("window_no")
        windows = np.unique(
            block["window_no"].to_numpy(), return_index=True, return_counts=True
        )
        for window_no, offset, length in zip(*windows):
            window_tours = sort_tours(block.slice(offset, length))
            recent_moves = recent_moves.filter(
                pc.greater_equal(recent_moves["window_no"], window_no - memory)
            )
            problem = _apply_carryover(Tours.from_arrow(window_tours), recent_moves)
            bikes = greedy_assign(problem, terms, least_load=1)
            moves = (
                window_tours.append_column(
                    "open_surplus", pa.array(problem.targets[problem.giver])
                )
                .append_column("open_deficit", pa.array(problem.targets[problem.taker]))
                .append_column("bikes", pa.array(bikes))
                .filter(bikes > 0)
            )
            results.append(moves)
            recent_moves = pa.concat_tables(
                [
                    recent_moves,
                    moves.select(_CARRYOVER_COLUMNS).cast(recent_moves.schema),
                ]
            )
        return pa.concat_tables(results) if results else pa.table({})

    input_fields = (f"{name} {dtype}" for name, dtype in tours.dtypes)
    schema = ", ".join(
        [*input_fields, "open_surplus bigint", "open_deficit bigint", "bikes bigint"]
    )
    blocks = tours.groupBy("block").cogroup(carryover.groupBy("block"))
    return blocks.applyInArrow(plan_block, schema)


def _choose_block_size(tours: DataFrame, memory: int) -> int:
    """Choose the windows per block, aiming to use all cores and fit each block in one task."""
    spark = tours.sparkSession
    tour_counts = tours.groupBy("window_no").count()
    num_windows, max_tours = tour_counts.selectExpr(
        "count(*)", "nvl(max(count), 1)"
    ).first()
    preferred_size = max(
        math.ceil(num_windows / spark.sparkContext.defaultParallelism),
        _WARMUP_FACTOR * memory,
    )
    return max(
        min(preferred_size, get_tuning_value(spark, ROWS_PER_TASK) // max_tours),
        memory,
        1,
    )


def plan_with_carryover(
    planning: Planning,
    memory: int = LOOKBACK_WINDOWS,
    windows_per_block: int | None = None,
) -> DataFrame:
    """Return the tours selected by greedy assignment with variable loads, after applying carryover.

    ``memory`` is the lookback in windows. ``surplus`` and ``deficit`` are the recorded targets;
    ``open_surplus`` and ``open_deficit`` are what remained of them at the start of the window. Each
    task holds one block of shortlists. The block size does not affect the result, and is derived
    from the tours unless specified.
    """
    if not 0 <= memory <= (memory if windows_per_block is None else windows_per_block):
        raise ValueError(
            "memory must be between 0 and the number of windows in a block"
        )
    schedule = planning.settings.schedule
    terms = planning.settings.terms
    window_no_expr = f"(window_start - {timestamp_literal(schedule.first)}) DIV {interval_literal(schedule.step)}"
    tours = materialize(planning.tours(f"{window_no_expr} AS window_no"))
    block_size = windows_per_block or _choose_block_size(tours, memory)
    tours = tours.selectExpr("*", f"window_no DIV {block_size} AS block")

    def get_carryover(moves: DataFrame) -> DataFrame:
        trailing_moves = moves.filter(
            f"window_no + {memory} >= (block + 1) * {block_size}"
        )
        return trailing_moves.selectExpr("block + 1 AS block", *_CARRYOVER_COLUMNS)

    assumed = planning.spark.range(0).selectExpr(
        *(f"id AS {c}" for c in ("block", *_CARRYOVER_COLUMNS))
    )
    passes = [materialize(_plan_blocks(tours, assumed, terms, memory))]
    actual = materialize(get_carryover(passes[0]))
    while True:
        differences = actual.exceptAll(assumed).union(assumed.exceptAll(actual))
        stale_blocks = materialize(differences.select("block").distinct())
        if stale_blocks.isEmpty():
            break
        replanned = _plan_blocks(
            tours.join(stale_blocks, "block", "left_semi"), actual, terms, memory
        )
        passes.append(materialize(replanned))
        unchanged = actual.join(
            stale_blocks.selectExpr("block + 1 AS block"), "block", "left_anti"
        )
        assumed = actual
        actual = materialize(unchanged.union(get_carryover(passes[-1])))

    numbered_passes = (
        df.selectExpr("*", f"{pass_no} AS pass") for pass_no, df in enumerate(passes)
    )
    all_passes = reduce(DataFrame.unionByName, numbered_passes)
    moves = all_passes.join(
        all_passes.groupBy("block").agg(*to_aliased_columns(last="max(pass)")), "block"
    )
    target_columns = ("surplus", "deficit", "open_surplus", "open_deficit")
    decision_columns = ("bikes", "detour", f"{gain(terms)} AS gain")
    return moves.filter("pass = last").selectExpr(
        *WINDOW_KEY, *TOUR_KEY, *target_columns, *decision_columns
    )
