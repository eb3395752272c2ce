"""Deterministic, scalable k-means.

Points are first aggregated into a bounded number of grid cells, each represented by a weighted
mean. Seeded restarts run on that summary in parallel tasks, and the best run provides the initial
centres. Lloyd's iterations over all points then refine them until the cost converges. Each
iteration is one aggregation, and good initial centres keep the iteration count low.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import to_aliased_columns, double_literal
from dockhop.runtime import materialize

MAX_CELLS = 20_000
_CELLS_PER_CENTRE = 50
_NUM_TASKS = 8
_RESTARTS_PER_TASK = 6
# Stop once an iteration reduces the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


def _weighted_mean(column: str, weight: str) -> str:
    """Return a SQL weighted mean that is exact when all values are equal."""
    return f"if(min({column}) = max({column}), min({column}), sum({column} * {weight}) / sum({weight}))"


def _aggregate_to_grid(points_df: DataFrame, features: Sequence[str], cell_size: float):
    """Return the grid cells, their count, and the largest range of any feature within a cell."""
    cell_key = [expr(f"floor({x} / {double_literal(cell_size)})") for x in features]
    mean_exprs = {x: _weighted_mean(x, "weight") for x in features}
    spread = f"greatest(0D, {', '.join(f'max({x}) - min({x})' for x in features)})"
    cells_df = points_df.groupBy(*cell_key).agg(
        *to_aliased_columns(**mean_exprs, weight="sum(weight)", spread=spread)
    )
    cells_df = materialize(cells_df.select(*features, "weight", "spread"))
    num_cells, max_spread = cells_df.selectExpr("count(*)", "max(spread)").first()
    return cells_df, num_cells, max_spread


def _build_bounded_grid(
    points_df: DataFrame, features: Sequence[str], k: int, cell_size: float
) -> DataFrame:
    """Build a grid fine enough to separate the points, with at most ``MAX_CELLS`` cells."""
    points_df = points_df.selectExpr(*features, "1L AS weight")
    min_cell_size = cell_size * 1e-12
    cells_df, num_cells, max_spread = _aggregate_to_grid(points_df, features, cell_size)
    while (
        max_spread and num_cells < _CELLS_PER_CENTRE * k and cell_size > min_cell_size
    ):
        cell_size = max(max_spread / 4, min_cell_size)
        cells_df, num_cells, max_spread = _aggregate_to_grid(
            points_df, features, cell_size
        )
    while num_cells > MAX_CELLS:
        cell_size *= 2
        cells_df, num_cells, _ = _aggregate_to_grid(cells_df, features, cell_size)
    return cells_df.drop("spread")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (axis[:, None] - centre) ** 2 for axis, centre in zip(points.T, centres.T)
    )


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
):
    """Run greedy k-means++ seeding (Arthur and Vassilvitskii, 2007), then Lloyd's iterations."""
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    min_distances = _squared_distances(points, centres)[:, 0]
    while len(centres) < k and min_distances.any():
        sampling_weights = weights * min_distances
        candidates = points[
            rng.choice(len(points), 5, p=sampling_weights / sampling_weights.sum())
        ]
        new_distances = np.minimum(
            _squared_distances(points, candidates), min_distances[:, None]
        )
        best_idx = (weights @ new_distances).argmin()
        centres, min_distances = (
            np.vstack([centres, candidates[best_idx]]),
            new_distances[:, best_idx],
        )

    cost = np.inf
    while True:
        distances = _squared_distances(points, centres)
        labels, prev_cost, cost = (
            distances.argmin(axis=1),
            cost,
            weights @ distances.min(axis=1),
        )
        if cost >= prev_cost * (1 - 1e-4):
            return cost, centres
        cluster_weights = np.bincount(labels, weights, len(centres))
        sums = np.column_stack(
            [np.bincount(labels, weights * x, len(centres)) for x in points.T]
        )
        centres[cluster_weights > 0] = (
            sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
        )


def _find_initial_centres(
    points_df: DataFrame, features: Sequence[str], k: int, cell_size: float
):
    def run_restarts(cells: pa.Table) -> pa.Table:
        coords = np.column_stack([cells[x].to_numpy() for x in features])
        order = np.lexsort(np.vstack([coords.T, coords.astype(np.float32).T]))
        coords, weights = coords[order], cells["weight"].to_numpy()[order].astype(float)
        seed = cells["seed"][0].as_py()
        rng = np.random.default_rng(seed)
        runs = (_run_kmeans(coords, weights, k, rng) for _ in range(_RESTARTS_PER_TASK))
        cost, centres = min(runs, key=lambda run: np.float32(run[0]))
        return pa.table(
            {"cost": [np.float32(cost)], "seed": [seed], "centres": [centres.tolist()]}
        )

    best_run = (
        _build_bounded_grid(points_df, features, k, cell_size)
        .withColumn("seed", expr(f"explode(sequence(1L, {_NUM_TASKS}L))"))
        .repartition(2 * _NUM_TASKS, "seed")
        .groupBy("seed")
        .applyInArrow(
            run_restarts, "cost float, seed bigint, centres array<array<double>>"
        )
        .orderBy("cost", "seed")
        .first()
    )
    return sorted(best_run["centres"]) if best_run else []


def find_centres(
    points_df: DataFrame, features: Sequence[str], k: int, cell_size: float
) -> list[list[float]]:
    """Return ``k`` centres in ascending order, or one per distinct point if there are fewer.

    ``cell_size`` is the initial grid resolution, a distance too small to affect seeding; it adapts
    to the data. ``points_df`` is scanned several times and should be materialized.
    """
    next_centres = centres = _find_initial_centres(points_df, features, k, cell_size)
    agg_cols = to_aliased_columns(
        cost="sum(distance)", **{x: _weighted_mean(x, "1") for x in features}
    )
    cost = np.inf
    while next_centres:
        assigned_df = points_df.selectExpr(
            *features,
            f"inline(array({_nearest_centre_struct(features, next_centres)}))",
        )
        clusters = assigned_df.groupBy("place").agg(*agg_cols).collect()
        if len(clusters) < len(next_centres):
            break
        prev_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        centres = next_centres
        next_centres = sorted([cluster[x] for x in features] for cluster in clusters)
        if cost >= prev_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
    return centres


def squared_distance(features: Sequence[str], centre: Sequence[float | str]) -> str:
    """Return SQL for the squared Euclidean distance from the features to literals or columns."""
    return " + ".join(
        f"pow({x} - {double_literal(c)}, 2)" for x, c in zip(features, centre)
    )


def _nearest_centre_struct(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> str:
    candidates = (
        f"struct({squared_distance(features, centre)} AS distance, {index} AS place)"
        for index, centre in enumerate(centres, start=1)
    )
    return f"array_min(array({', '.join(candidates)}))"


def nearest_centre_index(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> str:
    """Return SQL for the 1-based index of the nearest centre; ties go to the lowest index."""
    return (
        f"{_nearest_centre_struct(features, centres)}.place" if centres else "int(NULL)"
    )
