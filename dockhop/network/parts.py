"""Prune a window's tours and split them into independent components, preserving the optimum."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import (
    columns,
    to_aliased_columns,
    over,
    extend_schema_ddl,
)
from dockhop.functions.graph import find_component_roots
from dockhop.functions.tours import ROLES, WINDOW_KEY
from dockhop.operators.assignment import score_tours
from dockhop.runtime import ROWS_PER_TASK, get_tuning_value, materialize
from dockhop.settings import Terms

# Merge fan-in: the number of spanning forests combined by one task at the next level.
_FORESTS_PER_MERGE = 8


def filter_profitable_tours(
    tours_df: DataFrame, terms: Terms, least_load: int
) -> DataFrame:
    """Return the tours with a positive gain, adding ``max_load`` and ``max_load_gain``.

    Targets are rounded down to a multiple of ``least_load``.
    """
    rounded_targets = columns(
        **{role: f"{role} - {role} % {least_load}" for role in ROLES}
    )
    scored_df = score_tours(tours_df.withColumns(rounded_targets), terms).drop(
        "full_load_gain"
    )
    return scored_df.filter(f"max_load >= {least_load} AND max_load_gain > 0")


def drop_dominated_tours(
    tours_df: DataFrame, least_load: int, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Drop tours for which a trip with a shorter detour on the same station pair is always free.

    Among trips whose tours start at the same set of stations, no more can be assigned than those
    stations have loads to supply. If that many rank ahead of a tour on its station pair, any plan
    using the tour leaves one of them unassigned and could use it instead at no loss. The same holds
    for the deficit side. This also caps duplicate trips at the number that could be used.
    """
    pair_key = [*keys, "surplus_id", "deficit_id"]
    detour_order = "ORDER BY detour, trip_id"
    annotated_df = tours_df
    for role in ROLES:
        station_set = f"sort_array(collect_set(struct({role}_id, {role} div {least_load} AS loads)))"
        group_id = f"min(trip_id) {over([*keys, 'reach'])} AS {role}_kind"
        total_loads = (
            f"aggregate(reach.loads, 0L, (sum, more) -> sum + more) AS {role}_loads"
        )
        trips_df = tours_df.groupBy(*keys, "trip_id").agg(
            *to_aliased_columns(reach=station_set)
        )
        annotated_df = annotated_df.join(
            trips_df.selectExpr(*keys, "trip_id", group_id, total_loads),
            [*keys, "trip_id"],
        )
    at_capacity = (
        f"row_number() {over([*pair_key, f'{x}_kind'], detour_order)} >= {x}_loads"
        for x in ROLES
    )
    preceding_window = over(
        pair_key, f"{detour_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        annotated_df.repartition(*pair_key)
        .withColumn("enough", expr(" OR ".join(at_capacity)))
        .withColumn("dominated", expr(f"bool_or(enough) {preceding_window}"))
        .filter("dominated IS NOT TRUE")
        .select(*tours_df.columns)
    )


def _spanning_forest(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    key_table = links.drop_columns(["node", "root", "share"]).take(
        np.zeros(len(nodes), np.int64)
    )
    return key_table.append_column("node", pa.array(nodes)).append_column(
        "root", pa.array(roots)
    )


def connected_components(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, label each ``node`` with the smallest node in its component as ``root``.

    ``links`` holds the edges between ``node`` and ``root``. Each task reduces its partition of a
    key's edges to a spanning forest, and forests are merged level by level (Lattanzi et al. 2011).
    A task therefore holds at most its own partition, or a few edges per node.
    """
    links = materialize(links.select(*keys, "node", "root").distinct())
    (max_links,) = links.groupBy(*keys).count().selectExpr("nvl(max(count), 1)").first()
    num_buckets = math.ceil(
        max_links / get_tuning_value(links.sparkSession, ROWS_PER_TASK)
    )
    schema = extend_schema_ddl(links)
    while True:
        bucketed_df = links.withColumn(
            "share", expr(f"pmod(xxhash64(node), {num_buckets})")
        )
        links = bucketed_df.groupBy(*keys, "share").applyInArrow(
            _spanning_forest, schema
        )
        if num_buckets == 1:
            return links
        num_buckets = math.ceil(num_buckets / _FORESTS_PER_MERGE)


def with_component_ids(
    tours_df: DataFrame, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Add a component id, ``part``, to profitable tours.

    Components share no trip and no capacity-constrained station. A station is unconstrained if it
    can serve all its tours at once. Constrained stations are linked by the trips they share, and
    each component is identified by its smallest station id.
    """
    constrained_exprs = {
        f"scarce_{role}": f"if(sum(max_load) {over([*keys, f'{role}_id'])} > {role}, {role}_id, NULL)"
        for role in ROLES
    }
    trip_window = over([*keys, "trip_id"])
    node_expr = f"nvl(min(least({', '.join(constrained_exprs)})) {trip_window}, min(surplus_id) {trip_window})"
    annotated_df = materialize(
        tours_df.withColumns(columns(**constrained_exprs)).withColumn(
            "node", expr(node_expr)
        )
    )
    links = annotated_df.selectExpr(
        *keys, "node", f"explode(array({', '.join(constrained_exprs)})) AS root"
    )
    labelled_df = annotated_df.join(
        connected_components(links.filter("root != node"), keys),
        [*keys, "node"],
        "left",
    )
    return labelled_df.selectExpr(*tours_df.columns, "nvl(root, node) AS part")
