"""Filter tours to those that rank among the shortest detours at either of their stations.

A window's shortlist is bounded by ``depth`` tours per station, regardless of its trip count. This
bound lets every downstream step process a window as one small group.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, least, lit

from dockhop.functions.expressions import columns, to_aliased_columns, double_literal
from dockhop.functions.tours import (
    RESOLUTION,
    ROLES,
    TOUR_KEY,
    TOUR_ORDER,
    WINDOW_KEY,
    to_fixed_point,
)
from dockhop.operators.skew import (
    count_below,
    lookup_join,
    estimate_size_bytes,
    rank_rows,
)
from dockhop.operators.stations import explode_by_station, listed_pairs
from dockhop.operators.top import top_n_per_key
from dockhop.operators.tours import (
    TourSearch,
    in_hash_sample,
    in_share,
    per_share_columns,
)
from dockhop.runtime import materialize

# Precomputing cutoffs pays off once the average window has this many trips per shortlist slot.
# The higher threshold applies when ranks beyond the depth then need an extra counting pass.
_DENSITY_THRESHOLD = 3.5
_FULL_RANK_DENSITY_THRESHOLD = 10
# Bins of the detour histogram per factor of e; finer bins give tighter cutoffs.
_NUM_BINS = 3


def _rank_expr(*partition_cols: str, share: int | None = None) -> str:
    """Return SQL for a tour's rank in its partition, optionally within one share of the trips."""
    order_by = ", ".join(term for term in TOUR_ORDER if term not in partition_cols)
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by}"
    if share is None:
        return f"row_number() OVER ({window_spec})"
    return f"count_if({in_share(share)}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"


def _filter_top_tours_by_share(
    tours: DataFrame, depth: int, keys: Sequence[str], shares: Sequence[int]
) -> DataFrame:
    """Return one row per tour and share in which the tour ranks within ``depth``.

    Adding trips can only worsen a tour's rank, so it qualifies for a contiguous range of shares,
    starting at the smallest one that contains its trip.
    """
    for role in ROLES:
        station_key = (*keys, f"{role}_id")
        sort_cols = (expr(term) for term in TOUR_ORDER if term not in station_key)
        cases = (
            f"WHEN {_rank_expr(*station_key, share=share)} <= {depth} THEN {share}"
            for share in reversed(shares)
        )
        # Sort first so that the per-share predicate columns do not widen the rows being sorted.
        sorted_tours = tours.sortWithinPartitions(*station_key, *sort_cols)
        tours = sorted_tours.selectExpr(
            "*", f"CASE {' '.join(cases)} END AS last_{role}_share"
        )
    max_share = "greatest(last_surplus_share, last_deficit_share)"
    return (
        tours.filter(in_share(max_share))
        .withColumn("share_pct", explode(lit(list(shares))))
        .filter(f"{in_share('share_pct')} AND share_pct <= {max_share}")
        .drop("last_surplus_share", "last_deficit_share")
    )


def filter_top_tours(
    tours: DataFrame,
    depth: int,
    keys: Sequence[str] = WINDOW_KEY,
    shares: Sequence[int] = (),
) -> DataFrame:
    """Rank the given tours at both stations and keep those within ``depth`` at either.

    A station's tours are sorted in one task, so their number must already be bounded. With
    ascending ``shares``, the same two sorts rank them within each share, and the result has no rank
    columns but one row per ``share_pct`` that the tour qualifies for.
    """
    if shares:
        return _filter_top_tours_by_share(tours, depth, keys, shares)
    rank_exprs = (
        f"bigint({_rank_expr(*keys, f'{role}_id')}) AS {role}_rank" for role in ROLES
    )
    return tours.selectExpr("*", *rank_exprs).filter(
        f"least(surplus_rank, deficit_rank) <= {depth}"
    )


def rank_all_tours(search: TourSearch, role: str) -> DataFrame:
    """Return every tour with its detour and its rank at the station with the given role.

    A regular window is ranked in the task that generates its tours. Only the tours of skewed
    windows are materialized and then sorted across multiple tasks.
    """
    station_key = (*search.keys, f"{role}_id")
    rank_col = f"{role}_rank"
    tour_cols = (*search.keys, *TOUR_KEY, "detour")
    (regular_trips, skewed_trips), ranked_dfs = search.split(), []
    if regular_trips is not None:
        rank_expr = f"bigint({_rank_expr(*station_key)}) AS {rank_col}"
        ranked_dfs.append(
            search.candidates(regular_trips).selectExpr(*tour_cols, rank_expr)
        )
    if skewed_trips is not None:
        tours = materialize(search.candidates(skewed_trips).select(*tour_cols))
        ranked_dfs.append(
            rank_rows(tours, station_key, TOUR_ORDER, rank_col).select(
                *tour_cols, rank_col
            )
        )
    return reduce(DataFrame.union, ranked_dfs)


def _with_detour_bounds(
    search: TourSearch, cutoffs: DataFrame, default_cutoff: str
) -> DataFrame:
    """Return the pairs with ``bound`` set to the larger ``cutoff`` of their two stations."""
    pairs = listed_pairs(search.lists)
    cutoff_cols = per_share_columns("cutoff", search.shares)
    for role in reversed(ROLES):
        aliased_cols = (f"{cutoff} AS {role}_{cutoff}" for cutoff in cutoff_cols)
        role_cutoffs = cutoffs.selectExpr(
            *search.keys, f"station_id AS {role}_id", *aliased_cols
        )
        pairs = pairs.join(role_cutoffs, [*search.keys, f"{role}_id"], "left")
    bound_exprs = (
        f"greatest(nvl(surplus_{cutoff}, {default_cutoff}), nvl(deficit_{cutoff}, {default_cutoff}))"
        f" + {double_literal(2 * RESOLUTION)} AS {bound}"
        for cutoff, bound in zip(cutoff_cols, per_share_columns("bound", search.shares))
    )
    return pairs.selectExpr("*", *bound_exprs).drop(
        *(f"{role}_{cutoff}" for role in ROLES for cutoff in cutoff_cols)
    )


def _compute_detour_cutoffs(search: TourSearch, depth: int) -> DataFrame:
    """Compute a detour cutoff per station that at least ``depth`` of its tours do not exceed.

    A cutoff from any subset of the trips is valid, since more trips only add tours below it. The
    histogram can therefore be built from a sample without losing results; a station with too few
    sampled tours gets no cutoff. The sample rate balances the cost of sampling against the number
    of tours left to sort. With shares, the same histogram yields one cutoff column per share.
    """
    keys = search.keys
    sample_rate = math.sqrt(10 * depth / max(search.workload.mean_trips, 1))
    sampled_trips = search.spread(search.trips.filter(in_hash_sample(sample_rate)))
    bin_expr = f"ceil(ln(greatest(detour, {double_literal(RESOLUTION)})) * {_NUM_BINS})"
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(keys)}, station_id ORDER BY bin)"
    )
    tours = search.candidates(sampled_trips).withColumn("bin", expr(bin_expr))
    bins = explode_by_station(tours, *keys, "bin", "trip_id").groupBy(
        *keys, "station_id", "bin"
    )
    if search.shares:
        share_predicates = dict(
            zip(per_share_columns("tours", search.shares), map(in_share, search.shares))
        )
        cutoff_exprs = {
            cutoff_col: f"exp(min(bin) FILTER (WHERE {count_col} >= {depth}) / {_NUM_BINS})"
            for cutoff_col, count_col in zip(
                per_share_columns("cutoff", search.shares), share_predicates
            )
        }
        return (
            bins.agg(
                *to_aliased_columns(
                    **{
                        name: f"count_if({predicate})"
                        for name, predicate in share_predicates.items()
                    }
                )
            )
            .withColumns(
                columns(
                    **{
                        name: f"sum({name}) {cumulative_window}"
                        for name in share_predicates
                    }
                )
            )
            .groupBy(*keys, "station_id")
            .agg(*to_aliased_columns(**cutoff_exprs))
        )
    return (
        bins.agg(*to_aliased_columns(tours="count(*)"))
        .withColumn("so_far", expr(f"sum(tours) {cumulative_window}"))
        .filter(f"so_far >= {depth} AND so_far - tours < {depth}")
        .selectExpr(*keys, "station_id", f"exp(bin / {_NUM_BINS}) AS cutoff")
    )


def _find_shortlist_candidates(
    search: TourSearch, depth: int, use_cutoffs: bool
) -> DataFrame:
    """Return a superset of the shortlist with a bounded number of tours per window."""
    pairs = None
    if use_cutoffs:
        pairs = _with_detour_bounds(
            search, materialize(_compute_detour_cutoffs(search, depth)), "double('inf')"
        )
    regular_trips, skewed_trips = search.split()
    candidate_dfs = (
        [] if regular_trips is None else [search.candidates(regular_trips, pairs)]
    )
    if skewed_trips is not None:
        # Take the top N in each task first, so no task receives a whole hot window or set of ties.
        tours, group_key = search.candidates(skewed_trips, pairs), [
            *search.keys,
            "surplus_id",
            "deficit_id",
        ]
        order_by = [term for term in TOUR_ORDER if term not in group_key]
        if search.shares:
            # A tour may only be displaced by tours that belong to all of its shares.
            share_count_expr = " + ".join(
                f"int({in_share(share)})" for share in search.shares
            )
            tours, group_key = tours.withColumn("in_shares", expr(share_count_expr)), [
                *group_key,
                "in_shares",
            ]
        candidate_dfs.append(
            search.by_window(
                top_n_per_key(tours, group_key, order_by, depth).drop("in_shares")
            )
        )
    return reduce(DataFrame.unionByName, candidate_dfs)


def shortlist(search: TourSearch, depth: int) -> DataFrame:
    """Return the tours in the top ``depth`` at either station, with their ``best_rank``.

    Tours are ordered by detour to nine decimals, then by trip and stations. A search with shares
    returns one shortlist per share, with ``share_pct`` instead of the rank.
    """
    num_slots = depth * max(len(search.shares), 1)
    use_cutoffs = (
        search.workload.mean_trips * search.shares_per_trip
        > _DENSITY_THRESHOLD * num_slots
    )
    top_tours = filter_top_tours(
        _find_shortlist_candidates(search, depth, use_cutoffs),
        depth,
        search.keys,
        search.shares,
    )
    if search.shares:
        return top_tours
    rank_cols = ("surplus_rank", "deficit_rank")
    return top_tours.withColumn("best_rank", least(*rank_cols)).drop(*rank_cols)


def ranked_shortlist(search: TourSearch, depth: int) -> DataFrame:
    """Return the shortlist with exact ``surplus_rank`` and ``deficit_rank`` among all tours."""
    use_cutoffs = (
        search.crowded
        or search.workload.mean_trips > _FULL_RANK_DENSITY_THRESHOLD * depth
    )
    top_tours = filter_top_tours(
        _find_shortlist_candidates(search, depth, use_cutoffs), depth, search.keys
    )
    if not use_cutoffs:
        return top_tours
    top_tours = materialize(top_tours)
    ranks = materialize(_compute_ranks_beyond_depth(search, top_tours, depth))
    return top_tours.join(ranks, [*search.keys, *TOUR_KEY], "left").selectExpr(
        *(
            name
            for name in top_tours.columns
            if name not in ("surplus_rank", "deficit_rank")
        ),
        *(
            f"if({role}_rank > {depth}, deep_rank, {role}_rank) AS {role}_rank"
            for role in ROLES
        ),
    )


def _compute_ranks_beyond_depth(
    search: TourSearch, top_tours: DataFrame, depth: int
) -> DataFrame:
    """Compute each shortlisted tour's rank at the station where it ranks beyond ``depth``.

    The sort keys of those tours are the station's bucket boundaries (``marks``). Every tour is
    counted under the first boundary at or after it, and a running total over the buckets gives the
    ranks. This avoids sorting or shuffling the full set of tours.
    """
    station_key = [*search.keys, "station_id"]
    position_expr = f"struct({to_fixed_point('detour')} AS steps, {', '.join(TOUR_KEY)}) AS position"
    station_id_expr = (
        f"if(surplus_rank > {depth}, surplus_id, deficit_id) AS station_id"
    )
    beyond_depth = top_tours.filter(f"greatest(surplus_rank, deficit_rank) > {depth}")
    boundaries = materialize(
        beyond_depth.selectExpr(*search.keys, station_id_expr, position_expr, "detour")
        .groupBy(*station_key)
        .agg(
            *to_aliased_columns(
                marks="sort_array(collect_list(position))", cutoff="max(detour)"
            )
        )
    )
    num_boundaries, max_length = boundaries.selectExpr(
        "sum(size(marks))", "max(size(marks))"
    ).first()

    competing_tours = search.candidates(
        bounded_pairs=_with_detour_bounds(search, boundaries, "-1D")
    )
    tours_with_boundaries = lookup_join(
        explode_by_station(
            competing_tours.selectExpr("*", position_expr), *search.keys, "position"
        ),
        boundaries.drop("cutoff"),
        on=station_key,
        lookup_bytes=estimate_size_bytes(
            beyond_depth.select(*TOUR_KEY, "detour"), num_boundaries or 0
        ),
        salt_by=["position"],
    )
    bucket_counts = (
        count_below(
            tours_with_boundaries, "marks", "position", max_length or 0, "mark_no"
        )
        .groupBy(*station_key, "mark_no")
        .agg(*to_aliased_columns(tours="count(*)"))
    )
    indexed_boundaries = boundaries.selectExpr(
        *station_key, "posexplode(marks) AS (mark_no, mark)"
    )
    running_total = (
        f"sum(tours) OVER (PARTITION BY {', '.join(station_key)} ORDER BY mark_no)"
    )
    return (
        bucket_counts.withColumn("deep_rank", expr(running_total))
        .join(indexed_boundaries, [*station_key, "mark_no"])
        .select(*search.keys, *(f"mark.{name}" for name in TOUR_KEY), "deep_rank")
    )
