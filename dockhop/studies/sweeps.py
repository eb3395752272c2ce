"""Parameter sweeps and what-if comparisons that reuse targets, pairs and, where possible, tours."""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dockhop.functions.expressions import is_finite, to_aliased_columns, double_literal
from dockhop.functions.tours import ROLES, WINDOW_KEY, gain
from dockhop.operators.assignment import (
    DECISION_INPUT_COLUMNS,
    assign_greedy,
    sort_tours,
)
from dockhop.operators.reports import aggregate_plan_totals
from dockhop.operators.shortlist import shortlist
from dockhop.operators.tours import in_share, per_share_columns
from dockhop.plans.planning import Planning
from dockhop.settings import LoadRule, Terms
from dockhop.solver.greedy import Tours, greedy_assign

_SCENARIOS_PER_TASK = 64


def _build_explode_expr(values: Sequence[int], alias: str) -> str:
    literals = ", ".join(str(int(value)) for value in sorted(set(values)))
    return f"explode(array({literals})) AS {alias}"


def _summarize_plan(plan: DataFrame, variant_column: str, terms: Terms) -> DataFrame:
    return aggregate_plan_totals(
        plan, [variant_column], gain=f"sum({gain(terms)}) FILTER (WHERE selected)"
    )


def _evaluate_scenarios(shortlisted: pa.Table, scenarios: pa.Table) -> pa.Table:
    if not (shortlisted.num_rows and scenarios.num_rows):
        return pa.table({})
    tours = Tours.from_arrow(sort_tours(shortlisted))
    scenario_terms = scenarios.select(["price", "capacity", "vot"]).to_pylist()
    bikes = np.array(
        [greedy_assign(tours, Terms(**terms), least_load=1) for terms in scenario_terms]
    )
    return pa.table(
        {
            "scenario_id": scenarios["scenario_id"],
            "selected_tours": (bikes > 0).sum(axis=1),
            "delivered_bikes": bikes.sum(axis=1),
            "extra_miles": (bikes > 0) @ tours.detour,
        }
    )


def price_sweep(planning: Planning, scenarios: DataFrame) -> DataFrame:
    """Compute the quick plan's total deliveries, revenue and gain for each pricing scenario.

    Invalid scenarios get zeros. Each window's shortlist is cogrouped with batches of scenarios,
    so it is shuffled once per batch and task size does not grow with the number of scenarios.
    """
    valid_scenarios = scenarios.filter(
        f"capacity >= 1 AND {is_finite('price')} AND {is_finite('vot')}"
    )
    num_batches = max(1, math.ceil(valid_scenarios.count() / _SCENARIOS_PER_TASK))
    batch_expr = f"explode(sequence(0L, {num_batches - 1}L)) AS batch"
    windows = planning.partner_lists.select(*WINDOW_KEY).distinct()
    window_scenarios = windows.selectExpr("window_start AS start", batch_expr).join(
        valid_scenarios.withColumn(
            "batch", expr(f"pmod(xxhash64(scenario_id), {num_batches})")
        ),
        "batch",
    )
    metric_columns = ("selected_tours", "delivered_bikes", "extra_miles")
    schema = "scenario_id bigint, selected_tours bigint, delivered_bikes bigint, extra_miles double"
    outcomes = (
        planning.tours(batch_expr)
        .groupBy(*WINDOW_KEY, "batch")
        .cogroup(window_scenarios.groupBy("start", "batch"))
        .applyInArrow(_evaluate_scenarios, schema)
        .groupBy("scenario_id")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    revenue_expr = "price * delivered_bikes"
    return (
        scenarios.join(outcomes, "scenario_id", "left")
        .selectExpr(
            "scenario_id",
            *metric_columns,
            f"{revenue_expr} AS bike_revenue",
            f"{revenue_expr} - vot * extra_miles AS gain",
        )
        .fillna(0)
    )


def reach_sweep(
    planning: Planning,
    radii: Sequence[float] = (0.5, 1.0, 1.5),
    detours: Sequence[float] = (0.25, 0.5, 1.0),
) -> DataFrame:
    """Count pairs, tours, and trips and stations with a tour, for each radius and detour limit.

    The search runs once with the widest limits. Each tour gets a bitmask of the limit combinations
    it satisfies. A trip or station counts towards a combination if that bit is set in the bitwise
    OR of its tours' masks.
    """
    param_grid = list(product(sorted(set(radii)), sorted(set(detours))))
    if len(param_grid) > 63:
        raise ValueError("a sweep can compare at most 63 combinations of limits")
    widest_planning = planning.with_settings(
        max_pair_miles=max(radii), max_detour_miles=max(detours)
    )

    def build_bitmask_expr(distance: str, detour: str) -> str:
        return " | ".join(
            f"if({distance} <= {double_literal(radius)} AND {detour} <= {double_literal(limit)}, {1 << bit}L, 0L)"
            for bit, (radius, limit) in enumerate(param_grid)
        )

    # Tours only need counting per bitmask, so the mask serves as their grouping id.
    measures = ("tours", "trips", "station_windows", "pairs")
    unpivot_expr = (
        "stack(4, 0, bits, 1, trip_id, 2, surplus_id, 2, deficit_id) AS (measure, id)"
    )
    tour_counts = (
        widest_planning.search.candidates()
        .withColumn("bits", expr(build_bitmask_expr("middle_leg", "detour")))
        .selectExpr(*WINDOW_KEY, "bits", unpivot_expr)
        .groupBy(*WINDOW_KEY, "measure", "id")
        .agg(
            *to_aliased_columns(
                bits="bit_or(bits)", items="if(measure = 0, count(*), 1L)"
            )
        )
        .select("measure", "bits", "items")
    )
    pair_counts = widest_planning.pairs.selectExpr(
        "3", build_bitmask_expr("distance", "0D"), "1L"
    )
    zero_row = planning.spark.sql("SELECT 0, 0L, 0L")
    param_structs = ", ".join(
        f"struct({double_literal(radius)} AS max_pair_miles, {double_literal(limit)} AS max_detour_miles,"
        f" {bit} AS bit_no)"
        for bit, (radius, limit) in enumerate(param_grid)
    )
    totals = {
        name: f"sum(if(measure = {measure}, items * bit_get(bits, bit_no), 0L))"
        for measure, name in enumerate(measures)
    }
    return (
        tour_counts.union(pair_counts)
        .union(zero_row)
        .groupBy("measure", "bits")
        .agg(*to_aliased_columns(items="sum(items)"))
        .selectExpr("*", f"inline(array({param_structs}))")
        .groupBy("max_pair_miles", "max_detour_miles")
        .agg(*to_aliased_columns(pairs=totals.pop("pairs"), **totals))
    )


def depth_sweep(
    planning: Planning, depths: Sequence[int] = (1, 5, 10, 25, 50, 100)
) -> DataFrame:
    """Report the shortlist size and the quick fixed-load plan's totals at each shortlist depth."""
    terms = planning.settings.terms
    max_depth_planning = planning.with_settings(depth=max(depths))
    tours = max_depth_planning.tours(
        "best_rank", _build_explode_expr(depths, "depth")
    ).filter("best_rank <= depth")
    plan = assign_greedy(
        tours.drop("best_rank"), terms, LoadRule.FIXED, [*WINDOW_KEY, "depth"]
    )
    return (
        planning.spark.sql(f"SELECT {_build_explode_expr(depths, 'depth')}")
        .join(_summarize_plan(plan, "depth", terms), "depth", "left")
        .select("depth", "tours", "selected_tours", "delivered_bikes", "gain")
        .fillna(0)
    )


def participation_sweep(
    planning: Planning, shares: Sequence[int] = (5, 10, 25, 50, 100)
) -> DataFrame:
    """Report the quick plan's totals for each percentage of participating trips.

    Trips are sampled by the last two digits of their id, so each share is a superset of the smaller
    ones. Every share gets its own shortlist, but all are derived from a single search and ranking.
    """
    settings = planning.settings
    group_keys = (*WINDOW_KEY, "share_pct")
    shares = sorted({int(share) for share in shares})
    search = planning.search_for(
        planning.trips.filter(in_share(shares[-1])), shares=shares
    )
    tours = shortlist(search, settings.depth).select(
        *group_keys, *DECISION_INPUT_COLUMNS
    )
    plan = assign_greedy(tours, settings.terms, LoadRule.VARIABLE, group_keys)

    count_columns = per_share_columns("trips", shares)
    when_clauses = " ".join(
        f"WHEN {share} THEN {name}" for share, name in zip(shares, count_columns)
    )
    return (
        search.windows.agg(*(F.sum(name).alias(name) for name in count_columns))
        .selectExpr("*", _build_explode_expr(shares, "share_pct"))
        .selectExpr("share_pct", f"CASE share_pct {when_clauses} END AS trips")
        .join(_summarize_plan(plan, "share_pct", settings.terms), "share_pct", "left")
        .select("share_pct", "trips", "selected_tours", "delivered_bikes", "gain")
        .fillna(0)
    )


def load_rule_comparison(planning: Planning) -> DataFrame:
    """Compare daily quick plan totals under both load rules and count the tours that both select."""
    terms = planning.settings.terms
    fixed_plan = planning.quick_plan(rule=LoadRule.FIXED).withColumnRenamed(
        "bikes", "fixed"
    )
    combined_plan = assign_greedy(fixed_plan.drop("selected"), terms, LoadRule.VARIABLE)
    totals = {}
    for rule, bikes_column in (("fixed", "fixed"), ("variable", "bikes")):
        totals[f"{rule}_tours"] = f"count_if({bikes_column} > 0)"
        totals[f"{rule}_bikes"] = f"sum({bikes_column})"
        totals[f"{rule}_gain"] = (
            f"sum(if({bikes_column} > 0, {gain(terms, bikes_column)}, 0D))"
        )
    return combined_plan.groupBy(
        *to_aliased_columns(plan_date="date(window_start)")
    ).agg(
        *to_aliased_columns(**totals, shared_tours="count_if(fixed > 0 AND bikes > 0)")
    )


def strict_target_comparison(planning: Planning) -> DataFrame:
    """Compare baseline targets with those from gap-free windows and an exact ``Active`` match."""
    join_keys = [*WINDOW_KEY, "station_id"]
    schedule = planning.settings.schedule.gap_free()
    strict_targets = planning.with_settings(
        schedule=schedule, exact_status=True
    ).targets.selectExpr(
        *join_keys, "surplus AS strict_surplus", "deficit AS strict_deficit"
    )
    has_changed = " OR ".join(
        f"nvl({role}, 0) != nvl(strict_{role}, 0)" for role in ROLES
    )
    baseline_targets = planning.targets.select(*join_keys, "surplus", "deficit")
    return baseline_targets.join(strict_targets, join_keys, "full").withColumn(
        "changed", expr(has_changed)
    )
