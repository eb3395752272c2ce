"""Tour assignment that uses each trip at most once and keeps every station within its target.

Windows are independent, so Spark passes each window's shortlist to a task as one Arrow table. Each
group holds at most ``depth`` tours per station, regardless of the number of trips or readings.
"""

import json
from collections.abc import Callable, Sequence
from operator import call

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from dockhop.functions.expressions import columns, to_aliased_columns
from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY, gain, to_fixed_point
from dockhop.runtime import run_concurrently
from dockhop.settings import LoadRule, Terms
from dockhop.solver.greedy import Tours, greedy_assign
from dockhop.solver.search import optimise

# Tour columns required by the assignment solvers.
DECISION_INPUT_COLUMNS = (*TOUR_KEY, "surplus", "deficit", "detour")
# A plan within this relative gap of its upper bound is considered optimal.
OPTIMAL_GAP = 1e-6


class LimitViolation(RuntimeError):
    """Raised when a plan reuses a trip, exceeds a station's target, or exceeds the allowed gap."""


def sort_tours(table: pa.Table) -> pa.Table:
    """Sort one window's tours by detour and tour key, so results do not depend on row order."""
    quantized_detours = np.floor(table["detour"].to_numpy() * 1e9 + 0.5)
    return table.take(
        np.lexsort(
            [*(table[name].to_numpy() for name in TOUR_KEY[::-1]), quantized_detours]
        )
    )


def _assign_per_window(
    tours: DataFrame,
    keys: Sequence[str],
    terms: Terms | None,
    solve: Callable[[Tours, Terms], Sequence[np.ndarray]],
    *extra_fields: StructField,
) -> DataFrame:
    added_fields = [StructField("bikes", LongType()), *extra_fields]
    added_names = [field.name for field in added_fields]

    def assign_window(table: pa.Table) -> pa.Table:
        table = sort_tours(table)
        window_terms = terms or Terms(
            *(table[name][0].as_py() for name in ("price", "capacity", "vot"))
        )
        for name, values in zip(
            added_names, solve(Tours.from_arrow(table), window_terms)
        ):
            table = table.append_column(name, pa.array(values))
        return table

    schema = StructType(
        [StructField(f.name, f.dataType) for f in (*tours.schema, *added_fields)]
    )
    plan = tours.groupBy(*keys).applyInArrow(assign_window, schema)
    return plan.withColumn("selected", expr("bikes > 0"))


def assign_greedy(
    tours: DataFrame,
    terms: Terms | None,
    rule: LoadRule,
    keys: Sequence[str] = WINDOW_KEY,
) -> DataFrame:
    """Add ``bikes`` and ``selected`` in one greedy scan of each shortlist, shortest detours first.

    A tour is selected if its trip is unassigned and the load its stations still allow is
    profitable. This is fast and deterministic but not necessarily optimal. With ``terms=None``,
    each window uses its own ``price``, ``capacity`` and ``vot`` columns.
    """
    return _assign_per_window(
        tours,
        keys,
        terms,
        lambda window, window_terms: [
            greedy_assign(window, window_terms, rule.least_load(window_terms))
        ],
    )


def assign_optimal(
    tours: DataFrame,
    terms: Terms | None,
    rule: LoadRule,
    keys: Sequence[str] = WINDOW_KEY,
    max_gap: float | None = None,
) -> DataFrame:
    """Add ``bikes`` and ``selected`` for the maximum-gain plan, and the window's ``upper_bound``.

    No plan for the window can gain more than that bound. The search continues until the plan is
    within ``max_gap`` of it. See ``assign_greedy`` for ``terms``.
    """
    max_gap = rule.default_gap if max_gap is None else max_gap

    def solve(window: Tours, window_terms: Terms):
        bikes, upper_bound = optimise(
            window, window_terms, rule.least_load(window_terms), max_gap
        )
        return bikes, np.full(len(bikes), upper_bound)

    return _assign_per_window(
        tours, keys, terms, solve, StructField("upper_bound", DoubleType())
    )


def score_tours(tours: DataFrame, terms: Terms) -> DataFrame:
    """Add each tour's standalone gain at full capacity and at its stations' ``max_load``."""
    max_load = f"least({terms.capacity}L, surplus, deficit)"
    return tours.withColumns(
        columns(
            full_load_gain=gain(terms, str(terms.capacity)),
            max_load=max_load,
            max_load_gain=gain(terms, max_load),
        )
    )


def select_best_offers(tours: DataFrame, terms: Terms) -> DataFrame:
    """Return each trip's highest-gain tour at its ``max_load``, if that tour is profitable.

    Ties are broken by the lowest station ids. Offers are selected independently, so many trips may
    be offered the same station pair.
    """
    offer = f"""min(struct(-{to_fixed_point("max_load_gain")}, surplus_id, deficit_id,
        max_load AS bikes, detour, max_load_gain AS gain))"""
    fields = (
        f"offer.{name}"
        for name in ("surplus_id", "deficit_id", "bikes", "detour", "gain")
    )
    profitable = score_tours(tours, terms).filter("max_load_gain > 0")
    best_offers = profitable.groupBy("trip_id", *WINDOW_KEY).agg(
        *to_aliased_columns(offer=offer)
    )
    return best_offers.select("trip_id", *WINDOW_KEY, *fields)


def selected_tours(plan: DataFrame, terms: Terms | None) -> DataFrame:
    """Return the selected tours with their ``gain``."""
    return plan.filter("selected").withColumn("gain", expr(gain(terms)))


def attach_decisions(
    tours: DataFrame, decisions: DataFrame, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Build a plan by left-joining ``decisions`` onto ``tours``; unmatched tours get 0 bikes.

    ``selected`` is taken from ``decisions`` if present, and otherwise derived as ``bikes > 0``.
    """
    join_keys = [*keys, *TOUR_KEY]
    selected_expr = (
        "selected" if "selected" in decisions.columns else "bikes > 0 AS selected"
    )
    plan = tours.join(
        decisions.selectExpr(*join_keys, "bikes", selected_expr), join_keys, "left"
    )
    return plan.fillna({"bikes": 0, "selected": False})


def explode_by_resource(tours: DataFrame, *keep_exprs: str) -> DataFrame:
    """Explode each tour into ``role, resource_id, quota`` rows for its trip and two stations."""
    roles = "array('trip', 'surplus', 'deficit')"
    exploded = tours.selectExpr("*", f"posexplode({roles}) AS (slot, role)")
    return exploded.selectExpr(
        *keep_exprs,
        "role",
        "CASE slot WHEN 0 THEN trip_id WHEN 1 THEN surplus_id ELSE deficit_id END AS resource_id",
        "CASE slot WHEN 0 THEN 1L WHEN 1 THEN surplus ELSE deficit END AS quota",
    )


def plan_usage(
    plan: DataFrame, quotas: DataFrame | None = None, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Aggregate usage and slack per trip and station; ``quotas`` adds stations without tours."""
    resource_keys = [*keys, "role", "resource_id", "quota"]
    usage = explode_by_resource(
        plan, *keys, "if(role = 'trip', bigint(selected), bikes) AS used"
    )
    if quotas is not None:
        zero_usage = quotas.selectExpr(
            *keys, "role", "station_id AS resource_id", "quota", "0L AS used"
        )
        usage = usage.unionByName(zero_usage)
    return usage.groupBy(*resource_keys).agg(
        *to_aliased_columns(used="sum(used)", slack="quota - sum(used)")
    )


def with_gap(totals: DataFrame) -> DataFrame:
    """Add the ``gap`` from ``gain`` to ``upper_bound``, and a ``status``: optimal or feasible."""
    return (
        totals.withColumn("upper_bound", greatest("upper_bound", "gain"))
        .withColumn(
            "gap", expr("coalesce(try_divide(upper_bound - gain, upper_bound), 0D)")
        )
        .withColumn("status", expr(f"if(gap <= {OPTIMAL_GAP}D, 'optimal', 'feasible')"))
    )


def _raise_on_violations(violations: DataFrame) -> None:
    (violation_json,) = violations.selectExpr("min(to_json(struct(*)))").first()
    if violation_json is not None:
        raise LimitViolation(f"the plan exceeds a limit: {json.loads(violation_json)}")


def check_gaps(windows: DataFrame, max_gap: float) -> DataFrame:
    """Return the output of ``with_gap`` unchanged, raising if any ``gap`` exceeds ``max_gap``."""
    _raise_on_violations(windows.filter(col("gap") > max_gap + OPTIMAL_GAP))
    return windows


def check_limits(
    plan: DataFrame,
    keys: Sequence[str] = WINDOW_KEY,
    terms: Terms | None = None,
    max_gap: float | None = None,
) -> DataFrame:
    """Validate the plan's trip and station limits independently of the solver, and return it.

    If ``max_gap`` is set, each window's gain under ``terms`` must also be within that gap of its
    ``upper_bound``.
    """
    checks = [
        lambda: _raise_on_violations(
            plan_usage(plan.filter("selected"), keys=keys).filter("slack < 0")
        )
    ]
    if max_gap is not None:
        totals = to_aliased_columns(
            gain=f"sum(if(selected, {gain(terms)}, 0D))", upper_bound="max(upper_bound)"
        )
        checks.append(
            lambda: check_gaps(with_gap(plan.groupBy(*keys).agg(*totals)), max_gap)
        )
    run_concurrently(plan.sparkSession, call, checks)
    return plan
