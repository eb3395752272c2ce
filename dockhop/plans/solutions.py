"""Import solutions from an external solver, audit them per window and convert them to a plan.

Solution files are untrusted. Each is validated against its window's model, which is rebuilt from
the inputs. A window with any error is rejected entirely, without affecting the other windows.

The solver can also be run on a subset of windows. ``export_for_external_solver`` exports only those
that the built-in search has not proven optimal, with the current plans as warm starts.
``complete_solutions`` then keeps the better plan per window, so a solver failure or timeout leaves
no missing windows in the history.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from dockhop.functions.expressions import (
    exact_sum,
    is_finite,
    to_aliased_columns,
    double_literal,
)
from dockhop.functions.tours import TOUR_ID, TOUR_KEY, WINDOW_KEY, gain
from dockhop.operators import reports
from dockhop.operators.assignment import (
    OPTIMAL_GAP,
    attach_decisions,
    plan_usage,
    selected_tours,
)
from dockhop.plans.history import build_audited_run
from dockhop.plans.planning import Planning
from dockhop.runtime import materialize
from dockhop.settings import Terms
from dockhop.sources.exports import Export, publish_csv, require_settings
from dockhop.sources.programmes import write_programmes
from dockhop.sources.solutions import SolutionFiles, read_solutions

# Rejection reasons in priority order; if several apply, the first is reported.
REJECTION_VERDICTS = ("unreadable", "unknown", "fractional", "overdrawn")
# Solvers return integer values only to within this tolerance.
INTEGRALITY_TOLERANCE = 1e-5
_MAX_QUOTED_CHARS = 200
_SOLVER_EXPORT_NAMES = ("models", "starts")


class AuditResult(NamedTuple):
    """A ``verdict`` per model, with its ``file`` and first ``fault``, and the accepted plans."""

    verdicts: DataFrame
    plan: DataFrame


def _fault_expr(verdict: str, template: str, *value_exprs: str) -> str:
    format_args = "".join(
        f", left(string({expr}), {_MAX_QUOTED_CHARS})" for expr in value_exprs
    )
    message = f"format_string('{template}'{format_args})"
    return f"struct({REJECTION_VERDICTS.index(verdict)} AS rank, '{verdict}' AS verdict, {message} AS fault)"


def _validate_solution_values(
    tours: DataFrame, lines: DataFrame, terms: Terms
) -> DataFrame:
    """Return the tour, ``kind``, rounded value (``whole``) and any ``fault`` per window and variable."""
    kinds = f"stack(2, 'bikes', {terms.capacity}L, 'selected', 1L) AS (kind, most)"
    variables = tours.selectExpr(*WINDOW_KEY, *TOUR_KEY, kinds)
    variables = variables.selectExpr("*", f"concat(kind, '_', {TOUR_ID}) AS name")
    # Allow for floating-point error: as doubles, 1.00001 and 1 differ by slightly more than 1e-5.
    is_fractional = f"{is_finite('value')} AND abs(value - whole) > {double_literal(INTEGRALITY_TOLERANCE + 1e-13)}"
    out_of_range = _fault_expr(
        "overdrawn", "%s is %s, outside 0 to %s", "name", "value", "most"
    )
    fault = f"""CASE
        WHEN name IS NULL THEN {_fault_expr("unreadable", "malformed line: %s", "line")}
        WHEN times > 1 THEN {_fault_expr("unreadable", "%s is named %s times", "name", "times")}
        WHEN kind IS NULL THEN {_fault_expr("unknown", "the model has no %s", "name")}
        WHEN {is_fractional} THEN {_fault_expr("fractional", "%s is %s", "name", "value")}
        WHEN whole < 0 OR whole > most THEN {out_of_range} END AS fault"""
    return (
        lines.groupBy(*WINDOW_KEY, "name")
        .agg(
            *to_aliased_columns(times="count(*)", line="min(line)", value="min(value)")
        )
        .join(variables, [*WINDOW_KEY, "name"], "left")
        .selectExpr(*WINDOW_KEY, *TOUR_KEY, "kind", "rint(value) AS whole", fault)
    )


def _find_constraint_violations(plan: DataFrame) -> DataFrame:
    link_fault = _fault_expr(
        "overdrawn", "link_%s: %s bikes on a tour not selected", TOUR_ID, "bikes"
    )
    quota_fault = _fault_expr(
        "overdrawn", "%s_%s: %s used of %s", "role", "resource_id", "used", "quota"
    )
    link_violations = plan.filter("bikes > 0 AND NOT selected").selectExpr(
        *WINDOW_KEY, f"{link_fault} AS fault"
    )
    usage = plan_usage(plan.filter("bikes > 0 OR selected"))
    return link_violations.union(
        usage.filter("slack < 0").selectExpr(*WINDOW_KEY, quota_fault)
    )


def audit_solutions(
    tours: DataFrame, solutions: SolutionFiles, terms: Terms
) -> AuditResult:
    """Validate each window's solution against the model of its ``tours``, which are read repeatedly.

    The verdict is ``unreadable`` if the window does not have exactly one file, a line is malformed,
    or a variable is duplicated; ``unknown`` if a variable is not in the model; ``fractional`` if a
    value is not within ``INTEGRALITY_TOLERANCE`` of an integer; and ``overdrawn`` if a bound or a
    constraint is violated. Any other solution is ``accepted``, even if it is empty or selects a
    tour without bikes.
    """
    values = materialize(_validate_solution_values(tours, solutions.lines, terms))
    decision_aggs = to_aliased_columns(
        bikes="bigint(sum(if(kind = 'bikes', whole, 0)))",
        selected="bool_or(kind = 'selected' AND whole = 1)",
    )
    decisions = (
        values.filter("fault IS NULL")
        .groupBy(*WINDOW_KEY, *TOUR_KEY)
        .agg(*decision_aggs)
    )
    plan = materialize(attach_decisions(tours, decisions))

    file_counts = solutions.files.groupBy(*WINDOW_KEY).agg(
        *to_aliased_columns(file="min(file)", files="count(*)")
    )
    models = (
        tours.select(*WINDOW_KEY).distinct().join(file_counts, list(WINDOW_KEY), "left")
    )
    file_count_fault = _fault_expr(
        "unreadable", "%s files instead of one", "nvl(files, 0)"
    )
    faults = [
        values.filter("fault IS NOT NULL").select(*WINDOW_KEY, "fault"),
        models.filter("NOT files <=> 1").selectExpr(*WINDOW_KEY, file_count_fault),
        _find_constraint_violations(plan),
    ]
    fault_aggs = to_aliased_columns(worst="min(fault)", faults="count(*)")
    rejected = reduce(DataFrame.union, faults).groupBy(*WINDOW_KEY).agg(*fault_aggs)
    verdict_expr = "nvl(worst.verdict, 'accepted') AS verdict"
    result_exprs = (verdict_expr, "worst.fault", "nvl(faults, 0) AS faults")
    verdicts = models.join(rejected, list(WINDOW_KEY), "left").selectExpr(
        *WINDOW_KEY, "file", *result_exprs
    )
    verdicts = materialize(verdicts)
    return AuditResult(
        verdicts,
        plan.join(verdicts.filter("faults = 0"), list(WINDOW_KEY), "left_semi"),
    )


def _build_moves_report(plan: DataFrame, terms: Terms) -> DataFrame:
    moves = reports.tour_economics(selected_tours(plan, terms), terms)
    return moves.select(
        *WINDOW_KEY, *TOUR_KEY, "bikes", "detour", "gain", *reports.PER_MILE_COLUMNS
    )


def _build_quarantine_report(
    verdicts: DataFrame, solutions: SolutionFiles
) -> DataFrame:
    unmatched = solutions.files.join(verdicts, list(WINDOW_KEY), "left_anti")
    unmatched = unmatched.selectExpr(
        "*", "'unmatched'", "'the path names no window with a model'", "1L"
    )
    rejected = verdicts.filter("faults > 0").select(
        *WINDOW_KEY, "file", "verdict", "fault", "faults"
    )
    return rejected.union(unmatched)


def import_solutions(
    planning: Planning,
    solution_dir: str,
    output_dir: str,
    pattern: str | None = None,
    dialect: str = "plain",
) -> dict[str, Export]:
    """Audit the solution files and publish the results as CSV reports in ``output_dir``.

    ``selected_tours`` and ``kpis`` cover the accepted windows. ``quarantine`` lists each rejected
    solution with its file and fault, and marks files that match no model as ``unmatched``.
    ``verdicts`` has one row per model, with the objective value (``gain``) and KPIs if it was
    accepted. Existing ``models`` and ``starts`` exports in ``output_dir`` are preserved. Raises an
    error if the solutions are stored with models exported under different settings, since they
    solve a different problem.
    """
    settings = planning.settings
    terms = planning.settings.terms
    require_settings(planning.spark, solution_dir, settings)
    solutions = read_solutions(planning.spark, solution_dir, pattern, dialect)
    tours = materialize(planning.tours(*reports.EARNINGS_INPUT_COLUMNS))
    verdicts, plan = audit_solutions(tours, solutions, terms)

    totals = reports.with_kpis(reports.aggregate_plan_totals(plan), terms)
    kpis = totals.selectExpr(
        *WINDOW_KEY, f"{gain(terms, 'delivered_bikes')} AS gain", *reports.KPI_COLUMNS
    )
    report_dfs = {
        "selected_tours": _build_moves_report(plan, terms),
        "kpis": kpis,
        "quarantine": _build_quarantine_report(verdicts, solutions),
        "verdicts": verdicts.select(*WINDOW_KEY, "verdict").join(
            kpis, list(WINDOW_KEY), "left"
        ),
    }
    return publish_csv(report_dfs, output_dir, settings, keep=_SOLVER_EXPORT_NAMES)


def export_for_external_solver(
    planning: Planning, output_dir: str, beyond_gap: float = 0.0
) -> Export:
    """Plan every window and publish ``models`` for those whose optimality gap exceeds ``beyond_gap``.

    Their plans are published as warm ``starts``, so the solver only has to improve them or prove
    them optimal.
    """
    run = build_audited_run(planning)
    unproven_windows = run.windows.filter(
        f"gap > {double_literal(beyond_gap + OPTIMAL_GAP)}"
    )
    plan = run.plan.join(unproven_windows, list(WINDOW_KEY), "left_semi")
    return write_programmes(plan, output_dir, planning.settings, with_starts=True)


def select_better_plans(
    search_plan: DataFrame, solutions: SolutionFiles, terms: Terms
) -> AuditResult:
    """Per window, use the solver's solution if it is valid and gains no less, else ``search_plan``.

    The verdicts also include both gains and the chosen ``source``, ``solver`` or ``search``.
    ``upper_bound`` applies to every plan of a window, so it is kept in both cases.
    """
    verdicts, solver_plan = audit_solutions(
        search_plan.drop("bikes", "selected"), solutions, terms
    )
    total_gain = exact_sum(f"if(selected, {gain(terms)}, 0D)")
    plans = {"search": search_plan, "solver": solver_plan}
    for source, plan in plans.items():
        gains = plan.groupBy(*WINDOW_KEY).agg(
            *to_aliased_columns(**{f"{source}_gain": total_gain})
        )
        verdicts = verdicts.join(gains, list(WINDOW_KEY), "left")
    source_expr = "if(solver_gain >= search_gain, 'solver', 'search') AS source"
    verdicts = materialize(verdicts.selectExpr("*", source_expr))
    chosen_plans = (
        plan.join(
            verdicts.filter(f"source = '{source}'"), list(WINDOW_KEY), "left_semi"
        )
        for source, plan in plans.items()
    )
    return AuditResult(verdicts, reduce(DataFrame.unionByName, chosen_plans))


def complete_solutions(
    planning: Planning,
    solution_dir: str,
    output_dir: str,
    pattern: str | None = None,
    dialect: str = "plain",
) -> dict[str, Export]:
    """Publish the better of a valid solver solution and the built-in plan for every window.

    ``history``, ``run`` and ``selected_tours`` describe the combined plan, whose constraints and
    optimality gap are audited as usual. ``sources`` lists each window's verdict, both gains and the
    chosen source. ``quarantine`` is as in ``import_solutions``, except that a missing solution file
    is not an error.
    """
    settings = planning.settings
    terms = planning.settings.terms
    require_settings(planning.spark, solution_dir, settings)
    solutions = read_solutions(planning.spark, solution_dir, pattern, dialect)
    search_plan = materialize(planning.best_plan(*reports.EARNINGS_INPUT_COLUMNS))
    verdicts, plan = select_better_plans(search_plan, solutions, terms)

    run = build_audited_run(planning, plan)
    verdict_expr = "if(file IS NULL, 'absent', verdict) AS verdict"
    report_dfs = run.reports() | {
        "selected_tours": _build_moves_report(run.plan, terms),
        "quarantine": _build_quarantine_report(verdicts, solutions).filter(
            "file IS NOT NULL"
        ),
        "sources": verdicts.selectExpr(
            *WINDOW_KEY, verdict_expr, "search_gain", "solver_gain", "source"
        ),
    }
    return publish_csv(report_dfs, output_dir, settings, keep=_SOLVER_EXPORT_NAMES)
