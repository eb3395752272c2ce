"""Plan a single window with full loads and publish the dispatcher reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from dockhop.functions.expressions import timestamp_literal
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators import reports
from dockhop.operators.shortlist import ranked_shortlist
from dockhop.operators.stations import with_station_names
from dockhop.plans.planning import Planning
from dockhop.settings import LoadRule
from dockhop.sources.exports import PAIR_COLUMNS, Report, publish


class WindowReports(NamedTuple):
    """Reports of a single-window run, read back from the published files."""

    tours: DataFrame
    pairs: DataFrame
    kpis: DataFrame
    run: DataFrame


def plan_full_loads(planning: Planning, wide: bool = False) -> DataFrame:
    """Return the best full-load plan. ``wide`` also keeps positions, legs and exact ranks."""
    settings = planning.settings
    if settings.schedule.count != 1:
        raise ValueError("a single-window run needs a schedule of exactly one window")
    if not wide:
        return planning.best_plan(*reports.EARNINGS_INPUT_COLUMNS, rule=LoadRule.FIXED)
    tours = ranked_shortlist(planning.search, settings.depth)
    return planning.optimised(
        tours, LoadRule.FIXED, *WINDOW_KEY, *reports.WIDE_REPORT_COLUMNS
    )


def compute_plan_kpis(planning: Planning, plan: DataFrame) -> DataFrame:
    """Return the window's KPIs as exactly one row, even if it has no tours."""
    kpis = reports.with_kpis(
        reports.aggregate_plan_totals(plan, keys=()), planning.settings.terms
    )
    window_start = timestamp_literal(planning.settings.schedule.first)
    return kpis.selectExpr(
        f"{window_start} AS window_start", "tours", *reports.KPI_COLUMNS
    )


def _get_named_pairs(planning: Planning) -> DataFrame:
    return with_station_names(planning.pairs, planning.stations).select(*PAIR_COLUMNS)


def _publish(
    planning: Planning, output_dir: str, **report_dfs: DataFrame
) -> list[DataFrame]:
    """Publish each report as a single file, since its size grows only with the station count."""
    coalesced = {name: Report(df.coalesce(1)) for name, df in report_dfs.items()}
    return [
        export.read()
        for export in publish(coalesced, output_dir, planning.settings).values()
    ]


def export_pairs(planning: Planning, output_dir: str) -> DataFrame:
    """Publish the window's station pairs, with station names, as ``pairs`` in ``output_dir``."""
    return _publish(planning, output_dir, pairs=_get_named_pairs(planning))[0]


def plan_window(
    planning: Planning, output_dir: str, wide: bool = False
) -> WindowReports:
    """Plan, audit, and publish ``tours``, ``pairs``, ``kpis`` and ``run`` (optimality gap) as CSV."""
    plan = planning.audited(plan_full_loads(planning, wide), LoadRule.FIXED)
    published = _publish(
        planning,
        output_dir,
        tours=reports.tour_report(plan, planning.settings.terms, wide),
        pairs=_get_named_pairs(planning),
        kpis=compute_plan_kpis(planning, plan),
        run=reports.run_record(plan, planning.settings),
    )
    return WindowReports(*published)
