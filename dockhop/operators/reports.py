"""Delivery and earnings reports for a plan: per tour, per window and over longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhop.functions.clock import month_of
from dockhop.functions.expressions import columns, to_aliased_columns, double_literal
from dockhop.functions.geo import DEFICIT, DROPOFF, PICKUP, SURPLUS
from dockhop.functions.tours import TOUR_ID, TOUR_KEY, WINDOW_KEY, gain, to_fixed_point
from dockhop.operators.assignment import explode_by_resource, with_gap
from dockhop.settings import Settings, Terms

# Columns a plan needs, in addition to its decision columns, to compute earnings.
EARNINGS_INPUT_COLUMNS = ("fare", "orig_distance", "new_distance")
PER_MILE_COLUMNS = ("benchmark_per_mile", "operator_per_mile", "distance_ratio")
KPI_COLUMNS = ("selected_tours", "delivered_bikes", "mean_detour", *PER_MILE_COLUMNS)
COVERAGE_COLUMNS = ("trips", "surplus_stations", "deficit_stations", "tours")
SUMMARY_COLUMNS = (*WINDOW_KEY, *COVERAGE_COLUMNS, *KPI_COLUMNS)
RUN_RECORD_COLUMNS = (
    *WINDOW_KEY,
    *(
        "price",
        "capacity",
        "vot",
        "max_pair_miles",
        "max_detour_miles",
        "shortlist_depth",
    ),
    *(
        "tours",
        "selected_tours",
        "delivered_bikes",
        "gain",
        "upper_bound",
        "gap",
        "status",
    ),
)

NARROW_REPORT_COLUMNS = ("orig_distance", "fare", "new_distance")
WIDE_REPORT_COLUMNS = (
    *TOUR_KEY,
    *PICKUP,
    *SURPLUS,
    *DEFICIT,
    *DROPOFF,
    *("fare", "surplus", "deficit", "first_leg", "middle_leg", "last_leg"),
    *("orig_distance", "new_distance", "detour", "surplus_rank", "deficit_rank"),
)

# A shortlist is small, so its distinct trips can be counted without a second shuffle.
_DISTINCT_TRIP_COUNT = "bigint(size(collect_set(trip_id)))"


def _per_mile_exprs(terms: Terms, bikes_col: str) -> dict[str, str]:
    return {
        "benchmark_per_mile": "try_divide(fare, orig_distance)",
        "operator_per_mile": f"try_divide(fare + {double_literal(terms.price)} * {bikes_col}, new_distance)",
        "distance_ratio": "try_divide(new_distance, orig_distance)",
    }


def tour_economics(plan: DataFrame, terms: Terms) -> DataFrame:
    """Add dollars per mile without and with bikes, and the ratio of the two distances.

    The values are null for unselected tours and wherever the divisor is 0.
    """
    ratios = _per_mile_exprs(terms, "bikes").items()
    return plan.withColumns(
        columns(**{name: f"if(selected, {expr}, NULL)" for name, expr in ratios})
    )


def tour_report(plan: DataFrame, terms: Terms, wide: bool = False) -> DataFrame:
    """Return each shortlisted tour's ID, decision and earnings; ``wide`` adds detail columns."""
    detail_cols = WIDE_REPORT_COLUMNS if wide else NARROW_REPORT_COLUMNS
    economics = tour_economics(plan, terms)
    return economics.selectExpr(
        f"{TOUR_ID} AS tour_id", *detail_cols, "selected", *PER_MILE_COLUMNS
    )


def candidate_trips(tours: DataFrame, keys: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Return the distinct trips among each window's tours."""
    return tours.select(*keys, "trip_id").distinct()


def tour_incidence(shortlist: DataFrame, quotas: DataFrame) -> DataFrame:
    """Collect the ``tour_ids`` that compete for each trip and paired station, in tour order."""
    entry_expr = f"struct({to_fixed_point('detour')}, {', '.join(TOUR_KEY)}, {TOUR_ID} AS tour_id)"
    tour_resources = explode_by_resource(
        shortlist.withColumn("entry", F.expr(entry_expr)), *WINDOW_KEY, "entry"
    ).drop("quota")
    stations = quotas.selectExpr(*WINDOW_KEY, "role", "station_id AS resource_id")
    return (
        tour_resources.unionByName(stations, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY, "role", "resource_id")
        .agg(*to_aliased_columns(tour_ids="sort_array(collect_list(entry)).tour_id"))
    )


def _with_station_counts(windows: DataFrame, quotas: DataFrame) -> DataFrame:
    count_aggs = to_aliased_columns(
        surplus_stations="count_if(role = 'surplus')",
        deficit_stations="count_if(role = 'deficit')",
    )
    return windows.join(quotas.groupBy(*WINDOW_KEY).agg(*count_aggs), list(WINDOW_KEY))


def window_coverage(shortlist: DataFrame, quotas: DataFrame) -> DataFrame:
    """Count shortlisted trips and tours, and all paired stations, for each window with a tour."""
    counts = shortlist.groupBy(*WINDOW_KEY).agg(
        *to_aliased_columns(trips=_DISTINCT_TRIP_COUNT, tours="count(*)")
    )
    return _with_station_counts(counts, quotas).select(*WINDOW_KEY, *COVERAGE_COLUMNS)


def aggregate_plan_totals(
    plan: DataFrame, keys: Sequence[str] = WINDOW_KEY, **extra_aggs: str
) -> DataFrame:
    """Aggregate a plan into additive counts and sums that can be rolled up further.

    ``detour`` and any ``EARNINGS_INPUT_COLUMNS`` in the plan are summed over selected tours.
    """
    sum_cols = [
        name for name in ("detour", *EARNINGS_INPUT_COLUMNS) if name in plan.columns
    ]
    return plan.groupBy(*keys).agg(
        *to_aliased_columns(
            tours="count(*)",
            selected_tours="count_if(selected)",
            delivered_bikes="coalesce(sum(bikes), 0L)",
            **{
                name: f"coalesce(sum({name}) FILTER (WHERE selected), 0D)"
                for name in sum_cols
            },
            **extra_aggs,
        )
    )


def with_kpis(totals: DataFrame, terms: Terms) -> DataFrame:
    """Add ``mean_detour`` and the per-mile metrics as ratios of sums, not means of ratios."""
    mean_detour = "try_divide(detour, selected_tours)"
    per_mile = _per_mile_exprs(terms, "delivered_bikes")
    return totals.withColumns(columns(mean_detour=mean_detour, **per_mile))


def window_kpis(plan: DataFrame, terms: Terms) -> DataFrame:
    """Compute the KPIs of every window with a tour, even if no tour is selected."""
    return with_kpis(aggregate_plan_totals(plan), terms).select(
        *WINDOW_KEY, *KPI_COLUMNS
    )


def window_summary(plan: DataFrame, quotas: DataFrame, terms: Terms) -> DataFrame:
    """Combine coverage and KPIs into one KPI history row per window with a tour."""
    kpis = with_kpis(aggregate_plan_totals(plan, trips=_DISTINCT_TRIP_COUNT), terms)
    return _with_station_counts(kpis, quotas).select(*SUMMARY_COLUMNS)


def _with_terms_and_gap(totals: DataFrame, settings: Settings) -> DataFrame:
    terms = settings.terms
    run_cols = columns(
        price=double_literal(terms.price),
        capacity=f"int({terms.capacity})",
        vot=double_literal(terms.vot),
        max_pair_miles=double_literal(settings.max_pair_miles),
        max_detour_miles=double_literal(settings.max_detour_miles),
        shortlist_depth=f"int({settings.depth})",
        gain=gain(terms, "delivered_bikes"),
    )
    return with_gap(totals.withColumns(run_cols))


def run_record(plan: DataFrame, settings: Settings) -> DataFrame:
    """Return the terms, gain and optimality status of each window in an optimised plan."""
    totals = aggregate_plan_totals(plan, upper_bound="max(upper_bound)")
    return _with_terms_and_gap(totals, settings).select(*RUN_RECORD_COLUMNS)


def window_results(plan: DataFrame, quotas: DataFrame, settings: Settings) -> DataFrame:
    """Compute the ``window_summary`` and ``run_record`` columns in one pass over the plan."""
    totals = aggregate_plan_totals(
        plan, trips=_DISTINCT_TRIP_COUNT, upper_bound="max(upper_bound)"
    )
    results = _with_terms_and_gap(with_kpis(totals, settings.terms), settings)
    return _with_station_counts(results, quotas).select(
        *dict.fromkeys(SUMMARY_COLUMNS + RUN_RECORD_COLUMNS)
    )


def append_summary(history: DataFrame, new_summary: DataFrame) -> DataFrame:
    """Append the windows of ``new_summary`` that are not already in the history."""
    return history.unionByName(new_summary.join(history, list(WINDOW_KEY), "left_anti"))


def kpi_rollup(plan: DataFrame, terms: Terms) -> DataFrame:
    """Roll up KPIs by day, by month and overall. The overall row exists even for an empty plan."""
    periods_expr = f"""inline(array(
        struct('day' AS level, string(date(window_start)) AS period),
        struct('month' AS level, {month_of("window_start")} AS period),
        struct('all' AS level, 'all' AS period)))"""
    grand_total_row = plan.sparkSession.sql("SELECT 'all' AS level, 'all' AS period")
    additive_cols = (
        "selected_tours",
        "delivered_bikes",
        "detour",
        *EARNINGS_INPUT_COLUMNS,
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in additive_cols}
    totals = (
        aggregate_plan_totals(plan)
        .selectExpr("*", periods_expr)
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("level", "period")
        .agg(*to_aliased_columns(windows="count(window_start)", **sum_exprs))
    )
    return with_kpis(totals, terms).select("level", "period", "windows", *KPI_COLUMNS)
