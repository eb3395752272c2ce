"""Tests for the planning stages on a worked example and for the optimiser on real shortlists."""

from itertools import groupby

import pytest
from pyspark.sql.functions import rand

from dockhop import LoadRule, Terms
from dockhop.operators import reports
from dockhop.operators.assignment import LimitViolation, assign_optimal, check_limits
from dockhop.operators.shortlist import ranked_shortlist
from dockhop.queries.inputs import hourly_planning
from dockhop.runtime import materialize
from tests import brute_force
from tests.compare import assert_same_rows, rows, run_reference_query

TOUR_KEY = ("trip_id", "surplus_id", "deficit_id")


@pytest.fixture(scope="module")
def worked(spark, worked_dir):
    return hourly_planning(spark, worked_dir).with_settings(max_gap=0)


def approx_rows(expected: list[tuple]):
    return [pytest.approx(row, abs=1e-6) for row in expected]


def test_station_pairs_are_limited_to_radius(worked):
    pairs = rows(
        worked.pairs, "surplus_id", "deficit_id", "surplus", "deficit", "distance"
    )
    assert pairs == approx_rows(
        [(1, 3, 6, 6, 0.690932), (2, 3, 4, 6, 0.523583), (2, 4, 4, 5, 0.738858)]
    )


def test_tour_distances_and_ranks(worked):
    tours = ranked_shortlist(worked.search, 50)
    assert rows(
        tours, *TOUR_KEY, "new_distance", "detour", "surplus_rank", "deficit_rank"
    ) == approx_rows(
        [
            (1, 1, 3, 0.986481, 0.013524, 1, 1),
            (1, 2, 3, 1.625049, 0.652092, 3, 4),
            (2, 1, 3, 1.083098, 0.252328, 2, 2),
            (2, 2, 3, 1.751136, 0.920366, 4, 5),
            (3, 2, 3, 1.540828, 0.464865, 2, 3),
            (3, 2, 4, 1.085611, 0.009647, 1, 1),
        ]
    )


def test_shortlist_keeps_tours_with_either_rank_within_depth(worked):
    shortlisted = rows(ranked_shortlist(worked.search, 2), *TOUR_KEY)
    assert shortlisted == [(1, 1, 3), (2, 1, 3), (3, 2, 3), (3, 2, 4)]


@pytest.mark.parametrize(
    "rule, kpis",
    [
        (LoadRule.FIXED, (2, 8, 0.011586, 8.297052, 15.925936, 1.011309)),
        (LoadRule.VARIABLE, (3, 10, 0.091833, 8.507859, 14.103749, 1.095670)),
    ],
)
def test_window_summary_of_best_plan(worked, rule, kpis):
    plan = worked.best_plan(*reports.EARNINGS_INPUT_COLUMNS, rule=rule)
    summary = reports.window_summary(plan, worked.quotas, Terms())
    assert rows(summary.drop("window_start")) == approx_rows([(3, 2, 2, 6, *kpis)])


@pytest.mark.parametrize(
    "bikes, culprit",
    [("if(trip_id = 1, 1, 0)", "trip"), ("if(surplus_id = 1, 4, 0)", "quota': 6")],
)
def test_check_limits_rejects_infeasible_plan(worked, bikes, culprit):
    plan = worked.tours(f"{bikes} AS bikes", f"{bikes} > 0 AS selected")
    with pytest.raises(LimitViolation, match=culprit):
        check_limits(plan)


def split_plan_by_window(plan):
    """Yield (tours, bikes, targets) for each window."""
    sorted_rows = rows(
        plan, "window_start", *TOUR_KEY, "detour", "bikes", "surplus", "deficit"
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        window = list(group)
        targets = {row[2]: row[6] for row in window} | {
            row[3]: row[7] for row in window
        }
        yield [row[1:5] for row in window], [row[5] for row in window], targets


@pytest.mark.parametrize("rule", LoadRule)
def test_plans_are_within_gap_of_brute_force_optimum(spark, odd_dir, rule):
    planning = hourly_planning(spark, odd_dir).with_settings(
        depth=1, max_pair_miles=0.45
    )
    min_load = rule.least_load(Terms())
    num_profitable_windows = 0
    for tours, bikes, targets in split_plan_by_window(planning.best_plan(rule=rule)):
        gain = brute_force.validate_and_score_plan(
            tours, bikes, targets, Terms(), min_load
        )
        optimal_gain = brute_force.compute_optimal_gain(
            tours, targets, Terms(), min_load
        )
        assert (
            (1 - rule.default_gap) * optimal_gain - 1e-9 <= gain <= optimal_gain + 1e-9
        )
        num_profitable_windows += optimal_gain > 0
    assert num_profitable_windows >= 8


@pytest.mark.parametrize("rule", LoadRule)
def test_row_order_and_partitioning_do_not_change_the_plan(spark, odd_dir, rule):
    tours = materialize(hourly_planning(spark, odd_dir).tours())
    shuffled = tours.orderBy(rand(1)).repartition(3)
    assert_same_rows(
        assign_optimal(shuffled, Terms(), rule), assign_optimal(tours, Terms(), rule)
    )
