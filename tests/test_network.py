"""Tests for distributed planning of large windows, with optimality gaps certified by dual bounds."""

import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from dockhop import Area, LoadRule, Settings, Terms, cli
from dockhop.functions.geo import DEFICIT, SURPLUS
from dockhop.functions.graph import find_component_roots
from dockhop.functions.tours import ROLES, WINDOW_KEY
from dockhop.network import districts, parts, search
from dockhop.network.values import bottleneck_values
from dockhop.operators.assignment import assign_optimal
from dockhop.plans.network import build_network_planning, plan_network
from dockhop.plans.requests import plan_requests
from dockhop.queries.inputs import hourly_planning
from dockhop.runtime import ROWS_PER_TASK, materialize, run_concurrently
from tests import brute_force, tables
from tests.compare import assert_same_rows, rows, run_reference_query
from tests.tables import at
from tests.test_exports import read_csv_rows
from tests.test_scale import NO_BROADCAST_CONF, create_configured_session

CITY = Area(*tables.CITY_AREA)


def make_shortlists(spark, windows: list[tuple[list[tuple], dict]]):
    """Build one window per (tours, targets) pair, with stations placed on a line in ID order."""
    schema = """window_start timestamp_ntz, trip_id long, surplus_id long, deficit_id long,
        detour double, surplus long, deficit long"""
    records = [
        (
            at(hour, 1),
            trip_id,
            surplus_id,
            deficit_id,
            float(detour),
            targets[surplus_id],
            targets[deficit_id],
        )
        for hour, (tours, targets) in enumerate(windows)
        for trip_id, surplus_id, deficit_id, detour in tours
    ]
    coord_exprs = (
        f"{role}_id / 1000 AS {role}_{axis}"
        for role in ROLES
        for axis in ("lat", "lon")
    )
    return (
        spark.createDataFrame(records, schema).coalesce(2).selectExpr("*", *coord_exprs)
    )


def by_window(df) -> list[tuple[list[tuple], dict, list[dict]]]:
    """Return (tours, targets, rows) for each window, ordered by window start."""
    windows = defaultdict(lambda: ([], {}, []))
    for row in df.toArrow().to_pylist():
        tours, targets, window_rows = windows[row["window_start"]]
        tours.append(
            (row["trip_id"], row["surplus_id"], row["deficit_id"], row["detour"])
        )
        targets.update(
            {row["surplus_id"]: row["surplus"], row["deficit_id"]: row["deficit"]}
        )
        window_rows.append(row)
    return [windows[start] for start in sorted(windows)]


def validate_gains_and_bounds(
    plan, rule: LoadRule, terms: Terms = Terms()
) -> list[tuple[float, float]]:
    """Assert the plan is feasible and within the optimality gap; return (gain, bound) per window."""
    results = []
    for tours, targets, window_rows in by_window(plan):
        bikes, (bound,) = [row["bikes"] for row in window_rows], {
            row["upper_bound"] for row in window_rows
        }
        gain = brute_force.validate_and_score_plan(
            tours, bikes, targets, terms, rule.least_load(terms)
        )
        assert (1 - rule.default_gap) * bound - 1e-5 <= gain <= bound + 1e-5
        results.append((gain, bound))
    return results


def generate_random_windows(count: int) -> list[tuple[list[tuple], dict]]:
    """Generate windows small enough to brute-force, with duplicate trips and unprofitable tours."""
    rng = random.Random(1)
    pairs = [(a, b) for a in (0, 2) for b in (1, 3)]
    windows = []
    for _ in range(count):
        trip_templates = [
            [
                (*pair, rng.choice([0, 0.2, rng.random(), 1.4]))
                for pair in rng.sample(pairs, k)
            ]
            for k in rng.choices([1, 1, 2, 3], k=3)
        ]
        tours = [
            (trip, *tour) for trip in range(7) for tour in rng.choice(trip_templates)
        ]
        windows.append(
            (tours, {station: rng.choice([1, 2, 4, 5, 8]) for station in range(4)})
        )
    return windows


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """A planning run over 240 stations, small enough to solve in a single task."""
    data_dir = tables.write(
        tmp_path_factory.mktemp("town"), **tables.generate_city_tables(240, 500)
    )
    return hourly_planning(spark, data_dir).with_settings(area=CITY, depth=12)


@pytest.fixture(scope="module")
def town_tours(town):
    return materialize(town.tours(*SURPLUS, *DEFICIT))


def test_plans_1600_station_network_in_districts(spark, tmp_path):
    large = tables.generate_city_tables(1600, 5000)
    small = tables.generate_city_tables(30, 100, hour=1, seed=1)
    data_dir = tables.write(
        tmp_path / "both", **{name: large[name] + small[name] for name in large}
    )
    planning = hourly_planning(spark, data_dir).with_settings(area=CITY)
    plan = planning.audited(planning.best_plan("fare"), LoadRule.VARIABLE)
    assert len(validate_gains_and_bounds(plan, LoadRule.VARIABLE)) == 2
    assert len(by_window(plan)[0][1]) > 1590
    small_planning = hourly_planning(
        spark, tables.write(tmp_path / "alone", **small)
    ).with_settings(area=CITY)
    assert_same_rows(
        plan.filter("hour(window_start) = 1"), small_planning.best_plan("fare")
    )


@pytest.mark.parametrize(
    ("rule", "terms"),
    [(LoadRule.FIXED, Terms()), (LoadRule.VARIABLE, Terms(300, 5, 700))],
)
def test_district_plan_is_consistent_with_single_task_plan(
    spark, town_tours, rule, terms
):
    plan = search.assign_across_tasks(town_tours, terms, rule, district_stations=90)
    ((gain, bound),) = validate_gains_and_bounds(plan, rule, terms)
    single_task_plan = assign_optimal(town_tours, terms, rule)
    ((single_task_gain, single_task_bound),) = validate_gains_and_bounds(
        single_task_plan, rule, terms
    )
    assert (
        single_task_gain <= bound
        and gain <= single_task_bound + 1e-6
        and bound != single_task_bound
    )


def test_plan_is_independent_of_row_order_other_windows_and_broadcasts(
    spark, town_tours
):
    next_window_start = town_tours.window_start + (at(1) - at(0))
    next_window_tours = town_tours.filter("trip_id % 3 > 0").withColumn(
        "window_start", next_window_start
    )
    combined = next_window_tours.union(town_tours).orderBy("deficit_id").toArrow()
    combined = (
        create_configured_session(spark, NO_BROADCAST_CONF)
        .createDataFrame(combined, town_tours.schema)
        .repartition(5)
    )
    baseline_plan, combined_plan = run_concurrently(
        spark,
        lambda tours: search.assign_across_tasks(
            tours, Terms(), LoadRule.FIXED, WINDOW_KEY, 0.3, 45
        ),
        [town_tours, combined],
    )
    assert rows(combined_plan.filter("hour(window_start) = 0")) == rows(baseline_plan)


@pytest.mark.parametrize("rule", LoadRule)
def test_small_windows_match_brute_force(spark, rule):
    windows = generate_random_windows(60)
    min_load = rule.least_load(Terms())
    optimal_gains = [
        brute_force.compute_optimal_gain(*window, Terms(), min_load)
        for window in windows
    ]
    tours_df = make_shortlists(spark, windows)
    plan = search.assign_across_tasks(tours_df, Terms(), rule, max_gap=0)
    assert validate_gains_and_bounds(plan, rule) == [
        pytest.approx((x, x), abs=1e-4) for x in optimal_gains
    ]
    profitable_df = parts.filter_profitable_tours(tours_df, Terms(), min_load)
    assert (
        parts.drop_dominated_tours(profitable_df, min_load).count()
        < 0.9 * profitable_df.count()
    )


def test_independent_districts_run_in_separate_tasks(spark, monkeypatch):
    windows = generate_random_windows(30)
    tours = []
    targets = {}
    partition_counts = []
    for id_offset, (window_tours, window_targets) in zip(range(0, 300, 10), windows):
        tours += [
            (*(id_offset + id_ for id_ in tour[:3]), tour[3]) for tour in window_tours
        ]
        targets |= {
            id_offset + station: target for station, target in window_targets.items()
        }

    def assign_optimal_spy(df, *args):
        partition_counts.append(
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return assign_optimal(df, *args)

    monkeypatch.setattr(search, "assign_optimal", assign_optimal_spy)
    tours_df = make_shortlists(spark, [(tours, targets)])
    plan = search.assign_across_tasks(tours_df, Terms(), LoadRule.FIXED)
    optimal_gain = sum(
        brute_force.compute_optimal_gain(*window, Terms(), 4) for window in windows
    )
    assert (
        validate_gains_and_bounds(plan, LoadRule.FIXED)[0][0] >= 0.98 * optimal_gain
        and partition_counts[0] > 1
    )


def test_large_requests_are_distributed_with_per_request_terms(
    spark, tmp_path, monkeypatch
):
    terms = [(2.0, 4, 6.0, 1.0), (3.0, 2, 1.0, 1.0), (2.0, 4, 6.0, 0.7)]
    request_rows = [
        (n, at(), at(1), *tables.STUDY_AREA, *params, 1.0, 50)
        for n, params in enumerate(terms)
    ]
    data_dir = tables.write(
        tmp_path / "data", **tables.make_worked_example(), run_requests=request_rows
    )
    source = hourly_planning(spark, data_dir).source
    single_task_df = plan_requests(
        source, source.table("run_requests"), str(tmp_path), "archive"
    )
    monkeypatch.setattr(search, "PAIRS_PER_TASK", 2)
    spy = Mock(wraps=search.assign_across_tasks)
    monkeypatch.setattr(search, "assign_across_tasks", spy)
    distributed_df = plan_requests(
        source, source.table("run_requests"), str(tmp_path), "archive"
    )
    assert_same_rows(distributed_df, single_task_df)
    assert spy.call_count == 2 and rows(single_task_df, "pairs") == [(2,), (3,), (3,)]


def test_duplicate_trips_are_pruned_to_station_capacity(spark):
    """Three loads can use at most three duplicate trips, and trip 888 is always free for station 1."""
    duplicates = [
        (trip_id, surplus_id, 9, 0.1) for trip_id in range(500) for surplus_id in (1, 2)
    ]
    tours = [*duplicates, (777, 2, 9, 0.2), (888, 1, 9, 0.05)]
    profitable_df = parts.filter_profitable_tours(
        make_shortlists(spark, [(tours, {1: 5, 2: 9, 9: 40})]), Terms(), 4
    )
    expected = [(0, 2), (1, 2), (2, 2), (888, 1)]
    assert (
        rows(parts.drop_dominated_tours(profitable_df, 4), "trip_id", "surplus_id")
        == expected
    )


def test_components_share_only_stations_with_non_binding_quotas(spark):
    tours = [
        (1, 1, 9),
        (2, 1, 9),
        (3, 2, 9),
        (4, 2, 9),
        (4, 3, 9),
        (5, 3, 9),
        (6, 4, 9),
    ]
    window = [(*tour, 0.1) for tour in tours], {1: 4, 2: 4, 3: 7, 4: 4, 9: 28}
    profitable_df = parts.filter_profitable_tours(
        make_shortlists(spark, [window]), Terms(), 4
    )
    components_df = (
        parts.with_component_ids(profitable_df).select("trip_id", "part").distinct()
    )
    assert rows(components_df) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 4)]


def test_distributed_connected_components_match_local_result(spark):
    endpoints = np.random.default_rng(0).integers(0, 3000, (2, 2, 2000))
    edges = {
        "key": np.arange(2).repeat(2000),
        "node": endpoints[0].ravel(),
        "root": endpoints[1].ravel(),
    }
    edges_df = create_configured_session(spark, {ROWS_PER_TASK: 100}).createDataFrame(
        pa.table(edges)
    )
    roots = [find_component_roots(3000, *endpoints[:, key]) for key in (0, 1)]
    expected = [
        (key, node, roots[key][node])
        for key in (0, 1)
        for node in np.unique(endpoints[:, key])
    ]
    assert rows(parts.connected_components(edges_df, ["key"])) == expected


def test_districts_are_bounded_and_vary_by_round_with_colocated_stations():
    lat = np.append(np.full(300, 40.0), np.random.default_rng(0).uniform(40, 41, 700))
    stations = pa.table(
        {"station_id": np.arange(1000), "lat": lat, "lon": lat[::-1] % 0.1}
    )
    first, second = (
        districts._partition_spatially(stations, 64, round_num)["district"]
        for round_num in (1, 2)
    )
    assert np.bincount(first).max() <= 64 >= np.bincount(second).max()
    assert len(first.unique()) < 32 and first != second


def test_falls_back_to_full_solve_when_dual_bound_is_loose(spark, monkeypatch):
    """The three tours conflict pairwise, so taking half of each beats any integer solution."""
    monkeypatch.setattr(districts, "ROUNDS_PER_SIZE", 1)
    window = [(1, 0, 1, 0.0), (1, 2, 3, 0.0), (2, 0, 3, 0.0)], dict.fromkeys(
        range(4), 4
    )
    tours_df = make_shortlists(spark, [window])
    plan = search.assign_across_tasks(
        tours_df, Terms(), LoadRule.FIXED, district_stations=2
    )
    assert validate_gains_and_bounds(plan, LoadRule.FIXED) == [
        pytest.approx((8, 8), abs=1e-4)
    ]


def validate_dual_totals(duals_df, tours_df) -> list[float]:
    """Assert dual feasibility for every load of every tour; return the dual objective per window."""
    duals, totals = {}, defaultdict(float)
    for start, role, resource, quota, value in duals_df.collect():
        assert 0 <= value < np.inf
        duals[start, role, resource] = value
        totals[start] += quota * value
    for tour in tours_df.toArrow().to_pylist():
        start = tour["window_start"]
        trip_dual, *station_duals = (
            duals[start, role, tour[f"{role}_id"]] for role in ("trip", *ROLES)
        )
        for load in range(1, min(4, tour["surplus"], tour["deficit"]) + 1):
            assert (
                trip_dual + load * sum(station_duals)
                >= 2 * load - 6 * tour["detour"] - 1e-9
            )
    return [totals[start] for start in sorted(totals)]


def test_dual_values_match_hand_calculation(spark):
    """Trip 1 is the bottleneck at four bikes; so is station 3 at two, as trip 3 could carry more."""
    window = [(1, 1, 2, 0.5), (2, 3, 2, 0.0), (3, 3, 2, 0.0), (4, 1, 2, 1.5)], {
        1: 9,
        2: 30,
        3: 2,
    }
    stations = [
        ("surplus", 1, 9),
        ("deficit", 2, 30),
        ("surplus", 3, 2),
        ("deficit", 4, 5),
    ]
    schema = "window_start timestamp_ntz, role string, station_id long, quota long"
    quotas_df = spark.createDataFrame([(at(0, 1), *row) for row in stations], schema)
    duals_df = bottleneck_values(make_shortlists(spark, [window]), quotas_df, Terms())
    unit_values = {
        row[:2]: row[2] for row in rows(duals_df, "role", "resource_id", "unit_value")
    }
    expected = dict.fromkeys(unit_values, 0) | {("trip", 1): 5, ("surplus", 3): 2}
    assert len(unit_values) == 8 and unit_values == pytest.approx(expected, abs=1e-5)


def test_district_dual_values_are_near_optimal(spark, town, town_tours):
    (optimal_total,), (district_total,) = (
        validate_dual_totals(
            bottleneck_values(town_tours, town.quotas, Terms(), 0.02, size), town_tours
        )
        for size in (400, 100)
    )
    assert optimal_total < district_total <= 1.02 * optimal_total


def test_network_command_writes_both_plans_and_bounds(spark, worked_dir, tmp_path):
    planning = hourly_planning(spark, worked_dir)
    planning.targets.write.parquet(f"{tmp_path}/targets")
    planning.trips.write.parquet(f"{tmp_path}/trips")
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("targets", "trips", "out")]
    cli.main(["network", *path_args, "--max-gap=0"], spark)
    ((tours, targets, _),) = by_window(planning.tours())
    moves, runs = (
        read_csv_rows(tmp_path / "out" / name) for name in ("selected_tours", "run")
    )
    assert sorted(run["load_rule"] for run in runs) == ["fixed", "variable"]
    for run in runs:
        min_load = LoadRule(run["load_rule"]).least_load(Terms())
        written_gain = sum(
            float(move["gain"])
            for move in moves
            if move["load_rule"] == run["load_rule"]
        )
        optimal_gain = pytest.approx(
            brute_force.compute_optimal_gain(tours, targets, Terms(), min_load)
        )
        assert [written_gain, float(run["gain"]), float(run["upper_bound"])] == [
            optimal_gain
        ] * 3


def test_accepts_empty_network_and_rejects_conflicting_rows(
    spark, worked_dir, tmp_path
):
    planning = hourly_planning(spark, worked_dir)
    targets = materialize(planning.targets)
    trips = planning.trips
    plans = plan_network(targets.limit(0), trips, str(tmp_path), rules=[LoadRule.FIXED])
    assert plans[LoadRule.FIXED].isEmpty()
    with pytest.raises(ValueError, match="several targets"):
        build_network_planning(
            targets.withColumn("surplus", targets.deficit), trips, Settings()
        )
    with pytest.raises(ValueError, match="is repeated"):
        build_network_planning(targets.union(targets), trips.union(trips), Settings())
