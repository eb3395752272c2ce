"""Tests that query plans for large and skewed data give the same results when forced on small data."""

import random
import re
import statistics
from bisect import bisect_left
from datetime import timedelta

import pytest

from dockhop.functions.geo import MILES_PER_DEGREE
from dockhop.operators.skew import (
    count_below,
    exact_median,
    lookup_join,
    estimate_size_bytes,
)
from dockhop.plans import requests
from dockhop.plans.dispatch import replay_dispatch
from dockhop.queries import tours
from dockhop.queries.inputs import hourly_planning
from dockhop.runtime import BROADCAST_BYTES, ROWS_PER_TASK, TRIPS_PER_TASK
from dockhop.settings import Schedule
from dockhop.sources.tables import ParquetFolder
from tests import brute_force, tables
from tests.compare import assert_same_rows, rows, run_reference_query

NO_BROADCAST_CONF = {BROADCAST_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
TINY_TASKS_CONF = {
    TRIPS_PER_TASK: 10,
    ROWS_PER_TASK: 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def create_configured_session(spark, options: dict):
    """Create an isolated SparkSession with the given config options."""
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, str(value))
    return session


def get_physical_plan(df) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with most trips in one window, a third of those on the same route."""
    rng = random.Random(3)
    base_tables = tables.generate_edge_case_tables()

    def random_point() -> tuple:
        return rng.uniform(40.71, 40.75), rng.uniform(-74.005, -73.98)

    hot_route = (40.721, -73.999), (40.739, -73.986)
    endpoints = [hot_route] * 400 + [
        (random_point(), random_point()) for _ in range(800)
    ]
    hot_trips = [
        tables.trip(10_000 + n, tables.at(0, 30), *pair)
        for n, pair in enumerate(endpoints)
    ]
    base_trips = [
        row for row in base_tables["taxi_trips"] if row[1] and row[1] <= tables.at(2)
    ]
    return tables.write(
        tmp_path_factory.mktemp("crowded"),
        **{**base_tables, "taxi_trips": hot_trips + base_trips},
    )


@pytest.mark.parametrize("salt_by", ["id", "key"], ids=["distinct rows", "equal rows"])
def test_salted_join_spreads_hot_key_across_partitions(spark, salt_by):
    spark = create_configured_session(
        spark, TINY_TASKS_CONF | NO_BROADCAST_CONF | {ROWS_PER_TASK: 100}
    )
    facts = spark.range(0, 9000, 1, 64).selectExpr("id", "if(id < 8000, 0, id) AS key")
    lookup = spark.range(8500).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(
        facts, lookup, ["key"], estimate_size_bytes(lookup), [salt_by], how="left"
    )
    assert_same_rows(joined, facts.join(lookup, "key", "left"))
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in partition_sizes.collect()) < 2500


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates executor loss by dropping shuffle output and cached blocks."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss() -> None:
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd in spark._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    return simulate_executor_loss


def test_plan_survives_executor_loss(spark, crowded_dir, lose_executor):
    plan = hourly_planning(
        create_configured_session(spark, {TRIPS_PER_TASK: 100}), crowded_dir
    ).best_plan()
    expected = plan.collect()
    lose_executor()
    assert expected and sorted(plan.collect()) == sorted(expected)


def test_size_estimate_rejects_string_columns(spark):
    with pytest.raises(TypeError, match="label"):
        estimate_size_bytes(spark.sql("SELECT 1 AS id, 'x' AS label"))


def test_exact_median(spark):
    rng = random.Random(5)
    groups = [
        [1.0],
        [1.0, 4.0],
        [2.0] * 30_000 + [9.0] * 30_000,
        [3.0] * 30_001 + [1.0] * 20_000,
    ]
    groups += [
        [rng.lognormvariate(0, 1) for _ in range(size)] for size in (3, 40_000, 40_001)
    ]
    values = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    medians = exact_median(
        spark.createDataFrame(values, "key int, x double"), "key", "x", "median"
    )
    assert rows(medians) == [
        (key, statistics.median(group)) for key, group in enumerate(groups)
    ]


def test_binary_search(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(10)
        for value in range(-1, 20)
    ]
    df = spark.createDataFrame(cases, "marks array<int>, x int")
    result_df = count_below(df, "marks", "x", 9, "n")
    assert [row.n for row in result_df.collect()] == [
        bisect_left(*case) for case in cases
    ]


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    planning = hourly_planning(spark, small_dir)
    targets_plan = get_physical_plan(planning.targets)
    assert "StringContains(status,Active)" in targets_plan
    assert "GreaterThanOrEqual(record_timestamp," in targets_plan
    assert "received_at" not in targets_plan
    shortlist_plan = get_physical_plan(planning.tours())
    assert "LessThanOrEqual(pickup_datetime," in shortlist_plan
    assert "LessThanOrEqual(dropoff_latitude," in shortlist_plan
    assert "fare_amount" not in shortlist_plan


def test_best_plan_shuffles_only_trips(spark, small_dir):
    plan = get_physical_plan(hourly_planning(spark, small_dir).best_plan())
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert [name for name in operators if "Join" in name] == ["BroadcastHashJoin"]
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("Generate")


def test_skewed_window_applies_partial_top_k_before_shuffle(spark, crowded_dir):
    spark = create_configured_session(spark, TINY_TASKS_CONF)
    plan = get_physical_plan(hourly_planning(spark, crowded_dir).tours())
    assert "row_number(), 50, Partial" in plan


def test_unskewed_windows_are_ranked_without_shuffling_tours(spark, small_dir):
    plan = get_physical_plan(tours.rank_by_surplus(spark, small_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == operators.count("BroadcastHashJoin") == 1
    assert operators.index("Exchange") < operators.index("Generate")


def test_trips_are_counted_only_once(spark, crowded_dir):
    spark = create_configured_session(spark, {TRIPS_PER_TASK: 10_000})
    planning = hourly_planning(spark, crowded_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    splits = planning.search_for(
        planning.trips.mapInArrow(count_rows, planning.trips.schema)
    ).split()
    assert None not in splits and rows_read.value == planning.trips.count()


def test_distant_windows_push_down_separate_time_ranges(spark, odd_dir):
    planning = hourly_planning(spark, odd_dir)
    starts = [(tables.at(0, 1),), (tables.at(31 * 24, 1),)]
    windows = spark.createDataFrame(starts, "window_start timestamp_ntz")
    restricted = planning.restricted_to(windows)
    assert restricted.only_spans == tuple(
        (t, t + timedelta(minutes=59)) for (t,) in starts
    )
    assert "Or(And(GreaterThanOrEqual(record_timestamp," in get_physical_plan(
        restricted.targets
    )
    assert "Or(And(GreaterThanOrEqual(pickup_datetime," in get_physical_plan(
        restricted.trips
    )
    assert (
        rows(restricted.quotas)
        == rows(planning.quotas.join(windows, "window_start"))
        != []
    )


def test_oversized_request_does_not_affect_top_k_or_grid_of_other_requests(
    spark, crowded_dir, tmp_path
):
    spark = create_configured_session(spark, {TRIPS_PER_TASK: 10})
    typical_request = (
        1,
        tables.at(0),
        tables.at(1),
        *tables.STUDY_AREA,
        2,
        4,
        6,
        1,
        1,
        50,
    )
    oversized_request = (
        2,
        tables.at(0),
        tables.at(9000),
        -90,
        90,
        -180,
        180,
        2,
        4,
        6,
        1,
        1,
        1_000_000,
    )
    request_source = ParquetFolder(
        spark, tables.write(tmp_path, run_requests=[typical_request, oversized_request])
    )
    requests_df = requests._with_grid_and_bucket_level(
        request_source.table("run_requests")
    )
    expected = [(1, 0, pytest.approx(1 / MILES_PER_DEGREE)), (2, 4, 180 / 64)]
    assert rows(requests_df, "request_id", "level", "cell_height") == expected
    source = ParquetFolder(spark, crowded_dir)
    partner_lists = requests.stations.partner_lists(
        requests._build_station_pairs(source, "archive", requests_df)
    )
    plan = get_physical_plan(requests._build_plans(source, partner_lists, requests_df))
    assert "row_number(), 50, Partial" in plan


@pytest.mark.parametrize("trips_per_task", [10, 10_000, 100_000])
def test_dispatch_matches_sequential_simulation(spark, crowded_dir, trips_per_task):
    planning = hourly_planning(
        create_configured_session(spark, {TRIPS_PER_TASK: trips_per_task}), crowded_dir
    )
    planning = planning.with_settings(schedule=Schedule(tables.at(-1, 1), tables.at(3)))
    expected = brute_force.simulate_dispatch(
        planning.trips.collect(), planning.pairs.collect()
    )
    moves = replay_dispatch(planning)
    assert rows(moves, "trip_id", "surplus_id", "deficit_id", "bikes") == expected
    assert any(trip_id >= 10_000 for trip_id, *_ in expected)
