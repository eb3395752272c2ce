"""Test that top-N limits apply before the shuffle even above Spark's own pushdown threshold."""

import random
import re

import pytest

from dockhop import Area, Schedule
from dockhop.operators.top import top_n_per_key, top_n_per_partition
from dockhop.plans import dispatch
from dockhop.queries.inputs import hourly_planning
from dockhop.runtime import TRIPS_PER_TASK
from tests import brute_force, tables
from tests.compare import assert_same_rows, rows, run_reference_query
from tests.tables import at
from tests.test_scale import get_physical_plan, create_configured_session

SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}


def is_limit_pushed_into_search(df) -> bool:
    operators = " ".join(
        re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)
    )
    pushdown_pattern = (
        r"Generate( Filter| Project)* Sort MapInArrow( Project)* Exchange"
    )
    return bool(re.search(pushdown_pattern, operators))


@pytest.mark.parametrize("depth", [1, 37, 1500])
def test_top_n_matches_row_number_per_partition_and_globally(spark, depth):
    key_expr = f"CASE WHEN id % 3 = 0 THEN {2**62} WHEN id % 1000 > 1 THEN {2**62} + id % 50 END AS key"
    input_df = create_configured_session(spark, SMALL_BATCHES_CONF).range(
        0, 30_000, 1, 4
    )
    input_df = input_df.selectExpr(
        "id", key_expr, "id % 2 AS side", "id * 7919 % 101 AS value"
    )
    keys, order_by = ["key"], ["-value", "id"]

    def flag_top_n(*partition_by: str):
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY -value, id)"
        return input_df.selectExpr("*", f"{row_number_expr} <= {depth} AS wanted")

    expected_per_partition_df = (
        flag_top_n("id div 7500", "key").filter("wanted OR key IS NULL").drop("wanted")
    )
    assert_same_rows(
        top_n_per_partition(input_df, keys, order_by, depth), expected_per_partition_df
    )
    expected_global_df = flag_top_n("key", "side").filter("wanted").drop("wanted")
    assert_same_rows(
        top_n_per_key(input_df, [*keys, "side"], order_by, depth), expected_global_df
    )


@pytest.mark.parametrize("trips_per_task", [10, 100_000], ids=["crowded", "ordinary"])
def test_dispatch_with_2000_stations_matches_brute_force(
    spark, tmp_path, trips_per_task
):
    input_tables = tables.generate_city_tables(2000, 0)
    trips_without_ids = [
        row[1:] for row in tables.generate_city_tables(2000, 8, hour=1)["taxi_trips"]
    ]
    input_tables["taxi_trips"] = [
        (n, *trip) for n, trip in enumerate(trips_without_ids * 5)
    ]
    session = create_configured_session(
        spark, {TRIPS_PER_TASK: trips_per_task} | SMALL_BATCHES_CONF
    )
    planning = hourly_planning(
        session, tables.write(tmp_path, **input_tables)
    ).with_settings(area=Area(*tables.CITY_AREA), schedule=Schedule(stop=at(2)))
    moves_df = dispatch.replay_dispatch(planning)
    assert dispatch._max_moves_per_window(planning) > 2000
    assert is_limit_pushed_into_search(moves_df) == (trips_per_task == 10)
    expected = brute_force.simulate_dispatch(
        planning.trips.collect(), planning.pairs.collect()
    )
    assert rows(moves_df, "trip_id", "surplus_id", "deficit_id", "bikes") == expected
    assert 8 < len(expected) < 40
