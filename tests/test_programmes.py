"""Tests for single-pass model export and import, including duplicate, null and empty input."""

from collections import Counter

from dockhop.runtime import ROWS_PER_TASK
from dockhop.settings import Settings
from dockhop.sources import exports, programmes
from tests.compare import rows
from tests.tables import at
from tests.test_scale import create_configured_session

COLUMNS = (
    "window_start timestamp_ntz, trip_id long, surplus_id long, deficit_id long,"
    " surplus long, deficit long, detour double"
)
SAMPLE_TOUR = (at(0, 1), 7, 1, 3, 6, 5, 0.25)


def export_tours(spark, output_dir, *tours: tuple) -> exports.Export:
    df = spark.createDataFrame(list(tours), COLUMNS)
    return programmes.write_programmes(df, str(output_dir), Settings())


def read_lines(output_dir) -> list[str]:
    (file,) = output_dir.glob("models/window=20140501T000100.000000/part-*")
    return [line.strip() for line in file.read_text().splitlines()]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_read_scans_files_once(spark, tmp_path):
    plan = get_physical_plan(
        programmes.read_programmes(export_tours(spark, tmp_path, SAMPLE_TOUR))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_write_shuffles_once_before_generating_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(programmes, "publish", lambda reports, *_: reports)
    plan = get_physical_plan(export_tours(spark, tmp_path, SAMPLE_TOUR).rows)
    assert (plan.count("Scan"), plan.count("Exchange")) == (1, 1)
    assert "Generate" not in plan.partition("Exchange")[2]


def test_tours_are_counted_and_saved_in_one_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(programmes, "publish", lambda reports, *_: reports)
    session = create_configured_session(spark, {ROWS_PER_TASK: 2})
    sc = spark.sparkContext
    sc.addJobTag(tmp_path.name)
    try:
        lines_df = export_tours(
            session, tmp_path, SAMPLE_TOUR, SAMPLE_TOUR, (None,) * len(SAMPLE_TOUR)
        ).rows
    finally:
        sc.removeJobTag(tmp_path.name)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc._jsc.sc().statusTracker().getJobIdsForTag(tmp_path.name)) == 1
    assert lines_df.rdd.getNumPartitions() == 60


def test_duplicate_tour_repeats_terms_and_bounds_but_not_constraints(spark, tmp_path):
    other_target = (at(0, 1), 8, 1, 3, 9, 5, 0.5)
    other_window = (at(1, 1), 7, 1, 3, 2, 2, 0.25)
    models = export_tours(
        spark, tmp_path, SAMPLE_TOUR, other_target, SAMPLE_TOUR, other_window
    )
    line_counts = Counter(read_lines(tmp_path))
    assert [line for line in line_counts if line.startswith(("L s", "limits s"))] == [
        *("L surplus_1", "limits surplus_1 6", "limits surplus_1 9")
    ]
    for line, count in line_counts.items():
        assert count == (
            2 if "bikes_t7t" in line or "selected_t7t" in line else 1
        ), line

    terms_df = programmes.read_programmes(models).filter(
        "model_row IN ('surplus', 'trip')"
    )
    assert Counter(
        rows(terms_df, "trip_id", "model_row", "variable_max", "row_limit")
    ) == {
        (7, "surplus", 4, 6): 4,
        (7, "surplus", 4, 9): 4,
        (7, "surplus", 4, 2): 1,
        (7, "trip", 1, 1): 4 + 1,
        (8, "surplus", 4, 6): 1,
        (8, "surplus", 4, 9): 1,
        (8, "trip", 1, 1): 1,
    }


def test_null_id_declares_no_constraint(spark, tmp_path):
    export_tours(spark, tmp_path, SAMPLE_TOUR, (at(0, 1), None, None, 4, 6, 2, 0.5))
    lines = read_lines(tmp_path)
    assert lines[lines.index("N objective") + 1 : lines.index("COLUMNS")] == [
        *("L deficit_3", "L deficit_4", "L link_t7t_s1s_s3s", "L surplus_1", "L trip_7")
    ]
    assert sum(line.startswith("limits") for line in lines) == 5
    assert lines.count("ENDATA") == 1


def test_empty_input_produces_no_terms(spark, tmp_path):
    assert programmes.read_programmes(export_tours(spark, tmp_path)).collect() == []


def test_input_filtered_to_empty_produces_no_terms(spark, tmp_path):
    tours = spark.createDataFrame([SAMPLE_TOUR], COLUMNS)
    for empty_df in (
        tours.limit(0),
        tours.join(tours.filter("trip_id < 0"), "trip_id", "left_semi"),
    ):
        models = programmes.write_programmes(empty_df, str(tmp_path), Settings())
        assert programmes.read_programmes(models).collect() == []
