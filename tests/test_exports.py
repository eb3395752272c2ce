"""Test that reports are exported losslessly to fixed paths and that reruns archive old output."""

import csv
import json
from contextlib import suppress
from itertools import count, product

import pytest

from dockhop import Schedule, Terms
from dockhop.plans import history
from dockhop.queries.inputs import hourly_planning
from dockhop.sources import exports, programmes
from dockhop.sources.files import Folder
from tests.compare import assert_same_rows
from tests.tables import EDGE_CASE_NAMES, at


def read_csv_rows(folder) -> list[dict]:
    """Read all CSV files under a folder recursively, as an external consumer would."""
    lines_per_file = (file.read_text().splitlines() for file in folder.rglob("*.csv"))
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def test_values_round_trip_through_csv_and_rerun_replaces_report(spark, tmp_path):
    numbers = [None, float("nan"), float("-inf"), 1 / 3, 5e-324, 1e22]
    names = EDGE_CASE_NAMES + [
        "".join(chars) for chars in product('a "\\,\n\r\0#', repeat=3)
    ]
    data = [
        (n, name, numbers[n % 6], at(seconds=n * 1e-6)) for n, name in enumerate(names)
    ]
    report_df = spark.createDataFrame(
        data, "n int, name string, x double, time timestamp_ntz"
    )
    exports.write_report(spark.range(3), str(tmp_path), "report")
    assert_same_rows(
        exports.write_report(report_df, str(tmp_path), "report"), report_df
    )
    assert sorted(row["id"] for row in read_csv_rows(tmp_path / "_earlier")) == [
        "0",
        "1",
        "2",
    ]


def test_failed_publish_leaves_existing_reports_unchanged(spark, tmp_path):
    exports.write_report(spark.range(1), str(tmp_path), "first")
    failing_df = spark.range(1).selectExpr("if(id = 0, raise_error('lost'), id) AS id")
    reports = {
        "first": exports.Report(spark.range(5)),
        "second": exports.Report(failing_df),
    }
    with pytest.raises(Exception, match="lost"):
        exports.publish(reports, str(tmp_path))
    assert exports.get_current_folders(spark, str(tmp_path)) == {
        "first": [f"{tmp_path}/first"]
    }
    assert read_csv_rows(tmp_path / "first") == [{"id": "0"}]


def test_write_report_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "report").mkdir()
    with pytest.raises(FileExistsError, match="no earlier report"):
        exports.write_report(spark.range(1), str(tmp_path), "report")
    assert [path.name for path in tmp_path.rglob("*")] == ["report"]


def test_publish_run_fully_replaces_previous_run(spark, odd_dir, worked_dir, tmp_path):
    history.publish_run(hourly_planning(spark, odd_dir), str(tmp_path))
    overrides = {
        "terms": Terms(price=3),
        "schedule": Schedule(stop=at(5)),
        "max_gap": 0,
    }
    planning = hourly_planning(spark, worked_dir).with_settings(**overrides)
    published = history.publish_run(planning, str(tmp_path))

    names = ("history", "run", "selected_tours")
    assert [export.path for export in published.values()] == [
        f"{tmp_path}/{x}" for x in names
    ]
    (kpis,), (run,), moves = (read_csv_rows(tmp_path / name) for name in names)
    assert (run["price"], run["shortlist_depth"], run["status"]) == (
        "3.0",
        "50",
        "optimal",
    )
    assert run["selected_tours"] == kpis["selected_tours"] == str(len(moves))
    assert float(run["gain"]) == pytest.approx(
        sum(float(move["gain"]) for move in moves)
    )
    settings = json.loads((tmp_path / "run" / "_SETTINGS").read_text())
    assert (settings["schedule.stop"], settings["area.min_lat"]) == (
        str(at(5)),
        "40.70207",
    )
    with pytest.raises(FileExistsError, match="published report"):
        history.resume_history(planning, str(tmp_path))


def test_map_export_writes_one_geojson_line_per_tour(spark, worked_dir, tmp_path):
    moves_df = hourly_planning(spark, worked_dir).quick_moves(*exports.STOP_COLUMNS)
    for _ in range(2):
        exports.write_map_features(moves_df, str(tmp_path))
    files = (tmp_path / "map").rglob("day=2014-05-01/*.json")
    features = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    tour_ids = [feature["properties"]["tour_id"] for feature in features]
    assert sorted(tour_ids) == ["t1t_s1s_s3s", "t2t_s1s_s3s", "t3t_s2s_s4s"]
    first_feature = features[tour_ids.index("t1t_s1s_s3s")]
    assert first_feature["type"] == "Feature"
    assert first_feature["geometry"] == {
        "type": "LineString",
        "coordinates": [
            [-73.991, 40.718],
            [-73.99, 40.72],
            [-73.99, 40.73],
            [-73.989, 40.732],
        ],
    }


def test_writes_one_mps_file_per_window(spark, worked_dir, tmp_path):
    columns = (
        "trip_id long, surplus_id long, deficit_id long, surplus long, deficit long"
    )
    tours_df = spark.createDataFrame(
        [(at(hour, 1), 7, -1, 3, 6, 5, 0.25) for hour in (0, 1)],
        f"window_start timestamp_ntz, {columns}, detour double",
    )
    programmes.write_programmes(
        tours_df, str(tmp_path), hourly_planning(spark, worked_dir).settings
    )
    (file,) = (tmp_path / "models").glob("window=20140501T010100.000000/part-*")
    assert [line.strip() for line in file.read_text().splitlines()] == [
        *("NAME rebalancing", "OBJSENSE", "MAX", "ROWS", "N objective"),
        *("L deficit_3", "L link_t7t_s-1s_s3s", "L surplus_-1", "L trip_7"),
        *("COLUMNS", "first 'MARKER' 'INTORG'"),
        "bikes_t7t_s-1s_s3s deficit_3 1.0",
        "bikes_t7t_s-1s_s3s link_t7t_s-1s_s3s 1.0",
        "bikes_t7t_s-1s_s3s objective 2.0",
        "bikes_t7t_s-1s_s3s surplus_-1 1.0",
        "selected_t7t_s-1s_s3s link_t7t_s-1s_s3s -1000.0",
        "selected_t7t_s-1s_s3s objective -1.5",
        "selected_t7t_s-1s_s3s trip_7 1.0",
        *(
            "last 'MARKER' 'INTEND'",
            "RHS",
            "limits deficit_3 5",
            "limits link_t7t_s-1s_s3s 0",
        ),
        *(
            "limits surplus_-1 6",
            "limits trip_7 1",
            "BOUNDS",
            "UP bounds bikes_t7t_s-1s_s3s 4",
        ),
        *("UP bounds selected_t7t_s-1s_s3s 1", "ENDATA"),
    ]


def test_plan_history_archives_tours_from_previous_run(spark, worked_dir, tmp_path):
    planning = hourly_planning(spark, worked_dir)
    history.publish_run(planning, str(tmp_path))
    history.plan_history(planning.with_settings(terms=Terms(capacity=2)), str(tmp_path))
    assert list(exports.get_current_folders(spark, str(tmp_path))) == ["history", "run"]
    assert [row["capacity"] for row in read_csv_rows(tmp_path / "run")] == ["2"]
    assert len(list(tmp_path.glob("_earlier/*/selected_tours"))) == 1


def test_crash_between_renames_never_exposes_mixed_runs(spark, tmp_path, monkeypatch):
    original_rename = Folder.rename
    reports_by_run = {"old": ["a", "b", "c"], "new": ["b", "c", "d"]}

    def publish(folder, run: str) -> None:
        report = exports.Report(spark.sql("SELECT ? AS run", [run]))
        exports.publish(dict.fromkeys(reports_by_run[run], report), str(folder))

    def completes_within(max_renames: int, func, *args) -> bool:
        remaining_renames = iter(range(max_renames))

        def rename_or_crash(self, *names):
            if next(remaining_renames, None) is None:
                raise InterruptedError
            original_rename(self, *names)

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(Folder, "rename", rename_or_crash)
            func(*args)
            return True
        return False

    def get_visible_runs(folder) -> dict[str, str]:
        return {
            path.name: row["run"]
            for path in folder.glob("[a-z]")
            for row in read_csv_rows(path)
        }

    for max_renames in count():
        folder = tmp_path / str(max_renames)
        publish(folder, "old")
        if completes_within(max_renames, publish, folder, "new"):
            break
        assert len(set(get_visible_runs(folder).values())) <= 1
        if max_renames:
            with pytest.raises(RuntimeError, match="recover it first"):
                exports.get_current_folders(spark, str(folder))
        while not completes_within(1, exports.recover, spark, str(folder)):
            assert len(set(get_visible_runs(folder).values())) <= 1
        expected_run = "new" if max_renames else "old"
        assert get_visible_runs(folder) == dict.fromkeys(
            reports_by_run[expected_run], expected_run
        )
        assert len(read_csv_rows(folder)) == 6
    assert max_renames == 8

    assert not completes_within(3, publish, folder, "old")
    publish(folder, "new")
    assert get_visible_runs(folder) == dict.fromkeys(reports_by_run["new"], "new")
    assert len(read_csv_rows(folder / "_earlier")) == 9
