"""End-to-end tests for the batch jobs."""

import csv
from datetime import datetime, timedelta
from itertools import groupby
from math import inf, nan

import pytest

from dockhop import Area, LoadRule, Schedule, Terms, cli
from dockhop.operators import reports
from dockhop.operators.assignment import LimitViolation
from dockhop.operators.reports import EARNINGS_INPUT_COLUMNS, window_kpis
from dockhop.plans import history, single_window
from dockhop.plans.carryover import plan_with_carryover
from dockhop.plans.planning import Planning
from dockhop.plans.requests import plan_requests
from dockhop.queries import jobs
from dockhop.queries.inputs import hourly_planning, showcase_planning
from dockhop.sources.tables import ParquetFolder, read_trips
from tests import tables
from tests.compare import assert_same_rows, rows, run_reference_query
from tests.tables import STUDY_AREA, at


def read_csv_rows(folder) -> list[dict]:
    lines_per_file = (file.read_text().splitlines() for file in folder.rglob("*.csv"))
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


@pytest.fixture(scope="module")
def unbroken(spark, odd_dir):
    return jobs.plan_history(spark, odd_dir)


@pytest.fixture
def planned(monkeypatch):
    """Record the runs planned by the history jobs, in call order."""
    runs = []
    original_summary = history.checked_summary

    def record_run(planning):
        runs.append(planning)
        return original_summary(planning)

    monkeypatch.setattr(history, "checked_summary", record_run)
    return runs


def test_window_command_rerun_replaces_reports(spark, worked_dir, tmp_path, capsys):
    window_args = [
        "--start",
        "2014-05-01 00:30",
        "--end",
        "2014-05-01 00:30",
        "--layout",
        "archive",
    ]
    path_args = ["--data", worked_dir, "--out", str(tmp_path)]
    for depth in ("50", "2"):
        cli.main(["window", *path_args, *window_args, "--depth", depth], spark)
    assert [row["status"] for row in read_csv_rows(tmp_path / "run")] == ["optimal"]
    assert len(read_csv_rows(tmp_path / "tours")) == 4
    assert {
        row["tour_id"]: row["selected"] for row in read_csv_rows(tmp_path / "tours")
    } == {
        "t1t_s1s_s3s": "true",
        "t2t_s1s_s3s": "false",
        "t3t_s2s_s3s": "false",
        "t3t_s2s_s4s": "true",
    }
    assert {row["surplus_name"] for row in read_csv_rows(tmp_path / "pairs")} == {
        "Corner 1",
        "Corner 2",
    }
    (kpis,) = read_csv_rows(tmp_path / "kpis")
    assert float(kpis["operator_per_mile"]) == pytest.approx(15.925936)
    stdout = capsys.readouterr().out
    assert "delivered_bikes" in stdout and f"pairs: {tmp_path}/pairs\n" in stdout


@pytest.mark.parametrize(
    "command, saved",
    [
        ("history --gap-free --stop 2014-05-02 --max-gap 0", "history"),
        ("publish --stop 2014-05-02", "selected_tours"),
        ("models", "models"),
        ("values", "values"),
        ("dispatch", "dispatch"),
        ("resume --stop 2014-05-02", "history"),
        ("update --until 2014-05-02", "history"),
        ("carryover --memory 1", "carryover"),
        ("load trips", "trips"),
        ("stream targets", "targets"),
        ("query station_targets", "station_targets"),
    ],
)
def test_commands_write_output_files(spark, worked_dir, tmp_path, command, saved):
    cli.main([*command.split(), "--data", worked_dir, "--out", str(tmp_path)], spark)
    assert list((tmp_path / saved).rglob("part-*"))


def test_invalid_settings_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["history", "--data", "in", "--out", "out", "--capacity", "0"])
    assert "at least one bike" in capsys.readouterr().err


def test_single_window_reports_are_consistent(spark, odd_dir, tmp_path):
    window_reports = single_window.plan_window(
        showcase_planning(spark, odd_dir), str(tmp_path)
    )
    full_report_df = jobs.plan_window_full_report(spark, odd_dir)
    assert_same_rows(
        full_report_df.select(*window_reports.tours.columns), window_reports.tours
    )
    assert_same_rows(jobs.plan_window_kpis(spark, odd_dir), window_reports.kpis)
    expected = run_reference_query("showcase_shortlist", odd_dir)
    assert_same_rows(full_report_df.select(*expected.column_names), expected)
    kpis = window_reports.kpis.first()
    selected_pdf = full_report_df.where("selected").toPandas()
    assert (kpis.tours, kpis.delivered_bikes) == (
        expected.num_rows,
        4 * len(selected_pdf),
    )
    assert kpis.mean_detour == pytest.approx(selected_pdf.detour.mean())


def test_resume_after_crash_plans_each_window_once(
    spark, odd_dir, tmp_path, unbroken, planned, monkeypatch
):
    planning = hourly_planning(spark, odd_dir)
    original_summary = history.checked_summary

    def fail_in_june(batch_planning):
        failure_expr = "if(month(window_start) = 6, raise_error('power cut'), true)"
        return original_summary(batch_planning).where(failure_expr)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(history, "checked_summary", fail_in_june)
        history.resume_history(planning, str(tmp_path))
    history.resume_history(planning, str(tmp_path))
    files_before_rerun = set(tmp_path.rglob("*"))
    history_df = history.resume_history(planning, str(tmp_path))

    assert [run.settings.schedule.first.month for run in planned] == [5, 6, 6, 7]
    assert set(tmp_path.rglob("*")) == files_before_rerun
    assert_same_rows(history_df.drop("run_no"), unbroken)
    assert history_df.where("run_no != if(month(window_start) = 5, 1, 2)").isEmpty()
    with pytest.raises(ValueError, match="settings"):
        history.resume_history(planning.with_settings(depth=5), str(tmp_path))


def test_late_rows_insert_replace_and_delete_only_affected_windows(
    spark, tmp_path, planned
):
    hourly_examples = [
        tables.make_worked_example(at(hour, 30), first_id=10 * hour)
        for hour in range(4)
    ]
    late_arrival_time = at(30)
    late_trips = [
        (77, *hourly_examples[2]["taxi_trips"][3][1:]),
        *hourly_examples[3]["taxi_trips"],
    ]
    data_dir = tables.write(
        tmp_path / "data",
        stations=hourly_examples[0]["stations"],
        station_status=[
            row for example in hourly_examples for row in example["station_status"]
        ]
        + [
            tables.make_reading(station, at(1, 40), 0, 20, received=late_arrival_time)
            for station in (1, 2)
        ]
        + [tables.make_reading(99, at(0, 40), 0, 20, received=late_arrival_time)],
        taxi_trips=[
            row for example in hourly_examples[:3] for row in example["taxi_trips"]
        ]
        + [(*row[:-1], late_arrival_time) for row in late_trips],
    )
    planning = hourly_planning(spark, data_dir)
    output_dir = str(tmp_path / "out")
    assert (
        history.update_history(planning, output_dir, until=late_arrival_time).count()
        == 3
    )
    expected = [(at(0, 1), "kept"), (at(2, 1), "replaced"), (at(3, 1), "inserted")]
    for _ in range(2):
        assert (
            rows(history.update_history(planning, output_dir), "window_start", "change")
            == expected
        )
    assert len(planned) == 2
    assert rows(planned[1].only_windows) == [(at(hour, 1),) for hour in (1, 2, 3)]


def test_incremental_history_matches_full_recompute(spark, odd_dir, unbroken):
    assert_same_rows(jobs.upsert_late_windows(spark, odd_dir).drop("change"), unbroken)


def test_audit_rejects_plan_exceeding_optimality_gap(spark, worked_dir):
    planning = hourly_planning(spark, worked_dir)
    plan_df = planning.audited(planning.best_plan(), LoadRule.VARIABLE)
    with pytest.raises(LimitViolation, match="gap"):
        planning.audited(
            plan_df.withColumn("upper_bound", plan_df.upper_bound * 1.1),
            LoadRule.VARIABLE,
        )


def test_reports_from_shared_aggregates_match_standalone_reports(spark, odd_dir):
    planning = hourly_planning(spark, odd_dir)
    run = history.build_audited_run(planning)
    settings = planning.settings
    summary_df = reports.window_summary(run.plan, planning.quotas, settings.terms)
    assert_same_rows(run.reports()["history"], summary_df)
    assert_same_rows(run.reports()["run"], reports.run_record(run.plan, settings))


@pytest.mark.parametrize("column, fault", [("upper_bound", "gap"), ("bikes", "slack")])
def test_invalid_plan_is_not_published(spark, worked_dir, tmp_path, column, fault):
    class CorruptedPlanning(Planning):
        def best_plan(self, *passthrough_cols):
            plan_df = super().best_plan(*passthrough_cols)
            return plan_df.withColumn(column, 3 * plan_df[column])

    with pytest.raises(LimitViolation, match=fault):
        history.publish_run(
            CorruptedPlanning(ParquetFolder(spark, worked_dir)), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_batched_requests_match_standalone_plans(spark, tmp_path):
    noon = datetime(2014, 8, 27, 12)
    hour = timedelta(hours=1)
    base_request = (noon - hour, noon, *STUDY_AREA, 2.0, 4, 6.0, 1.0, 1.0, 50)
    valid_requests = [
        base_request,
        (
            noon - 2 * hour,
            noon + hour,
            40.72,
            40.738,
            -74.1,
            -73.9,
            1.5,
            2,
            9.0,
            0.5,
            0.3,
            3,
        ),
        (
            datetime(1900, 1, 1),
            datetime(9000, 1, 1),
            -90,
            90,
            -180,
            180,
            1,
            1,
            0,
            9000,
            0.5,
            2,
        ),
        (noon - hour, noon, -90, 90, -180, 180, 2.0, 4, 6.0, 1.0, 1.0, 1_000_000),
    ]
    no_data_request = (noon + 500 * hour, noon + 501 * hour, *base_request[2:])
    invalid_fields = [
        (1, noon - 2 * hour),
        (2, 41.0),
        (6, nan),
        (7, 0),
        (8, -1.0),
        (9, inf),
        (11, 0),
    ]
    invalid_requests = [
        (*base_request[:index], value, *base_request[index + 1 :])
        for index, value in invalid_fields
    ]
    requests = [
        (n, *request)
        for n, request in enumerate(
            [*valid_requests, base_request, no_data_request, *invalid_requests]
        )
    ]
    data_dir = tables.write(
        tmp_path / "data",
        **tables.generate_edge_case_tables() | {"run_requests": requests},
    )
    source = ParquetFolder(spark, data_dir)

    outcomes_df = plan_requests(source, source.table("run_requests"), str(tmp_path))
    actual = [row[1:] for row in rows(outcomes_df)]

    for outcome, (start, end, *params) in zip(actual, valid_requests):
        standalone_planning = showcase_planning(spark, data_dir).with_settings(
            schedule=Schedule.single(start, end),
            area=Area(*params[:4]),
            terms=(terms := Terms(*params[4:7])),
            **dict(zip(("max_pair_miles", "max_detour_miles", "depth"), params[7:])),
        )
        plan_pdf = single_window.plan_full_loads(standalone_planning).toPandas()
        selected_pdf = plan_pdf[plan_pdf.selected]
        gain = (
            terms.price * selected_pdf.bikes.sum()
            - terms.vot * selected_pdf.detour.sum()
        )
        counts = (
            standalone_planning.pairs.count(),
            len(plan_pdf),
            len(selected_pdf),
            selected_pdf.bikes.sum(),
        )
        assert outcome == (True, *counts, pytest.approx(gain)) and gain > 0
    zero_metrics = (0, 0, 0, 0, 0)
    assert actual[len(valid_requests) :] == [actual[0], (True, *zero_metrics)] + [
        (False, *zero_metrics)
    ] * len(invalid_requests)
    assert len(read_csv_rows(tmp_path / "selected_tours")) == sum(
        row[3] for row in actual
    )
