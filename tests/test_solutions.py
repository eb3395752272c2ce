"""External solver solutions are imported only if they pass validation. All files are synthetic."""

import pytest

from dockhop import LoadRule, Terms, cli
from dockhop.operators import reports
from dockhop.plans.history import build_audited_run
from dockhop.plans.solutions import (
    select_better_plans,
    complete_solutions,
    export_for_external_solver,
    import_solutions,
)
from dockhop.queries.inputs import hourly_planning
from dockhop.runtime import materialize
from dockhop.sources import exports, programmes
from dockhop.sources.solutions import read_solutions
from tests import tables
from tests.compare import assert_same_rows, rows
from tests.tables import at
from tests.test_exports import read_csv_rows

# In the worked example, station 1 has a surplus of six bikes and station 3 a deficit of six.
ONE = "t{1}t_s1s_s3s"
TWO = "t{2}t_s1s_s3s"
RIVAL = "t{1}t_s2s_s3s"
FULL_LOAD_SOLUTION = f"bikes_{ONE} 4\nselected_{ONE} 1\n"
ACCEPTED_SOLUTIONS = {
    FULL_LOAD_SOLUTION: (1, 4),
    "": (0, 0),
    "# Objective value = 0\n\n": (0, 0),
    f"﻿=obj= 9\r\n* a\r\n selected_{ONE}\t+1.E0 # b\r\n\\ c\r\nbikes_{ONE}  .4e+1 ": (
        1,
        4,
    ),
    f"selected_{ONE} 1.00001\nbikes_{ONE} 2.99999\nbikes_{TWO} -1e-7\nselected_{TWO} -0": (
        1,
        3,
    ),
    f"{FULL_LOAD_SOLUTION}selected_{TWO} 1\nbikes_{TWO} 2": (2, 6),
    f"{FULL_LOAD_SOLUTION}selected_{TWO} 1": (2, 4),
}
REJECTED_SOLUTIONS = {
    None: ("unreadable", "0 files"),
    "no archive": ("unreadable", "compressed"),
    f"{FULL_LOAD_SOLUTION}bikes_{TWO}": ("unreadable", "malformed line"),
    f"bikes_{ONE} 4 4": ("unreadable", "malformed line"),
    f"bikes_{ONE} nan": ("unreadable", "malformed line"),
    f"bikes_{ONE} 4d": ("unreadable", "malformed line"),
    "\0\x89PNG%s" + "9" * 300_000: ("unreadable", "malformed line"),
    f"{FULL_LOAD_SOLUTION}bikes_{ONE} 4\nother 0.5": ("unreadable", "named 2 times"),
    f"{FULL_LOAD_SOLUTION}other 0": ("unknown", "no other"),
    f"bikes_{ONE} 0.5\nbikes_t{{1}}t_s3s_s1s 9": ("unknown", "s3s_s1s"),
    "bikes_t0{1}t_s1s_s3s 0": ("unknown", "bikes_t0"),
    f"selected_{ONE} 0.99998\nbikes_{ONE} 9": ("fractional", "0.99998"),
    f"selected_{ONE} 1\nbikes_{ONE} 5": ("overdrawn", "outside 0 to 4"),
    f"selected_{ONE} 2": ("overdrawn", "outside 0 to 1"),
    f"bikes_{ONE} -1": ("overdrawn", "outside 0 to 4"),
    f"bikes_{ONE} 1e999": ("overdrawn", "outside 0 to 4"),
    f"bikes_{ONE} 1": ("overdrawn", "not selected"),
    f"{FULL_LOAD_SOLUTION}selected_{TWO} 1\nbikes_{TWO} 3": (
        "overdrawn",
        "deficit_3: 7 used of 6",
    ),
    f"{FULL_LOAD_SOLUTION}selected_{RIVAL} 1": ("overdrawn", "2 used of 1"),
}
# Per dialect: a file with four bikes on one tour, and one from a solver that found no solution.
SOLUTIONS_BY_DIALECT = {
    "cbc": (
        "Stopped on time - objective value 6.50000000\n      0 surplus_1   4   0\n"
        "      0 bikes_t1t_s1s_s3s    4    2\n**     12 selected_t1t_s1s_s3s  1  -1.5\n",
        "Integer infeasible - objective value 0.00000000\n",
    ),
    "cplex": (
        '<?xml version = "1.0"?>\n<CPLEXSolution version="1.2">\n <header\n objectiveValue="6"/>\n'
        ' <constraint name="surplus_1" index="0" slack="2"/>\n <variables>\n'
        '  <variable name="bikes_t1t_s1s_s3s" index="0" value="4"/>\n'
        '  <variable name="selected_t1t_s1s_s3s" value="1e+00" reducedCost="7"/>\r\n'
        " </variables>\n</CPLEXSolution>\n",
        '<CPLEXSolution version="1.2">\n <variables>\n  <variable name="x" index="0" value="0"/>\n',
    ),
    "highs": (
        "Model status\nTime limit reached\n\n# Primal solution values\nFeasible\nObjective 6.5\n"
        "# Columns 2\nbikes_t1t_s1s_s3s 4\nselected_t1t_s1s_s3s 1\n# Rows 2\ntrip_1 1\n"
        "link_t1t_s1s_s3s -996\n\n# Dual solution values\nNone\n\n# Basis\nHiGHS v1\nNone\n",
        "Model status\nTime limit reached\n\n# Primal solution values\nNone\n",
    ),
    "scip": (
        "solution status: optimal solution found\nobjective value:       6.5\n"
        "bikes_t1t_s1s_s3s        4 \t(obj:2)\nselected_t1t_s1s_s3s     1 \t(obj:-1.5)\n",
        "solution status: time limit reached\nno solution available\n",
    ),
}


def write_hourly_examples(folder, hours: int) -> str:
    """Write the worked example once per hour; trip IDs in hour ``h`` start at ``10 * h + 1``."""
    examples = [
        tables.make_worked_example(at(hour, 30), 10 * hour + 1) for hour in range(hours)
    ]
    combined = {
        name: [row for example in examples for row in example[name]]
        for name in examples[0]
    }
    return tables.write(folder, **combined)


def write_hourly_solutions(folder, texts: list[str]) -> str:
    folder.mkdir()
    for hour, text in enumerate(texts):
        (folder / f"{at(hour, 1):%Y%m%dT%H%M%S}.sol").write_text(text)
    return str(folder)


@pytest.mark.parametrize("dialect", SOLUTIONS_BY_DIALECT)
def test_parses_dialect_and_flags_invalid_files_as_malformed(spark, tmp_path, dialect):
    solved, unsolved = SOLUTIONS_BY_DIALECT[dialect]
    other_dialect_texts = [
        texts[0] for name, texts in SOLUTIONS_BY_DIALECT.items() if name != dialect
    ]
    invalid_texts = [unsolved, "", solved.replace("4", "four"), *other_dialect_texts]
    folder = write_hourly_solutions(tmp_path / "files", [solved, *invalid_texts])
    lines = read_solutions(spark, folder, dialect=dialect).lines.collect()
    parsed = sorted(
        (line.name, line.value) for line in lines if line.window_start == at(0, 1)
    )
    assert parsed == [("bikes_t1t_s1s_s3s", 4), ("selected_t1t_s1s_s3s", 1)]
    malformed_windows = {line.window_start for line in lines if line.name is None}
    assert malformed_windows == {at(hour + 1, 1) for hour in range(len(invalid_texts))}


def test_selects_better_plan_per_window(spark, tmp_path):
    improved, infeasible = (
        f"{FULL_LOAD_SOLUTION}selected_{TWO} 1\nbikes_{TWO} {bikes}" for bikes in (2, 3)
    )
    texts = [
        improved,
        FULL_LOAD_SOLUTION,
        f"selected_{ONE} 1\nbikes_{ONE} 3",
        infeasible,
    ]
    texts = [
        text.format(*range(10 * hour, 10 * hour + 3)) for hour, text in enumerate(texts)
    ]
    tours = hourly_planning(spark, write_hourly_examples(tmp_path / "data", 5)).tours()
    is_first_tour = "trip_id % 10 = 1 AND surplus_id = 1 AND deficit_id = 3"
    search_plan = materialize(
        tours.selectExpr(
            "*", f"if({is_first_tour}, 4L, 0L) bikes", f"{is_first_tour} AS selected"
        )
    )
    solutions = read_solutions(spark, write_hourly_solutions(tmp_path / "files", texts))
    verdicts, plan = select_better_plans(search_plan, solutions, Terms())
    sources = [source for _, source in rows(verdicts, "window_start", "source")]
    assert sources == ["solver", "solver", "search", "search", "search"]
    assert [bikes for _, bikes in rows(plan.groupBy("window_start").sum("bikes"))] == [
        6,
        *[4] * 4,
    ]
    assert plan.count() == search_plan.count()


def test_exports_only_windows_above_gap_and_falls_back_to_search(
    spark, small_dir, tmp_path
):
    planning = hourly_planning(spark, small_dir)
    out = str(tmp_path)
    search_run = build_audited_run(planning)
    gaps = dict(rows(search_run.windows, "window_start", "gap"))
    windows_above_gap = [
        window_start for window_start, gap in gaps.items() if gap > 0.005
    ]
    assert 2 <= len(windows_above_gap) < len(gaps)
    models = export_for_external_solver(planning, out, beyond_gap=0.005)
    warm_starts = sorted(tmp_path.glob("starts/*/part-*"))
    assert (
        len(warm_starts)
        == len(list(tmp_path.glob("models/*/part-*")))
        == len(windows_above_gap)
    )
    for warm_start in warm_starts:
        text = (
            "out of memory" if warm_start == warm_starts[0] else warm_start.read_text()
        )
        (tmp_path / "models" / warm_start.parent.name / "best.sol").write_text(text)

    outputs = complete_solutions(planning, models.path, out)
    expected = dict.fromkeys(gaps, ("absent", "search"))
    expected |= dict.fromkeys(windows_above_gap, ("accepted", "solver"))
    expected[windows_above_gap[0]] = ("unreadable", "search")
    actual = rows(outputs["sources"].read(), "window_start", "verdict", "source")
    assert actual == [
        (window_start, *outcome) for window_start, outcome in expected.items()
    ]
    assert_same_rows(outputs["history"].read(), search_run.reports()["history"])
    assert [row["verdict"] for row in read_csv_rows(tmp_path / "quarantine")] == [
        "unreadable"
    ]
    assert {"models", "starts", "run"} <= set(exports.get_current_folders(spark, out))


def test_cli_handles_empty_export_and_dialect_option(spark, worked_dir, tmp_path):
    path_args = ["--data", worked_dir, "--out", str(tmp_path / "out")]
    cli.main(["models", "--beyond-gap", "1", *path_args], spark)
    assert list(tmp_path.glob("out/*/*/part-*")) == []
    solutions_dir = write_hourly_solutions(
        tmp_path / "files", [SOLUTIONS_BY_DIALECT["scip"][0]]
    )
    cli.main(
        ["solutions", solutions_dir, "--dialect", "scip", "--complete", *path_args],
        spark,
    )
    (window,) = read_csv_rows(tmp_path / "out" / "sources")
    assert (window["verdict"], window["source"]) == ("accepted", "search")


def test_assigns_expected_verdict_to_each_solution_file(spark, tmp_path):
    texts = [*ACCEPTED_SOLUTIONS, *REJECTED_SOLUTIONS, FULL_LOAD_SOLUTION]
    folder = tmp_path / "their solutions"
    data_dir = write_hourly_examples(tmp_path / "data", len(texts))
    (folder / "again").mkdir(parents=True)
    file_names = [f"{at(hour, 1):%Y%m%dT%H%M%S}.sol" for hour in range(len(texts))]
    file_names[texts.index("no archive")] += ".gz"
    for hour, text in enumerate(texts):
        if text is not None:
            trip_ids = range(10 * hour, 10 * hour + 3)
            (folder / file_names[hour]).write_bytes(text.format(*trip_ids).encode())
    for name in (
        f"again/{file_names[-1]}",
        "20150101T000100.sol",
        "20141399T000000.sol",
        "solver.log",
    ):
        (folder / name).write_text("")

    out = tmp_path / "out"
    outputs = import_solutions(hourly_planning(spark, data_dir), str(folder), str(out))
    verdicts = outputs["verdicts"].read().orderBy("window_start").collect()
    assert len(verdicts) == len(texts)
    for row, counts in zip(verdicts, ACCEPTED_SOLUTIONS.values()):
        assert (row.verdict, row.selected_tours, row.delivered_bikes) == (
            "accepted",
            *counts,
        )
        assert row.gain == pytest.approx(
            2 * counts[1] - 6 * counts[0] * (row.mean_detour or 0)
        )
    rejected = verdicts[len(ACCEPTED_SOLUTIONS) :]
    quarantine = outputs["quarantine"].read().collect()
    quarantine_by_window = {row.window_start: row for row in quarantine}
    for row, (verdict, error) in zip(
        rejected, [*REJECTED_SOLUTIONS.values(), ("unreadable", "2 files")]
    ):
        entry = quarantine_by_window[row.window_start]
        assert row[1:] == (verdict, *[None] * 7), entry
        assert (
            entry.verdict == verdict and error in entry.fault and len(entry.fault) < 300
        )
        assert (
            error == "0 files" or f"/{row.window_start:%Y%m%dT%H%M%S}.sol" in entry.file
        )
    assert [row.verdict for row in quarantine].count("unmatched") == 3
    assert len(read_csv_rows(out / "kpis")) == len(ACCEPTED_SOLUTIONS)
    assert sorted(
        row["bikes"] for row in read_csv_rows(out / "selected_tours")
    ) == list("0234444")


def test_model_export_and_solution_import_round_trip(spark, odd_dir, tmp_path):
    planning = hourly_planning(spark, odd_dir)
    out = str(tmp_path)
    plan = planning.audited(
        planning.best_plan(*reports.EARNINGS_INPUT_COLUMNS), LoadRule.VARIABLE
    )
    models = programmes.write_programmes(plan, out, planning.settings)
    loads = {
        f"t{row.trip_id}t_s{row.surplus_id}s_s{row.deficit_id}s": row.bikes
        for row in plan.collect()
    }
    for model in tmp_path.glob("models/*/part-*"):
        names = [
            line.split()[2] for line in model.read_text().splitlines() if " UP " in line
        ]
        name_parts = (name.split("_", 1) for name in names)
        values = (
            loads[tour_key] if kind == "bikes" else loads[tour_key] > 0
            for kind, tour_key in name_parts
        )
        model.with_name("best.sol").write_text(
            "".join(map("{} {:e}\n".format, names, values))
        )

    kpis = import_solutions(planning, models.path, out)["kpis"].read().drop("gain")
    assert_same_rows(kpis, reports.window_kpis(plan, Terms()))
    cli.main(["solutions", models.path, "--data", odd_dir, "--out", out], spark)
    assert (
        len(read_csv_rows(tmp_path / "selected_tours"))
        == plan.filter("selected").count()
    )
    assert read_csv_rows(tmp_path / "quarantine") == []
    assert "models" in exports.get_current_folders(spark, out)
    with pytest.raises(ValueError, match="other settings.*terms.capacity"):
        import_solutions(
            planning.with_settings(terms=Terms(capacity=3)), models.path, out
        )
