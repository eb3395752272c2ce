"""Export each window's tour and load selection as an integer programme in free MPS format.

A tour named ``t7t_s1s_s3s`` has the integer variables ``bikes_t7t_s1s_s3s`` and
``selected_t7t_s1s_s3s``. The MPS rows are ``objective``, which is maximised, and the upper-bound
constraints ``surplus_1``, ``deficit_3``, ``trip_7`` and ``link_t7t_s1s_s3s``.
"""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    split,
    struct,
    to_csv,
    to_timestamp_ntz,
    trim,
    when,
)

from dockhop.functions.expressions import to_aliased_columns, double_literal, over
from dockhop.functions.tours import TOUR_ID, TOUR_KEY, WINDOW_KEY
from dockhop.operators.assignment import explode_by_resource
from dockhop.runtime import ROWS_PER_TASK, get_tuning_value, materialize
from dockhop.settings import Settings, Terms
from dockhop.sources.exports import Export, Report, publish
from dockhop.sources.store import TEXT

# Big-M for the linking constraint: a selected tour may carry up to this many bikes.
LINK_BIG_M = 1000

# Static MPS lines keyed by sort position; each window's generated lines fill the positions between.
_MPS_SECTION_LINES = {
    0: ("NAME rebalancing", "OBJSENSE", "    MAX", "ROWS", " N objective"),
    2: ("COLUMNS", "    first 'MARKER' 'INTORG'"),
    4: ("    last 'MARKER' 'INTEND'", "RHS"),
    6: ("BOUNDS",),
    8: ("ENDATA",),
}
_ROWS, _COLUMNS, _RHS, _BOUNDS = 1, 3, 5, 7
# Estimated sort volume per tour: three rows, plus up to 17 lines at twice the typical row width.
_ROWS_PER_TOUR = 40
_FOLDER_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"


def window_folder_column() -> Column:
    """Return ``window_start`` formatted as the export's ``window`` partition column."""
    return to_csv(
        struct(*WINDOW_KEY), {"timestampNTZFormat": _FOLDER_TIME_FORMAT}
    ).alias("window")


def _partition_by_window(tours: DataFrame, windows: int) -> DataFrame:
    """Repartition the tours by window, with enough partitions for the MPS lines they expand into.

    The tours are materialized first and counted in the same pass.
    """
    spark = tours.sparkSession
    observation = Observation()
    tours = materialize(
        tours.observe(observation, *to_aliased_columns(tours="count(*)"))
    )
    required_partitions = math.ceil(
        observation.get["tours"]
        * _ROWS_PER_TOUR
        / get_tuning_value(spark, ROWS_PER_TASK)
    )
    num_partitions = max(
        min(required_partitions, windows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return tours.repartition(num_partitions, *WINDOW_KEY)


def _build_model_terms(tours: DataFrame, terms: Terms) -> DataFrame:
    """Expand each tour into its seven model terms.

    ``new_row`` flags the first term of each MPS row, and ``new_limit`` the first with each limit.
    """
    order = ("role", "resource_id", "quota", *TOUR_KEY)

    def is_first_in_group(*key: str) -> str:
        key_struct = f"struct({', '.join(key)})"
        return f"NOT {key_struct} <=> lag({key_struct}) {over(WINDOW_KEY, 'ORDER BY ' + ', '.join(order))}"

    group_start_flags = to_aliased_columns(
        new_role=is_first_in_group("role"),
        new_resource=is_first_in_group("role", "resource_id"),
        new_quota=is_first_in_group("role", "resource_id", "quota"),
        new_tour=is_first_in_group(*order),
    )
    link_coefficient = double_literal(-max(LINK_BIG_M, terms.capacity))
    # A tour's two station rows emit one term each, and its trip row emits the other five.
    stack_expr = f"""stack(5,
        true, if(role = 'trip', 'selected', 'bikes'), role || '_' || resource_id, 1D, quota,
            new_resource, new_quota,
        role = 'trip', 'bikes', 'objective', {double_literal(terms.price)}, NULL, new_role, false,
        role = 'trip', 'selected', 'objective', {double_literal(-terms.vot)} * detour, NULL, false, false,
        role = 'trip', 'bikes', 'link_' || tour, 1D, 0L, new_tour, new_tour,
        role = 'trip', 'selected', 'link_' || tour, {link_coefficient}, 0L, false, false
    ) AS (is_term, kind, row, coefficient, row_limit, new_row, new_limit)"""
    return (
        explode_by_resource(tours, *WINDOW_KEY, *TOUR_KEY, "detour")
        .select("*", *group_start_flags)
        .select("*", window_folder_column(), *to_aliased_columns(tour=TOUR_ID))
        .selectExpr("window", "tour", stack_expr)
        .filter("is_term")
        .selectExpr("*", "concat(kind, '_', tour) AS variable")
    )


def _build_model_lines(terms: DataFrame, capacity: int) -> DataFrame:
    """Build each term's MPS line, plus the lines for any variable, row or file it introduces."""
    section_fields = {
        _ROWS: "'L', row",
        _COLUMNS: "variable, row, coefficient",
        _RHS: "'limits', row, row_limit",
        _BOUNDS: f"'UP bounds', variable, if(kind = 'bikes', {capacity}, 1)",
    }
    static_positions = ", ".join(map(str, _MPS_SECTION_LINES))
    positions_expr = f"""
        CASE WHEN row = 'objective' AND new_row THEN array({_COLUMNS}, {_BOUNDS}, {static_positions})
             WHEN row = 'objective' THEN array({_COLUMNS}, {_BOUNDS})
             WHEN row IS NOT NULL AND new_row THEN array({_COLUMNS}, {_ROWS}, {_RHS})
             WHEN row IS NOT NULL AND new_limit THEN array({_COLUMNS}, {_RHS})
             ELSE array({_COLUMNS}) END"""
    text_by_position = {
        position: expr(f"concat_ws(' ', '', {fields})")
        for position, fields in section_fields.items()
    }
    text_by_position |= {
        position: lit("\n".join(lines))
        for position, lines in _MPS_SECTION_LINES.items()
    }
    line = coalesce(
        *(
            when(col("place") == position, text)
            for position, text in text_by_position.items()
        )
    )
    return terms.selectExpr("*", f"explode({positions_expr}) AS place").withColumn(
        "line", line
    )


def _build_window_files(lines_df: DataFrame, *order: str) -> Report:
    """Build a report with one sorted file per window from lines already partitioned by window."""
    sorted_df = lines_df.sortWithinPartitions("window", *order, "line").select(
        "window", "line"
    )
    return Report(sorted_df, TEXT, split_by="window")


def _build_warm_start_lines(plan_df: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, 'bikes', bikes, 'selected', bigint(selected)) AS (kind, value)"
    )
    variables_df = plan_df.select("*", window_folder_column()).selectExpr(
        "window", f"{TOUR_ID} AS tour", stack_expr
    )
    return variables_df.selectExpr(
        "window", "concat(kind, '_', tour, ' ', value) AS line"
    )


def write_programmes(
    tours: DataFrame, folder: str, settings: Settings, with_starts: bool = False
) -> Export:
    """Publish ``models`` in the folder, with one single-file partition per window of the shortlist.

    With ``with_starts``, the tours must be a plan, which is also published as ``starts``: one plain
    solution file per window that lists every variable, for warm-starting the solver.
    Only the tours are shuffled; their lines are generated in the task that writes them.
    """
    tours = _partition_by_window(tours, settings.schedule.count)
    lines_df = _build_model_lines(
        _build_model_terms(tours, settings.terms), settings.terms.capacity
    )
    reports = {"models": _build_window_files(lines_df, "place")}
    if with_starts:
        reports["starts"] = _build_window_files(_build_warm_start_lines(tours))
    return publish(reports, folder, settings)["models"]


def _left_join_values(
    entries: DataFrame, key: str, filter_column: str, name: str
) -> DataFrame:
    """Left-join entries that have ``filter_column`` to the values of those where it is null.

    Entries match on window and ``key``, and the matched value is added as column ``name``.
    """
    values_expr = f"collect_list(if({filter_column} IS NULL, bigint(value), NULL)) {over([*WINDOW_KEY, key])}"
    return (
        entries.withColumn(name, expr(values_expr))
        .filter(f"{filter_column} IS NOT NULL")
        .withColumn(name, explode_outer(name))
    )


def read_programmes(models: Export) -> DataFrame:
    """Parse the MPS files into one row per term, with its variable's upper bound and row's limit.

    The files are scanned once. A term has both a variable ``name`` and a ``row``, a bound has only
    the name, and a limit has only the row. They are matched within their window's partition.
    """
    window_start = to_timestamp_ntz("window", lit(_FOLDER_TIME_FORMAT)).alias(
        "window_start"
    )
    lines_df = models.read().filter("line RLIKE '^ *(bikes_|selected_|UP |limits )'")
    entries_df = lines_df.select(
        window_start, split(trim("line"), " +").alias("field")
    ).selectExpr(
        *WINDOW_KEY,
        "CASE field[0] WHEN 'limits' THEN NULL WHEN 'UP' THEN field[2] ELSE field[0] END AS name",
        "if(field[0] = 'UP', NULL, field[1]) AS row",
        "if(field[0] = 'UP', field[3], field[2]) AS value",
    )
    # Reuse the scan's partition count so that parallelism scales with the size of the export.
    entries_df = entries_df.repartition(
        max(lines_df.rdd.getNumPartitions(), 1), *WINDOW_KEY
    )
    with_bounds_df = _left_join_values(entries_df, "name", "row", "variable_max")
    terms_df = _left_join_values(with_bounds_df, "row", "name", "row_limit").filter(
        "variable_max IS NOT NULL"
    )
    ids_expr = "regexp_extract_all(name, '(-?[0-9]+)')"
    return terms_df.selectExpr(
        *WINDOW_KEY,
        *(
            f"bigint({ids_expr}[{index}]) AS {name}"
            for index, name in enumerate(TOUR_KEY)
        ),
        "substring_index(row, '_', 1) AS model_row",
        "substring_index(name, '_', 1) AS variable",
        *("double(value) AS coefficient", "variable_max", "row_limit"),
    )
