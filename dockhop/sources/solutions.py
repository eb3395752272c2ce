"""Read an external solver's solutions to the ``programmes`` models, one text file per window.

Each line holds a variable name and its value. Variables that are not listed default to 0::

    # Objective value = 6.5
    bikes_t7t_s1s_s3s     4.0000000e+00
    selected_t7t_s1s_s3s  1

This is the ``plain`` dialect; ``DIALECTS`` also covers the default formats of several solvers.

A file's window is the last timestamp in its path, formatted as in the export. The file can
therefore be stored next to its model, or have a name like ``20140501T080100.sol``.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockhop.sources.files import Folder
from dockhop.sources.store import REPORT_MARKER_FILE

_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zstd?)$"
_FILE_TIMESTAMP_EXPR = r"regexp_extract(file, r'.*(\d{8}T\d{6}(?:\.\d{6})?)')"
_FORMATTED_TIMESTAMP_EXPR = f"regexp_replace({_FILE_TIMESTAMP_EXPR}, '(....)(..)(..)T(..)(..)(.+)', '$1-$2-$3 $4:$5:$6')"
_WINDOW_START_EXPR = (
    f"try_cast({_FORMATTED_TIMESTAMP_EXPR} AS timestamp_ntz) AS window_start"
)
_NUMBER_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?"
_NAME_VALUE_PATTERN = rf"([^\s#]++)\s++({_NUMBER_PATTERN})"
_MODEL_ROW_PATTERN = r"(?:objective|(?:surplus|deficit|trip|link)_\S++)\s.*"
_INDEX_PATTERN = r"(?:\*\*\s*+)?\d++\s++"
_STATUS_PATTERN = r"(?:Optimal|Stopped on) .*objective value.*"


class Dialect(NamedTuple):
    """A solver's output format, defined by regular expressions that match whole lines.

    ``assignment`` captures a name and a value, and every other line must match ``ignored``. A file
    without the ``required`` line has no solution or is truncated; it is not an empty solution.
    """

    assignment: str
    ignored: str
    required: str | None = None


# These match the headers, comments and status lines that each solver writes to its solution files.
DIALECTS = {
    "plain": Dialect(rf"{_NAME_VALUE_PATTERN}\s*+(?:#.*)?", r"(?:[#*\\]|//|=obj=\s).*"),
    "cbc": Dialect(
        rf"{_INDEX_PATTERN}{_NAME_VALUE_PATTERN}\s++{_NUMBER_PATTERN}",
        f"{_STATUS_PATTERN}|{_INDEX_PATTERN}{_MODEL_ROW_PATTERN}",
        _STATUS_PATTERN,
    ),
    "cplex": Dialect(
        rf'<variable\s++name="([^"]++)"[^>]*?\svalue="({_NUMBER_PATTERN})"[^>]*/>',
        r"(?!.*<variable\s).*",
        "</CPLEXSolution>",
    ),
    "highs": Dialect(
        _NAME_VALUE_PATTERN,
        rf"(?:#|Objective\s|HiGHS).*|Model status|Optimal|Feasible|None|.* reached|{_MODEL_ROW_PATTERN}",
        r"# Rows \d++",
    ),
    "scip": Dialect(
        rf"{_NAME_VALUE_PATTERN}\s*+(?:\(obj:[^)]*+\))?",
        "(?:solution status|objective value):.*",
        "objective value:.*",
    ),
}


class SolutionFiles(NamedTuple):
    """Every solution ``file`` and every non-comment ``line``, each with its ``window_start``.

    Each line has a ``name`` and a ``value``, which are null if it is malformed. ``window_start`` is
    null if the path has no valid timestamp.
    """

    files: DataFrame
    lines: DataFrame


def _build_full_line_regex(pattern: str) -> str:
    return rf"r'(?s)^(?:{pattern})\s*+\z'"


def read_solutions(
    spark: SparkSession, folder: str, pattern: str | None = None, dialect: str = "plain"
) -> SolutionFiles:
    """Recursively read the files whose names match the glob ``pattern``, regardless of content.

    The pattern defaults to all files, or to ``*.sol`` if the folder is the model export itself.
    Compressed files are treated as malformed, since decompressing a corrupt one would fail the
    whole job. Files that lack the line their ``dialect`` requires are also treated as malformed.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"the dialect must be one of {', '.join(DIALECTS)}")
    assignment_pattern, ignored_pattern, required_pattern = DIALECTS[dialect]
    pattern = pattern or (
        "*.sol" if Folder(spark, folder).has(REPORT_MARKER_FILE) else "*"
    )
    text_df = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern).text(
        folder
    )
    # An empty file is a valid solution, but it yields no rows and only appears in the file listing.
    listing_df = spark.createDataFrame(
        pa.table({"file": pa.array(text_df.inputFiles(), pa.string())})
    )
    files_df = listing_df.selectExpr(_WINDOW_START_EXPR, "file")

    trimmed_line_expr = r"regexp_replace(value, r'^\x{FEFF}?\s*', '') AS line"
    raw_lines_df = (
        text_df.filter(f"_metadata.file_name NOT RLIKE r'{_COMPRESSED_FILE_PATTERN}'")
        .selectExpr("_metadata.file_path AS file", trimmed_line_expr)
        .selectExpr(_WINDOW_START_EXPR, "line")
    )
    compressed_files_df = files_df.filter(f"file RLIKE r'{_COMPRESSED_FILE_PATTERN}'")
    lines_df = raw_lines_df.filter(
        f"line != '' AND line NOT RLIKE {_build_full_line_regex(ignored_pattern)}"
    )
    lines_df = lines_df.union(
        compressed_files_df.selectExpr("window_start", "'(compressed)'")
    )
    if required_pattern:
        required_lines_df = raw_lines_df.filter(
            f"line RLIKE {_build_full_line_regex(required_pattern)}"
        )
        incomplete_files_df = files_df.join(
            required_lines_df, "window_start", "left_anti"
        )
        lines_df = lines_df.union(
            incomplete_files_df.selectExpr("window_start", "'(no whole solution)'")
        )
    name_expr, value_expr = (
        f"regexp_extract(line, {_build_full_line_regex(assignment_pattern)}, {group})"
        for group in (1, 2)
    )
    parsed_exprs = (
        f"nullif({name_expr}, '') AS name",
        f"try_cast({value_expr} AS double) AS value",
    )
    return SolutionFiles(files_df, lines_df.selectExpr("*", *parsed_exprs))
