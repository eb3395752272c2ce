"""Publish reports for users and external tools, at paths that are stable across runs.

An output folder exposes the reports of one run, so any reader sees no duplicate or stale rows::

    out/tours/part-....csv
    out/tours/_SETTINGS
    out/_earlier/20140827T125000-9f2c41d0/tours/part-....csv

A run first writes all its reports to staging folders, so a failure leaves the previous ones intact.
It then records the pending swap in ``_PUBLISHING``, which is the commit point: if the run crashes
between two renames, the next run completes them. All previous reports are archived before the first
new one is moved in, so readers never see a mix of two runs, even during the swap.

Nothing is deleted: replaced reports are archived under ``_earlier``. Folders that were not
published by this module are never modified.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockhop.functions.geo import DEFICIT, DROPOFF, PICKUP, SURPLUS
from dockhop.functions.tours import TOUR_ID
from dockhop.runtime import run_concurrently
from dockhop.settings import Settings
from dockhop.sources.files import Folder
from dockhop.sources.store import CSV, JSON_LINES, REPORT_MARKER_FILE, Format, Table

PAIR_COLUMNS = (
    *("surplus_id", "surplus_name", "deficit_id", "deficit_name"),
    *(*SURPLUS, *DEFICIT, "surplus", "deficit", "distance"),
)

# The stops of a tour in driving order.
STOPS = (PICKUP, SURPLUS, DEFICIT, DROPOFF)
STOP_COLUMNS = tuple(column for stop in STOPS for column in stop)

_PUBLISH_MARKER = "_PUBLISHING"


class Report(NamedTuple):
    """A DataFrame to publish, optionally partitioned by the ``split_by`` column."""

    rows: DataFrame
    file_format: Format = CSV
    split_by: str | None = None


class Export(NamedTuple):
    """A published report."""

    spark: SparkSession
    path: str
    file_format: Format
    schema: StructType

    def read(self) -> DataFrame:
        """Read the published files with the schema they were written with."""
        reader = self.spark.read.format(self.file_format.name).schema(self.schema)
        df = reader.options(**self.file_format.read_options).load(self.path)
        # An empty partitioned report has no partition folders, so Spark would look for the
        # partition column in the data files.
        return df if df.inputFiles() else df.limit(0)


def _draft(run_id: str, name: str) -> str:
    return f"_draft-{run_id}-{name}"


def _list_visible_names(files: Folder) -> list[str]:
    return (
        [name for name in files.names_in("") if name[0] != "_"] if files.has("") else []
    )


def publish(
    reports: Mapping[str, Report],
    folder: str,
    settings: Settings | None = None,
    keep: Collection[str] = (),
) -> dict[str, Export]:
    """Publish each report to a subfolder named after it, along with the settings used.

    All previous reports in the folder are archived, regardless of name, except those in ``keep``.
    """
    spark = next(iter(reports.values())).rows.sparkSession
    files = Folder(spark, folder)
    recover(spark, folder)
    for name in reports:
        if files.has(name) and not files.has(f"{name}/{REPORT_MARKER_FILE}"):
            raise FileExistsError(
                f"{folder}/{name} is no earlier report; choose another folder"
            )

    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    settings_json = json.dumps(settings.described() if settings else {}, indent=2)

    def stage_report(name: str) -> None:
        df, file_format, partition_column = reports[name]
        writer = df.write.format(file_format.name).options(**file_format.write_options)
        writer.save(f"{folder}/{_draft(run_id, name)}", partitionBy=partition_column)
        files.write_text(f"{_draft(run_id, name)}/{REPORT_MARKER_FILE}", settings_json)

    run_concurrently(spark, stage_report, reports)
    existing_reports = [
        name
        for name in _list_visible_names(files)
        if files.has(f"{name}/{REPORT_MARKER_FILE}")
    ]
    reports_to_archive = [
        name for name in existing_reports if name in reports or name not in keep
    ]
    manifest = {"run": run_id, "leaving": reports_to_archive, "arriving": list(reports)}
    files.write_text(_draft(run_id, _PUBLISH_MARKER), json.dumps(manifest, indent=2))
    files.rename(_draft(run_id, _PUBLISH_MARKER), _PUBLISH_MARKER)
    recover(spark, folder)
    return {
        name: Export(spark, f"{folder}/{name}", report.file_format, report.rows.schema)
        for name, report in reports.items()
    }


def publish_csv(
    reports: Mapping[str, DataFrame],
    folder: str,
    settings: Settings | None = None,
    keep: Collection[str] = (),
) -> dict[str, Export]:
    """Publish CSV reports of any size, rebalanced into evenly sized files."""
    rebalanced_reports = {
        name: Report(df.hint("rebalance")) for name, df in reports.items()
    }
    return publish(rebalanced_reports, folder, settings, keep)


def recover(spark: SparkSession, folder: str) -> bool:
    """Complete any pending publish in the folder, and return whether there was one.

    Completed steps are skipped, so recovery is idempotent and safe to interrupt and retry.
    """
    files = Folder(spark, folder)
    if not files.has(_PUBLISH_MARKER):
        return False
    manifest = json.loads(files.read_text(_PUBLISH_MARKER))
    run_id = manifest["run"]
    staged_reports = [
        name for name in manifest["arriving"] if files.has(_draft(run_id, name))
    ]
    published_reports = set(manifest["arriving"]).difference(staged_reports)
    for name in manifest["leaving"]:
        if name not in published_reports and files.has(name):
            files.rename(name, f"_earlier/{run_id}/{name}")
    for name in staged_reports:
        files.rename(_draft(run_id, name), name)
    files.rename(_PUBLISH_MARKER, f"_earlier/{run_id}/_PUBLISHED")
    return True


def require_settings(spark: SparkSession, path: str, settings: Settings) -> None:
    """Raise if the report was published with different settings. Non-report folders always pass."""
    files = Folder(spark, path)
    saved_settings = (
        json.loads(files.read_text(REPORT_MARKER_FILE))
        if files.has(REPORT_MARKER_FILE)
        else {}
    )
    if mismatches := dict(saved_settings.items() - settings.described().items()):
        raise ValueError(f"{path} was published with other settings: {mismatches}")


def get_current_folders(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the current data paths of each report and table in the folder, for external tools."""
    files = Folder(spark, folder)
    if files.has(_PUBLISH_MARKER):
        raise RuntimeError(
            f"a run has not finished publishing in {folder}; recover it first"
        )

    def get_data_paths(name: str) -> list[str]:
        path = f"{folder}/{name}"
        return (
            [path]
            if files.has(f"{name}/{REPORT_MARKER_FILE}")
            else Table(spark, path).folders()
        )

    return {
        name: paths
        for name in _list_visible_names(files)
        if (paths := get_data_paths(name))
    }


def write_report(
    df: DataFrame, folder: str, name: str, settings: Settings | None = None
) -> DataFrame:
    """Publish a single CSV report of any size and read it back."""
    return publish_csv({name: df}, folder, settings)[name].read()


def write_map_features(
    moves_df: DataFrame, folder: str, settings: Settings | None = None
):
    """Publish selected tours as ``map``: one GeoJSON LineString per line, partitioned by day.

    Returns the tours read back from the files, each with a ``path`` of [longitude, latitude] pairs.
    """
    coordinates = ", ".join(f"array({stop.lon}, {stop.lat})" for stop in STOPS)
    features_df = moves_df.selectExpr(
        "'Feature' AS type",
        f"struct('LineString' AS type, array({coordinates}) AS coordinates) AS geometry",
        f"struct({TOUR_ID} AS tour_id, window_start, bikes, detour) AS properties",
        "date(window_start) AS day",
    )
    report = Report(features_df.hint("rebalance", "day"), JSON_LINES, split_by="day")
    published_df = publish({"map": report}, folder, settings)["map"].read()
    return published_df.selectExpr("properties.*", "geometry.coordinates AS path")
