"""Versioned tables with atomic commits. Existing files are never deleted.

Spark's overwrite mode removes the old files before the new ones are durable, so a job that fails
mid-write loses data. Here every write goes to a new ``version=`` directory instead, and becomes
visible only when a small commit file lists the directories that now make up the table::

    history/_commits/00000002.json
    history/version=00000001-9f2c41d0/day=2014-05-01/part-....parquet
    history/version=00000002-5be0a7c3/day=2014-05-02/part-....parquet

A table supports one writer at a time. Superseded directories are left to a retention policy.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from dockhop.runtime import empty_frame
from dockhop.settings import Settings
from dockhop.sources.files import Folder

# Marks a directory as a published report and stores the settings used to produce it.
REPORT_MARKER_FILE = "_SETTINGS"


@dataclass(frozen=True)
class Format:
    """A Spark file format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
PARQUET = Format("parquet")
TEXT = Format("text", write_options={"maxRecordsPerFile": "0"})
JSON_LINES = Format("json", read_options={"mode": "FAILFAST"})
CSV = Format(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    # An unquoted empty field is always null. A random nullValue stops "" from being read as null.
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)
_FORMATS = {fmt.name: fmt for fmt in (PARQUET, JSON_LINES, CSV)}


class Table:
    """A versioned table stored at ``path``.

    If ``day_of`` names a timestamp column, the table is partitioned by its date, and a write
    rewrites only the affected partitions. If ``schema`` is given as DDL, the table reads as empty
    until its first write; otherwise the schema comes from the rows written. Every write can record
    ``notes``: metadata, such as a job's read offset, that is committed atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: Format = PARQUET,
        schema: str | None = None,
        day_of: str | None = None,
        day_column: str = "day",
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = schema and StructType.fromDDL(schema)
        self.day_of = day_of
        self.day_column = day_column
        self._files = Folder(spark, path)

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._head()["number"] > 0

    @property
    def notes(self) -> dict:
        """The commit metadata, with the latest committed value for each key."""
        return self._head()["notes"]

    def require_settings(self, settings: Settings) -> None:
        """Raise ``ValueError`` if the table exists and was not written with these settings.

        A new table with a declared schema commits the settings immediately, before it has any rows.
        """
        head = self._head()
        saved_settings = head["notes"].get("settings")
        if head["number"] and saved_settings != repr(settings):
            raise ValueError(
                f"{self.path} was not saved by this job with these settings: {saved_settings}"
            )
        if not head["number"] and self.schema:
            self._commit(head, [], None, {"settings": repr(settings)})

    def folders(self) -> list[str]:
        """Return the current data directories, for external tools and retention policies."""
        return [f"{self.path}/{folder}" for folder in self._head()["folders"]]

    def days_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct day partitions that ``rows`` belong to."""
        days_df = (
            rows.selectExpr(f"date({self.day_of}) AS day")
            .distinct()
            .selectExpr("string(day)")
        )
        return {day for (day,) in days_df.collect()}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given ``days``. Later writes do not affect it."""
        head = self._head()
        if head["number"] == 0 and not self.schema:
            raise FileNotFoundError(f"no table has been saved at {self.path}")
        schema = self.schema or StructType.fromJson(head["schema"])
        folders = [
            f
            for f in head["folders"]
            if days is None or _parse_partition_day(f) in days
        ]
        if not folders:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.format(head["format"])
            .options(basePath=self.path, **_FORMATS[head["format"]].read_options)
            .schema(schema)
            .load([f"{self.path}/{folder}" for folder in folders])
            .selectExpr(*schema.names)
        )

    def replace(
        self, rows: DataFrame, days: Collection[str] | None = None, **notes
    ) -> None:
        """Overwrite the table, or only the given day partitions, with ``rows``."""
        head = self._head()
        retained_folders = [
            f
            for f in head["folders"]
            if days is not None and _parse_partition_day(f) not in days
        ]
        self._commit(head, retained_folders, rows, notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` to the table."""
        self.replace(rows, days=(), **notes)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping a replay of the last committed batch."""
        if batch_id != self.notes.get("batch_id"):
            self.append(rows, batch_id=batch_id)

    def merge(self, rows: DataFrame, scope: DataFrame, **notes) -> None:
        """Upsert ``rows``, replacing all existing rows whose keys are in ``scope``.

        The columns of ``scope`` form the merge key, and it must contain every key in ``rows``. A
        key in ``scope`` with no new row is deleted. The operation is idempotent.
        """
        if not self.folders():
            self.replace(rows, **notes)
            return
        days = self.days_of(scope) if self.day_of else None
        existing_df = self.read(days)
        unchanged_df = existing_df.join(scope, scope.columns, "left_anti")
        merged_df = rows.select(*existing_df.columns).unionByName(unchanged_df)
        self.replace(merged_df.hint("rebalance"), days, **notes)

    def _last_number(self) -> int:
        """Find the latest commit number.

        Commit numbers are contiguous, so an exponential search avoids listing every commit file.
        """
        number, stride = 0, 1
        while stride:
            if self._files.has(_get_commit_path(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        return number

    def _head(self) -> dict:
        number = self._last_number()
        if number == 0:
            return {"number": 0, "folders": [], "notes": {}}
        return json.loads(self._files.read_text(_get_commit_path(number)))

    def _write(self, rows: DataFrame, version: str) -> list[str]:
        if self.day_of:
            # Rebalance so that a small partition gets one file and a large one is split over tasks.
            dated_df = rows.withColumn(self.day_column, expr(f"date({self.day_of})"))
            writer = dated_df.hint("rebalance", self.day_column).write.partitionBy(
                self.day_column
            )
        else:
            writer = rows.write
        writer = writer.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.save(f"{self.path}/{version}")
        if not self.day_of:
            return [version]
        return [
            f"{version}/{name}" for name in self._files.names_in(version) if "=" in name
        ]

    def _commit(
        self,
        head: dict,
        retained_folders: list[str],
        rows: DataFrame | None,
        notes: dict,
    ) -> None:
        number = head["number"] + 1
        version = f"version={number:08d}-{uuid.uuid4().hex[:8]}"
        if retained_folders and head["format"] != self.file_format.name:
            raise ValueError(
                f"{self.path} holds {head['format']}, not {self.file_format.name}"
            )
        if number == 1 and self._files.has(REPORT_MARKER_FILE):
            raise FileExistsError(
                f"{self.path} is a published report; choose another folder"
            )
        if self.schema and rows is not None:
            rows = rows.selectExpr(*self.schema.names)
        commit = {
            "number": number,
            "format": self.file_format.name,
            "schema": (self.schema if rows is None else rows.schema).jsonValue(),
            "folders": (
                retained_folders
                if rows is None
                else retained_folders + self._write(rows, version)
            ),
            "notes": {**head["notes"], **notes},
        }
        temp_path = f"_commits/.{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(commit))
        self._files.rename(temp_path, _get_commit_path(number))


def _get_commit_path(number: int) -> str:
    return f"_commits/{number:08d}.json"


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
