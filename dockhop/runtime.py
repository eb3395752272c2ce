"""Spark session setup, tuning options and checkpointing of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

BROADCAST_BYTES = "spark.dockhop.broadcastBytes"
TRIPS_PER_TASK = "spark.dockhop.tripsPerTask"
ROWS_PER_TASK = "spark.dockhop.rowsPerTask"
_TUNING_DEFAULTS = {
    BROADCAST_BYTES: 160 << 20,
    TRIPS_PER_TASK: 20_000,
    ROWS_PER_TASK: 1_000_000,
}


def session_builder(app_name: str = "dockhop") -> SparkSession.Builder:
    """Return a session builder with the recommended options. The jobs do not require them."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_tuning_value(spark: SparkSession, key: str) -> int:
    """Read a tuning option from the session config. Tuning affects query plans, never results."""
    return int(spark.conf.get(key, str(_TUNING_DEFAULTS[key])))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and outlive them.

    Only a local session falls back to a temporary directory when ``spark.checkpoint.dir`` is unset.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="dockhop-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` eagerly so that downstream consumers do not recompute it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, func: Callable, items: Collection) -> list:
    """Apply ``func`` to a few items, one thread each, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune, avoiding any job or join."""
    null_columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_columns).limit(0)
