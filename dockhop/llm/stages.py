"""Run corpus stages sequentially with checkpoints, so that a failed run can be resumed.

Each stage attempt writes its own Parquet table. A small commit marker, renamed into place
afterwards, records the successful attempt, so partial output is never read and nothing is deleted.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockhop.sources.files import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _get_input_version(spark: SparkSession, path: str) -> list:
    """Return a metadata-only fingerprint that changes if a file is added, removed or rewritten."""
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    files_df = spark.read.parquet(path).selectExpr(f"{file_hash} AS file").distinct()
    return [path, *files_df.selectExpr("count(*)", "bit_xor(file)").first()]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    checkpoint_dir: str,
    watched: Sequence[str] = ("documents",),
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir`` and return the last saved output.

    Stages already completed in ``checkpoint_dir`` are loaded instead of rerun. Raises
    ``ValueError`` if their upstream stages or the files of the ``watched`` tables have changed.
    Stages are identified by name only, so rename a stage when its settings change.
    """
    checkpoints = Folder(spark, checkpoint_dir)
    lineage = [
        data_dir,
        *(
            _get_input_version(spark, f"{data_dir}/{table}.parquet")
            for table in watched
        ),
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in stages:
        if not checkpoints.has(f"{name}.done"):
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(f"{checkpoint_dir}/{attempt_id}")
            checkpoints.write_text(
                f"{attempt_id}.draft",
                json.dumps({"from": lineage, "table": attempt_id}),
            )
            checkpoints.rename(f"{attempt_id}.draft", f"{name}.done")
        marker = json.loads(checkpoints.read_text(f"{name}.done"))
        if marker["from"] != lineage:
            raise ValueError(
                f"stage {name} in {checkpoint_dir} comes from other input; use a new folder"
            )
        lineage = marker["table"]
        docs = spark.read.parquet(f"{checkpoint_dir}/{lineage}")
    return docs
