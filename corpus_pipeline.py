"""Pipeline from raw documents to token ids: quality filtering, deduplication, mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last return the ``documents`` schema.

No stage truncates long texts, and empty input produces empty output. Extra columns pass through
all but the last stage unchanged, even if their names collide with a stage's intermediate columns.
"""

from pyspark.sql import DataFrame, SparkSession

from dockhop.llm.mixing import mix_sources, compute_source_rates
from dockhop.llm.near_duplicates import drop_near_duplicates
from dockhop.llm.quality import filter_by_quality
from dockhop.llm.queries import (
    MIX_OPTIONS,
    train_quality_model,
    encode_and_verify_pieces,
)
from dockhop.llm.stages import run_stages
from dockhop.runtime import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``, treating null text as empty.

    Duplicate rows are kept or dropped together. If no labelled document is bad, warn and keep
    every row; if all of them are bad, warn and drop every row.
    """
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster, plus all documents with no words.

    Exact duplicate rows form a cluster like any other, so one of them is kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times by source weight. Copies keep their ``doc_id``.

    Duplicate rows each count towards their source and are all sampled the same number of times.
    """
    return mix_sources(docs, compute_source_rates(docs, **MIX_OPTIONS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify by decoding. Null text yields no ids.

    Duplicate rows are each encoded. Only ``doc_id`` and ``source`` carry over from the input.
    """
    return encode_and_verify_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Output goes to ``folder``, or by default to a new shared scratch path. Rerunning with the same
    ``folder`` resumes after the last completed stage, and fails if the inputs have changed.
    """
    if folder is None:
        return run_stages(
            spark, STAGES, sf_dir, new_scratch_path(spark, "corpus"), watched=()
        )
    return run_stages(spark, STAGES, sf_dir, folder, watched=("documents", "labels"))
