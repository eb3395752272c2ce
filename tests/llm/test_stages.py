"""Test that a staged run resumes after a failure and rejects checkpoints from different input."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dockhop.llm.stages import run_stages
from tests.compare import rows


def append_documents(spark, data_dir, start_id, end_id):
    documents = spark.range(start_id, end_id, numPartitions=2).toDF("doc_id")
    documents.write.mode("append").parquet(str(data_dir / "documents.parquet"))


def make_filter_stages(calls, **conditions):
    """Build one filter stage per condition. Each appends its name to ``calls`` when it runs."""

    def make_stage(name):
        return lambda spark, docs, data_dir: calls.append(name) or docs.filter(
            conditions[name]
        )

    return [(name, make_stage(name)) for name in conditions]


def test_run_resumes_from_failed_stage(spark, tmp_path):
    append_documents(spark, tmp_path, 0, 20)
    calls = []
    paths = (str(tmp_path), str(tmp_path / "out"))
    failing_condition = "if(doc_id < 18, true, raise_error('lost'))"
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        run_stages(
            spark,
            make_filter_stages(calls, even="doc_id % 2 = 0", thirds=failing_condition),
            *paths
        )

    fixed_stages = make_filter_stages(
        calls, even="doc_id % 2 = 0", thirds="doc_id % 3 = 0"
    )
    for _ in range(2):
        assert rows(run_stages(spark, fixed_stages, *paths)) == [
            (0,),
            (6,),
            (12,),
            (18,),
        ]
        assert calls == ["even", "thirds", "thirds"]


def test_rejects_checkpoints_when_stages_or_input_files_change(spark, tmp_path):
    append_documents(spark, tmp_path, 0, 20)
    paths = (str(tmp_path), str(tmp_path / "out"))
    assert run_stages(
        spark, make_filter_stages([], none="doc_id < 0", every="true"), *paths
    ).isEmpty()
    with pytest.raises(ValueError, match="stage every .* other input"):
        run_stages(spark, make_filter_stages([], every="true"), *paths)

    append_documents(spark, tmp_path, 20, 22)
    with pytest.raises(ValueError, match="stage none .* other input"):
        run_stages(
            spark, make_filter_stages([], none="doc_id < 0", every="true"), *paths
        )
