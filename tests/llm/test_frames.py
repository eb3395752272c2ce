"""Tests that group aggregates and lookups return the same rows regardless of key skew."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dockhop.llm.frames import with_group_aggregates
from tests.compare import assert_same_rows


def test_group_aggregates_are_exact_and_avoid_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9000).selectExpr("if(id < 6000, -1, id DIV 3) AS key", "id")
    result_df = with_group_aggregates(df, "key", members="count(*)", first="min(id)")
    aggregates_df = df.groupBy("key").agg(
        count("*").alias("members"), F.min("id").alias("first")
    )
    assert_same_rows(result_df, df.join(aggregates_df, "key"))
    assert max(result_df.rdd.glom().map(len).collect()) < 2000
