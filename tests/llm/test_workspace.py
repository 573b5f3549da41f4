import pytest
from pyspark.sql import functions as F

from starmart.llm.workspace import join_summary
from tests.rows import values


@pytest.mark.parametrize("hot_keys", [1, 5, 1_000])
def test_join_summary_handles_skewed_and_non_skewed_keys(spark, scratch, hot_keys):
    skewed_df = spark.range(90).withColumn(
        "key", F.when(F.col("id") < 30, 0).otherwise(F.floor(F.col("id") / 2))
    )
    summary_df = (
        skewed_df.groupBy("key")
        .agg(F.count("*").alias("count"), F.min("id").alias("first"))
        .filter("key != 20")
    )
    expected = [
        (row_id, row_id // 2 * 2 if row_id >= 30 else 0)
        for row_id in range(90)
        if row_id // 2 != 20
    ]
    assert (
        values(
            join_summary(skewed_df, summary_df, "key", scratch, hot_keys), "id", "first"
        )
        == expected
    )
