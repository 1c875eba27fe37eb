import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from thumbscale import session
from thumbscale.operators import lookup
from thumbscale.session import settings


@pytest.mark.parametrize("max_broadcast_rows", [10, 10**6])
def test_join_group_values_matches_window_and_avoids_hot_key_skew(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(lookup, "HOT_GROUP_LIMIT", 10)
    skewed_key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 > 1 THEN id % 100 END AS game"
    )
    df = spark.range(3000, numPartitions=4).selectExpr("id", skewed_key_expr)

    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        agg_df = session.checkpoint(
            df.groupBy("game").agg(count("*").alias("size"), F.sum("id").alias("total"))
        )
        joined_df = lookup.join_group_values(df, agg_df, ["game"], "size").drop("size")
        actual = joined_df.withColumn("task", spark_partition_id()).collect()

    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("game")))
    assert sorted(row[:3] for row in actual) == sorted(expected_df.collect())
    assert len({row.task for row in actual if row.game == -1}) == 4
