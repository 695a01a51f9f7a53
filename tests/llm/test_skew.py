from pyspark.sql.functions import expr, spark_partition_id

from meterworks.llm.skew import join_totals
from tests.helpers import LARGE_DATA_CONF, settings

TINY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def test_join_totals_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(0, 9000, numPartitions=6).withColumn(
        "key", expr("if(id % 3 = 0, id, -1)")
    )
    totals_df = skewed_df.groupBy("key").count()

    def count_hot_key_tasks(joined_df):
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
        assert len(joined_pdf) == 9000
        return joined_pdf[joined_pdf["count"] == 6000].task.nunique()

    with settings(spark, LARGE_DATA_CONF | TINY_PARTITIONS_CONF):
        assert (
            count_hot_key_tasks(skewed_df.join(totals_df, "key")),
            count_hot_key_tasks(join_totals(skewed_df, totals_df, "key")),
        ) == (1, 6)
