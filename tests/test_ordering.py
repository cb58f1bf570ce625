from pyspark.sql import functions as F

from seoframe.functions.ordering import global_row_number


def test_row_numbers_are_dense_and_follow_the_order_over_many_partitions(spark):
    rows = spark.range(1_000_000, numPartitions=16).select(F.xxhash64("id").alias("key"), "id")
    numbered = global_row_number(rows, ["key", "id"], num_partitions=24)
    for _ in range(2):  # also when the result is used again
        found = numbered.agg(F.min("row_no"), F.max("row_no"), F.count_distinct("row_no")).first()
        assert tuple(found) == (1, 1_000_000, 1_000_000)
    by_key = numbered.orderBy("key").select("row_no").limit(1000).toPandas()["row_no"]
    assert by_key.tolist() == list(range(1, 1001))
