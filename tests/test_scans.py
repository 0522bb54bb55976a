from pyspark.sql import functions as F

from scoopline.operators.scans import rank_within


def test_ranks_stay_whole_on_many_wide_rows(spark):
    n = 200_000
    rows = spark.range(n).select(F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("key"),
                                 F.xxhash64("id").alias("at"), F.repeat(F.col("id").cast("string"), 20).alias("payload"))
    ranked = rank_within(rows, ["key"], ["at"], "rank", size_col="size")
    got = ranked.groupBy("key").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("ranks"),
                                    F.max("rank").alias("top"), F.max("size").alias("size")).collect()
    assert sum(r.n for r in got) == n
    assert all(r.n == r.ranks == r.top == r["size"] for r in got)
