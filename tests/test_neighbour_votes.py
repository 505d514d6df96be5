from pyspark.sql import functions as F

from skillpulse.operators import neighbours


def test_rings_of_patterns_do_not_pass_through_the_driver(spark, scratch):
    spark.range(16).select(F.col("id").alias("pattern")).write.parquet(f"{scratch}/patterns")
    spark.range(0, 16, 3).select(F.col("id").alias("other"), F.lit("x").alias("voters")).write.parquet(f"{scratch}/voters")
    near = neighbours._in_ring(spark.read.parquet(f"{scratch}/patterns"), spark.read.parquet(f"{scratch}/voters"), 2, 4)
    assert sorted((r["pattern"], r["other"]) for r in near.collect()) == [
        (a, b) for a in range(16) for b in range(0, 16, 3) if bin(a ^ b).count("1") == 2]
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
