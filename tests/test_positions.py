"""File positions and dense numbering against brute-force answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from contrail.operators.keys import assign_dense_ids
from contrail.sources.files import POSITION, csv_scan_head, csv_sink, read_with_position, with_file_position


def test_parquet_positions_follow_file_name_order(spark, scratch):
    path = os.path.join(scratch, "multi")
    for i, n in enumerate([7, 130, 1, 55]):
        spark.range(n).select(F.lit(i).alias("file"), F.col("id").alias("row")).coalesce(1) \
            .write.mode("append").parquet(os.path.join(path, f"part={i}"))
    scan = spark.read.parquet(path)
    got = sorted((r[POSITION], r["file"], r["row"]) for r in with_file_position(scan).collect())
    expected, pos = [], 0
    for i, n in enumerate([7, 130, 1, 55]):
        for row in range(n):
            expected.append((pos, i, row))
            pos += 1
    assert got == expected


def test_csv_split_positions_survive_small_splits(spark, scratch):
    path = os.path.join(scratch, "orders_csv")
    spark.range(20_000).select(F.col("id").alias("o_orderkey"), (F.col("id") * 3).alias("v")).coalesce(1) \
        .write.option("header", True).csv(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_with_position(spark, path, fmt="csv")
        assert df.rdd.getNumPartitions() > 3
        bad = df.where(F.col(POSITION) != F.col("o_orderkey").cast("long")).count()
        assert bad == 0 and df.count() == 20_000
        head = csv_scan_head(spark, path, 1234)
        assert sorted(int(r[0]) for r in head.select("o_orderkey").collect()) == list(range(1234))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_dense_ids_match_brute_force(spark):
    # Made-up keys with gaps; every third key is dropped before numbering.
    df = spark.range(0, 30_000, 1, 6).where("id % 3 != 0").withColumn("k", F.col("id") * 7)
    got = {r["k"]: r["n"] for r in assign_dense_ids(df, "k", "n", 101, bucket_width=1000).collect()}
    keys = sorted(got)
    assert [got[k] for k in keys] == list(range(101, 101 + len(keys)))


def test_csv_round_trip_keeps_spaces_and_nulls(spark, scratch):
    rows = [("  lead", "trail  ", None), ('say "hi"', "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(scratch, "round")
    csv_sink(df, path)
    back = spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    got = sorted((r["a"], r["b"], r["c"]) for r in back.collect())
    assert got == sorted([("  lead", "trail  ", None), ('say "hi"', None, "x")])


def test_numbering_survives_a_change_of_split_size(spark, scratch):
    path = os.path.join(scratch, "row_groups")
    spark.range(60_000).select(F.col("id").alias("k")).coalesce(1).write.option("parquet.block.size", 64 * 1024).parquet(path)
    numbered = assign_dense_ids(read_with_position(spark, path).where("k % 13 != 3"), POSITION, "n", 5)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        got = {r["k"]: r["n"] for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    kept = [k for k in range(60_000) if k % 13 != 3]
    assert got == dict(zip(kept, range(5, 5 + len(kept))))


def test_a_million_rows_are_numbered_by_several_tasks(spark):
    numbered = assign_dense_ids(spark.range(1 << 20), "id", "n")
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1 << 20 and max(sizes) <= 1 << 19
    assert numbered.where("n != id + 1").isEmpty()
