"""Seeded draws: ranges, rates, rules and repeatability under repartitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contrail.functions.impute import (
    TAIL_ALPHABET,
    cancellation_reason,
    cancelled_flag,
    clock_for_day_part,
    distance_for_band,
    fill_tail_number,
    fill_tail_sentinels,
)

N = 40_000


def keyed(spark, n=N):
    return spark.range(n).withColumnRenamed("id", "k")


def test_distance_bands_stay_in_range(spark):
    df = keyed(spark).withColumn(
        "band", F.element_at(F.array(F.lit("Short Haul >1500Mi"), F.lit("Medium Haul <3000Mi"),
                                     F.lit("Long Haul <6000Mi"), F.lit("short haul >1500Mi")),
                             (F.col("k") % 4 + 1).cast("int")))
    out = df.select("band", distance_for_band(F.col("band"), F.col("k"), 7).alias("d"))
    stats = {r["band"]: r for r in out.groupBy("band").agg(F.min("d").alias("lo"), F.max("d").alias("hi"),
                                                              F.count("d").alias("n")).collect()}
    assert (stats["Short Haul >1500Mi"]["lo"], stats["Short Haul >1500Mi"]["hi"]) == (100, 150)
    assert (stats["Medium Haul <3000Mi"]["lo"], stats["Medium Haul <3000Mi"]["hi"]) == (100, 250)
    assert (stats["Long Haul <6000Mi"]["lo"], stats["Long Haul <6000Mi"]["hi"]) == (200, 450)
    assert stats["short haul >1500Mi"]["n"] == 0


def test_distance_is_close_to_uniform(spark):
    df = keyed(spark, 60_000).select(distance_for_band(F.lit("Short Haul >1500Mi"), F.col("k"), 3).alias("d"))
    counts = [r["count"] for r in df.groupBy("d").count().collect()]
    assert len(counts) == 51
    expected = 60_000 / 51
    assert all(abs(c - expected) <= 0.25 * expected for c in counts)


def test_night_and_day_parts(spark):
    labels = ["Morning", "Afternoon", "Evening", "Night", "night", " Morning", "Late Night"]
    df = keyed(spark).withColumn("label", F.element_at(F.array(*[F.lit(x) for x in labels]),
                                                       (F.col("k") % len(labels) + 1).cast("int")))
    out = df.select("label", clock_for_day_part(F.col("label"), F.col("k"), 11).alias("t"))
    rows = out.withColumn("h", F.substring("t", 1, 2).cast("int")).groupBy("label").agg(
        F.min("h").alias("lo"), F.max("h").alias("hi"), F.count("t").alias("n"),
        F.avg(F.when(F.col("h") >= 21, 1).otherwise(0)).alias("late"),
    ).collect()
    stats = {r["label"]: r for r in rows}
    assert (stats["Morning"]["lo"], stats["Morning"]["hi"]) == (5, 11)
    assert (stats["Afternoon"]["lo"], stats["Afternoon"]["hi"]) == (12, 16)
    assert (stats["Evening"]["lo"], stats["Evening"]["hi"]) == (17, 20)
    assert abs(stats["Night"]["late"] - 0.5) < 0.05
    for other in ("night", " Morning", "Late Night"):
        assert stats[other]["n"] == 0
    assert out.where(F.col("t").isNotNull() & ~F.col("t").rlike(r"^\d{2}:[0-5]\d:[0-5]\d$")).count() == 0


def test_cancellation_rate_and_reason_rule(spark):
    flag = cancelled_flag(F.col("k"), 5)
    out = keyed(spark).select(flag.alias("c"), cancellation_reason(flag, F.col("k"), 5).alias("r"))
    n = out.count()
    cancelled = out.where("c = 1").count()
    assert abs(cancelled / n - 0.1) <= 4 * math.sqrt(0.09 / n)
    assert out.where("(c = 0) != (r = 'No Cancellation')").count() == 0
    shares = {r["r"]: r["count"] / cancelled for r in out.where("c = 1").groupBy("r").count().collect()}
    assert set(shares) == {"Carrier", "Weather", "National Air System", "Security"}
    assert all(abs(s - 0.25) <= 4 * math.sqrt(0.1875 / cancelled) for s in shares.values())


def test_tails(spark):
    rows = [(None, "DL"), ("0", "DL"), ("N123AA", "AA"), (None, None), (None, "X"), ("", "AA"), ("NaN", None),
            (" 0", "AA"), ("nan", "AA")]
    df = spark.createDataFrame([(i, t, a) for i, (t, a) in enumerate(rows)], "k long, t string, a string")
    got2015 = [r[0] for r in df.select(fill_tail_number(F.col("t"), F.col("a"), F.col("k"), 1)).collect()]
    assert got2015[1:3] == ["0", "N123AA"]
    assert got2015[0][0] == "N" and got2015[0][-2:] == "DL" and len(got2015[0]) == 6
    assert got2015[3].endswith("XX") and got2015[4].endswith("XX")
    assert all(c in TAIL_ALPHABET for c in got2015[0][1:4])
    assert got2015[5] == ""
    got2023 = [r[0] for r in df.select(fill_tail_sentinels(F.col("t"), F.col("a"), F.col("k"), 1)).collect()]
    assert got2023[1].endswith("DL") and len(got2023[1]) == 6
    assert got2023[5].endswith("AA") and got2023[6].endswith("XX")
    assert got2023[2] == "N123AA" and got2023[7] == " 0" and got2023[8] == "nan"


def test_draws_survive_repartitioning(spark):
    base = keyed(spark, 5000)
    expr = distance_for_band(F.lit("Long Haul <6000Mi"), F.col("k"), 9).alias("d")
    a = {r["k"]: r["d"] for r in base.select("k", expr).collect()}
    b = {r["k"]: r["d"] for r in base.repartition(7, "k").select("k", expr).collect()}
    assert a == b
    other_seed = {r["k"]: r["d"] for r in base.select("k", distance_for_band(F.lit("Long Haul <6000Mi"),
                                                                            F.col("k"), 10).alias("d")).collect()}
    assert other_seed != a
