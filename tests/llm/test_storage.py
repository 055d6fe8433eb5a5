"""Intermediate tables of long jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrameWriter

from contrail.llm.storage import saved


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_shuffle_files_are_gone_before_the_next_step(spark, monkeypatch):
    others = shuffle_files(spark)
    first = saved(spark.range(1000).repartition(4, "id"), "first-step")
    assert shuffle_files(spark) - others
    left, write = [], DataFrameWriter.parquet

    def watched(writer, *args, **options):
        until = time.time() + 10
        while shuffle_files(spark) - others and time.time() < until:
            time.sleep(0.1)
        left.extend(shuffle_files(spark) - others)
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    assert saved(first.where("id < 10"), "second-step").count() == 10
    assert not left
