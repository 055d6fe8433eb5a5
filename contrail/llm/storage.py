"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from contrail.session import new_run_folder
from contrail.sources.tables import remove_own_folder

CLEANING_SECONDS = 0.3


def saved(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once as Parquet and read back, so that lost executors never cause it to be computed again.

    Spark deletes the shuffle files of a finished query when the driver
    collects its garbage; asking for that before each step of a long job keeps
    the files of the steps before it from adding up.
    """
    return _written(table, new_run_folder(table.sparkSession, label))


@contextmanager
def saved_for_now(table: DataFrame, label: str) -> Iterator[DataFrame]:
    """As ``saved``, but the written files are deleted when the block ends.

    What is derived from the table must be saved inside the block.
    """
    folder = new_run_folder(table.sparkSession, label)
    try:
        yield _written(table, folder)
    finally:
        remove_own_folder(table.sparkSession, folder)


def _written(table: DataFrame, folder: str) -> DataFrame:
    spark = table.sparkSession
    gc.collect()  # plans that Python still holds would keep their shuffle files
    spark.sparkContext._jvm.System.gc()
    time.sleep(CLEANING_SECONDS)  # Spark drops broadcast plans first, and these hold shuffles too
    spark.sparkContext._jvm.System.gc()
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
