"""File-stream sources over folders where extract files arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.tables import is_directory


def watched_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to watch and a file-name filter for a table path.

    A table stored as a folder of part files is watched as it is; a table
    stored as one file is watched through its parent folder, filtered to
    files of its name.
    """
    if is_directory(spark, path):
        return path, None
    return posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of the Parquet files arriving at a table path.

    The schema is taken from the files present at start, as streams need one.
    """
    folder, name = watched_location(spark, path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
