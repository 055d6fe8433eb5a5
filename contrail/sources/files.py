"""File scans and sinks, including a row's position in its source files.

Positions are computed without a global sort or a single-partition window:
Parquet scans use the row index inside each file plus the row counts of the
files that sort before it (one small aggregate of one row per file); other
formats use each input split's rows, which one task reads in order, plus the
row counts of the splits before it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.joins import broadcast_if_bounded
from contrail.session import checkpoint_root

log = logging.getLogger(__name__)

POSITION = "Position"
ROWS_PER_FILE = 1 << 20
LEAST_ROWS_PER_FILE = 10_000

# Pandas' default missing-value tokens that the CSV scan turns into null.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def require_columns(df: DataFrame, expected: list[str], what: str = "input") -> None:
    """Raises ``ValueError`` listing every expected column ``df`` lacks (case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in expected if c not in present]
    if missing:
        raise ValueError(f"Missing columns in {what}: {missing}")


def parquet_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Reads a Parquet table; with ``columns`` only those, failing on any absent one."""
    df = spark.read.parquet(path)
    if columns is not None:
        require_columns(df, columns, path)
        df = df.select(*columns)
    return df


def null_missing_tokens(df: DataFrame, tokens: list[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Turns text that is exactly one of ``tokens`` into null, in every text column."""
    return df.select(
        *[
            F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c)
            if isinstance(t, T.StringType)
            else F.col(f"`{c}`")
            for c, t in ((f.name, f.dataType) for f in df.schema.fields)
        ]
    )


def csv_scan(spark: SparkSession, path: str, infer_schema: bool = False,
             null_tokens: list[str] | None = None) -> DataFrame:
    """Reads every column of a headed CSV; missing-value tokens become null."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", infer_schema)
        .csv(path)
    )
    tokens = CSV_NULL_TOKENS if null_tokens is None else null_tokens
    return null_missing_tokens(df, tokens) if tokens else df


def csv_scan_columns(spark: SparkSession, path: str, columns: list[str], **options) -> DataFrame:
    """Reads the named columns of a headed CSV by name, failing on an absent one."""
    df = csv_scan(spark, path, **options)
    require_columns(df, columns, path)
    return df.select(*columns)


def in_file_order(df: DataFrame, position: str = POSITION) -> DataFrame:
    """``df`` cut into fixed ranges of ``position``, one a partition, each in order.

    Written out, its files hold the rows in order by file name.  The ranges
    follow from the largest position alone, so nothing is sampled or sorted as a whole.
    """
    rows = (df.agg(F.max(position)).first()[0] or 0) + 1
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = min(ROWS_PER_FILE, max(LEAST_ROWS_PER_FILE, -(-rows // tasks)))
    return df.repartitionById(-(-rows // width), F.floor(F.col(position) / width).cast("int")).sortWithinPartitions(position)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a headed CSV (a directory of parts), keeping surrounding spaces."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Writes a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _prefix_offsets(sizes: DataFrame, order: list[str], count: str, offset: str) -> DataFrame:
    """Adds the running total of ``count`` over the rows before each row in ``order``.

    ``sizes`` holds one row per file or split, so the single ordered window runs
    over a table whose size is the number of inputs, not the number of rows.
    """
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn(offset, F.coalesce(F.sum(count).over(w), F.lit(0)).cast("long"))


def with_file_position(scan: DataFrame, position: str = POSITION) -> DataFrame:
    """Adds each row's 0-based position across the scan's files, in file-name order.

    ``scan`` must be a Parquet scan straight from ``spark.read`` (no filter or
    projection yet), so that every row of every file is counted.  The input
    split of each row is kept in ``_split`` for split-local numbering.
    """
    files = scan.inputFiles()
    with_meta = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_pos_file"),
        F.col("_metadata.row_index").alias("_pos_row"),
    )
    if len(files) == 1:
        return with_meta.withColumn(position, F.col("_pos_row").cast("long")).drop("_pos_file", "_pos_row")
    sizes = with_meta.groupBy("_pos_file").agg(F.count(F.lit(1)).alias("_pos_rows"))
    offsets = _prefix_offsets(sizes, ["_pos_file"], "_pos_rows", "_pos_offset").select("_pos_file", "_pos_offset")
    offsets = broadcast_if_bounded(offsets)
    return (
        with_meta.join(offsets, "_pos_file")
        .withColumn(position, (F.col("_pos_offset") + F.col("_pos_row")).cast("long"))
        .drop("_pos_file", "_pos_row", "_pos_offset")
    )


def with_split_position(scan: DataFrame, position: str = POSITION) -> DataFrame:
    """Adds each row's 0-based position for file formats without a row index (CSV, JSON).

    Each input split is one byte range of one file, read in order by a single
    task, so ``monotonically_increasing_id`` rises by one per row within it.
    A small aggregate of one row per split gives each split's first id and row
    count; their running sum, in file and byte order, gives the offsets.
    Both read one checkpointed scan, so a change of split sizes loses no row.
    """
    checkpoint_root(scan.sparkSession)
    tagged = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_pos_file"),
        F.col("_metadata.file_block_start").alias("_pos_block"),
        F.monotonically_increasing_id().alias("_pos_id"),
    ).checkpoint()
    splits = tagged.groupBy("_pos_file", "_pos_block").agg(
        F.min("_pos_id").alias("_pos_first"), F.count(F.lit(1)).alias("_pos_rows")
    )
    offsets = _prefix_offsets(splits, ["_pos_file", "_pos_block"], "_pos_rows", "_pos_offset").select(
        "_pos_file", "_pos_block", "_pos_first", "_pos_offset"
    )
    offsets = broadcast_if_bounded(offsets)
    return (
        tagged.join(offsets, ["_pos_file", "_pos_block"])
        .withColumn(position, (F.col("_pos_offset") + F.col("_pos_id") - F.col("_pos_first")).cast("long"))
        .drop("_pos_file", "_pos_block", "_pos_id", "_pos_first", "_pos_offset")
    )


def read_with_position(spark: SparkSession, path: str, columns: list[str] | None = None,
                       fmt: str = "parquet", position: str = POSITION, multi_line: bool = False) -> DataFrame:
    """Scans ``path`` and adds the row position; keeps only ``columns`` if given.

    CSV records may span lines with ``multi_line``.  A task then reads a whole
    file, because a line break doesn't tell where a record begins.
    An absent named column raises ``ValueError`` before any data is read.
    """
    if fmt == "parquet":
        scan = spark.read.parquet(path)
        if columns is not None:
            require_columns(scan, columns, path)
        df = with_file_position(scan, position)
    elif fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"')
        if multi_line:
            reader = reader.option("multiLine", True).option("lineSep", "\n")
        scan = reader.csv(path)
        if columns is not None:
            require_columns(scan, columns, path)
        df = with_split_position(scan, position)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if columns is not None:
        df = df.select(position, *columns)
    return df


def rows_before(position: Column, limit: int | None) -> Column:
    """True for rows among the first ``limit`` of the file (all rows when None)."""
    return F.lit(True) if limit is None else position < F.lit(limit)


def outside_range(position: Column, excluded: tuple[int, int] | None) -> Column:
    """True for rows outside the half-open position range ``[start, stop)``."""
    if excluded is None:
        return F.lit(True)
    start, stop = excluded
    return ~position.between(start, stop - 1)


def csv_scan_head(spark: SparkSession, path: str, n: int) -> DataFrame:
    """The first ``n`` data rows of a headed CSV in file order, before any filter."""
    df = read_with_position(spark, path, fmt="csv")
    return df.where(rows_before(F.col(POSITION), n)).drop(POSITION)
