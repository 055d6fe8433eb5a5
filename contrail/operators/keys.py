"""Dense row numbering and surrogate keys, without a global single-partition sort.

``assign_dense_ids`` numbers rows 1, 2, ... (plus an offset) in the order of a
unique integer key such as a file position or a staged id.  Rows are grouped
into fixed-width key ranges; a range holds at most ``bucket_width`` rows
whatever the data's skew, so each range is numbered inside one task, and a
small table of per-range counts (one row per range) supplies the offsets.
That table is checkpointed, so the counting pass runs once and a lost
executor cannot make the numbering pass see different offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_bounded
from contrail.session import checkpoint_root

DEFAULT_BUCKET_WIDTH = 1 << 17


def assign_dense_ids(df: DataFrame, order_key: str, id_column: str, start: int | F.Column = 1,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH, bucket_column: str | None = None) -> DataFrame:
    """Adds ``id_column`` = ``start``, ``start + 1``, ... in ascending ``order_key``.

    ``order_key`` must be a unique, non-null integer column.  Ties would make the
    numbering arbitrary, and a repeated key could overfill one range.
    ``bucket_column`` names ranges already on the rows instead of
    ``bucket_width``: it must never decrease as ``order_key`` grows, and rows
    already partitioned on it are numbered without another shuffle.
    """
    bucket_name = bucket_column or "_id_bucket"
    keyed = df if bucket_column else df.withColumn(
        bucket_name, F.floor(F.col(order_key) / F.lit(bucket_width)).cast("long"))
    counts = keyed.groupBy(bucket_name).agg(F.count(F.lit(1)).alias("_id_rows"))
    w = Window.orderBy(bucket_name).rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_root(df.sparkSession)
    offsets = counts.select(
        bucket_name, F.coalesce(F.sum("_id_rows").over(w), F.lit(0)).cast("long").alias("_id_offset")
    ).checkpoint(eager=True)
    offsets = broadcast_if_bounded(offsets)
    within = Window.partitionBy(bucket_name).orderBy(order_key)
    start_col = start if isinstance(start, F.Column) else F.lit(int(start))
    return (
        keyed.join(offsets, bucket_name)
        .withColumn(id_column, (start_col + F.col("_id_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop(bucket_name, "_id_offset")
    )


def max_key(df: DataFrame, key: str) -> int:
    """The largest value of ``key``, or 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def new_dimension_rows(incoming: DataFrame, existing: DataFrame, code: str) -> DataFrame:
    """Incoming members whose ``code`` is not yet in ``existing`` (exact match)."""
    known = broadcast_if_bounded(existing.select(F.col(code).alias("_known_code")).distinct())
    return incoming.join(known, incoming[code] == known["_known_code"], "left_anti")


def assign_dimension_keys(new_rows: DataFrame, existing: DataFrame, key: str, code: str) -> DataFrame:
    """Numbers new members after the current largest key, one apart, in code order.

    Codes compare by their characters (binary order), so keys are repeatable.
    Both inputs are dimension-sized, so the ordered window is small.
    """
    current = max_key(existing, key)
    w = Window.orderBy(F.col(code).asc_nulls_last())
    return new_rows.withColumn(key, (F.lit(current) + F.row_number().over(w)).cast("long"))
