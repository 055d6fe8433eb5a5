"""Aggregates with the warehouse's SQL semantics and report ordering.

Reports are computed in two steps: a partial aggregate of the fact by its
integer surrogate keys (map-side combined, so a hot key costs one row per
task), then a join of that small, domain-bounded table to the dimensions and a
regrouping by names.  The helpers below keep sums and counts separate so that
the second step can merge them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_avg(total: Column, count: Column) -> Column:
    """SQL ``AVG`` of an INT column: the sum over the non-null count, truncated toward zero.

    Null when there is no non-null value.  -1 and -2 give -1.
    """
    return F.when(count > 0, (total - total % count) / count).cast("int")


def flag_rate(flagged: Column, rows: Column) -> Column:
    """Percentage of rows flagged, ``100 * flagged / rows``, as an unrounded double."""
    return F.lit(100.0) * flagged.cast("double") / rows.cast("double")


def count_true(flag: Column) -> Column:
    """Number of rows where ``flag`` is true, as a bigint (0 when none)."""
    return F.coalesce(F.sum(F.when(flag, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def grouped_sum(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """64-bit sum of ``column`` per group; null when every value is null."""
    return df.groupBy(*keys).agg(F.sum(F.col(column).cast("long")).alias(alias))


def grouped_count(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def having_more_than(df: DataFrame, rows: str, minimum: int) -> DataFrame:
    """Keeps groups with strictly more than ``minimum`` rows, then drops the count."""
    return df.where(F.col(rows) > minimum).drop(rows)


def order_report(df: DataFrame, leading: list[str], measure: str, tie_break: list[str]) -> DataFrame:
    """Sorts by ``leading`` ascending, ``measure`` descending with nulls last.

    ``tie_break`` columns make the order repeatable between runs.
    """
    return df.orderBy(
        *[F.col(c).asc() for c in leading],
        F.col(measure).desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in tie_break],
    )
