"""Column-level reshaping: header cleanup, renames, canonical projection."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schemas import CANONICAL_COLUMNS

log = logging.getLogger(__name__)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strips whitespace around every column name; case is kept."""
    return df.toDF(*[c.strip() for c in df.columns])


def upper_column_names(df: DataFrame) -> DataFrame:
    """Strips whitespace around every column name and upper-cases it."""
    return df.toDF(*[c.strip().upper() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames columns by exact name; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def select_canonical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The canonical flight columns, in canonical order."""
    return df.select(*(columns or CANONICAL_COLUMNS))


def apply_if_present(df: DataFrame, columns: list[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Rewrites each named column in place with ``fn``; warns about absent ones.

    Other columns pass through unchanged and keep their order.
    """
    present = [c for c in columns if c in df.columns]
    for c in columns:
        if c not in df.columns:
            message = f"column {c!r} not found; left as is"
            warnings.warn(message, stacklevel=2)
            log.warning(message)
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in present})
