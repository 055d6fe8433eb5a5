"""Data-quality operators: text limits, key uniqueness and foreign keys.

Parquet tables have no constraints, so the checks a relational staging schema
would enforce (VARCHAR lengths, primary and foreign keys) are explicit jobs.
Each returns its violations as a DataFrame; an empty result means the rule holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_bounded


def over_limit(limits: dict[str, int]) -> Column:
    """True when any named text column is longer than its limit (nulls pass)."""
    out = F.lit(False)
    for column, limit in limits.items():
        out = out | F.coalesce(F.length(F.col(column)) > limit, F.lit(False))
    return out


def split_by_limits(df: DataFrame, limits: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Rows within the text limits, and the rows that break one."""
    bad = over_limit(limits)
    return df.where(~bad), df.where(bad)


def rejected_reason(limits: dict[str, int]) -> Column:
    """The names of the columns over their limits, comma separated."""
    parts = [F.when(F.length(F.col(c)) > n, F.lit(c)) for c, n in limits.items()]
    return F.concat_ws(",", *parts)


def key_text(*columns: str) -> Column:
    """A key's parts as text joined by ``|``, with ``NULL`` for a null part."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def check_unique_keys(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows, or with a null part.

    Columns: ``TableName, KeyColumns, KeyValue, Rows``.  The group-by is
    map-side combined, so a value repeated on many rows costs one row per task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("Rows"))
    return counts.where((F.col("Rows") >= 2) | any_null).select(
        F.lit(table_name).alias("TableName"),
        F.lit(",".join(key)).alias("KeyColumns"),
        key_text(*key).alias("KeyValue"),
        F.col("Rows").cast("long"),
    )


def check_foreign_keys(child: DataFrame, row_id: str, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key.

    ``references`` maps a child column to ``(parent, parent_key)``.  Parents are
    dimension-sized and broadcast after a size check; the child is scanned once:
    each key gets a match flag from a left join, and the failing (row, column)
    pairs are unpivoted.  Output: ``<row_id>, KeyColumn, KeyValue``.
    """
    flagged = child.select(row_id, *references.keys())
    for i, (column, (parent, parent_key)) in enumerate(references.items()):
        keys = broadcast_if_bounded(
            parent.select(F.col(parent_key).alias(f"_fk{i}")).distinct().withColumn(f"_ok{i}", F.lit(True))
        )
        flagged = flagged.join(keys, flagged[column] == keys[f"_fk{i}"], "left").drop(f"_fk{i}")
    failures = F.array(*[
        F.when(F.col(column).isNotNull() & F.col(f"_ok{i}").isNull(),
               F.struct(F.lit(column).alias("KeyColumn"), F.col(column).cast("long").alias("KeyValue")))
        for i, column in enumerate(references)
    ])
    return (
        flagged.select(row_id, F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("_f"))
        .select(row_id, "_f.KeyColumn", "_f.KeyValue")
    )


def _conform(column: str, data_type: T.DataType, source_type: T.DataType) -> tuple[Column, Column]:
    """The value cast to ``data_type`` and whether a non-null value failed to cast."""
    source = F.col(f"`{column}`")
    if source_type == data_type:
        return source, F.lit(False)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)) and isinstance(source_type, T.NumericType):
        value = F.when(~F.isnan(source.cast("double")), source).try_cast(data_type.simpleString())
    elif isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        as_double = source.cast("string").try_cast("double")
        value = F.when(~F.isnan(as_double), as_double).try_cast(data_type.simpleString())
    elif isinstance(data_type, T.BooleanType) and isinstance(source_type, T.NumericType):
        value = source.cast("boolean")
    elif isinstance(data_type, T.BooleanType):
        text = F.lower(F.trim(source.cast("string")))
        value = F.when(text.isin("1", "true", "t", "yes"), F.lit(True)).when(
            text.isin("0", "false", "f", "no"), F.lit(False))
    elif isinstance(data_type, T.StringType):
        value = source.cast("string")
    else:
        value = source.cast("string").try_cast(data_type.simpleString())
    return value, source.isNotNull() & value.isNull()


def conform_types(df: DataFrame, schema: T.StructType, limits: dict[str, int] | None = None,
                  ) -> tuple[DataFrame, DataFrame]:
    """Rows coerced to ``schema`` and the rows that cannot be, with the failing columns.

    Integers go by way of double and are truncated toward zero (text such as
    ``12.0`` is accepted); booleans accept 0/1 and true/false; text longer than
    its limit fails.  Extra columns of ``df`` pass through.  Returns
    ``(good, rejects)``; rejects keep the raw values and add ``RejectedColumns``.
    """
    limits = limits or {}
    casts, failures = {}, []
    source_types = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        value, failed = _conform(field.name, field.dataType, source_types[field.name])
        if field.name in limits:
            failed = failed | F.coalesce(F.length(value) > limits[field.name], F.lit(False))
        casts[field.name] = value
        failures.append(F.when(failed, F.lit(field.name)))
    tagged = df.withColumn("_rejected", F.concat_ws(",", *failures))
    good = tagged.where(F.col("_rejected") == "").withColumns(casts).drop("_rejected")
    rejects = tagged.where(F.col("_rejected") != "").withColumnRenamed("_rejected", "RejectedColumns")
    return good, rejects
