"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, documents, folder of tables) and returns a DataFrame
that is written as Parquet and read again as the next stage's documents.  All
stages but the last return the columns of the documents they got.  A stage that
removes documents keeps every one that its rule does not name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, language, line_dedup, packing, simhash
from contrail.llm.storage import saved
from contrail.session import new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those that no learned language explains.

    Without any labelled document there is nothing to learn, and all documents with letters stay.
    """
    trees = language.learn_languages(docs)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language.identify_languages(docs, trees)
    return named.where(language.is_known_language()).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that an earlier document or line already has; no document is dropped."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest id, or any if no row has an id."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicate_groups(rows, id_column="_row").select("_row", "component_id")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more, each row judged by itself."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    matches = decontamination.find_benchmark_matches(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column="_row")
    bad = decontamination.contamination_report(matches).where("contaminated").select(F.col("_id").alias("_row"))
    return rows.join(bad, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` and returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    saved = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{saved}/{name}")
        docs = spark.read.parquet(f"{saved}/{name}")
    return docs
