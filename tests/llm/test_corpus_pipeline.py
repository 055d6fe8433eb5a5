"""Pipeline stages on small made-up documents with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(None, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[2]), (3, texts[2]), (5, texts[2]),
            (None, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(row) for row in corpus_pipeline.keep_one_per_group(spark, docs, "").collect()]
    assert sorted(kept, key=lambda row: row[1]) == [(None, texts[0]), (7, texts[1]), (3, texts[2]), (None, texts[3])]


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row["doc_id"] for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}
