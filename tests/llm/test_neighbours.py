"""Nearest vectors against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm import neighbours
from contrail.llm.neighbours import nearest_vectors


def brute_force(rows: list, count: int) -> dict:
    sound = [(i, np.array(v, float)) for i, v in rows if i is not None and v and all(
        x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v in sound)
    padded = [(i, np.r_[v, np.zeros(width - len(v))]) for i, v in sound]
    return {i: sorted((-(v * w).sum(), j) for j, w in padded if j != i)[:count] for i, v in padded if i % 5 == 0}


def test_small_tables_are_searched_completely(spark):
    """Few rows fill few buckets; nulls, zeros, odd lengths, ties and equal vectors among them."""
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(60)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0]) for i in range(60, 120)]
    rows += [(200, None), (205, []), (210, [0.0] * 4), (215, [1.0, None, 0.0, 0.0]), (220, [float("nan")] * 4),
             (225, [float("inf"), 0.0, 0.0, 1.0]), (230, [2.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {"id": F.lit(0), "vector": F.lit("x"), "part": F.lit(1), "asks": F.lit(True)}).repartition(4)
    got: dict = {}
    for row in sorted(nearest_vectors(table, F.col("vec_id") % 5 == 0, count=7).collect()):
        got.setdefault(row["query_id"], []).append((-row["score"], row["vec_id"]))
    assert got == brute_force(rows, 7)


def test_recall_on_vectors_without_structure(spark):
    """Lengths differ, so the largest product is not the smallest distance."""
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 24)) * rng.uniform(0.5, 2, (6000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found: dict = {}
    for row in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    hits = 0
    for query in range(0, 6000, 100):
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-products)[:20].tolist()))
    assert hits >= 0.9 * 20 * 60


def test_no_vectors_or_queries(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, None)], "vec_id long, embedding array<double>")
    assert nearest_vectors(table, F.lit(False)).collect() == []
    assert nearest_vectors(table.limit(0), F.lit(True)).collect() == []
    assert nearest_vectors(table, F.lit(True)).collect() == []


def test_memory_does_not_follow_visited_buckets():
    """Queries that visit 4,096 buckets are compared with all their rows, but few pairs are held at once."""
    rng = np.random.default_rng(3)
    rows, asked = rng.standard_normal((20480, 64)), rng.standard_normal((256, 64))
    index = neighbours.make_index(64, 150_000, float(np.linalg.norm(rows, axis=1).max()))
    functions = index.directions.shape[2]
    index = index._replace(codes=(np.arange(4096), np.arange(1)))
    held = pa.record_batch({"bucket": np.arange(20480) % 4096 * neighbours.TABLES, "id": np.arange(20480), "vector": pa.array(list(rows))})
    chances = np.zeros((256, neighbours.TABLES * (functions * neighbours.VALUES + 1)), dtype=np.float32)
    queries = pa.record_batch({"id": np.arange(256) - 256, "vector": pa.array(list(asked)), "chances": pa.array(list(chances))})
    part = neighbours._Part(index, [held], 64, 20)
    tracemalloc.start()
    found = part.search(queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    best = {}
    for query, row in zip(found.column("query").to_pylist(), found.column("id").to_pylist()):
        best.setdefault(query, []).append(row)
    for query in (0, 255):
        assert best[query - 256][:20] == np.argsort(-(rows @ asked[query]))[:20].tolist()
