"""Nearest vectors by inner product, through multiprobe p-stable hashing.

A vector's bucket in a table is the floor of a few Gaussian projections.  A
query visits the buckets in the order in which they are likely to hold its
neighbours: each projection of a neighbour is taken as normally distributed
around the query's own.  How many buckets are worth a visit is measured on a
bounded sample of queries, whose neighbours are found by brute force.  All rows
of the visited buckets are compared exactly.

For the largest inner product instead of the smallest distance, vectors are
scaled into the unit ball and lifted onto its sphere by one more coordinate,
and queries are scaled to length one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.storage import saved

NEIGHBOURS = 20
TABLES = 2
FUNCTIONS = 8
VALUES = 4
WIDTH = 1.5
BUCKET_ROWS = 256
PART_ROWS = 100_000
LEAST_PARTS = 16
SAMPLE_QUERIES = 256
SAMPLE_RECALL = 0.96
QUERY_BLOCK = 512
ROW_BLOCK = 8192
BLOCK_CELLS = 1 << 21


class Index(NamedTuple):
    """Projections of all tables, and where each bucket's rows lie."""

    directions: np.ndarray
    offsets: np.ndarray
    longest: float
    spread: float = 1.0
    visits: int = 0
    codes: tuple[np.ndarray, ...] = ()
    begins: tuple[np.ndarray, ...] = ()
    counts: tuple[np.ndarray, ...] = ()
    part_rows: int = PART_ROWS


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """The vectors of a list column as rows in double precision; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), dimension))
    out[np.arange(dimension) < sizes[:, None]] = values
    return out


def make_index(dimension: int, rows: int, longest: float, seed: int = 7) -> Index:
    """Random projections, more of them for more rows, for vectors of at most ``longest``."""
    functions = int(np.clip(np.ceil(np.log(max(rows, 1) / BUCKET_ROWS) / np.log(2.5)), 0, FUNCTIONS))
    rng = np.random.default_rng(seed)
    return Index(rng.standard_normal((TABLES, dimension + 1, functions)),
                 rng.uniform(-WIDTH / 2, WIDTH / 2, (TABLES, functions)), longest,
                 part_rows=min(PART_ROWS, -(-TABLES * rows // LEAST_PARTS)))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Data vectors on the unit sphere, with one more coordinate."""
    inside = vectors / longest
    rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", inside, inside), 0))
    return np.c_[inside, rest]


def bucket_codes(index: Index, vectors: np.ndarray, table: int) -> np.ndarray:
    """Each data vector's bucket in a table; outer values are merged, so there are at most ``VALUES ** FUNCTIONS``."""
    places = lifted(vectors, index.longest) @ index.directions[table] + index.offsets[table]
    values = np.clip(np.floor(places / WIDTH), -(VALUES // 2), VALUES // 2 - 1).astype(np.int64) + VALUES // 2
    return values @ VALUES ** np.arange(values.shape[1])


def value_chances(index: Index, queries: np.ndarray, table: int) -> np.ndarray:
    """(query, function, value): the logarithm of how likely a neighbour of the query has that value."""
    lengths = np.linalg.norm(queries, axis=1, keepdims=True)
    places = np.c_[queries / lengths, np.zeros(len(queries))] @ index.directions[table] + index.offsets[table]
    edges = np.r_[-np.inf, np.arange(1 - VALUES // 2, VALUES // 2) * WIDTH, np.inf]
    # The logistic curve is close enough to the normal one to order buckets by.
    below = 1 / (1 + np.exp(np.clip(-1.702 * (edges - places[..., None]) / index.spread, -700, 700)))
    return np.log(np.maximum(np.diff(below, axis=-1), 1e-300)).astype(np.float32)


def bucket_chances(chances: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """(query, bucket): the logarithm of how likely a neighbour lies in the bucket; the same wherever it is computed."""
    total = np.zeros((len(chances), len(codes)), dtype=np.float32)
    for i in range(chances.shape[1]):
        total += chances[:, i, codes // VALUES ** i % VALUES]
    return total


def visiting_order(index: Index, queries: np.ndarray, table: int) -> np.ndarray:
    """For each query, the table's filled buckets from the likeliest to hold its neighbours to the least likely."""
    return np.argsort(-bucket_chances(value_chances(index, queries, table), index.codes[table]), axis=1, kind="stable")


def block_rows(width: int) -> int:
    """How many queries to take at once when each needs ``width`` numbers."""
    return max(1, min(QUERY_BLOCK, BLOCK_CELLS // max(width, 1)))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int,
                     least: np.ndarray | None = None, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) places of each query's ``count`` largest products, and all that tie with the last of them.

    Rows with the query's own id are left out, and so is what the query hasn't
    ``seen``.  A query that has a finite ``least`` gets all products from there on.
    """
    found = []
    lengths = np.linalg.norm(queries, axis=1)
    for start in range(0, len(ids), ROW_BLOCK):
        part = slice(start, start + ROW_BLOCK)
        products = queries @ vectors[part].T
        near = query_ids[:, None] != ids[part]
        if seen is not None:
            near &= seen[:, part]
        last = np.full(len(queries), -np.inf) if least is None else least.copy()
        if products.shape[1] > count:
            open_ = np.flatnonzero(last == -np.inf)
            last[open_] = np.partition(np.where(near[open_], products[open_], -np.inf), -count, axis=1)[:, -count]
        # Products of equal vectors may differ in their last bits here.
        last -= 1e-12 * lengths * np.linalg.norm(vectors[part], axis=1).max()
        near &= products >= last[:, None]
        query, row = np.nonzero(near)
        found.append((query, row + start))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of each query's first ``count`` entries, by score and then id."""
    order = np.lexsort((ids, -scores, query))
    begins = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0][:len(order)])
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    return order[rank < count]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products row by row, added up in the same order for every pair."""
    return (left * right).sum(axis=1)


def without_spare_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows by id, without those that have ``count`` equal vectors of smaller id: no answer can hold them."""
    order = np.argsort(ids, kind="stable")
    keys = np.ascontiguousarray(vectors[order] + 0.0).view(f"V{8 * vectors.shape[1]}").ravel()
    _, same = np.unique(keys, return_inverse=True)
    by_copy = np.argsort(same, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(same[by_copy]) != 0][:len(order)])
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    return order[np.sort(by_copy[rank < count])]


def _sample_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, count: int) -> DataFrame:
    """(query, id, score, vector) of the true neighbours of a few queries."""
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("id", T.LongType()),
                           T.StructField("score", T.DoubleType()), vectors.schema["vector"]])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, mine = matrix(batch.column("vector"), queries.shape[1]), batch.column("id").to_numpy()
            query, row = nearest_in_block(ids, queries, mine, rows, count)
            scores = exact_products(queries[query], rows[row])
            best = best_rows(query, mine[row], scores, count)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[query[best]]), pa.array(mine[row[best]]), pa.array(scores[best]),
                batch.column("vector").take(pa.array(row[best]))], names=schema.names)

    return _ranked(vectors.mapInArrow(compare, schema), count)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _fit(index: Index, vectors: DataFrame, dimension: int, count: int) -> Index:
    """Counts every bucket's rows and measures, on sampled queries, how many buckets to visit."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), dimension)
            for table in range(TABLES):
                codes, sizes = np.unique(bucket_codes(index, rows, table), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), table)), pa.array(codes), pa.array(sizes)],
                                                 names=["table", "code", "rows"])

    sizes = vectors.select("vector").mapInArrow(encode, "table long, code long, rows long").groupBy("table", "code").agg(
        F.sum("rows").alias("rows")).toPandas().sort_values(["table", "code"])
    tables = [sizes[sizes["table"] == table] for table in range(TABLES)]
    codes, counts = (tuple(t[name].to_numpy() for t in tables) for name in ("code", "rows"))
    ends = np.cumsum(np.concatenate(counts))
    begins = np.split(ends - np.concatenate(counts), [len(codes[0])])
    index = index._replace(codes=codes, counts=counts, begins=tuple(begins), visits=max(map(len, codes)))
    if index.visits == 1:
        return index
    sample = vectors.where("asks").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toArrow()
    ids, queries = sample.column("id").to_numpy(), matrix(sample.column("vector"), dimension)
    true = _sample_neighbours(vectors, ids, queries, count).select("query", "vector").toArrow()
    near = matrix(true.column("vector"), dimension)
    by_id = np.argsort(ids, kind="stable")
    asker = by_id[np.searchsorted(ids[by_id], true.column("query").to_numpy())]
    lengths = np.linalg.norm(queries, axis=1, keepdims=True)
    gaps = np.c_[queries / lengths, np.zeros(len(ids))][asker] - lifted(near, index.longest)
    index = index._replace(spread=float(np.linalg.norm(gaps, axis=1).mean()) or 1.0)
    ranks = []
    for table in range(TABLES):
        at, rank = np.searchsorted(codes[table], bucket_codes(index, near, table)), np.zeros(len(asker), dtype=np.int64)
        size = block_rows(len(codes[table]))
        for start in range(0, len(ids), size):
            mine = np.flatnonzero((asker >= start) & (asker < start + size))
            rank[mine] = np.argsort(visiting_order(index, queries[start:start + size], table), axis=1)[asker[mine] - start, at[mine]]
        ranks.append(rank)
    return index._replace(visits=int(np.quantile(np.min(ranks, axis=0), SAMPLE_RECALL, method="higher")) + 1)


def _place_rows(index: Index, vectors: DataFrame, dimension: int) -> DataFrame:
    """(part, bucket, id, vector, chances) of every data row, once a table; a crowded bucket fills several parts."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), dimension)
            share = (batch.column("draw").to_numpy() & 0xFFFFFF) / (1 << 24)
            for table in range(TABLES):
                at = np.searchsorted(index.codes[table], bucket_codes(index, rows, table))
                spot = index.begins[table][at] + np.floor(share * index.counts[table][at]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(spot // index.part_rows), pa.array(at * TABLES + table), batch.column("id"), batch.column("vector"),
                    pa.nulls(len(rows), pa.list_(pa.float32()))], names=["part", "bucket", "id", "vector", "chances"])

    return vectors.select("id", "vector", F.xxhash64("id").alias("draw")).mapInArrow(place, _placed_schema(vectors))


def _place_queries(index: Index, vectors: DataFrame, dimension: int, count: int) -> DataFrame:
    """(part, bucket, id, vector, chances) of every query and part that holds buckets it visits.

    ``chances`` has, for each table, those of ``value_chances`` and then the
    least chance of a bucket that the query visits.
    """
    ends = [(begins + counts - 1) // index.part_rows for begins, counts in zip(index.begins, index.counts)]
    parts = int(max(end.max() for end in ends)) + 1

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = block_rows(max(parts, *map(len, index.codes)))
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                batch = whole.slice(start, size)
                queries = matrix(batch.column("vector"), dimension)
                visited, columns = np.zeros((len(queries), parts + 1), dtype=np.int64), []
                for table in range(TABLES):
                    values = value_chances(index, queries, table)
                    chances = bucket_chances(values, index.codes[table])
                    order = np.argsort(-chances, axis=1, kind="stable")
                    rows = index.counts[table][order]
                    # Go on beyond the usual number of visits while too few rows were seen for a full answer.
                    wanted = (np.arange(order.shape[1]) < index.visits) | (np.cumsum(rows, axis=1) - rows <= 2 * count)
                    last = order[np.arange(len(order)), wanted.sum(axis=1) - 1]
                    least = chances[np.arange(len(order)), last, None]
                    query, at = np.nonzero(chances >= least)
                    np.add.at(visited, (query, index.begins[table][at] // index.part_rows), 1)
                    np.add.at(visited, (query, ends[table][at] + 1), -1)
                    columns += [values.reshape(len(queries), -1), least]
                query, part = np.nonzero(np.cumsum(visited, axis=1)[:, :parts])
                values = np.concatenate(columns, axis=1)
                for low in range(0, len(query), QUERY_BLOCK):
                    some = query[low:low + QUERY_BLOCK]
                    offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * values.shape[1])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(part[low:low + QUERY_BLOCK]), pa.nulls(len(some), pa.int64()), batch.column("id").take(pa.array(some)),
                        batch.column("vector").take(pa.array(some)), pa.ListArray.from_arrays(offsets, pa.array(values[some].ravel()))],
                        names=["part", "bucket", "id", "vector", "chances"])

    return vectors.where("asks").select("id", "vector").mapInArrow(place, _placed_schema(vectors))


def _placed_schema(vectors: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("part", T.LongType()), T.StructField("bucket", T.LongType()), vectors.schema["id"],
                         vectors.schema["vector"], T.StructField("chances", T.ArrayType(T.FloatType()))])


class _Part:
    """The data rows of one part, by bucket, which its queries are compared with."""

    def __init__(self, index: Index, tables: list[pa.RecordBatch], dimension: int, count: int):
        rows = pa.Table.from_batches(tables)
        ids, vectors = rows.column("id").to_numpy(), matrix(rows.column("vector"), dimension)
        kept = without_spare_copies(ids, vectors, count + 1)
        bucket = rows.column("bucket").to_numpy()[kept]
        by_bucket = np.argsort(bucket, kind="stable")
        kept = kept[by_bucket]
        self.ids, self.vectors, self.count = ids[kept], vectors[kept], count
        buckets, self.bucket = np.unique(bucket[by_bucket], return_inverse=True)
        places = [np.flatnonzero(buckets % TABLES == table) for table in range(TABLES)]
        self.tables = [(mine, index.codes[table][buckets[mine] // TABLES]) for table, mine in enumerate(places)]
        self.buckets, self.block = len(buckets), block_rows(len(buckets))

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """(query, id, score) of the best rows in the buckets that each query visits.

        What was found is cut to the best after every block of rows, so memory doesn't follow the number of buckets.
        """
        ids, queries = batch.column("id").to_numpy(), matrix(batch.column("vector"), self.vectors.shape[1])
        values = batch.column("chances").flatten().to_numpy().reshape(len(ids), TABLES, -1)
        asks = np.zeros((len(ids), self.buckets), dtype=bool)
        for table, (places, codes) in enumerate(self.tables):
            chances = values[:, table, :-1].reshape(len(ids), values.shape[2] // VALUES, VALUES)
            asks[:, places] = bucket_chances(chances, codes) >= values[:, table, -1:]
        query, row, scores, least = np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.full(len(ids), -np.inf)
        most = max(1, BLOCK_CELLS // queries.shape[1])
        for start in range(0, len(self.ids), ROW_BLOCK):
            rows = slice(start, start + ROW_BLOCK)
            first, last = self.bucket[rows][[0, -1]]
            mine = np.flatnonzero(asks[:, first:last + 1].any(axis=1))
            found, near = nearest_in_block(ids[mine], queries[mine], self.ids[rows], self.vectors[rows], self.count, least[mine],
                                           asks[mine][:, self.bucket[rows]])
            for low in range(0, len(found), most):
                asker, new = mine[found[low:low + most]], near[low:low + most] + start
                query, row = np.r_[query, asker], np.r_[row, new]
                scores = np.r_[scores, exact_products(queries[asker], self.vectors[new])]
                best = best_rows(query, self.ids[row], scores, 2 * self.count)
                query, row, scores = query[best], row[best], scores[best]
            ends = np.flatnonzero(np.r_[query[1:] != query[:-1], True][:len(query)])
            full = ends[np.diff(np.r_[-1, ends]) == 2 * self.count]
            least[query[full]] = scores[full]
        return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(self.ids[row]), pa.array(scores)], names=["query", "id", "score"])


def _search_parts(index: Index, placed: DataFrame, dimension: int, count: int) -> DataFrame:
    """(query, id, score): each part's rows are held in memory while its queries stream by."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, current = [], None, None
        for batch in batches:
            parts, asks = batch.column("part").to_numpy(), pc.is_valid(batch.column("chances")).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(parts)]):
                if high == low:
                    continue
                if parts[low] != current:
                    held, part, current = [], None, parts[low]
                if not asks[low]:
                    held.append(batch.slice(low, high - low))
                    continue
                if part is None and held:
                    part, held = _Part(index, held, dimension, count), []
                for start in range(low, high if part else low, part.block if part else 1):
                    yield part.search(batch.slice(start, min(part.block, high - start)))

    return placed.repartition("part").sortWithinPartitions("part", F.col("chances").isNotNull()).mapInArrow(
        search, "query long, id long, score double")


def nearest_vectors(table: DataFrame, asks: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                    count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` largest inner products found for every row that ``asks``.

    All other rows are candidates; ties go to the smaller id.  Scores are exact
    products in double precision.  Rows with a null id take no part, nor do
    vectors that are null, empty or all zeros or that hold null or non-finite
    components.  Shorter vectors count as ending in zeros.  Rows that share an id
    are one item with several vectors: its best product counts, and it is never
    its own neighbour.  Without queries or candidates there are no rows.
    """
    vector = F.col(vector_column)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors = saved(table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
                                 F.coalesce(asks, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)), "vectors")
    rows, queries, dimension, longest = vectors.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.sqrt(F.max(squares))).first()
    if not queries:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = _fit(make_index(dimension, rows, longest), vectors, dimension, count)
    placed = _place_rows(index, vectors, dimension).union(_place_queries(index, vectors, dimension, count))
    found = _search_parts(index, placed, dimension, count).groupBy("query", "id").agg(F.max("score").alias("score"))
    return _ranked(found, count).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth id."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(table, F.col("vec_id") % 20 == 0)
