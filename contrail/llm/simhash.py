"""SimHash near-duplicate groups through a Gray-order hierarchical index.

A fingerprint is the bitwise majority over the hashes of a text's shingles.
Fingerprints within ``distance`` bits agree on at least one of ``distance + 1``
blocks of bits, so the search runs inside groups that share a block.  There
the fingerprints are sorted by Gray rank, which puts similar ones side by
side, and runs of them become nodes of a tree that hold the bits all members
share.  Two nodes whose shared bits differ too often are dropped with all
their members; two that cannot differ too often are linked without looking at
their members.  Each group returns only the links that hold its members
together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import text_slices
from contrail.llm.components import connected_components, local_roots
from contrail.session import checkpoint_root

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
FANOUT = 8
GROUP_ROWS = 50_000
PAIR_CHUNK = 1 << 20


def fingerprint_texts(texts: list[str | None], words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text as an unsigned 64-bit number; zero for a text without words."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        tokens = (text or "").encode().lower().split()
        if not tokens:
            continue
        joined = b" ".join(tokens)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
        last = ends[min(words, len(tokens)) - 1:].tolist()
        first = [0, *(ends[:len(last) - 1] + 1).tolist()]
        hashes += [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(first, last)]
        counts[i] = len(last)
    out = np.zeros(len(texts), dtype=np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        filled = np.flatnonzero(counts)
        starts = np.cumsum(counts[filled]) - counts[filled]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        majority = (2 * ones > counts[filled, None]).astype(np.uint8)
        out[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def simhash_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, ``fingerprint`` as a signed 64-bit number) of every row of ``docs``."""
    schema = T.StructType([docs.schema[id_column], T.StructField("fingerprint", T.LongType())])

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", 1 << 18):
            prints = fingerprint_texts(part.column("_text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], names=schema.names)

    return docs.select(id_column, F.col(text_column).alias("_text")).mapInArrow(fingerprint, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes of one tree level: first and last child, bits that vary among members, one member."""

    def __init__(self, first, end, varying, sample):
        self.first, self.end, self.varying, self.sample = first, end, varying, sample


def _build(codes: np.ndarray, group: np.ndarray) -> list[_Level]:
    """Levels from single codes up to one node per group; ``codes`` is sorted by group and Gray rank."""
    leaf = np.arange(len(codes))
    levels = [_Level(leaf, leaf + 1, np.zeros(len(codes), np.uint64), codes)]
    while True:
        below = levels[-1]
        begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        if len(begins) == len(group):
            return levels
        place = np.arange(len(group)) - np.repeat(begins, np.diff(np.r_[begins, len(group)]))
        first = np.flatnonzero(place % FANOUT == 0)
        end = np.r_[first[1:], len(group)]
        sample = below.sample[first]
        off = below.varying | (below.sample ^ np.repeat(sample, end - first))
        levels.append(_Level(first, end, np.bitwise_or.reduceat(off, first), sample))
        group = group[first]


def _span(levels: list[_Level], depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end leaf below each node."""
    first, last = nodes, nodes
    for level in reversed(levels[1:depth + 1]):
        first, last = level.first[first], level.end[last] - 1
    return first, last + 1


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range that each belongs to."""
    size = end - first
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[owner], owner


def link_groups(codes: np.ndarray, group: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """The smallest linked position of each code, linking codes of one group within ``distance`` bits.

    ``codes`` must be sorted by ``group``, then Gray rank.
    """
    levels = _build(codes, group)
    top = np.arange(len(levels[-1].sample))
    work = [(len(levels) - 1, top, top)]
    root = np.arange(len(codes))
    left, right = [], []

    def fold() -> None:
        nonlocal root, left, right
        if left:
            merged = local_roots(len(codes), np.r_[np.concatenate(left), np.arange(len(codes))],
                                 np.r_[np.concatenate(right), root])
            root, left, right = merged, [], []

    while work:
        depth, a, b = work.pop()
        if len(a) > PAIR_CHUNK:
            half = len(a) // 2
            work += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        level = levels[depth]
        differ = level.sample[a] ^ level.sample[b]
        loose = level.varying[a] | level.varying[b]
        near = np.bitwise_count(differ & ~loose) <= distance
        a, b, sure = a[near], b[near], (np.bitwise_count(differ | loose) <= distance)[near]
        if sure.any():
            (first_a, end_a), (first_b, end_b) = _span(levels, depth, a[sure]), _span(levels, depth, b[sure])
            members, owner = _ranges(first_b, end_b)
            left.append(first_a[owner])
            right.append(members)
            members, owner = _ranges(first_a, end_a)
            left.append(first_b[owner])
            right.append(members)
            if sum(map(len, left)) > 4 * PAIR_CHUNK:
                fold()
        a, b = a[~sure], b[~sure]
        if depth and len(a):
            child_a, owner = _ranges(level.first[a], level.end[a])
            child_b, pair = _ranges(level.first[b][owner], level.end[b][owner])
            child_a = child_a[pair]
            keep = child_a <= child_b
            work.append((depth - 1, child_a[keep], child_b[keep]))
    fold()
    return root


def _block_masks(distance: int) -> list[int]:
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_links(prints: DataFrame, distance: int = DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(node, parent) links that join all fingerprints within ``distance`` bits.

    ``prints`` holds distinct ``fingerprint`` values with a ``node`` id.  A
    group of more than ``group_rows`` rows is dealt into parts, and every pair
    of parts is searched as a group of its own, so no task receives a whole hot
    group and no pair is missed.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(_signed(mask)).alias("mask"))
                      for i, mask in enumerate(_block_masks(distance))])
    keyed = prints.select("node", "fingerprint", F.explode(masks).alias("b")).select(
        "node", "fingerprint", F.col("b.block").alias("block"),
        F.col("fingerprint").bitwiseAND(F.col("b.mask")).alias("value"))
    crowded = keyed.groupBy("block", "value").agg(F.count("*").alias("rows")).where(F.col("rows") > group_rows)
    parts = F.coalesce(F.ceil(F.col("rows") / group_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (
        keyed.join(crowded, ["block", "value"], "left").withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "fingerprint", F.xxhash64(
            "block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    node_type = prints.schema["node"].dataType
    schema = T.StructType([T.StructField("node", node_type), T.StructField("parent", node_type)])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            code = table.column("fingerprint").to_numpy().view(np.uint64)
            cell = table.column("cell").to_numpy()
            order = np.lexsort((gray_rank(code), cell))
            root = link_groups(code[order], cell[order], distance)
            child = np.flatnonzero(root != np.arange(len(root)))
            node = table.column("node").combine_chunks()
            if len(child):
                yield pa.RecordBatch.from_arrays([node.take(pa.array(order[child])),
                                                  node.take(pa.array(order[root[child]]))], names=schema.names)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, schema)


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more that never split a run of equal keys."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        keys = batch.column(column).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            held[-1] = batch.slice(0, cut)
            yield pa.Table.from_batches(held)
            held, count = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of ``distance``
    bits or fewer.  Null and empty texts have fingerprint zero and link like
    any other.  Repeated ids keep their rows; a null id stays, but names no
    group unless all its group's ids are null.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = simhash_documents(docs, id_column, text_column, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("node"))
    links = near_links(distinct.where("node is not null"), distance)
    components = connected_components(links)
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's ``documents``, fingerprints in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
