"""Exact removal of long byte strings that occur more than once in a corpus.

Every string of ``window`` bytes has one marker: the 32 bytes inside it with
the smallest hash.  Equal strings have equal markers, so only text around
markers that occur again can hold repeats.  Stretches that are equal as a
whole are settled by counting.  The others are cut into pieces whose strings
share a common core.  Equal pieces are counted and one of each is kept; those
with a core of their own are dropped, and what is left is dealt into shards.
Each shard builds a suffix array by induced sorting and reads the repeats off
its common prefixes.  A core with too many different pieces for one shard, as
at the edges of a very common passage, is split by its single strings instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import text_slices, utf8_view
from contrail.llm.simhash import whole_groups
from contrail.llm.storage import saved, saved_for_now
from contrail.llm.suffixes import repeated_windows

WINDOW = 200
MARKER = 32
STEP = 32
SHARD_PIECES = 8_000
_LONGEST = 1 << 23
_PLACE_BITS = np.uint64(25)
_LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                   0xFF51AFD7ED558CCD)]


def marker_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``MARKER`` bytes at every position, by doubling the hashed length."""
    hashes, reach = _LETTERS[data], 1
    for factor in _FACTORS:
        hashes = (hashes[:-reach] ^ (hashes[:-reach] >> np.uint64(29))) * factor + hashes[reach:]
        reach *= 2
    return hashes ^ (hashes >> np.uint64(31))


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    least, reach = keys, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:len(keys) - width + 1], least[width - reach:])


def mark_stretches(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(text, marker hash, marker place, first, last) of runs of window starts that share a marker.

    ``offsets`` are the texts' first bytes plus the end.  Places count from the
    text's start.  At most 2**25 bytes are taken at once.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < window:
        return none, none.view(np.uint64), none, none, none
    hashes = marker_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    keys = ((hashes >> _PLACE_BITS) << _PLACE_BITS) | places
    marker = (_sliding_least(keys, window - MARKER + 1) & np.uint64((1 << 25) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(marker)]
    inside = np.arange(len(marker)) + window <= offsets[text + 1]
    start = np.flatnonzero(np.r_[True, (marker[1:] != marker[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    last = np.r_[start[1:], len(marker)] - 1
    keep = inside[start]
    start, last = start[keep], last[keep]
    owner, base = text[start], offsets[text[start]]
    return owner, hashes[marker[start]], marker[start] - base, start - base, last - base


def find_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(_id, marker, content, place, first, last) of every marker's run of window starts.

    ``docs`` has ``_id`` and ``_text``.  ``content`` is a hash of the run's
    bytes and the marker's place in them.
    """
    schema = T.StructType([docs.schema["_id"]] + [T.StructField(name, kind) for name, kind in (
        ("marker", T.LongType()), ("content", T.LongType()), ("place", T.LongType()), ("first", T.LongType()),
        ("last", T.LongType()))])

    def runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Marks texts together, or a very long one in overlapping parts."""
        for part in range(0, max(len(data) - window + 1, 1), _LONGEST) if len(offsets) == 2 else (0,):
            end = len(data) if len(offsets) > 2 else min(len(data), part + _LONGEST + window - 1)
            owner, marker, *places = mark_stretches(data[part:end], np.minimum(offsets, end - part), window)
            yield owner, marker, *(p + part for p in places)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for part in text_slices(batches, "_text", 1 << 20):
            data, offsets = utf8_view(part.column("_text"))
            for owner, marker, place, first, last in runs(data, offsets):
                whole, base = data.tobytes(), offsets[owner]
                content = np.fromiter(
                    (xxh3_64_intdigest(whole[a:b], s) for a, b, s in zip(
                        (base + first).tolist(), (base + last + window).tolist(), (place - first).tolist())),
                    np.uint64, len(owner))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id").take(pa.array(owner)), pa.array(marker.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(place), pa.array(first), pa.array(last)],
                    names=schema.names)

    return docs.mapInArrow(mark, schema)


def _cut_pieces(samples: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """(marker, content, shift, core, piece, size, bytes) of the pieces of each sample stretch.

    The window starts of a piece lie within ``STEP`` bytes of each other at a
    fixed distance from the marker, so all its windows hold the same core.
    ``shift`` is the piece's distance from the stretch's first byte, and
    ``piece`` a hash of its bytes.
    """
    wanted = samples.groupBy("_id").agg(F.collect_list(F.struct("marker", "content", "place", "first", "last")).alias("runs"))
    cut = f"""flatten(transform(runs, r -> transform(
        sequence(cast(floor((r.first - r.place) / {STEP}) as int), cast(floor((r.last - r.place) / {STEP}) as int)),
        b -> named_struct('marker', r.marker, 'content', r.content, 'step', b,
            'shift', greatest(0L, r.place + b * {STEP} - r.first),
            'core', xxhash64(substring(body, cast(r.place + b * {STEP} + {STEP} as int), {window - STEP + 1})),
            'bytes', substring(body, cast(greatest(r.first, r.place + b * {STEP}) + 1 as int),
                cast(least(r.last, r.place + b * {STEP} + {STEP - 1}) + {window}
                     - greatest(r.first, r.place + b * {STEP}) as int))))))"""
    return docs.join(wanted, "_id").select("runs", F.col("_text").cast("binary").alias("body")).select(
        F.explode(F.expr(cut)).alias("p")).select(
        "p.marker", "p.content", "p.shift", F.xxhash64("p.marker", "p.step", "p.core").alias("core"),
        F.xxhash64("p.bytes").alias("piece"), F.octet_length("p.bytes").alias("size"), "p.bytes")


def _different_pieces(pieces: DataFrame, kinds: DataFrame) -> DataFrame:
    """(core, piece, bytes, n) of one of each equal pieces, for cores that have ``n`` > 1 different ones."""
    cores = kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    row = F.xxhash64("marker", "content", "shift").alias("row")
    return pieces.select("core", "piece", row, "bytes").join(
        kinds.join(cores, "core").select("core", "piece", "row", "n"), ["core", "piece", "row"]).drop("row")


def _search_shards(pieces: DataFrame, window: int, shard_pieces: int) -> DataFrame:
    """(core, piece, begin, end): byte runs of each piece that repeat in another piece, by suffix arrays."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches, "core", shard_pieces):
            row, begin, end = [], [], []
            for i, starts in enumerate(repeated_windows(shard.column("bytes").to_pylist(), window)):
                if len(starts):
                    cuts = np.flatnonzero(np.diff(starts) > 1)
                    begin += starts[np.r_[0, cuts + 1]].tolist()
                    end += (starts[np.r_[cuts, len(starts) - 1]] + window).tolist()
                    row += [i] * (len(cuts) + 1)
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(shard.column(c).combine_chunks().take(rows) for c in ("core", "piece")),
                 pa.array(begin, pa.int64()), pa.array(end, pa.int64())], names=["core", "piece", "begin", "end"])

    return pieces.select("core", "piece", "bytes").repartition("core").sortWithinPartitions("core").mapInArrow(
        search, "core long, piece long, begin long, end long")


def _match_strings(pieces: DataFrame, window: int) -> DataFrame:
    """As ``_search_shards``, but string by string, so that the pieces of one core need not meet in one task."""
    strings = pieces.select("core", "piece", F.explode(F.expr(f"""transform(
        sequence(0, octet_length(bytes) - {window}),
        i -> named_struct('begin', cast(i as long), 'string', xxhash64(substring(bytes, i + 1, {window}))))""")).alias("s")).select(
        "core", "piece", "s.begin", "s.string")
    again = strings.groupBy("core", "string").agg(F.count("*").alias("n")).where("n > 1").select("core", "string")
    return strings.join(again, ["core", "string"], "left_semi").select(
        "core", "piece", "begin", (F.col("begin") + window).alias("end"))


def _search_pieces(pieces: DataFrame, window: int, shard_pieces: int) -> DataFrame:
    """(marker, content, begin, end): byte runs, from a stretch's first byte, that repeat in another stretch."""
    counted = pieces.groupBy("core", "piece").agg(
        F.count("*").alias("copies"), F.min(F.xxhash64("marker", "content", "shift")).alias("row"),
        F.max("size").cast("long").alias("size"))
    with saved_for_now(counted, "piece-kinds") as kinds, saved_for_now(_different_pieces(pieces, kinds), "different-pieces") as different:
        found = kinds.where("copies > 1").select("core", "piece", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))
        found = found.unionByName(_search_shards(different.where(F.col("n") <= shard_pieces), window, shard_pieces)).unionByName(
            _match_strings(different.where(F.col("n") > shard_pieces), window))
        return saved(pieces.select("marker", "content", "shift", "core", "piece").join(found, ["core", "piece"]).select(
            "marker", "content", (F.col("shift") + F.col("begin")).alias("begin"), (F.col("shift") + F.col("end")).alias("end")),
            "repeated-pieces")


def _repeated_markers(docs: DataFrame, window: int) -> DataFrame:
    """The stretches whose marker stands in another stretch too; no other can hold a repeat."""
    with saved_for_now(find_stretches(docs, window), "stretches") as stretches:
        again = stretches.groupBy("marker").agg(F.count("*").alias("n")).where("n > 1")
        return saved(stretches.join(again, "marker", "left_semi"), "repeated-markers")


def find_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        window: int = WINDOW, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """(_id, begin, end): byte spans covered by ``window``-byte strings that start anywhere else too.

    Spans may overlap.  Ids must be unique and not null; null texts are empty.
    No task searches more than about twice ``shard_pieces`` pieces at once.
    """
    docs = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("_text"))
    stretches = _repeated_markers(docs, window)
    contents = saved(stretches.groupBy("marker", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("_id", "place", "first", "last")).alias("sample")), "stretch-contents")
    several = contents.groupBy("marker").agg(F.count("*").alias("kinds")).where("kinds > 1")
    samples = contents.join(several, "marker", "left_semi").select("marker", "content", "sample.*")
    with saved_for_now(_cut_pieces(samples, docs, window), "pieces") as pieces:
        partial = _search_pieces(pieces, window, shard_pieces)
    whole = contents.where("copies > 1").select("marker", "content", F.lit(0).cast("long").alias("begin"),
                                                F.lit(None).cast("long").alias("end"))
    found = whole.unionByName(partial)
    return saved(stretches.join(found, ["marker", "content"]).select(
        "_id", (F.col("first") + F.col("begin")).alias("begin"),
        F.coalesce(F.col("first") + F.col("end"), F.col("last") + window).alias("end")), "repeated-spans")


def remove_repeated_spans(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` bytes) of every row of ``docs``.

    ``n_spans`` counts maximal removed runs.  A null text is empty.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType())])
    listed = spans.groupBy("_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("_spans"))
    joined = docs.select(F.col(id_column), F.col(text_column).alias("_text")).join(
        listed, F.col(id_column) == F.col("_id"), "left").select(id_column, "_text", "_spans")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            rows = []
            for text, spans_of in zip(part.column("_text").to_pylist(), part.column("_spans").to_pylist()):
                body, kept, upto, runs = (text or "").encode(), [], 0, 0
                for span in spans_of or ():
                    if span["begin"] > upto or not runs:
                        kept.append(body[upto:span["begin"]])
                        runs += 1
                    upto = max(upto, span["end"])
                kept.append(body[upto:])
                rest = b"".join(kept)
                rows.append((len(body), len(body) - len(rest), runs, rest))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, kind) for c, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], names=schema.names)

    return joined.mapInArrow(remove, schema)


def run_remove_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's ``documents`` without repeated 200-byte strings, as a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cleaned = remove_repeated_spans(docs, find_repeated_spans(docs))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
