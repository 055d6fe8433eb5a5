"""Benchmark decontamination with a distributed positional inverted index.

Benchmark items are cut into windows of consecutive words.  Every window has
its two rarest words (by their count in the training corpus) as anchors, so
the index needs to store the positions of anchor words only.  Subtracting a
word's place in an item from its place in a document gives a diagonal; a
phrase shows as two anchors on one diagonal, and a loosely copied phrase as
two anchors on diagonals close to each other.  Phrases are then confirmed word
by word from the few words that the index keeps around each posting.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import text_slices
from contrail.session import checkpoint_root

WINDOW_WORDS = 13
NEAR_SLACK = 3
BLOCK_BYTES = 8 << 20
LONG_WORD = 48
CONTAMINATED_SHARE = 20

# Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _short(word: bytes) -> bytes:
    """The word, or a digest of a long one, so that stored context stays small."""
    return word if len(word) <= LONG_WORD else b"#" + hashlib.sha256(word).hexdigest().encode()


def _around(words: list[bytes], place: int, radius: int) -> tuple[bytes, int]:
    """The words within ``radius`` of a place, space-joined, and the place's index among them."""
    first = max(0, place - radius)
    return b" ".join(map(_short, words[first:place + radius + 1])), place - first


def anchor_places(words: list[bytes], counts: dict[bytes, int], window: int = WINDOW_WORDS) -> set[int]:
    """Places that hold one of the two rarest words of some window."""
    out: set[int] = set()
    for start in range(max(1, len(words) - window + 1)):
        places = range(start, min(start + window, len(words)))
        out.update(sorted(places, key=lambda p: (counts.get(words[p], 0), p))[:2])
    return out


def _count_words(docs: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """Corpus counts of the wanted words."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = shared.value.__contains__, Counter()
        for part in text_slices(batches, "_text", 1 << 20):
            for text in part.column("_text").to_pylist():
                total.update(filter(known, split_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total.keys()), pa.binary()), pa.array(list(total.values()), pa.int64())],
            names=["word", "n"])

    counts = docs.select("_text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.toArrow().to_pydict()
    return dict(zip(rows["word"], rows["n"]))


def _index_words(docs: DataFrame, anchors: dict[bytes, int], radius: int) -> DataFrame:
    """Postings (_id, word, place, context, at) of anchor words, and one row per document with its word count.

    The count row has a null ``word`` and the number of words as ``place``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(anchors)
    schema = T.StructType([
        docs.schema["_id"], T.StructField("word", T.IntegerType()), T.StructField("place", T.LongType()),
        T.StructField("context", T.BinaryType()), T.StructField("at", T.IntegerType())])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for part in text_slices(batches, "_text", 1 << 20):
            owner, word, place, context, at = [], [], [], [], []
            for row, text in enumerate(part.column("_text").to_pylist()):
                words = split_words(text)
                found = list(map(get, words))
                places = [p for p, w in enumerate(found) if w is not None]
                near = [_around(words, p, radius) for p in places]
                owner += [row] * (len(places) + 1)
                word += [None, *(found[p] for p in places)]
                place += [len(words), *places]
                context += [None, *(c for c, _ in near)]
                at += [None, *(a for _, a in near)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner)), pa.array(word, pa.int32()), pa.array(place, pa.int64()),
                 pa.array(context, pa.binary()), pa.array(at, pa.int32())], names=schema.names)

    return docs.mapInArrow(index, schema)


def _confirm(candidates: DataFrame, window: int) -> DataFrame:
    """Extends each posting over equal words on both sides; ``first`` and ``end`` are null without a full window."""
    kept = ["_id", "item", "place", "near"]
    schema = T.StructType([candidates.schema[c] for c in kept] + [
        T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, end = [], []
            for place, a, i, b, j, size in zip(*(batch.column(c).to_pylist() for c in (
                    "place", "context", "at", "item_context", "item_at", "item_words"))):
                a, b = a.split(b" "), b.split(b" ")
                left = right = 0
                while left < min(i, j) and a[i - left - 1] == b[j - left - 1]:
                    left += 1
                while right + 1 < min(len(a) - i, len(b) - j) and a[i + right + 1] == b[j + right + 1]:
                    right += 1
                full = left + right + 1 >= min(window, size)
                first.append(place - left if full else None)
                end.append(place + right + 1 if full else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(first, pa.int64()), pa.array(end, pa.int64())],
                names=schema.names)

    return candidates.mapInArrow(confirm, schema)


def _search_block(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int, slack: int) -> DataFrame:
    """Matches of one block of items: (_id, n_words, item, kind, first, end); unmatched documents keep a row."""
    spark = docs.sparkSession
    texts = [(item, words) for item, text in items if (words := split_words(text))]
    counts = _count_words(docs, frozenset(w for _, words in texts for w in words))
    numbers: dict[bytes, int] = {}
    rows = []
    for item, words in texts:
        for p in sorted(anchor_places(words, counts, window)):
            context, at = _around(words, p, window - 1)
            rows.append((numbers.setdefault(words[p], len(numbers)), item, p, context, at, len(words)))
    places = spark.createDataFrame(
        rows, "word int, item string, item_place long, item_context binary, item_at int, item_words int")
    index = _index_words(docs, numbers, window - 1).checkpoint()
    postings = index.where("word is not null").join(F.broadcast(places), "word").withColumn(
        "diagonal", F.col("place") - F.col("item_place"))
    by_place = Window.partitionBy("_id", "item").orderBy("place", "diagonal")
    on_diagonal = Window.partitionBy("_id", "item", "diagonal").orderBy("place")
    gap = [F.col("place") - F.lag("place").over(on_diagonal), F.lead("place").over(on_diagonal) - F.col("place")]
    shift = F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place))
    step = F.col("place") - F.lag("place").over(by_place)
    candidates = postings.select(
        "*", (F.coalesce(F.least(*gap), F.lit(window)) < window).alias("aligned"),
        F.coalesce(shift.between(1, slack) & step.between(1, window + slack), F.lit(False)).alias("near"),
    ).where(F.col("aligned") | F.col("near") | (F.col("item_words") == 1))
    matches = _confirm(candidates, window).where("first is not null or near").select(
        "_id", F.lit(None).cast("long").alias("n_words"), "item",
        F.when(F.col("first").isNotNull(), "phrase").otherwise("near").alias("kind"),
        F.coalesce("first", "place").alias("first"), F.coalesce("end", F.col("place") + 1).alias("end"))
    sizes = index.where("word is null").select(
        "_id", F.col("place").alias("n_words"), *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("item", "string"), ("kind", "string"), ("first", "long"), ("end", "long"))))
    return sizes.unionByName(matches)


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
                           window: int = WINDOW_WORDS, slack: int = NEAR_SLACK) -> DataFrame:
    """Where documents hold benchmark text: (``_id``, ``n_words``, ``item``, ``kind``, ``first``, ``end``).

    ``kind`` is ``phrase`` for a run of words that covers a whole window of an
    item (or a whole shorter item), and ``near`` for two anchors in order that
    are at most ``slack`` words off.  ``first`` and ``end`` are word places.
    Every document also has a row with its word count and no item.  The
    benchmark is searched in blocks of about ``BLOCK_BYTES``, each of which is
    small enough to broadcast.  Null texts have no words; items without words
    never match.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        matches = _search_block(docs, [tuple(row) for row in part], window, slack)
        found = matches if found is None else found.unionByName(matches.where("item is not null or kind is not null"))
    return found


def contamination_report(matches: DataFrame) -> DataFrame:
    """Per document the words inside benchmark phrases and the items they come from.

    A document is ``contaminated`` when at least one word in twenty is hit.
    """
    phrase = F.col("kind") == "phrase"
    merged = F.expr("""aggregate(
        array_sort(spans), named_struct('hit', 0L, 'upto', 0L),
        (a, s) -> named_struct('hit', a.hit + greatest(0L, s.end - greatest(s.first, a.upto)),
                               'upto', greatest(a.upto, s.end)),
        a -> a.hit)""")
    report = matches.groupBy("_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(phrase, F.struct("first", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("item")))).alias("items"))
    return report.select(
        "_id", "n_words", merged.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words")))


def run_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the folder's ``documents`` by its ``benchmark`` items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    matches = find_benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contamination_report(matches).withColumnRenamed("_id", "doc_id")
