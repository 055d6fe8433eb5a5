"""Words that stand together more often than chance.

A phrase is as rare as its rarest part.  So words are counted first, then pairs
of frequent words, then longer phrases that consist of frequent pairs.  Tasks
count 64-bit keys and Spark adds them up.  Which keys are frequent is told to
the next pass by a filter of bounded size, which may let some rare phrases
through to be counted, but never stops a frequent one.  A last pass spells the
frequent phrases, each from one text that is known to hold it.  The number of
passes doesn't depend on the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import text_slices
from contrail.llm.storage import saved

SUPPORT = 100
MOST_WORDS = 5
TOP_PHRASES = 2000
ABSORBED_PERCENT = 100
KEY_BLOCK = 2_000_000
KEY_BITS = 32
MOST_FILTER_BITS = 28
RANKING_PARTS = 64
HASH_BYTES = 1 << 20
LOOKUP_ROWS = 1 << 18
_SEED = np.random.default_rng(23)
_LETTERS = _SEED.integers(0, 1 << 64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


class Words(NamedTuple):
    """The words of some texts: bytes, limits, the text each stands in, hashes, and words left in the piece."""

    data: bytes
    begins: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    room: np.ndarray


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, cache: dict = {}) -> np.ndarray:
    """A 64-bit hash of each word, from running sums over blocks of whole words."""
    out = np.empty(len(begins), dtype=np.uint64)
    start = 0
    while start < len(begins):
        stop = max(start + 1, int(np.searchsorted(ends, begins[start] + HASH_BYTES, "right")))
        low, high = int(begins[start]), int(ends[stop - 1])
        size = high - low + 1
        if len(cache.get("up", ())) < size:
            cache["up"], cache["down"] = (_powers(base, max(size, HASH_BYTES + 1)) for base in (_STEP, _UNSTEP))
        sums = np.zeros(size, dtype=np.uint64)
        np.cumsum(_LETTERS[data[low:high]] * cache["up"][:size - 1], out=sums[1:])
        first, last = begins[start:stop] - low, ends[start:stop] - low
        out[start:stop] = (sums[last] - sums[first]) * cache["down"][first]
        if size > HASH_BYTES + 1:
            cache.clear()
        start = stop
    return out


def _language_keys(languages: list[str]) -> np.ndarray:
    known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(languages)}
    return np.array([known[name] for name in languages], dtype=np.uint64)


def split_words(texts: list[str | None], languages: list[str]) -> Words:
    """All words of ``texts``, with A-Z in lower case; pieces end at punctuation, line breaks and the text's end.

    Equal words of two languages have different hashes.
    """
    bodies = [(text or "").encode().lower() + b"\n" for text in texts]
    data = b"".join(bodies)
    view = np.frombuffer(data, dtype=np.uint8)
    kind = _KIND[view]
    edges = np.flatnonzero(np.diff(np.r_[True, kind != 0]))
    begins, ends = edges[::2], edges[1::2]
    breaks = np.flatnonzero(kind == 2)
    piece = np.searchsorted(breaks, begins)
    last = np.flatnonzero(np.r_[np.diff(piece) != 0, True][:len(piece)])
    room = np.repeat(last, np.diff(np.r_[-1, last])) - np.arange(len(begins)) + 1
    text = np.searchsorted(np.cumsum([len(body) for body in bodies]), begins, "right")
    hashes = _mix(_hash_words(view, begins, ends) ^ _language_keys(languages)[text])
    return Words(data, begins, ends, text, hashes, np.minimum(room, MOST_WORDS).astype(np.uint8))


def _longer_keys(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return _mix(keys * _STEP + hashes)


class KeyFilter:
    """Tells which keys may be in a set: all that are, and few others while the set is small enough for the bits."""

    def __init__(self, bits: int):
        self.shift, self.marks = np.uint64(64 - bits), np.zeros(1 << bits - 6, dtype=np.uint64)

    def places(self, keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The two marks of each key: which number holds them, and as which bit."""
        found = [keys >> self.shift, _mix(keys) >> self.shift]
        return [(place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63))) for place in found]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set."""
        (first, one), (second, other) = self.places(keys)
        return (self.marks[first] & one != 0) & (self.marks[second] & other != 0)


def _text_keys(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Keys of phrases together with a text that holds them."""
    return _mix(keys ^ texts.astype(np.uint64) * _STEP)


def _filter_of(frequent: DataFrame, with_text: bool = False) -> KeyFilter:
    """A filter for the keys of ``frequent`` (key, text), or for both columns together."""
    bits = int(np.clip((KEY_BITS * frequent.count()).bit_length(), 16, MOST_FILTER_BITS))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = KeyFilter(bits)
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            if with_text:
                keys = _text_keys(keys, batch.column("text").to_numpy())
            for places, marks in empty.places(keys):
                yield pa.record_batch({"place": places.view(np.int64), "mark": marks.view(np.int64)})

    marks = frequent.select("key", "text").mapInArrow(mark, "place long, mark long").groupBy("place").agg(
        F.bit_or("mark").alias("mark")).toArrow()
    out = KeyFilter(bits)
    out.marks[marks.column("place").to_numpy()] = marks.column("mark").to_numpy().view(np.uint64)
    return out


def _phrases(found: Words, most: int, part: int = 0, frequent: KeyFilter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, first words, keys) of all phrases of up to ``most`` words; longer ones only if all parts of ``part`` words are frequent."""
    first, keys, good = np.arange(len(found.hashes)), found.hashes, None
    for words in range(1, most + 1):
        if words > 1:
            longer = np.flatnonzero(found.room[first] >= words)
            if good is not None:
                longer = longer[good[first[longer] + words - part]]
            first = first[longer]
            keys = _longer_keys(keys[longer], found.hashes[first + words - 1])
        yield words, first, keys
        if words == part:
            kept = frequent.holds(keys)
            first, keys, good = first[kept], keys[kept], np.zeros(len(found.hashes), dtype=bool)
            good[first] = True


def _text_numbers(found: Words) -> np.ndarray:
    """For every word a number that follows from all words of its text."""
    begins = np.flatnonzero(np.r_[True, found.text[1:] != found.text[:-1]][:len(found.text)])
    if not len(begins):
        return np.zeros(0, dtype=np.int32)
    sums = _mix(np.add.reduceat(found.hashes, begins)) >> np.uint64(33)
    return np.repeat(sums.astype(np.int32), np.diff(np.r_[begins, len(found.text)]))


def _words_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for part in text_slices(batches, "text", HASH_BYTES):
        languages = part.column("lang").to_pylist()
        yield split_words(part.column("text").to_pylist(), languages), languages


def _count_phrases(docs: DataFrame, support: int, most: int, part: int = 0, frequent: KeyFilter | None = None) -> DataFrame:
    """(key, count, text) of the phrases of more than ``part`` and up to ``most`` words that occur ``support`` times.

    ``text`` is the number of a text that holds the phrase.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            keys, texts = (np.concatenate(column) for column in zip(*held))
            keys, sample, times = np.unique(keys, return_index=True, return_counts=True)
            yield from pa.table({"key": keys.view(np.int64), "count": times, "text": texts[sample]}).to_batches(LOOKUP_ROWS)

        for found, _ in _words_of(batches):
            texts = _text_numbers(found)
            for words, first, keys in _phrases(found, most, part, frequent):
                if words > part:
                    held.append((keys, texts[first]))
                    size += len(keys)
            if size >= KEY_BLOCK:
                yield from counted()
                held, size = [], 0
        if size:
            yield from counted()

    return docs.mapInArrow(count, "key long, count long, text int").repartition("key").groupBy("key").agg(
        F.sum("count").alias("count"), F.max("text").alias("text")).where(F.col("count") >= support)


def _spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans, end to end."""
    sizes = ends - begins
    return data[np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)]


def _spell_phrases(docs: DataFrame, pairs: KeyFilter, wanted: KeyFilter) -> DataFrame:
    """(key, count, lang, phrase, words) of the phrases that ``wanted`` holds together with their text, and some others.

    Rows without a key count a language's words.
    """
    names = ["key", "count", "lang", "phrase", "words"]

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        for found, languages in _words_of(batches):
            for language, words in zip(languages, np.bincount(found.text, minlength=len(languages)).tolist()):
                totals[language] = totals.get(language, 0) + words
            view, texts, spoken = np.frombuffer(found.data, np.uint8), _text_numbers(found), pa.array(languages, pa.string())
            for words, first, keys in _phrases(found, MOST_WORDS, 2, pairs):
                kept = np.flatnonzero(wanted.holds(_text_keys(keys, texts[first])))
                keys, sample = np.unique(keys[kept], return_index=True)
                sample = first[kept[sample]]
                begins, ends = found.begins[sample], found.ends[sample + words - 1]
                offsets = pa.py_buffer(np.r_[0, np.cumsum(ends - begins)].astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), pa.nulls(len(keys), pa.int64()), spoken.take(pa.array(found.text[sample])),
                    pa.StringArray.from_buffers(len(keys), offsets, pa.py_buffer(_spans(view, begins, ends))),
                    pa.array(np.full(len(keys), words, np.int32))], names=names)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(totals), pa.int64()), pa.array(list(totals.values()), pa.int64()), pa.array(list(totals), pa.string()),
            pa.nulls(len(totals), pa.string()), pa.nulls(len(totals), pa.int32())], names=names)

    return docs.mapInArrow(spell, "key long, count long, lang string, phrase string, words int")


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``MOST_WORDS`` words that occur ``support`` times in ``docs`` (lang, text), and each language's words.

    Returns (lang, phrase, words, count) and (lang, n).
    """
    words = saved(_count_phrases(docs, support, 1), "frequent-words")
    pairs = saved(_count_phrases(docs, support, 2, 1, _filter_of(words)), "frequent-pairs")
    pair_filter = _filter_of(pairs)
    longer = saved(_count_phrases(docs, support, MOST_WORDS, 2, pair_filter), "frequent-longer")
    often = words.union(pairs).union(longer)
    spelt = saved(_spell_phrases(docs, pair_filter, _filter_of(often, with_text=True)), "spelt-phrases")
    parts = F.array_remove(F.split(F.translate("phrase", "\t", " "), " "), "")
    known = spelt.where("key is not null").dropDuplicates(["key"]).drop("count").join(often, "key")
    return (known.select("lang", F.array_join(parts, " ").alias("phrase"), "words", "count"),
            spelt.where("key is null").groupBy("lang").agg(F.sum("count").alias("n")))


def mine_collocations(table: DataFrame, text_column: str = "text", language_column: str = "lang", support: int = SUPPORT,
                      top: int = TOP_PHRASES, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Each language's ``top`` phrases: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts at the cut
    where it holds together least, ``n`` the language's words.  ``score`` is a
    thousand times how much more often the parts meet than by chance.  Phrases
    that a longer one explains in ``absorbed_percent`` of their occurrences are
    left out.  A null language counts as ``und``, a null text as empty; repeated
    rows count each time; an empty table gives no rows.
    """
    docs = table.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    known, totals = frequent_phrases(docs, support)
    known = saved(known, "frequent-phrases")
    parts = F.split("phrase", " ")
    # If a longer phrase explains this one, so does the one that is longer by a single word.
    longer = known.where("words > 2").select("lang", "count", F.explode(F.array(
        F.array_join(F.slice(parts, 2, F.col("words") - 1), " "),
        F.array_join(F.slice(parts, 1, F.col("words") - 1), " "))).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("count").alias("longer"))
    phrases = known.where("words > 1").join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("count"), F.lit(True)))
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("words")), " ").alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").groupBy(
        "lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Parts of a language are cut to size first, so that no task sorts all of it.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    short = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the folder's ``documents``."""
    return mine_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
