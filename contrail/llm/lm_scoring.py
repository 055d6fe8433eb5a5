"""Cross-entropy difference between a target and a background language model.

Both models are interpolated bigram models with a count for every word and
every pair of neighbours, keyed by a 64-bit hash.  A slice of the corpus lists
its words and pairs, each once with its counts.  The lists are dealt into
buckets of keys, added up there, and every slice gets the sums for its own
keys back.  All tables grow with the corpus, and no task holds a whole one.  A
document's score is the mean, over its words, of the background model's loss
minus the target model's: positive for text that looks more like the target.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import text_slices
from contrail.llm.storage import saved
from contrail.operators.joins import broadcast_if_bounded

PAIR_WEIGHT = 0.5
SMOOTHING = 0.1
SLICE_BYTES = 5 << 20
BUCKET_BYTES = 32 << 20
LEAST_BUCKETS = 512
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
_HALF = np.uint64(32)
_LETTERS = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class Models(NamedTuple):
    """Both models' counts for the keys of every slice, and their totals."""

    counts: DataFrame
    slices: int
    words: tuple[int, int]
    vocabulary: int


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> _HALF)


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys, keys of each word with its predecessor, and words per text.

    Word keys are even and pair keys odd.  The pair key of a text's first word
    means nothing.
    """
    bodies = [(text or "").lower().encode() + b" " for text in texts]
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    letters = np.flatnonzero(~_IS_SPACE[data])
    if not len(letters):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    begins = np.flatnonzero(np.r_[True, np.diff(letters) > 1])
    lengths = np.diff(np.r_[begins, len(letters)])
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    factors = _scramble(np.arange(1, lengths.max() + 1, dtype=np.uint64))
    hashed = _scramble(np.add.reduceat(_LETTERS[data[letters]] * factors[place], begins))
    before = np.r_[np.zeros(1, np.uint64), hashed[:-1]]
    ends = np.cumsum([len(body) for body in bodies])
    sizes = np.diff(np.searchsorted(letters[begins], np.r_[0, ends]))
    return hashed & ~_ONE, _scramble(before * _MIX + hashed) | _ONE, sizes


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[begins], np.diff(np.r_[begins, len(keys)])


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _unpacked_all(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpacked(data, kind) for data in column.to_pylist()])


def _sliced(docs: DataFrame, id_column: str, slices: int) -> DataFrame:
    """``docs`` with a slice number that depends on a row's id and text alone."""
    return docs.select(id_column, "_text", "_target", F.pmod(F.xxhash64(id_column, "_text"), F.lit(slices)).alias("_slice"))


class _Words(NamedTuple):
    """Words of a few texts: their keys, keys of pairs, words per text, marks of first words and of target words."""

    word: np.ndarray
    pair: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    target: np.ndarray


def _slice_words(texts: pa.Table) -> list[_Words]:
    """The words of a slice, in parts that need little working memory."""
    parts = []
    for part in text_slices(texts.to_batches(), "_text", 1 << 20):
        word, pair, sizes = hash_words(part.column("_text").to_pylist())
        first = np.zeros(len(word), dtype=bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        parts.append(_Words(word, pair, sizes, first, np.repeat(np.array(part.column("_target").to_pylist(), dtype=bool), sizes)))
    return parts


def _slice_keys(parts: list[_Words], target: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of a slice's words and pairs, or of those in target texts, with their counts."""
    found = []
    for part in parts:
        chosen = part.target if target else slice(None)
        found.append(_distinct(np.r_[part.word[chosen], part.pair[~part.first & part.target if target else ~part.first]]))
    keys, counts = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[begins], np.add.reduceat(counts, begins) if len(begins) else counts


def _count_slices(docs: DataFrame, buckets: int) -> DataFrame:
    """(_slice, bucket, keys, target, background): each slice's sorted keys, as steps from key to key, and counts."""

    def count(texts: pa.Table) -> pa.Table:
        parts = _slice_words(texts)
        (keys, background), (chosen, times) = _slice_keys(parts), _slice_keys(parts, target=True)
        del parts
        wanted = np.zeros(len(keys), dtype=np.int32)
        wanted[np.searchsorted(keys, chosen)] = times
        bucket = ((keys >> _HALF) * np.uint64(buckets) >> _HALF).astype(np.int64)
        begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(keys)])
        spans = list(zip(begins, np.r_[begins[1:], len(keys)]))
        return pa.table({
            "_slice": pa.array([texts.column("_slice")[0].as_py()] * len(begins), pa.int64()),
            "bucket": pa.array(bucket[begins]),
            "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "target": pa.array([_packed(wanted[a:b]) for a, b in spans], pa.binary()),
            "background": pa.array([_packed(background[a:b].astype(np.int32)) for a, b in spans], pa.binary())})

    return docs.groupBy("_slice").applyInArrow(
        count, "_slice long, bucket long, keys binary, target binary, background binary")


def learn_models(docs: DataFrame, id_column: str = "doc_id") -> Models:
    """Target and background models of ``docs``, which has an id, ``_text`` and a boolean ``_target``.

    The background is all documents.
    """
    size = docs.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    # A slice or more for each task of a shuffle, so that a small corpus is spread as well.
    slices = max(size // SLICE_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def add(parts: pa.Table) -> pa.Table:
        """Replaces each slice's counts by the sums over all slices; the first row has the bucket's totals."""
        lists = [np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64) for data in parts.column("keys").to_pylist()]
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        begins, owner = np.flatnonzero(new), np.empty(len(keys), dtype=np.int64)
        owner[order] = np.cumsum(new) - 1
        words = (keys[begins] & _ONE) == 0
        cuts = np.cumsum([len(part) for part in lists])[:-1]
        columns = {"_slice": parts.column("_slice"), "bucket": parts.column("bucket")}
        totals = {"vocabulary": int(words.sum())}
        for name in ("target", "background"):
            sums = np.add.reduceat(_unpacked_all(parts.column(name), np.int32)[order], begins, dtype=np.int64)
            columns[name] = pa.array([_packed(part) for part in np.split(sums[owner], cuts)], pa.binary())
            totals[f"{name}_words"] = int(sums[words].sum())
        rest = [0] * (len(lists) - 1)
        return pa.table(columns | {name: pa.array([totals[name], *rest], pa.int64()) for name in (
            "target_words", "background_words", "vocabulary")})

    parts = _count_slices(_sliced(docs, id_column, slices), max(LEAST_BUCKETS, size // BUCKET_BYTES))
    counts = saved(parts.groupBy("bucket").applyInArrow(
        add, "_slice long, bucket long, target binary, background binary, target_words long, background_words long, "
             "vocabulary long"), "word-counts")
    target, background, vocabulary = saved(counts.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in (
        "target_words", "background_words", "vocabulary"))), "word-totals").first()
    return Models(counts.select("_slice", "bucket", "target", "background"), slices, (target, background), vocabulary)


def _losses(word: np.ndarray, pair: np.ndarray, first: np.ndarray, own: np.ndarray | np.int64, total: float) -> np.ndarray:
    """Nats per word from the counts of each word and of each pair.

    ``first`` marks words without a predecessor, which use word counts alone.
    ``own`` marks words of documents that the model has counted: one occurrence
    is taken off, so that a text does not vouch for itself.
    """
    rest = np.maximum(word - own, 0)
    alone = (rest + SMOOTHING) / total
    context = np.r_[1, rest[:-1] + 1][:len(word)]
    joint = np.minimum(np.maximum(pair - own, 0) / context, 1)
    return -np.log(np.where(first, alone, PAIR_WEIGHT * joint + (1 - PAIR_WEIGHT) * alone))


def score_documents(docs: DataFrame, models: Models, id_column: str = "doc_id") -> DataFrame:
    """(id, ``n_words``, ``target_loss``, ``background_loss``, ``score``) of every row of ``docs``.

    ``docs`` must be the documents that ``models`` were learned from, with the same ids.  Losses
    are nats per word.  A text without words has null losses and score.
    """
    names = ["target_loss", "background_loss", "score"]
    schema = T.StructType([docs.schema[id_column], T.StructField("n_words", T.LongType())] + [
        T.StructField(name, T.DoubleType()) for name in names])
    totals = [words + SMOOTHING * models.vocabulary for words in models.words]

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        parts = _slice_words(texts)
        sizes = np.concatenate([part.sizes for part in parts])
        filled = sizes > 0
        means, done = np.full((2, len(sizes)), np.nan), 0
        if filled.any():
            keys, counts = _slice_keys(parts)[0], counts.sort_by("bucket")
            known = [_unpacked_all(counts.column(name), np.int64) for name in ("target", "background")]
        for part in parts:
            rows, own_texts = slice(done, done + len(part.sizes)), part.sizes > 0
            done = rows.stop
            if not len(part.word):
                continue
            word_at, pair_at = np.searchsorted(keys, part.word), np.searchsorted(keys, np.where(part.first, part.word, part.pair))
            for row, own in enumerate((part.target.astype(np.int64), np.int64(1))):
                losses = _losses(known[row][word_at], known[row][pair_at], part.first, own, totals[row])
                starts = (np.cumsum(part.sizes) - part.sizes)[own_texts]
                means[row, rows][own_texts] = np.add.reduceat(losses, starts) / part.sizes[own_texts]
        columns = [means[0], means[1], means[1] - means[0]]
        return pa.table([texts.column(id_column), pa.array(sizes), *(pa.array(c, mask=~filled) for c in columns)],
                        names=schema.names)

    return _sliced(docs, id_column, models.slices).groupBy("_slice").cogroup(
        models.counts.groupBy("_slice")).applyInArrow(score, schema)


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document by how much more it resembles the well-rated ones than the whole corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Few ratings are broadcast; texts are shuffled to meet them only when there are too many.
    good = broadcast_if_bounded(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").select(
        F.col("doc_id").alias("_rated")).distinct())
    marked = docs.join(good, F.col("doc_id") == F.col("_rated"), "left").select(
        "doc_id", F.col("text").alias("_text"), F.col("_rated").isNotNull().alias("_target"))
    return score_documents(marked, learn_models(marked))
