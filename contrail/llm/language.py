"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, learned from
a bounded sample of labelled documents.  A byte that a context has not seen is
coded by escaping to the next shorter context, with the symbols already ruled
out excluded.  The statistics are frozen after learning, so the code length of
every byte after every context is a table entry, and a document's exact code
length per language is a sum of table entries.  The shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import text_slices

SAMPLE_PER_LANGUAGE = 1500
MAX_LANGUAGES = 500
MIN_CONTEXT_COUNT = 8
UNDETERMINED = "und"
RAW_BITS_PER_BYTE = 8.0
_PAD = b"   "
_WORD_SIGN = re.compile(r"[^\W\d_]")
_HASH_RANGE = 1 << 30


def has_letter(text: str) -> bool:
    """Whether a letter of any script is in ``text``; number signs such as ``½`` are none."""
    return any(sign.group().isalpha() for sign in _WORD_SIGN.finditer(text))


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths.

    ``codes`` maps a byte to a symbol, ``nodes`` three symbols to the longest
    known context, ``bits`` (context times symbol, language) to a code length.
    """

    languages: list[str]
    codes: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @property
    def symbols(self) -> int:
        return int(self.codes.max()) + 1

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text: one row per text."""
        data = np.frombuffer(_PAD + _PAD.join(texts), dtype=np.uint8)
        lengths = np.array([len(text) for text in texts])
        ends = np.cumsum(lengths + len(_PAD))
        symbol = self.codes[data].astype(np.int32)
        size = self.symbols
        context = (symbol[:-3] * size + symbol[1:-2]) * size + symbol[2:-1]
        cost = self.bits[self.nodes[context] * size + symbol[3:]]
        cost = np.concatenate([cost, np.zeros((1, cost.shape[1]), cost.dtype)])
        bounds = np.stack([ends - lengths - len(_PAD), ends - len(_PAD)], axis=1).ravel()
        return np.where(lengths[:, None] > 0, np.add.reduceat(cost, bounds, axis=0, dtype=np.float64)[::2], 0.0)


def _refine(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities after contexts with these counts, given those after their suffixes."""
    total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    seen = counts > 0
    free = np.maximum(1.0 - np.where(seen, shorter, 0.0).sum(axis=1, keepdims=True), 1e-9)
    weight = np.maximum(total + distinct, 1)
    return np.where(total > 0, np.where(seen, counts / weight, distinct / weight * shorter / free), shorter)


def build_trees(grams: list[tuple[str, int, int]], min_count: int = MIN_CONTEXT_COUNT) -> ContextTrees:
    """Context trees from (language, four bytes as a big-endian number, count) rows."""
    languages = sorted({language for language, _, _ in grams})
    place = {language: i for i, language in enumerate(languages)}
    which = np.array([place[language] for language, _, _ in grams])
    gram = np.array([g for _, g, _ in grams], dtype=np.int64)
    count = np.array([n for _, _, n in grams], dtype=np.float64)
    last = gram & 255
    known = np.unique(np.concatenate([last, (gram >> 8) & 255, (gram >> 16) & 255, gram >> 24]))
    codes = np.full(256, len(known), dtype=np.int16)
    codes[known] = np.arange(len(known))
    size = len(known) + 1
    a, b, c, s = (codes[(gram >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0))
    triple = (a * size + b) * size + c
    frequent = np.bincount(triple, weights=count, minlength=size ** 3) >= min_count
    long_contexts = np.flatnonzero(frequent)
    nodes = np.tile(np.arange(size * size, dtype=np.int32), size)
    nodes[long_contexts] = size * size + np.arange(len(long_contexts), dtype=np.int32)
    bits = np.empty(((size * size + len(long_contexts)) * size, len(languages)), dtype=np.float32)
    for i in range(len(languages)):
        own = which == i
        sc, bc, cc, tc, n = s[own], b[own], c[own], triple[own], count[own]

        def table(context, rows, n=n, sc=sc):
            return np.bincount(context * size + sc, weights=n, minlength=rows * size).reshape(rows, size)

        root = table(np.zeros_like(sc), 1)
        probability = _refine(root, np.full((1, size), 1 / 256))
        probability = _refine(table(cc, size), np.repeat(probability, size, axis=0))
        probability = _refine(table(bc * size + cc, size * size), np.tile(probability, (size, 1)))
        deep = frequent[tc]
        rows = np.searchsorted(long_contexts, tc[deep])
        longest = table(rows, len(long_contexts), n[deep], sc[deep])
        deepest = _refine(longest, probability[long_contexts % (size * size)])
        bits[:, i] = -np.log2(np.concatenate([probability, deepest])).ravel()
    return ContextTrees(languages, codes, nodes, bits)


def sample_labelled(docs: DataFrame, text_column: str, lang_column: str, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language, chosen by a hash of the text."""
    labelled = docs.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(
        F.col(text_column).alias("_text"), F.col(lang_column).alias("_lang"),
        F.xxhash64(text_column).alias("_hash"))
    sizes = labelled.groupBy("_lang").agg(F.approx_count_distinct("_hash").alias("_n"))
    found = sizes.limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {lang_column}")
    share = F.lit(None).cast("long")
    for row in found:
        limit = int(_HASH_RANGE * min(1.0, per_language / max(row["_n"], 1)))
        share = F.when(F.col("_lang") == row["_lang"], F.lit(limit)).otherwise(share)
    return labelled.where(F.pmod("_hash", F.lit(_HASH_RANGE)) < share).dropDuplicates(["_lang", "_hash"])


def learn_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from a bounded sample of labelled documents; None when there are none.

    ``per_language`` bounds the different texts per language.  Byte groups are
    counted by Spark; the driver receives one row per language and group.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", 1 << 20):
            by_language: dict[str, list[bytes]] = {}
            for text, language in zip(part.column("_text").to_pylist(), part.column("_lang").to_pylist()):
                by_language.setdefault(language, []).append(_PAD + text.lower().encode())
            for language, texts in by_language.items():
                data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64)
                grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
                values, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(values), pa.string()), pa.array(values), pa.array(counts)],
                    names=["lang", "gram", "n"])

    sample = sample_labelled(docs, text_column, lang_column, per_language).select("_text", "_lang")
    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n"))
    rows = grams.toArrow().to_pydict()
    columns = list(rows.values())
    return build_trees(list(zip(*columns))) if columns[0] else None


def identify_languages(docs: DataFrame, trees: ContextTrees | None, text_column: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``bits_per_byte`` to the ``keep`` columns (default: all).

    ``score`` is the language's posterior probability under equal priors.  A
    null text, a text without a letter, and any text when nothing was learned
    get ``und`` with score 0 and a null ``bits_per_byte``.  Existing columns of
    the three names are replaced.
    """
    results = ["lang_pred", "score", "bits_per_byte"]
    kept = [c for c in (keep if keep is not None else docs.columns) if c not in results]
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("bits_per_byte", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    # A text that is kept anyway is not sent a second time.
    source = text_column if text_column in kept else "_text"
    sent = docs.select(*kept) if source in kept else docs.select(*kept, F.col(text_column).alias(source))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches, source, 1 << 20):
            texts = [text if text and has_letter(text) else None for text in part.column(source).to_pylist()]
            names, scores, rates = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
            if model is not None:
                data = [text.lower().encode() if text else b"" for text in texts]
                bits = model.code_lengths(data)
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(texts)), best]
                posterior = 1.0 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                for i, text in enumerate(texts):
                    if text:
                        names[i], scores[i] = model.languages[best[i]], posterior[i]
                        rates[i] = least[i] / len(data[i])
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in range(len(kept))]
                + [pa.array(names, pa.string()), pa.array(scores), pa.array(rates, pa.float64())],
                names=schema.names)

    return sent.mapInArrow(identify, schema)


def is_known_language() -> Column:
    """Whether some language's tree codes the text in fewer bits than it has."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < RAW_BITS_PER_BYTE)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept out of learning to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of every document in the folder, learning from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    trees = learn_languages(docs.where(~is_held_out()))
    return identify_languages(docs, trees, keep=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")
