"""Near-duplicate line removal by an exact set-similarity join, in Spark's own expressions.

A line is the set of its lower-cased words.  Words are ordered by rarity, so
two lines whose sets have a Jaccard similarity of ``SIMILARITY`` or more share
one of their first, rarest words.  Lines meet on such a word, and length,
position and parity filters discard pairs that cannot be similar.  Only lines
that still have a partner are compared set by set.  Of similar lines the
earliest stays.  Both joins are semi joins: they ask whether a partner exists
and never list the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.storage import saved, saved_for_now

SIMILARITY = 0.8
CELL_BITS = 18
HASH_BITS = 57
WIDE_FROM = 70
PARTS = 2
_LINE_BREAK = "\n"
_OTHER_SPACES = "\t\r\f\v"


def _spaced(text: Column) -> Column:
    """The text in lower case, with spaces and line breaks as its only white space."""
    odd = F.lit(False)
    for mark in _OTHER_SPACES:
        odd = odd | F.contains(text, F.lit(mark))
    return F.lower(F.when(odd, F.translate(text, _OTHER_SPACES, " " * len(_OTHER_SPACES))).otherwise(text))


def split_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc, line, body) of every line that has a word, in lower case, with spaces as its only white space."""
    lines = F.split(_spaced(F.col(text_column)), _LINE_BREAK)
    return docs.select(F.col(id_column).alias("doc"), F.posexplode(lines).alias("line", "body")).where(F.btrim("body") != "")


def word_hashes(body: Column) -> Column:
    """64-bit hashes of a line's words, repeats included."""
    return F.transform(F.array_remove(F.split(body, " "), ""), lambda w: F.xxhash64(w))


def _cell(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - CELL_BITS)


def rarity_levels(docs: DataFrame, text_column: str) -> list[int]:
    """The binary logarithm of the word count of every hash cell, counted over all texts."""
    text = F.replace(_spaced(F.col(text_column)), F.lit(_LINE_BREAK), F.lit(" "))
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).where("word != ''")
    counts = words.groupBy(_cell(F.xxhash64("word")).alias("cell")).count().collect()
    levels = [0] * (1 << CELL_BITS)
    for row in counts:
        levels[row["cell"]] = row["count"].bit_length()
    return levels


def by_rarity(words: Column, levels: list[int]) -> Column:
    """The distinct words, rarest cell first, each as its cell's level above the last ``HASH_BITS`` bits of its hash."""
    table = F.from_json(F.lit(str(levels)), "array<int>")
    return F.sort_array(F.transform(F.array_distinct(words), lambda w: F.shiftleft(
        F.get(table, _cell(w)).cast("long"), HASH_BITS).bitwiseOR(w.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))))


def _least(share: float, size: Column) -> Column:
    """The smallest whole number that is at least ``share`` of a size."""
    return F.ceil(size * share - 1e-9).cast("int")


def _prefixes(sets: DataFrame, part: int, *kept: str) -> DataFrame:
    """One row per set and prefix word of one part of all words, with the word's position.

    Columns keep their order, so that both sides of a self-join have the same plan and Spark shuffles them once.
    """
    columns = [name for name in sets.columns if name in {"key", "n", "parity", "wide", *kept}]
    return sets.select(*columns, F.posexplode("prefix").alias("at", "word")).where(_in_part("word", part))


def _in_part(column: str, part: int) -> Column:
    return F.col(column).bitwiseAND(F.lit(PARTS - 1)) == part


def _in_parts(rows: Callable[[int], DataFrame], label: str) -> DataFrame:
    """The rows of all parts of a join.

    Each part is joined and its result saved by itself, so that only a part of what is joined is on disk twice.
    """
    return reduce(DataFrame.unionByName, [saved(rows(part), label) for part in range(PARTS)])


def _possible(similarity: float) -> Column:
    """Whether sizes, positions and parity bits of ``a`` and ``b`` allow the similarity."""
    n, m = F.col("a.n"), F.col("b.n")
    overlap = similarity / (1 + similarity) * (n + m) - 1e-9
    rest = F.least(n - F.col("a.at"), m - F.col("b.at"))
    differing = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    wide = sum(F.bit_count(F.get("a.wide", F.lit(i)).bitwiseXOR(F.get("b.wide", F.lit(i)))) for i in range(4))
    return ((n >= similarity * m - 1e-9) & (m >= similarity * n - 1e-9) & (F.least("a.at", "b.at") + rest >= overlap)
            & (differing <= n + m - 2 * overlap) & F.coalesce(wide <= n + m - 2 * overlap, F.lit(True)))


def find_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """(doc, line) of every line that is similar to an earlier one, by id and then line number."""
    lines = split_lines(docs, id_column, text_column)
    levels = rarity_levels(docs, text_column)
    keyed = lines.withColumn("key", F.xxhash64("body"))
    firsts = keyed.groupBy("key").agg(F.min(F.struct("doc", "line", "body")).alias("first"), F.count("*").alias("copies"))
    words = firsts.select("key", "copies", F.struct("first.doc", "first.line").alias("place"),
                          by_rarity(word_hashes(F.col("first.body")), levels).alias("words"))
    # Parity bits of the words: sets that differ in few words differ in few bits.  64 bits say little about
    # long lines, which get 256; the four parts of these add up to the 64.
    wide = F.expr(f"""if(size(words) < {WIDE_FROM}, null, transform(array(0L, 64L, 128L, 192L), q -> aggregate(
        words, 0L, (bits, w) -> if((w & 192L) = q, bits ^ shiftleft(1L, cast(w & 63 as int)), bits))))""")
    parity = F.expr("""coalesce(wide[0] ^ wide[1] ^ wide[2] ^ wide[3],
        aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, cast(w & 63 as int))))""")
    length = F.col("n") - _least(similarity, F.col("n")) + 1
    # The prefix has a column of its own, because the first join reads nothing else of the words.
    sets = words.withColumns({"n": F.size("words"), "wide": wide}).withColumns({
        "parity": parity, "prefix": F.slice("words", F.lit(1), length), "rest": F.slice("words", length + 1, F.col("n"))}).drop("words")
    with saved_for_now(sets, "line-sets") as kept:
        late = _late_lines(kept, similarity).withColumn("late", F.lit(True))
        known = saved(kept.select("key", "copies", "place").join(late, "key", "left").where(
            F.col("late") | (F.col("copies") > 1)), "repeated-texts")
    return keyed.select("key", F.struct("doc", "line").alias("at")).join(known, "key").where(
        F.col("late").isNotNull() | (F.col("at") != F.col("place"))).select("at.doc", "at.line")


def _late_lines(sets: DataFrame, similarity: float) -> DataFrame:
    """Keys of the sets that are similar to one with an earlier place."""
    same_word = (F.col("a.word") == F.col("b.word")) & (F.col("a.key") != F.col("b.key"))

    def with_partner(part: int) -> DataFrame:
        slim = _prefixes(sets, part)
        return slim.alias("a").join(slim.alias("b"), same_word & _possible(similarity), "left_semi").select("key").distinct()

    partners = _in_parts(with_partner, "line-partners")
    partnered = _in_parts(lambda part: sets.where(_in_part("key", part)).join(partners, "key", "left_semi").withColumn(
        "words", F.concat("prefix", "rest")).drop("rest"), "line-candidates")
    shared = F.size(F.array_intersect("a.words", "b.words"))
    similar = shared >= similarity / (1 + similarity) * (F.col("a.n") + F.col("b.n")) - 1e-9  # finds what is shared only once

    def with_earlier(part: int) -> DataFrame:
        full = _prefixes(partnered, part, "place", "words")
        return full.alias("a").join(full.alias("b"), same_word & (F.col("b.place") < F.col("a.place")) & _possible(similarity) & similar,
                                    "left_semi").select("key").distinct()

    return _in_parts(with_earlier, "line-repeats").distinct()


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without lines that are similar to an earlier line, plus ``_lines_removed``.

    Lines without a word stay, as do the order and every other column.  Null
    and empty texts are unchanged.  Ids should be unique: rows that share an id
    lose the same line numbers, and rows without an id lose none.  A line also goes
    when the earlier line that it resembles goes itself.  Words are compared by ``HASH_BITS`` bits of their hashes.
    """
    removed = saved(find_repeated_lines(docs, id_column, text_column, similarity).groupBy("doc").agg(
        F.collect_set("line").alias("_gone")).withColumnRenamed("doc", "_line_doc"), "lines-removed")
    joined = docs.join(removed, docs[id_column] == removed["_line_doc"], "left").drop("_line_doc")
    gone = F.col("_gone")
    kept = F.filter(F.split(text_column, _LINE_BREAK), lambda line, i: ~F.array_contains(gone, i))
    return joined.withColumn(text_column, F.when(gone.isNull(), F.col(text_column)).otherwise(F.array_join(kept, _LINE_BREAK))).withColumn(
        "_lines_removed", F.coalesce(F.size("_gone"), F.lit(0))).drop("_gone")


def run_drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` without repeated lines, and how many lines each lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).withColumnRenamed("_lines_removed", "lines_removed")
