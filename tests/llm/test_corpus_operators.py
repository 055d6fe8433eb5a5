"""Corpus operators against brute force, on small rows built here with nulls, ties and repeats."""

from __future__ import annotations

import glob
import hashlib
import math
import os
import random
from collections import Counter
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import decontamination, fingerprints, language, line_dedup, lm_scoring, packing, quality
from contrail.llm import simhash, substring_dedup, warc
from contrail.llm.components import connected_components, local_roots
from contrail.llm.suffixes import repeated_windows, suffix_array
from contrail.session import checkpoint_root


def made_up_texts(count: int = 60) -> list[tuple[int, str | None]]:
    """Random made-up prose with near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows: list[tuple[int, str | None]] = []
    for i in range(count):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 25))) for _ in range(rng.randint(1, 8))]
        if i % 5 == 0:
            lines.insert(rng.randrange(len(lines) + 1), passage)
        if i % 7 == 0 and i:
            lines = (rows[i - 1][1] or "x").replace("a", "A", 1).split("\n") + lines[:1]
        rows.append((i, "\n".join(lines)))
    return [*rows, (1000, None), (1001, ""), (1002, " \n \t"), (1003, "z" * 450), (1004, "One"), (1005, rows[3][1])]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names clash with names that the operators use inside.
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string").withColumns(
        {"node": F.lit(1), "word": F.lit("w"), "doc": F.lit(2), "line": F.lit(3)}).repartition(3).cache()


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = np.array([rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 40))])
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))
    assert [x.tolist() for x in repeated_windows([b"abcdefghij", b"xabcdefghi", b""], 8)] == [[0, 1], [1, 2], []]


@pytest.mark.parametrize("shard_pieces", [substring_dedup.SHARD_PIECES, 3])
def test_repeated_spans_match_brute_force(docs, shard_pieces):
    """With three pieces a shard, the passage that many texts share has cores too common for any shard."""
    window, rows = 200, made_up_texts()
    count: dict[bytes, int] = {}
    bodies = {i: (t or "").encode() for i, t in rows}
    for b in bodies.values():
        for i in range(len(b) - window + 1):
            count[b[i:i + window]] = count.get(b[i:i + window], 0) + 1
    cleaned = substring_dedup.remove_repeated_spans(docs, substring_dedup.find_repeated_spans(
        docs, shard_pieces=shard_pieces)).collect()
    assert len(cleaned) == len(rows)
    for row in cleaned:
        b = bodies[row["doc_id"]]
        gone = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - window + 1):
            if count[b[i:i + window]] > 1:
                gone[i:i + window] = True
        assert row["kept"] == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert row["n_spans"] == int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())


def test_repeated_lines_match_brute_force(docs):
    seen, want = [], {}
    for i, text in sorted(made_up_texts(), key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(line.lower().split())
            if not words or not any(len(words & w) >= 0.8 * len(words | w) - 1e-9 for w in seen):
                kept.append(line)
            if words:
                seen.append(words)
        want[i] = None if text is None else "\n".join(kept)
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()} == want


def test_different_one_word_lines_stay(spark):
    # Made-up words, enough for several pairs that agree in a 32-bit hash.
    words = spark.range(300_000).select(F.concat(F.lit("w"), "id").alias("text"), F.hash(F.concat(F.lit("w"), "id")).alias("h"))
    alike = words.groupBy("h").agg(F.collect_list("text").alias("all")).where("size(all) > 1").collect()
    lines = [word for row in alike for word in row["all"]]
    assert len(lines) > 1
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["text"] for r in line_dedup.drop_repeated_lines(frame).collect()} == set(lines)


def test_line_removal_frees_its_word_sets(spark):
    def kept():
        return set(glob.glob(f"{checkpoint_root(spark)}/contrail-runs/line-sets-*"))

    before = kept()
    frame = spark.createDataFrame([(1, "one two\nthree"), (2, "Two one\nfour")], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.drop_repeated_lines(frame).select("doc_id", "text").collect()} == {
        (1, "one two\nthree"), (2, "four")}
    assert kept() == before


def test_near_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    codes = np.unique(np.concatenate([b ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64))
                                      ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64))
                                      for b in rng.integers(0, 2**63, 40, dtype=np.uint64)]))
    want = local_roots(len(codes), *np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4))
    prints = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes.view(np.int64))], "node long, fingerprint long")
    for rows in (50_000, 100):
        found = connected_components(simhash.near_links(prints, group_rows=rows)).collect()
        got = np.arange(len(codes))
        for row in found:
            got[row["node"]] = row["component"]
        assert np.array_equal(got, want)


def test_copies_share_a_group(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(groups) == len(made_up_texts()) and groups[1005] == groups[3] == 3
    assert groups[1000] == groups[1001] == groups[1002] == 1000


def test_fingerprints_estimate_likeness(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(text, text), (text, " ".join(f"w{i}" for i in range(200, 600))), (text, "other words"), ("a", "b"),
            (None, ""), ("", text)]
    frame = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in frame.select(fingerprints.likeness(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert got[0] == got[4] == 1.0
    assert got[1] == pytest.approx(196 / 596, abs=0.15)
    assert max(got[2], got[3], got[5]) < 0.15


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).toPandas()
    for i, text in made_up_texts():
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 4096


def test_unusual_characters_are_tokenized_exactly():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain, own = Tokenizer.from_file(path), packing.WordEncoder(path)
    texts = [f"ab{chr(c)}cd {chr(c)}1's" for c in range(256)] + ["漢字 かな", "a<|endoftext|>b", "it’s", "", "'", "x'"]
    # Made-up texts with many marks, some of which begin a word such as 've.
    rng, letters = random.Random(5), "abSTmdrvel'\"1\xa0É\x1c\x85.² " + 4 * "'"
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_caches_stay_small():
    own = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    words = ["".join(letters) for letters in islice(product("abcdefghijklmnop", repeat=5), 600_000)]
    for start in range(0, len(words), 20_000):
        own.encode_all([" ".join(words[start:start + 20_000])])
        assert len(own.words) < 400_000 and len(own.ids) < 8 * len(own.words)


def test_packing_leaves_no_words_in_idle_workers(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    packing.pack_documents(docs, path).count()

    def known_words(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"known": [len(packing.process_encoder(path).words)]})

    assert {row["known"] for row in spark.range(8, numPartitions=8).mapInArrow(known_words, "known long").collect()} == {0}


def test_benchmark_matches_follow_brute_force(spark, docs):
    rows = made_up_texts()
    items = [("whole", rows[8][1]), ("short", "one"), ("part", " ".join(rows[9][1].split()[2:20])), ("none", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = decontamination.split_words(text)
        for i in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    report = decontamination.contamination_report(decontamination.find_benchmark_matches(docs, benchmark))
    got = {r["_id"]: (r["n_words"], r["n_hit"], r["items_sha256"]) for r in report.collect()}
    for i, text in rows:
        words, hit, found = decontamination.split_words(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= names
        assert got[i] == (len(words), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())


def test_archive_round_trip(spark, scratch):
    long = "é" * 80
    rows = [(5, "http://a/ b", long), (2, None, long), (7, "x", "short"), (8, "x", "short"), (9, "y", None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/a", roll_bytes=300)
    got = {r["record"]: r for r in warc.read_archive(spark, scratch + "/a").collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {"2": None, "5": "2", "7": None, "8": None, "9": None}
    assert got["2"]["payload"].decode() == long and got["5"]["payload_bytes"] == 160 and got["9"]["payload"] == b""


def test_languages_on_held_out_documents(spark, sf001):
    got = language.run_identify_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = got.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / total > 0.97


def test_languages_of_odd_texts(spark, docs):
    trees = language.learn_languages(docs.withColumn("lang", F.lit("aa")))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, trees, keep=["doc_id"]).collect()}
    assert got[1000] == got[1001] == got[1002] == "und" and got[1004] == "aa"
    assert language.learn_languages(docs.withColumn("lang", F.lit(None).cast("string"))) is None


def test_grades_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rated = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(
        F.col("quality") + 1).alias("grade"))
    model = quality.learn_grades(docs, rated.where("doc_id % 3 != 0"))
    held = quality.grade_documents(docs, model).join(rated.where("doc_id % 3 = 0"), "doc_id")
    right = held.agg(F.avg(((F.col("top_probability") >= 0.5) == (F.col("grade") == 2)).cast("int"))).first()[0]
    assert right > 0.95


def test_target_documents_score_higher(docs):
    marked = docs.select("doc_id", F.col("text").alias("_text"), (F.col("doc_id") % 5 == 0).alias("_target"))
    scored = lm_scoring.score_documents(marked, lm_scoring.learn_models(marked)).collect()
    with_passage = [r["score"] for r in scored if r["doc_id"] < 60 and r["doc_id"] % 5 == 0]
    others = [r["score"] for r in scored if r["doc_id"] < 60 and r["doc_id"] % 5]
    assert np.mean(with_passage) > np.mean(others)
    assert {r["doc_id"] for r in scored if r["score"] is None} == {1000, 1001, 1002}


def test_scores_follow_exact_counts_of_a_large_vocabulary(spark):
    # Made-up words: 400,000 that occur once, and a few that many texts share.
    rows = [(i, " ".join(f"w{i}x{j} Common{j % 7}" if j % 9 == 0 else f"w{i}x{j}" for j in range(10_000)), i % 4 == 0)
            for i in range(40)]
    rows += [(40, None, False), (41, rows[0][1], False), (None, "common0 é common1", True)]
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for _, text, chosen in rows:
        own = (text or "").lower().split()
        for model in (0, 1) if chosen else (1,):
            words[model].update(own)
            pairs[model].update(zip(own, own[1:]))
    frame = spark.createDataFrame(rows, "doc_id long, _text string, _target boolean").repartition(3)
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(frame, lm_scoring.learn_models(frame)).collect()}
    assert len(got) == len(rows) and got[40]["score"] is None and got[40]["n_words"] == 0
    for key, text, chosen in rows:
        own = (text or "").lower().split()
        for model, name in enumerate(("target_loss", "background_loss")) if own else ():
            off, total = int(chosen or model), sum(words[model].values()) + 0.1 * len(words[1])
            loss = 0.0
            for before, word in zip([None, *own], own):
                chance = (max(words[model][word] - off, 0) + 0.1) / total
                if before is not None:
                    seen = max(pairs[model][before, word] - off, 0) / (max(words[model][before] - off, 0) + 1)
                    chance = 0.5 * min(seen, 1) + 0.5 * chance
                loss -= math.log(chance)
            assert got[key][name] == pytest.approx(loss / len(own), rel=1e-9)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    assert simhash.near_duplicate_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    unmarked = none.select("doc_id", F.col("text").alias("_text"), F.lit(True).alias("_target"))
    assert lm_scoring.score_documents(unmarked, lm_scoring.learn_models(unmarked)).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert substring_dedup.remove_repeated_spans(none, substring_dedup.find_repeated_spans(none)).count() == 0
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontamination.find_benchmark_matches(none, benchmark).count() == 0
    assert decontamination.find_benchmark_matches(docs, benchmark.where("false")).count() == docs.count()
