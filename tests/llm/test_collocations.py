"""Collocations against a count of every phrase, on made-up texts with nulls and repeats."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from contrail.llm import collocations


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(4)
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("en", " \t ,,!"), (None, "Tic  tac\ttoe. tic")]
    for i in range(300):
        words = [rng.choice("ab cd É é New York city x yz w'o".split()) for _ in range(rng.randint(1, 60))]
        marks = [rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "!"]) for _ in words]
        rows.append((["en", "de", None][i % 3], "".join(w + m for w, m in zip(words, marks))))
    return rows + rows[-20:]


def expected(rows, support: int, top: int) -> dict:
    counts, totals, out = defaultdict(Counter), Counter(), {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        often = {phrase: a for phrase, a in found.items() if a >= support}
        explained = defaultdict(int)
        for phrase, a in often.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    explained[phrase[i:i + size]] = max(explained[phrase[i:i + size]], a)
        scored = []
        for phrase, a in often.items():
            if len(phrase) > 1 and explained[phrase] < a:
                cuts = [(1000 * a * totals[lang] // (often[phrase[:k]] * often[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), often[phrase[:k]], often[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out[lang, rank] = phrase.decode(), -a, left, right, totals[lang], -score
    return out


@pytest.mark.parametrize(("shards", "key_block"), [(1, 2_000_000), (12, 10_000)])
def test_collocations_match_full_count(spark, monkeypatch, shards, key_block):
    """Texts lie in one or many parts; small blocks are counted piece by piece."""
    monkeypatch.setattr(collocations, "KEY_BLOCK", key_block)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "lang string, text string").repartition(shards)
    got = collocations.mine_collocations(table, support=5, top=30).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in got} == expected(rows, 5, 30)


def test_passes_do_not_grow_with_phrases(spark, monkeypatch):
    """However many phrases are frequent, the corpus is read equally often."""
    labels, save = [], collocations.saved
    monkeypatch.setattr(collocations, "saved", lambda table, label: labels.append(label) or save(table, label))
    monkeypatch.setattr(collocations, "KEY_BLOCK", 100)
    collocations.mine_collocations(spark.createDataFrame(made_up_rows(), "lang string, text string"), support=2)
    assert len(labels) == len(set(labels))


def test_large_counts_score_exactly(spark):
    """Every cut of a phrase that is all there is has the same score; ties go to the first."""
    table = spark.createDataFrame([("en", "a b c\n" * 1000)], "lang string, text string")
    rows = collocations.mine_collocations(table).collect()
    assert [tuple(r) for r in rows] == [("en", 1, "a b c", 1000, 1000, 1000, 3000, 3000)]


def test_empty_table_has_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
