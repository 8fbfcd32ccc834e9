"""Phrase mining against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import phrases
from ledgerlens.llm.count_automata import CountAutomaton, union


def best_phrases(rows, least, most):
    """All sequences of up to five words, counted, scored and ranked one by one."""
    times, n, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            times[lang].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, f in times.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)}
    return out


@pytest.mark.parametrize("least, most", [(3, 2000), (20, 15)])
def test_phrases_equal_a_plain_count(spark, texts, least, most):
    # Made-up rows: copies, ties, a null language beside its stand-in, and a language without words.
    rows = [(("en", "de", None, "und")[i % 4], t) for i, t in texts.items()] + [("en", "New york, new YORK new\tyork\nnew york!")] * 7 + [("xx", None), ("yy", " ,. ")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("lang", "text", "1 n", "2 symbols", "3 rank").repartition(3)
    found = {tuple(r) for r in phrases.collocations(docs, least=least, most=most).collect()}
    assert found and found == best_phrases(rows, least, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_full_bit_fields_lose_nothing(spark, texts, monkeypatch):
    """A vocabulary so large that every bit is set lets all words and pairs through."""
    full = spark.sparkContext.broadcast(np.full(phrases.FIELD_BITS // 8, 255, np.uint8))
    monkeypatch.setattr(phrases, "field_of", lambda keys, key: full)
    rows = [("en", t) for t in texts.values()]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=4)
    assert {tuple(r) for r in found.collect()} == best_phrases(rows, 4, 2000)


def test_automata_hold_sums_of_shards():
    draw = random.Random(3)
    shards = [Counter(tuple(draw.randint(1, 4) for _ in range(draw.randint(1, 5))) for _ in range(200)) for _ in range(4)]
    automata = [CountAutomaton(sorted(s.items())) for s in shards]
    assert [list(a.keys()) for a in automata] == [sorted(s.items()) for s in shards]
    whole, total = union(automata), sum(shards, Counter())
    assert list(whole.keys()) == sorted(total.items())
    for prefix, below, own in whole.prefixes(10):
        assert below == sum(n for key, n in total.items() if key[: len(prefix)] == prefix) >= 10
        assert own == total[prefix]
    # Keys with equal endings share them: a chain for each of 50 first symbols would take 200 states.
    assert len(CountAutomaton(((i, 7, 8, 9), 1) for i in range(50)).states) == 5
    assert list(union([CountAutomaton(), CountAutomaton()]).keys()) == []
