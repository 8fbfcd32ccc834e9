"""Suggested securities on made-up names equal a plain comparison of all names."""

from __future__ import annotations

import random
import re

import pytest

from fixtures import export_frame
from pyspark.sql import functions as F

from ledgerlens.operators.suggestions import symbol_suggestions

WORDS = ["Global", "Growth", "Bond", "Fund", "Índice", "Small-Cap", "Trust", "2030", "Income", "Equity"]


def pieces(name: str | None) -> set[str]:
    text = " ".join(re.findall(r"[^\W_]+", (name or "").lower()))
    return {f" {text} "[i : i + 3] for i in range(len(text))} if text else set()


def compared_in_full(unknown, known):
    found = {}
    for symbol, name in unknown:
        for other, its_name in known:
            a, b = pieces(name), pieces(its_name)
            if a and b and 2 * len(a & b) >= len(a | b):
                found[symbol, other] = max(found.get((symbol, other), 0), len(a & b) / len(a | b))
    ranked = {(s, o, v, 1 + sum(w > v for (t, _), w in found.items() if t == s)) for (s, o), v in found.items()}
    return {r for r in ranked if r[3] <= 5}


def test_equal_to_comparing_all_names(spark):
    draw = random.Random(4)
    name = lambda: " ".join(draw.sample(WORDS, draw.randint(2, 4)))
    known = [(f"K{i}", name()) for i in range(80)] + [("K80", "***"), ("K81", None), ("K82", "X")]
    unknown = [(f"U{i % 30}", draw.choice([name(), name().upper(), name().replace(" ", " / ")])) for i in range(60)]
    unknown += [("U90", "x"), ("U91", None), ("U92", "--"), ("U93", "nothing like it")]
    # Symbols that are known, blank or missing ask for nothing.
    lines = [*unknown, ("K1", "Global Growth Fund"), (" ", "Global Bond Fund"), (None, "Global Bond Fund")]
    names = spark.createDataFrame(lines, "symbol string, investment_name string").withColumn("symbol", F.concat(F.lit(" "), "symbol"))
    securities = spark.createDataFrame(known, "symbol string, investment_name string")
    found = {tuple(r) for r in symbol_suggestions(names, securities).collect()}
    expected = compared_in_full(unknown, known)
    assert ("U90", "K82", 1.0, 1) in found and len(found) > 60
    assert {r[:2] + r[3:] for r in found} == {r[:2] + r[3:] for r in expected}
    similarity = {r[:2]: r[2] for r in found}
    assert similarity == {r[:2]: pytest.approx(r[2]) for r in expected}


def test_a_ledger_of_known_symbols_gets_no_suggestions(spark):
    securities = spark.createDataFrame([("AAA", "Fund AAA"), ("BBB", "Fund BBB"), ("MMF", "Fund MMF")], "symbol string, investment_name string")
    assert symbol_suggestions(export_frame(spark), securities).isEmpty()
