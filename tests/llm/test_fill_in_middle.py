"""Rearranged documents against plain string operations, and back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ledgerlens.llm.fill_in_middle import fill_in_middle, restore_texts


def plainly(key, text):
    """Form, prefix, middle and output by slicing a list of units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_their_originals(spark, docs, texts):
    # Made-up texts with sentinels, parts of sentinels, and characters of one to four bytes.
    odd = {100: "a<P>b", 101: "<M>", **{110 + i: "<S<P <M é😀xyz<" * 3 for i in range(30)}, **{200 + i: "ab 中文 😀"[: i % 9] for i in range(60)}}
    added = spark.createDataFrame([(i, t, None, "f") for i, t in odd.items()], docs.schema)
    made = fill_in_middle(docs.union(added).union(added)).withColumnRenamed("found", "form")
    rows = restore_texts(made.select("doc_id", "form", "fim", F.col("fim")["output"].alias("output"), F.col("fim")["form"].alias("kind")), form="kind").collect()
    known = {**texts, **odd}
    assert len(rows) == len(known) + len(odd)
    assert {r.fim.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text, f = known[r.doc_id] or "", r.fim
        assert (f.n, f.form, f.prefix_chars, f.middle_chars, f.output) == plainly(r.doc_id, text)
        assert f.output_sha256 == hashlib.sha256(f.output.encode()).hexdigest()
        assert r.restored.text == text


def test_rows_without_a_key_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two three"), (None, None)], "doc_id bigint, text string")
    found = fill_in_middle(docs).select("fim.*").collect()
    assert sorted(r.n for r in found) == [0, 5]
    assert fill_in_middle(docs.limit(0)).count() == 0
