"""Every text operator against a plain version on a small collection with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, decontaminate, language_model, near_duplicates, preferences, repeated_bytes, repeated_passages, repetition, suffixes
from ledgerlens.session import work_folder


def words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = words(t, True)
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.without_near_duplicates(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({*group.values()})


def test_texts_without_a_partner_are_left_out_before_a_join(spark):
    docs, keys = spark.range(-5000, 5000).selectExpr("id doc", "'x' text"), spark.range(-5000, 5000, 7).selectExpr("id doc")
    found = {r.doc for r in near_duplicates._marked(docs, keys).collect()}
    assert found >= set(range(-5000, 5000, 7)) and len(found) < 1440


def test_sets_apart_in_one_bucket_still_meet(spark):
    # Made-up chain: neighbours are near duplicates, but most are not near the first one.
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([f"x{i}_{k}" if k < 6 * i else w for k, w in enumerate(base)])) for i in range(1, 9)]
    rows = [(i, " ".join(t.split()[6 * i :])) for i, t in rows]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {1}


def test_rows_that_share_a_key_are_one_document(spark):
    # Made-up chain again, cut in two by a missing link that only the second text of key 4 gives.
    base = [f"w{i}" for i in range(200)]
    other = [f"v{i}" for i in range(200)]
    near = lambda text, i: " ".join(text[6 * i :])
    rows = [(i, near(base, i)) for i in range(1, 5)] + [(4, near(other, 3)), *((i, near(other, i - 4)) for i in range(5, 9)), (4, ""), (9, "alone")]
    # Key 11 has the text of key 10 and that of key 12.
    rows += [(10, "p q r s t u"), (11, "p q r s t u"), (11, "h i j k l m"), (12, "h i j k l m")]
    for turn in (rows, rows[::-1]):
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(turn, "doc_id bigint, text string").coalesce(1)).collect()
        assert len(found) == len(rows)
        assert {(r.doc_id, r.component_id) for r in found if r.n_shingles} == {(9, 9), *((i, 1) for i in range(1, 9)), *((i, 10) for i in range(10, 13))}


def test_repeated_passages(docs, texts):
    first = {}
    for i in sorted(texts):
        w = words(texts[i])
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    for r in repeated_passages.without_copied_passages(docs).collect():
        w, gone = words(texts[r.doc_id]), set()
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < r.doc_id:
                gone |= {*range(j, j + 50)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_runs_of_one_word_are_copies_at_any_length(spark):
    # Made-up runs: the shorter and the longer one repeat the first, 49 words are no window.
    rows = [(1, "x " * 60), (2, "x " * 55), (3, "a b " + "x " * 70), (4, "x " * 49)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_removed, r.kept) for r in repeated_passages.without_copied_passages(docs).collect()}
    assert found == {1: (0, " ".join("x" * 60)), 2: (55, ""), 3: (70, "a b"), 4: (0, " ".join("x" * 49))}


@pytest.mark.parametrize("most_kinds", [2000, 2])
def test_repeated_bytes(spark, tmp_path, docs, texts, most_kinds, monkeypatch):
    monkeypatch.setattr(repeated_bytes.repeated_spans, "__defaults__", (200, repeated_bytes.GRAMS, most_kinds, False))
    docs.write.parquet(f"{tmp_path}/docs")
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(t[j : j + 200] for t in data.values() for j in range(len(t) - 199))
    for r in repeated_bytes.without_repeats(spark.read.parquet(f"{tmp_path}/docs")).collect():
        t, gone = data[r.doc_id], bytearray(len(data[r.doc_id]))
        for j in range(len(t) - 199):
            if times[t[j : j + 200]] > 1:
                gone[j : j + 200] = b"\1" * 200
        d = r.deduplicated
        assert (d.n_bytes, d.n_removed, d.n_spans) == (len(t), sum(gone), len(re.findall(b"\1+", gone)))
        assert bytes(d.kept) == bytes(a for a, g in zip(t, gone, strict=True) if not g)


@pytest.mark.parametrize("most_kinds", [2000, 2])
def test_first_of_repeated_strings_stays(spark, docs, texts, most_kinds, monkeypatch):
    monkeypatch.setattr(repeated_bytes.repeated_spans, "__defaults__", (200, repeated_bytes.GRAMS, most_kinds, False))
    # Made-up rows in which copies begin or end inside a character of two bytes.
    known = {**texts, 60: "é" * 150, 61: "x" + "é" * 130 + "y", 62: "é" + texts[7][:250] + "ü", 63: "è" + texts[7][:250] + "ö"}
    seen, expected = set(), {}
    for i in sorted(known):
        t = (known[i] or "").encode()
        gone = bytearray(len(t))
        for j in range(len(t) - 199):
            if t[j : j + 200] in seen:
                gone[j : j + 200] = b"\1" * 200
            seen.add(t[j : j + 200])
        at, kept = 0, ""
        for char in known[i] or "":
            size = len(char.encode())
            kept += "" if all(gone[at : at + size]) else char
            at += size
        expected[i] = kept
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(i, t) for i, t in known.items() if i not in texts], "doc_id bigint, text string"))
    found = repeated_bytes.without_repeats(rows, key="doc_id", keep_first=True).collect()
    assert {r.doc_id: bytes(r.deduplicated.kept).decode() for r in found} == expected


def test_repeats_do_not_depend_on_how_files_are_read(spark, docs, texts, monkeypatch):
    """Executors that come or go between jobs change how files are split."""
    folder = work_folder(spark, "split-docs")
    docs.repartition(12).write.parquet(folder)
    split, judged = "spark.sql.files.minPartitionNum", repeated_bytes._judged

    def after_a_change(stretches):
        spark.conf.set(split, "1")
        return judged(stretches)

    found = []
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    for change in (judged, after_a_change):
        spark.conf.set(split, "12")
        monkeypatch.setattr(repeated_bytes, "_judged", change)
        rows = repeated_bytes.without_repeats(spark.read.parquet(folder)).collect()
        found.append({r.doc_id: bytes(r.deduplicated.kept) for r in rows})
    spark.conf.unset(split)
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found[0] == found[1] and len(found[0]) == len(texts)


def test_suffix_order_and_common_prefixes():
    draw = random.Random(1)
    for _ in range(300):
        text = bytes(draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(0, 50))) + b"\0"
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8).astype(np.int64))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        previous, common = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order)
        for i in order[1:]:
            assert common[i] == len(os.path.commonprefix([text[i:], text[previous[i] :]]))


def test_repetition_profile(docs, texts):
    for r in repetition.repetition_profile(docs).collect():
        t, w, p = texts[r.doc_id] or "", words(texts[r.doc_id]), r.profile
        runs = Counter(tuple(w[j : j + 8]) for j in range(len(w) - 7))
        again = {k for j in range(len(w) - 7) if runs[tuple(w[j : j + 8])] > 1 for k in range(j, j + 8)}
        lines = [x for x in t.split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len({*lines}), len(again))
        assert (p.n_words, p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words) == expected


def test_verdicts_on_repetition(spark):
    """Made-up texts on both sides of each rule."""
    say = lambda name, n: [f"{name}{i}" for i in range(n)]
    cases = {
        1: say("a", 19), 2: say("a", 20), 3: say("a", 100) + say("b", 8) * 2, 4: say("a", 50) + say("b", 12) * 2,
        5: say("a", 60) + ["|#|"] * 30, 6: say("a", 200) + say("b", 7) * 2, 7: [],
    }
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in cases.items()], "doc_id bigint, text string")
    p = F.col("profile")
    rows = repetition.repetition_profile(docs).select("doc_id", "profile", repetition.fails_base_rules(p).alias("failed"), repetition.passes_rules(p).alias("kept")).collect()
    for r in rows:
        w = cases[r.doc_id]
        longest = max((n for n in range(len(w)) for i in range(len(w) - n) for j in range(i + 1, len(w) - n + 1) if w[i : i + n] == w[j : j + n]), default=0)
        again = {k for i in range(len(w) - 7) for j in range(len(w) - 7) if i != j and w[i : i + 8] == w[j : j + 8] for k in range(i, i + 8)}
        failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
        assert (r.profile.longest_repeat, r.failed) == (longest, failed), r.doc_id
        assert not (r.failed and r.kept)
    assert {r.doc_id for r in rows if r.kept} >= {2, 3, 6} and not {r.doc_id for r in rows if r.kept} & {1, 4, 5, 7}


def test_encoding_equals_the_public_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    known = tokenizers.Tokenizer.from_file(path)
    for r in bpe.encode_and_decode(docs, path).collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.encoded.ids == ids
        assert r.encoded.decoded == known.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_text(spark, docs, texts, block_bytes):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, texts[7]), (2, "word"), (3, None), (4, texts[7]), (5, " ".join(texts[11].split()[50:90])), (None, "never there at all")]
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for i, t in items:
        w = cut(t)
        for j in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[j : j + 13]), set()).add(str(i))
    found = decontaminate.find_benchmark_text(docs, frame, "hits", block_bytes=block_bytes)
    for r in found.withColumn("n", decontaminate.hit_words(F.col("hits"))).collect():
        w, hit, names = cut(texts[r.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit |= {*range(j, j + n)}
                    names |= windows[tuple(w[j : j + n])]
        assert (r.hits.n_words, r.n, r.hits["items"]) == (len(w), len(hit), sorted(names))


def test_base_scores_are_exact_and_bigrams_help(docs, texts):
    training = docs.where("doc_id % 3 > 0")
    count = Counter(w for i, t in texts.items() if i % 3 for w in [*words(t, True), None])
    whole = math.log10(sum(count.values()) + len(count) + 1)
    rows = language_model.score_texts(docs, training).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = [*words(texts[r.doc_id], True), None]
        assert (int(r.n_tokens), r.n_known) == (len(w), sum(x in count for x in w))
        assert math.isclose(r.base_score, sum(math.log10(count[x] + 1) - whole for x in w), rel_tol=1e-9)
        assert r.score <= 0
    assert next(r for r in rows if r.doc_id == 10).score > next(r for r in rows if r.doc_id == 10).base_score


@pytest.mark.parametrize("tokens_per_slice, part_bytes", [(2_000_000, 8 << 20), (900, 3000)])
def test_scores_equal_a_plain_model_of_quantised_bigrams(docs, texts, monkeypatch, tokens_per_slice, part_bytes):
    # A roomier filter than usual, so that none of its answers is false.
    for name, value in (("BITS_PER_KEY", 100), ("TOKENS_PER_SLICE", tokens_per_slice), ("PART_BYTES", part_bytes)):
        monkeypatch.setattr(language_model, name, value)
    # None stands for the end of a text, and for what comes before its first word.
    tokens = {i: [*words(t, True), None] for i, t in texts.items()}
    training = [t for i, t in tokens.items() if i % 3]
    count, pairs = Counter(w for t in training for w in t), Counter((a, b) for t in training for a, b in zip([0, *t], t))
    whole = sum(count.values()) + len(count) + 1
    counted = lambda n: 2 ** (math.floor(2 * math.log2(n)) / 2) if n else 0

    def chance(before, word):
        alone = (count[word] + 1) / whole
        context = count[None if before == 0 else before]
        return 0.5 * min(1, counted(pairs[before, word]) / context) + 0.5 * alone if context else alone

    named = docs.withColumns({"learned": F.col("doc_id") % 3 > 0, "n_tokens": F.lit("x"), "Score": F.lit("x"), "part": F.lit(1)})
    rows = language_model.score_texts(named, learned="learned").collect()
    apart = language_model.score_texts(docs, docs.where("doc_id % 3 > 0")).collect()
    assert {r.doc_id for r in rows} == {*texts} and {r.part for r in rows} == {1}
    assert len(rows) == len(apart) == len(texts)
    for r in [*rows, *apart]:
        t = tokens[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(chance(a, b)) for a, b in zip([0, *t], t)), rel_tol=1e-9)


def test_rare_bigrams_count_in_a_large_corpus(spark, monkeypatch):
    """Made-up corpus of 1.2 million tokens, in which one word pair occurs once."""
    monkeypatch.setattr(language_model, "TOKENS_PER_SLICE", 300_000)
    common = spark.range(4000).selectExpr("id doc_id", "repeat('a b c ', 100) text")
    training = common.union(spark.createDataFrame([(4000, "rare pair"), (4001, "pair"), (4002, "rare")], common.schema))
    asked = spark.createDataFrame([(1, "rare pair"), (2, "pair rare")], common.schema)
    score = {r.doc_id: r.score for r in language_model.score_texts(asked, training).collect()}
    assert score[1] > score[2] + 3


def test_filter_returns_quantised_counts():
    keys = np.arange(1, 5000, dtype=np.uint64) * np.uint64(977)
    counts = np.arange(1, 5000)
    held = language_model.LogFrequencyFilter(keys, counts, 1)
    read = held.counts(keys)
    assert (read >= counts / 2**0.5 - 1e-9).all()
    assert (read <= counts + 1e-9).mean() > 0.98
    assert (held.counts(keys + np.uint64(1)) == 0).mean() > 0.98


def test_quality_on_held_out_rows(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word().upper() + "!!" if i % 4 == 0 else word() for _ in range(60))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in preferences.score_quality(docs, labels).collect()}
    assert len(found) == 402
    assert all(found[i].predicted == int(i % 4 > 0) for i in range(200, 400))
    alone = preferences.score_quality(docs, labels.where("quality = 1"))
    assert {round(r.score, 6) for r in alone.collect()} == {preferences.CUT}


def test_quality_learns_from_labels_sent_in_several_shares(spark, monkeypatch):
    # Texts made up for the test.
    docs = spark.createDataFrame([(i, f"word{i % 7} and more " * (1 + i % 5)) for i in range(120)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) quality")
    scores = lambda: {r.doc_id: r.score for r in preferences.score_quality(docs, labels).collect()}
    at_once = scores()
    monkeypatch.setattr(preferences, "SENT", 25)
    assert scores() == pytest.approx(at_once)


def test_quality_that_only_words_tell(spark):
    """Made-up texts with the same lengths, marks and repetitions; bad ones use other words."""
    draw = random.Random(8)
    syllables = ["ba", "du", "ki", "lo", "me", "nu", "pa", "ri", "so", "te"]
    names = [a + b + c for a in syllables for b in syllables for c in syllables[:4]]
    draw.shuffle(names)
    own, common = {0: names[:60], 1: names[60:120]}, names[120:]
    say = lambda label: ", ".join(" ".join(draw.choice(own[label] if draw.random() < 0.3 else common) for _ in range(8)) for _ in range(5)) + "."
    docs = spark.createDataFrame([(i, say(int(i % 3 > 0)), "x") for i in range(900)], "doc_id bigint, text string, Score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(500)], "doc_id bigint, quality int")
    found = preferences.score_quality(docs, labels).where("doc_id >= 500").collect()
    assert len(found) == 400 and found[0].asDict().keys() == {"doc_id", "score", "predicted"}
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in found) >= 380
    assert all(r.predicted == int(r.score >= 0.3) for r in found)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.without_copied_passages(none).count() == 0
    assert repeated_bytes.without_repeats(none).count() == 0
    assert repetition.repetition_profile(none).count() == 0
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) quality")
    assert preferences.score_quality(none, labels).count() == 0
    assert preferences.score_quality(docs, labels.limit(0)).count() == docs.count()
    assert language_model.score_texts(docs, none).where("n_known = 0").count() == docs.count()
    assert decontaminate.find_benchmark_text(docs, none.selectExpr("doc_id item_id", "text"), "hits").count() == docs.count()


def test_every_labelled_document_meets_others(spark, monkeypatch):
    monkeypatch.setattr(preferences, "BLOCK", 100)
    monkeypatch.setattr(preferences, "FEWEST", 10)
    looks = spark.range(1000).selectExpr("int(id % 50 > 0) label", "xxhash64(id) spot", "array(double(id)) look")
    blocks = preferences.blocks_of(looks, {0: 20, 1: 980}).collect()
    assert len(blocks) == 10 and all(row.bad for row in blocks)
    assert sorted(x for row in blocks for x in row.good) == [x for x in range(1000) if x % 50]
    assert {x for row in blocks for x in row.bad} == set(range(0, 1000, 50))


def test_middle_between_two_places(spark):
    points = spark.range(5000).selectExpr("double(floor((id * 7 % 5000) / 3)) point")
    plain = sorted(r.point for r in points.collect())
    for place in (1, 1499, 1500, 4999):
        assert preferences.between(points, place, 5000) == (plain[place - 1] + plain[place]) / 2
