"""Find benchmark passages in documents by winnowed fingerprints.

A fingerprint is the smallest hash of the short word runs in a sliding window. A
document and a benchmark item that share one whole window share its fingerprint, so
joining fingerprints misses no shared window; each hit is then extended to the whole
windows around it, which are compared in full.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowered.
Benchmarks are held in blocks of bounded size, one broadcast and one pass over the
documents each, so a benchmark of any size works.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.sources.tables import read_table

WINDOW = 13
GRAM = 5
BLOCK_BYTES = 16 << 20
FILTER_BITS = 20


def _starts(gram_hashes: np.ndarray, doc: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Positions of the fingerprints of every whole window, ascending."""
    at = T.lowest(gram_hashes, window - gram + 1)
    chosen = np.zeros(len(gram_hashes), bool)
    chosen[at[T.whole(doc, window)[: len(at)]]] = True
    return np.flatnonzero(chosen)


class Index:
    """Fingerprints and windows of one block of benchmark items."""

    def __init__(self, ids: list, items: pa.Array, window: int, gram: int):
        self.ids, self.window, self.gram = ids, window, gram
        w = T.words(*T.flat(items), T.NON_ALPHANUMERIC, lower=True)
        sums = T.Prefixes(w.hash)
        self.item = w.doc
        self.windows = np.where(T.whole(w.doc, window), sums.grams(window), np.uint64(0))
        grams = sums.grams(gram)
        at = _starts(grams, w.doc, window, gram)
        order = np.argsort(grams[at], kind="stable")
        self.places, self.prints = at[order], grams[at][order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.prints >> np.uint64(64 - FILTER_BITS)] = True
        self.short = {}
        length = np.diff(w.offsets)
        for n in sorted(set(length[(length > 0) & (length < window)].tolist())):
            of = np.flatnonzero(length == n)
            whole = sums.between(w.offsets[of], w.offsets[of] + n)
            order = np.argsort(whole, kind="stable")
            self.short[n] = whole[order], of[order]

    def matches(self, w: T.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every item window that occurs in the words."""
        sums = T.Prefixes(w.hash)
        grams = sums.grams(self.gram)
        at = _starts(grams, w.doc, self.window, self.gram)
        at = at[self.maybe[grams[at] >> np.uint64(64 - FILTER_BITS)]]
        at, place = _pairs(at, grams[at], self.prints, self.places)
        own = sums.grams(self.window)
        own[~T.whole(w.doc, self.window)] = 1
        found = []
        for back in range(self.window - self.gram + 1):
            a, b = at - back, place - back
            fits = (a >= 0) & (b >= 0) & (a < len(own)) & (b < len(self.windows))
            a, b = a[fits], b[fits]
            same = own[a] == self.windows[b]
            found.append((a[same], np.full(same.sum(), self.window), self.item[b[same]]))
        for n, (whole, of) in self.short.items():
            runs = sums.grams(n)
            a = np.flatnonzero(T.whole(w.doc, n) & np.isin(runs, whole))
            a, item = _pairs(a, runs[a], whole, of)
            found.append((a, np.full(len(a), n), item))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _pairs(at: np.ndarray, keys: np.ndarray, among: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each position with the value of every equal key among the sorted ones."""
    lo, hi = np.searchsorted(among, keys, "left"), np.searchsorted(among, keys, "right")
    n = hi - lo
    first = np.repeat(np.cumsum(n) - n, n)
    return np.repeat(at, n), values[np.repeat(lo, n) + np.arange(n.sum()) - first]


def _blocks(items: DataFrame, key: str, text: str, block_bytes: int):
    """The benchmark in pieces of about block_bytes, each small enough to collect."""
    rows = items.select(F.col(key).cast("string").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    for i in range(n):
        yield rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(n)) == i).collect()


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    into: str = "found",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """docs with one more struct column: n_words, spans and items.

    spans holds the first word and the end of each run of words covered by an occurring
    window, flat and ascending; items holds the ids of the items whose windows occur, as
    strings. An item of fewer than `window` words is one window. Null and empty texts
    have no words. Items without an id still cover words but aren't listed. Every row of
    docs is kept, repeated ones too.
    """
    spark = docs.sparkSession
    fields = "n_words bigint, spans array<bigint>, items array<string>"
    out, last = docs, None
    for rows in _blocks(items, item_key, item_text, block_bytes):
        shared = spark.sparkContext.broadcast(([r.key for r in rows], [r.text for r in rows]))

        def look(texts: pa.Array, before: pa.Array | None = None, shared=shared, ready={}) -> list:
            if not ready:
                ids, items = shared.value
                ready["index"] = Index(ids, pa.array(items, pa.large_string()), window, gram)
            index = ready["index"]
            w = T.words(*T.flat(texts), T.NON_ALPHANUMERIC, lower=True)
            start, length, item = index.matches(w)
            names = [[] for _ in range(len(texts))]
            for d, i in {*zip(w.doc[start].tolist(), item.tolist(), strict=True)}:
                if index.ids[i] is not None:
                    names[d].append(index.ids[i])
            for d, found in enumerate(() if before is None else before.to_pylist()):
                names[d] += found["items"]
                spans = np.array(found["spans"], np.int64).reshape(-1, 2)
                start = np.append(start, spans[:, 0] + w.offsets[d])
                length = np.append(length, spans[:, 1] - spans[:, 0])
            change = np.zeros(len(w.doc) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            hit = np.cumsum(change)[:-1] > 0
            spans = [[] for _ in range(len(texts))]
            edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
            for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
                # A run may go on from the end of one text into the next.
                while a < b:
                    d = w.doc[a]
                    end = min(b, w.offsets[d + 1])
                    spans[d] += [int(a - w.offsets[d]), int(end - w.offsets[d])]
                    a = end
            return [np.diff(w.offsets), spans, [sorted({*x}) for x in names]]

        # Each pass adds to what the one before has found.
        name = T.free_name(out, into)
        out = T.annotate(out, text, name, fields, look, also=(last,) if last else ())
        out, last = out.drop(last) if last else out, name
    return out.withColumnRenamed(last, into)


def hit_words(found):
    """Number of words in the spans of a found column."""
    spans = found["spans"]
    return F.aggregate(spans, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("sign")),
                       lambda s, x: F.struct((s["n"] + s["sign"] * x).alias("n"), (-s["sign"]).alias("sign")),
                       lambda s: s["n"])


def is_contaminated(found):
    """At least one word, and a twentieth of all words, come from the benchmark."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= found["n_words"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from which benchmark items, and whether it is too much."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    c = F.col("found")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        hit_words(c).alias("n_hit"),
        F.size(c["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", c["items"]), 256).alias("items_sha256"),
        is_contaminated(c).alias("contaminated"),
    )
