"""Find phrases: word sequences that occur together more often than their parts suggest.

A phrase can only be frequent if its words are, and its word pairs. So words are counted
first, then pairs of frequent words, and only then runs of up to five words whose pairs
are all frequent. Each task sorts its runs and puts them into minimal acyclic automata,
one for each prefix range; the automata of a range are united, which sums their counts. A
run is stored once for each place where it begins, so the frequency of a phrase is the
sum of all runs that have it as a prefix.

Frequent words and pairs are known to the tasks as bit fields of a fixed size. These never
miss one. They let some rare ones through, the more the larger the vocabulary is, which
costs time and changes nothing, as exact counts decide in the end.

Every language is counted apart. Words are lower-cased in A to Z.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.llm.count_automata import CountAutomaton, union
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

LONGEST = 5
LEAST = 100
MOST = 2000
UNKNOWN = "und"
#: Characters that end a piece; phrases don't go over them. Blanks and tabs only end a word.
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATORS = ENDS | np.isin(np.arange(256), list(b" \t"))
#: Size of the bit fields, and of the parts that Spark's bitmap functions make.
FIELD_BITS, PART_BITS = 1 << 26, 1 << 15
#: Ranges of prefixes: at least LEAST_RANGES, and one for so many runs.
LEAST_RANGES, RUNS_PER_RANGE = 256, 200_000
#: Keys that a task gathers before it sums up their counts and sends them on.
HELD = 1_000_000


@dataclass
class Tokens:
    """The words of some texts: symbol tells word and language, piece which words stand together."""

    symbol: np.ndarray
    piece: np.ndarray
    words: T.Words
    data: np.ndarray

    def pairs(self) -> np.ndarray:
        """A hash of each word and the next; the last one's means nothing."""
        return T.mixed(self.symbol * np.uint64(3) + np.roll(self.symbol, -1))


def tokens_of(langs: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, Tokens]]:
    """The tokens of a batch, slice by slice, with the slice's languages."""
    before = 0
    for piece in T.chunks(texts):
        lang = langs.slice(before, len(piece)).dictionary_encode()
        before += len(piece)
        of_lang = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in lang.dictionary.to_pylist()], np.uint64)
        data, offsets = T.flat(piece)
        w = T.words(data, offsets, SEPARATORS, lower=True)
        ended = np.concatenate([[0], np.cumsum(ENDS[data])])[w.start]
        yield lang.dictionary_decode(), Tokens(T.mixed(w.hash ^ of_lang[lang.indices.to_numpy()[w.doc]]), ended + w.doc, w, data)


def gathered(parts: Iterator[tuple]) -> Iterator[tuple[list, ...]]:
    """Parts (tuples of arrays) put together until their first arrays have HELD elements."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= HELD:
            yield tuple(zip(*held, strict=True))
            held, size = [], 0
    if size:
        yield tuple(zip(*held, strict=True))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, ascending, the place of one of each, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], order[first], np.add.reduceat(counts[order], first)


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, symbol, word and count of all words of docs (lang, text)."""

    def counted(batch: pa.RecordBatch) -> Iterator[tuple]:
        for lang, t in tokens_of(batch.column(0), batch.column(1)):
            symbol, at, n = np.unique(t.symbol, return_index=True, return_counts=True)
            text = T.LOWER[t.data].tobytes()
            word = [text[a:b] for a, b in zip(t.words.start[at].tolist(), t.words.end[at].tolist(), strict=True)]
            yield symbol, n, lang.take(pa.array(t.words.doc[at])), pa.array(word, pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbols, counts, langs, words in gathered(counted(batch)):
                symbol, first, n = summed(np.concatenate(symbols), np.concatenate(counts))
                lang, word = (pa.concat_arrays(x).take(pa.array(first)) for x in (langs, words))
                yield pa.RecordBatch.from_arrays([lang, pa.array(symbol.view(np.int64)), word.cast(pa.string()), pa.array(n)], ["lang", "symbol", "word", "count"])

    found = docs.select("lang", "text").mapInArrow(run, "lang string, symbol bigint, word string, count bigint")
    return found.groupBy("lang", "symbol", "word").agg(F.sum("count").alias("count"))


def field_of(keys: DataFrame, key: str):
    """A broadcast bit field in which the bits of all keys are set; its size doesn't depend on their number."""
    place = F.pmod(F.col(key), F.lit(FIELD_BITS))
    parts = keys.groupBy(F.floor(place / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(place % PART_BITS).alias("bits"))
    field = np.zeros(FIELD_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        at = part * PART_BITS // 8
        field[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(field)


def marked(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FIELD_BITS - 1)
    return (field[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def pair_counts(docs: DataFrame, frequent) -> DataFrame:
    """pair (a hash) and count of the neighbouring words that are both frequent."""

    def counted(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, t in tokens_of(batch.column(0), batch.column(1)):
            known = marked(frequent.value, t.symbol)
            together = known[:-1] & known[1:] & T.whole(t.piece, 2)
            yield np.unique(t.pairs()[:-1][together], return_counts=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in gathered(counted(batch)):
                pair, _, n = summed(np.concatenate(pairs), np.concatenate(counts))
                yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)], ["pair", "count"])

    return docs.select("lang", "text").mapInArrow(run, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))


def runs_of(t: Tokens, frequent: np.ndarray) -> np.ndarray:
    """Runs of words whose pairs are all frequent, one row for each place: up to LONGEST symbols, then zeros.

    Each pair also has a row of its own, so that long runs needn't meet where their pair is counted.
    """
    pairs = marked(frequent, t.pairs()[:-1]) & T.whole(t.piece, 2)
    table = np.zeros((len(t.symbol), LONGEST), np.uint64)
    going = np.ones(len(t.symbol), bool)
    for j in range(LONGEST):
        if j:
            going[: len(pairs) - j + 1] &= pairs[j - 1 :]
            going[max(0, len(pairs) - j + 1) :] = False
        table[going, j] = np.roll(t.symbol, -j)[going]
    alone = table[table[:, 1] > 0].copy()
    alone[:, 2:] = 0
    return np.concatenate([alone, table[table[:, 2] > 0]])


def long_phrases(docs: DataFrame, frequent, ranges: int, least: int) -> DataFrame:
    """symbols and count of all phrases of two words or more that occur `least` times or more."""

    def counted(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, t in tokens_of(batch.column(0), batch.column(1)):
            yield distinct_rows(runs_of(t, frequent.value))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tables, counts in gathered(counted(batch)):
                table, n = distinct_rows(np.concatenate(tables), np.concatenate(counts))
                range_ = T.mixed(T.mixed(table[:, 0] * np.uint64(3) + table[:, 1]) * np.uint64(3) + table[:, 2]) % np.uint64(ranges)
                order = np.argsort(range_, kind="stable")
                present, starts = np.unique(range_[order], return_index=True)
                made = []
                for some in np.split(order, starts[1:]):
                    rows = zip(table[some].tolist(), (table[some] > 0).sum(1).tolist(), n[some].tolist(), strict=True)
                    made.append(pickle.dumps(CountAutomaton((tuple(row[:k]), c) for row, k, c in rows).states))
                yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int64)), pa.array(made, pa.binary())], ["range", "states"])

    def unite(rows: pa.Table) -> pa.Table:
        automata = []
        for states in rows["states"].to_pylist():
            automata.append(CountAutomaton())
            automata[-1].states = pickle.loads(states)
        # Longer runs with the same pair may lie in other ranges, so only the pair's own count tells its frequency.
        found = [(key, own if len(key) == 2 else total) for key, total, own in union(automata).prefixes(least) if len(key) > 1]
        found = [(np.array(key, np.uint64).view(np.int64), n) for key, n in found if n >= least]
        return pa.table({"symbols": pa.array([k for k, _ in found], pa.list_(pa.int64())), "count": pa.array([n for _, n in found], pa.int64())})

    shards = docs.select("lang", "text").mapInArrow(build, "range bigint, states binary")
    return shards.groupBy("range").applyInArrow(unite, "symbols array<bigint>, count bigint")


def distinct_rows(table: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in ascending order, with the sums of their counts (1 each by default)."""
    counts = np.ones(len(table), np.int64) if counts is None else counts
    if not len(table):
        return table, counts
    order = np.lexsort(table.T[::-1])
    table = table[order]
    first = np.flatnonzero(np.concatenate([[True], (table[1:] != table[:-1]).any(1)]))
    return table[first], np.add.reduceat(counts[order], first)


def scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """phrases (lang, symbols, a) with l, r, n and the score of their weakest cut.

    parts has the count of every phrase and word; totals has n, the words of each lang.
    """
    cuts = phrases.select("lang", "symbols", "a", F.explode(F.sequence(F.lit(1), F.size("symbols") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("symbols", F.lit(1), F.col("k")).alias("first"), F.slice("symbols", F.col("k") + 1, F.lit(LONGEST)).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select(F.col("symbols").alias(part), F.col("count").alias(count)), part)
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(totals, "lang").withColumns({"_over": wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)"), "_under": wide("l") * wide("r")})
    best = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r"))
    return cuts.groupBy("lang", "symbols", "a", "n").agg(best.alias("best")).select("lang", "symbols", "a", "n", "best.score", "best.l", "best.r")


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """phrases with their words, joined by a blank, instead of symbols."""
    each = phrases.select("*", F.posexplode("symbols").alias("_at", "symbol")).join(words.select("symbol", "word"), "symbol")
    kept = [c for c in phrases.columns if c != "symbols"]
    said = F.array_sort(F.collect_list(F.struct("_at", "word")))["word"]
    return each.groupBy("symbols", *kept).agg(F.array_join(said, " ").alias("phrase")).drop("symbols")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, most: int = MOST) -> DataFrame:
    """Each language's `most` best phrases: lang, rank, phrase, a, l, r, n and score.

    A phrase has two to five words of one piece of text and occurs at least `least` times (a).
    Cut in two, its parts occur l and r times; its score is 1000 a n / (l r), rounded
    down, for the cut where this is lowest (the first such cut), n being the number of all
    words. Phrases that only occur inside one longer phrase are left out. Ranks go by score,
    then a, then the phrase. Texts without a language count as "und"; null and empty texts
    have no words; every row counts, repeated ones too.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "phrases")
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    word_counts(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    common = words.where(F.col("count") >= least)
    pair_counts(docs, field_of(common, "symbol")).where(F.col("count") >= least).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    places = pairs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    ranges = max(LEAST_RANGES, places // RUNS_PER_RANGE)
    long_phrases(docs, field_of(pairs, "pair"), ranges, least).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    parts = phrases.union(common.select(F.array("symbol"), "count"))
    # A phrase that only occurs in a longer one also only occurs in one that is longer by a word.
    inside = phrases.where(F.size("symbols") > 2).select(
        F.explode(F.array(F.expr("slice(symbols, 1, size(symbols) - 1)"), F.expr(f"slice(symbols, 2, {LONGEST})"))).alias("symbols"), F.col("count").alias("a")
    )
    own = phrases.select("symbols", F.col("count").alias("a")).join(inside, ["symbols", "a"], "left_anti")
    own = own.join(common.select("lang", F.col("symbol").alias("_first")), F.col("symbols")[0] == F.col("_first")).drop("_first")
    order = [F.desc("score"), F.desc("a")]
    near = scored(own, parts, totals).withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return spelled(near.drop("rank"), common).withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
