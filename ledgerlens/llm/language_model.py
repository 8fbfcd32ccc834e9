"""Score texts with a bigram model held in a log-frequency Bloom filter.

A bigram with a quantised count of level q is stored as the q keys (bigram, 1) to
(bigram, q). Its level is read back by asking for these keys in turn until one is
missing, so the filter holds counts without holding the bigrams. Level j stands for
2^((j - 1) / 2) times the smallest stored count.

All words and bigrams count, however rare. Their counts are split by hash range into
slices, each with a filter of its own, whose number grows with the texts. The texts are
cut into parts. Each part sends its distinct words and bigrams to the slices once, with
how often they occur in its training texts. The slices answer with a count or level for
each, in the order in which they were asked, so no key travels back and no task holds
more than one slice or one part.

Words are lower-cased in A to Z and identified by hash; each text ends in an end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from ledgerlens.llm import texts as T
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

#: Share of the bigram estimate where the previous word has one.
BIGRAM_WEIGHT = 0.5
BITS_PER_KEY = 12
PROBES = 6
LEVELS_PER_DOUBLING = 2
#: Tokens of the texts that a slice takes, and bytes of a part; a longer text is a part of its own.
TOKENS_PER_SLICE = 2_000_000
BYTES_PER_TOKEN = 6
PART_BYTES = 8 << 20
#: Bits that tell the bigrams of a slice apart: two of them are taken for one with a
#: chance of about one in 500,000, far below that of a false answer of the filter.
PAIR_BITS = 40
END, START = np.uint64(1), np.uint64(2)


class LogFrequencyFilter:
    """A Bloom filter from which a key's quantised count can be read."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, least: float):
        self.least = least
        level = np.floor(LEVELS_PER_DOUBLING * np.log2(np.maximum(counts / least, 1))).astype(np.int64) + 1
        self.size = max(64, int(level.sum()) * BITS_PER_KEY)
        self.top = int(level.max(initial=0))
        bits = np.zeros(self.size, bool)
        for j in range(1, self.top + 1):
            for place in self._places(keys[level >= j], j):
                bits[place] = True
        self.bits = np.packbits(bits)

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        a = T.mixed(keys + np.full(1, level, np.uint64) * np.uint64(T.MULTIPLIER))
        b = T.mixed(a) | np.uint64(1)
        for i in range(PROBES):
            yield (a + np.uint64(i) * b) % np.uint64(self.size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 for those not stored."""
        level, asked = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for j in range(1, self.top + 1):
            there = np.ones(len(asked), bool)
            for place in self._places(keys[asked], j):
                there &= (self.bits[place >> np.uint64(3)] >> (~place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            asked = asked[there]
            level[asked] = j
            if not len(asked):
                break
        return level

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The quantised count of each key, 0 for those not stored."""
        return self.least * counts_of_levels(self.levels(keys))


def counts_of_levels(level: np.ndarray) -> np.ndarray:
    """What levels stand for, in multiples of the smallest stored count."""
    return np.where(level > 0, 2.0 ** ((level - 1) / LEVELS_PER_DOUBLING), 0.0)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts, each text closed by END, and the texts' offsets."""
    w = T.words(*T.flat(texts), lower=True)
    return np.insert(w.hash, w.offsets[1:], END), w.offsets + np.arange(len(w.offsets))


def _pairs(tokens: np.ndarray, offsets: np.ndarray, slice_bits: int) -> np.ndarray:
    """The hash of each token with the one before it, START before the first: its slice and PAIR_BITS more."""
    before = np.roll(tokens, 1)
    before[offsets[:-1]] = START
    return T.mixed(before * np.uint64(3) + tokens) >> np.uint64(max(0, 64 - PAIR_BITS - slice_bits))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _all_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a whole part, hashed slice by slice."""
    parts = [_tokens(piece) for piece in T.chunks(column)]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([tokens for tokens, _ in parts]), np.concatenate([[0], np.cumsum(lengths)])


def _in_parts(texts: DataFrame) -> DataFrame:
    """texts with two more columns: part, and the row's number in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for piece in T.chunks(batch.column("text"), PART_BYTES):
                rows = batch.slice(at, len(piece))
                numbers = [pa.array(np.full(len(rows), part)), pa.array(np.arange(len(rows)))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *numbers], [*batch.schema.names, "part", "number"])
                at += len(piece)
                part += 1

    return texts.mapInArrow(run, StructType([*texts.schema, StructField("part", LongType()), StructField("number", LongType())]))


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones, and so on.

    Small values leave long runs of zeros, which the shuffle's compression removes.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(column: pa.ChunkedArray, ascending: bool) -> np.ndarray:
    """The values of all rows' planes, one row after the other; ascending ones are stored as steps."""
    rows = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in column.to_pylist()]
    return np.concatenate([np.cumsum(x) if ascending else x for x in rows] or [np.zeros(0, np.uint64)])


def _steps(keys: np.ndarray) -> bytes:
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _sliced(texts: DataFrame, slice_bits: int) -> DataFrame:
    """The distinct words and bigrams (pairs) of each part with their training counts, one row for each slice.

    Packed keys make the shuffle move few, large rows. A part that file splits have cut
    is asked for in pieces, which `first`, the number of their first row, tells apart.
    """
    firsts = np.arange(1, 1 << slice_bits, dtype=np.uint64)
    bounds = {False: firsts << np.uint64(64 - slice_bits), True: firsts << np.uint64(min(PAIR_BITS, 64 - slice_bits))} if slice_bits else {False: firsts, True: firsts}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in T.runs(batches, 1):
            part, first, out = rows["part"][0].as_py(), rows["number"][0].as_py(), []
            tokens, offsets = _all_tokens(pa.concat_arrays(rows["text"].chunks))
            learned = np.repeat(rows["learned"].to_numpy().astype(np.int64), np.diff(offsets))
            for pairs in (False, True):
                keys, n = _summed(_pairs(tokens, offsets, slice_bits) if pairs else tokens, learned)
                at = np.searchsorted(keys, bounds[pairs])
                for i, (k, c) in enumerate(zip(np.split(keys, at), np.split(n, at), strict=True)):
                    if len(k):
                        out.append((i, part, first, pairs, _steps(k), _planes(c)))
            types = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], ["slice", "part", "first", "pairs", "keys", "counts"]
            )

    kind = "slice int, part bigint, first bigint, pairs boolean, keys binary, counts binary"
    return texts.select("part", "number", "text", "learned").mapInArrow(run, kind)


def _answered(asked: DataFrame) -> DataFrame:
    """What the training texts know of the keys that each part asks for, in the order asked.

    Words have their exact counts, bigrams the levels that their slice's filter returns.
    One more row for each slice, without a part, has the training tokens (n), the distinct
    ones (v) and the end tokens among them (ends).
    """

    def answer(rows: pa.Table) -> pa.Table:
        out, index = [], rows["slice"][0].as_py()
        for pairs in (False, True):
            mine = rows.filter(pc.equal(rows["pairs"], pairs))
            asked = [_values(mine["keys"].slice(i, 1), True) for i in range(len(mine))]
            counts = [_values(mine["counts"].slice(i, 1), False).view(np.int64) for i in range(len(mine))]
            keys, n = _summed(np.concatenate([np.zeros(0, np.uint64), *asked]), np.concatenate([np.zeros(0, np.int64), *counts]))
            keys, n = keys[n > 0], n[n > 0]
            if pairs:
                held = LogFrequencyFilter(keys, n, 1)
                found = [held.levels(k).astype(np.uint8).tobytes() for k in asked]
            else:
                found = []
                for k in asked:
                    place = _places(k, keys)
                    found.append(_planes(np.where(place >= 0, n[place], 0) if len(keys) else np.zeros(len(k), np.int64)))
                out.append((index, None, None, None, None, int(n.sum()), len(n), int(n[keys == END].sum())))
            out += [(index, part, first, pairs, x, None, None, None) for part, first, x in zip(mine["part"].to_pylist(), mine["first"].to_pylist(), found, strict=True)]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["slice", "part", "first", "pairs", "found", "n", "v", "ends"]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return asked.groupBy("slice").applyInArrow(answer, "slice int, part bigint, first bigint, pairs boolean, found binary, n bigint, v bigint, ends bigint")


def _places(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each token stands among the sorted known ones, -1 for others."""
    if not len(known):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, at, -1)


def score_texts(docs: DataFrame, training: DataFrame | None = None, text: str = "text", learned: str | None = None) -> DataFrame:
    """docs without the text, with the model's and a unigram base score of each text.

    The model learns from the rows of training and from those of docs where the boolean
    column `learned` is true. Added columns: n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (the sum of log10 add-one unigram probabilities) and score
    (log10 probability under the bigram model). Every row is kept; null and empty texts are
    an end token alone. Without training texts no token is known. Columns of docs with
    these names are replaced.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "language-model")
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    own = [c for c in docs.columns if c != text and c.lower() not in names]
    of_docs = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in own]).alias("own")
    known = F.coalesce(F.col(learned), F.lit(False)) if learned else F.lit(False)
    texts = docs.select(F.col(text).alias("text"), of_docs, known.alias("learned"), F.lit(True).alias("scored"))
    if training is not None:
        none = F.lit(None).cast(texts.schema["own"].dataType).alias("own")
        texts = texts.union(training.select(F.col(text), none, F.lit(True), F.lit(False)))
    # Parts are written, so that all readers see the same ones.
    _in_parts(texts).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slice_bits = math.ceil(math.log2(max(1, size / BYTES_PER_TOKEN / TOKENS_PER_SLICE)))
    _answered(_sliced(texts, slice_bits)).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    n, v, after_end = answers.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("n", "v", "ends")]).first()
    whole = math.log10(n + v + 1)

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("number").combine_chunks(), found.sort_by([("first", "ascending"), ("slice", "ascending")])
        numbers, out = rows["number"].to_numpy(), []
        starts = np.unique(found["first"].to_numpy())
        edges = np.append(np.searchsorted(numbers, starts), len(rows))
        for first, a, b in zip(starts.tolist(), edges[:-1], edges[1:], strict=True):
            mine = found.filter(pc.equal(found["first"], first))
            answered = {p: mine.filter(pc.equal(mine["pairs"], p))["found"] for p in (False, True)}
            tokens, offsets = _all_tokens(pa.concat_arrays(rows["text"].slice(a, b - a).chunks))
            seen = _values(answered[False], False).view(np.int64)[np.unique(tokens, return_inverse=True)[1]]
            levels = np.frombuffer(b"".join(answered[True].to_pylist()), np.uint8)
            pair = counts_of_levels(levels.astype(np.int64))[np.unique(_pairs(tokens, offsets, slice_bits), return_inverse=True)[1]]
            base = np.log10(seen + 1)
            context = np.roll(seen, 1)
            context[offsets[:-1]] = after_end
            pair = np.where((seen > 0) & (context > 0), pair, 0)
            alone = np.where(context > 0, 1 - BIGRAM_WEIGHT, 1.0)
            joint = BIGRAM_WEIGHT * np.minimum(pair / np.maximum(context, 1), 1)
            each = [seen > 0, base - whole, np.log10(joint + alone * 10 ** (base - whole))]
            out.append([np.diff(offsets), *(np.add.reduceat(x.astype(kind), offsets[:-1]) for x, kind in zip(each, (np.int64, float, float), strict=True))])
        n_tokens, n_known, base, total = (np.concatenate(x) for x in zip(*out, strict=True))
        columns = [pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(np.full(len(rows), n), pa.int64()), pa.array(base, pa.float64()), pa.array(total, pa.float64())]
        return pa.table([rows["own"], rows["scored"], *columns], ["own", "scored", *names])

    numbers = [StructField(c, DoubleType() if c.endswith("score") else LongType()) for c in names]
    kind = StructType([texts.schema["own"], StructField("scored", BooleanType()), *numbers])
    asked = answers.where("part is not null").select("slice", "part", "first", "pairs", "found")
    scored = texts.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(score, kind).where("scored")
    return scored.select(*[F.col("own")[c].alias(c) for c in own], *names)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", T.held_back("doc_id", 7, 2))
    return score_texts(docs.withColumn("learned", ~F.col("held_out")), learned="learned").drop("learned")
