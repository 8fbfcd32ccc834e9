"""Document quality from pairwise preferences (the Bradley-Terry model).

A good document should beat a bad one. The chance that it does is the logistic function
of the difference of their scores, and scores are linear in what a text looks like, so
the weights are those of a logistic regression on feature differences. Every labelled
document takes part in it. The cut between
good and bad is the quantile of scores below which the labelled bad documents' share
lies, half way to the next one; a score of CUT marks it.

Features are shares of kinds of characters and words, and what the text says: its words
and its runs of four bytes each have odds, from how many good and bad documents have them,
and a text has the mean of these. A labelled document gets its odds from the others only,
as they would otherwise give its label away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

CUT = 0.3
#: Labelled documents meet opponents from their own block, of about BLOCK documents. A block
#: has about FEWEST of each label or all there are; for this, documents of a rare label are in several.
BLOCK, FEWEST = 5_000, 200
OPPONENTS = 20
#: Words and byte runs share this many odds each. Labelled documents get theirs from the other parts.
BUCKET_BITS, RUN_BYTES, PARTS = 16, 4, 5
#: So many labels are sent to all tasks at once.
SENT = 2_000_000
PENALTY = 1e-3
STEPS = 30

KINDS = {
    "upper": range(65, 91), "digits": range(48, 58), "shouts": b"!?", "bars": b"|/\\_=+~", "marks": b"#*$%&<>@^{}[]",
    "stops": b".,;:", "quotes": b"\"'()`", "controls": [*range(9), *range(14, 32), 127], "breaks": [10], "wide": range(195, 256),
}


def contents(data: np.ndarray, offsets: np.ndarray, w: T.Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """The text and the bucket of each word, and of each byte run in lower case."""
    shift = np.uint64(64 - BUCKET_BITS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = T.whole(text, RUN_BYTES)
    runs = T.Prefixes(T.BYTE_VALUES[T.LOWER][data]).grams(RUN_BYTES)
    return [(w.doc, (w.hash >> shift).astype(np.int64)), (text[: len(runs)][inside[: len(runs)]], (runs[inside[: len(runs)]] >> shift).astype(np.int64))]


def features(texts: pa.Array, odds: np.ndarray) -> np.ndarray:
    """One row for each text: the square roots of the shares, as small shares matter most, and the mean odds."""
    data, offsets = T.flat(texts)
    w = T.words(data, offsets, lower=True)
    size, n = np.maximum(np.diff(offsets), 1), np.diff(w.offsets)
    shares = [T.per_text(np.isin(np.arange(256), list(kind))[data], offsets) / size for kind in KINDS.values()]
    echo = np.zeros(len(w.doc), bool)
    echo[1:] = (w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])
    new = np.zeros(len(w.doc), bool)
    new[np.unique(T.mixed(w.hash + w.doc.astype(np.uint64) * np.uint64(T.MULTIPLIER)), return_index=True)[1]] = True
    some = np.maximum(n, 1)
    # Longer texts repeat more of their words, so the share is taken of n log n.
    repeated = T.per_text(~new, w.offsets) / (some * np.log2(some + 1))
    shares += [T.per_text(echo, w.offsets) / some, repeated, T.per_text(w.end - w.start > 20, w.offsets) / some, 1 / (1 + n)]
    means = [np.bincount(text, of[bucket], len(n)) / np.maximum(np.bincount(text, minlength=len(n)), 1) for (text, bucket), of in zip(contents(data, offsets, w), odds, strict=True)]
    return np.column_stack([*map(np.sqrt, shares), *means])


def content_odds(labelled: DataFrame) -> np.ndarray:
    """Odds by part, kind of content and bucket: those of a part come from the other parts, the last ones from all.

    labelled has part, label and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).to_numpy().astype(np.int64) * 2 + batch.column(1).to_numpy()
            found, at = [], 0
            for piece in T.chunks(batch.column(2)):
                data, offsets = T.flat(piece)
                for kind, (text, bucket) in enumerate(contents(data, offsets, T.words(data, offsets, lower=True))):
                    once = np.unique(text << BUCKET_BITS | bucket)
                    place = (group[at + (once >> BUCKET_BITS)] * 2 + kind) << BUCKET_BITS | once & ((1 << BUCKET_BITS) - 1)
                    found.append(place)
                at += len(piece)
            place, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], ["place", "n"])

    # No more rows than there are buckets, kinds, labels and parts.
    counts = labelled.select("part", "label", "text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(PARTS * 4 << BUCKET_BITS)
    seen[counts["place"].to_numpy()] = counts["n"].to_numpy()
    seen = seen.reshape(PARTS, 2, 2, -1)
    texts = np.zeros((PARTS, 2, 1, 1))
    for part, label, n in labelled.groupBy("part", "label").count().collect():
        texts[part, label] = n
    share = lambda x: (np.append(x.sum(0) - x, [x.sum(0)], 0))
    rate = np.log((share(seen) + 1) / (share(texts) + 2))
    return rate[:, 1] - rate[:, 0]


def blocks_of(looks: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """All labelled documents in blocks, one row each: the features of its good and of its bad ones, end to end.

    looks has label, spot (a hash of the key) and look; sizes are the numbers of documents by label.
    """
    n = -(-sum(sizes.values()) // BLOCK)
    copies = [min(n, -(-n * FEWEST // sizes[side])) for side in (0, 1)]
    others = F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1)
    dealt = looks.withColumn("_other", F.explode(others)).select(F.pmod(F.pmod("spot", F.lit(n)) + F.col("_other"), F.lit(n)).alias("block"), "label", "look")

    def gathered(block: pa.Table) -> pa.Table:
        look, side = np.array(block["look"].to_pylist(), np.float64), block["label"].to_numpy()
        order = np.lexsort(look.T)  # so that no partitioning changes who meets whom
        look, side = look[order], side[order]
        return pa.table({name: pa.array([look[side == of].ravel()], pa.list_(pa.float64())) for name, of in (("good", 1), ("bad", 0))})

    return dealt.groupBy("block").applyInArrow(gathered, "good array<double>, bad array<double>")


def fit(blocks: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Weights under which good documents beat bad ones of their block, by Newton's method."""
    width = len(scale)
    weights = np.zeros(width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend, n = np.zeros(width), np.zeros((width, width)), 0
        for batch in batches:
            for row in range(len(batch)):
                good, bad = (batch.column(i)[row].values.to_numpy().reshape(-1, width) / scale for i in (0, 1))
                if not len(good) or not len(bad):
                    continue
                draw, pairs = np.random.default_rng(0), max(len(good), len(bad)) * OPPONENTS
                x = good[draw.integers(0, len(good), pairs)] - bad[draw.integers(0, len(bad), pairs)]
                wins = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                slope, bend, n = slope + x.T @ (1 - wins), bend + (x * (wins * (1 - wins))[:, None]).T @ x, n + pairs
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([slope, bend.ravel(), [n]])], pa.list_(pa.float64()))], ["sums"])

    for _ in range(STEPS):
        # One row per task.
        total = np.sum(blocks.mapInArrow(sums, "sums array<double>").toArrow()["sums"].to_pylist(), axis=0)
        slope, bend, n = total[:width], total[width:-1].reshape(width, width), max(total[-1], 1)
        step = np.linalg.solve(bend / n + PENALTY * np.eye(width), slope / n - PENALTY * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def between(points: DataFrame, place: int, n: int) -> float:
    """The middle between the place-th smallest of n points and the next one."""
    near = 0.001 + 2 / n
    low, high = points.agg(F.percentile_approx("point", [max(0.0, place / n - near), min(1.0, place / n + near)], 10_000)).first()[0]
    below = points.where(F.col("point") < low).count()
    # A few in a thousand of the points.
    found = points.where(F.col("point").between(low, high)).groupBy("point").count().orderBy("point").toArrow()
    upto = below + np.cumsum(found["count"].to_numpy())
    return float(found["point"].to_numpy()[np.minimum(np.searchsorted(upto, [place, place + 1]), len(upto) - 1)].mean())


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """docs without the text, with score (0 to 1) and predicted (1 from CUT on).

    labels has the key and a label of 1 or 0; other labels and null keys are ignored, and
    of a key with several labels the smallest counts. With one kind of label only, or
    none, every document scores CUT. Every row of docs is kept; null and empty texts are
    scored as texts without words. Columns named score or predicted are replaced.
    """
    folder = work_folder(docs.sparkSession, "quality")
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).cast("int").alias("label"))
    known.write.parquet(f"{folder}/labels")
    known = docs.sparkSession.read.schema(known.schema).parquet(f"{folder}/labels")
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(PARTS)).cast("int").alias("part")
    # Labels go to the texts, which are far larger, and not more of them at once than any task can hold.
    shares = known.count() // SENT + 1
    for i in range(shares):
        sent = known.where(F.pmod(F.xxhash64(F.col(key), F.lit("sent")), F.lit(shares)) == i)
        rows = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(sent), key)
        rows.select(part, "label", "text", F.xxhash64(key).alias("spot")).write.mode("append").parquet(f"{folder}/labelled")
    rows = docs.sparkSession.read.parquet(f"{folder}/labelled")
    odds = content_odds(rows)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(PARTS):
                mine = batch.filter(pc.equal(batch.column(0), i))
                at = 0
                for piece in T.chunks(mine.column(2)):
                    look = pa.array(features(piece, odds[i]).tolist(), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([mine.column(1).slice(at, len(piece)), mine.column(3).slice(at, len(piece)), look], ["label", "spot", "look"])
                    at += len(piece)

    rows.select("part", "label", "text", "spot").mapInArrow(described, "label int, spot bigint, look array<double>").write.parquet(f"{folder}/looks")
    looks = docs.sparkSession.read.parquet(f"{folder}/looks")
    weights, cut = np.zeros(len(features(pa.array([""]), odds[-1])[0])), 0.0
    sizes = dict(looks.groupBy("label").count().collect())
    if len(sizes) == 2:
        spread = dict(looks.select(F.posexplode("look")).groupBy("pos").agg(F.stddev_pop("col")).collect())
        scale = np.array([spread[i] if spread[i] > 1e-9 else 1.0 for i in range(len(weights))])
        blocks_of(looks, sizes).write.parquet(f"{folder}/blocks")
        weights = fit(docs.sparkSession.read.parquet(f"{folder}/blocks"), scale)
        point = sum((F.col("look")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
        cut = between(looks.select(point.alias("point")), sizes[0], sum(sizes.values()))
    start = math.log(CUT / (1 - CUT)) - cut
    into = T.free_name(docs, "found")
    judge = lambda texts: [1 / (1 + np.exp(-np.clip(start + features(texts, odds[-1]) @ weights, -700, 700)))]
    scored = T.annotate(docs, text, into, "score double", judge).drop(text, "score", "predicted")
    return scored.withColumn("score", F.col(into)["score"]).withColumn("predicted", (F.col("score") >= CUT).cast("int")).drop(into)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out of learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = T.held_back("doc_id", 5, 0)
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    return score_quality(docs.withColumn("held_out", held_out), labels)
