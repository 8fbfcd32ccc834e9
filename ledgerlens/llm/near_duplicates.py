"""Group near-duplicate documents: banded MinHash, Bayesian pruning, exact check.

1. Documents with equal sets of word shingles are one set from here on.
2. Sets that agree in a whole band of their signatures are candidates. Within a band's
   bucket, each set is compared with the bucket's first one; a pair of two in one
   component needs no comparison, so only sets that stay apart meet all others.
3. Signatures are compared a batch at a time. With a uniform prior, the similarity after
   n comparisons with m agreements has a beta distribution; a pair is dropped as soon as
   the chance that it reaches the threshold is below MISS.
4. The shingles of surviving pairs are compared in full.

Bands are as wide as they can be while two sets at the threshold share none with a chance
of at most one in 100,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.llm.components import connected_components
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

SHINGLE = 5
PERCENT = 85
HASHES = 100
#: A band is named by five bits.
MOST_BANDS = 32
APART = 1e-5
BATCH = 10
MISS = 1e-6
#: Bytes of the sets that ask in one block; eight times as many are asked.
BLOCK_BYTES = 1 << 20
#: Keys that are looked for are marked among so many bits (4 MB).
MARKS = 1 << 25
FACTORS = T.mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and the texts' offsets."""
    w = T.words(*T.flat(texts), lower=True)
    sums = T.Prefixes(w.hash)
    length = np.diff(w.offsets)
    short = np.flatnonzero((length > 0) & (length < SHINGLE))
    inside = np.flatnonzero(T.whole(w.doc, SHINGLE))
    doc = np.concatenate([w.doc[inside], short])
    grams = np.concatenate([sums.grams(SHINGLE)[inside], sums.between(w.offsets[short], w.offsets[short + 1])])
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])])[: len(doc)]
    doc, grams = doc[new], grams[new]
    return grams, np.searchsorted(doc, np.arange(len(texts) + 1))


def signatures(texts: pa.Array) -> list:
    """Set size, a hash of the set and the MinHash signature of each text."""
    grams, offsets = shingles(texts)
    some = np.flatnonzero(np.diff(offsets))
    least = np.zeros((len(texts), HASHES), np.uint32)
    if len(some):
        for i, factor in enumerate(FACTORS):
            least[some, i] = np.minimum.reduceat((grams * factor) >> np.uint64(32), offsets[some])
    whole = T.Prefixes(grams).between(offsets[:-1], offsets[1:])
    return [np.diff(offsets), whole.view(np.int64), pa.array([x.tobytes() for x in least], pa.binary())]


class Threshold(NamedTuple):
    """The similarity from which sets are near duplicates, and what follows from it."""

    percent: int
    bands: int
    #: Hashes of a band.
    rows: int
    #: After each batch, the agreements below which a pair is dropped.
    fewest: list[int]


def threshold(percent: int) -> Threshold:
    t = percent / 100
    bands = lambda rows: min(MOST_BANDS, HASHES // rows)
    rows = max((r for r in range(1, HASHES + 1) if (1 - t**r) ** bands(r) <= APART), default=1)
    return Threshold(percent, bands(rows), rows, fewest_agreements(percent))


def fewest_agreements(percent: int) -> list[int]:
    """After each batch, the agreements below which a pair is dropped.

    With a uniform prior, the chance that the similarity is at least t after m agreements
    in n is that of at most m successes in n + 1 trials of chance t.
    """
    t, found = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, 0
        while True:
            below += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if below >= MISS:
                break
            m += 1
        found.append(m)
    return found


def surviving(a: np.ndarray, b: np.ndarray, fewest_after: list[int]) -> np.ndarray:
    """Places of the pairs of signature rows that could reach the threshold."""
    at, agreed = np.arange(len(a)), np.zeros(len(a), np.int64)
    for batch, fewest in enumerate(fewest_after):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        agreed = agreed + (a[at, part] == b[at, part]).sum(1)
        at, agreed = at[agreed >= fewest], agreed[agreed >= fewest]
    return at


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _buckets(sets: DataFrame, near: Threshold) -> DataFrame:
    """bucket and set: one row for each band of each set; a bucket's last five bits are its band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = _matrix(batch.column(1)).astype(np.uint64)
            keys = np.full((len(least), near.bands), 0, np.uint64) + np.arange(near.bands, dtype=np.uint64)
            for i in range(near.rows):
                keys = T.mixed(keys * np.uint64(T.MULTIPLIER) + least[:, i : near.bands * near.rows : near.rows])
            keys = (keys & ~np.uint64(31)) | np.arange(near.bands, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(least)), near.bands)))], ["bucket", "set"]
            )

    return sets.select("set", "signature").mapInArrow(run, "bucket bigint, set bigint")


def _likely(pairs: DataFrame, sets: DataFrame, near: Threshold) -> DataFrame:
    """The pairs (a, b) whose signatures do not rule them out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).take(pa.array(surviving(_matrix(batch.column(2)), _matrix(batch.column(3)), near.fewest)))

    one = lambda name: sets.select(F.col("set").alias(name), F.col("signature").alias(f"signature_{name}"))
    return (
        pairs.join(one("a"), "a").join(one("b"), "b").select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a bigint, b bigint")
    )


def _marked(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of docs whose doc is in keys, and a few others.

    It spares a join with docs the shuffle of most texts that have no partner. Keys are marked
    as bits of fixed number, so that what each task gets does not grow with them.
    """
    place = F.pmod(F.xxhash64("doc"), MARKS) + 1
    part, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), part == F.col("_part")).where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0)
    return found.select(*docs.columns)


def _confirmed(pairs: DataFrame, docs: DataFrame, near: Threshold) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, at = [], 0
            for piece in T.chunks(batch.column(2)):
                x, x_at = shingles(piece)
                y, y_at = shingles(batch.column(3).slice(at, len(piece)))
                for i in range(len(piece)):
                    u, v = x[x_at[i] : x_at[i + 1]], y[y_at[i] : y_at[i + 1]]
                    common = len(u) + len(v) - len(np.union1d(u, v))
                    if 100 * common >= near.percent * (len(u) + len(v) - common):
                        kept.append(at + i)
                at += len(piece)
            yield batch.select([0, 1]).take(pa.array(kept, pa.int64()))

    paired = _marked(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")))
    one = lambda name: paired.select(F.col("doc").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(one("b"), "b").join(one("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _of_one_key(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between a key whose rows have different sets and each of those sets."""
    several = signed.groupBy("doc").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low < high").select("doc")
    own = signed.select("doc", "whole", "n").join(several, "doc").join(sets.select("whole", "n", "set"), ["whole", "n"])
    return own.where("doc != set").select(F.col("doc").alias("a"), F.col("set").alias("b")).distinct()


def _apart(buckets: DataFrame, docs: DataFrame, components: DataFrame, folder: str, near: Threshold) -> DataFrame:
    """Confirmed links (a, b) between sets that share a bucket but no component yet.

    In each bucket, the sets outside the first one's component (pivots) are compared with
    all others, in blocks of bounded size that carry signatures and full sets. Pairs are
    made, pruned and checked inside a task; only links leave it. A key with several texts
    takes part with each of them.
    """
    spark = docs.sparkSession
    known = buckets.join(components.select(F.col("node").alias("set"), "component"), "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    home = known.groupBy("bucket").agg(
        F.min_by("component", "set").alias("home"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high")
    known.join(home.select("bucket", "home"), "bucket").select(
        "bucket", "set", "component", F.expr("component != home").alias("pivot")
    ).distinct().write.parquet(f"{folder}/open")
    open_sets = spark.read.parquet(f"{folder}/open")
    keys = open_sets.select(F.col("set").alias("doc")).distinct()
    wanted = _marked(docs, keys).join(keys, "doc")
    texts = wanted.groupBy(F.col("doc").alias("set"), F.xxhash64("text").alias("kind")).agg(F.first("text").alias("text"))
    full = lambda piece: [*signatures(piece), _packed(*shingles(piece))]
    T.annotate(texts.select("set", "text"), "text", "full", "n bigint, whole bigint, signature binary, grams binary", full).where("full.n > 0").select(
        "set", "full.n", "full.signature", "full.grams"
    ).write.parquet(f"{folder}/full")
    full_sets = spark.read.parquet(f"{folder}/full")

    held = full_sets.groupBy("set").agg(F.sum(8 * F.col("n") + 4 * HASHES).alias("held"))
    rows = open_sets.join(held, "set")
    size = rows.groupBy("bucket").agg(F.sum("held").alias("all"), F.sum(F.when(F.col("pivot"), F.col("held"))).alias("pivots"))
    parts = rows.join(size, "bucket").withColumns(
        {"rows": F.ceil(F.col("pivots") / BLOCK_BYTES), "columns": F.ceil(F.col("all") / (8 * BLOCK_BYTES))}
    )
    place = lambda n: F.pmod(F.xxhash64("set"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))
    own = ["bucket", "set", "component", "pivot"]
    row, column = place(F.col("rows")), place(F.col("columns"))
    # A set is a member in its column of blocks and asks in its row of them. Where both meet it is carried once.
    as_member = parts.select(*own, F.lit(True).alias("member"), row.alias("_row"), column.alias("column"), each(F.col("rows")).alias("row"))
    as_member = as_member.withColumn("asks", F.col("pivot") & (F.col("row") == F.col("_row"))).drop("_row")
    as_pivot = parts.where("pivot").select(*own, F.lit(False).alias("member"), F.lit(True).alias("asks"), column.alias("_column"), each(F.col("columns")).alias("column"), row.alias("row"))
    as_pivot = as_pivot.where(F.col("column") != F.col("_column")).drop("_column")
    blocks = as_member.unionByName(as_pivot).join(full_sets, "set")
    place = ["bucket", "row", "column"]
    ordered = blocks.select(*place, "set", "component", "pivot", "asks", "member", "n", "signature", "grams")
    ordered = ordered.repartition(*place).sortWithinPartitions(*place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.runs(batches, len(place)):
            found = _linked(block, near)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    return ordered.mapInArrow(run, "a bigint, b bigint").distinct()


def _packed(grams: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array([grams[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def _linked(block: pa.Table, near: Threshold) -> list[tuple[int, int]]:
    """Links between the asking sets of a block and its members of other components."""
    band = block["bucket"][0].as_py() & 31
    ids, component, n, pivot, asks, member = (block[c].to_numpy() for c in ("set", "component", "n", "pivot", "asks", "member"))
    least = _matrix(block["signature"])
    grams = [np.frombuffer(g, np.uint64) for g in block["grams"].to_pylist()]
    found = []
    for me in np.flatnonzero(asks):
        fits = member & (component != component[me]) & (~pivot | (ids > ids[me]))
        fits &= 100 * np.minimum(n, n[me]) >= near.percent * np.maximum(n, n[me])
        at = np.flatnonzero(fits)
        at = at[surviving(np.broadcast_to(least[me], (len(at), HASHES)), least[at], near.fewest)]
        # A pair is judged in the first bucket that it shares.
        at = at[~(least[at] == least[me])[:, : near.bands * near.rows].reshape(-1, near.bands, near.rows).all(2)[:, :band].any(1)]
        if len(at):
            theirs = np.concatenate([grams[i] for i in at])
            same = grams[me][np.minimum(np.searchsorted(grams[me], theirs), n[me] - 1)] == theirs
            common = np.add.reduceat(same.astype(np.int64), np.cumsum(n[at]) - n[at])
            at = at[100 * common >= near.percent * (n[me] + n[at] - common)]
            found += [(ids[me], i) for i in ids[at]]
    return found


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """key, n_shingles and component_id (the smallest key of the group) of every row.

    Texts are linked if at least `percent` of all shingles that they have are in both.
    Words are lower-cased in A to Z. A text of fewer than five words is one shingle; one
    without words has none and stays alone. Rows without a key are linked with nothing and
    have a null component. Rows that share a key are one document: each of their texts
    links it, and all of them get the smallest component.
    """
    spark, near = docs.sparkSession, threshold(percent)
    folder = work_folder(spark, "near-duplicates")
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    T.annotate(rows, "text", "s", "n bigint, whole bigint, signature binary", signatures).select("doc", "s.*").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    some = signed.where("n > 0 and doc is not null")
    some.groupBy("whole", "n").agg(F.min("doc").alias("set"), F.first("signature").alias("signature")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    _buckets(sets, near).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    first = buckets.groupBy("bucket").agg(F.min("set").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = buckets.join(first, "bucket")
    pairs = shared.where("set != a").select("a", F.col("set").alias("b")).distinct()
    _likely(pairs, sets, near).write.parquet(f"{folder}/likely")
    _confirmed(spark.read.parquet(f"{folder}/likely"), rows, near).unionByName(_of_one_key(some, sets)).write.parquet(f"{folder}/confirmed")
    links = spark.read.parquet(f"{folder}/confirmed")
    components = connected_components(links, f"{folder}/first")

    _apart(shared.drop("a"), rows, components, folder, near).write.parquet(f"{folder}/confirmed-apart")
    more = spark.read.parquet(f"{folder}/confirmed-apart")
    if not more.isEmpty():
        components = connected_components(links.union(more), f"{folder}/second")
    groups = sets.join(components.withColumnRenamed("node", "set"), "set", "left").select("whole", "n", F.coalesce("component", "set").alias("component"))
    return signed.drop("signature").join(groups, ["whole", "n"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row of docs for each group of near duplicates: that with the smallest key.

    Of rows that share a key one stays. Rows without a key can't be grouped and all stay.
    """
    groups = near_duplicate_groups(docs, key, text, percent)
    stays = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return docs.join(stays, key, "left_semi").dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it stands for the group."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).withColumn("kept", F.expr("doc_id = component_id"))
