"""Remove byte strings that occur more than once in a collection, by suffix arrays.

The text is cut into stretches of windows that share an anchor (see stretches), so
equal windows always fall into one group and groups can be searched apart. Stretches
that are equal as a whole are settled by counting. Different stretches of one anchor
are packed into shards of bounded size, whose suffix arrays are built by induced
sorting; windows whose suffix shares a whole window with a neighbour are repeated.

An anchor with very many different stretches is one common passage in many settings.
Its stretches are cut again by longer grams, which file windows by more and more of
their setting; with a gram as long as the window, equal windows simply meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.llm.stretches import cut, united
from ledgerlens.llm.suffixes import common_prefixes, suffix_array
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

WINDOW = 200
GRAMS = (32, 120, 180, 200)
#: Different stretches of an anchor that one task may hold, and bytes of one suffix array.
MOST_KINDS = 2000
SHARD_BYTES = 2 << 20
BREAK = 255  # no byte of UTF-8
STRETCH = "doc bigint, start bigint, windows bigint, copies int, anchor bigint, content bigint, periodic boolean"
NAMES = ["doc", "start", "windows", "copies", "anchor", "content", "periodic"]


def _stretches(source: DataFrame, window: int, gram: int) -> DataFrame:
    """The stretches of byte strings (columns doc, start, copies, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = 0
            for piece in T.chunks(batch.column(3)):
                offsets = np.cumsum([0, *(len(x) for x in piece.to_pylist())])
                data = np.frombuffer(b"".join(piece.to_pylist()), np.uint8)
                doc = np.repeat(np.arange(len(piece), dtype=np.int32), np.diff(offsets))
                s = cut(T.BYTE_VALUES[data], doc, window, gram)
                row = pa.array(s.doc + before)
                start = s.start - offsets[s.doc] + batch.column(1).take(row).to_numpy()
                before += len(piece)
                columns = [batch.column(0).take(row), start, s.windows, batch.column(2).take(row), s.anchor.view(np.int64), s.content.view(np.int64), s.periodic]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], NAMES)

    return source.select("doc", "start", "copies", "text").mapInArrow(run, STRETCH)


def _judged(stretches: DataFrame) -> DataFrame:
    """The stretches that occur twice as a whole (copied, later for all but the first), and those to search.

    To search are stretches with an anchor that others also have, or that has it twice,
    and one example of each copied stretch as something to find. kinds counts the
    different stretches of the anchor.
    """
    shared = stretches.groupBy("anchor").agg(F.sum("copies").alias("n"), F.max("periodic").alias("again")).where("n > 1 or again")
    near = stretches.join(shared.select("anchor"), "anchor")
    contents = near.groupBy("anchor", "content").agg(
        F.sum("copies").alias("total"), F.min(F.struct("doc", "start")).alias("example"), F.max("periodic").alias("again")
    )
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds"))
    several, first = F.expr("kinds > 1 or again"), F.struct("doc", "start") == F.col("example")
    return (
        near.drop("periodic").join(contents.join(kinds, "anchor"), ["anchor", "content"])
        .select(
            "doc", "start", "windows", "anchor", "kinds",
            F.expr("total > 1").alias("copied"),
            (F.expr("total > 1") & ~first).alias("later"),
            (several & (F.expr("total = 1") | first)).alias("search"),
        )
        .where("copied or search")
    )


def _with_text(source: DataFrame, judged: DataFrame, window: int) -> DataFrame:
    """The bytes of the stretches to search, with copies 2 for those that are copied."""
    spans = judged.where("search").groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows", "anchor", "kinds", "copied")).alias("spans")
    )
    kind = "doc bigint, start bigint, copies int, anchor bigint, kinds bigint, text binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[] for _ in range(6)]
            for doc, start, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for s in spans:
                    lo = s["start"] - start
                    hi = lo + s["windows"] + window - 1
                    if lo >= 0 and hi <= len(text):
                        for column, x in zip(out, (doc, s["start"], 1 + s["copied"], s["anchor"], s["kinds"], text[lo:hi]), strict=True):
                            column.append(x)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, types, strict=True)], ["doc", "start", "copies", "anchor", "kinds", "text"])

    return source.join(spans, "doc").select("doc", "start", "text", "spans").mapInArrow(run, kind)


def repeated_windows(strings: list[bytes], window: int, keep_first: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, start and windows of the runs of window starts that occur elsewhere in the strings, or further ahead only."""
    data = np.frombuffer(b"".join(x + bytes([BREAK]) for x in strings), np.uint8)
    order = suffix_array(np.append(data.astype(np.int32) + 1, 0))[1:]
    previous, common = common_prefixes(data, order)
    found = common >= window
    found[previous[found]] = True
    if keep_first and len(order):
        # Equal windows are neighbours in the suffix order.
        found[np.minimum.reduceat(order, np.flatnonzero(common[order] < window))] = False
    length = np.array([len(x) + 1 for x in strings], np.int64)
    end = np.cumsum(length)
    of = np.repeat(np.arange(len(length)), length)
    found &= np.arange(len(data)) + window < end[of]
    edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    start = np.flatnonzero(edge == 1)
    return of[start], start - (end - length)[of[start]], np.flatnonzero(edge == -1) - start


def _searched(stretches: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """Runs of repeated windows among different stretches of one anchor."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda r: r[:2])
        of, start, n = repeated_windows([r[2] for r in rows], window, keep_first)
        doc, first = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(doc[of]), pa.array(first[of] + start), pa.array(n)], ["doc", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and anchor != last:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
                last = anchor
        if held:
            yield search(held)

    shards = stretches.select("anchor", "doc", "start", "text").repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(run, "doc bigint, start bigint, windows bigint")


def repeated_spans(
    docs: DataFrame, window: int = WINDOW, grams: tuple[int, ...] = GRAMS, most_kinds: int = MOST_KINDS, keep_first: bool = False
) -> DataFrame:
    """doc, start and windows: runs of starts of byte windows that occur more than once.

    docs has the columns doc, which tells its rows apart each time they are read, and text.
    grams ends with the window itself; runs may overlap. With keep_first, the first of all
    equal windows, by doc and start, is left out.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "repeated-bytes")
    source = docs.select("doc", F.lit(0).cast("bigint").alias("start"), F.lit(1).alias("copies"), F.encode("text", "UTF-8").alias("text")).where("text is not null")
    found = []
    for gram in grams:
        _stretches(source, window, gram).write.parquet(f"{folder}/stretches-{gram}")
        stretches = spark.read.parquet(f"{folder}/stretches-{gram}")
        if gram == window:
            first = F.min(F.struct("doc", "start")).alias("first")
            again = stretches.groupBy("anchor").agg(F.sum(F.expr("copies * windows")).alias("n"), first).where("n > 1")
            # Windows of one stretch are equal here, so the first one's stretch goes on with copies.
            skip = F.when(F.struct("doc", "start") == F.col("first"), 1).otherwise(0) if keep_first else F.lit(0)
            ends = stretches.join(again, "anchor").select("doc", (F.col("start") + skip).alias("start"), (F.col("windows") - skip).alias("windows"))
            found.append(ends.where("windows > 0"))
            break
        _judged(stretches).write.parquet(f"{folder}/judged-{gram}")
        judged = spark.read.parquet(f"{folder}/judged-{gram}")
        _with_text(source.drop("copies"), judged, window).write.parquet(f"{folder}/text-{gram}")
        texts = spark.read.parquet(f"{folder}/text-{gram}")
        found.append(judged.where("later" if keep_first else "copied").select("doc", "start", "windows"))
        found.append(_searched(texts.where(F.col("kinds") <= most_kinds), window, keep_first))
        source = texts.where(F.col("kinds") > most_kinds).select("doc", "start", "copies", "text")
        if source.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_repeats(
    docs: DataFrame, into: str = "deduplicated", text: str = "text", window: int = WINDOW, key: str | None = None, keep_first: bool = False
) -> DataFrame:
    """docs with one more struct column: n_bytes, n_removed, n_spans and kept (bytes).

    Every byte covered by a string of `window` bytes that also starts elsewhere, in any
    row, is removed; strings are judged on the input. Every row is kept, repeated rows
    empty each other. The kept bytes may break a character in two where one is only
    partly repeated.

    With keep_first, the first of equal strings stays, by row and then by place, and
    characters are removed whole or not at all, so the kept bytes are a text.

    key names a whole-number column without nulls or repeated values that tells rows
    apart. Without one, the rows are numbered and written first, as numbers given anew
    for each job could change with the cluster's size. Null and empty texts have no bytes.
    """
    row, spans = T.free_name(docs, "row"), T.free_name(docs, "spans")
    if key is None:
        folder = work_folder(docs.sparkSession, "numbered-rows")
        docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
        numbered = docs.sparkSession.read.parquet(folder)
    else:
        numbered = docs.withColumn(row, F.col(key).cast("bigint"))
    found = repeated_spans(numbered.select(F.col(row).alias("doc"), F.col(text).alias("text")), window, keep_first=keep_first)
    by_row = found.groupBy(F.col("doc").alias(row)).agg(F.collect_list(F.struct("start", "windows")).alias(spans))
    joined = numbered.join(by_row, row, "left")

    def look(texts: pa.Array, spans: pa.Array) -> list:
        out = [[], [], [], []]
        for text, spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            text = (text or "").encode()
            start = np.array([s["start"] for s in spans or ()], np.int64)
            end = start + np.array([s["windows"] for s in spans or ()], np.int64) + window - 1
            start, end = united(start, end)
            if keep_first and len(start):
                # From the next character's first byte to the last one's that is covered whole.
                edges = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text))
                start, end = edges[np.searchsorted(edges, start)], edges[np.searchsorted(edges, end, "right") - 1]
            kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True))
            for column, x in zip(out, (len(text), len(text) - len(kept), len(start), kept), strict=True):
                column.append(x)
        return out

    fields = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return T.annotate(joined, text, into, fields, look, also=(spans,)).drop(row, spans)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document occur elsewhere, and a digest of the rest."""
    d = F.col("deduplicated")
    return without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), key="doc_id").select(
        "doc_id",
        d["n_bytes"].alias("n_bytes"),
        d["n_removed"].alias("n_removed"),
        d["n_spans"].alias("n_spans"),
        F.sha2(d["kept"], 256).alias("kept_sha256"),
    )
