"""Remove passages that earlier documents already contain, by level-wise doubling.

Copies are sought at growing length. At each level, a passage is filed under one run of
LEVELS[i] words inside it; only where such a run is also found in another document is
the passage looked at again with runs of twice the length, until the run is the whole
window. Most text leaves at the first level, and no copied window is lost, as every
part of it is copied too.

Words are hashed as they stand. Whole equal passages are settled once, however many
documents hold them, so very common passages do not grow the later levels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.llm.stretches import cut, united
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

WINDOW = 50
LEVELS = (12, 25, 50)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
STRETCH = "doc bigint, start bigint, windows int, anchor bigint, content bigint"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _first_level(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """The stretches of every document (columns doc, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = 0
            for piece in T.chunks(batch.column(1)):
                w = T.words(*T.flat(piece))
                s = cut(w.hash, w.doc, window, gram)
                doc = batch.column(0).take(pa.array(s.doc + before))
                start = pa.array(s.start - w.offsets[s.doc])
                before += len(piece)
                yield pa.RecordBatch.from_arrays(
                    [doc, start, pa.array(s.windows, pa.int32()), _signed(s.anchor), _signed(s.content)],
                    ["doc", "start", "windows", "anchor", "content"],
                )

    return docs.mapInArrow(run, STRETCH)


def _next_level(passages: DataFrame, window: int, gram: int) -> DataFrame:
    """The stretches of passages (columns doc, start, words as packed hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(2).to_pylist()
            values = np.frombuffer(b"".join(words), np.uint64)
            n = np.array([len(w) // 8 for w in words], np.int64)
            s = cut(values, np.repeat(np.arange(len(n)), n), window, gram)
            start = s.start - (np.cumsum(n) - n)[s.doc] + batch.column(1).to_numpy()[s.doc]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(s.doc)), pa.array(start), pa.array(s.windows, pa.int32()), _signed(s.anchor), _signed(s.content)],
                ["doc", "start", "windows", "anchor", "content"],
            )

    return passages.select("doc", "start", "words").mapInArrow(run, STRETCH)


def _judged(stretches: DataFrame) -> DataFrame:
    """Stretches that an earlier document holds whole (copied), and those to look at again.

    The latter share their anchor with another document's different stretch. Aggregates
    are partial before they shuffle, so an anchor or a passage that a third of all
    documents hold costs each task one row.
    """
    shared = stretches.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    near = stretches.join(shared.select("anchor"), "anchor")
    first = near.groupBy("anchor", "content").agg(F.min("doc").alias("first"))
    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds"))
    return (
        near.join(first.join(kinds, "anchor"), ["anchor", "content"])
        .where("doc > first or kinds > 1")
        .select("doc", "start", "windows", F.expr("doc > first").alias("copied"))
    )


def _spans_by_doc(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def _passages(source: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """The word hashes of stretches, overlapping ones joined to one passage.

    source has doc, start and either text (of a whole document) or words (of a passage).
    """
    body = source.columns[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"doc": [], "start": [], "words": []}
            for doc, start, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = T.words(*T.flat(pa.array([text]))).hash if body == "text" else np.frombuffer(text, np.uint64)
                a, n = (np.array([s[k] for s in spans], np.int64) for k in ("start", "windows"))
                inside = (a >= start) & (a + n + window - 1 <= start + len(values))
                for lo, hi in zip(*united(a[inside], (a + n + window - 1)[inside]), strict=True):
                    out["doc"].append(doc)
                    out["start"].append(int(lo))
                    out["words"].append(values[lo - start : hi - start].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc"], pa.int64()), pa.array(out["start"], pa.int64()), pa.array(out["words"], pa.binary())], [*out]
            )

    rows = source.join(_spans_by_doc(stretches), "doc").select("doc", "start", body, "spans")
    return rows.mapInArrow(run, "doc bigint, start bigint, words binary")


def copied_windows(docs: DataFrame, window: int = WINDOW, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """doc, start and windows: runs of window starts whose words an earlier document holds.

    docs has the columns doc, a number that orders the documents, and text. Runs may
    overlap. levels ends with the window itself. Rows without a number are left out.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "repeated-passages")
    docs = docs.where("doc is not null and text is not null").select("doc", F.lit(0).cast("bigint").alias("start"), "text")
    source, found = docs, []
    for gram in levels:
        stretches = _first_level(docs.select("doc", "text"), window, gram) if source is docs else _next_level(source, window, gram)
        stretches.write.parquet(f"{folder}/stretches-{gram}")
        stretches = spark.read.parquet(f"{folder}/stretches-{gram}")
        if gram == window:
            # Windows of one anchor are equal here, also in stretches of different length, as in runs of one word.
            first = stretches.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
            found.append(stretches.join(first, "anchor").where("doc > first").select("doc", "start", "windows"))
            break
        _judged(stretches).write.parquet(f"{folder}/judged-{gram}")
        judged = spark.read.parquet(f"{folder}/judged-{gram}")
        found.append(judged.where("copied").drop("copied"))
        _passages(source, judged.where("not copied"), window).write.parquet(f"{folder}/passages-{gram}")
        source = spark.read.parquet(f"{folder}/passages-{gram}")
        if source.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_copied_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """key, n_words, n_removed and kept (text) of every row of docs.

    A word goes if any window of `window` words around it starts in a document with a
    smaller key, judged on the input. Kept words are joined by one space. Null and empty
    texts have no words; rows with a null key are kept whole and are no source. Rows that
    share a key count as one document, and lose the words found copied in any of them.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    spans = _spans_by_doc(copied_windows(rows, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = WORD.findall(text.as_py() or "")
                change = np.zeros(len(words) + 1, np.int64)
                for s in spans or ():
                    lo, hi = s["start"], min(s["start"] + s["windows"] + window - 1, len(words))
                    if lo < hi:
                        change[lo] += 1
                        change[hi] -= 1
                gone = np.cumsum(change)[:-1] > 0
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if removed[-1] else " ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [key, "n_words", "n_removed", "kept"],
            )

    joined = rows.join(spans, "doc", "left").select("doc", "text", "spans")
    return joined.mapInArrow(run, f"`{key}` bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document earlier documents hold, and a digest of the rest."""
    return without_copied_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
