"""Quality rules on repetition inside a document, from a suffix array over its words.

Suffixes of all documents of a slice are ordered together by rank doubling. Word order
is that of word hashes: any fixed order puts equal beginnings side by side, which is
all that repeats need. Neighbours' common prefixes then give, for each word, the
longest passage starting there that also starts elsewhere in the document; the union
of these passages is the repeated part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEATED_PERCENT = 30
#: A single passage that fills more of a document than this is a pasted-in copy.
MAX_LONGEST_PERCENT = 25
MAX_SYMBOL_PERCENT = 10
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

PROFILE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, longest_repeat bigint"
)


def longest_repeats(doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each token, the length of the longest run from it that starts twice in its text."""
    m = len(values)
    best = np.zeros(m, np.int64)
    if not m:
        return best
    keys = T.mixed(values + doc.astype(np.uint64) * T.U64(T.MULTIPLIER))
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(m, np.int64)
    ranks[order] = T.first_of_run(keys[order])
    levels, span = [ranks], 1
    tied = T.tied(order, ranks)
    while len(tied):
        after = np.minimum(tied + span, m - 1)
        inside = (tied + span < m) & (doc[after] == doc[tied])
        tied, ranks = T.split_ties(tied, ranks, np.where(inside, ranks[after] + 1, 0))
        levels.append(ranks)
        span *= 2
    suffixes = np.empty(m, np.int64)
    suffixes[ranks] = np.arange(m)
    a, b = suffixes[:-1], suffixes[1:]
    near = levels[0][a] == levels[0][b]
    a, b = a[near], b[near]
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < m
        x, y = np.minimum(x, m - 1), np.minimum(y, m - 1)
        common += (inside & (levels[level][x] == levels[level][y])) << level
    np.maximum.at(best, a, common)
    np.maximum.at(best, b, common)
    return best


def profile(texts: pa.Array) -> list:
    """Counts of words, characters, symbols, equal lines and repeated passages."""
    data, offsets = T.flat(texts)
    w = T.words(data, offsets)
    letters = ~T.BLANKS[data] & ((data & 0xC0) != 0x80)

    line_break = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1], line_break + 1)
    start = start[start < len(data)]
    end = np.minimum(np.append(start[1:], len(data)), len(data))
    has_word = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[has_word], end[has_word]
    doc = np.searchsorted(offsets, start, "right") - 1
    end -= data[end - 1] == 10
    line = T.Prefixes(T.BYTE_VALUES[data]).between(start, end)
    again = np.ones(len(line), bool)
    again[np.unique(T.mixed(line + doc.astype(np.uint64) * T.U64(T.MULTIPLIER)), return_index=True)[1]] = False

    repeat = longest_repeats(w.doc, w.hash)
    long = np.flatnonzero(repeat >= REPEAT_WORDS)
    change = np.bincount(long, minlength=len(w.doc) + 1) - np.bincount(long + repeat[long], minlength=len(w.doc) + 1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, w.doc, repeat)
    return [
        np.diff(w.offsets),
        T.per_text(letters, offsets),
        T.per_text(SYMBOLS[data], offsets),
        np.bincount(doc[again], minlength=len(texts)),
        T.per_text(np.cumsum(change)[:-1] > 0, w.offsets),
        longest,
    ]


def repetition_profile(docs: DataFrame, into: str = "profile", text: str = "text") -> DataFrame:
    """docs with one more struct column of counts (see PROFILE).

    Every row is kept. Null and empty texts have zero in every count. Equal lines count
    from the second on; repeated words lie in runs of eight that occur at least twice.
    """
    return T.annotate(docs, text, into, PROFILE, profile)


def fails_base_rules(p: Column) -> Column:
    """Too short, or mostly repeated."""
    return (p["n_words"] < MIN_WORDS) | (100 * p["n_repeat_words"] > MAX_REPEATED_PERCENT * p["n_words"])


def passes_rules(p: Column) -> Column:
    """Not failed by the base rules, no single passage repeated at length, few symbols."""
    long_copy = (p["longest_repeat"] >= REPEAT_WORDS) & (100 * p["longest_repeat"] > MAX_LONGEST_PERCENT * p["n_words"])
    symbols = 100 * p["n_symbols"] > MAX_SYMBOL_PERCENT * p["word_chars"]
    return ~(fails_base_rules(p) | long_copy | symbols)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of each document and whether the quality rules keep it."""
    p = F.col("profile")
    return repetition_profile(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[p[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        fails_base_rules(p).alias("base_failed"),
        passes_rules(p).alias("kept"),
        p["longest_repeat"].alias("longest_repeat"),
    )
