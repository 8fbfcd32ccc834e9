"""Texts as arrays: words, n-grams and window minima of many documents at once.

Word and n-gram identity is a 64-bit polynomial hash over random byte values, mixed
at the end. Equal texts always agree; different ones agree with a chance of about
2^-64 a pair, which is far below that of a disk error at any size Spark can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

U64 = np.uint64
MULTIPLIER = 0x9E3779B97F4A7C15 | 5
CHUNK_BYTES = 1 << 19

#: Bytes that separate words, as flags by byte value: space and the controls 9 to 13,
#: or every ASCII character that is neither a letter nor a digit.
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others; one-to-one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64) * U64(MULTIPLIER))


def _grown(name: str, factor: int, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), factor, U64)
        known[0] = 1
        _powers[name] = known = np.cumprod(known)
    return known[:n]


class Prefixes:
    """Hashes of any stretch of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * _grown("up", MULTIPLIER, len(values)), out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _grown("down", pow(MULTIPLIER, -1, 1 << 64), len(self.sums))
        return mixed((self.sums[end] - self.sums[start]) * back[start] + (end - start).astype(U64))

    def grams(self, k: int) -> np.ndarray:
        """The hash of each k consecutive values."""
        n = max(0, len(self.sums) - k)
        back = _grown("down", pow(MULTIPLIER, -1, 1 << 64), n)
        return mixed((self.sums[k : k + n] - self.sums[:n]) * back + U64(k))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


class Words(NamedTuple):
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: offsets[d] is the number of the first word of text d.
    offsets: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """The words of concatenated texts; lower folds A to Z only."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    at = np.searchsorted(start, offsets)
    values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
    return Words(np.repeat(np.arange(len(offsets) - 1), np.diff(at)), start, end, Prefixes(values[data]).between(start, end), at)


def whole(doc: np.ndarray, n: int) -> np.ndarray:
    """Whether the n tokens from each position on lie in one text."""
    return doc[: max(0, len(doc) - n + 1)] == doc[n - 1 :]


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        a, span = np.minimum(a[:-span], a[span:]), span * 2
    return np.minimum(a[: len(a) - (width - span)], a[width - span :]) if span < width else a


def lowest(grams: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest gram in each window of `width` grams, the first on ties.

    The choice depends on nothing outside the window, so equal windows choose alike.
    """
    if len(grams) < width:
        return np.zeros(0, np.int64)
    place = U64((1 << 28) - 1)
    keyed = (grams & ~place) | np.arange(len(grams), dtype=U64)
    return (sliding_min(keyed, width) & place).astype(np.int64)


def first_of_run(ordered: np.ndarray) -> np.ndarray:
    """For each element, the place where its run of equal elements begins."""
    first = np.zeros(len(ordered), np.int64)
    new = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    first[new] = new
    return np.maximum.accumulate(first)


def tied(order: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The positions that share their rank, given all or some in order."""
    r = ranks[order]
    same = r[1:] == r[:-1]
    return order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(r) else order


def split_ties(at: np.ndarray, ranks: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order tied positions by a second key; returns those still tied, and all new ranks.

    A rank is the number of smaller elements, so splitting a tie leaves all others alone.
    """
    key = (ranks[at] << 32) | second
    order = np.argsort(key, kind="stable")
    key, at = key[order], at[order]
    ranks = ranks.copy()
    ranks[at] += first_of_run(key) - first_of_run(key >> 32)
    return tied(at, ranks), ranks


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of whole texts of about `limit` bytes; a longer text is a slice of its own."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + limit, "right")))
        yield texts.slice(at, end - at)
        at = end


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each key in turn, where rows are sorted by their first `keys` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1
        if held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *new.tolist(), len(batch)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def free_name(df: DataFrame, name: str) -> str:
    """The name, lengthened until no column of df has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def annotate(
    df: DataFrame,
    text: str,
    into: str,
    fields: str,
    look: Callable[..., list],
    limit: int = CHUNK_BYTES,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """df with one more struct column, computed from the text column slice by slice.

    look gets a string array, and those of the columns in `also`, and returns one array
    per field. Rows stay where they are:
    nothing is shuffled, and memory is bounded by a slice and an Arrow batch.
    """
    kind = StructType.fromDDL(fields)
    names = kind.names
    schema = StructType([*df.schema.fields, StructField(into, kind)])
    places = [df.columns.index(c) for c in (text, *also)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        arrow = to_arrow_type(kind)
        for batch in batches:
            parts, at = [], 0
            for piece in chunks(batch.column(places[0]), limit):
                found = look(piece, *(batch.column(p).slice(at, len(piece)) for p in places[1:]))
                at += len(piece)
                arrays = [
                    x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type)
                    for x, f in zip(found, arrow, strict=True)
                ]
                parts.append(pa.StructArray.from_arrays(arrays, names).cast(arrow))
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(parts)], [*batch.schema.names, into])

    return df.mapInArrow(run, schema)


def held_back(key: str, parts: int, part: int):
    """Whether CRC-32 of the key as text leaves this remainder; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))
