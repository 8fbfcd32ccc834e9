"""Rearrange documents so that models learn to fill in the middle of a text.

A document is a piece table: a list of pieces, each a buffer, a start and a length. There
are two buffers that never change, the document's bytes and the sentinels. Cutting splits
a piece in two, a form is an order of the pieces, and the inverse order gives the text
back. No text is copied before the output is written, and digests read the pieces in turn.

Cuts fall between units: runs of the letters A to Z and a to z, and single other characters.
"""

from __future__ import annotations

import hashlib
import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.sources.tables import read_table

SENTINELS = b"<P><M><S>"
MARK_BYTES = 3
#: Percentages of documents that are rearranged, and of these that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: The order of a table's pieces in the output. Tables hold prefix, middle and suffix, each after its sentinel.
ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class Piece(NamedTuple):
    buffer: bytes
    start: int
    length: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.buffer, self.start, at), Piece(self.buffer, self.start + at, self.length - at)

    def data(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.start + self.length]


MARKS = [Piece(SENTINELS, at, MARK_BYTES) for at in range(0, len(SENTINELS), MARK_BYTES)]


def arranged(text: bytes, first: int, second: int, form: str) -> list[Piece]:
    """The pieces of a text cut at two places, with their sentinels, in the order of the form."""
    prefix, rest = Piece(text, 0, len(text)).cut(first)
    middle, suffix = rest.cut(second - first)
    table = [piece for pair in zip(MARKS, (prefix, middle, suffix), strict=True) for piece in pair]
    return [table[i] for i in ORDERS[form]]


def restored(output: bytes, form: str) -> bytes:
    """The text that an output of this form was made from."""
    if form not in ORDERS:
        return output
    order = ORDERS[form]
    # Texts with sentinels of their own are never rearranged, so each sentinel stands here once.
    starts = [output.index(MARKS[i // 2].data()) for i in order[::2]]
    pieces = []
    for start, end in zip(starts, [*starts[1:], len(output)], strict=True):
        pieces += Piece(output, start, end - start).cut(MARK_BYTES)
    table = [piece for _, piece in sorted(zip(order, pieces, strict=True), key=lambda x: x[0])]
    return b"".join(piece.data() for piece in table[1::2])


def draws(seed: int, key) -> tuple[int, ...]:
    """Four numbers below 2^32 that depend on the seed and the document's key alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the bytes that begin a unit and of those that begin a character."""
    character = (data & 0xC0) != 0x80
    letter = LETTERS[data]
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[offsets[:-1][np.diff(offsets) > 0]] = True
    return unit, character


def fill_in_middle(docs: DataFrame, into: str = "fim", text: str = "text", key: str = "doc_id", seed: int = 1) -> DataFrame:
    """docs with one more struct column: n, form, prefix_chars, middle_chars, output, output_sha256.

    n counts the text's units. form is psm (prefix, suffix, middle), spm (suffix, prefix,
    middle) or plain: texts that are empty or contain a sentinel, and a tenth of the others,
    stay as they are and have no prefix_chars and middle_chars. Cuts and forms depend on
    the seed and the key only, so rows with equal keys are cut alike in proportion to
    their length, whatever the partitioning. Null texts are empty; a null key is a key
    like any other. Every row is kept.
    """

    def look(texts: pa.Array, keys: pa.Array) -> list:
        data, offsets = T.flat(texts)
        unit, character = unit_starts(data, offsets)
        starts = np.flatnonzero(unit)
        bounds = np.searchsorted(starts, offsets)
        chars = np.concatenate([[0], np.cumsum(character)])
        out = []
        for i, name in enumerate(keys.to_pylist()):
            lo, hi, n = int(offsets[i]), int(offsets[i + 1]), int(bounds[i + 1] - bounds[i])
            whole = data[lo:hi].tobytes()
            a, b, c, d = draws(seed, name)
            if not whole or any(mark.data() in whole for mark in MARKS) or c % 100 >= REARRANGED:
                out.append((n, "plain", None, None, whole, hashlib.sha256(whole).hexdigest()))
                continue
            form = "spm" if d % 100 < SUFFIX_FIRST else "psm"
            cuts = sorted((a % (n + 1), b % (n + 1)))
            first, second = (int(starts[bounds[i] + k]) if k < n else hi for k in cuts)
            pieces = arranged(whole, first - lo, second - lo, form)
            digest = hashlib.sha256()
            for piece in pieces:
                digest.update(piece.data())
            output = b"".join(piece.data() for piece in pieces)
            out.append((n, form, int(chars[first] - chars[lo]), int(chars[second] - chars[first]), output, digest.hexdigest()))
        columns = [list(column) for column in zip(*out, strict=True)]
        columns[4] = pa.array(columns[4], pa.binary()).cast(pa.string())
        return columns

    fields = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string"
    return T.annotate(docs, text, into, fields, look, also=(key,))


def restore_texts(docs: DataFrame, into: str = "restored", output: str = "output", form: str = "form") -> DataFrame:
    """docs with one more struct column: text, from which the output was made.

    Null outputs are empty. Outputs of any form but psm and spm are texts already.
    """

    def look(outputs: pa.Array, forms: pa.Array) -> list:
        rows = zip(outputs.to_pylist(), forms.to_pylist(), strict=True)
        return [[restored((output or "").encode(), form).decode() for output, form in rows]]

    return T.annotate(docs, output, into, "text string", look, also=(form,))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digest of each rearranged document, and a digest of the text restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    made = fill_in_middle(docs).select("doc_id", "fim.*")
    return restore_texts(made).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2(F.col("restored")["text"].cast("binary"), 256).alias("restored_sha256")
    )
