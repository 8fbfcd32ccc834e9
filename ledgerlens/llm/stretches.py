"""Cut token sequences so that equal windows always meet.

Each window of a text is filed under its anchor, the smallest hash among the shorter
grams inside it. Consecutive windows with one anchor form a stretch. Equal windows have
equal anchors wherever they stand, so copies are found by comparing stretches of one
anchor, and a text whose anchors are all unique needs no further look.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerlens.llm import texts as T


class Stretches(NamedTuple):
    doc: np.ndarray
    #: First token, counted over all texts, and number of windows.
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    #: Hash of all tokens of the stretch.
    content: np.ndarray
    #: Whether the anchor's gram occurs more than once inside, as in periodic text.
    periodic: np.ndarray


def cut(values: np.ndarray, doc: np.ndarray, window: int, gram: int) -> Stretches:
    """The stretches of texts given as one sequence of 64-bit token values."""
    sums = T.Prefixes(values)
    grams = sums.grams(gram)
    at = T.lowest(grams, window - gram + 1)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool))
    anchor = grams[at]
    valid = T.whole(doc, window)
    first, last = valid.copy(), valid.copy()
    same = (anchor[1:] == anchor[:-1]) & valid[1:] & valid[:-1]
    first[1:] &= ~same
    last[:-1] &= ~same
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Stretches(
        doc[start], start, end - start, anchor[start], sums.between(start, end + window - 1), at[start] != at[end - 1]
    )


def united(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as disjoint ascending ones."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]
