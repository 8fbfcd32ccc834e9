"""A small made-up collection with odd rows, and one session for its tests."""

from __future__ import annotations

import random
import tempfile

import pytest

from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]", "text-tests", spark__sql__shuffle__partitions="4", spark__checkpoint__dir=f"{scratch}/checkpoints", spark__ui__showConsoleProgress="false"
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Null, empty and very long texts, copies, near copies, shared passages, control strings."""
    draw = random.Random(5)
    say = lambda n: " ".join(draw.choice("ab cd Efg hi, ö jkl. mno 12 pqr\n ST uv wx yz".split(" ")) + draw.choice("abcde") for _ in range(n))
    passage, base = say(70), say(300)
    found = {0: None, 1: "", 2: " \n\t", 3: base, 4: base, 5: base.replace("jkl.", "JKL.", 1), 6: say(4), 7: passage, 8: f"{say(30)} {passage} {say(30)}"}
    found |= {9: f"{passage} {passage}", 10: "a " * 900, 11: say(6000), 12: "İΣΑΣ é <|endoftext|> \\<| 'll 　x", 13: base + " " + say(12), 14: "word"}
    return found | {i: f"{say(20)} {passage[: 150 + i]} {say(9)}" for i in range(20, 50)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "x", None) for i, t in texts.items()]
    # Extra columns bear names that results use too.
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, found string").repartition(3)
