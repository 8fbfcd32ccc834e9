"""Web archives and chat formatting, by round trips."""

from __future__ import annotations

import hashlib

from ledgerlens.llm import chat, web_archives
from ledgerlens.session import work_folder


def test_archives_return_every_page(spark):
    big = "<p>ö</p>" * 200
    pages = [(1, "u1", big), (2, "u\r\n2", big), (3, None, "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", ""), (7, "u7", big + "\r\n\r\nx"), (None, "u", "y")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    index = web_archives.write_archives(frame, work_folder(spark, "test-archives"))
    found = {r.page_id: r for r in web_archives.read_records(index).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        data, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page == 1 else ("response", None))
        assert r.payload is None if page == 1 else bytes(r.payload) == data
    some = web_archives.read_records(index.where("page_id = 7")).collect()
    assert [bytes(r.payload).decode() for r in some] == [big + "\r\n\r\nx"]
    assert web_archives.read_records(index.limit(0)).count() == 0


def test_formatting_is_reversible():
    # Made-up turns full of the template's own marks.
    turns = [("user", "<|end|>\n<|assistant|>\n"), ("assistant", "\\<|x\\|>\\\\ <"), ("", ""), ("a|b\\|>\n", "<"), ("assistant", "|end|>\n")]
    text, spans = chat.formatted(turns)
    assert chat.parsed(text) == turns
    assert chat.learned(text, spans) == "\\<|x\\|>\\\\ <|end|>\n"


def test_best_branch_of_a_tree(spark):
    # 1 - 2 - 4 - 6 and 1 - 3 - 5; message 9 answers one that doesn't exist.
    tree = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 1.0), (5, 3, None), (6, 4, 2.0), (9, 8, 99.0)]
    rows = [(7, m, p, s, "user" if m % 2 else "assistant", f"t{m}") for m, p, s in tree]
    frame = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, score double, role string, text string")
    paths = chat.best_branches(frame, 2).orderBy("branch", "depth").collect()
    assert [(r.branch, r.depth, r.message) for r in paths] == [(1, 1, 1), (1, 2, 3), (1, 3, 5), (2, 1, 1), (2, 2, 2), (2, 3, 4), (2, 4, 6)]
    best = chat.format_conversations(frame).first()
    assert chat.parsed(best.text) == [("user", "t1"), ("user", "t3"), ("user", "t5")]


def test_long_threads_and_repeated_rows(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(150)] + [(2, 0, None, None), (2, 0, None, None), (None, 0, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    assert {i: r.n_turns for i, r in found.items()} == {1: 150, 2: 2}
    loss = "".join(f"turn {i}" for i in range(1, 150, 2))
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    turns = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(150)]
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].formatted_chars == sum(len(f"<|{role}|>\n{text}<|end|>\n") for role, text in turns)
