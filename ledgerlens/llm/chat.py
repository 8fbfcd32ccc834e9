"""Training conversations from reply trees.

Every message knows its parent. Ancestors are found by self-joins that double their
reach, so a thread of a thousand replies takes ten joins. Each leaf ends one branch;
branches are ranked by the sum of their messages' scores, and the chosen ones are
written as one text each, with the character spans that a model should learn from.

A turn is written as `<|role|>`, a line break, the text and `<|end|>`. In texts a
backslash comes before each backslash and between `<` and `|`, so no text can look like
a mark, and dropping these backslashes gives the text back.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.session import work_folder

LEARNED = "assistant"
END = "<|end|>\n"
MARK = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The text of a conversation, and start and end of each learned span in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{role.replace(chr(92), chr(92) * 2).replace('|', chr(92) + '|')}|>\n", escaped(text)
        if role == LEARNED:
            spans += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parsed(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(text):
        mark = MARK.match(text, at)
        end = text.index(END, mark.end())
        turns.append((unescaped(mark[1]), unescaped(text[mark.end() : end])))
        at = end + len(END)
    return turns


def learned(text: str, spans: list[int]) -> str:
    """All text under the loss mask, as it was before formatting."""
    return "".join(unescaped(text[a:b]) for a, b in zip(spans[::2], spans[1::2], strict=True))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """tree, branch (its rank), depth and message of each message on the chosen paths.

    messages has tree, message, parent (null for a root) and score; (tree, message) is
    unique. Null scores count as 0. Branches with equal scores are ranked by their leaf's
    number. A message whose parent is missing, or that is its own ancestor, is on no path.
    """
    spark = messages.sparkSession
    folder = work_folder(spark, "reply-trees")
    near = messages.select(
        "tree", "message", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("depth"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    )
    most, level = messages.count(), 0
    while True:
        near.write.parquet(f"{folder}/{level}")
        near = spark.read.parquet(f"{folder}/{level}")
        if 1 << level > most or near.where("up is not null").isEmpty():
            break
        far = near.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("plus"))
        # A parent that doesn't exist leaves its messages pointing at it for good.
        # Messages that know their root are done; only the others are joined again.
        done = near.where("up is null")
        near = near.where("up is not null").join(far, ["tree", "up"], "left").select(
            "tree", "message", F.when(F.col("more").isNull(), F.col("up")).otherwise(F.col("next")).alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), (F.col("total") + F.coalesce("plus", F.lit(0.0))).alias("total"),
        ).unionByName(done)
        level += 1
    parents = messages.where("parent is not null").select("tree", F.col("parent").alias("message")).distinct()
    leaves = near.where("up is null").join(parents, ["tree", "message"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "message"))
    paths = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree", "branch", "depth", "message")
    for step in reversed(range(level)):
        # Written, as a plan that names its predecessor twice would double with each step.
        paths.write.parquet(f"{folder}/paths-{step}")
        paths = spark.read.parquet(f"{folder}/paths-{step}")
        above = spark.read.parquet(f"{folder}/{step}").where("up is not null").select("tree", "message", "up")
        paths = paths.union(
            paths.join(above, ["tree", "message"]).select("tree", "branch", F.col("depth") - (1 << step), F.col("up").alias("message"))
        )
    paths.write.parquet(f"{folder}/paths")
    return spark.read.parquet(f"{folder}/paths")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """tree, branch, text and spans (start and end of each learned span) of the best branches.

    messages also has role and text; null ones are empty. See best_branches for the rest.
    """
    turns = best_branches(messages, branches).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    entry = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    threads = turns.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(entry)).alias("turns"))
    rows = threads.select("tree", "branch", F.lit("").alias("key"), "turns")

    def look(_: pa.Array, turns: pa.Array) -> list:
        done = [formatted([(t["role"], t["text"]) for t in thread]) for thread in turns.to_pylist()]
        return [[text for text, _ in done], [spans for _, spans in done]]

    return T.annotate(rows, "key", "chat", "text string, spans array<bigint>", look, also=("turns",)).select("tree", "branch", "chat.*")


def as_reply_trees(conversations: DataFrame) -> DataFrame:
    """Conversations kept as numbered turns, as trees in which each turn answers the one before.

    Turns are ordered by number, then role and text; rows without a number come last, and
    repeated rows are turns of their own. Rows of no conversation are left out.
    """
    conversations = conversations.where("conv_id is not null")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")).cast("bigint")
    return conversations.select(F.col("conv_id").alias("tree"), place.alias("message"), "role", "text").withColumns(
        {"parent": F.when(F.col("message") > 1, F.col("message") - 1), "score": F.lit(0.0)}
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format numbered turns and read the result back: counts and digests per conversation."""
    chats = format_conversations(as_reply_trees(conversations))
    fields = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def look(texts: pa.Array, spans: pa.Array) -> list:
        rows = []
        for text, mask in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns, loss = parsed(text), learned(text, mask)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), _digest(whole), len(loss), _digest(loss), len(text)))
        return [list(column) for column in zip(*rows, strict=True)]

    return T.annotate(chats, "text", "read", fields, look, also=("spans",)).select(F.col("tree").alias("conv_id"), "read.*")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
