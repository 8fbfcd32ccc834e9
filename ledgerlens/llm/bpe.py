"""Byte-pair encoding and decoding with an index of pair occurrences.

The distinct words of a slice of documents are laid out in one array. An index maps
each rule to every place where its pair stands; rules are applied in ascending rank,
each to all its places at once, and only the lists of the neighbouring pairs change.
A word's tokens do not depend on its surroundings, so encoded words are reused.

Reads vocabulary files in the JSON format of the public `tokenizers` library for
lower-casing byte-level models with a word-end suffix, and gives that library's ids.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import texts as T
from ledgerlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SLICE_BYTES = 4 << 20
CACHED_WORDS = 400_000


def byte_names() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others are numbered from 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


BYTE_NAMES = byte_names()


class Vocabulary:
    """Tokens, merge rules and split pattern of one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, self.suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
        ids = model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in [*ids.items(), *added.items()]:
            self.tokens[i] = token
        self.inner = [ids[c] for c in BYTE_NAMES]
        self.final = [ids[c + self.suffix] for c in BYTE_NAMES]
        self.rules = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self.rank = {a << 32 | b: r for r, (a, b, _) in reversed([*enumerate(self.rules)])}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.added = added
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        self.names = pa.array(self.tokens, pa.string())
        self.forget()

    def forget(self) -> None:
        """Start with no words known but the special tokens."""
        self.known = {(t,): n for n, t in enumerate(self.added)}
        self.coded = [[i] for i in self.added.values()]

    def split(self, text: str) -> list:
        """The words of a text after normalisation; special tokens come as 1-tuples."""
        parts = self.special.split(text) if "<|" in text else [text]
        found = []
        for n, part in enumerate(parts):
            if n % 2:
                found.append((part,))
            elif part.isascii():
                found += self.word.findall(part.lower())
            else:
                # Capital sigma is lowered alone, without regard to the end of a word.
                found += self.word.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The token ids of each word."""
        ids, ahead, behind, first = [], [], [], []
        rank, rules, places = self.rank, self.rules, {}
        for word in words:
            raw = word.encode()
            at = len(ids)
            first.append(at)
            ids += [self.inner[b] for b in raw[:-1]]
            ids.append(self.final[raw[-1]])
            end = len(ids)
            ahead += range(at + 1, end + 1)
            ahead[-1] = -1
            behind += range(at - 1, end - 1)
            behind[at] = -1
            for i in range(at, end - 1):
                r = rank.get(ids[i] << 32 | ids[i + 1])
                if r is not None:
                    places.setdefault(r, []).append(i)
        queue = [*places]
        heapq.heapify(queue)
        while queue:
            now = heapq.heappop(queue)
            at = places.pop(now, None)
            if at is None:
                continue
            at.sort()
            a, b, merged = rules[now]
            for n, i in enumerate(at):
                j = ahead[i]
                if ids[i] != a or j < 0 or ids[j] != b:
                    continue
                ids[i], ids[j] = merged, -1
                k = ahead[i] = ahead[j]
                lower = False
                if k >= 0:
                    behind[k] = i
                    r = rank.get(merged << 32 | ids[k])
                    if r is not None:
                        if r not in places:
                            places[r] = []
                            heapq.heappush(queue, r)
                        places[r].append(i)
                        lower = r < now
                k = behind[i]
                if k >= 0:
                    r = rank.get(ids[k] << 32 | merged)
                    if r is not None:
                        if r not in places:
                            places[r] = []
                            heapq.heappush(queue, r)
                        places[r].append(k)
                        lower |= r < now
                if lower:
                    # An earlier rule has become active and goes before the rest of this one.
                    places.setdefault(now, []).extend(at[n + 1 :])
                    heapq.heappush(queue, now)
                    break
        first.append(len(ids))
        return [[i for i in ids[a:b] if i >= 0] for a, b in zip(first[:-1], first[1:], strict=True)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """One list of token ids per text; null and empty texts have none."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        split = [self.split(t) if t else [] for t in texts.to_pylist()]
        known, coded = self.known, self.coded
        new = [w for w in {w for s in split for w in s} if w not in known]
        for word, ids in zip(new, self.encode_words(new), strict=True):
            known[word] = len(coded)
            coded.append(ids)
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        start = np.cumsum(length) - length
        flat = np.fromiter((i for ids in coded for i in ids), np.int32, int(length.sum()))
        at = np.fromiter((known[w] for s in split for w in s), np.int64)
        n = length[at]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        total = np.concatenate([[0], np.cumsum(n)])
        offsets = total[np.concatenate([[0], np.cumsum([len(s) for s in split], dtype=np.int64)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[np.repeat(start[at], n) + inside]))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list, joined by spaces as the file names no decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


def encode_and_decode(docs: DataFrame, vocabulary: str, into: str = "encoded", text: str = "text") -> DataFrame:
    """docs with one more struct column: the token ids of the text and their decoded text.

    vocabulary is a vocabulary file's path on the machine that plans the job; its content
    is sent along. Every row is kept; null and empty texts get no ids and an empty text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    ready: dict = {}

    def look(texts: pa.Array) -> list:
        if not ready:
            ready["vocabulary"] = Vocabulary(content.value)
        ids = ready["vocabulary"].encode(texts)
        return [ids, ready["vocabulary"].decode(ids)]

    return T.annotate(docs, text, into, "ids array<int>, decoded string", look, SLICE_BYTES)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    e = F.col("encoded")
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).select(
        "doc_id",
        F.size(e["ids"]).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", e["ids"].cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(e["decoded"], 256).alias("decoded_sha256"),
    )
