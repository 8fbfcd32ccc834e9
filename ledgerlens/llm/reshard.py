"""Give a sharded collection new capacities while moving as few bytes as possible.

Shards are made of plain Parquet files, and a list says which file lies in which shard. Old
shards have bytes to give and new ones have room; what goes where is a minimum-cost flow
between them, in which bytes that stay cost nothing. The files of a shard are laid out in
order, and each stretch of bytes that the flow sends away takes the files inside it. Only
files that leave their shard, or that a stretch ends in, are written anew.

The list has one entry for each file, as the driver's own file listing has. Documents
are never gathered: the driver sees the few that are large next to a shard, and where
stretches end.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm import texts as T
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

#: Bytes that a document takes besides its text.
OVERHEAD = 8
#: Documents from this fraction of a shard on are placed one by one; there are fewer than LARGE of them for each shard.
LARGE = 200
END = 1 << 62


@dataclass(frozen=True)
class File:
    path: str
    shard: int
    rows: int
    size: int


@dataclass(frozen=True)
class Sharded:
    """A collection in shards: its files and the columns they hold."""

    spark: SparkSession
    schema: StructType
    files: list[File]

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def rows(self, files: list[File], into: str) -> DataFrame:
        """The rows of some files, with their file and number in it as a struct column."""
        if not files:
            return self.spark.createDataFrame([], self.schema).withColumn(into, F.expr("struct(cast(null as string) as file, cast(null as bigint) as row)"))
        read = self.spark.read.schema(self.schema).parquet(*[unquote(f.path) for f in files])
        about = read.metadataColumn("_metadata")
        return read.withColumn(into, F.struct(about["file_path"].alias("file"), about["row_index"].alias("row")))

    def read(self, into: str = "place") -> DataFrame:
        """All rows with their shard and slot, a number without gaps from 0 in each shard, as a struct column."""
        slots: Counter[int] = Counter()
        first = []
        for f in sorted(self.files, key=lambda f: f.path):
            first.append((f.path, f.shard, slots[f.shard]))
            slots[f.shard] += f.rows
        at, of = T.free_name(self, "at"), T.free_name(self, "of")
        table = self.spark.createDataFrame(first, "file string, shard int, first bigint").select(F.struct("*").alias(of))
        joined = self.rows(self.files, at).join(F.broadcast(table), F.col(at)["file"] == F.col(of)["file"])
        place = F.struct(F.col(of)["shard"].alias("shard"), (F.col(of)["first"] + F.col(at)["row"]).alias("slot")).alias(into)
        return joined.select(*[F.col(f"`{c}`") for c in self.columns], place)


def stored_size(text: str) -> Column:
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint") + OVERHEAD


def _listed(spark: SparkSession, folder: str, schema: StructType, text: str) -> list[tuple[str, int, int]]:
    """Path, rows and bytes of each file of a folder that has rows."""
    read = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    path = read.metadataColumn("_metadata")["file_path"]
    return [tuple(r) for r in read.groupBy(path.alias("path")).agg(F.count(F.lit(1)), F.sum(stored_size(text))).orderBy("path").collect()]


def write_sharded(docs: DataFrame, folder: str, shards: int, text: str = "text") -> Sharded:
    """Write docs below folder as they come, and deal the files to shards in turn."""
    docs.write.parquet(f"{folder}/received")
    found = _listed(docs.sparkSession, f"{folder}/received", docs.schema, text)
    return Sharded(docs.sparkSession, docs.schema, [File(path, i % shards, rows, size) for i, (path, rows, size) in enumerate(found)])


def cheapest_transfers(supply: Sequence[int], room: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Bytes that go from each old to each new shard at the least total cost, by successive shortest paths.

    cost holds the price of a byte for each pair and is not negative. All of the supply
    has to fit into the room.
    """
    supply, room = np.array(supply, np.int64), np.array(room, np.int64)
    if supply.sum() > room.sum():
        raise ValueError(f"{supply.sum()} bytes don't fit into {room.sum()}")
    flow, never = np.zeros(cost.shape, np.int64), np.iinfo(np.int64).max // 4
    while supply.any():
        to_old = np.where(supply > 0, 0, never)
        to_new = np.full(len(room), never)
        from_new, from_old = np.full(len(supply), -1), np.full(len(room), -1)
        while True:
            over = to_old[:, None] + cost
            closer = over.min(0) < to_new
            if not closer.any():
                break
            to_new[closer], from_old[closer] = over.min(0)[closer], over.argmin(0)[closer]
            # A path may take back what an earlier one has sent.
            back = np.where(flow > 0, to_new[None, :] - cost, never)
            closer = back.min(1) < to_old
            to_old[closer], from_new[closer] = back.min(1)[closer], back.argmin(1)[closer]
        new = int(np.where(room > 0, to_new, never).argmin())
        last, path = new, []
        while new >= 0:
            old = int(from_old[new])
            path.append((old, new, int(from_new[old])))
            new = int(from_new[old])
        amount = min(supply[path[-1][0]], room[last], *(flow[old, back] for old, _, back in path if back >= 0))
        for old, new, back in path:
            flow[old, new] += amount
            if back >= 0:
                flow[old, back] -= amount
        supply[path[-1][0]] -= amount
        room[last] -= amount
    return flow


def levelled(total: int, shares: Sequence[float], taken: Sequence[int]) -> list[int]:
    """How many of the bytes each shard gets, so that with those taken its size is as near to its share as can be."""
    open_ = [j for j, share in enumerate(shares) if share > 0]
    while True:
        level = (total + sum(taken[j] for j in open_)) / sum(shares[j] for j in open_)
        over = [j for j in open_ if taken[j] > level * shares[j]]
        if not over or len(over) == len(open_):
            break
        open_ = [j for j in open_ if j not in over]
    room, given, exact = [0] * len(shares), 0, 0.0
    for j in open_:
        exact += level * shares[j] - taken[j]
        room[j] = (total if j == open_[-1] else min(total, round(exact))) - given
        given += room[j]
    return room


def reshard(held: Sharded, folder: str, shares: Sequence[float], text: str = "text", cost: np.ndarray | None = None) -> Sharded:
    """The collection in len(shares) shards whose sizes are in proportion to shares.

    Sizes are exact but for parts of a document smaller than a two-hundredth of a shard at
    the ends of stretches, and for documents larger than a shard. New files go below
    folder; files that stay in their shard are left as they are, and no file is removed.
    cost gives the price of moving a byte from each old to each new shard, for example
    between sites; by default a byte costs nothing where it stays and the same anywhere
    else. Rows with null or empty texts take eight bytes. Equal rows are placed like others.
    """
    before = 1 + max((f.shard for f in held.files), default=0)
    if cost is None:
        cost = 1 - np.eye(before, len(shares), dtype=np.int64)
    total = sum(f.size for f in held.files)
    limit = max(1, int(total * min(s for s in shares if s > 0) / sum(shares) / LARGE))
    home = {f.path: f.shard for f in held.files}

    at = T.free_name(held, "at")
    sizes = held.rows(held.files, at).select(f"{at}.*", stored_size(text).alias("size"))
    large = sizes.where(F.col("size") >= limit).orderBy(F.desc("size"), "file", "row").collect()
    goal = levelled(total, shares, [0] * len(shares))
    taken, moves, apart = [0] * len(shares), [], Counter()
    for path, row, size in large:
        # The cheapest shard with room for the document, or the one with the most room.
        old = home[path]
        fits = [j for j in range(len(shares)) if taken[j] + size <= goal[j]]
        new = min(fits, key=lambda j: (cost[old, j], taken[j] - goal[j])) if fits else max(range(len(shares)), key=lambda j: goal[j] - taken[j])
        taken[new] += size
        apart[path] += size
        moves.append((path, row, row, True, new))

    supply = [0] * before
    for f in held.files:
        supply[f.shard] += f.size - apart[f.path]
    flow = cheapest_transfers(supply, levelled(sum(supply), shares, taken), cost)
    stretches = defaultdict(list)
    for old, new in zip(*np.nonzero(flow), strict=True):
        stretches[int(old)].append((int(cost[old, new]), int(new), int(flow[old, new])))
    ends = {old: np.cumsum([n for *_, n in sorted(found)]) for old, found in stretches.items()}
    news = {old: [new for _, new, _ in sorted(found)] for old, found in stretches.items()}

    going = {path: {new for p, _, _, _, new in some} for path, some in _by_path(moves).items()}
    begun, cut, whole = Counter(), [], {}
    for f in held.files:
        start = begun[f.shard]
        begun[f.shard] = end = start + f.size - apart[f.path]
        span = {news[f.shard][int(np.searchsorted(ends[f.shard], x, "right"))] for x in (start, end - 1)} if end > start else set()
        span |= going.get(f.path, set())
        if len(span) == 1:
            whole[f.path] = span.pop()
        else:
            cut.append((f.path, f.shard, start))
    kept = [f for f in held.files if whole.get(f.path) == f.shard]
    moves = [m for m in moves if m[0] not in whole] + [(path, 0, END, None, new) for path, new in whole.items() if new != home[path]]
    moves += _ends_in_files(held, cut, ends, news, sizes, limit)
    affected = [f for f in held.files if whole.get(f.path) != f.shard]
    if not affected:
        return held

    # One row for each moved file, cut and large document.
    to, name = T.free_name(held, "to"), T.free_name(held, "shard")
    table = held.spark.createDataFrame(moves, "file string, low bigint, high bigint, large boolean, shard int").select(F.struct("*").alias(to))
    inside = (F.col(at)["file"] == F.col(to)["file"]) & F.col(at)["row"].between(F.col(to)["low"], F.col(to)["high"])
    of_its_kind = F.coalesce(F.col(to)["large"] == (stored_size(text) >= limit), F.lit(True))
    moved = held.rows(affected, at).join(F.broadcast(table), inside & of_its_kind)
    moved.select(*[F.col(f"`{c}`") for c in held.columns], F.col(to)["shard"].alias(name)).write.partitionBy(name).parquet(f"{folder}/moved")
    found = _listed(held.spark, f"{folder}/moved", held.schema, text)
    return Sharded(held.spark, held.schema, kept + [File(path, int(re.search(r"=(\d+)/[^/]*$", path)[1]), rows, size) for path, rows, size in found])


def _by_path(moves: list[tuple]) -> dict[str, list[tuple]]:
    found = defaultdict(list)
    for move in moves:
        found[move[0]].append(move)
    return found


def _ends_in_files(held: Sharded, cut: list[tuple], ends: dict, news: dict, sizes: DataFrame, limit: int) -> list[tuple]:
    """For each file that is cut, the rows that go to each shard; a document goes where its middle falls."""
    if not cut:
        return []
    stretches = lambda shard: [(int(low), new) for low, new in zip([0, *ends.get(shard, [])], news.get(shard, []), strict=False)]
    table = held.spark.createDataFrame(
        [(path, start, stretches(shard)) for path, shard, start in cut], "file string, start bigint, stretches array<struct<low:bigint,new:int>>"
    )
    so_far = F.sum("size").over(Window.partitionBy("file").orderBy("row"))
    small = sizes.where(F.col("size") < limit).join(F.broadcast(table), "file").withColumn("so_far", so_far)
    middle = small.withColumn("middle", F.col("start") + F.col("so_far") - F.col("size") / 2)
    new = F.element_at(F.filter("stretches", lambda s: s["low"] <= F.col("middle")), -1)["new"]
    runs = middle.groupBy("file", new.alias("new")).agg(F.min("row").alias("low"), F.max("row").alias("high"))
    return [(r["file"], r["low"], r["high"], False, r["new"]) for r in runs.collect()]


def sharded_documents(spark: SparkSession, folder: str, before: int = 16, after: int = 24) -> DataFrame:
    """Each document's shard and slot after the documents' shards have grown in number."""
    work = work_folder(spark, "shards")
    received = write_sharded(read_table(spark, folder, "documents"), work, before)
    placed = reshard(received, work, [1] * after).read()
    return placed.select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("place")["shard"].alias("shard"),
        F.col("place")["slot"].alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
