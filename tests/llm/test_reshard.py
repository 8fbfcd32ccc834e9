"""Resharding: every row once, even sizes, and no more bytes moved than needed."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.reshard import OVERHEAD, cheapest_transfers, levelled, reshard, write_sharded
from ledgerlens.session import work_folder


def test_transfers_cost_as_little_as_the_best_of_all_ways():
    draw = random.Random(4)
    for _ in range(60):
        old, new = draw.randint(1, 3), draw.randint(1, 3)
        supply = [draw.randint(0, 2) for _ in range(old)]
        room = [draw.randint(0, 3) for _ in range(new)]
        cost = np.array([[draw.randint(0, 5) for _ in range(new)] for _ in range(old)])
        if sum(supply) > sum(room):
            with pytest.raises(ValueError):
                cheapest_transfers(supply, room, cost)
            continue
        flow = cheapest_transfers(supply, room, cost)
        assert flow.sum(1).tolist() == supply and (flow.sum(0) <= room).all() and (flow >= 0).all()
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        places = [j for j, n in enumerate(room) for _ in range(n)]
        best = min(sum(cost[i, j] for i, j in zip(units, way)) for way in itertools.permutations(places, len(units)))
        assert (flow * cost).sum() == best


def test_levels_fill_up_to_one_height():
    assert levelled(10, [1, 1], [0, 4]) == [7, 3]
    assert levelled(10, [1, 1, 1], [100, 0, 0]) == [0, 5, 5]
    assert levelled(9, [2, 1, 0], [0, 0, 0]) == [6, 3, 0]
    assert levelled(0, [1, 1], [3, 1]) == [0, 0]


@pytest.fixture(scope="module")
def clashing(docs):
    """The odd rows twice over, with columns named like those that resharding needs."""
    return docs.union(docs).selectExpr("*", "1 at", "2 of", "3 to", "4 shard", "5 file")


@pytest.mark.parametrize("before, shares", [(2, [1] * 5), (5, [1, 1]), (3, [1, 2, 1]), (1, [1])])
def test_rows_and_sizes(spark, clashing, texts, before, shares):
    held = write_sharded(clashing, work_folder(spark, "test-shards"), before)
    moved = reshard(held, work_folder(spark, "test-shards"), shares)
    rows = moved.read("placed").collect()
    assert Counter(r.doc_id for r in rows) == Counter({i: 2 for i in texts})
    assert all((r.text, r.at, r.shard) == (texts[r.doc_id], 1, 4) for r in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.placed.shard].append(r.placed.slot)
        sizes[r.placed.shard] += len((r.text or "").encode()) + OVERHEAD
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    largest = max(len((t or "").encode()) for t in texts.values())
    assert max(abs(sizes[j] - sum(sizes.values()) * s / sum(shares)) for j, s in enumerate(shares)) <= largest


def test_growing_moves_only_what_new_shards_take(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 92).alias("text")).repartition(24)
    held = write_sharded(docs, work_folder(spark, "test-shards"), 3)
    grown = reshard(held, work_folder(spark, "test-shards"), [1] * 4)
    before = {r.doc_id: r.place.shard for r in held.read().collect()}
    moved = sum(before[r.doc_id] != r.place.shard for r in grown.read().collect())
    assert abs(moved - 3000) <= 30
    # Files that neither move nor are cut stay as they are.
    assert len({f.path for f in held.files} & {f.path for f in grown.files}) >= 24 * 3 // 4 - 3
    assert reshard(grown, work_folder(spark, "test-shards"), [1] * 4).read().where("place.shard = 3").count() == pytest.approx(3000, abs=30)


def test_no_rows(spark, docs):
    held = write_sharded(docs.limit(0), work_folder(spark, "test-shards"), 3)
    assert reshard(held, work_folder(spark, "test-shards"), [1, 1]).read().count() == 0
