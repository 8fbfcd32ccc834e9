"""Transfers within households against a plain pass over all pairs in order."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from ledgerlens.operators.transfers import household_transfers

INFLOWS, OUTFLOWS = ("funds received", "contribution"), ("withdrawal",)


def matched(lines, homes, max_days=5, max_difference=Decimal("0.01")):
    """Every fitting pair in order of preference; lines: (file, row, account, day, type, amount)."""
    sides = {False: [], True: []}
    for file, row, account, day, kind, amount in lines:
        kind, account = (kind or "").strip().lower(), account.strip(" ")
        if day is not None and amount and account in homes and (kind in OUTFLOWS and amount < 0 or kind in INFLOWS and amount > 0):
            sides[amount > 0].append((file, row, account, day, abs(amount)))
    by_home = {}
    for line in sides[True]:
        by_home.setdefault(homes[line[2]], []).append(line)
    pairs = []
    for a in sides[False]:
        for b in by_home.get(homes[a[2]], ()):
            if a[2] != b[2] and 0 <= (b[3] - a[3]).days <= max_days and abs(a[4] - b[4]) <= max_difference * a[4]:
                pairs.append(((b[3] - a[3]).days, abs(a[4] - b[4]), a[:2], b[:2]))
    used, found = set(), set()
    for _, _, a, b in sorted(pairs):
        if ("out", a) not in used and ("in", b) not in used:
            used |= {("out", a), ("in", b)}
            found.add((*a, *b))
    return found


def test_made_up_households(spark):
    # Made-up lines with few amounts and days, so that most lines fit several others.
    draw = random.Random(6)
    accounts = [(f"{i}", i // 4 if i < 14 else None) for i in range(16)]
    kinds = ["Withdrawal", " withdrawal", "Funds Received", "Contribution", "Buy", None]
    lines = [
        (f"f{draw.randint(0, 3)}", i, f" {draw.randint(0, 17)} ", None if i % 50 == 0 else dt.datetime(2024, 1, 1, i % 24) + dt.timedelta(days=draw.randint(0, 40)),
         draw.choice(kinds), Decimal(draw.choice([-1, 1]) * draw.choice([100, 101, 102, 500, 505, 506, 0])))
        for i in range(900)
    ]
    frame = spark.createDataFrame(lines, "source_file string, row_seq bigint, account_number string, trade_date timestamp_ntz, transaction_type string, net_amount decimal(18,2)")
    master = spark.createDataFrame(accounts, "account_number string, household_id bigint")
    homes = {a: h for a, h in accounts if h is not None}
    for options in ({}, {"max_days": 0, "max_difference": Decimal(0)}, {"max_days": 9, "max_difference": Decimal("0.2")}):
        found = household_transfers(frame, master, **options).collect()
        days = [(f, r, a, d and d.date(), k, n) for f, r, a, d, k, n in lines]
        assert {(r.out_file, r.out_row, r.in_file, r.in_row) for r in found} == matched(days, homes, **options)
        assert all(homes[r.out_account] == homes[r.in_account] == r.household_id and r.out_amount > 0 for r in found)
