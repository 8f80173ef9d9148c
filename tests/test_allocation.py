"""Highest-averages allocation against a brute-force, one-seat-at-a-time version."""

from __future__ import annotations

import random
from fractions import Fraction

from ballotframe.operators.allocation import highest_averages


def brute_force(parties: dict[str, int | None], seats: int) -> dict[str, int]:
    held = {p: 0 for p in parties}
    if all(v is None for v in parties.values()):
        return held
    for _ in range(seats):
        best = max(
            (p for p, v in parties.items() if v is not None),
            key=lambda p: (Fraction(parties[p], held[p] + 1), parties[p], [-ord(ch) for ch in p]),
        )
        held[best] += 1
    return held


def test_matches_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for block in range(12):
        seats = rng.randint(1, 12)
        parties = {f"P{j}": rng.choice([None, 0, rng.randint(1, 50), rng.randint(1000, 90000)]) for j in range(rng.randint(1, 7))}
        if block % 3 == 0:
            parties["Tie"] = parties.setdefault("P0", 500) or 500
            parties["P0"] = parties["Tie"]
        for p, v in parties.items():
            rows.append((2024, f"B{block}", p, v, seats))
        for p, n in brute_force(parties, seats).items():
            expected[(f"B{block}", p)] = n
    df = spark.createDataFrame(rows, "election_year long, block string, party string, votes long, seats long")
    got = {
        (r.block, r.party): r.allocated_seats
        for r in highest_averages(df, ["election_year", "block"], "party", "votes", "seats").collect()
    }
    assert got == expected
