"""Reviewers' reliability, shared flags, and the published changes of a refresh."""

from __future__ import annotations

from collections import defaultdict
from math import prod

import pytest
from jobtrawl.operators import changes, consensus


def plain_consensus(updates, rounds=20):
    last = {}
    for r in updates:
        key, place = (r.posting_id, r.reviewer.strip(" \t\n\r\f\v").lower()), (r.decided_at, r.update_id)
        if key not in last or place > last[key][0]:
            last[key] = (place, r.flagged)
    votes = defaultdict(dict)
    for (posting, who), (_, flag) in last.items():
        if flag is not None:
            votes[posting][who] = flag
    p = {i: sum(v.values()) / len(v) for i, v in votes.items()}
    for _ in range(rounds):
        m, h, k = sum(p.values()) / len(p), {}, {}
        for who in {w for v in votes.values() for w in v}:
            of = [(p[i], v[who]) for i, v in votes.items() if who in v]
            h[who] = (1 + sum(q for q, vote in of if vote)) / (2 + sum(q for q, _ in of))
            k[who] = (1 + sum(1 - q for q, vote in of if not vote)) / (2 + sum(1 - q for q, _ in of))
        a = {i: m * prod(h[w] if x else 1 - h[w] for w, x in v.items()) for i, v in votes.items()}
        b = {i: (1 - m) * prod(1 - k[w] if x else k[w] for w, x in v.items()) for i, v in votes.items()}
        p = {i: a[i] / (a[i] + b[i]) for i in p}
    return {i: (len(v), sum(v.values()), pytest.approx(p[i], abs=1e-9)) for i, v in votes.items()}


def test_careful_reviewers_outweigh_careless_ones(spark):
    # Made-up votes: two reviewers agree on every posting, a third one votes at random.
    votes = [(i, who, (i % 2 == 0) if who != "c" else (i * 7919 % 5 < 2)) for i in range(60) for who in "abc"]
    votes = [v for v in votes if v[0] != 59 or v[1] != "b"] + [(100, None, True)]
    settled, rates = consensus.settle_votes(spark.createDataFrame(votes, "posting_id long, reviewer string, vote boolean"))
    likely = {r.posting_id: r.probability for r in settled.collect()}
    assert all((likely[i] > 0.5) == (i % 2 == 0) for i in range(60)) and 100 in likely
    sure = {r.reviewer: r.finds_bad + r.keeps_good for r in rates.collect()}
    assert min(sure["a"], sure["b"]) > 1.9 > 1.3 > sure["c"]
    none = consensus.settle_votes(spark.createDataFrame([], "posting_id long, reviewer string, vote boolean"))
    assert [t.count() for t in none] == [0, 0]


def test_changes_name_what_differs(spark):
    schema = "k long, text string, list array<string>"
    before = spark.createDataFrame([(1, "a", ["x"]), (2, None, None), (3, "c", ["x", "y"]), (4, "d", [None]), (5, "e", [])], schema)
    after = spark.createDataFrame([(1, "a", ["x"]), (2, "", None), (3, "C", ["y", "x"]), (4, "d", [None]), (6, None, None)], schema)
    found = changes.table_changes(before, after, "k")
    assert {tuple(map(repr, r)) for r in found.collect()} == {tuple(map(repr, r)) for r in [
        ("changed", ["text"], 2, "", None), ("changed", ["list", "text"], 3, "C", ["y", "x"]), ("removed", None, 5, "e", []),
        ("added", None, 6, None, None)]}
    assert changes.table_changes(after, changes.apply_changes(before, found, "k"), "k").isEmpty()
