"""Upkeep of the postings table, searches worth keeping and ranked postings."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import pytest

from conftest import assert_same_rows, sf_dir
from jobtrawl.jobs import searches
from jobtrawl.operators import components


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranks_match_duckdb(spark, scale):
    assert_same_rows(searches.rank_postings_by_keyword(spark, sf_dir(scale)), searches.RANK_POSTINGS_BY_KEYWORD_SQL, sf_dir(scale))


def test_searches_are_chosen_greedily(spark):
    found = [(1, i) for i in range(5)] + [(2, i) for i in range(3, 9)] + [(3, i) for i in range(3, 9)] + [(4, 0), (4, 0)]
    assert searches.choose_searches(spark.createDataFrame(found, "search_idx int, id long")) == [(1, 2, 6), (2, 1, 3)]
    assert searches.choose_searches(spark.createDataFrame([], "search_idx int, id long")) == []


def _shingles(text):
    words = re.split(r"\s+", text.lower().strip())
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def _components(ids, links):
    root = {i: i for i in ids}
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {i: new if r == old else r for i, r in root.items()}
    return root


def _check_groups(rows, got):
    sets = {i: _shingles(d or "") for i, d in rows}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b]}
    loose = _components(sets, [p for p, s in alike.items() if s >= 0.7])
    groups = defaultdict(set)
    for r in got:
        groups[r.group_id].add(r.id)
    assert {r.id for r in got} == set(sets) and all(r.group_size == len(groups[r.group_id]) for r in got)
    assert all(min(g) == name and len({loose[i] for i in g}) == 1 for name, g in groups.items())
    of = {r.id: r.group_id for r in got}
    assert all(of[a] == of[b] for (a, b), s in alike.items() if s >= 0.9)


def test_planned_sizes_do_not_grow_with_the_rounds(spark):
    chain = spark.range(300).selectExpr("id as u", "id + 1 as v")
    found = components.connected_components(chain)
    assert len(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 60
    assert {r.root for r in found.collect()} == {0}
