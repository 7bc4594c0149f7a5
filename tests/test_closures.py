"""Postings taken down: hand-built crawls, and a plain run-by-run walk over crawled pages."""

from __future__ import annotations

from collections import defaultdict

from conftest import sf_dir

from jobtrawl.operators import closures
from jobtrawl.sources.tables import read_table

SCHEMA = ("run_id long, url string, attempt int, capture_id long, search_idx int, start int, n_items int, "
          "ids array<long>")


def page(run, search, start, ids, attempt=1):
    """A made-up search page; ``ids`` is None for a failed attempt."""
    return (run, f"s{search}-{start}", attempt, run * 1000 + search * 100 + start + attempt, search, start,
            None if ids is None else len(ids), ids)


def closed(spark, pages):
    return {r.id: (r.first_run_id, r.last_run_id, r.closed_run_id)
            for r in closures.posting_closures(spark.createDataFrame(pages, SCHEMA)).collect()}


def test_a_posting_closes_when_every_search_has_lost_it(spark):
    pages = [page(1, 0, 0, [7, 8, 9, None]), page(1, 0, 25, []), page(1, 1, 0, [8]), page(1, 1, 25, []),
             # The second run fails on a page of search 0, so nothing is lost there.
             page(2, 0, 0, [9]), page(2, 0, 25, None), page(2, 1, 0, []),
             # The third run reaches the end of search 0, at a second attempt.
             page(3, 0, 0, None), page(3, 0, 0, [9], attempt=2), page(3, 0, 25, []),
             # In the fourth, posting 7 is back.
             page(4, 1, 0, [7]), page(4, 1, 25, [])]
    assert closed(spark, pages[:10] + pages[:2]) == {7: (1, 1, 3), 8: (1, 1, 3), 9: (1, 3, None)}
    assert closed(spark, pages) == {7: (1, 4, None), 8: (1, 1, 3), 9: (1, 3, None)}
    assert closed(spark, []) == {}


def test_closures_equal_a_walk_over_the_runs(spark):
    pages = closures.listed_pages(read_table(spark, sf_dir("sf0.01"), "recrawls")).checkpoint()
    tried, best = defaultdict(set), {}
    for r in pages.collect():
        tried[r.run_id, r.search_idx].add(r.start)
        if r.n_items is not None and (r.run_id, r.url) not in best or r.n_items is not None and r.attempt < best[r.run_id, r.url].attempt:
            best[r.run_id, r.url] = r
    valid = defaultdict(dict)
    for r in best.values():
        valid[r.run_id, r.search_idx][r.start] = r
    seen, lost = defaultdict(list), defaultdict(dict)
    for run, search in sorted(tried):
        found = valid[run, search]
        shown = {i for r in found.values() for i in r.ids if i is not None}
        last = max(tried[run, search])
        complete = all(s in found for s in range(0, last + 1, 25)) and found[last].n_items == 0
        for i in shown:
            seen[i].append(run)
            lost[i][search] = None
        for i in lost:
            if complete and i not in shown and search in lost[i] and lost[i][search] is None:
                lost[i][search] = run
    expected = {i: (min(runs), max(runs), None if None in lost[i].values() else max(lost[i].values()))
                for i, runs in seen.items()}
    got = {r.id: (r.first_run_id, r.last_run_id, r.closed_run_id) for r in closures.posting_closures(pages).collect()}
    assert got == expected
    assert {c is None for _, _, c in got.values()} == {True, False}
