"""What is on the board and what has left it: against plain versions over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from jobtrawl import schemas
from jobtrawl.functions import text as X
from jobtrawl.jobs import board, crawl
from jobtrawl.operators import closures
from jobtrawl.session import fresh_work_dir
from jobtrawl.sources.store import PostingsStore
from jobtrawl.sources.tables import read_open_positions, read_stop_patterns, read_table


@pytest.fixture(scope="module")
def pages(spark):
    return closures.listed_pages(read_table(spark, sf_dir("sf0.01"), "recrawls")).checkpoint()


def walk(pages):
    """``{id: [(first, last, closed)]}``, run by run and search by search."""
    tried, best = defaultdict(set), {}
    for r in pages:
        tried[r.run_id, r.search_idx].add(r.start)
        if r.n_items is not None and r.attempt < getattr(best.get((r.run_id, r.url)), "attempt", 99):
            best[r.run_id, r.url] = r
    shown = defaultdict(dict)
    for r in best.values():
        shown[r.run_id, r.search_idx][r.start] = r
    online, periods = defaultdict(set), defaultdict(list)
    for run in sorted({r for r, _ in tried}):
        lost = set()
        for search in sorted(s for r, s in tried if r == run):
            found, last = shown[run, search], max(tried[run, search])
            ids = {i for r in found.values() for i in r.ids if i is not None}
            for i in ids:
                if not online[i] and i not in lost:
                    periods[i].append([run, run, None])
                online[i].add(search)
                periods[i][-1][1] = run
            if all(s in found for s in range(0, last + 1, 25)) and found[last].n_items == 0:
                for i in [i for i in online if search in online[i] and i not in ids]:
                    online[i].discard(search)
                    lost.add(i)
        for i in lost:
            if not online[i]:
                periods[i][-1][2] = run
    return {i: [tuple(p) for p in found] for i, found in periods.items()}


def test_periods_equal_a_walk_over_the_runs(spark, pages):
    got = defaultdict(list)
    for r in closures.listing_periods(pages).orderBy("period").collect():
        got[r.id].append((r.first_run_id, r.last_run_id, r.closed_run_id))
        assert r.period == len(got[r.id])
    assert got == walk(pages.collect())
    assert {len(p) for p in got.values()} > {1}
    last = {r.id: r.closed_run_id for r in closures.posting_closures(pages).collect()}
    assert last == {i: p[-1][2] for i, p in got.items()}


def test_survival_equals_a_plain_estimate(spark):
    rows = [(1, True)] * 3 + [(1, False)] * 2 + [(4, True), (4, False), (6, False), (9, True)]
    got = [tuple(r) for r in closures.survival(spark.createDataFrame(rows, "days int, closed boolean")).orderBy("days").collect()]
    share, expected = 1.0, []
    for days in (1, 4, 9):
        risk, gone = sum(d >= days for d, _ in rows), sum(c and d == days for d, c in rows)
        share *= 1 - gone / risk
        expected.append((days, risk, gone, pytest.approx(share)))
    assert got == expected and got[-1][-1] == 0


def test_survival_of_crawled_postings(spark):
    base = sf_dir("sf0.01")
    got = board.posting_survival(spark, base).orderBy("days").collect()
    seen = board.closures.posting_closures(closures.listed_pages(read_table(spark, base, "recrawls"))).collect()
    fresh = [r for r in seen if r.first_run_id > min(s.first_run_id for s in seen)]
    # One crawl a day, so runs count days.
    spans = [((r.closed_run_id or r.last_run_id) - r.first_run_id, r.closed_run_id is not None) for r in fresh]
    assert [(r.days, r.at_risk, r.closed) for r in got] == [
        (d, sum(s >= d for s, _ in spans), n) for d, n in sorted(Counter(s for s, gone in spans if gone).items())]


def test_archived_postings_leave_the_table_once_and_stay_away(spark, pages, monkeypatch):
    base, work = sf_dir("sf0.01"), fresh_work_dir(spark, "test-archive")
    before = read_open_positions(spark, base)
    store, archive = PostingsStore(spark, f"{work}/table", base=before), board.open_archive(spark, f"{work}/archive")
    seen = closures.posting_closures(pages).checkpoint()

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:  # the job dies between its two writes
        patch.setattr(store, "replace", stop)
        with pytest.raises(Stopped):
            board.archive_closed(store, archive, seen)
    for _ in range(2):
        board.archive_closed(store, archive, seen)
        moved, left = archive.read().collect(), store.read().collect()
        closed = {r.id: r.closed_run_id for r in seen.collect() if r.closed_run_id is not None}
        assert moved and all(closed[r.id] == r.closed_run_id for r in moved) and not any(r.id in closed for r in left)
        assert Counter(repr(r[:-1]) for r in moved) + Counter(repr(r[:]) for r in left) == Counter(repr(r[:]) for r in before.collect())
    loaded = crawl.ingest(spark, read_table(spark, base, "recrawls"), store, read_stop_patterns(spark, base), f"{work}/state", "later",
                          archive=archive.read())
    assert loaded.appended.count() and loaded.appended.join(archive.read().select("id"), "id", "left_semi").isEmpty()


def test_shortlist_shows_each_open_job_once(spark):
    english = "We have a job for you . "
    rows = [  # made-up postings: id, date, title, company, description, flag
        (1, "2024-01-01", "Engineer", "A", english, None), (2, "2024-02-01", "Engineer", "A", english, False),
        (3, "2024-02-01", "Engineer", "A", english, None), (4, "2024-03-01", "Engineer", "A", english, None),
        (5, "2024-01-01", "Analyst", "A", english, None), (6, "2024-01-01", "Analyst", "A", english, True),
        (7, "2024-01-01", "Engineer", "B", "Wir suchen dich", None), (8, "2024-01-01", "Stopword", "B", english, None),
        (9, None, "Tester", None, english + "Relocation is paid by us.", None), (None, "2024-05-01", "Tester", None, english, None)]
    table = spark.createDataFrame(rows, "id long, d string, title string, company string, description string, flag boolean").select(
        "id", F.to_date("d").alias("date"), "title", "company", F.lit("Here").alias("location"), F.lit("link").alias("link"),
        "description", F.col("flag").alias("manually_filtered_out"))
    seen = spark.createDataFrame([(i, 7 if i == 4 else None) for i in range(1, 10)], "id long, closed_run_id long")
    stops = spark.createDataFrame([(1, "language", 1, "stopword"), (2, "role", 1, "nothing")],
                                  "pattern_id long, list_name string, pos int, pattern string")
    got = {r.id: (r.title, r.ids, r.reloc) for r in board.shortlist(table, seen, stops).collect()}
    snippet = spark.createDataFrame([(rows[8][4],)], "t string").select(X.relocation_snippet("t")).first()[0]
    assert snippet and got == {3: ("Engineer", [1, 2, 3], None), 9: ("Tester", [9], snippet)}


def test_shortlist_of_the_refreshed_table(spark):
    got = board.open_job_shortlist(spark, sf_dir("odd")).collect()
    ids = [i for r in got for i in r.ids]
    assert ids and len(ids) == len(set(ids)) and all(r.id in r.ids and r.ids == sorted(r.ids) for r in got)
    assert set(schemas.POSTING_COLUMNS) > set(got[0].asDict()) - {"reloc", "ids"}
