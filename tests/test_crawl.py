"""Parsing, capture selection and the incremental load.

Pages here are built by the test from small templates; all names, ids and
texts in them are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import re
import threading
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobtrawl import schemas
from jobtrawl.functions import html as H
from jobtrawl.functions import patterns as P
from jobtrawl.jobs import crawl
from jobtrawl.operators import captures as C
from jobtrawl.session import fresh_work_dir
from jobtrawl.sources.store import PostingsStore
from conftest import sf_dir

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)
HOST = "https://nl.jobboard.example/jobs/view"


def card(pid, title, company="Acme", location="Utrecht, Netherlands", date="2024-04-30", slug="job"):
    return (f'<li><div class="card base-search-card--link" data-entity-urn="urn:x:posting:{pid}">'
            f'<a class="base-card__full-link" href="{HOST}/{slug}-{pid}?ref=1"></a>'
            f'<h3 class="base-search-card__title"> {title} </h3>'
            f'<h4><a class="hidden-nested-link" href="https://jobboard.example/company/{company.lower()}?x=2">'
            f'{company}</a></h4><span class="job-search-card__location">{location}</span>'
            f'<time datetime="{date}">today</time></div></li>')


def detail(description="We have maps.", criteria=(("Seniority level", "Associate"),), key="d_jobs_guest_details"):
    items = "".join(f'<li class="description__job-criteria-item"><h3>{a}</h3><span>{b}</span></li>'
                    for a, b in criteria)
    return (f'<meta name="pageKey" content="{key}"><div class="decorated-job-posting__details">'
            f'<div class="description__text--rich"><div><p>{description}</p></div></div>'
            f'<ul>{items}</ul></div>')


class Captures:
    def __init__(self):
        self.rows = []

    def add(self, kind, url, html, attempt=1, status=200, run_id=1, search_idx=None, start=None):
        self.rows.append((len(self.rows) + 1, run_id, kind, url, attempt, status,
                          T0 + dt.timedelta(minutes=len(self.rows)), search_idx, start, html))

    def search(self, search_idx, start, cards, **kw):
        url = f"https://www.jobboard.example/search?keywords=k{search_idx}&location=l&start={start}"
        self.add("search", url, "<ul>" + "".join(cards) + "</ul>", search_idx=search_idx, start=start, **kw)

    def detail(self, pid, html, slug="job", **kw):
        self.add("detail", f"https://jobboard.example/jobs/view/{slug}-{pid}", html, **kw)

    def frame(self, spark):
        return spark.createDataFrame(self.rows, schemas.CAPTURES)


# --------------------------------------------------------------------------
# HTML helper
# --------------------------------------------------------------------------

def test_block_text_and_entities():
    root = H.parse('<div class="d"><p>We <b>have</b> maps &amp; data</p><!-- x --></div>')
    assert H.block_text(H.select_one(root, "div.d")) == "We\nhave\nmaps & data"


def test_script_and_unclosed_tags():
    page = ('<script>var x = "</p>";</script><div class="description__text--rich">'
            '<br>one<br/>two<p>three<p>four</div>')
    root = H.parse(page)
    assert H.block_text(H.select_one(root, "div.description__text--rich")) == "one\ntwo\nthree\nfour"


def test_nested_li_are_cards_in_document_order():
    page = H.parse_search_page("<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>")
    assert page["n_items"] == 3 and [c["card_pos"] for c in page["cards"]] == [0, 1, 2]
    assert H.parse_search_page("<p>no results</p>")["n_items"] == 0


def test_page_key_scanner_matches_tree():
    html = '<!-- <meta name="pageKey" content="x"> --><meta name="pageKey" content="d_jobs_guest_login">'
    assert H.page_key_of(html) == "d_jobs_guest_login"
    assert H.parse_detail_page(html)["page_key"] == "d_jobs_guest_login"
    assert H.page_key_of("<p>none</p>") is None


# --------------------------------------------------------------------------
# Column rules
# --------------------------------------------------------------------------

def test_link_and_list_rules(spark):
    from jobtrawl.functions import links as L
    df = spark.createDataFrame([("urn:x:posting:3000000001", "https://a.example/x?p=1#top", "Design, Research, and Sales"),
                                ("urn:x:posting:abc", "https://a.example/x#top", "Oil and Gas"),
                                (None, None, "Land Surveying"), ("x", "y", "Design, and, Sales"), ("", "", "")],
                               "urn string, url string, v string")
    got = df.select(L.urn_to_id("urn"), L.strip_url_query("url"), L.split_list_field("v")).collect()
    assert [tuple(r) for r in got] == [
        (3000000001, "https://a.example/x", ["Design", "Research", " Sales"]),
        (None, "https://a.example/x#top", ["Oil  Gas"]),
        (None, None, ["L Surveying"]),
        (None, "y", ["Design", "Sales"]),
        (None, "", [""]),
    ]


def test_relocation_snippet_rules(spark):
    from jobtrawl.functions import text as X
    long = "x" * 150 + " Relocation " + "y" * 150
    df = spark.createDataFrame([("Perks:\nRelocation paid",), ("Relocation paid",), ("NO RELOCATION.",),
                                (long,), (None,)], "d string")
    got = [r[0] for r in df.select(X.relocation_snippet("d")).collect()]
    assert got[:3] == ["Perks:\nRelocation paid", None, None]
    m = re.search(r"(?s).{1,100}[rR]eloc.{1,100}", long)
    assert got[3] == m.group(0)
    assert got[4] is None


def test_tokenisers(spark):
    from jobtrawl.functions import text as X
    df = spark.createDataFrame([("Data Engineer (GIS)", "Maps,  v1.2\nmaps."), ("Rust/C++ – R&D", "")],
                               "t string, d string")
    got = df.select(X.title_words("t"), X.description_words("d")).collect()
    assert got[0][0] == ["data", "engineer", "gis", ""] and got[0][1] == ["Maps", "", "v12", "maps"]
    assert got[1][0] == ["rust", "c++", "r", "d"] and got[1][1] == [""]


# --------------------------------------------------------------------------
# Capture selection
# --------------------------------------------------------------------------

def test_valid_capture_choice(spark):
    caps = Captures()
    caps.detail(7, detail(), attempt=1, status=429)
    caps.detail(7, detail(key="d_jobs_guest_login"), attempt=2)
    caps.detail(7, detail(description="third"), attempt=3)
    details = C.parse_detail_captures(caps.frame(spark)).collect()
    assert len(details) == 1 and details[0]["description"] == "third"
    s = Captures()
    s.search(0, 0, [card(1, "A")], attempt=1, status=429)
    s.search(0, 0, [card(2, "B")], attempt=2)
    s.search(0, 0, [card(3, "C")], attempt=3)
    cards = C.parse_search_captures(s.frame(spark)).collect()
    assert [c["id"] for c in cards] == [2]


def test_pages_until_empty_and_ordinals(spark):
    caps = Captures()
    sizes = {0: 25, 25: 3, 50: 0, 75: 25}
    for start, n in sizes.items():
        caps.search(0, start, [card(1000 + start + i, "Data Architect") for i in range(n)])
    cards = C.parse_search_captures(caps.frame(spark)).orderBy("start", "card_pos").collect()
    assert sorted({c["start"] for c in cards}) == [0, 25]
    assert [c["fid"] for c in cards] == list(range(1, 29))


def test_criteria_last_label_wins(spark):
    caps = Captures()
    caps.detail(9, detail(criteria=(("Industries", "Oil and Gas"), ("industries", "x"),
                                    ("Industries", "Banking, Retail"), ("Job function", "Design, and, Sales"))))
    row = C.parse_detail_captures(caps.frame(spark)).collect()[0]
    assert row["industries"] == ["Banking", "Retail"]
    assert row["job_function"] == ["Design", "Sales"]
    assert row["seniority"] is None and row["employment_type"] is None


# --------------------------------------------------------------------------
# Ingest scenario
# --------------------------------------------------------------------------

def _store_with(spark, rows):
    store = PostingsStore(spark, f"{fresh_work_dir(spark, 'test-store')}/open_positions")
    store.create(spark.createDataFrame(rows, schemas.OPEN_POSITIONS))
    return store


def _stops(spark):
    return spark.createDataFrame([(1, "role", 0, "junior")], schemas.STOP_PATTERNS)


def test_ingest_scenario_and_replay(spark):
    base = (1, dt.date(2024, 1, 1), "Old", "Acme", None, "Utrecht", f"{HOST}/job-1", "d", None, None,
            None, None, None, 100)
    store = _store_with(spark, [base])
    caps = Captures()
    caps.search(0, 0, [card(1, "Junior Analyst"), card(2, "Data Engineer"), card(2, "Data Engineer II"),
                       card(3, "Junior Analyst")])
    caps.search(0, 25, [card(2, "Data Engineer"), card(3, "Data Architect")])
    for pid in (1, 2, 3):
        caps.detail(pid, detail(description=f"posting {pid}"))
    frame = caps.frame(spark)
    work = fresh_work_dir(spark, "test-ingest")
    res = crawl.ingest(spark, frame, store, _stops(spark), f"{work}/a", "load-a")
    audit = [(r["start"], r["fid"], r["id"], r["title"], r["decision"])
             for r in res.audit.orderBy("start", "card_pos").collect()]
    assert audit == [
        (0, 1, 1, "Junior Analyst", "already_stored"),
        (0, 2, 2, "Data Engineer", "accepted"),
        (0, 3, 2, "Data Engineer II", "accepted"),
        (0, 4, 3, "Junior Analyst", "title_rejected"),
        (25, 5, 2, "Data Engineer", "already_stored"),
        (25, 6, 3, "Data Architect", "accepted"),
    ]
    appended = res.appended.orderBy("ingest_seq").collect()
    assert [(r["id"], r["title"]) for r in appended] == [(2, "Data Engineer II"), (2, "Data Engineer"),
                                                          (3, "Data Architect")]
    assert all(r["ingest_seq"] > 100 for r in appended)
    assert all(r["manually_filtered_out"] is None for r in appended)
    assert appended[0]["link"] == "https://jobboard.example/jobs/view/job-2"
    assert appended[2]["description"] == "posting 3"
    assert store.read().count() == 4
    # Replaying the same captures against the grown table appends nothing.
    again = crawl.ingest(spark, frame, store, _stops(spark), f"{work}/b", "load-b")
    assert again.appended.count() == 0 and store.read().count() == 4
    # Re-running the same batch (same state and key) rewrites, never doubles.
    crawl.ingest(spark, frame, store, _stops(spark), f"{work}/a", "load-a")
    assert store.read().count() == 4


def test_search_and_detail_pages_are_parsed_side_by_side(spark, monkeypatch):
    store = _store_with(spark, [])
    caps = Captures()
    caps.search(0, 0, [card(1, "Data Architect")])
    caps.detail(1, detail())
    both, write = threading.Barrier(2, timeout=60), crawl.write_once

    def wait_for_the_other(df, path):
        if path.endswith(("/cards", "/details")):
            both.wait()
        return write(df, path)
    monkeypatch.setattr(crawl, "write_once", wait_for_the_other)
    res = crawl.ingest(spark, caps.frame(spark), store, _stops(spark), f"{fresh_work_dir(spark, 'test-both')}/s", "k")
    assert [r["id"] for r in res.appended.collect()] == [1]


def test_malformed_and_detail_missing(spark):
    store = _store_with(spark, [])
    caps = Captures()
    bad_urn = card(5, "Data Architect").replace("urn:x:posting:5", "urn:x:posting:abc")
    no_title = card(6, "x").replace('<h3 class="base-search-card__title"> x </h3>', "")
    caps.search(0, 0, [bad_urn, no_title, card(7, "Data Architect"), card(8, "Data Architect", date="soon")])
    res = crawl.ingest(spark, caps.frame(spark), store, _stops(spark),
                       f"{fresh_work_dir(spark, 'test-bad')}/s", "k")
    got = [r["decision"] for r in res.audit.orderBy("card_pos").collect()]
    assert got == ["malformed", "malformed", "detail_missing", "malformed"]


# --------------------------------------------------------------------------
# A sequential re-enactment of the crawler over the given captures
# --------------------------------------------------------------------------

def _sequential_decisions(base):
    """Walk pages in (run, search, offset) order as the crawler does, reloading
    stored ids before each page; evaluated with Python on the driver."""
    caps = pd.read_parquet(f"{base}/captures.parquet").drop_duplicates("capture_id")
    stored = set(pd.read_parquet(f"{base}/open_positions.parquet").id.dropna().astype(int))
    sp = pd.read_parquet(f"{base}/stop_patterns.parquet")
    pats = [p for n in P.GATE_LISTS for p in sp[sp.list_name == n].sort_values("pos").pattern]
    det = caps[(caps.kind == "detail") & (caps.status == 200)].sort_values("attempt")
    details = set()
    for r in det.itertuples():
        if (r.run_id, r.url) not in details and H.page_key_of(r.html) == "d_jobs_guest_details":
            details.add((r.run_id, r.url))
    srch = caps[(caps.kind == "search") & (caps.status == 200)].sort_values("attempt").drop_duplicates(
        ["run_id", "url"])
    out = Counter()
    for (run, sidx), pages in srch.groupby(["run_id", "search_idx"]):
        for p in pages.sort_values("start").itertuples():
            page = H.parse_search_page(p.html)
            if page["n_items"] == 0:
                break
            new = []
            for c in page["cards"]:
                seg = (c["urn"] or "").split(":")[-1]
                pid = int(seg) if seg.isdigit() else None
                if pid is None or c["title"] is None:
                    out["malformed"] += 1
                    continue
                if pid in stored:
                    out["already_stored"] += 1
                    continue
                if any(re.search(x, c["title"], re.I) for x in pats) or not re.search("[a-zA-Z0-9]", c["title"]):
                    out["title_rejected"] += 1
                    continue
                href = c["primary_href"] or c["fallback_href"]
                link = href.split("?")[0].replace("nl.jobboard.example", "jobboard.example") if href else None
                try:
                    date_ok = c["date"] is not None and dt.date.fromisoformat(c["date"]) is not None
                except ValueError:
                    date_ok = False
                if not (date_ok and c["company"] is not None and c["location"] is not None and link):
                    out["malformed"] += 1
                    continue
                if (run, link) not in details:
                    out["detail_missing"] += 1
                    continue
                out["accepted"] += 1
                new.append(pid)
            stored.update(new)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sequential_crawl(spark, scale):
    base = sf_dir(scale)
    audit = crawl.ingest_audit(spark, base)
    got = Counter({r["decision"]: r["n"] for r in audit.groupBy("decision").agg(F.count("*").alias("n")).collect()})
    assert got == _sequential_decisions(base)
    assert audit.count() == audit.select("run_id", "search_idx", "start", "card_pos").distinct().count()


def test_pages_reach_python_a_few_at_a_time(spark):
    pages = spark.createDataFrame([("search", "<li>a</li>")], "kind string, html string")
    for found in (C.parse_pages("kind", "html"), C.page_key("html"), C.item_count("html")):
        plan = pages.select(found)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
