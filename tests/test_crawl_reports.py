"""Crawl reports against a plain Python evaluation of the capture rules.

The expected values are computed on the driver with pandas and the per-page
HTML helper, row by row, independently of the Spark plans under test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from jobtrawl.functions import html as H
from jobtrawl.jobs import crawl
from conftest import sf_dir, spark_rows

KEY = "d_jobs_guest_details"
LABELS = {"Seniority level": "seniority", "Employment type": "employment_type",
          "Job function": "job_function", "Industries": "industries"}

SCALES = ["sf0.01", "odd"]


def _caps(scale):
    caps = pd.read_parquet(f"{sf_dir(scale)}/captures.parquet")
    counts = caps.groupby("capture_id").size()
    caps = caps.drop_duplicates("capture_id").copy()
    caps["copies"] = caps.capture_id.map(counts)
    caps["page_key"] = [H.page_key_of(h) if k == "detail" and s == 200 else None
                        for k, s, h in zip(caps.kind, caps.status, caps.html)]
    caps["usable"] = (caps.status == 200) & ((caps.kind != "detail") | (caps.page_key == KEY))
    return caps


def _valid(caps, kind):
    v = caps[(caps.kind == kind) & caps.usable].sort_values(["attempt", "capture_id"])
    return v.drop_duplicates(["run_id", "url"])


def _list_field(v):
    return None if v is None else v.replace("and", "").replace(", ,", ",").split(", ")


def _start(v):
    return None if pd.isna(v) else int(v)


def _expected_cards(caps):
    pages = _valid(caps, "search")
    out = []
    for (run, sidx), g in pages.groupby(["run_id", "search_idx"]):
        parsed = {_start(p.start): H.parse_search_page(p.html) for p in g.itertuples()}
        empties = [s for s, p in parsed.items() if p["n_items"] == 0 and s is not None]
        stop = min(empties) if empties else None
        fid = 0
        # A page without an offset sorts first and counts as kept only when
        # no empty page ends the search.
        for start in sorted(parsed, key=lambda s: (s is not None, s or 0)):
            if stop is not None and (start is None or start >= stop):
                continue
            for c in parsed[start]["cards"]:
                fid += 1
                seg = (c["urn"] or "").split(":")[-1] if c["urn"] is not None else ""
                href = c["primary_href"] if c["primary_href"] is not None else c["fallback_href"]
                try:
                    date = dt.datetime.strptime(c["date"], "%Y-%m-%d").date() if c["date"] else None
                except ValueError:
                    date = None
                out.append((int(run), int(sidx), start, c["card_pos"], fid, c["urn"],
                            int(seg) if seg.isdigit() and len(seg) < 19 else None, date, c["title"], c["company"],
                            c["company_href"].split("?")[0] if c["company_href"] is not None else None,
                            c["location"],
                            href.split("?")[0].replace("nl.jobboard.example", "jobboard.example")
                            if href is not None else None))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_parse_search_captures(spark, scale):
    expected = _expected_cards(_caps(scale))
    got = spark_rows(crawl.parse_search_captures(spark, sf_dir(scale)))
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_detail_captures(spark, scale):
    expected = []
    for r in _valid(_caps(scale), "detail").itertuples():
        p = H.parse_detail_page(r.html)
        fields = dict.fromkeys(LABELS.values())
        for c in p["criteria"] or []:
            if c["label"] in LABELS:
                fields[LABELS[c["label"]]] = c["value"]
        expected.append((int(r.run_id), r.url, p["description"] if p["has_content"] else None,
                         fields["seniority"], fields["employment_type"],
                         _list_field(fields["job_function"]), _list_field(fields["industries"])))
    got = spark_rows(crawl.parse_detail_captures(spark, sf_dir(scale)))
    norm = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in expected]
    assert Counter(got) == Counter(norm)


@pytest.mark.parametrize("scale", SCALES)
def test_capture_quarantine(spark, scale):
    caps = _caps(scale)
    first = caps[caps.usable].groupby(["run_id", "url"]).attempt.min().to_dict()
    expected = []
    for r in caps.itertuples():
        if r.status != 200:
            reason = "bad_status"
        elif r.kind == "detail" and not r.usable:
            reason = "wrong_page_key"
        elif r.attempt > first.get((r.run_id, r.url), r.attempt):
            reason = "not_first"
        else:
            continue
        expected.append((int(r.capture_id), int(r.run_id), r.kind, r.url, int(r.attempt), int(r.status),
                         reason, int(r.copies)))
    got = spark_rows(crawl.capture_quarantine(spark, sf_dir(scale)))
    assert Counter(got) == Counter(expected) and expected


@pytest.mark.parametrize("scale", SCALES)
def test_capture_retry_stats(spark, scale):
    caps = _caps(scale)
    expected = []
    for (run, kind), g in caps.groupby(["run_id", "kind"]):
        att = g.groupby(["url", "attempt"]).usable.max()
        per_url = att.groupby(level=0).max()
        expected.append((int(run), kind, int(g.url.nunique()), int(len(att)), int((~att).sum()),
                         int((~per_url).sum()), int(g.attempt.max())))
    got = spark_rows(crawl.capture_retry_stats(spark, sf_dir(scale)))
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_search_depth(spark, scale):
    caps = _caps(scale)
    valid = _valid(caps, "search")
    expected = []
    for (run, sidx), g in caps[caps.kind == "search"].groupby(["run_id", "search_idx"]):
        v = valid[(valid.run_id == run) & (valid.search_idx == sidx)]
        n = {_start(p.start): H.parse_search_page(p.html)["n_items"] for p in v.itertuples()}
        empties = [s for s, k in n.items() if k == 0 and s is not None]
        stop = min(empties) if empties else None
        kept = [s for s in n if stop is None or (s is not None and s < stop)]
        ignored = [s for s in n if stop is not None and s is not None and s > stop]
        valid_pages = len([s for s in n if s is not None])
        expected.append((int(run), int(sidx), valid_pages, stop, len(kept), len(ignored), sum(n[s] for s in kept)))
    got = spark_rows(crawl.search_depth(spark, sf_dir(scale)))
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_detail_criteria_labels(spark, scale):
    pages, occ = defaultdict(set), Counter()
    for r in _valid(_caps(scale), "detail").itertuples():
        for c in H.parse_detail_page(r.html)["criteria"] or []:
            pages[c["label"]].add((r.run_id, r.url))
            occ[c["label"]] += 1
    expected = [(lab, len(pages[lab]), occ[lab], lab in LABELS) for lab in occ]
    got = spark_rows(crawl.detail_criteria_labels(spark, sf_dir(scale)))
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_relist_span_and_stale(spark, scale):
    caps = _caps(scale)
    cards = [c for c in _expected_cards(caps) if c[6] is not None]
    span = defaultdict(list)
    for c in cards:
        span[c[6]].append(c)
    expected = [(i, min(c[0] for c in cs), max(c[0] for c in cs), len({c[0] for c in cs}), len(cs),
                 len({c[1] for c in cs})) for i, cs in span.items()]
    assert Counter(spark_rows(crawl.posting_relist_span(spark, sf_dir(scale)))) == Counter(expected)
    raw = pd.read_parquet(f"{sf_dir(scale)}/captures.parquet")
    run_day = {r: pd.Timestamp(t).tz_convert("UTC").date() for r, t in raw.groupby("run_id").fetched_at.min().items()}
    first = {}
    for c in cards:
        if c[7] is not None:
            k = (c[0], c[6])
            first[k] = min(first.get(k, c[7]), c[7])
    stale = [(r, i, d, (run_day[r] - d).days) for (r, i), d in first.items() if (run_day[r] - d).days > 30]
    assert Counter(spark_rows(crawl.stale_listings(spark, sf_dir(scale)))) == Counter(stale)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_search_yield_adds_up(spark, scale):
    rows = crawl.search_yield(spark, sf_dir(scale)).collect()
    audit = crawl.ingest_audit(spark, sf_dir(scale))
    assert sum(r["cards"] for r in rows) == audit.count()
    for r in rows:
        assert r["cards"] == sum(r[d] for d in ("accepted", "already_stored", "title_rejected", "malformed",
                                                 "detail_missing"))


@pytest.mark.parametrize("scale", SCALES)
def test_refetch_queue(spark, scale):
    caps = _caps(scale)
    ok = caps.groupby(["run_id", "kind", "url"]).usable.max()
    never = {k for k, v in ok.items() if not v}
    got = {(r["run_id"], r["kind"], r["url"]): (r["attempts"], r["last_status"])
           for r in crawl.refetch_queue(spark, sf_dir(scale)).collect()}
    assert never <= set(got)
    for k, (attempts, last) in got.items():
        g = caps[(caps.run_id == k[0]) & (caps.kind == k[1]) & (caps.url == k[2])]
        assert attempts == g.attempt.nunique()
        assert last == (int(g.sort_values("attempt").status.iloc[-1]) if len(g) else None)
