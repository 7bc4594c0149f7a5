"""The load loses no accepted card, and replays change nothing."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark import cloudpickle

from conftest import sf_dir
from jobtrawl.functions import html, links
from jobtrawl.jobs import crawl
from jobtrawl.operators import captures, closures
from jobtrawl.sources.store import PostingsStore
from jobtrawl.sources.tables import read_open_positions, read_table


def test_every_accepted_card_is_appended_with_a_number(spark):
    accepted = crawl.ingest_audit(spark, sf_dir("odd")).where("decision = 'accepted'").count()
    rows = crawl.ingest_captures(spark, sf_dir("odd")).select("ingest_seq").collect()
    assert accepted > 0 and len(rows) == accepted
    assert all(r.ingest_seq is not None for r in rows)


def test_replay_after_replace_and_dead_write(spark, tmp_path):
    rows = read_open_positions(spark, sf_dir("odd"))
    store = PostingsStore(spark, str(tmp_path / "table"))
    store.create(rows.limit(0))
    store.append(rows, "load-1")
    os.makedirs(tmp_path / "table" / "v000002" / "_temporary")
    store.replace(store.read(with_load_id=True))
    store.append(rows, "load-1")
    assert store.read().count() == rows.count()


def test_a_given_table_is_read_in_place(spark, tmp_path):
    rows = read_open_positions(spark, sf_dir("odd"))
    store = PostingsStore(spark, str(tmp_path / "table"), base=rows)
    n = store.read().count()
    store.append(rows, "load-1")
    store.append(rows, "load-1")
    assert n == rows.count() and store.read().count() == 2 * n
    store.replace(store.read(with_load_id=True))
    store.append(rows.limit(0), "load-2")
    assert store.read().count() == 2 * n
    store.clear()
    assert store.read().count() == 0


def test_text_and_ids_are_read_as_written(spark):
    page = html.parse("<div>Latency < 5 ms<br>next<!-- note --> line</div>")
    assert html.block_text(page) == "Latency < 5 ms\nnext\nline"
    row = spark.createDataFrame([("urn:li:12\n", "urn:li:12")], "a string, b string")
    assert tuple(row.select(links.urn_to_id("a"), links.urn_to_id("b")).first()) == (None, 12)


def test_page_functions_run_without_the_package(tmp_path):
    captures._ship_by_value()
    (tmp_path / "f").write_bytes(cloudpickle.dumps(html.item_count_batch))
    code = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb'))(['<li>a</li><li>b</li>'])[0])"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, str(tmp_path / "f")], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.stdout.strip() == "2", done.stderr


def _parses(spark, monkeypatch, run):
    """How many pages ``run`` has parsed."""
    count, parse = spark.sparkContext.accumulator(0), html.parse_capture

    def counted(kind, page):
        count.add(1)
        return parse(kind, page)

    monkeypatch.setattr(html, "parse_capture", counted)
    run()
    return count.value


def test_the_load_parses_each_page_once(spark, monkeypatch):
    pages = crawl.read_captures(spark, sf_dir("sf0.01")).where("status = 200").count()
    assert _parses(spark, monkeypatch, lambda: crawl.ingest_captures(spark, sf_dir("sf0.01"))) == pages


def test_the_load_of_some_searches_parses_only_their_pages_and_each_once(spark, monkeypatch):
    pages = crawl.read_captures(spark, sf_dir("sf0.01")).where(
        "status = 200 and (kind = 'detail' or search_idx >= 11 and search_idx < 15)").count()
    assert _parses(spark, monkeypatch, lambda: crawl.ingest_search_slice(spark, sf_dir("sf0.01"))) == pages


def test_the_audit_parses_each_page_once(spark, monkeypatch):
    pages = crawl.read_captures(spark, sf_dir("sf0.01")).where("status = 200").count()
    assert _parses(spark, monkeypatch, lambda: crawl.ingest_audit(spark, sf_dir("sf0.01"))) == pages


def test_a_condition_on_listed_pages_does_not_parse_them_again(spark, monkeypatch):
    pages = read_table(spark, sf_dir("sf0.01"), "recrawls").where(
        "kind = 'search' and search_idx is not null and start is not null")
    run = lambda: closures.listed_pages(pages).where("n_items > 0").collect()
    assert _parses(spark, monkeypatch, run) == pages.count()
