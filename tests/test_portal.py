"""Portal discovery: a hand-made link graph, plain-Python walks over the stored pages, and
random graphs against a FIFO queue walk."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.classic.dataframe import DataFrame

from sensorlake.operators import discovery as D
from sensorlake.plans import portal as po
from sensorlake.sources.portal import page_links
from tests import brute_force

T0 = dt.datetime(2025, 8, 3, 9, 0)
PAGE_SCHEMA = "url string, http_status int, content_type string, fetched_at timestamp, html string"


def _page(url, links, status=200, ctype="text/html; charset=utf-8", when=T0):
    body = "".join(f'<a href="{href}">{title}</a> ' for href, title in links)
    return (url, status, ctype, when, f"<html><body>{body}</body></html>")


def graph_pages(spark):
    rows = [
        _page("http://h/", [("/a", "A"), ("/b", "B"), ("one.csv", "first"), ("mailto:x@h", "mail"),
                            ("http://other/p", "out")]),
        _page("http://h/a", [("/", "home"), ("/c", "C"), ("/guide.pdf", "guide"), ("http://other/two.zip", "two")]),
        _page("http://h/b", [("/one.csv", "second"), ("/missing", "gone")]),
        _page("http://h/c", [("/three.csv", "three")]),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_crawl_visits_in_queue_order(spark):
    pages = graph_pages(spark)
    links = page_links(pages)
    got = [(r["url"], r["depth"], r["visit_no"]) for r in
           D.crawl_reachable(spark, pages, links).orderBy("visit_no").collect()]
    assert got == [("http://h/", 0, 1), ("http://h/a", 1, 2), ("http://h/b", 1, 3), ("http://h/c", 2, 4),
                   ("http://h/missing", 2, 5)]


def test_crawl_resources_last_sighting_and_budget(spark):
    pages = graph_pages(spark)
    links = page_links(pages)
    res = {r["url"]: r["title"] for r in D.crawl_resources(D.crawl_reachable(spark, pages, links), links).collect()}
    assert res == {"http://h/one.csv": "second", "http://other/two.zip": "two", "http://h/three.csv": "three"}
    small = D.crawl_resources(D.crawl_reachable(spark, pages, links, max_pages=3), links)
    assert {r["url"] for r in small.collect()} == {"http://h/one.csv", "http://other/two.zip"}


def test_page_resources_first_sighting(spark):
    pages = graph_pages(spark)
    links = page_links(pages, keep_empty_flag=True)
    catalog = spark.createDataFrame([(u, "UNKNOWN", "catalog", i, 1) for i, u in
                                     enumerate(["http://h/", "http://h/a", "http://h/b", "http://h/c"], 1)],
                                    "url string, format string, source string, line_no bigint, pos int")
    got = {r["url"]: (r["title"], r["src"]) for r in
           D.page_resources(spark, catalog, links, host_suffix="h").collect()}
    assert got["http://h/one.csv"] == ("first", "http://h/")
    assert set(got) == {"http://h/one.csv", "http://other/two.zip", "http://h/three.csv"}


def _sequential_page_resources(pages_in_order, links_by_page, cap):
    taken, out = set(), {}
    for page in pages_in_order:
        new = 0
        for src, pos, url, title in links_by_page.get(page, []):
            low = url.lower()
            if not (low.endswith((".csv", ".zip")) or ".csv?" in low or ".zip?" in low) or url in taken:
                continue
            if new >= cap:
                break
            taken.add(url)
            out[url] = (src, pos, title)
            new += 1
    return out


def test_page_resources_cap_is_exact(spark):
    # Page p1 links five files; with a cap of 2 the last three can still come from p2.
    rows = [_page("http://h/p1", [(f"/f{i}.csv", f"p1-{i}") for i in range(5)]),
            _page("http://h/p2", [(f"/f{i}.csv", f"p2-{i}") for i in range(4, -1, -1)] + [("/g.zip", "g")])]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    links = page_links(pages, keep_empty_flag=True)
    catalog = spark.createDataFrame([("http://h/p1", "UNKNOWN", "catalog", 1, 1), ("http://h/p2", "UNKNOWN", "catalog", 2, 1)],
                                    "url string, format string, source string, line_no bigint, pos int")
    got = {r["url"]: (r["src"], r["pos"], r["title"]) for r in
           D.page_resources(spark, catalog, links, host_suffix="h", max_per_page=2).collect()}
    by_page = {}
    for r in links.collect():
        by_page.setdefault(r["src"], []).append((r["src"], r["pos"], r["url"], r["title"]))
    for v in by_page.values():
        v.sort(key=lambda x: x[1])
    assert got == _sequential_page_resources(["http://h/p1", "http://h/p2"], by_page, 2)


def test_many_overflowing_pages_are_settled_together(spark, monkeypatch):
    # Each of 40 pages links to 12 of 200 files, with room for 3.
    rng = random.Random(2)
    rows = [_page(f"http://h/p{i:02}", [(f"/f{n}.csv", f"{i}-{n}") for n in rng.sample(range(200), 12)]) for i in range(40)]
    links = page_links(spark.createDataFrame(rows, PAGE_SCHEMA), keep_empty_flag=True)
    catalog = spark.createDataFrame([(r[0], "UNKNOWN", "catalog", i, 1) for i, r in enumerate(rows)], "url string, format string, source string, line_no bigint, pos int")
    rounds, is_empty = [], DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda df: rounds.append(1) or is_empty(df))
    got = {r["url"]: (r["src"], r["pos"], r["title"]) for r in D.page_resources(spark, catalog, links, host_suffix="h", max_per_page=3).collect()}
    by_page = {}
    for r in sorted(links.collect(), key=lambda r: r["pos"]):
        by_page.setdefault(r["src"], []).append((r["src"], r["pos"], r["url"], r["title"]))
    assert got == _sequential_page_resources([r[0] for r in rows], by_page, 3)
    assert len(rounds) < 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_links_and_crawl_match_plain_walk(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    stored = pq.read_table(f"{path}/portal_pages.parquet").to_pylist()
    qualifying = brute_force.qualifying_pages(stored)
    expected_links = [link for u, p in qualifying.items() for link in brute_force.links_of(u, p["html"])]
    got_links = [tuple(r) for r in po.page_links_job(spark, path).collect()]
    assert sorted(got_links) == sorted(expected_links)
    by_page = {}
    for link in expected_links:
        by_page.setdefault(link[0], []).append(link)
    for v in by_page.values():
        v.sort(key=lambda x: x[1])
    starts = sorted({p["url"] for p in stored if brute_force.path_of(p["url"]) == "/"})
    expected = {(s, u, d, n) for s in starts for u, d, n in brute_force.queue_walk(s, by_page)}
    got = {tuple(r) for r in po.crawl_reachable_job(spark, path).collect()}
    assert got == expected


@st.composite
def random_graph(draw):
    n = draw(st.integers(min_value=1, max_value=7))
    names = ["/"] + [f"/p{i}" for i in range(1, n)]
    pages = []
    for name in names:
        targets = draw(st.lists(st.sampled_from(names + ["/x.csv", "/gone"]), max_size=5))
        pages.append((name, targets))
    return pages


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=random_graph(), budget=st.integers(min_value=1, max_value=6))
def test_crawl_equals_queue_walk_on_random_graphs(spark, graph, budget):
    rows = [_page(f"http://h{name}", [(t, t) for t in targets]) for name, targets in graph]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    links = page_links(pages)
    by_page = {}
    for r in links.collect():
        by_page.setdefault(r["src"], []).append((r["src"], r["pos"], r["url"], r["title"]))
    for v in by_page.values():
        v.sort(key=lambda x: x[1])
    expected = set(brute_force.queue_walk("http://h/", by_page, budget))
    got = {(r["url"], r["depth"], r["visit_no"]) for r in D.crawl_reachable(spark, pages, links, max_pages=budget).collect()}
    assert got == expected
    depth = {(r["url"], r["depth"]) for r in D.link_depth(spark, pages, links).collect()}
    full = {(u, d) for u, d, _ in brute_force.queue_walk("http://h/", by_page, 10_000)}
    assert depth == full


def test_resources_merge_prefers_crawl_and_fails_when_empty(spark):
    pages = graph_pages(spark)
    links = page_links(pages)
    catalog = spark.createDataFrame([("http://h/one.csv", "CSV", "catalog", 1, 1)],
                                    "url string, format string, source string, line_no bigint, pos int")
    crawled = D.crawl_resources(D.crawl_reachable(spark, pages, links), links)
    merged = {r["url"]: (r["source"], r["resource_title"]) for r in D.merge_resources(catalog, None, crawled).collect()}
    assert merged["http://h/one.csv"] == ("crawl", "second")
    empty_pages = spark.createDataFrame([_page("http://h/", [])], PAGE_SCHEMA)
    no_links = page_links(empty_pages)
    with pytest.raises(ValueError):
        D.merge_resources(catalog.where("false"), None,
                          D.crawl_resources(D.crawl_reachable(spark, empty_pages, no_links), no_links))


def test_refresh_plan_actions(spark):
    resources = spark.createDataFrame([("http://h/a.csv", "CSV"), ("http://h/b.csv", "CSV"), ("http://h/c.zip", "ZIP")],
                                      "url string, format string")
    probes = spark.createDataFrame([("http://h/a.csv", T0, 200, "text/csv", 3), ("http://h/c.zip", T0, 404, None, None)],
                                   "url string, checked_at timestamp, http_status int, content_type string, "
                                   "content_length bigint")
    files = spark.createDataFrame([("landing/h/a.csv", T0, 3, b"a;b")],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    latest = D.latest_probe(probes)
    plan = {r["url"]: (r["action"], r["note"], r["exists"], r["http_status"])
            for r in D.refresh_plan(resources, latest, files).collect()}
    assert plan == {"http://h/a.csv": ("cached", "", True, 200), "http://h/b.csv": ("fetch", "", False, 0),
                    "http://h/c.zip": ("error", "HTTP 404", False, 404)}
    skip = {r["url"]: r["action"] for r in D.refresh_plan(resources, latest, files, skip_download=True).collect()}
    assert skip == {"http://h/a.csv": "cached", "http://h/b.csv": "error", "http://h/c.zip": "error"}
    again = {r["url"]: r["action"] for r in D.refresh_plan(resources, latest, files, overwrite=True).collect()}
    assert again["http://h/a.csv"] == "fetch"
