"""Resource discovery over stored portal pages, the catalogue export and probe results.

The portal converter finds CSV and ZIP resources in three ways: URLs written in the
catalogue, links on the catalogue's own dataset pages, and a breadth-first crawl of each
portal from its home page. Here all three work on what has been stored (pages, probes,
landed files) rather than on live HTTP.

The crawl runs one level per iteration over all portals at once: the frontier is joined
to the link table, already-visited URLs are removed with an anti join and the new level
is numbered in queue order. Each level's visited set is checkpointed to cut lineage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.urls import (
    file_name_for_url, parquet_name_for, resource_format, url_folder, url_host, url_path,
)
from sensorlake.session import checkpoint_root

# An http(s) URL in free text: up to white space, a quote or an angle bracket.
CATALOG_URL_PATTERN = r"""(?i)https?://[^\s\p{Z}\x85"'<>]+"""
# Characters stripped from both ends of a URL found in catalogue text.
URL_EDGE_PUNCTUATION = r"""^[",;]+|[",;]+$"""
DEFAULT_ALLOWED_HOST_SUFFIX = ".portal.example"
MAX_NEW_PER_PAGE = 300
MAX_CRAWL_PAGES = 2000
# The crawler does not follow links with these schemes or file endings.
NO_FOLLOW_PREFIXES = ("mailto:", "javascript:")
NO_FOLLOW_SUFFIXES = (".csv", ".zip", ".pdf", ".json", ".xml")
RESOURCE_FORMATS = ("CSV", "ZIP")


# --- catalogue ---------------------------------------------------------------------------

def catalog_urls(lines: DataFrame) -> DataFrame:
    """Distinct URLs in catalogue text with their first sighting (line_no, pos) and format."""
    found = lines.select("line_no", F.posexplode(F.regexp_extract_all("text", F.lit(CATALOG_URL_PATTERN), 0))
                         .alias("p0", "raw"))
    cleaned = found.select("line_no", (F.col("p0") + 1).cast("int").alias("pos"),
                           F.regexp_replace("raw", URL_EDGE_PUNCTUATION, "").alias("url"))
    first = cleaned.groupBy("url").agg(F.min(F.struct("line_no", "pos")).alias("s"))
    return first.select("url", resource_format("url").alias("format"), F.lit("catalog").alias("source"),
                        F.col("s.line_no").alias("line_no"), F.col("s.pos").alias("pos"))


def _comparable(url: str):
    """The URL with scheme and host in lower case."""
    head = r"^([^:]*://[^/?#]*)"
    return F.concat(F.lower(F.regexp_extract(url, head, 1)), F.regexp_replace(url, head, ""))


def audit_catalog_links(lines: DataFrame, pages: DataFrame, probes: DataFrame, delimiter: str = ";") -> DataFrame:
    """Every address in the catalogue with its number of lines and its latest known HTTP status.

    ``delimiter`` ends an address, as fields follow it. A stored page's status counts before a probe's.
    """
    def latest(fetches: DataFrame, time: str, name: str) -> DataFrame:
        newest = F.max(F.struct(time, "http_status"))["http_status"]
        return fetches.groupBy(_comparable("url").alias("url")).agg(newest.alias(name))

    pattern = CATALOG_URL_PATTERN.replace("<>", "<>" + re.escape(delimiter))
    found = (lines.select("line_no", F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("raw"))
             .withColumn("url", F.regexp_replace("raw", URL_EDGE_PUNCTUATION, ""))
             .select("line_no", _comparable("url").alias("url")).distinct())
    status = F.coalesce("page_status", "probe_status")
    return (found.groupBy("url").agg(F.count("*").alias("n_lines"))
            .join(latest(pages, "fetched_at", "page_status"), "url", "left")
            .join(latest(probes, "checked_at", "probe_status"), "url", "left")
            .select("url", "n_lines", status.alias("http_status"),
                    F.when(status.isNull(), "unchecked").when(status.between(1, 399), "ok").otherwise("broken").alias("outcome")))


def allowed_host(url_col: str = "url", suffix: str = DEFAULT_ALLOWED_HOST_SUFFIX):
    return F.lower(url_host(url_col)).endswith(suffix.lower())


def page_resources(spark: SparkSession, catalog: DataFrame, links: DataFrame,
                   host_suffix: str = DEFAULT_ALLOWED_HOST_SUFFIX,
                   max_per_page: int = MAX_NEW_PER_PAGE) -> DataFrame:
    """CSV/ZIP links on catalogue pages of allowed hosts: first sighting wins, at most
    ``max_per_page`` new URLs per page, pages taken in catalogue order.

    ``links`` is the page-link table with its ``href_empty`` flag. The cap is exact: a URL cut from
    one page can still be taken from a later one. In each round every URL goes to the first page
    that has not turned it away, and every page keeps its first ones. What a page turns away it
    would never take later, so all pages are settled side by side.
    """
    pages = (catalog.where(allowed_host("url", host_suffix))
             .select(F.col("url").alias("src"), F.struct("line_no", "pos").alias("page_order")))
    cand = (links.where(~F.col("href_empty") & resource_format("url").isin(*RESOURCE_FORMATS))
            .join(pages, "src")
            .groupBy("page_order", "src", "url").agg(F.min(F.struct("pos", "title")).alias("l"))
            .select("page_order", "src", "url", F.col("l.pos").alias("pos"), F.col("l.title").alias("title")))
    checkpoint_root(spark)
    cand = cand.checkpoint()
    excluded = None
    while True:
        live = cand if excluded is None else cand.join(excluded, ["page_order", "url"], "left_anti")
        taken = (live.groupBy("url").agg(F.min(F.struct("page_order", "pos", "src", "title")).alias("t"))
                 .select("url", "t.*"))
        w = Window.partitionBy("page_order").orderBy("pos")
        numbered = taken.withColumn("n_new", F.row_number().over(w))
        cut = numbered.where(F.col("n_new") > max_per_page).select("page_order", "url").checkpoint()
        if cut.isEmpty():
            break
        excluded = cut if excluded is None else excluded.unionByName(cut)
    return taken.select("url", resource_format("url").alias("format"), "title",
                        F.lit("catalog_page").alias("source"), "src", "pos")


# --- crawl -------------------------------------------------------------------------------

def home_pages(pages: DataFrame) -> DataFrame:
    """Crawl starts: stored page URLs whose path is '/'."""
    return (pages.select("url").distinct().where(url_path("url") == "/")
            .select(F.col("url").alias("start_url"), url_host("url").alias("start_host")))


def followable(url_col: str = "url"):
    u = F.col(url_col)
    lower = F.lower(u)
    cond = F.lit(True)
    for p in NO_FOLLOW_PREFIXES:
        cond = cond & ~u.startswith(p)
    for s in NO_FOLLOW_SUFFIXES:
        cond = cond & ~lower.endswith(s)
    return cond


def _follow_edges(links: DataFrame) -> DataFrame:
    """Links a crawler may follow, with the host they lead to."""
    return (links.where(followable("url"))
            .select("src", "pos", "url", url_host("url").alias("dst_host")))


def crawl_reachable(spark: SparkSession, pages: DataFrame, links: DataFrame, starts: DataFrame | None = None,
                    max_pages: int = MAX_CRAWL_PAGES) -> DataFrame:
    """FIFO crawl from each start, same host only, at most ``max_pages`` visits per start.

    A level's URLs are visited in queue order: by the visit number of the page that first
    queued them, then link position. Failed or unstored URLs use a visit but add no links.
    Each level is checkpointed once, and levels are put together now and then. From each
    partition at most ``max_pages`` URLs of a start go to the task that numbers them.
    """
    checkpoint_root(spark)
    starts = starts if starts is not None else home_pages(pages)
    edges = _follow_edges(links).checkpoint()
    frontier = starts.select("start_url", "start_host", F.col("start_url").alias("url"),
                             F.lit(0).alias("depth"), F.lit(1).alias("visit_no")).checkpoint()
    levels = [frontier]
    depth = 0
    while True:
        depth += 1
        visited = _union(levels).select("start_url", "url")
        used = frontier.groupBy("start_url").agg(F.max("visit_no").alias("used"))
        nxt = (frontier.select("start_url", "start_host", F.col("url").alias("src"), F.col("visit_no").alias("pv"))
               .join(edges, "src")
               .where(F.col("dst_host") == F.col("start_host"))
               .join(visited, ["start_url", "url"], "left_anti")
               .groupBy("start_url", "start_host", "url").agg(F.min(F.struct("pv", "pos")).alias("q")))
        nxt = (first_queued(nxt, max_pages).join(used, "start_url")
               .withColumn("visit_no", (F.col("used") + F.col("n")).cast("int"))
               .where(F.col("visit_no") <= max_pages)
               .select("start_url", "start_host", "url", F.lit(depth).alias("depth"), "visit_no")).checkpoint()
        if nxt.isEmpty():
            break
        levels = _compacted([*levels, nxt])
        frontier = nxt
    return _union(levels).select("start_url", "url", F.col("depth").cast("int"), F.col("visit_no").cast("int"))


def first_queued(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` URLs of each start in the order of ``q``, numbered by ``n``."""
    place = F.row_number().over(Window.partitionBy("start_url").orderBy("q"))
    return found.withColumn("n", place).where(F.col("n") <= most)


def _compacted(levels: list[DataFrame], most: int = 8) -> list[DataFrame]:
    """The levels, put together into one when there are more than ``most``, so that deep crawls don't read ever more parts."""
    return levels if len(levels) <= most else [_union(levels).coalesce(levels[0].sparkSession.sparkContext.defaultParallelism).checkpoint()]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def link_depth(spark: SparkSession, pages: DataFrame, links: DataFrame,
               starts: DataFrame | None = None) -> DataFrame:
    """Shortest link distance from each start to every page it reaches (no budget)."""
    checkpoint_root(spark)
    starts = starts if starts is not None else home_pages(pages)
    edges = _follow_edges(links).select("src", "url", "dst_host").distinct().checkpoint()
    frontier = starts.select("start_url", "start_host", F.col("start_url").alias("url"),
                             F.lit(0).alias("depth")).checkpoint()
    levels = [frontier]
    depth = 0
    while True:
        depth += 1
        visited = _union(levels).select("start_url", "url")
        nxt = (frontier.select("start_url", "start_host", F.col("url").alias("src"))
               .join(edges, "src").where(F.col("dst_host") == F.col("start_host"))
               .select("start_url", "start_host", "url").distinct()
               .join(visited, ["start_url", "url"], "left_anti")
               .withColumn("depth", F.lit(depth))).checkpoint()
        if nxt.isEmpty():
            break
        levels = _compacted([*levels, nxt])
        frontier = nxt
    return _union(levels).select("start_url", "url", F.col("depth").cast("int"))


def unreachable_pages(pages: DataFrame, depths: DataFrame) -> DataFrame:
    """Stored pages on a host with a home page that no chain of links from it reaches."""
    latest = pages.groupBy("url").agg(F.max_by("http_status", "fetched_at").alias("http_status"))
    starts = home_pages(pages)
    on_started_host = latest.join(starts.select("start_host").distinct(),
                                  url_host("url") == F.col("start_host"), "left_semi")
    reached = depths.select("url").distinct()
    return on_started_host.join(reached, "url", "left_anti").select("url", "http_status")


def crawl_resources(visited: DataFrame, links: DataFrame) -> DataFrame:
    """CSV/ZIP links on visited pages, any host; per (start, url) the last sighting wins."""
    sightings = (visited.select("start_url", F.col("url").alias("src"), "visit_no")
                 .join(links.where(resource_format("url").isin(*RESOURCE_FORMATS)), "src"))
    last = sightings.groupBy("start_url", "url").agg(
        F.max_by(F.struct("src", "title", "pos", "visit_no"), F.struct("visit_no", "pos")).alias("s"))
    return last.select("start_url", "url", resource_format("url").alias("format"), F.col("s.title").alias("title"),
                       F.lit("crawl").alias("source"), F.col("s.src").alias("src"), F.col("s.pos").alias("pos"),
                       F.col("s.visit_no").alias("visit_no"))


def merge_resources(catalog: DataFrame, from_pages: DataFrame | None, crawled: DataFrame) -> DataFrame:
    """One row per URL from catalogue (or, without direct links, catalogue pages) and crawl.

    Later entries win: crawl over the first list, and within the crawl the greatest
    (start_url, visit_no, pos). Raises when nothing is found.
    """
    direct = catalog.where(F.col("format").isin(*RESOURCE_FORMATS))
    if not direct.isEmpty() or from_pages is None:
        first = direct.select("url", "source", F.lit("").alias("resource_title"), "format",
                              F.struct(F.lit(0).alias("list_no"), F.lit("").alias("start_url"),
                                       F.lit(0).alias("visit_no"), F.lit(0).alias("pos")).alias("rank"))
    else:
        first = from_pages.select("url", "source", F.col("title").alias("resource_title"), "format",
                                  F.struct(F.lit(0).alias("list_no"), F.lit("").alias("start_url"),
                                           F.lit(0).alias("visit_no"), F.lit(0).alias("pos")).alias("rank"))
    second = crawled.select("url", "source", F.col("title").alias("resource_title"), "format",
                            F.struct(F.lit(1).alias("list_no"), "start_url", "visit_no", "pos").alias("rank"))
    merged = (first.unionByName(second).groupBy("url")
              .agg(F.max_by(F.struct("source", "resource_title", "format"), "rank").alias("r"))
              .select("url", F.col("r.source").alias("source"), F.lit("").alias("dataset_title"),
                      F.col("r.resource_title").alias("resource_title"), F.col("r.format").alias("format")))
    if merged.isEmpty():
        raise ValueError("no CSV or ZIP resource found in catalogue, catalogue pages or crawl")
    return merged


# --- probes, names and landed files ------------------------------------------------------

def latest_probe(probes: DataFrame) -> DataFrame:
    """Latest HTTP probe per URL and the number of distinct probes."""
    distinct = probes.distinct()
    return (distinct.groupBy("url").agg(
        F.max_by(F.struct("checked_at", "http_status", "content_type", "content_length"), "checked_at").alias("p"),
        F.count("*").alias("n_probes"))
        .select("url", "p.*", "n_probes"))


def url_naming(urls: DataFrame) -> DataFrame:
    """Format, local file name and Parquet name of each distinct URL."""
    named = urls.select("url").distinct().withColumn("format", resource_format("url"))
    named = named.withColumn("file_name", file_name_for_url("url", F.col("format")))
    return named.withColumn("parquet_name", parquet_name_for("file_name"))


def local_path(url_col: str = "url", file_name_col: str = "file_name"):
    """Where a downloaded resource lands: ``landing/<host><folders>/<file name>``."""
    return F.concat(F.lit("landing/"), url_host(url_col), url_folder(url_col), F.lit("/"), F.col(file_name_col))


def broken_links(links: DataFrame, latest: DataFrame) -> DataFrame:
    """Links whose latest probe failed (status 0 or at least 400)."""
    bad = latest.where((F.col("http_status") == 0) | (F.col("http_status") >= 400)) \
        .select("url", "http_status", "checked_at")
    return links.join(bad, "url").select("src", "pos", "url", "title", "http_status", "checked_at")


def fingerprint(files: DataFrame) -> DataFrame:
    """Size in bytes and lower-case hex SHA-256 of each landed file."""
    return files.select("path", F.length("content").cast("bigint").alias("bytes"),
                        F.sha2("content", 256).alias("sha256"))


def duplicate_content(files: DataFrame) -> DataFrame:
    """Digests shared by two or more files, with their size and sorted paths."""
    fp = fingerprint(files)
    return (fp.groupBy("sha256").agg(F.count("*").alias("n_files"), F.max("bytes").alias("bytes"),
                                     F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("n_files") >= 2))


SKIP_DOWNLOAD_MISSING_NOTE = "skip-download activo y fichero inexistente en tmp-dir"


def refresh_plan(resources: DataFrame, latest: DataFrame, files: DataFrame, overwrite: bool = False,
                 ephemeral: bool = False, skip_download: bool = False) -> DataFrame:
    """Per resource: 'error', 'cached' or 'fetch', with the local path it lands at."""
    named = resources.select("url", "format").withColumn("file_name", file_name_for_url("url", F.col("format")))
    named = named.withColumn("local_path", local_path())
    status = latest.select(F.col("url").alias("__u"), F.col("http_status").alias("__s"))
    with_status = named.join(status, F.col("url") == F.col("__u"), "left") \
        .withColumn("http_status", F.coalesce(F.col("__s"), F.lit(0)))
    landed = files.select(F.col("path").alias("__p")).distinct()
    planned = with_status.join(landed.withColumn("__e", F.lit(True)), F.col("local_path") == F.col("__p"), "left")
    exists = F.coalesce(F.col("__e"), F.lit(False))
    http_error = F.col("http_status") >= 400
    if skip_download:
        action = (F.when(http_error, F.lit("error")).when(exists, F.lit("cached")).otherwise(F.lit("error")))
        note = (F.when(http_error, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
                .when(exists, F.lit("")).otherwise(F.lit(SKIP_DOWNLOAD_MISSING_NOTE)))
    else:
        refetch = F.lit(bool(overwrite or ephemeral))
        action = (F.when(http_error, F.lit("error")).when(~exists | refetch, F.lit("fetch"))
                  .otherwise(F.lit("cached")))
        note = F.when(http_error, F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))).otherwise(F.lit(""))
    return planned.select("url", "format", "http_status", "local_path", exists.alias("exists"),
                          action.alias("action"), note.alias("note"), "file_name")
