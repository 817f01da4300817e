"""Stored portal pages and the hyperlinks they hold.

A page is fetched one or more times; only its latest fetch counts. Links are pulled out of
qualifying pages (status below 400, an HTML content type, a body) on the executors with
the standard library's ``html.parser`` inside ``mapInArrow``: one pass per page. Only the
links are shuffled to find those of latest fetches, never the pages. Resolution of relative references follows RFC 3986 via
``urllib.parse.urljoin``; fragments are kept.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINK_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("href_empty", T.BooleanType()),
])


class _AnchorCollector(HTMLParser):
    """Collects (href, text) of every <a> that has an href attribute, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[list] = []   # [href, text parts]
        self.open: list[int] = []       # indexes of anchors not yet closed

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        hrefs = [v for k, v in attrs if k == "href"]
        if hrefs:
            self.anchors.append([hrefs[0] or "", []])
            self.open.append(len(self.anchors) - 1)
        elif tag == "a":
            self.open.append(None)

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            hrefs = [v for k, v in attrs if k == "href"]
            if hrefs:
                self.anchors.append([hrefs[0] or "", []])

    def handle_endtag(self, tag):
        if tag == "a" and self.open:
            self.open.pop()

    def handle_data(self, data):
        for i in self.open:
            if i is not None:
                self.anchors[i][1].append(data)


def extract_links(src: str, html: str) -> list[tuple[int, str, str, bool]]:
    """(pos, absolute url, trimmed text, href was empty) of every <a href> in the page."""
    parser = _AnchorCollector()
    try:
        parser.feed(html)
        parser.close()
    except Exception:  # a page the parser cannot finish keeps the links found so far
        pass
    out = []
    for pos, (href, parts) in enumerate(parser.anchors, 1):
        href = href.strip()
        try:
            url = urljoin(src, href) if href else src
        except ValueError:  # no address, such as http://[x; the page's other links stay
            continue
        out.append((pos, url, "".join(parts).strip(), href == ""))
    return out


def _links_batches(batches):
    arrow_schema = pa.schema([("src", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("pos", pa.int32()), ("url", pa.string()),
                              ("title", pa.string()), ("href_empty", pa.bool_())])
    for batch in batches:
        out = {"src": [], "fetched_at": [], "pos": [], "url": [], "title": [], "href_empty": []}
        for src, fetched_at, html in zip(*(batch.column(c).to_pylist() for c in ("url", "fetched_at", "html"))):
            for pos, url, title, empty in extract_links(src, html or ""):
                out["src"].append(src)
                out["fetched_at"].append(fetched_at)
                out["pos"].append(pos)
                out["url"].append(url)
                out["title"].append(title)
                out["href_empty"].append(empty)
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)


def page_links(pages: DataFrame, keep_empty_flag: bool = False) -> DataFrame:
    """Every <a href> of the pages whose latest fetch succeeded and holds HTML: ``src, pos, url, title``."""
    fetches = pages.where((F.col("http_status") < 400) & F.col("content_type").contains("text/html") & F.col("html").isNotNull())
    found = fetches.select("url", F.col("fetched_at").cast("timestamp"), "html").mapInArrow(_links_batches, LINK_SCHEMA)
    latest = pages.groupBy(F.col("url").alias("src")).agg(F.max("fetched_at").cast("timestamp").alias("fetched_at"))
    # Fetches of a page at one time are copies, whose links count once.
    links = found.join(latest, ["src", "fetched_at"], "left_semi").dropDuplicates(["src", "fetched_at", "pos"]).drop("fetched_at")
    return links if keep_empty_flag else links.drop("href_empty")
