"""Plain-Python statements of what some jobs return, used as test oracles.

They follow the written rules directly, row by row, with none of the library's code.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.dom.minidom
from collections import deque
from urllib.parse import urljoin

import duckdb
import pyarrow.parquet as pq

FIELDS = ("fecha_hora", "idelem", "descripcion", "accesoAsociado", "intensidad", "ocupacion", "carga",
          "nivelServicio", "intensidadSat", "velocidad", "error", "subarea", "st_x", "st_y")
TEXT = {"descripcion", "accesoAsociado", "error", "subarea"}
WS = " \t\n\r\f\v"
NUM = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
KEY = re.compile(r"[+-]?(\d+)(\.0*)?")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?")


def _number(text):
    if text is None:
        return None
    t = text.strip(WS)
    return float(t) if NUM.fullmatch(t) else None


def _key(text):
    if text is None:
        return None
    t = text.strip(WS)
    m = KEY.fullmatch(t)
    return int(t.split(".")[0]) if m else None


def _time(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not ISO.fullmatch(t):
        return None
    try:
        value = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _child_text(pm, name):
    for node in pm.childNodes:
        if node.nodeType == node.ELEMENT_NODE and node.tagName == name:
            return "".join(c.data for c in node.childNodes if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE))
    return None


def parse_snapshot(path, content):
    """(parsed, readings) of one landed snapshot."""
    try:
        doc = xml.dom.minidom.parseString(content)
    except Exception:
        return False, []
    rows = []
    for pos, pm in enumerate(doc.getElementsByTagName("pm"), 1):
        raw = {f: _child_text(pm, f) for f in FIELDS}
        row = {"snapshot_path": path, "pm_pos": pos, "fecha_hora": _time(raw["fecha_hora"]),
               "idelem": _key(raw["idelem"])}
        for f in FIELDS[2:]:
            if f in TEXT:
                row[f] = (raw[f] or "").strip(WS)
            elif f in ("st_x", "st_y"):
                row[f] = _number(None if raw[f] is None else raw[f].replace(",", "."))
            else:
                row[f] = _number(raw[f])
        rows.append(row)
    return True, rows


def snapshot_tables(folder):
    """(files, readings) lists of dicts for every landed snapshot in the folder."""
    table = pq.read_table(f"{folder}/snapshot_docs.parquet").to_pylist()
    files, readings = [], []
    for doc in table:
        parsed, rows = parse_snapshot(doc["path"], doc["content"])
        mtime = doc["modificationTime"]
        if mtime.tzinfo is not None:
            mtime = mtime.astimezone(dt.timezone.utc).replace(tzinfo=None)
        files.append({"path": doc["path"], "modificationTime": mtime, "parsed": parsed, "n_pm": len(rows)})
        readings.extend(rows)
    return files, readings


def readings_connection(folder):
    """DuckDB with snapshot_readings and snapshot_files from the plain parse, plus the landed tables."""
    import pandas as pd
    files, readings = snapshot_tables(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cols = ["snapshot_path", "pm_pos", *FIELDS]
    rdf = pd.DataFrame(readings, columns=cols)
    rdf["idelem"] = rdf["idelem"].astype("Int64")
    rdf["pm_pos"] = rdf["pm_pos"].astype("int32")
    fdf = pd.DataFrame(files, columns=["path", "modificationTime", "parsed", "n_pm"])
    con.register("_r", rdf)
    con.register("_f", fdf)
    con.execute("CREATE TABLE snapshot_readings AS SELECT snapshot_path, pm_pos, CAST(fecha_hora AS TIMESTAMP) AS "
                "fecha_hora, idelem, descripcion, accesoAsociado, intensidad, ocupacion, carga, nivelServicio, "
                "intensidadSat, velocidad, error, subarea, st_x, st_y FROM _r")
    con.execute("CREATE TABLE snapshot_files AS SELECT * FROM _f")
    for t in ("measuring_points", "traffic_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


# --- links and crawl ---------------------------------------------------------------------

class _Anchors:
    """Anchor extraction with the standard library's parser, written independently."""

    def __init__(self):
        from html.parser import HTMLParser

        outer = self

        class P(HTMLParser):
            def handle_starttag(self, tag, attrs):
                if tag == "a" and any(k == "href" for k, _ in attrs):
                    href = next(v for k, v in attrs if k == "href") or ""
                    outer.found.append([href, []])
                    outer.stack.append(len(outer.found) - 1)

            def handle_endtag(self, tag):
                if tag == "a" and outer.stack:
                    outer.stack.pop()

            def handle_data(self, data):
                for i in outer.stack:
                    outer.found[i][1].append(data)

        self.found, self.stack, self.parser = [], [], P(convert_charrefs=True)


def links_of(src, html):
    a = _Anchors()
    a.parser.feed(html)
    a.parser.close()
    out = []
    for pos, (href, text) in enumerate(a.found, 1):
        h = href.strip()
        out.append((src, pos, urljoin(src, h) if h else src, "".join(text).strip()))
    return out


def qualifying_pages(pages):
    latest = {}
    for p in pages:
        cur = latest.get(p["url"])
        if cur is None or p["fetched_at"] > cur["fetched_at"]:
            latest[p["url"]] = p
    return {u: p for u, p in latest.items()
            if p["http_status"] < 400 and "text/html" in (p["content_type"] or "") and p["html"] is not None}


def host_of(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", url)
    return m.group(1) if m else ""


def path_of(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", url)
    return m.group(1) if m else ""


def followable(url):
    low = url.lower()
    return not (url.startswith("mailto:") or url.startswith("javascript:")
                or low.endswith((".csv", ".zip", ".pdf", ".json", ".xml")))


def queue_walk(start, links_by_page, max_pages=2000):
    """The converter's FIFO crawl: [(url, depth, visit_no)]."""
    queue, visited, out = deque([(start, 0)]), set(), []
    host = host_of(start)
    while queue and len(out) < max_pages:
        url, depth = queue.popleft()
        if url in visited:
            continue
        visited.add(url)
        out.append((url, depth, len(out) + 1))
        for _, _, dst, _ in links_by_page.get(url, []):
            if host_of(dst) == host and followable(dst) and dst not in visited:
                queue.append((dst, depth + 1))
    return out
