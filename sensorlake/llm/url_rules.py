"""Allowing and blocking pages by host and path, the longest fitting rule deciding.

Rules form a trie: first the host's labels from the last to the first, then the path's
segments. One walk along a URL's labels and segments passes every rule that fits it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules a trie may hold; it is sent whole to every executor.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class Node:
    """A place in the trie: next labels or segments, and the rules that end within a segment here.

    ``ends`` has those rules by the start of the segment they ask for, of at most ``reach`` characters.
    """

    __slots__ = ("hosts", "segments", "ends", "reach")

    def __init__(self) -> None:
        self.hosts: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.ends: dict[str, Rule] = {}
        self.reach = -1


def build_trie(rules: Sequence[Rule]) -> Node:
    """The trie of ``rules``; of two rules for the same host and path the later one counts."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every executor")
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.hosts.setdefault(label, Node())
        *whole, rest = rule.path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.ends[rest] = rule
        node.reach = max(node.reach, len(rest))
    return root


def longest_rule(root: Node, host: str, path: str) -> Rule | None:
    """The rule with the longest host, then the longest path, that fits; None if none does."""
    best, node = None, root
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        at = node
        for segment in segments:
            for n in range(min(at.reach, len(segment)), -1, -1):
                if segment[:n] in at.ends:
                    best = at.ends[segment[:n]]
                    break
            at = at.segments.get(segment)
            if at is None:
                break
    return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of ``url``; both empty for null or a text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = min((rest.partition(mark)[0] for mark in "?#"), key=len)
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rule`` is the deciding rule's host and path, null where none fits; then ``default`` is
    the verdict. A longer host outranks a longer path. Null and malformed URLs have an empty
    host and path, which no rule fits. Other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule = longest_rule(trie.value, host, path)
                rows.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else default))
            columns = [pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * 4
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
