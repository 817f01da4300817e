"""Finding secrets, and telling live-looking ones from examples that everyone copies.

Patterns find candidates in whole texts. Each candidate's value is then counted over the whole
corpus by the repositories and owners that hold it: a value that several owners share is a copied
example, one that stays with its owner looks live.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import bound, stored


class Kind(NamedTuple):
    """``pattern`` finds candidates; their value, which ``group`` holds, needs ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Words that mix lower case, upper case and digits, as issued keys do. They only count where a single owner has them.
LOOSE = Kind("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}", 0, 24)
#: Owners that share a value from which it is an example.
SHARED = 3

FINDING = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def running(items: Column, begin: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each of ``items``, where ``step`` takes the state before it and the item; states are integers.

    Adding to one long array copies it every time, so short arrays are filled and then joined.
    """

    def cut(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(s["items"])), s["width"]), lambda i: F.slice(s["items"], i, s["width"]))

    def add(state: Column, item: Column) -> Column:
        return bound(step(state["at"], item), lambda at: F.struct(at.alias("at"), F.concat(state["out"], F.array(at)).alias("out")))

    def join(state: Column, block: Column) -> Column:
        filled = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast("array<int>").alias("out")), add)
        return bound(filled, lambda f: F.struct(f["at"].alias("at"), F.concat(state["out"], F.array(f["out"])).alias("out")))

    blocks = bound(items, lambda x: bound(F.struct(x.alias("items"), F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(x))).cast("int")).alias("width")), cut))
    return F.aggregate(blocks, F.struct(begin.cast("int").alias("at"), F.array().cast("array<array<int>>").alias("out")), join, lambda s: F.flatten(s["out"]))


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """The spans of ``kind`` in ``text``, in code points with the end exclusive, first to last.

    The text between matches and the matches themselves add up to each match's place.
    """
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("values"),
        F.transform(F.split(text, kind.pattern, -1), F.char_length).alias("gaps"))

    def place(parts: Column) -> Column:
        ends = running(parts, F.lit(0), lambda at, m: at + m["gaps"] + F.coalesce(F.char_length(m["matches"]), F.lit(0)))
        return bound(ends, lambda e: F.transform(parts, lambda m, i: F.struct(
            (F.get(e, i) - F.char_length(m["matches"])).alias("start"), F.lit(rank).alias("rank"), F.get(e, i).alias("end"),
            F.lit(kind.name).alias("kind"), m["values"].alias("value"))))

    # The last gap follows the last match and so has no value.
    spans = F.filter(bound(parts, place), lambda x: F.char_length(x["value"]) >= kind.least)
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast(FINDING))


def candidates(text: Column) -> Column:
    """All candidates of ``text`` by place, then by kind as listed; a loose one only where no other kind has found anything."""
    kinds = (*KINDS, LOOSE)
    found = F.sort_array(F.concat(*[spans_of(text, kind, rank) for rank, kind in enumerate(kinds)]))

    def sure(x: Column) -> Column:
        return x["rank"] < len(KINDS)

    def apart(spans: Column) -> Column:
        # How far the sure spans up to each one reach, and where the next sure one starts.
        reach = running(spans, F.lit(0), lambda at, x: F.when(sure(x), F.greatest(at, x["end"])).otherwise(at))
        following = F.reverse(running(F.reverse(spans), F.lit(2 ** 31 - 1), lambda at, x: F.when(sure(x), x["start"]).otherwise(at)))
        return bound(F.struct(reach.alias("reach"), following.alias("next")), lambda b: F.filter(
            spans, lambda x, i: sure(x) | ((F.get(b["reach"], i) <= x["start"]) & (F.get(b["next"], i) >= x["end"]))))

    return bound(found, lambda spans: F.when(F.exists(spans, sure) & F.exists(spans, lambda x: ~sure(x)), apart(spans)).otherwise(spans))


def value_owners(found: DataFrame) -> DataFrame:
    """(value_hash, owners, repositories) over all rows of (value_hash, owner, repository)."""
    return (found.distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``; secrets is an array by place of
    (start, end, kind, value_hash, owners, repositories, live).

    Every match of KINDS is listed, whatever its owners; ``live`` is set where fewer than SHARED
    owners have its value. Matches of LOOSE are listed only if live. Null texts hold nothing;
    null owners count as one owner. Each repeated row has its own result. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.monotonically_increasing_id().alias("row"),
                               F.transform(candidates(text), lambda x: F.struct(
                                   x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"),
                                   F.sha2(x["value"], 256).alias("value_hash"))).alias("found")), "candidates")
    each = found.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("x"))
    owners = value_owners(each.select("x.value_hash", "owner", "repository"))
    known = (each.select("row", "x", "x.value_hash").join(owners, "value_hash")
             .withColumn("live", F.col("owners") < SHARED)
             .where(F.col("live") | (F.col("x.kind") != LOOSE.name))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("x.start", "x.rank", "x.end", "x.kind", "value_hash", "owners", "repositories", "live"))).alias("s")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value_hash:string,owners:bigint,repositories:bigint,live:boolean>>")
    listed = F.transform("s", lambda x: F.struct(*[x[c].alias(c) for c in ("start", "end", "kind", "value_hash", "owners", "repositories", "live")]))
    return found.select("row", "doc_id").join(known, "row", "left").select("doc_id", F.coalesce(listed, none).alias("secrets"))


def mask_live(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with the value of every live secret overwritten by asterisks; copied examples and all other text stay."""
    live = (scan_secrets(docs, owner, repository).select("doc_id", F.explode("secrets").alias("s")).where("s.live")
            .groupBy("doc_id").agg(F.collect_set("s.value_hash").alias("live_values")))
    spans = F.filter(candidates(F.col("d.text")), lambda x: F.array_contains("l.live_values", F.sha2(x["value"], 256)))
    # Each value ends its span, and asterisks keep every later place where it was.
    masked = F.aggregate(spans, F.col("d.text"), lambda text, x: F.overlay(
        text, F.repeat(F.lit("*"), F.char_length(x["value"])), x["end"] - F.char_length(x["value"]) + 1, F.char_length(x["value"])))
    joined = docs.alias("d").join(live.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")), "left")
    return joined.select(*[
        F.when(F.col("l.live_values").isNotNull(), masked).otherwise(F.col("d.text")).alias("text")
        if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
