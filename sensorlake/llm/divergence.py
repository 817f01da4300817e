"""How the words of each source differ from those of its language and of the other sources.

Texts are cut at white space, and the chunks of each document are counted. A chunk such as
``word's`` is then looked at once, however many documents hold it, to find the terms in it;
joined back, these give the number of documents and of occurrences for every term.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import stored

#: A term is a run of ASCII letters and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Characters that no term holds, trimmed from both ends of a chunk.
OUTER = "".join(chr(c) for c in range(128) if not chr(c).isalpha())
#: Bytes of text that are counted at once, and of a chunk that is still looked up rather than cut where it stands.
BLOCK, LONG = 2 ** 25, 64

COUNTS = "lang string, source string, chunk string, n long, docs long, rows array<long>"


def blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``size`` bytes of text."""
    held, n = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = min(batch.num_rows, int(np.searchsorted(ends, before + size - n)) + 1)
            held.append(batch.slice(start, end - start))
            n, start = n + int(ends[end - 1] - before), end
            if n >= size:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def chunks_of(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(place in ``text``, chunk) for all runs of characters between white space, in lower case; long ones as the terms in them."""
    cut = pc.ascii_split_whitespace(pc.ascii_lower(text))
    place, chunk = pc.list_parent_indices(cut).to_numpy(), pc.ascii_trim(cut.flatten(), characters=OUTER)
    size = pc.binary_length(chunk).to_numpy()
    long = np.flatnonzero(size > LONG)
    terms = [(place[i], term) for i in long for term in re.findall(TERM, chunk[i].as_py())]
    short = np.flatnonzero((size > 0) & (size <= LONG))
    return (np.r_[place[short], np.array([i for i, _ in terms], np.int64)].astype(np.int64),
            pa.concat_arrays([chunk.take(pa.array(short)), pa.array([term for _, term in terms], chunk.type)]))


def count_chunks(docs: DataFrame, least: int) -> DataFrame:
    """(lang, source, chunk, n, docs, rows), added up per block: occurrences, documents and, if fewer than ``least``, which."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, BLOCK):
            place, chunk = chunks_of(table["text"].combine_chunks())
            if not len(place):
                continue
            names = pc.binary_join_element_wise(table["lang"], table["source"], "\0").combine_chunks().dictionary_encode()
            group, first = names.indices.to_numpy().astype(np.int64), np.unique(names.indices.to_numpy(), return_index=True)[1]
            coded = chunk.dictionary_encode()
            kinds = len(coded.dictionary)
            found, n = np.unique(place * kinds + coded.indices.to_numpy(), return_counts=True)  # once a document and chunk
            place, code = found // kinds, found % kinds
            key = group[place] * kinds + code
            order = np.argsort(key, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
            at, size = order[starts], np.diff(np.r_[starts, len(order)])
            listed = np.where(size < least, size, 0)
            rows = table["row"].to_numpy()[place[order]][np.repeat(size < least, size)]
            where = pa.array(first[group[place[at]]])
            yield pa.RecordBatch.from_arrays([
                table["lang"].combine_chunks().take(where), table["source"].combine_chunks().take(where), coded.dictionary.take(pa.array(code[at])),
                pa.array(np.add.reduceat(n[order], starts)), pa.array(size),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(listed)].astype(np.int32)), pa.array(rows))],
                ["lang", "source", "chunk", "n", "docs", "rows"])

    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(count, COUNTS)


def frequent_terms(counts: DataFrame, chunks: DataFrame, terms: DataFrame, least: int) -> DataFrame:
    """(lang, term) for the terms in at least ``least`` documents of the language.

    Documents of different sources, or with one and the same chunk, can be told apart without
    looking at them. That settles nearly all terms; only for the rest are documents compared.
    """
    bounds = terms.groupBy("lang", "term").agg(F.sum("docs_least").alias("low"), F.sum("docs_most").alias("high")).where(F.col("high") >= least)
    unsure = bounds.where(F.col("low") < least).select("lang", "term")
    # Stored, so that Spark knows its size and needn't shuffle all counts to join a small table.
    where = stored(chunks.select("chunk", F.explode(F.array_distinct("terms")).alias("term")).join(unsure, "term"), "unsure")
    counted = (counts.where(F.size("rows") > 0).select("lang", "chunk", "rows").join(where, ["lang", "chunk"])
               .select("lang", "term", F.explode("rows").alias("row")).distinct().groupBy("lang", "term").count().where(F.col("count") >= least))
    return bounds.where(F.col("low") >= least).select("lang", "term").union(counted.select("lang", "term"))


def share(n: Column, total: Column, kinds: Column) -> Column:
    """A smoothed share in billionths, plus one: exact for any count."""
    top = (n + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", top, F.greatest(F.lit(1).cast("long"), total + 2 * kinds).cast("decimal(20,0)")) + 1


def apart(p: Column, q: Column) -> Column:
    """How far two shares lie apart: the square of their difference by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(groups: DataFrame, found: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each two sources of a language lie apart over all its terms.

    ``groups`` has lang, source, kinds and none (the share of a term that the source lacks),
    ``found`` has lang, source, term and p for the terms it has. Sources are listed here, as the
    result has a row for each two of them anyway.
    """
    sources: dict[str, list] = {}
    for row in groups.select("lang", "source", "none").orderBy("lang", "source").collect():
        sources.setdefault(row["lang"], []).append((row["source"], row["none"]))

    def compare(batches) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs, shares = np.array(batch.column("lang").to_pylist(), object), batch.column("shares").to_pylist()
            for lang in set(langs.tolist()):
                here = np.flatnonzero(langs == lang)
                place = {source: i for i, (source, _) in enumerate(sources[lang])}
                p = np.tile(np.array([none for _, none in sources[lang]], np.int64), (len(here), 1))
                for line, at in zip(p, here):
                    for x in shares[at]:
                        line[place[x["source"]]] = x["p"]
                total = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
                for i in range(len(place)):
                    one, others = p[:, i:i + 1], p
                    total[i] += ((one - others) ** 2 // (one + others)).sum(axis=0)
        for lang, total in sums.items():
            names = [source for source, _ in sources[lang]]
            for i, source in enumerate(names):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [source] * len(names), "item": names, "value": total[i]})

    schema = "lang string, source string, item string, value long"
    summed = found.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("shares")).select("lang", "shares").mapInArrow(compare, schema)
    # Every pair has a row, also in languages without frequent terms.
    pairs = groups.alias("a").join(groups.alias("b"), F.col("a.lang") == F.col("b.lang")).select(
        "a.lang", "a.source", F.col("b.source").alias("item"), F.lit(0).cast("long").alias("value"))
    return summed.union(pairs).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source within every language of ``docs`` (text, lang, source).

    Rows with part ``pair`` say how far the source lies from each other source of the language,
    over all terms in at least ``least`` of the language's documents. Rows with part ``term`` give
    the ``top`` terms that most set the source apart from its language. Ranks count from 1, the
    greatest value first, then by item.

    Null text, lang and source count as empty strings. Every row is a document, repeated ones too.
    A language without frequent terms has pairs of value 0 and no terms; an empty table gives an
    empty result. Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(count_chunks(docs, least), "chunks")
    chunks = stored(counts.select("chunk").distinct().select("chunk", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0)).alias("terms")), "terms-of-chunks")
    # Rows are few per chunk, as tasks add up first. So one shuffle by chunk serves the totals and the join, and a task's share of the chunks is small.
    totals = counts.drop("rows").repartition("chunk").groupBy("chunk", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(totals.join(chunks.hint("shuffle_hash"), "chunk").select("lang", "source", "n", "docs", F.explode("terms").alias("term")).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.max("docs").alias("docs_least"), F.sum("docs").alias("docs_most")), "terms")
    kept = stored(terms.select("lang", "source", "term", "n").join(frequent_terms(counts, chunks, terms, least), ["lang", "term"]), "kept")

    overall = kept.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = overall.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0, ["kinds", "lang_total", "total"])
              .withColumn("none", share(F.lit(0).cast("long"), F.col("total"), F.col("kinds"))))
    found = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kinds")))
    usual = overall.join(langs, "lang").select("lang", "term", share(F.col("n"), F.col("lang_total"), F.col("kinds")).alias("q"))
    typical = found.select("lang", "source", "term", "p").join(usual, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), apart(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        compare_sources(groups, found.select("lang", "source", "term", "p")).withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")),
        typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")
