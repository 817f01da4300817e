"""Fingerprints of texts from the words that follow common ones.

Running prose is full of common words, while menus, tables and notices hardly have any. Each
common word of a text anchors a chain of the next few other words. The set of a text's chains is
its fingerprint, and two texts are as alike as the share of chains that they have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import bound

#: Frequent function words of English, French, German and Spanish, the anchors of chains.
COMMON = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "fr": "le la les un une des du et est en que qui dans pour pas sur au aux ce il elle je vous nous par plus avec ne se sont",
    "de": "der die das und ist ein eine den dem des zu von mit sich auf für nicht im auch es an als aus er sie wird bei wie nach",
    "es": "el los las una y en que del por con para no su al lo como más pero sus es son fue ha se o este sí porque esta entre",
}
#: Words that a chain holds besides its anchor.
CHAIN = 2
#: One in so many of all other words is an anchor as well, so that lists and other languages have some.
RARE = 8


def chains(words: Column, anchors: list[str]) -> Column:
    """A number for each anchor of ``words`` that CHAIN other words follow, with or without anchors in between."""
    def anchor(word):
        return word.isin(anchors) | (F.pmod(F.hash(word), F.lit(RARE)) == 0)

    split = F.struct(
        F.filter(F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda x: anchor(x["word"])).alias("anchors"),
        F.filter(words, lambda word: ~anchor(word)).alias("others"))
    # Before the anchor numbered n, at place p, stand p - n other words.
    return bound(split, lambda s: bound(F.size(s["others"]), lambda size: F.transform(
        F.filter(s["anchors"], lambda x, n: x["at"] - n + CHAIN <= size),
        lambda x, n: F.hash(x["word"], F.slice(s["others"], x["at"] - n + 1, CHAIN)))))


def runs(words: Column) -> Column:
    """A number for each run of CHAIN + 1 words; fewer words make one run."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - CHAIN)), lambda at: F.hash(F.slice(words, at, CHAIN + 1)))


def fingerprint(text: Column, anchors: list[str] | None = None) -> Column:
    """The sorted set of ``text``'s chains, as integers.

    Words are runs of letters and digits in lower case. A text too short for a chain counts its
    runs of words instead, and one without words counts as a whole. Only null and empty texts have
    an empty set.
    """
    anchors = anchors or sorted({word for words in COMMON.values() for word in words.split()})
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    whole = F.when(text == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    found = bound(words, lambda w: bound(chains(w, anchors), lambda c: F.when(F.size(c) > 0, c).when(F.size(w) > 0, runs(w)).otherwise(whole)))
    return F.sort_array(F.array_distinct(found))


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """The share of chains that two fingerprints have in common (Jaccard), from 0 to 1; two empty ones are alike.

    Fingerprints whose lengths alone keep them below ``least`` count as 0 without a comparison.
    """
    short, long = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    return (F.when(one == other, 1.0).when((short == 0) | (short < least * long), 0.0)
            .otherwise(bound(F.size(F.array_intersect(one, other)), lambda both: both / (short + long - both))))


def compare_versions(texts: DataFrame, others: list[str], least: float = 0.0) -> DataFrame:
    """``texts`` with the fingerprint of column text and of each column in ``others``, and the likeness of those to it.

    The new columns are fingerprint, and <other>_fingerprint and near_<other> for each other
    column. Every row has its own result, repeated ones too; null texts count as empty. Columns
    of ``texts`` that bear one of the new names are replaced.
    """
    named = {"fingerprint": fingerprint(F.col("text")), **{f"{name}_fingerprint": fingerprint(F.col(name)) for name in others}}
    # Each set is worked out in its own step, as several columns refer to it.
    found = texts.withColumns(named)
    return found.withColumns({f"near_{name}": likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint"), least) for name in others})
