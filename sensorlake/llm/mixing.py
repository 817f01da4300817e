"""Mixing sources to target weights, in exact quotas and with the same result on every run.

Every source is cut into blocks of documents by a hash. The target says how many times all
of a source is taken and which of its blocks are taken once more. A tree of multivariate
hypergeometric splits then deals all copies of all blocks out among output shards: each split
halves a node's quotas as drawing blocks without replacement would, so the shards' quotas
always add up to what is taken. Each shard takes its own stretch of a source's copies, which
stand in a permuted order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import WORD, bound, stored

#: Blocks of each source; a block is about a thousandth of its source, whatever its size.
BLOCKS = 1024
#: Sources whose quotas are split together; more sources are split in groups of so many, each in its own task.
TOGETHER = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn. They share ``share`` of
    all sizes by weight; a target stops at ``most`` times its source, and the excess is
    shared by weight among the rest until none is above.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (order - 1) % len(weights) + 1).cast("double"))
    # The sources that reach their limit are those with the least limit for their weight. A level
    # under which every remaining source stays is fixed by what those before it leave over.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spare = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = spare / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    limit = most * F.col("source_size")
    levels = weighed.withColumn("place", F.row_number().over(by_limit)).withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= limit)
    rest = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.when(F.col("full"), limit).otherwise(rest * F.col("weight")).alias("target"))


def chance(*parts: Column) -> Column:
    """A number from 0 up to 1 that is fixed by ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def split_quotas(quotas: Column, node: Column, seed: int) -> Column:
    """Blocks of each source that go to the left half of a node with ``quotas``.

    Draws half of the node's blocks without replacement: block after block goes left with the
    chance of places still open there over blocks still to come.
    """
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    state = F.struct(F.ceil(total / 2).cast("long").alias("open"), total.alias("coming"), F.array().cast("array<bigint>").alias("left"))

    def source(at: Column, quota: Column) -> Column:
        begin = F.struct(at["open"].alias("open"), at["coming"].alias("coming"))
        blocks = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
        end = F.aggregate(blocks, begin, lambda s, i: F.struct(
            (s["open"] - (chance(F.lit(seed), node, s["coming"]) * s["coming"] < s["open"]).cast("long")).alias("open"),
            (s["coming"] - 1).alias("coming")))
        return bound(end, lambda e: F.struct(
            e["open"].alias("open"), e["coming"].alias("coming"), F.concat(at["left"], F.array(at["open"] - e["open"])).alias("left")))

    return F.aggregate(quotas, state, source, lambda s: s["left"])


def shard_quotas(taken: DataFrame, levels: int, seed: int) -> DataFrame:
    """(source, shard, upto, quotas): each of the 2 ** ``levels`` shards' share of (source, taken), added up over the shards in ``upto``."""
    last = F.col("source").isNull()
    grouped = taken.withColumn("part", F.floor((F.row_number().over(Window.orderBy(last, "source")) - 1) / TOGETHER))
    nodes = grouped.groupBy("part").agg(F.sort_array(F.collect_list(F.struct(last.alias("last"), "source", "taken"))).alias("s")).select(
        F.col("s.source").alias("sources"), F.col("s.taken").alias("quotas"), F.col("part").alias("node"))
    for _ in range(levels):
        nodes = nodes.withColumn("left", split_quotas(F.col("quotas"), F.col("node"), seed)).select("sources", F.explode(F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("left").alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), F.zip_with("quotas", "left", lambda q, l: q - l).alias("quotas")))).alias("n")
        ).select("sources", "n.node", "n.quotas")
    each = nodes.select(F.pmod("node", F.lit(1 << levels)).alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("q")).select("shard", "q.sources", "q.quotas")
    upto = F.sum("quotas").over(Window.partitionBy("sources").orderBy("shard"))
    return each.select(F.col("sources").alias("source"), "shard", upto.alias("upto"), "quotas")


def drawn_blocks(blocks: Column, need: Column) -> Column:
    """Numbers of those of ``blocks`` (structs with mix_block and words) that together give about ``need`` words.

    In the order given, each block is drawn that fits what is still needed. The smallest of the
    others follows if it brings the sum nearer, so a source of few or uneven documents comes close too.
    """
    begin = F.struct(need.cast("double").alias("need"), F.array().cast("array<bigint>").alias("drawn"))

    def add(state: Column, block: Column) -> Column:
        fits = (state["need"] > 0) & (block["words"] <= state["need"])
        return F.struct((state["need"] - F.when(fits, block["words"]).otherwise(0)).alias("need"),
                        F.when(fits, F.concat(state["drawn"], F.array(block["mix_block"]))).otherwise(state["drawn"]).alias("drawn"))

    def complete(state: Column) -> Column:
        others = F.filter(blocks, lambda b: ~F.array_contains(state["drawn"], b["mix_block"]))
        least = F.array_min(F.transform(others, lambda b: F.struct(b["words"].alias("words"), b["mix_block"].alias("mix_block"))))
        return F.when(least["words"] / 2 < state["need"], F.concat(state["drawn"], F.array(least["mix_block"]))).otherwise(state["drawn"])

    return F.aggregate(blocks, begin, add, complete)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             shard_levels: int = 4, seed: int = 7) -> DataFrame:
    """``docs`` with how often the mix takes each row: columns mix_size, mix_source_size, mix_target,
    mix_copies and mix_shards are added.

    ``mix_size`` counts the words of ``text`` (null: 0), ``mix_source_size`` those of the row's
    ``source``, and ``mix_target`` is the words the source should give (see ``source_targets``).
    ``mix_copies`` runs from 0 to ``most`` rounded up; rows of equal doc_id and source share it.
    ``mix_shards`` has the output shard of each copy. Null sources form one source, and null doc_ids one document. Sources without words are not
    taken. An empty table gives an empty result. Columns of ``docs`` that begin with ``mix_`` are left out.
    """
    own = [c for c in docs.columns if not c.startswith("mix_")]
    sized = docs.select(*[F.col(f"`{c}`") for c in own], F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("mix_size"),
                        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).alias("mix_block"))
    blocks = stored(sized.groupBy("source", "mix_block").agg(F.sum("mix_size").alias("words")), "blocks")
    place = F.xxhash64(F.lit(seed), "source", "mix_block").alias("place")
    listed = blocks.groupBy("source").agg(F.sum("words").alias("source_size"), F.sort_array(F.collect_list(F.struct(place, "mix_block", "words"))).alias("blocks"))
    targets = source_targets(listed.select("source", "source_size"), weights, share, most)

    whole = F.coalesce(F.floor(F.try_divide("target", F.col("t.source_size").cast("double"))), F.lit(0)).cast("long")
    chosen = (listed.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
              .select("l.source", "blocks", "t.source_size", "target", whole.alias("whole"))
              .withColumn("order", drawn_blocks(F.col("blocks"), F.col("target") - F.col("whole") * F.col("source_size"))))
    # All blocks stand in line once for each whole copy; those drawn once more follow.
    line = F.col("whole") * F.size("blocks")
    quotas = shard_quotas(chosen.select("source", (line + F.size("order")).alias("taken")), shard_levels, seed)
    stretch = quotas.groupBy("source").agg(F.sort_array(F.collect_list("upto")).alias("uptos"))
    # A rank of 0 says that the block isn't drawn once more.
    ranked = chosen.select("source", "source_size", "target", "whole", F.size("blocks").alias("n"), line.alias("line"), F.inline(F.transform("blocks", lambda b, i: F.struct(
        b["mix_block"].alias("mix_block"), i.alias("at"), F.array_position("order", b["mix_block"]).alias("rank")))))
    copies = F.when(F.col("whole") > 0, F.transform(F.sequence(F.lit(1).cast("long"), "whole"), lambda c: (c - 1) * F.col("n") + F.col("at") + 1)).otherwise(F.array().cast("array<bigint>"))
    places = F.concat(copies, F.when(F.col("rank") > 0, F.array(F.col("line") + F.col("rank"))).otherwise(F.array().cast("array<bigint>")))
    planned = (ranked.alias("r").join(stretch.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
               .select("r.source", "mix_block", "source_size", "target",
                       F.transform(places, lambda place: F.size(F.filter("uptos", lambda upto: upto < place))).alias("shards")))
    p = stored(planned, "mix").alias("p")
    return (sized.alias("d").join(p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.mix_block") == F.col("p.mix_block")))
            .select(*[F.col(f"d.`{c}`") for c in own], "mix_size", F.col("p.source_size").alias("mix_source_size"),
                    F.col("p.target").alias("mix_target"), F.size("p.shards").cast("long").alias("mix_copies"), F.col("p.shards").alias("mix_shards")))


def mix(docs: DataFrame, seed: int = 7, **settings) -> DataFrame:
    """The mixed documents: each row of ``docs``, with all its columns, as often as ``plan_mix`` takes it, shards apart and shuffled within."""
    # Rows travel as one value, so that no column of theirs meets one of the plan's.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", "text")
    copies = plan_mix(rows, seed=seed, **settings).select("row", "doc_id", "text", F.posexplode("mix_shards").alias("copy", "shard"))
    placed = copies.select("row", "shard", F.xxhash64(F.lit(seed), "doc_id", "text", "copy").alias("place"))
    # A shard is spread over a few times as many pieces as it could have partitions, so that they fill evenly.
    pieces = max(64, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) >> settings.get("shard_levels", 4))
    return placed.repartition("shard", F.pmod("place", F.lit(pieces))).sortWithinPartitions("shard", "place").select("row.*")
