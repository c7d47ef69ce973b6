"""Mix sources to target weights by fitting each source's word budget.

Documents are counted by exact length. A source first takes every document as often as its
budget covers in full; the rest of the budget is a bounded knapsack over the length counts,
solved by dynamic programming, which says how many documents of each length to take once
more. Seeded hashes then name those documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.text import row_key, word_count
from quaylake.sources.tables import read_table
from quaylake.workspace import materialize

#: Hash slots that split the documents of one source and length, so that choosing among them is never one task's work.
SLOTS = 1024
#: Words of a source that a subset sum may have to fill; its table takes so many bits for each length.
MOST_RESERVE = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, a missing source last, take the weights in turn. Together they
    get ``share`` times all words by weight. No target exceeds ``most`` times its source; what
    that cuts off goes to the others by weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sums.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in order of cap / weight: level is what one unit of weight gets once all earlier ones are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = weighed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(reached * F.col("weight"), F.col("cap"))).alias("target"))


def fit_budget(budget: int, lengths: Sequence[int], counts: Sequence[int]) -> list[int]:
    """How many documents of each length to take so that their words come closest to ``budget`` from below.

    Most of the budget goes to the same share of every length, which keeps the mix of lengths; a
    subset sum over the other documents fills the reserve. If words are missing, it is solved
    again with a larger reserve, until the sum cannot be better: what is missing is less than
    the greatest common divisor of the lengths, or the reserve is the whole budget. Reserves end
    at ``MOST_RESERVE`` words.
    """
    total = sum(n * c for n, c in zip(lengths, counts, strict=True))
    if budget >= total:
        return list(counts)
    used = [n for n, c in zip(lengths, counts, strict=True) if n > 0 and c]
    best, missing, reserve = [0] * len(counts), budget, 2 * sorted(used)[len(used) // 2]
    while True:
        taken, gap = _fitted(budget, lengths, counts, reserve, total)
        if gap < missing:
            best, missing = taken, gap
        if missing == budget % gcd(*used) or reserve >= min(budget, MOST_RESERVE):
            return best
        reserve *= 8


def _fitted(budget: int, lengths: Sequence[int], counts: Sequence[int], reserve: int, total: int) -> tuple[list[int], int]:
    """One attempt of ``fit_budget``: documents taken of each length, and the words still missing."""
    shared = max(0, budget - reserve)
    taken = [c * shared // total for c in counts]
    left = budget - sum(n * t for n, t in zip(lengths, taken, strict=True))
    order = sorted((i for i, n in enumerate(lengths) if n > 0), key=lambda i: lengths[i])
    for i in reversed(order):
        if left > reserve and taken[i] < counts[i] and lengths[i] <= left - reserve // 2:
            more = min(counts[i] - taken[i], (left - reserve // 2) // lengths[i])
            taken[i] += more
            left -= more * lengths[i]
    # Bit s of a step says that s words can be reached with the pieces so far; a piece is 1, 2, 4, ... documents of one length.
    steps, pieces, full = [1], [], (1 << (left + 1)) - 1
    for i in order:
        spare, batch = min(counts[i] - taken[i], left // lengths[i]), 1
        while spare > 0 and not steps[-1] >> left & 1:
            some = min(batch, spare)
            pieces.append((i, some))
            steps.append((steps[-1] | steps[-1] << (some * lengths[i])) & full)
            spare, batch = spare - some, batch * 2
    reach = steps[-1].bit_length() - 1
    gap = left - reach
    for (i, some), earlier in zip(reversed(pieces), reversed(steps[:-1]), strict=True):
        if not earlier >> reach & 1:
            taken[i] += some
            reach -= some * lengths[i]
    return taken, gap


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document: ``(doc_id, row_key, source, size, source_size, target, copies)``.

    A document's size is its number of words; a missing text has none. Whole documents are
    taken, each at most ``most`` times rounded up; a source's words end at or just below its
    target. The same rows and seed give the same mix; equal rows are interchangeable.
    A source without words has the target 0 and its documents are not taken.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"),
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    targets = source_targets(sized, weights, share, most)
    plan = targets.withColumn("passes", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)))
    plan = plan.withColumn("budget", F.floor(F.col("target") - F.col("passes") * F.col("source_size") + 1e-6))

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        extra = fit_budget(int(lengths["budget"].iloc[0]), lengths["size"].tolist(), lengths["n"].tolist())
        return lengths.assign(extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]

    counts = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    chosen = (counts.join(plan, counts["source"].eqNullSafe(plan["source"])).drop(plan["source"])
              .groupBy("source").applyInPandas(choose, "source string, size long, source_size long, target double, passes long, extra long"))
    # The documents of one source and length are ranked by seeded hash: slot by slot, then within a slot.
    drawn = sized.withColumn("draw", F.xxhash64(F.lit(seed), "row_key")).withColumn("slot", F.pmod("draw", F.lit(SLOTS)))
    earlier = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (drawn.groupBy("source", "size", "slot").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    slots = slots.join(chosen.withColumnsRenamed({"source": "of", "size": "length"}),
                       F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))).drop("n", "of", "length")
    slots = slots.withColumnsRenamed({"source": "of", "size": "length", "slot": "part"})
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("draw"))
    ranked = drawn.withColumn("rank", rank).join(
        slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")) & (F.col("slot") == F.col("part")))
    copies = F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return ranked.select("doc_id", "row_key", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **how: object) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as ``mix_sources`` takes it."""
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, **how)
    copies = mix.groupBy("row_key").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    packed = docs.select(F.struct("*").alias("row"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    # Equal rows share their copies: the first ones take what does not divide evenly.
    joined = packed.join(copies, "row_key")
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(1)))
    own = F.floor(F.col("copies") / F.col("rows")) + (nth <= F.col("copies") % F.col("rows")).cast("long")
    return (joined.withColumn("own", own).where("own > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("own").cast("int")))).select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    mix = mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
