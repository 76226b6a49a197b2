"""Choose documents so that each source fills its share of a training mix to the word."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
DP_BUDGET = 1 << 14


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sizes add up to ``budget``, or just below it.

    Every size first gives its proportional share of all but the last ``DP_BUDGET / 2``. What is left is filled from the longest size down until
    ``DP_BUDGET`` or less remains, and a bounded-knapsack table over that remainder finds the best sum. The
    table is a bit set of reachable sums; the sets after each group of items lead back to the choice.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    usable = sizes > 0
    total = int((sizes * counts).sum())
    if not total or budget <= 0:
        return taken
    shared = max(0, budget - DP_BUDGET // 2)
    taken[usable] = [int(c) * shared // total for c in counts[usable]]
    taken = np.minimum(taken, counts)
    left = budget - int((sizes * taken).sum())
    longest_first = [i for i in np.argsort(-sizes) if usable[i]]
    for i in longest_first:
        more = min(int(counts[i] - taken[i]), max(0, left - DP_BUDGET // 2) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    if left > DP_BUDGET:
        for i in longest_first:
            more = min(int(counts[i] - taken[i]), left // int(sizes[i]))
            taken[i] += more
            left -= more * int(sizes[i])
    reachable, steps, within = 1, [], (1 << (left + 1)) - 1
    for i in longest_first:
        free, group = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while free > 0 and not reachable >> left & 1:
            group = min(group, free)
            steps.append((i, group, reachable))
            reachable |= reachable << group * int(sizes[i]) & within
            free, group = free - group, group * 2
    best = reachable.bit_length() - 1
    for i, group, before in reversed(steps):
        if not before >> best & 1:
            taken[i] += group
            best -= group * int(sizes[i])
    return taken


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Split the words of all sources by weight, none above ``most`` times its own words.

    ``sources`` has ``source`` and ``source_size``; weights repeat over the sources in order of their names.
    With caps ``c`` and one level ``x`` for all, a source gets ``min(c, weight * x)``. The level at which
    these add up to the total is the largest of ``(total - caps before) / weights from here``, over the
    sources in order of cap per weight. The table has one row per source.
    """
    names = Window.orderBy(F.col("source").isNull(), "source")
    weighted = (sources.withColumn("place", F.pmod(F.row_number().over(names) - 1, F.lit(len(weights))))
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("place").cast("int") + 1))
                .withColumn("cap", F.col("source_size") * most))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = F.sum("cap").over(by_cap) - F.col("cap")
    weights_left = F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")
    level = (F.sum("source_size").over(everything) - before) / weights_left
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def fit_lengths(lengths: DataFrame) -> DataFrame:
    """Whole copies and extra documents for each (source, size), from the counts of documents per size."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
        whole, budget = int(rows["source_size"].iloc[0]), int(round(rows["target"].iloc[0]))
        copies = budget // whole if whole else 0
        return rows.assign(copies=np.where(sizes > 0, copies, 0), extra=fill_budget(sizes, counts, budget - copies * whole))

    schema = "source string, source_size long, target double, size long, n long, copies long, extra long"
    return lengths.groupBy("source").applyInPandas(lambda rows: fit(rows), schema)


def choose_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17,
                  rows_per_split: int = 10_000) -> DataFrame:
    """How often each document enters the mix.

    Columns: ``doc_id``, ``content`` (hash of the text), ``size`` (words), ``source_size``, ``target``,
    ``copies``. Among documents of one source and size, a seeded hash of id and text decides who goes first. Their ranks are
    counted in splits of about ``rows_per_split`` rows, so a group holding a third of all rows is spread.
    A null text has no words; a null source is a source of its own, named last. Documents without words
    take nothing. Repeated rows are chosen one by one. An empty table gives an empty result.
    """
    rows = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("content"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "content")), "mix")
    lengths = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, most).withColumnRenamed("source", "named")
    fitted = stored(fit_lengths(lengths.join(targets, F.col("source").eqNullSafe(F.col("named")))
                                .select("source", "source_size", "target", "size", "n")), "fit")
    plan = fitted.withColumnsRenamed({"source": "plan_source", "size": "plan_size"})
    share = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    placed = (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")))
              .withColumn("split", F.floor(share * F.ceil(F.col("n") / rows_per_split)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("source", "size", "split").orderBy("draw", "doc_id"))))
    sizes = placed.groupBy("source", "size", "split").agg(F.count(F.lit(1)).alias("rows")).where("split >= 0")
    earlier = (sizes.withColumn("earlier", F.sum("rows").over(Window.partitionBy("source", "size").orderBy("split")) - F.col("rows"))
               .where("earlier > 0").select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("split").alias("p"), "earlier"))
    ranked = placed.join(earlier, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("split") == F.col("p")), "left")
    rank = F.col("rank") + F.coalesce("earlier", F.lit(0))
    return ranked.select("doc_id", "content", "size", "source_size", "target",
                         (F.col("copies") + F.when(rank <= F.col("extra"), 1).otherwise(0)).alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`choose_copies` says, with all its columns as they are.

    Repeated rows share the copies of their id and text. Documents without words are never taken, and an empty
    table stays empty.
    """
    chosen = (choose_copies(docs, **options).groupBy("doc_id", "content")
              .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key"))
    plan = chosen.select(F.struct("doc_id", "content").alias("chosen_key"), "copies", "rows")
    placed = (rows.join(plan, F.col("key").eqNullSafe(F.col("chosen_key")))
              .withColumn("turn", F.row_number().over(Window.partitionBy("key").orderBy("key"))))
    own = F.floor(F.col("copies") / F.col("rows")) + F.when(F.col("turn") <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    return placed.where(own > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), own))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    return (choose_copies(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
