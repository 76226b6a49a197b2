"""Reproducible shuffling of a corpus into shards of equal row counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

ROUNDS = 6


def feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """A keyed permutation of ``0 .. left * right - 1``.

    The number is split into a left part below ``left`` and a right part below ``right``; each round shifts
    one part by a hash of the other, which can be undone, so no two numbers meet.
    """
    parts = F.struct(F.floor(number / F.lit(right)).cast("long").alias("l"), F.pmod(number, F.lit(right)).cast("long").alias("r"))

    def turn(state: Column, key: Column) -> Column:
        l = F.pmod(state["l"] + F.pmod(F.xxhash64(state["r"], key), F.lit(left)), F.lit(left))
        return F.struct(l.cast("long").alias("l"), state["r"].alias("r"))

    def turn_other(state: Column, key: Column) -> Column:
        r = F.pmod(state["r"] + F.pmod(F.xxhash64(state["l"], -key), F.lit(right)), F.lit(right))
        return F.struct(state["l"].alias("l"), r.cast("long").alias("r"))

    keys = F.array(*[F.lit(seed * 1000 + k + 1).cast("long") for k in range(ROUNDS)])
    mixed = F.aggregate(keys, parts, lambda state, key: turn_other(turn(state, key), key))
    return mixed["l"] * F.lit(right) + mixed["r"]


def longest_walk(spark: SparkSession, n: int, left: int, right: int, seed: int) -> int:
    """How often the permutation must be applied until every number below ``n`` lands below ``n``.

    Only the fewer than ``left`` numbers from ``n`` up need to be followed.
    """
    steps, outside = 1, spark.range(n, left * right)
    while not outside.isEmpty():
        outside = stored(outside.select(feistel(F.col("id"), left, right, seed).alias("id")).where(F.col("id") >= n), "walk")
        steps += 1
    return steps


def permuted(number: Column, n: int, seed: int, spark: SparkSession) -> Column:
    """A keyed permutation of ``0 .. n - 1``: numbers that land at ``n`` or above walk on along their cycle."""
    left = math.isqrt(n - 1) + 1
    right = -(-n // left)
    walk = F.sequence(F.lit(1), F.lit(longest_walk(spark, n, left, right, seed)))
    return F.aggregate(walk, F.lit(-1).cast("long"), lambda at, step: F.when((at >= 0) & (at < n), at).otherwise(
        feistel(F.when(step == 1, number).otherwise(at), left, right, seed)))


def with_row_numbers(rows: DataFrame, order: list[str], buckets: int = 4096) -> DataFrame:
    """Add ``row``, gapless from 0, in an order fixed by the columns ``order`` alone.

    Rows are dealt to ``buckets`` by a hash of those columns, numbered inside each bucket and shifted by the
    rows of earlier buckets, so no task sorts more than a bucket.
    """
    hashed = rows.withColumn("place", F.xxhash64(*order)).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    sizes = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("before"))
    local = F.row_number().over(Window.partitionBy("bucket").orderBy("place", *order)) - 1
    return (hashed.withColumn("local", local).join(F.broadcast(before), "bucket")
            .withColumn("row", F.col("before") + F.col("local")).drop("bucket", "place", "local", "before"))


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    The global row number is permuted; the shard is the new number modulo ``shards`` and the slot the rest
    of the division, so both can be computed from the row number and the row found again from them.
    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; null text: 1), ``text_crc32``, ``law``,
    ``shard``, ``slot`` and ``grown_shard`` (null under this law), then ``row``. Rows that are equal in id,
    size and checksum take neighbouring row numbers in any order. An empty table gives an empty result;
    null ids are treated like any other value.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(content) + 1).cast("long").alias("size"),
                              F.crc32(content).alias("text_crc32")), "sizes")
    n = rows.count()
    numbered = with_row_numbers(rows, ["doc_id", "text_crc32", "size"])
    place = permuted(F.col("row"), n, seed, docs.sparkSession) if n else F.col("row")
    return (numbered.withColumn("place", place)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "row"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards in a reproducible random order."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
