"""Repair of article numbers that miss a known one by a single character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without(ean: Column, place: Column) -> Column:
    """The text without its character at ``place`` (from 1)."""
    return F.concat(F.substring(ean, F.lit(1), place - 1), F.substring(ean, place + 1, F.length(ean)))


def near_keys(eans: DataFrame, quoted: bool) -> DataFrame:
    """Keys under which two numbers that differ in one character meet.

    After leaving out one character at the same place, numbers with one replaced character are equal. A number with
    a missing character equals the other one after leaving out any character of that.
    """
    ean, places = F.col("ean"), F.sequence(F.lit(1), F.length("ean"))
    replaced = F.transform(places, lambda i: F.struct(i.alias("place"), without(ean, i).alias("rest")))
    shorter = F.transform(F.array_distinct(F.transform(places, lambda i: without(ean, i))),
                          lambda rest: F.struct(F.lit(0 if quoted else -1).alias("place"), rest.alias("rest")))
    whole = F.array(F.struct(F.lit(-1 if quoted else 0).alias("place"), ean.alias("rest")))
    some = F.when(F.length("ean") > 0, F.concat(replaced, shorter, whole)).otherwise(whole)
    return eans.select("ean", F.explode(some).alias("key"))


def repair_eans(quotes: DataFrame, own: DataFrame) -> DataFrame:
    """Quoted numbers that are nobody's, with the own number that one changed character makes of them.

    ``quotes`` has ``ean`` and counts; ``own`` the known ``ean`` values. A quoted number is ``repaired`` when exactly one
    own number is near, ``ambiguous`` when several are and ``unknown`` when none is. The own numbers form an index
    of shortened numbers, so the work grows with the digits of both sides and not with their pairs. Numbers whose
    length is more than one off every own number are near to none and not indexed.
    """
    known = own.where(F.col("ean").isNotNull()).select("ean").distinct()
    strange = quotes.where(F.col("ean").isNotNull()).join(known, "ean", "left_anti")
    shortest, longest = known.agg(F.min(F.length("ean")), F.max(F.length("ean"))).first()
    possible = strange.select("ean").where(F.length("ean").between((shortest or 0) - 1, (longest or 0) + 1))
    pairs = (near_keys(possible, True).join(near_keys(known.withColumnRenamed("ean", "own").select(F.col("own").alias("ean")), False)
                                            .withColumnRenamed("ean", "own"), "key").select("ean", "own").distinct())
    found = pairs.groupBy("ean").agg(F.count(F.lit(1)).alias("candidates"), F.min("own").alias("nearest"))
    candidates = F.coalesce("candidates", F.lit(0))
    status = F.when(candidates == 1, "repaired").when(candidates > 1, "ambiguous").otherwise("unknown")
    return (strange.join(found, "ean", "left")
            .select(*quotes.columns, status.alias("status"), candidates.cast("bigint").alias("candidates"),
                    F.when(candidates == 1, F.col("nearest")).alias("repaired_ean")))
