"""Delivered sales files whose values are distributed unlike those of the same season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["units_sold", "unit_price_eur"]
DIVISION = r"(?:^|/)sales/([^/]+)/"
FILE_NAME = r"pos_sales_([0-9]{4})_([0-9]{2})[^/]*$"


def delivery_drift(sales: DataFrame, most: float = 0.5) -> DataFrame:
    """Distance of each delivery's units and prices to the nearest delivery of the same month in another year.

    A delivery is all staged rows with one ``source_file`` and ``loaded_at``; it is compared with the first deliveries
    of its division's other files for the same calendar month. The distance is the area between the cumulative
    distributions of the logarithms of all values above 0, so a factor of 100 on every value gives ln 100. Only
    counts per distinct value are compared, never rows. ``drifted`` marks distances above ``most``.
    """
    key = ["source_file", "loaded_at"]
    value = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES)))
    counts = (sales.select(*key, value.alias("v")).select(*key, "v.measure", F.when(F.col("v.value") > 0, F.col("v.value")).alias("value"))
              .groupBy(*key, "measure", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(*key, "measure").agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("value_count"))
    shares = (counts.where("value is not null").join(totals, [*key, "measure"])
              .select(*key, "measure", F.ln("value").alias("x"), (F.col("n") / F.col("value_count")).alias("share")))
    named = (totals.where("value_count > 0").withColumn("division", F.regexp_extract("source_file", DIVISION, 1))
             .withColumn("year", F.regexp_extract("source_file", FILE_NAME, 1)).withColumn("month", F.regexp_extract("source_file", FILE_NAME, 2))
             .where("division != '' and month != ''"))
    first = totals.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    peers = named.join(first, key, "left_semi").select("division", "month", "measure", *(F.col(c).alias(f"peer_{c}") for c in ("year", *key)))
    pairs = named.join(peers, ["division", "month", "measure"]).where("year != peer_year").select(*key, "measure", "peer_source_file", "peer_loaded_at")
    pair = [*key, "measure", "peer_source_file", "peer_loaded_at"]
    own = pairs.join(shares, [*key, "measure"]).select(*pair, "x", "share")
    other = (pairs.join(shares.withColumnsRenamed({c: f"peer_{c}" for c in key}), ["peer_source_file", "peer_loaded_at", "measure"])
             .select(*pair, "x", (-F.col("share")).alias("share")))
    along = Window.partitionBy(*pair).orderBy("x")
    steps = own.union(other).groupBy(*pair, "x").agg(F.sum("share").alias("share"))
    gap = F.abs(F.sum("share").over(along)) * (F.lead("x").over(along) - F.col("x"))
    nearest = (steps.withColumn("area", gap).groupBy(*pair).agg(F.coalesce(F.sum("area"), F.lit(0.0)).alias("area"))
               .groupBy(*key, "measure").agg(F.min("area").alias("distance")))
    return (totals.join(nearest, [*key, "measure"], "left")
            .select(*key, "measure", "value_count", "distance", (F.col("distance") > most).alias("drifted")))
