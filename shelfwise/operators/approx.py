"""Distinct counts and quantiles that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches (mergeable, partial-aggregated).
Quantiles of units per row are exact: units take few distinct values, so the
rows are first counted per (category, units) and the ranks are read off the
cumulative counts of those few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start


def approx_assortment_size(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products sold per store and month."""
    rows = sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                       & F.col("sale_date").isNotNull())
    return (rows.groupBy("store_id", month_start(F.col("sale_date")).alias("month"))
            .agg(F.approx_count_distinct("product_id", rsd).cast("bigint").alias("products_estimate")))


def approx_distinct_eans(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Quotes and estimated distinct EANs per feed and competitor."""
    return (quotes.where(F.col("ean").isNotNull())
            .groupBy("feed_source", "competitor_name")
            .agg(F.count(F.lit(1)).alias("quotes"), F.approx_count_distinct("ean", rsd).cast("bigint")
                 .alias("eans_estimate")))


def units_quantiles(sales: DataFrame, product_rows: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Per category: row count and the units value at rank ceil(p / 100 x rows) for each percent p."""
    per_product = (sales.where(F.col("units_sold").isNotNull())
                   .groupBy("product_id", "units_sold").agg(F.count(F.lit(1)).alias("n")))
    counted = (per_product.join(product_rows.select("product_id", "category"), "product_id", "left")
               .groupBy("category", "units_sold").agg(F.sum("n").alias("n")))
    cumulative = Window.partitionBy("category").orderBy("units_sold").rowsBetween(Window.unboundedPreceding,
                                                                                  Window.currentRow)
    whole = Window.partitionBy("category")
    ranked = counted.select("category", "units_sold", F.sum("n").over(cumulative).alias("cum"),
                            F.sum("n").over(whole).alias("rows"))
    aggs = [F.first("rows").alias("rows")]
    for p in percents:
        rank = F.ceil(F.col("rows") * F.lit(p) / F.lit(100))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("units_sold"))).cast("bigint").alias(f"p{p}"))
    return ranked.groupBy("category").agg(*aggs)
