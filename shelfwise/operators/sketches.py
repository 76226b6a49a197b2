"""Small daily summaries of sales that merge into summaries of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranks are off by about 0.3 % and distinct counts by about 1 %; a summary never exceeds some tens of kilobytes.
QUANTILE_SIZE = 1000
DISTINCT_SIZE = 14


def summarise_days(sales: DataFrame, product_rows: DataFrame) -> DataFrame:
    """One summary per category and sale date: rows, a quantile sketch of revenue and a sketch of products sold."""
    rows = sales.where("sale_date is not null and product_id is not null and revenue_eur is not null")
    return (rows.join(product_rows.select("product_id", "category"), "product_id", "left").groupBy("category", "sale_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.kll_sketch_agg_double(F.col("revenue_eur").cast("double"), QUANTILE_SIZE).alias("revenue"),
                 F.hll_sketch_agg("product_id", DISTINCT_SIZE).alias("products")))


def answer_periods(summaries: DataFrame, period: str = "quarter") -> DataFrame:
    """Revenue quantiles and product counts per category and period (as ``trunc`` names it), from summaries alone."""
    merged = (summaries.groupBy("category", F.trunc("sale_date", period).alias(period))
              .agg(F.sum("row_count").alias("row_count"), F.kll_merge_agg_double("revenue", QUANTILE_SIZE).alias("revenue"),
                   F.hll_union_agg("products").alias("products")))
    return merged.select("category", period, "row_count",
                         *(F.kll_sketch_get_quantile_double("revenue", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 99)),
                         F.hll_sketch_estimate("products").alias("products"))
