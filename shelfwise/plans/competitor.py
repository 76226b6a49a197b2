"""Competitor price reports over one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import competitor, eans, pricing
from shelfwise.plans.pricing import shelf_prices
from shelfwise.plans.tables import Warehouse


def matched(w: Warehouse) -> DataFrame:
    return competitor.match_competitor_prices(w.quotes, w.product_rows)


def match_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor quotes matched to own products by EAN."""
    return matched(Warehouse(spark, folder))


def competitor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of own products that competitors quote, per category."""
    w = Warehouse(spark, folder)
    return competitor.competitor_coverage(w.product_rows, w.quotes)


def competitor_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Expected competitor price per competitor, Monday and covered product."""
    w = Warehouse(spark, folder)
    return competitor.competitor_benchmark(pricing.weekly_price_snapshot(w.product_rows, w.price_history, w.quotes))


def price_gaps(w: Warehouse) -> DataFrame:
    return competitor.competitor_price_gap(matched(w), shelf_prices(w))


def competitor_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per quote, the gap between competitor price and own shelf price that day."""
    return price_gaps(Warehouse(spark, folder))


def competitor_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly competitor price index against own shelf prices per category, 100 = parity."""
    w = Warehouse(spark, folder)
    return competitor.competitor_price_index(price_gaps(w), w.product_rows)


def competitor_bias_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Median and mean quote-to-list ratio per competitor."""
    w = Warehouse(spark, folder)
    return competitor.competitor_bias_estimate(matched(w), w.price_history)


def latest_competitor_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known price per competitor and EAN."""
    return competitor.latest_competitor_quotes(Warehouse(spark, folder).quotes)


def competitor_undercut_alerts(spark: SparkSession, folder: str, threshold: float = -5.0) -> DataFrame:
    """Products a competitor undercuts by more than ``threshold`` percent on consecutive Mondays."""
    return competitor.competitor_undercut_alerts(price_gaps(Warehouse(spark, folder)), threshold)


def repair_quote_eans(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted EANs that no product has, with the product EAN one wrong, missing or extra digit away."""
    w = Warehouse(spark, folder)
    sources = [w.quotes.select("ean", F.lit(1).alias("fed"), F.lit(0).alias("typed")),
               w.raw("raw_shelf_checks").select("ean", F.lit(0).alias("fed"), F.lit(1).alias("typed"))]
    quoted = sources[0].union(sources[1]).groupBy("ean").agg(F.sum("fed").alias("feed_quotes"), F.sum("typed").alias("typed_quotes"))
    return (eans.repair_eans(quoted, w.products)
            .select("ean", "feed_quotes", "typed_quotes", "status", "candidates", "repaired_ean"))
