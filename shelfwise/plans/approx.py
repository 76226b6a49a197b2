"""Sketch-based distinct counts and quantiles over one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx, sketches
from shelfwise.plans.tables import Warehouse
from shelfwise.session import fresh_dir


def approx_assortment_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct products sold per store and month."""
    return approx.approx_assortment_size(Warehouse(spark, folder).sales)


def approx_units_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of units per sales row, per category."""
    w = Warehouse(spark, folder)
    return approx.units_quantiles(w.sales, w.product_rows)


def approx_distinct_eans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct EANs each competitor quotes per feed."""
    return approx.approx_distinct_eans(Warehouse(spark, folder).quotes)


def add_daily_summaries(w: Warehouse, sales: DataFrame, root: str) -> None:
    """Summarise newly arrived sales rows and add them to the summaries below ``root``.

    Earlier summaries stay as they are; late rows of a known day simply add another summary of it.
    """
    sketches.summarise_days(sales, w.product_rows).write.mode("append").parquet(root)


def sales_sketches(spark: SparkSession, folder: str, root: str | None = None, period: str = "quarter") -> DataFrame:
    """Revenue quantiles and product counts per category and quarter, answered from stored daily summaries.

    With ``root`` the summaries stored there are read; otherwise those of all sales are stored first.
    """
    if root is None:
        root, w = fresh_dir(spark, "sales-summaries"), Warehouse(spark, folder)
        add_daily_summaries(w, w.sales, root)
    return sketches.answer_periods(spark.read.parquet(root), period)
