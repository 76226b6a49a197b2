"""Staging queries: one typed relation per raw table, and their publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.staging import STAGING
from shelfwise.plans.tables import Warehouse
from shelfwise.session import fresh_dir


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product master: money columns renamed and cast to decimals, every row kept."""
    return Warehouse(spark, folder).staged("stg_products")


def stage_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Typed store master: opening date cast, other columns as delivered."""
    return Warehouse(spark, folder).staged("stg_stores")


def stage_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed list-price validity intervals with the open interval flagged as current."""
    return Warehouse(spark, folder).staged("stg_price_history")


def stage_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed promotions with renamed dates and the inclusive duration in days."""
    return Warehouse(spark, folder).staged("stg_promotions")


def stage_pos_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed point-of-sale rows with the promotion flag and exact revenue."""
    return Warehouse(spark, folder).staged("stg_pos_sales")


def stage_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per quoted record of the competitor feed documents."""
    return Warehouse(spark, folder).staged("stg_competitor_prices")


def stage_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per day and weather document."""
    return Warehouse(spark, folder).staged("stg_weather")


def publish(spark: SparkSession, folder: str, materialized: str = "view",
            table_root: str | None = None) -> DataFrame:
    """Publish the seven staging relations under their ``stg_`` names.

    ``materialized="view"`` registers temporary views (replacing earlier
    definitions); ``"table"`` writes each relation as a Parquet table below
    ``table_root`` (replaced whole on each run) and registers the name over
    the written files. Returns one row per name with its kind and row count.
    """
    if materialized not in ("view", "table"):
        raise ValueError(f"materialized must be 'view' or 'table', not {materialized!r}")
    w = Warehouse(spark, folder)
    if materialized == "table" and table_root is None:
        table_root = fresh_dir(spark, "staging")
    counts = []
    for name in STAGING:
        df = w.staged(name)
        if materialized == "table":
            path = f"{table_root.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            df = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("name"), F.lit(materialized).alias("kind"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def publish_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging relations as views and report their row counts."""
    return publish(spark, folder, "view")
