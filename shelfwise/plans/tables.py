"""Open the raw tables of one warehouse folder and their staging relations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import dimensions, reconcile, staging
from shelfwise.sources.raw import read_file_listing, read_raw


class Warehouse:
    """Raw tables stored as ``<folder>/<raw table>.parquet`` and the relations built on them.

    Every property is a lazy DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.folder, table)

    @property
    def file_listing(self) -> DataFrame:
        return read_file_listing(self.spark, self.folder)

    def staged(self, name: str) -> DataFrame:
        table, build = staging.STAGING[name]
        return build(self.raw(table))

    @cached_property
    def products(self) -> DataFrame:
        return self.staged("stg_products")

    @cached_property
    def stores(self) -> DataFrame:
        return self.staged("stg_stores")

    @cached_property
    def price_history(self) -> DataFrame:
        return self.staged("stg_price_history")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.staged("stg_promotions")

    @cached_property
    def sales(self) -> DataFrame:
        return self.staged("stg_pos_sales")

    @cached_property
    def sales_once(self) -> DataFrame:
        """Sales with each file's first load only, for fits that a repeated load would distort."""
        return reconcile.first_loads(self.sales)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Staged sales of every delivery, those of files delivered again included."""
        return staging.stg_pos_sales(self.raw("raw_pos_sales").union(self.raw("raw_sales_redeliveries")))

    @cached_property
    def price_notices(self) -> DataFrame:
        return staging.stg_price_notices(self.raw("raw_price_notices"))

    @cached_property
    def quotes(self) -> DataFrame:
        return self.staged("stg_competitor_prices")

    @cached_property
    def weather(self) -> DataFrame:
        return self.staged("stg_weather")

    @cached_property
    def product_rows(self) -> DataFrame:
        return dimensions.product_rows(self.products)

    @cached_property
    def store_rows(self) -> DataFrame:
        return dimensions.store_rows(self.stores)
