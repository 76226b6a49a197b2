"""Staging relations: typed, renamed views over the raw tables.

Each function maps one raw table to its staging relation without filtering
or de-duplicating rows. Plans are narrow (scan and project, plus a generator
for the two document tables), so staging adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.casts import (valid_json, duration_days, is_current, is_promo, revenue, to_day,
                                       to_decimal, to_money)

def lineage_out() -> list:
    """The raw lineage columns under their staging names."""
    return [F.col("_source_file").alias("source_file"), F.col("_loaded_at").alias("loaded_at")]

# Shape of a competitor feed document; numbers are kept as their JSON text
# so that the decimal cast rounds the written value, not a binary double.
COMPETITOR_DOCUMENT = ("struct<source string, records array<struct<competitor string, ean string, "
                       "price string, observed_at string>>>")

WEATHER_DOCUMENT = ("struct<daily struct<time array<string>, temperature_2m_max array<string>, "
                    "temperature_2m_min array<string>, precipitation_sum array<string>>>")

STRICT_JSON = {"mode": "FAILFAST"}


def stg_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id", "ean", "product_name", "category", "brand", "unit_size",
        to_money("unit_cost").alias("unit_cost_eur"),
        to_money("initial_list_price").alias("initial_list_price_eur"),
        *lineage_out())


def stg_stores(raw: DataFrame) -> DataFrame:
    return raw.select(
        "store_id", "store_name", "city", "region", "store_format",
        to_day("opened_date").alias("opened_date"),
        *lineage_out())


def stg_price_history(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        "product_id",
        to_money("list_price").alias("list_price_eur"),
        to_day("valid_from").alias("valid_from"),
        to_day("valid_to").alias("valid_to"),
        *lineage_out())
    return typed.select("product_id", "list_price_eur", "valid_from", "valid_to",
                        is_current("valid_to").alias("is_current"), "source_file", "loaded_at")


def stg_promotions(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        "promo_id", "product_id",
        to_day("start_date").alias("promo_start_date"),
        to_day("end_date").alias("promo_end_date"),
        to_decimal("discount_pct", 5, 2).alias("discount_pct"),
        *lineage_out())
    return typed.select("promo_id", "product_id", "promo_start_date", "promo_end_date", "discount_pct",
                        duration_days("promo_start_date", "promo_end_date").alias("promo_duration_days"),
                        "source_file", "loaded_at")


def stg_pos_sales(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        to_day("sale_date").alias("sale_date"),
        "store_id", "product_id",
        to_decimal("units_sold", 10, 0).alias("units_sold"),
        to_money("unit_price").alias("unit_price_eur"),
        is_promo("promo_flag").alias("is_promo"),
        *lineage_out())
    return typed.select("sale_date", "store_id", "product_id", "units_sold", "unit_price_eur", "is_promo",
                        revenue(F.col("units_sold"), F.col("unit_price_eur")).alias("revenue_eur"),
                        "source_file", "loaded_at")


def stg_price_notices(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", to_day("valid_from").alias("valid_from"), to_money("list_price").alias("list_price_eur"),
                      "status", *lineage_out())


def flatten_records(raw: DataFrame) -> DataFrame:
    """One row per element of each document's ``records`` array, with the feed name.

    A missing, null or empty array gives no row; a document that is not valid
    JSON fails the job.
    """
    doc = F.from_json(valid_json(F.col("raw_json")), COMPETITOR_DOCUMENT, STRICT_JSON)
    return (raw.select(doc.alias("doc"), "_source_file", "_loaded_at")
            .select(F.col("doc.source").alias("feed_source"), F.explode("doc.records").alias("r"),
                    "_source_file", "_loaded_at"))


def stg_competitor_prices(raw: DataFrame) -> DataFrame:
    return flatten_records(raw).select(
        F.col("r.competitor").alias("competitor_name"),
        F.col("r.ean").alias("ean"),
        to_money(F.col("r.price")).alias("competitor_price_eur"),
        to_day(F.col("r.observed_at")).alias("observed_at"),
        "feed_source", *lineage_out())


def flatten_parallel_arrays(raw: DataFrame) -> DataFrame:
    """One row per position of ``daily.time``; measures are taken at the same position.

    Only the time array sets the row count: a shorter measure array gives
    nulls, a longer one has its extra elements ignored.
    """
    doc = F.from_json("raw_json", WEATHER_DOCUMENT, STRICT_JSON)
    daily = (raw.select(doc.alias("doc"), "_source_file", "_loaded_at")
             .select(F.col("doc.daily").alias("d"), "_source_file", "_loaded_at"))
    exploded = daily.select("d", F.posexplode("d.time").alias("pos", "day"), "_source_file", "_loaded_at")
    return exploded.select(
        "day",
        F.get("d.temperature_2m_max", F.col("pos")).alias("temp_max"),
        F.get("d.temperature_2m_min", F.col("pos")).alias("temp_min"),
        F.get("d.precipitation_sum", F.col("pos")).alias("precipitation"),
        "_source_file", "_loaded_at")


def stg_weather(raw: DataFrame) -> DataFrame:
    return flatten_parallel_arrays(raw).select(
        to_day("day").alias("weather_date"),
        to_decimal("temp_max", 5, 1).alias("temp_max_c"),
        to_decimal("temp_min", 5, 1).alias("temp_min_c"),
        to_decimal("precipitation", 5, 1).alias("precipitation_mm"),
        *lineage_out())


STAGING = {
    "stg_products": ("raw_products", stg_products),
    "stg_stores": ("raw_stores", stg_stores),
    "stg_price_history": ("raw_price_history", stg_price_history),
    "stg_promotions": ("raw_promotions", stg_promotions),
    "stg_pos_sales": ("raw_pos_sales", stg_pos_sales),
    "stg_competitor_prices": ("raw_competitor_prices", stg_competitor_prices),
    "stg_weather": ("raw_weather", stg_weather),
}
