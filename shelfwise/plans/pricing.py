"""Point-in-time prices, price history and promotion calendars over one warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.constants import HORIZON_END, HORIZON_START, PRICE_FLOOR
from shelfwise.operators import intervals, notices, pricing
from shelfwise.plans.tables import Warehouse
from shelfwise.session import fresh_dir
from shelfwise.sources import versioned

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def clip_intervals(spark: SparkSession, folder: str, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """List-price intervals clipped to the reporting horizon."""
    return intervals.clip_intervals(Warehouse(spark, folder).price_history, start, end)


def product_calendar(spark: SparkSession, folder: str, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Every product on every day of the horizon."""
    return intervals.product_calendar(Warehouse(spark, folder).products, start, end)


def price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the list price valid on its sale date."""
    w = Warehouse(spark, folder)
    return intervals.price_as_of(w.sales, w.price_history)


def promo_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the promotion running on its sale date."""
    w = Warehouse(spark, folder)
    return intervals.promo_as_of(w.sales, w.promotions)


def shelf_prices(w: Warehouse, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    return intervals.daily_shelf_price(w.products, w.price_history, w.promotions, start, end)


def daily_shelf_price(spark: SparkSession, folder: str, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Per product and day: list price, promotion, discount and shelf price."""
    return shelf_prices(Warehouse(spark, folder), start, end)


def build_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free SCD2 intervals from the dated list-price changes."""
    return intervals.build_price_history(Warehouse(spark, folder).price_history)


def initial_prices(w: Warehouse) -> DataFrame:
    return w.product_rows.select("product_id", F.col("initial_list_price_eur").alias("initial_price"))


def compound_price_changes(spark: SparkSession, folder: str, floor: float = PRICE_FLOOR) -> DataFrame:
    """Compound each product's price changes from its initial price, floored at every step."""
    w = Warehouse(spark, folder)
    changes = intervals.stand_in_changes(intervals.build_price_history(w.price_history))
    return intervals.compound_price_changes(changes, initial_prices(w), floor)


def upsert_price_snapshot(spark: SparkSession, folder: str, table_root: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merge the product master's current prices into the stored price history.

    The stored table starts from the built history; every run commits a new
    version computed from the latest one. With unchanged inputs the new
    version equals the previous one.
    """
    w = Warehouse(spark, folder)
    stored = versioned.read_latest(spark, table_root)
    if stored is None:
        stored = intervals.build_price_history(w.price_history)
    observed = w.product_rows.select("product_id", F.col("initial_list_price_eur").alias("observed_price"))
    merged = intervals.snapshot_prices(stored, observed, as_of)
    return versioned.commit(spark, merged, table_root)


def snapshot_prices(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merged SCD2 price history after observing the master's current prices on ``as_of``."""
    return upsert_price_snapshot(spark, folder, fresh_dir(spark, "price_history"), as_of)


def weekly_price_snapshot(spark: SparkSession, folder: str, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Monday list prices of the products competitors quote, keyed by EAN."""
    w = Warehouse(spark, folder)
    return pricing.weekly_price_snapshot(w.product_rows, w.price_history, w.quotes, start, end)


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every list-price change with old price, new price and change in percent."""
    return intervals.price_change_events(build_price_history(spark, folder))


def promo_calendar_weekly(spark: SparkSession, folder: str, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Promotions, promoted products and mean discount per week and category."""
    w = Warehouse(spark, folder)
    return pricing.promo_calendar_weekly(w.promotions, w.product_rows, start, end)


def price_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows charged at a price other than the expected shelf price."""
    w = Warehouse(spark, folder)
    return pricing.price_compliance(w.sales, shelf_prices(w))


def price_change_impact(spark: SparkSession, folder: str, window: int = 28) -> DataFrame:
    """Units sold in the weeks before and after each list-price change."""
    w = Warehouse(spark, folder)
    events = intervals.price_change_events(intervals.build_price_history(w.price_history))
    return pricing.price_change_impact(events, w.sales, window)


def price_change_elasticity(spark: SparkSession, folder: str, window: int = 28) -> DataFrame:
    """Arc elasticity of units per list-price change, from the weeks before and after it."""
    w = Warehouse(spark, folder)
    events = intervals.price_change_events(intervals.build_price_history(w.price_history))
    return pricing.price_change_elasticity(pricing.price_change_impact(events, w.sales_once, window), w.product_rows)


def price_as_known_on(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and sales day, the list price as known that day and as known now."""
    w = Warehouse(spark, folder)
    return notices.price_as_known_on(w.sales, w.price_notices)
