"""Demand baseline and fitted demand parameters over one warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.constants import HORIZON_END, HORIZON_START
from shelfwise.operators import demand, elasticity, fitting, intervals, planning, shifts, stockouts
from shelfwise.plans.mart import build_sales_mart
from shelfwise.plans.pricing import shelf_prices
from shelfwise.plans.tables import Warehouse


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal demand multiplier per product and day."""
    w = Warehouse(spark, folder)
    return demand.seasonality_index(intervals.product_calendar(w.products), w.product_rows)


def weekday_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday demand factor of each sales day, Sunday closed."""
    return demand.weekday_factor(Warehouse(spark, folder).sales)


def price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Demand multiplier per product and day from the shelf price and promotion."""
    w = Warehouse(spark, folder)
    return demand.price_response(shelf_prices(w), w.product_rows)


def pairs(w: Warehouse) -> DataFrame:
    return demand.assortment(w.sales, w.products)


def assortment_grid(spark: SparkSession, folder: str, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Every carried (store, product) pair on every horizon day, with the store's size factor."""
    w = Warehouse(spark, folder)
    return demand.assortment_grid(pairs(w), w.store_rows, start, end)


def product_days(w: Warehouse) -> DataFrame:
    return demand.product_day_demand(shelf_prices(w), w.product_rows)


def expected_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline expected units per store, product and horizon day."""
    w = Warehouse(spark, folder)
    return demand.expected_demand(demand.sized_assortment(pairs(w), w.store_rows), product_days(w))


def find_stockouts(spark: SparkSession, folder: str, min_lost_units: float = 7.0) -> DataFrame:
    """Runs of open days without a sale of a carried product although sales were expected, with the revenue lost."""
    w = Warehouse(spark, folder)
    return stockouts.find_stockouts(expected_demand(spark, folder), shelf_prices(w), w.sales, min_lost_units)


def plan_promotions(spark: SparkSession, folder: str, monday: dt.date = dt.date(2026, 7, 6), percent: int = 8) -> DataFrame:
    """Promotions for the week from ``monday`` that add most margin, for at most ``percent`` of all products."""
    w = Warehouse(spark, folder)
    slots = max(1, w.products.agg(F.count_distinct("product_id")).first()[0] * percent // 100)
    offers = planning.weekly_offers(w.product_rows, w.price_history, demand.sized_assortment(pairs(w), w.store_rows), monday)
    return planning.plan_promotions(offers, slots)


def demand_baseline_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against expected units per category and month."""
    w = Warehouse(spark, folder)
    return demand.demand_baseline_residuals(demand.sized_assortment(pairs(w), w.store_rows), product_days(w),
                                            w.sales, w.product_rows)


def estimate_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Price elasticity per category as the within-product log-log slope."""
    w = Warehouse(spark, folder)
    return fitting.estimate_elasticity(w.sales, w.product_rows)


def fit_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Summer and winter amplitudes per category fitted from daily sales."""
    w = Warehouse(spark, folder)
    return fitting.fit_seasonality(w.sales, w.product_rows)


def weekday_index(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily units per weekday relative to Thursday, per category."""
    w = Warehouse(spark, folder)
    return fitting.weekday_index(w.sales, w.product_rows)


def store_size_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Store size factors fitted as units ~ store factor x product-day level."""
    w = Warehouse(spark, folder)
    units = fitting.store_product_units(w.sales, pairs(w))
    factors = fitting.store_size_factors(spark, units)
    return (factors.join(w.store_rows.select("store_id", "store_format"), "store_id", "left")
            .select("store_id", "store_format", F.col("a").alias("size_factor")))


def forecast_daily_demand(spark: SparkSession, folder: str, as_of=None, weeks: int = 4,
                          window_days: int = 56) -> DataFrame:
    """Daily units per store and product for ``weeks`` weeks after the last sales day (or ``as_of``).

    Future days use the known list prices and promotions; history after
    ``as_of`` is ignored, so the forecast can be checked on held-out weeks.
    """
    import datetime as dt
    w = Warehouse(spark, folder)
    sales = w.sales_once
    if as_of is None:
        as_of = sales.agg(F.max("sale_date")).first()[0]
    else:
        sales = sales.where(F.col("sale_date") <= F.lit(as_of))
    start, end = as_of - dt.timedelta(days=window_days - 1), as_of + dt.timedelta(days=7 * weeks)
    shelf = intervals.daily_shelf_price(w.products, w.price_history, w.promotions, start, end)
    levels = demand.product_day_demand(shelf, w.product_rows)
    future = levels.where(F.col("day") > F.lit(as_of))
    return demand.forecast_daily_demand(demand.assortment(sales, w.products), sales, levels, future, start, as_of)


def fit_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """All parameters of the multiplicative demand model, fitted from sales, as (category, parameter, key, value).

    Elasticity, summer and winter amplitudes, weekday factors (Thursday 1),
    promotion boost and base demand are per category; size factors per store
    (category null, key the store id).
    """
    w = Warehouse(spark, folder)
    el = fitting.estimate_elasticity(w.sales_once, w.product_rows)
    se = fitting.fit_seasonality(w.sales_once, w.product_rows)
    wd = fitting.weekday_index(w.sales_once, w.product_rows)
    boost = fitting.promo_boost(w.sales_once, w.product_rows, el)
    carried = demand.assortment(w.sales_once, w.products)
    factors = fitting.store_size_factors(spark, fitting.store_product_units(w.sales_once, carried))
    params = (el.select("category", "elasticity").join(se.select("category", "summer_amp", "winter_amp"), "category", "full")
              .join(boost.select("category", "promo_boost"), "category", "left"))
    base = fitting.base_demand(shelf_prices(w), w.product_rows, carried, factors, params,
                               wd.where(F.col("index").isNotNull()), w.sales_once)

    def long(df, parameter, value, key=None):
        return df.select("category", F.lit(parameter).alias("parameter"),
                         (key if key is not None else F.lit(None).cast("string")).alias("key"),
                         F.col(value).cast("double").alias("value"))

    parts = [long(el, "elasticity", "elasticity"), long(se, "summer_amp", "summer_amp"),
             long(se, "winter_amp", "winter_amp"), long(boost, "promo_boost", "promo_boost"),
             long(base, "base_demand", "base_demand"),
             long(wd, "weekday_factor", "index", F.col("weekday").cast("string")),
             factors.select(F.lit(None).cast("string").alias("category"), F.lit("size_factor").alias("parameter"),
                            F.col("store_id").alias("key"), F.col("a").alias("value"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def elasticity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's own price elasticity, drawn towards its category where its own sales say little."""
    return elasticity.elasticity_by_product(build_sales_mart(spark, folder))


def demand_level_shifts(spark: SparkSession, folder: str, shortest: int = 4) -> DataFrame:
    """Weeks in which a product's demand moved to a lasting new level that the demand baseline does not explain."""
    w = Warehouse(spark, folder)
    weeks = shifts.weekly_levels(demand.sized_assortment(pairs(w), w.store_rows), product_days(w), build_sales_mart(spark, folder))
    return shifts.level_shifts(weeks, shortest)
