"""Price calendars and reports built on the interval operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.constants import HORIZON_END, HORIZON_START
from shelfwise.functions.dates import date_lit, mondays_between
from shelfwise.operators.intervals import daily_list_price, usable_promotions


def covered_products(product_rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Product rows whose EAN (exact text) appears in at least one competitor quote."""
    eans = quotes.where(F.col("ean").isNotNull()).select("ean").distinct()
    return product_rows.join(eans, "ean", "left_semi")


def weekly_price_snapshot(product_rows: DataFrame, history: DataFrame, quotes: DataFrame,
                          start: dt.date = HORIZON_START, end: dt.date = HORIZON_END) -> DataFrame:
    """List price on every Monday of the horizon for products that competitors quote."""
    mondays = daily_list_price(history, start, end, mondays_only=True)
    covered = covered_products(product_rows, quotes).select("product_id", "ean")
    return (covered.join(mondays, "product_id")
            .where(F.col("list_price_eur").isNotNull())
            .select("ean", "product_id", F.col("day").alias("monday"), "list_price_eur"))


def promo_calendar_weekly(promotions: DataFrame, product_rows: DataFrame,
                          start: dt.date = HORIZON_START, end: dt.date = HORIZON_END) -> DataFrame:
    """Per horizon week (Monday start) and category: promotions running, products, mean discount.

    A promotion runs in the week of Monday ``m`` when ``[start, end]``
    overlaps ``[m, m + 6]``, that is when ``m`` lies in ``[start - 6, end]``.
    """
    lo, hi = date_lit(start), date_lit(end)
    p = promotions.where(F.col("promo_start_date").isNotNull() & F.col("promo_end_date").isNotNull()
                         & (F.col("promo_start_date") <= F.col("promo_end_date")))
    weeks = p.select("promo_id", "product_id", "discount_pct", F.explode(mondays_between(
        F.greatest(F.date_sub(F.col("promo_start_date"), 6), lo),
        F.least(F.col("promo_end_date"), hi))).alias("week_start"))
    named = weeks.join(product_rows.select("product_id", "category"), "product_id", "left")
    return (named.groupBy("week_start", "category")
            .agg(F.count(F.lit(1)).alias("promotions"), F.countDistinct("product_id").alias("products"),
                 F.avg(F.col("discount_pct").cast("double")).alias("avg_discount_pct")))


def price_compliance(sales: DataFrame, shelf: DataFrame) -> DataFrame:
    """Sales rows whose charged price differs from the expected shelf price, or has none."""
    rows = sales.where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull()
                       & F.col("unit_price_eur").isNotNull()).alias("s")
    expected = shelf.select("product_id", "day", F.col("shelf_price_eur").alias("expected_price_eur")).alias("e").hint("shuffle_hash")
    joined = rows.join(expected, (F.col("s.product_id") == F.col("e.product_id"))
                       & (F.col("s.sale_date") == F.col("e.day")), "left")
    off = joined.where(F.col("expected_price_eur").isNull()
                       | (F.col("unit_price_eur") != F.col("expected_price_eur")))
    return off.select("s.sale_date", "s.store_id", "s.product_id", "s.unit_price_eur", "expected_price_eur",
                      (F.col("unit_price_eur") - F.col("expected_price_eur")).cast("decimal(10,2)")
                      .alias("difference_eur"))


__all__ = ["covered_products", "weekly_price_snapshot", "promo_calendar_weekly", "price_compliance",
           "usable_promotions"]


def price_change_impact(events: DataFrame, sales: DataFrame, window: int = 28) -> DataFrame:
    """Units in the ``window`` days before and from each list-price change, over all stores.

    Sales are first summed per (product, day), so the range join pairs each
    change with at most ``2 x window`` daily rows of its product.
    """
    daily = (sales.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("product_id", "sale_date").agg(F.sum("units_sold").alias("units")))
    e, d = events.alias("e"), daily.alias("d")
    joined = e.join(d, (F.col("e.product_id") == F.col("d.product_id"))
                    & (F.col("d.sale_date") >= F.date_sub(F.col("e.change_date"), window))
                    & (F.col("d.sale_date") <= F.date_add(F.col("e.change_date"), window - 1)), "left")
    before = F.sum(F.when(F.col("d.sale_date") < F.col("e.change_date"), F.col("d.units")))
    after = F.sum(F.when(F.col("d.sale_date") >= F.col("e.change_date"), F.col("d.units")))
    out = (joined.groupBy(F.col("e.product_id").alias("product_id"), F.col("e.change_date").alias("change_date"),
                          F.col("e.pct_change").alias("pct_change"))
           .agg(F.coalesce(before, F.lit(0)).cast("bigint").alias("units_before"),
                F.coalesce(after, F.lit(0)).cast("bigint").alias("units_after")))
    return out.withColumn("unit_ratio", F.when(F.col("units_before") != 0,
                                               F.col("units_after") / F.col("units_before")))


def price_change_elasticity(impact: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Arc elasticity of each list-price change from the units sold around it.

    ``impact`` is the output of :func:`price_change_impact` (units in equal
    windows before and from each change). The elasticity is
    ln(units after / units before) / ln(new price / old price), null when
    either window sold no positive total or the price ratio is not positive
    or equals 1. Each change is one natural experiment on its product, a
    check on the regression slope of :func:`estimate_elasticity` that needs
    no model. The category comes from the current product row.
    """
    ratio = F.lit(1.0) + F.col("pct_change") / F.lit(100.0)
    defined = ((F.col("units_before") > 0) & (F.col("units_after") > 0) & (ratio > 0) & (ratio != 1.0))
    elasticity = F.when(defined, F.ln(F.col("units_after") / F.col("units_before")) / F.ln(ratio))
    named = impact.join(product_rows.select("product_id", "category"), "product_id", "left")
    return named.select("product_id", "category", "change_date", "pct_change", "units_before", "units_after",
                        elasticity.alias("elasticity"))
