"""Likely stockouts: open days without a sale although sales were expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUNDAY = 6
# A Monday; open days (Monday to Saturday) are numbered from here without gaps.
FIRST_MONDAY = "1970-01-05"


def open_day_number(day: F.Column) -> F.Column:
    """Consecutive number of an open day: Saturday and the following Monday are neighbours."""
    days = F.date_diff(day, F.lit(FIRST_MONDAY).cast("date"))
    return (F.floor(days / 7) * 6 + F.weekday(day)).cast("int")


def find_stockouts(expected: DataFrame, shelf: DataFrame, sales: DataFrame, min_lost_units: float = 7.0) -> DataFrame:
    """Longest runs of open days on which a store sold none of a product it carries, with the sales lost.

    ``expected`` holds (store_id, product_id, day, expected_units), ``shelf`` (product_id, day,
    shelf_price_eur). Runs that lost fewer than ``min_lost_units`` expected units are left out. Each window
    holds the dry days of one store and product only.
    """
    sold = (sales.where(F.col("units_sold") > 0)
            .select("store_id", "product_id", F.col("sale_date").alias("day")).distinct())
    dry = (expected.where(F.weekday("day") != SUNDAY)
           .join(shelf.select("product_id", "day", "shelf_price_eur").hint("merge"), ["product_id", "day"], "left")
           .join(sold.hint("merge"), ["store_id", "product_id", "day"], "left_anti"))
    order = Window.partitionBy("store_id", "product_id").orderBy("day")
    runs = (dry.withColumn("run", open_day_number(F.col("day")) - F.row_number().over(order))
            .groupBy("store_id", "product_id", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).cast("int").alias("open_days"),
                 F.coalesce(F.sum("expected_units"), F.lit(0.0)).alias("lost_units"),
                 F.coalesce(F.sum(F.col("expected_units") * F.col("shelf_price_eur").cast("double")), F.lit(0.0))
                 .alias("lost_revenue")))
    return runs.where(F.col("lost_units") >= F.lit(float(min_lost_units))).drop("run")
