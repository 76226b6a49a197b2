"""List prices in two time dimensions: the day a price is valid on, and the day it became known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def holding(notices: DataFrame, *by: str) -> DataFrame:
    """The notice that holds for each ``valid_from`` within ``by``, as the price it sets from then on.

    The latest loaded notice holds; among equals a withdrawn one, then the greatest price. A withdrawn notice or one
    without a price sets none.
    """
    withdrawn = F.coalesce(F.col("status") == "withdrawn", F.lit(False))
    latest = F.max(F.struct("loaded_at", withdrawn.alias("withdrawn"), "list_price_eur"))
    sets = ~F.col("latest.withdrawn") & F.col("latest.list_price_eur").isNotNull()
    return (notices.groupBy(*by, "valid_from").agg(latest.alias("latest"))
            .withColumn("sets", F.when(sets, F.struct("valid_from", F.col("latest.list_price_eur").alias("price")))))


def prices_as_known(notices: DataFrame) -> DataFrame:
    """Per product, the days on which today's price as known today changes, with that price (null: none).

    A notice plays a part from the day on which it is both known and valid. The price on such a day follows from
    the notices that play a part by then.
    """
    own = notices.withColumn("active", F.greatest("valid_from", F.to_date("loaded_at")))
    days = own.select(F.col("product_id").alias("product"), F.col("active").alias("day")).distinct()
    by_then = days.join(own, (F.col("product") == F.col("product_id")) & (F.col("active") <= F.col("day")))
    return holding(by_then, "product_id", "day").groupBy("product_id", "day").agg(F.max("sets").getField("price").alias("price"))


def price_as_known_on(sales: DataFrame, notices: DataFrame) -> DataFrame:
    """Per product and sale date: the list price as known on that day, and as all notices have it.

    Sales days and price changes go through one ordered pass per product, in which each day takes the last
    change up to it. Later notices never change ``price_then``.
    """
    told = notices.where(F.col("product_id").isNotNull() & F.col("valid_from").isNotNull())
    sold = (sales.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("product_id", F.col("sale_date").alias("day")).agg(F.sum("units_sold").cast("bigint").alias("units_sold")))

    def rows(table: DataFrame, kind: str, units: Column, price: Column) -> DataFrame:
        return table.select("product_id", "day", F.lit(kind).alias("kind"), units.alias("units_sold"), price.alias("price"))

    none = F.lit(None)
    now = holding(told, "product_id").where("sets is not null").withColumn("day", F.col("valid_from"))
    every = (rows(sold, "sold", F.col("units_sold"), none.cast("decimal(10,2)"))
             .union(rows(prices_as_known(told), "known", none.cast("bigint"), F.col("price")))
             .union(rows(now, "now", none.cast("bigint"), F.col("sets.price"))))
    up_to = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def last(kind: str) -> Column:
        change = F.when(F.col("kind") == kind, F.struct("day", "price"))
        return F.max(change).over(up_to).getField("price")

    return (every.withColumns({"price_then": last("known"), "price_now": last("now")}).where("kind = 'sold'")
            .select("product_id", F.col("day").alias("sale_date"), "units_sold", "price_then", "price_now"))
