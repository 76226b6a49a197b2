"""Validity intervals: clipping, point-in-time lookups and SCD2 history.

Point-in-time lookups for sales first cut a product's overlapping intervals
into periods that do not overlap, each with its winner. A sale then meets at
most one period, so one join on the product, with the day as a further
condition, keeps the number of sales rows and reads them once. Lookups for
(product, day) keys join the intervals directly and aggregate by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.constants import HORIZON_END, HORIZON_START, OPEN_END, PRICE_FLOOR
from shelfwise.functions.dates import date_lit, days_between, mondays_between


def clip_intervals(history: DataFrame, start: dt.date = HORIZON_START, end: dt.date = HORIZON_END) -> DataFrame:
    """Clip validity intervals to ``[start, end]``; open or null ends clip to ``end``.

    Rows with a null start, or wholly outside the horizon, are dropped.
    """
    lo, hi = date_lit(start), date_lit(end)
    clipped = history.where(F.col("valid_from").isNotNull()).select(
        "product_id", "list_price_eur",
        F.greatest(F.col("valid_from"), lo).alias("valid_from"),
        F.least(F.coalesce(F.col("valid_to"), hi), hi).alias("valid_to"))
    return clipped.where(F.col("valid_from") <= F.col("valid_to"))


def priced_intervals(history: DataFrame) -> DataFrame:
    """Intervals that can price a day: non-null price and start; a null end is open."""
    return (history.where(F.col("list_price_eur").isNotNull() & F.col("valid_from").isNotNull()
                          & F.col("product_id").isNotNull())
            .select("product_id", "valid_from", F.coalesce(F.col("valid_to"), F.lit(OPEN_END)).alias("valid_to"),
                    "list_price_eur"))


def list_price_on(keys: DataFrame, history: DataFrame) -> DataFrame:
    """List price of each distinct ``(product_id, day)`` key.

    Among the covering intervals (both ends included) the latest
    ``valid_from`` wins, then the greatest price. Keys without a covering
    interval are absent from the result.
    """
    iv = priced_intervals(history).alias("iv")
    k = keys.alias("k")
    matched = k.join(iv, (F.col("k.product_id") == F.col("iv.product_id"))
                     & (F.col("k.day") >= F.col("iv.valid_from")) & (F.col("k.day") <= F.col("iv.valid_to")))
    return (matched.groupBy(F.col("k.product_id").alias("product_id"), F.col("k.day").alias("day"))
            .agg(F.max(F.struct(F.col("iv.valid_from"), F.col("iv.list_price_eur"))).alias("best"))
            .select("product_id", "day", F.col("best.list_price_eur").alias("list_price_eur")))


def usable_promotions(promotions: DataFrame) -> DataFrame:
    return promotions.where(F.col("promo_start_date").isNotNull() & F.col("promo_end_date").isNotNull()
                            & F.col("product_id").isNotNull())


def promotion_on(keys: DataFrame, promotions: DataFrame) -> DataFrame:
    """Promotion running on each distinct ``(product_id, day)``: the highest promo_id wins."""
    p = usable_promotions(promotions).alias("p")
    k = keys.alias("k")
    matched = k.join(p, (F.col("k.product_id") == F.col("p.product_id"))
                     & (F.col("k.day") >= F.col("p.promo_start_date")) & (F.col("k.day") <= F.col("p.promo_end_date")))
    return (matched.groupBy(F.col("k.product_id").alias("product_id"), F.col("k.day").alias("day"))
            .agg(F.max(F.struct(F.col("p.promo_id"), F.col("p.discount_pct"))).alias("best"))
            .select("product_id", "day", F.col("best.promo_id").alias("promo_id"),
                    F.col("best.discount_pct").alias("discount_pct"), F.lit(True).alias("on_promo")))


def fact_keys(facts: DataFrame, product: str, day: str) -> DataFrame:
    return (facts.where(F.col(product).isNotNull() & F.col(day).isNotNull())
            .select(F.col(product).alias("product_id"), F.col(day).alias("day")).distinct())


def period_cuts(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per product, the periods between neighbouring days on which an interval starts or has just ended."""
    days = (intervals.select("product_id", F.col(start).alias("first_day"))
            .union(intervals.select("product_id", F.date_add(end, 1))).distinct())
    following = F.lead("first_day").over(Window.partitionBy("product_id").orderBy("first_day"))
    return days.withColumn("last_day", F.date_sub(following, 1)).where("last_day IS NOT NULL")


def periods(intervals: DataFrame, start: str, end: str, *rank: str) -> DataFrame:
    """Each product's intervals as periods that do not overlap, with the greatest ``rank`` of those that cover them.

    Both ends of intervals and periods are included; days that no interval covers are in no period.
    """
    covering = period_cuts(intervals, start, end).alias("cut").join(
        intervals.alias("iv"), (F.col("cut.product_id") == F.col("iv.product_id"))
        & F.col("cut.first_day").between(F.col(f"iv.{start}"), F.col(f"iv.{end}")))
    return (covering.groupBy("cut.product_id", "cut.first_day", "cut.last_day")
            .agg(F.max(F.struct(*[F.col(f"iv.{c}") for c in rank])).alias("best")))


def with_period(sales: DataFrame, found: DataFrame) -> DataFrame:
    """Each sales row (alias ``s``) with the period (alias ``p``) that holds its sale date, if any."""
    return sales.alias("s").join(found.alias("p"), (F.col("s.product_id") == F.col("p.product_id"))
                                 & F.col("s.sale_date").between(F.col("p.first_day"), F.col("p.last_day")), "left")


def price_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sales row with the list price valid on its sale date (row count unchanged)."""
    priced = periods(priced_intervals(history), "valid_from", "valid_to", "valid_from", "list_price_eur")
    return with_period(sales, priced).select("s.sale_date", "s.store_id", "s.product_id", "s.unit_price_eur",
                                             F.col("p.best.list_price_eur").alias("list_price_eur"))


def promo_as_of(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each sales row with the promotion running on its sale date (row count unchanged)."""
    running = periods(usable_promotions(promotions), "promo_start_date", "promo_end_date", "promo_id", "discount_pct")
    on_promo = F.col("p.product_id").isNotNull()
    return with_period(sales, running).select(
        "s.sale_date", "s.store_id", "s.product_id", on_promo.alias("on_promo"),
        F.col("p.best.promo_id").alias("promo_id"),
        F.when(on_promo, F.col("p.best.discount_pct")).otherwise(F.lit(0)).cast("decimal(5,2)").alias("discount_pct"))


def build_price_history(history: DataFrame) -> DataFrame:
    """Dated list-price changes as gap-free SCD2 intervals.

    Per product and ``valid_from`` the greatest price counts; each interval
    ends the day before the next one starts and the last one is open.
    """
    changes = (history.where(F.col("product_id").isNotNull() & F.col("valid_from").isNotNull()
                             & F.col("list_price_eur").isNotNull())
               .groupBy("product_id", "valid_from").agg(F.max("list_price_eur").alias("list_price_eur")))
    order = Window.partitionBy("product_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(order)
    return changes.select(
        "product_id", "valid_from",
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("valid_to"),
        "list_price_eur",
        nxt.isNull().alias("is_current"))


def price_change_events(built: DataFrame) -> DataFrame:
    """Every list-price change with the previous and new price and the change in percent."""
    order = Window.partitionBy("product_id").orderBy("valid_from")
    with_prev = built.select("product_id", "valid_from", "list_price_eur",
                             F.lag("list_price_eur").over(order).alias("old_price_eur"),
                             F.row_number().over(order).alias("n"))
    events = with_prev.where(F.col("n") > 1)
    old, new = F.col("old_price_eur").cast("double"), F.col("list_price_eur").cast("double")
    return events.select(
        "product_id", F.col("valid_from").alias("change_date"), "old_price_eur",
        F.col("list_price_eur").alias("new_price_eur"),
        F.when(F.col("old_price_eur") != 0, (new / old - F.lit(1.0)) * F.lit(100.0)).alias("pct_change"))


def compound_price_changes(changes: DataFrame, initial: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Apply dated percentage changes in order to each product's initial price.

    ``changes``: (product_id, valid_from, pct); ``initial``: (product_id,
    initial_price). The running price is floored at every step and only
    rounded (to cents, half away from zero) for output.
    """
    order = (Window.partitionBy("product_id").orderBy("valid_from")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = changes.join(initial.where(F.col("initial_price").isNotNull()), "product_id")
    pcts = F.collect_list(F.col("pct").cast("double")).over(order)
    running = F.aggregate(pcts, F.col("initial_price").cast("double"),
                          lambda acc, x: F.greatest(F.lit(float(floor)), acc * (F.lit(1.0) + x / F.lit(100.0))))
    return steps.select("product_id", "valid_from",
                        F.round(running, 2).cast("decimal(10,2)").alias("list_price_eur"))


def stand_in_changes(built: DataFrame) -> DataFrame:
    """Percentage changes implied by a built history: each interval after the first, against its predecessor."""
    order = Window.partitionBy("product_id").orderBy("valid_from")
    prev = F.lag("list_price_eur").over(order)
    rows = built.select("product_id", "valid_from", "list_price_eur", prev.alias("prev"),
                        F.row_number().over(order).alias("n"))
    return rows.where(F.col("n") > 1).select(
        "product_id", "valid_from",
        F.when(F.col("prev") != 0,
               F.round((F.col("list_price_eur") / F.col("prev") - F.lit(1)) * F.lit(100), 2)).alias("pct"))


def snapshot_prices(history: DataFrame, observed: DataFrame, as_of: dt.date) -> DataFrame:
    """Merge observed current prices into an SCD2 history.

    ``history``: (product_id, valid_from, valid_to, list_price_eur,
    is_current); ``observed``: (product_id, observed_price). An open row whose
    price differs from the observation is closed the day before ``as_of`` and
    a new open row starts on ``as_of``; products without history get one open
    row. A second run with the same inputs changes nothing.
    """
    asof = date_lit(as_of)
    obs = observed.where(F.col("observed_price").isNotNull()).select("product_id", "observed_price")
    h = history.join(obs, "product_id", "left")
    is_open = F.col("valid_to") == F.lit(OPEN_END)
    changed = is_open & F.col("observed_price").isNotNull() & (F.col("observed_price") != F.col("list_price_eur"))
    same_day = changed & (F.col("valid_from") >= asof)
    kept = h.select(
        "product_id", "valid_from",
        F.when(changed & ~same_day, F.date_sub(asof, 1)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(same_day, F.col("observed_price")).otherwise(F.col("list_price_eur")).alias("list_price_eur"))
    open_rows = history.where(F.col("valid_to") == F.lit(OPEN_END)).select(
        "product_id", F.col("list_price_eur").alias("open_price"), F.col("valid_from").alias("open_from"))
    opened = (obs.join(open_rows, "product_id", "left")
              .where(F.col("open_price").isNull()
                     | ((F.col("open_price") != F.col("observed_price")) & (F.col("open_from") < asof)))
              .select("product_id", asof.alias("valid_from"), F.lit(OPEN_END).alias("valid_to"),
                      F.col("observed_price").alias("list_price_eur")))
    merged = kept.unionByName(opened)
    return merged.withColumn("is_current", F.col("valid_to") == F.lit(OPEN_END)).select(
        "product_id", "valid_from", "valid_to", F.col("list_price_eur").cast("decimal(10,2)"), "is_current")


def product_calendar(products: DataFrame, start: dt.date = HORIZON_START, end: dt.date = HORIZON_END) -> DataFrame:
    """Every distinct non-null product_id on every day of ``[start, end]``.

    The days come from a generator per product, not a join.
    """
    ids = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return ids.select("product_id", F.explode(days_between(date_lit(start), date_lit(end))).alias("day"))


def daily_list_price(history: DataFrame, start: dt.date, end: dt.date, mondays_only: bool = False) -> DataFrame:
    """List price per (product, day) inside the horizon, from intervals spread onto their days."""
    lo, hi = date_lit(start), date_lit(end)
    iv = priced_intervals(history)
    first, last = F.greatest(F.col("valid_from"), lo), F.least(F.col("valid_to"), hi)
    spread = mondays_between(first, last) if mondays_only else days_between(first, last)
    days = iv.select("product_id", "valid_from", "list_price_eur", F.explode(spread).alias("day"))
    return (days.groupBy("product_id", "day")
            .agg(F.max(F.struct("valid_from", "list_price_eur")).alias("best"))
            .select("product_id", "day", F.col("best.list_price_eur").alias("list_price_eur")))


def daily_promotion(promotions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Promotion per (product, day) inside the horizon; the highest promo_id wins."""
    lo, hi = date_lit(start), date_lit(end)
    p = usable_promotions(promotions)
    days = p.select("product_id", "promo_id", "discount_pct",
                    F.explode(days_between(F.greatest(F.col("promo_start_date"), lo),
                                           F.least(F.col("promo_end_date"), hi))).alias("day"))
    return (days.groupBy("product_id", "day")
            .agg(F.max(F.struct("promo_id", "discount_pct")).alias("best"))
            .select("product_id", "day", F.col("best.promo_id").alias("promo_id"),
                    F.col("best.discount_pct").alias("promo_discount"), F.lit(True).alias("on_promo")))


def shelf_price(list_price: F.Column, discount_pct: F.Column) -> F.Column:
    """list x (1 - pct / 100), exact, rounded to cents half away from zero."""
    return F.round(list_price * (F.lit(1) - discount_pct / F.lit(100)), 2).cast("decimal(10,2)")


def shelf_periods(products: DataFrame, history: DataFrame, promotions: DataFrame,
                  start: dt.date, end: dt.date) -> DataFrame:
    """The horizon of each product, cut into periods within which neither its price nor its promotion changes.

    ``price`` and ``promo`` hold the winners of each period, null where there are none. All intervals are clipped to
    the horizon first, so a product has at most as many periods as the horizon has days.
    """
    lo, hi = date_lit(start), date_lit(end)
    ids = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    spans = (ids.select("product_id", lo.alias("first_day"), hi.alias("last_day"), F.lit(True).alias("known"))
             .unionByName(priced_intervals(history).select(
                 "product_id", F.greatest("valid_from", lo).alias("first_day"), F.least("valid_to", hi).alias("last_day"),
                 F.struct("valid_from", "list_price_eur").alias("price")), allowMissingColumns=True)
             .unionByName(usable_promotions(promotions).select(
                 "product_id", F.greatest("promo_start_date", lo).alias("first_day"),
                 F.least("promo_end_date", hi).alias("last_day"),
                 F.struct("promo_id", "discount_pct").alias("promo")), allowMissingColumns=True)
             .where("first_day <= last_day"))
    cover = F.col("cut.first_day").between(F.col("span.first_day"), F.col("span.last_day"))
    covering = period_cuts(spans, "first_day", "last_day").alias("cut").join(
        spans.alias("span").hint("merge"), (F.col("cut.product_id") == F.col("span.product_id")) & cover)
    return (covering.groupBy("cut.product_id", "cut.first_day", "cut.last_day")
            .agg(F.max("known").alias("known"), F.max("price").alias("price"), F.max("promo").alias("promo"))
            .where("known").drop("known"))


def daily_shelf_price(products: DataFrame, history: DataFrame, promotions: DataFrame,
                      start: dt.date = HORIZON_START, end: dt.date = HORIZON_END) -> DataFrame:
    """Per product and horizon day: list price, promotion flag, discount and shelf price.

    Periods are spread onto their days last. The days are many times larger than the files they come from, by which
    Spark judges whether a table is small enough to send to every machine, so joins to them should ask for a merge.
    """
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = shelf_periods(products, history, promotions, start, end).repartition(tasks, "product_id")
    discount = F.coalesce(F.col("promo.discount_pct"), F.lit(0)).cast("decimal(5,2)")
    list_price = F.col("price.list_price_eur")
    return found.select(
        "product_id", list_price.alias("list_price_eur"), F.col("promo").isNotNull().alias("is_promo"),
        discount.alias("discount_pct"), shelf_price(list_price, discount).alias("shelf_price_eur"),
        F.explode(days_between(F.col("first_day"), F.col("last_day"))).alias("day")).select(
        "product_id", "day", "list_price_eur", "is_promo", "discount_pct", "shelf_price_eur")
