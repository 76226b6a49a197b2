import math

from pyspark.sql import functions as F

from shelfwise.plans import approx
from shelfwise.plans.tables import Warehouse


def test_assortment_estimates_are_within_tolerance(spark, sf001):
    w = Warehouse(spark, sf001)
    exact = (w.sales.where("store_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL")
             .groupBy("store_id", F.trunc("sale_date", "month").alias("month"))
             .agg(F.countDistinct("product_id").alias("exact")))
    both = approx.approx_assortment_size(spark, sf001).join(exact, ["store_id", "month"], "full").collect()
    errors = [abs(r.products_estimate - r.exact) / r.exact for r in both]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_eans_within_tolerance(spark, sf001):
    w = Warehouse(spark, sf001)
    exact = (w.quotes.where("ean IS NOT NULL").groupBy("feed_source", "competitor_name")
             .agg(F.countDistinct("ean").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in approx.approx_distinct_eans(spark, sf001).join(exact, ["feed_source", "competitor_name"]).collect():
        assert r.quotes == r.n and abs(r.eans_estimate - r.exact) <= 0.05 * r.exact


def test_quantiles_are_present_values_at_the_right_rank(spark, odd):
    w = Warehouse(spark, odd)
    rows = (w.sales.where("units_sold IS NOT NULL")
            .join(w.product_rows.select("product_id", "category"), "product_id", "left")
            .groupBy("category").agg(F.sort_array(F.collect_list(F.col("units_sold").cast("bigint"))).alias("v"))
            .collect())
    values = {r.category: r.v for r in rows}
    for r in approx.approx_units_quantiles(spark, odd).collect():
        v = values[r.category]
        assert r.rows == len(v)
        for p, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            rank = math.ceil(p / 100 * len(v))
            assert got in v
            lo, hi = v.index(got) + 1, len(v) - v[::-1].index(got)
            assert lo - 0.01 * len(v) <= rank <= hi + 0.01 * len(v)
