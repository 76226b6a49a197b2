import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import  staging

from rows import raw

D = dt.date


def products(spark, rows):
    from shelfwise.operators.dimensions import product_rows
    return product_rows(staging.stg_products(raw(spark, "raw_products", rows)))


def brute_force_factors(cells, tolerance=1e-12):
    """Alternating fit over explicit (store, product-day) cells."""
    stores = sorted({s for s, _, _ in cells})
    pds = sorted({pd for _, pd, _ in cells})
    si, pi = {s: i for i, s in enumerate(stores)}, {p: i for i, p in enumerate(pds)}
    u = np.zeros((len(stores), len(pds)))
    mask = np.zeros_like(u)
    for s, pd, v in cells:
        u[si[s], pi[pd]] += v
        mask[si[s], pi[pd]] = 1
    u = np.maximum(u, 0)
    a = np.ones(len(stores))
    for _ in range(100000):
        b = (u.sum(axis=0)) / np.maximum((mask * a[:, None]).sum(axis=0), 1e-300)
        new = u.sum(axis=1) / np.maximum((mask * b[None, :]).sum(axis=1), 1e-300)
        new = new / new.mean()
        if np.max(np.abs(new - a) / np.maximum(a, 1e-300)) < tolerance:
            a = new
            break
        a = new
    return dict(zip(stores, a))


def test_residuals_factorisation_equals_row_by_row_sum(spark, sf0001):
    from shelfwise.plans import demand as plans
    from shelfwise.plans.tables import Warehouse
    w = Warehouse(spark, sf0001)
    expected = plans.expected_demand(spark, sf0001)
    named = expected.join(w.product_rows.select("product_id", "category"), "product_id", "left")
    want = {(r[0], r[1]): r[2] for r in named.groupBy("category", F.trunc("day", "month")).agg(
        F.sum("expected_units")).collect()}
    got = {(r.category, r.month): r.expected_units for r in plans.demand_baseline_residuals(spark, sf0001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (v is None and got[k] is None) or math.isclose(got[k], v, rel_tol=1e-9)


def test_forecast_beats_a_flat_recent_average_on_held_out_weeks(spark, sf001):
    from shelfwise.plans import demand as plans
    from shelfwise.plans.tables import Warehouse
    w = Warehouse(spark, sf001)
    last = w.sales.agg(F.max("sale_date")).first()[0]
    cutoff = last - dt.timedelta(days=28)
    forecast = plans.forecast_daily_demand(spark, sf001, as_of=cutoff)
    actual = (w.sales.where((F.col("sale_date") > F.lit(cutoff)) & (F.col("sale_date") <= F.lit(last)))
              .groupBy("store_id", "product_id", F.col("sale_date").alias("day")).agg(F.sum("units_sold").alias("y")))
    recent = (w.sales.where((F.col("sale_date") > F.lit(cutoff - dt.timedelta(days=56)))
                            & (F.col("sale_date") <= F.lit(cutoff)))
              .groupBy("store_id", "product_id").agg((F.sum("units_sold") / 48.0).alias("flat")))
    joined = (forecast.join(actual, ["store_id", "product_id", "day"], "left").join(recent, ["store_id", "product_id"], "left")
              .where(F.weekday("day") < 6).fillna(0, ["y", "flat"]))
    r = joined.agg(F.sum(F.abs(F.col("forecast_units") - F.col("y"))).alias("model"),
                   F.sum(F.abs(F.col("flat") - F.col("y"))).alias("flat"), F.sum("y").alias("total")).first()
    assert r.total > 0
    assert r.model < r.flat
    assert r.model / float(r.total) < 0.6


def test_fitted_model_recovers_weekday_pattern(spark, sf001):
    from shelfwise.plans import demand as plans
    rows = plans.fit_demand_model(spark, sf001).where("parameter = 'weekday_factor' AND category = 'Bier'").collect()
    got = {int(r.key): r.value for r in rows}
    for wd, want in enumerate([0.85, 0.85, 0.9, 1.0, 1.35, 1.45]):
        assert abs(got[wd] - want) < 0.05
