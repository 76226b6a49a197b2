"""Stockout runs against a day-by-day loop."""

import datetime as dt
from collections import defaultdict

import pytest

from shelfwise.operators.stockouts import find_stockouts
from shelfwise.plans import demand, pricing
from shelfwise.plans.tables import Warehouse


def runs_by_loop(expected, prices, sold, least):
    """Walk each pair's open days in order and close a run at every sale."""
    days = defaultdict(list)
    for store, product, day, units in expected:
        if day.weekday() != 6:
            days[store, product].append((day, units))
    found = {}
    for pair, values in days.items():
        run = []
        for day, units in sorted(values, key=lambda v: v[0]) + [(None, None)]:
            if day is not None and (*pair, day) not in sold:
                run.append((day, units or 0.0))
                continue
            lost = sum(u for _, u in run)
            if run and lost >= least:
                revenue = sum(u * float(prices[pair[1], d] or 0) for d, u in run)
                found[(*pair, run[0][0])] = (run[-1][0], len(run), lost, revenue)
            run = []
    return found


def test_run_crosses_a_sunday_and_ends_at_a_sale(spark):
    monday = dt.date(2024, 7, 1)
    days = [monday + dt.timedelta(days=i) for i in range(14)]
    expected = [("S", "P", d, None if d.day == 5 else 2.0) for d in days]
    sold = [("S", "P", days[1], 3), ("S", "P", days[1], 3), ("S", "P", days[3], 0), ("S", "P", days[9], 1)]
    got = find_stockouts(
        spark.createDataFrame(expected, "store_id string, product_id string, day date, expected_units double"),
        spark.createDataFrame([("P", d, 1.5) for d in days], "product_id string, day date, shelf_price_eur double"),
        spark.createDataFrame(sold, "store_id string, product_id string, sale_date date, units_sold int")).collect()
    assert [(r.first_day, r.last_day, r.open_days, r.lost_units, r.lost_revenue) for r in got] == [
        (days[2], days[8], 6, 10.0, 15.0)]


def test_runs_match_a_loop_over_all_days(spark, sf0001):
    w = Warehouse(spark, sf0001)
    expected = [tuple(r) for r in demand.expected_demand(spark, sf0001)
                .select("store_id", "product_id", "day", "expected_units").collect()]
    prices = {(r.product_id, r.day): r.shelf_price_eur for r in pricing.daily_shelf_price(spark, sf0001).collect()}
    sold = {tuple(r) for r in w.sales.where("units_sold > 0").select("store_id", "product_id", "sale_date").collect()}
    want = runs_by_loop(expected, prices, sold, 7.0)
    got = {(r.store_id, r.product_id, r.first_day): (r.last_day, r.open_days, r.lost_units, r.lost_revenue)
           for r in demand.find_stockouts(spark, sf0001).collect()}
    assert got.keys() == want.keys() and want
    for key, value in want.items():
        assert got[key][:2] == value[:2] and got[key][2:] == pytest.approx(value[2:])
