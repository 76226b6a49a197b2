"""Known prices, repaired EANs, drifting deliveries and daily summaries against plain loops over invented rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfwise.operators import drift, eans, notices, sketches

DAY = dt.date(2025, 3, 1)


def test_known_prices_match_a_plain_loop(spark):
    rng = random.Random(1)
    told = []
    for product in ("a", "b", "c", None):
        for _ in range(14):
            valid = DAY + dt.timedelta(days=rng.randrange(30))
            loaded = dt.datetime(2025, 3, 1, rng.choice([0, 9]), tzinfo=dt.timezone.utc) + dt.timedelta(days=rng.randrange(-10, 30))
            price = rng.choice([None, Decimal("1.00"), Decimal("2.50"), Decimal("3.10")])
            told.append((product, rng.choice([valid, valid, None]), price, rng.choice(["valid", "valid", "withdrawn", "Withdrawn", None]), loaded))
    sold = [(p, DAY + dt.timedelta(days=d), rng.choice([1, 2, None])) for p in ("a", "b", "c", "never told", None) for d in range(35) for _ in range(2)]
    found = notices.price_as_known_on(
        spark.createDataFrame(sold, "product_id string, sale_date date, units_sold int"),
        spark.createDataFrame(told, "product_id string, valid_from date, list_price_eur decimal(10,2), status string, loaded_at timestamp"))

    def price(product, day, known):
        latest = {}
        for p, valid, amount, status, loaded in told:
            if p == product and valid and loaded.date() <= known:
                rank = (loaded, status == "withdrawn", amount is not None, amount or 0)
                latest[valid] = max(latest.get(valid, rank), rank)
        setting = [(valid, r[3]) for valid, r in latest.items() if valid <= day and not r[1] and r[2]]
        return max(setting)[1] if setting else None

    units = defaultdict(list)
    for p, day, n in sold:
        if p:
            units[p, day].append(n)
    want = {(p, day, sum(n for n in ns if n) or None, price(p, day, day), price(p, day, dt.date.max)) for (p, day), ns in units.items()}
    assert {tuple(r) for r in found.collect()} == want


def one_change_away(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repaired_numbers_match_all_pairs(spark):
    rng = random.Random(2)
    own = {"40" + "".join(rng.choice("012") for _ in range(5)) for _ in range(60)} | {"4", ""}
    quoted = set()
    for ean in own:
        i = rng.randrange(len(ean) + 1)
        quoted |= {ean, ean[:i] + rng.choice("0129 ") + ean[i:], ean[:i] + ean[i + 1:], ean[:i] + "7" + ean[i + 1:], ean[1:2] + ean[:1] + ean[2:]}
    quoted |= {"nothing like it", "ü" * 500}
    rows = spark.createDataFrame([(q, len(q)) for q in quoted] + [(None, 3)], "ean string, quotes int")
    found = {r.ean: r for r in eans.repair_eans(rows, spark.createDataFrame([(o,) for o in own] + [(None,)] + [(o,) for o in own], "ean string")).collect()}
    assert set(found) == quoted - own
    for ean, r in found.items():
        near = [o for o in own if one_change_away(ean, o)]
        assert (r.candidates, r.quotes) == (len(near), len(ean))
        assert (r.status, r.repaired_ean) == (("repaired", near[0]) if len(near) == 1 else ("ambiguous" if near else "unknown", None))


SALES = "source_file string, loaded_at timestamp, units_sold decimal(10,0), unit_price_eur decimal(10,2)"


@pytest.mark.parametrize("repeats", [1, 2])
def test_prices_in_cents_stand_out_and_others_do_not(spark, repeats):
    rng = random.Random(3)
    first, later = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    rows = []
    for year, month, loaded, factor in [(2024, 12, first, 1), (2025, 12, first, 1), (2025, 12, later, 100), (2025, 11, first, 1)]:
        rows += [(f"sales/d0/year={year}/month={month}/pos_sales_{year}_{month}.parquet", loaded, Decimal(rng.choice([1, 2, 3, 0, -1])),
                  Decimal(rng.randrange(100, 900)) * factor / 100) for _ in range(300)]
    rows += [("odd name", first, None, None)]
    found = {(r.source_file[-10:-8] + str(r.source_file[-15:-11]), r.loaded_at, r.measure): r
             for r in drift.delivery_drift(spark.createDataFrame(rows * repeats, SALES)).collect()}
    assert len(found) == 10
    cents = found["122025", later, "unit_price_eur"]
    assert cents.drifted and abs(cents.distance - math.log(100)) < 0.1 and cents.value_count == 300 * repeats
    assert [r.drifted for k, r in sorted(found.items(), key=str) if k[0] in ("122024", "122025") and r is not cents] == [False] * 5
    assert all(r.distance is None and r.drifted is None for k, r in found.items() if k[0] not in ("122024", "122025"))


def test_periods_merged_from_days_are_close_to_exact_answers(spark):
    rng = random.Random(4)
    rows = [(DAY + dt.timedelta(days=rng.randrange(80)), f"p{int(rng.paretovariate(0.4)) % 900}", Decimal(int(rng.lognormvariate(6, 1))) / 100)
            for _ in range(30_000)] + [(DAY, "p1", None), (None, "p1", Decimal(1)), (DAY, None, Decimal(1))]
    products = spark.createDataFrame([(f"p{i}", ["Bier", "Wein", None][i % 3]) for i in range(800)], "product_id string, category string")
    sales = spark.createDataFrame(rows, "sale_date date, product_id string, revenue_eur decimal(21,2)")
    halves = [sketches.summarise_days(sales.where(part), products) for part in ("day(sale_date) > 15", "day(sale_date) <= 15")]
    groups = defaultdict(list)
    for day, product, revenue in rows[:30_000]:
        number = int(product[1:])
        groups[["Bier", "Wein", None][number % 3] if number < 800 else None, dt.date(2025, (day.month - 1) // 3 * 3 + 1, 1)].append((float(revenue), product))
    found = sketches.answer_periods(halves[0].union(halves[1])).collect()
    assert len(found) == len(groups)
    for r in found:
        own = sorted(groups[r.category, r.quarter])
        values = [v for v, _ in own]
        assert r.row_count == len(own)
        assert abs(r.products - len({p for _, p in own})) <= 0.05 * len({p for _, p in own})
        for share, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rank - math.ceil(share * len(own))) for rank in ranks) <= 0.01 * len(own)
