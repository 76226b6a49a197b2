import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.constants import OPEN_END
from shelfwise.operators import intervals, staging

from rows import raw

D = dt.date


def history(spark, rows):
    return staging.stg_price_history(raw(spark, "raw_price_history", rows))


def sales(spark, rows):
    return staging.stg_pos_sales(raw(spark, "raw_pos_sales", rows))


def test_price_as_of_matches_both_ends_and_leaves_gaps_null(spark):
    h = history(spark, [("P1", "1.00", "2024-07-01", "2024-07-10"), ("P1", "2.00", "2024-07-12", "2024-07-12"),
                        ("P1", "3.00", "2024-07-13", None)])
    s = sales(spark, [(d, "S1", "P1", "1", "1.00", "0") for d in
                      ["2024-07-01", "2024-07-10", "2024-07-11", "2024-07-12", "2030-01-01", "2024-06-30"]]
              + [(None, "S1", "P1", "1", "1.00", "0"), ("2024-07-01", "S1", None, "1", "1.00", "0")])
    got = sorted(((r.sale_date or D(1, 1, 1)), r.product_id or "", r.list_price_eur)
                 for r in intervals.price_as_of(s, h).collect())
    assert got == [(D(1, 1, 1), "P1", None), (D(2024, 6, 30), "P1", None), (D(2024, 7, 1), "", None),
                   (D(2024, 7, 1), "P1", Decimal("1.00")), (D(2024, 7, 10), "P1", Decimal("1.00")),
                   (D(2024, 7, 11), "P1", None), (D(2024, 7, 12), "P1", Decimal("2.00")),
                   (D(2030, 1, 1), "P1", Decimal("3.00"))]


def test_overlapping_prices_take_latest_start_then_greatest_price(spark):
    h = history(spark, [("P1", "1.00", "2024-07-01", "9999-12-31"), ("P1", "5.00", "2024-07-05", "2024-07-05"),
                        ("P1", "4.00", "2024-07-05", "2024-07-05")])
    s = sales(spark, [("2024-07-05", "S1", "P1", "1", "1.00", "0"), ("2024-07-05", "S2", "P1", "1", "1.00", "0"),
                      ("2024-07-06", "S1", "P1", "1", "1.00", "0")])
    got = sorted((str(r.sale_date), r.list_price_eur) for r in intervals.price_as_of(s, h).collect())
    assert got == [("2024-07-05", Decimal("5.00")), ("2024-07-05", Decimal("5.00")), ("2024-07-06", Decimal("1.00"))]


def test_promo_as_of_takes_highest_promo_id_and_keeps_rows(spark):
    p = staging.stg_promotions(raw(spark, "raw_promotions", [
        ("PR000000001", "P1", "2024-07-01", "2024-07-07", "10"), ("PR000000002", "P1", "2024-07-03", "2024-07-09", "25"),
        ("PR000000003", "P1", "2024-07-09", "2024-07-09", None)]))
    s = sales(spark, [(d, "S1", "P1", "1", "1.00", "0") for d in
                      ["2024-07-02", "2024-07-04", "2024-07-09", "2024-07-10"]])
    got = sorted((str(r.sale_date), r.on_promo, r.promo_id, r.discount_pct) for r in intervals.promo_as_of(s, p).collect())
    assert got == [("2024-07-02", True, "PR000000001", Decimal("10.00")),
                   ("2024-07-04", True, "PR000000002", Decimal("25.00")),
                   ("2024-07-09", True, "PR000000003", None),
                   ("2024-07-10", False, None, Decimal("0.00"))]


def test_point_in_time_joins_do_not_use_nested_loops(spark, sf001):
    from shelfwise.plans import pricing
    for q in (pricing.price_as_of, pricing.promo_as_of, pricing.daily_shelf_price, pricing.price_compliance):
        plan = q(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan, q.__name__


def test_clip_intervals_clips_open_ends_and_drops_outside(spark):
    h = history(spark, [("P1", "1.00", "2024-01-01", "9999-12-31"), ("P1", "1.00", "2023-01-01", "2023-12-31"),
                        ("P1", "1.00", "2025-01-01", None), ("P1", "1.00", None, "2025-01-01")])
    got = sorted((str(r.valid_from), str(r.valid_to)) for r in intervals.clip_intervals(h).collect())
    assert got == [("2024-07-01", "2026-06-30"), ("2025-01-01", "2026-06-30")]


def test_built_history_has_no_gaps_or_overlaps(spark, odd):
    from shelfwise.plans import pricing
    built = pricing.build_price_history(spark, odd).collect()
    by_product = {}
    for r in built:
        by_product.setdefault(r.product_id, []).append(r)
    for rows in by_product.values():
        rows.sort(key=lambda r: r.valid_from)
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from - dt.timedelta(days=1) and not a.is_current
        assert rows[-1].valid_to == OPEN_END and rows[-1].is_current


def test_compounding_floors_every_step(spark):
    changes = spark.createDataFrame([("P1", D(2024, 8, 1), -9.0), ("P1", D(2024, 9, 1), 5.0)],
                                    "product_id string, valid_from date, pct double")
    initial = spark.createDataFrame([("P1", Decimal("0.40"))], "product_id string, initial_price decimal(10,2)")
    got = [r.list_price_eur for r in intervals.compound_price_changes(changes, initial).orderBy("valid_from").collect()]
    assert got == [Decimal("0.39"), Decimal("0.41")]


def test_compounding_matches_a_plain_loop(spark, odd):
    from shelfwise.plans import pricing
    from shelfwise.plans.tables import Warehouse
    w = Warehouse(spark, odd)
    changes = intervals.stand_in_changes(intervals.build_price_history(w.price_history)).collect()
    initial = {r.product_id: r.initial_price for r in pricing.initial_prices(w).collect()}
    want = {}
    for pid in {r.product_id for r in changes}:
        if initial.get(pid) is None:
            continue
        price = float(initial[pid])
        for r in sorted((c for c in changes if c.product_id == pid), key=lambda c: c.valid_from):
            price = max(0.39, price * (1 + float(r.pct) / 100))
            want[(pid, r.valid_from)] = Decimal(repr(round(price + 0.0, 10))).quantize(Decimal("0.01"),
                                                                                      rounding="ROUND_HALF_UP")
    got = {(r.product_id, r.valid_from): r.list_price_eur for r in pricing.compound_price_changes(spark, odd).collect()}
    assert got == want


def test_snapshot_closes_changed_rows_and_is_idempotent(spark):
    built = spark.createDataFrame([
        ("P1", D(2024, 7, 1), D(2025, 6, 30), Decimal("1.00"), False),
        ("P1", D(2025, 7, 1), OPEN_END, Decimal("1.10"), True),
        ("P2", D(2024, 7, 1), OPEN_END, Decimal("2.00"), True)],
        "product_id string, valid_from date, valid_to date, list_price_eur decimal(10,2), is_current boolean")
    observed = spark.createDataFrame([("P1", Decimal("1.20")), ("P2", Decimal("2.00")), ("P3", Decimal("3.00"))],
                                     "product_id string, observed_price decimal(10,2)")
    first = intervals.snapshot_prices(built, observed, D(2026, 7, 1))
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == [("P1", D(2024, 7, 1), D(2025, 6, 30), Decimal("1.00"), False),
                    ("P1", D(2025, 7, 1), D(2026, 6, 30), Decimal("1.10"), False),
                    ("P1", D(2026, 7, 1), OPEN_END, Decimal("1.20"), True),
                    ("P2", D(2024, 7, 1), OPEN_END, Decimal("2.00"), True),
                    ("P3", D(2026, 7, 1), OPEN_END, Decimal("3.00"), True)]
    again = sorted(tuple(r) for r in intervals.snapshot_prices(first, observed, D(2026, 7, 1)).collect())
    assert again == rows


def test_stored_snapshot_rerun_changes_nothing(spark, odd, scratch):
    from shelfwise.plans import pricing
    root = f"{scratch}/price_history"
    one = sorted(tuple(r) for r in pricing.upsert_price_snapshot(spark, odd, root).collect())
    two = sorted(tuple(r) for r in pricing.upsert_price_snapshot(spark, odd, root).collect())
    assert one == two and len(one) > 0


def test_shelf_price_rounds_exact_half_up(spark):
    h = history(spark, [("P1", "9.90", "2024-07-01", None)])
    p = staging.stg_promotions(raw(spark, "raw_promotions", [("PR1", "P1", "2024-07-01", "2024-07-07", "15")]))
    products = staging.stg_products(raw(spark, "raw_products", [("P1", "1", "n", "Bier", "b", "u", "1", "9.90")]))
    df = intervals.daily_shelf_price(products, h, p, D(2024, 7, 7), D(2024, 7, 8))
    got = sorted((str(r.day), r.is_promo, r.discount_pct, r.shelf_price_eur) for r in df.collect())
    assert got == [("2024-07-07", True, Decimal("15.00"), Decimal("8.42")),
                   ("2024-07-08", False, Decimal("0.00"), Decimal("9.90"))]
    assert df.where(F.col("shelf_price_eur").isNull()).count() == 0


def test_change_from_a_zero_price_has_no_percentage(spark):
    built = intervals.build_price_history(history(spark, [("P1", "0.00", "2024-07-01", "2024-07-31"),
                                                          ("P1", "1.00", "2024-08-01", "9999-12-31"),
                                                          ("P1", "1.10", "2024-09-01", "9999-12-31")]))
    got = {str(r.valid_from): r.pct for r in intervals.stand_in_changes(built).collect()}
    assert got == {"2024-08-01": None, "2024-09-01": Decimal("10.00")}


def test_price_change_elasticity_recovers_a_planted_response(spark):
    from shelfwise.operators import pricing
    built = intervals.build_price_history(history(spark, [
        ("P1", "2.00", "2024-07-01", "2024-07-31"), ("P1", "2.20", "2024-08-01", "9999-12-31"),
        ("P2", "3.00", "2024-07-01", "2024-07-31"), ("P2", "2.70", "2024-08-01", "9999-12-31")]))
    s = sales(spark, [("2024-07-20", "S1", "P1", "121", "2.00", "0"), ("2024-08-05", "S1", "P1", "60", "2.20", "0"),
                      ("2024-08-06", "S2", "P1", "40", "2.20", "0"), ("2024-09-30", "S1", "P1", "500", "2.20", "0"),
                      ("2024-07-25", "S1", "P2", "10", "3.00", "0"), ("2024-08-02", "S1", "P2", None, "2.70", "0")])
    impact = pricing.price_change_impact(intervals.price_change_events(built), s)
    prods = spark.createDataFrame([("P1", "Bier")], "product_id string, category string")
    got = {r.product_id: r for r in pricing.price_change_elasticity(impact, prods).collect()}
    assert (got["P1"].units_before, got["P1"].units_after, got["P1"].category) == (121, 100, "Bier")
    assert abs(got["P1"].elasticity + 2.0) < 1e-12
    assert got["P2"].units_after == 0 and got["P2"].elasticity is None and got["P2"].category is None
