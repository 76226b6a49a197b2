import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from shelfwise.operators import staging

from rows import raw

FAILURES = (PySparkException, Py4JJavaError)


def test_sales_casts_round_half_away_and_derive_revenue(spark):
    df = raw(spark, "raw_pos_sales", [
        ("2024-07-01", "S001", "P1", "3", "9.905", "1"),
        ("2024-07-01", " S001", "P1", "2.5", "1.00", "0"),
        ("2024-07-02", "s001", "P1", "-1", "2.00", "2"),
        ("2024-07-03", "S001", "P1", None, "2.00", None),
        ("2024-07-03", "S001", "P1", "4", None, "1.0"),
    ])
    got = [tuple(r) for r in staging.stg_pos_sales(df).select(
        "store_id", "units_sold", "unit_price_eur", "is_promo", "revenue_eur").collect()]
    assert got == [
        ("S001", Decimal("3"), Decimal("9.91"), True, Decimal("29.73")),
        (" S001", Decimal("3"), Decimal("1.00"), False, Decimal("3.00")),
        ("s001", Decimal("-1"), Decimal("2.00"), False, Decimal("-2.00")),
        ("S001", None, Decimal("2.00"), None, None),
        ("S001", Decimal("4"), None, True, None),
    ]


@pytest.mark.parametrize("column,value", [("promo_flag", "10"), ("unit_price", "abc"), ("sale_date", "2024-7-1"),
                                          ("sale_date", "2024"), ("units_sold", "x")])
def test_sales_values_that_do_not_cast_fail_the_job(spark, column, value):
    row = {"sale_date": "2024-07-01", "store_id": "S001", "product_id": "P1", "units_sold": "1",
           "unit_price": "1.00", "promo_flag": "0"}
    row[column] = value
    df = raw(spark, "raw_pos_sales", [tuple(row.values())])
    with pytest.raises(FAILURES):
        staging.stg_pos_sales(df).collect()


def test_products_keep_text_and_round_money(spark):
    df = raw(spark, "raw_products", [("P0000001", "007", " Bier X ", "bier ", None, None, "9.9", "2.345")])
    r = staging.stg_products(df).first()
    assert (r.ean, r.product_name, r.category) == ("007", " Bier X ", "bier ")
    assert r.unit_cost_eur == Decimal("9.90") and r.initial_list_price_eur == Decimal("2.35")
    assert r.source_file == "test/file.parquet"


def test_price_history_current_flag_uses_the_sentinel_only(spark):
    df = raw(spark, "raw_price_history", [("P1", "1.00", "2024-07-01", "9999-12-31"),
                                          ("P1", "1.00", "2024-07-01", "2999-01-01"),
                                          ("P1", "1.00", "2024-07-01", None)])
    assert [r.is_current for r in staging.stg_price_history(df).collect()] == [True, False, None]


def test_promotion_duration_is_inclusive(spark):
    df = raw(spark, "raw_promotions", [("PR1", "P1", "2024-07-01", "2024-07-07", "15.0"),
                                       ("PR2", "P1", "2024-07-01", "2024-07-01", "10"),
                                       ("PR3", "P1", "2024-07-03", "2024-07-01", "10"),
                                       ("PR4", "P1", None, "2024-07-01", None)])
    got = [(r.promo_duration_days, r.discount_pct) for r in staging.stg_promotions(df).collect()]
    assert got == [(7, Decimal("15.00")), (1, Decimal("10.00")), (-1, Decimal("10.00")), (None, None)]


def test_competitor_records_flatten_with_case_sensitive_keys(spark):
    docs = [
        '{"source": "feed-a", "records": [{"competitor": "A", "ean": "4000000000017", "price": 2.495, '
        '"observed_at": "2024-07-01", "note": "x"}, {"competitor": "B", "ean": "1", "Price": 3.0, '
        '"observed_at": "2024-07-01"}, {"competitor": "C", "ean": "2", "price": null, "observed_at": null}]}',
        '{"source": "feed-a", "records": []}',
        '{"source": "feed-a", "notice": "outage"}',
    ]
    df = raw(spark, "raw_competitor_prices", [(d,) for d in docs])
    got = [tuple(r) for r in staging.stg_competitor_prices(df).select(
        "competitor_name", "ean", "competitor_price_eur", "observed_at", "feed_source").collect()]
    assert got == [("A", "4000000000017", Decimal("2.50"), dt.date(2024, 7, 1), "feed-a"),
                   ("B", "1", None, dt.date(2024, 7, 1), "feed-a"),
                   ("C", "2", None, None, "feed-a")]


def test_malformed_competitor_document_fails(spark):
    df = raw(spark, "raw_competitor_prices", [('{"source": "feed-a", "records": [',)])
    with pytest.raises(FAILURES):
        staging.stg_competitor_prices(df).collect()


def test_weather_time_array_alone_sets_the_row_count(spark):
    doc = ('{"daily": {"time": ["2024-07-01", "2024-07-02", "2024-07-03"], "temperature_2m_max": [24.15, null], '
           '"temperature_2m_min": [1, 2, 3, 4], "other": 1}}')
    df = raw(spark, "raw_weather", [(doc,), ('{"daily": {"temperature_2m_max": [1]}}',)])
    got = [tuple(r) for r in staging.stg_weather(df).select(
        "weather_date", "temp_max_c", "temp_min_c", "precipitation_mm").collect()]
    assert got == [(dt.date(2024, 7, 1), Decimal("24.2"), Decimal("1.0"), None),
                   (dt.date(2024, 7, 2), None, Decimal("2.0"), None),
                   (dt.date(2024, 7, 3), None, Decimal("3.0"), None)]


def test_staging_plans_are_narrow(spark, sf001):
    from shelfwise.plans.tables import Warehouse
    w = Warehouse(spark, sf001)
    for name in staging.STAGING:
        plan = w.staged(name)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_publish_registers_views_then_tables_and_replaces_them(spark, sf0001, scratch):
    from shelfwise.plans import staging as plans
    from shelfwise.plans.tables import Warehouse
    w = Warehouse(spark, sf0001)
    views = {r.name: (r.kind, r.row_count) for r in plans.publish(spark, sf0001).collect()}
    assert set(views) == set(staging.STAGING) and {k for k, _ in views.values()} == {"view"}
    for name, (_, n) in views.items():
        assert spark.table(name).count() == n == w.staged(name).count()
    tables = {r.name: (r.kind, r.row_count) for r in plans.publish(spark, sf0001, "table", scratch).collect()}
    assert {k: n for k, (_, n) in tables.items()} == {k: n for k, (_, n) in views.items()}
    assert {k for k, _ in tables.values()} == {"table"}
    again = {r.name: r.row_count for r in plans.publish(spark, sf0001, "table", scratch).collect()}
    assert again == {k: n for k, (_, n) in views.items()}
    got = spark.table("stg_pos_sales")
    assert got.exceptAll(w.staged("stg_pos_sales")).count() == 0 and w.staged("stg_pos_sales").exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        plans.publish(spark, sf0001, "materialized view")
