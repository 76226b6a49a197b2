"""The sales mart, its rejected rows and the reports on it, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import reconcile


def mart_rows(spark, rows):
    return spark.createDataFrame([(c, p, dt.date(*d), u, Decimal(r)) for c, p, d, u, r in rows],
                                 "category string, product_id string, sale_date date, units_sold bigint, "
                                 "revenue_eur decimal(38,2)")


def test_first_loads_leave_the_rows_where_they_are_read(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", None)], "source_file string, loaded_at int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = reconcile.first_loads(rows)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in kept.collect()} == {("a", 1), (None, 3), ("b", None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
