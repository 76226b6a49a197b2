"""Files delivered again replace their own rows only, also after a failed attempt."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from shelfwise.sources import ingest
from shelfwise.sources.deliveries import apply_deliveries, read_deliveries
from shelfwise.sources.raw import RAW_TABLES, read_raw

from rows import raw

DAY = [dt.datetime(2024, 7, d) for d in range(1, 5)]


def sale(units, file, loaded):
    return ("2024-07-01", "S001", "P1", units, "1.00", "0", file, loaded)


def units(spark, root):
    return sorted((r._source_file, r.units_sold) for r in read_deliveries(spark, root).collect())


def test_a_correction_replaces_only_its_own_file(spark, scratch):
    assert units(spark, scratch) == []
    apply_deliveries(spark, raw(spark, "raw_pos_sales", [sale("1", "a", DAY[0]), sale("2", "b", DAY[0])]), scratch)
    fix = raw(spark, "raw_pos_sales", [sale("8", "a", DAY[1]), sale("9", "a", DAY[2]), sale("9", "a", DAY[2])])
    want = [("a", "9"), ("a", "9"), ("b", "2")]
    for _ in range(2):
        apply_deliveries(spark, fix, scratch)
        assert units(spark, scratch) == want
    apply_deliveries(spark, raw(spark, "raw_pos_sales", [sale("7", "a", DAY[1])]), scratch)
    assert units(spark, scratch) == want


def test_a_failed_correction_leaves_the_table_whole(spark, scratch):
    apply_deliveries(spark, raw(spark, "raw_pos_sales", [sale("1", "a", DAY[0])]), scratch)
    fix = raw(spark, "raw_pos_sales", [sale("5", "a", DAY[1]), sale("bad", "a", DAY[1])])
    broken = fix.withColumn("units_sold", F.when(F.col("units_sold") == "bad", F.raise_error(F.lit("unreadable row")))
                            .otherwise(F.col("units_sold")))
    with pytest.raises(Exception, match="unreadable row"):
        apply_deliveries(spark, broken, scratch)
    assert units(spark, scratch) == [("a", "1")]
    apply_deliveries(spark, fix.where("units_sold != 'bad'"), scratch)
    assert units(spark, scratch) == [("a", "5")]


def test_a_reset_switches_to_empty_tables(spark, scratch):
    first = ingest.current_raw_tables(spark, scratch)
    raw(spark, "raw_pos_sales", [sale("1", "a", DAY[0])]).write.mode("append").parquet(f"{first}/raw_pos_sales.parquet")
    assert ingest.current_raw_tables(spark, scratch) == first
    second = ingest.reset_raw_tables(spark, scratch)
    assert ingest.current_raw_tables(spark, scratch) == second != first
    assert [read_raw(spark, second, t).count() for t in RAW_TABLES] == [0] * 7
