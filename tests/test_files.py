import datetime as dt
import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from shelfwise.sources import files, ingest
from shelfwise.sources.raw import business_schema

from rows import raw


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_listing_keeps_empty_files_and_odd_names(spark, scratch):
    write(f"{scratch}/landing/sales/d0/pos_sales_2025_07 (1).csv", "abc")
    write(f"{scratch}/landing/sales/d0/pos_sales_2025_7.csv", "")
    write(f"{scratch}/landing/master/stores.csv", "x\n")
    os.utime(f"{scratch}/landing/master/stores.csv", (1700000000.9, 1700000000.9))
    got = {r.path: (r.length, r.modified_at) for r in files.list_files(spark, scratch).collect()}
    assert got["landing/sales/d0/pos_sales_2025_07 (1).csv"][0] == 3
    assert got["landing/sales/d0/pos_sales_2025_7.csv"][0] == 0
    assert got["landing/master/stores.csv"] == (2, dt.datetime(2023, 11, 14, 22, 13, 20))
    only = files.list_files(spark, scratch, "landing/sales", "*_7.csv").collect()
    assert [r.path for r in only] == ["landing/sales/d0/pos_sales_2025_7.csv"]


def test_null_tokens_become_null_and_other_text_stays(spark, scratch):
    write(f"{scratch}/p.csv", 'product_id,ean,product_name,category,brand,unit_size,unit_cost,initial_list_price\n'
                              'P1,"007",NULL,,"a, b"," x ",NULL,"1.0"\n'
                              '"P2",4,"say ""hi""",Bier,b,u,1,2\n')
    got = [tuple(r) for r in files.scan_csv_null_tokens(spark, f"{scratch}/p.csv", business_schema("raw_products")).collect()]
    assert got == [("P1", "007", None, None, "a, b", " x ", None, "1.0"), ("P2", "4", 'say "hi"', "Bier", "b", "u", "1", "2")]


def test_matching_scan_reads_only_matching_paths(spark, scratch):
    df = spark.createDataFrame([("2024-07-01", "S1", "P1", "1", "1.00", "0")], business_schema("raw_pos_sales"))
    df.write.parquet(f"{scratch}/sales/d0/year=2024/month=07")
    df.union(df).write.parquet(f"{scratch}/sales/d0/year=2024/month=08")
    write(f"{scratch}/sales/readme.txt", "not data")
    rows = files.scan_matching(spark, scratch, "sales/", r".*month=08/.*[.]parquet", business_schema("raw_pos_sales"))
    got = rows.groupBy("_source_file").count().collect()
    assert sum(r["count"] for r in got) == 2
    assert all(r["_source_file"].startswith("sales/d0/year=2024/month=08/") for r in got)
    assert "year" not in rows.columns


def test_sales_ingest_partitions_by_file_name_and_rejects_bad_names(spark, scratch):
    header = "sale_date,store_id,product_id,units_sold,unit_price,promo_flag\n"
    write(f"{scratch}/landing/sales/d0/pos_sales_2024_07.csv", header + "2024-08-01,S1,P1,1,1.00,0\n2024-07-31,S1,P1,2,,1\n")
    write(f"{scratch}/landing/sales/d0/pos_sales_2024_13.csv", header + "2024-08-01,S1,P1,1,1.00,0\n")
    write(f"{scratch}/landing/sales/d0/pos_sales_2025_7.csv", "")
    result = ingest.ingest_sales_by_month(spark, f"{scratch}/landing", f"{scratch}/raw")
    assert result.rejected == ["sales/d0/pos_sales_2024_13.csv", "sales/d0/pos_sales_2025_7.csv"]
    got = sorted(tuple(r) for r in result.written.collect())
    assert got == [(2024, 7, "2024-07-31", "S1", "P1", "2", None, "1"), (2024, 7, "2024-08-01", "S1", "P1", "1", "1.00", "0")]
    write(f"{scratch}/landing2/sales/d0/pos_sales_2024_08.csv", header + "2024-08-02,S1,P1,5,1.00,0\n")
    again = ingest.ingest_sales_by_month(spark, f"{scratch}/landing2", f"{scratch}/raw")
    assert sorted((r.year, r.month) for r in again.written.collect()) == [(2024, 7), (2024, 7), (2024, 8)]


def test_master_ingest_keeps_text_and_replaces_output(spark, scratch):
    write(f"{scratch}/landing/master/stores.csv",
          'store_id,store_name,city,region,store_format,opened_date\nS001,"Markt \\"Eins\\", Mitte",,Berlin,XL,2020-01-01\n')
    out = ingest.ingest_master_files(spark, f"{scratch}/landing", f"{scratch}/raw").collect()
    assert [tuple(r) for r in out] == [("master/stores.parquet", 1,
                                        "store_id,store_name,city,region,store_format,opened_date")]
    back = spark.read.parquet(f"{scratch}/raw/master/stores.parquet").first()
    assert back.store_name == 'Markt "Eins", Mitte' and back.city is None and back.store_id == "S001"
    ingest.ingest_master_files(spark, f"{scratch}/landing", f"{scratch}/raw")
    assert spark.read.parquet(f"{scratch}/raw/master/stores.parquet").count() == 1


def test_feed_documents_are_copied_whole_and_malformed_ones_fail(spark, scratch):
    doc = {"source": "feed-a", "records": [{"competitor": "A", "ean": "1", "price": 2.5, "observed_at": "2024-07-01"}]}
    write(f"{scratch}/landing/competitor/d0/competitor_prices_2024_07.json", json.dumps(doc, indent=2))
    out = ingest.ingest_feed_documents(spark, f"{scratch}/landing", f"{scratch}/raw").collect()
    assert [r.source_file for r in out] == ["competitor/d0/competitor_prices_2024_07.json"]
    assert json.loads(out[0].document) == doc
    write(f"{scratch}/bad/competitor/d0/competitor_prices_2024_08.json", '{"source": "feed-a", "records": [')
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_feed_documents(spark, f"{scratch}/bad", f"{scratch}/raw2")


def test_raw_load_matches_names_ignoring_case(spark, scratch):
    spark.createDataFrame([("P1", "1", "n", "Bier", "b", "u", "1", "2", "extra")],
                          "PRODUCT_ID string, EAN string, product_name string, Category string, brand string, "
                          "unit_size string, unit_cost string, initial_list_price string, note string") \
        .write.parquet(f"{scratch}/raw/master/d0/products.parquet")
    spark.createDataFrame([("S1", "n")], "store_id string, store_name string").write.parquet(
        f"{scratch}/raw/master/stores.parquet")
    loaded = ingest.load_raw_tables(spark, f"{scratch}/raw", f"{scratch}/tables", ["raw_products", "raw_stores"])
    p = loaded["raw_products"].first()
    assert (p.product_id, p.ean, p.category) == ("P1", "1", "Bier") and "note" not in loaded["raw_products"].columns
    assert p._source_file.startswith("master/d0/products.parquet/") and p._loaded_at is not None
    s = loaded["raw_stores"].first()
    assert (s.store_id, s.store_name, s.region) == ("S1", "n", None)


def test_json_document_scan_rejects_truncated_file(spark, scratch):
    write(f"{scratch}/w/weather.json", '{"daily": {"time": ["2024-07-01"]')
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.scan_json_documents(spark, f"{scratch}/w/weather.json", scratch).collect()


def test_refresh_chain_takes_new_sales_once(spark, scratch):
    """A tiny landing tree made up for the test: four masters, one monthly sales file, two documents."""
    import json
    import os
    from shelfwise.constants import REGIONS, STORE_FORMATS
    from shelfwise.plans.refresh import refresh_landing_to_staging
    landing = os.path.join(scratch, "landing")
    texts = {
        "master/products.csv": "product_id,ean,product_name,category,brand,unit_size,unit_cost,initial_list_price\n"
                               "P0000001,4000000000001,Pils,Bier,Brand,0.5l,0.40,0.99\n",
        "master/stores.csv": "store_id,store_name,city,region,store_format,opened_date\n"
                             f"S001,Store 1,City,{REGIONS[0]},{STORE_FORMATS[0]},2020-01-01\n",
        "master/price_history.csv": "product_id,list_price,valid_from,valid_to\nP0000001,0.99,2024-07-01,9999-12-31\n",
        "master/promotions.csv": "promo_id,product_id,start_date,end_date,discount_pct\n"
                                 "PR000000001,P0000001,2024-07-01,2024-07-07,10\n",
        "sales/north/pos_sales_2024_07.csv": "sale_date,store_id,product_id,units_sold,unit_price,promo_flag\n"
                                             "2024-07-01,S001,P0000001,3,0.89,1\n2024-07-08,S001,P0000001,2,0.99,0\n",
        "competitor/prices_2024_07.json": json.dumps({"source": "feed", "records": [
            {"competitor": "A", "ean": "4000000000001", "price": 1.01, "observed_at": "2024-07-01"}]}),
        "weather/weather.json": json.dumps({"daily": {"time": ["2024-07-01"], "temperature_2m_max": [25.0],
                                                      "temperature_2m_min": [14.5], "precipitation_sum": [0.0]}}),
    }
    for name, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(landing, name)), exist_ok=True)
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)
    args = [os.path.join(scratch, d) for d in ("raw", "tables", "checkpoints")]
    first = {(r.step, r.item): r.value for r in refresh_landing_to_staging(spark, landing, *args).collect()}
    again = {(r.step, r.item): r.value for r in refresh_landing_to_staging(spark, landing, *args).collect()}
    assert first[("pending_files", "sales")] == 1 and again.get(("pending_files", "sales"), 0) == 0
    for summary in (first, again):
        assert summary[("raw_rows", "RAW_POS_SALES")] == 2
        assert summary[("raw_rows", "RAW_PRODUCTS")] == 1 and summary[("raw_rows", "RAW_WEATHER")] == 1
        assert len([k for k in summary if k[0] == "rule_failures"]) == 34
        assert {k: v for k, v in summary.items() if k[0] == "rule_failures" and v} == {}


def test_named_files_are_written_without_sorting(spark, scratch):
    """A task holds more names than it keeps files open for; every name still gets one file with all its rows."""
    from pyspark.sql import functions as F
    from shelfwise.sources import writers
    rows, kept = spark.range(3000).select((F.col("id") % 30).cast("string").alias("name"), "id"), []

    def write(writer, path):
        kept.append(int(spark.conf.get(writers.OPEN_FILES)))
        writer.parquet(path)

    names = writers.write_named_files(spark, rows, "name", scratch, write)
    assert kept[0] > 1 and int(spark.conf.get(writers.OPEN_FILES)) == 0
    assert len(names) == 30 and all(spark.read.parquet(f"{scratch}/{n}").where(F.col("id") % 30 == int(n)).count() == 100 for n in names)
