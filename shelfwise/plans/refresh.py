"""The whole chain from landed files to checked staging relations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import manifest, quality, reconcile
from shelfwise.operators.staging import STAGING
from shelfwise.plans.tables import Warehouse
from shelfwise.session import shared_dir
from shelfwise.sources import files, ingest
from shelfwise.sources.raw import RAW_TABLES, table_path
from shelfwise.streaming import incremental


def storage_listing(spark: SparkSession, landing: str, raw: str) -> DataFrame:
    """One listing of both containers, with paths prefixed ``landing/`` and ``raw/``."""
    parts = [files.list_files(spark, root).select(F.concat(F.lit(f"{name}/"), "path").alias("path"),
                                                 F.lit(name).alias("container"), "length", "modified_at")
             for name, root in (("landing", landing), ("raw", raw))]
    return parts[0].unionByName(parts[1])


def refresh_landing_to_staging(spark: SparkSession, landing: str, raw: str, tables: str,
                               checkpoints: str) -> DataFrame:
    """Convert landed files, load the raw tables, stage, test and reconcile.

    Masters and documents are converted and reloaded whole on every run
    (they are replaced in place upstream); monthly sales files not converted
    before are converted by month and taken into the raw sales table incrementally, so a rerun
    without new files adds no sales row. Returns a summary with one row per
    (step, item): pending landing files per folder before the run, rows per
    raw table after it, and failures per declared quality rule.
    """
    listing = storage_listing(spark, landing, raw)
    new = {row.path.removeprefix("landing/") for row in manifest.pending_landing_files(listing).select("path").collect()}
    before = manifest.ingest_summary(listing).select(
        F.lit("pending_files").alias("step"), F.col("folder").alias("item"), F.col("files_new").alias("value"))
    shared_dir(spark)
    before = before.checkpoint()
    ingest.ingest_master_files(spark, landing, raw)
    ingest.ingest_sales_by_month(spark, landing, raw, only=new)
    ingest.ingest_feed_documents(spark, landing, raw)
    batch_tables = [t for t in RAW_TABLES if t != "raw_pos_sales"]
    for table in batch_tables:
        path = table_path(tables, table)
        scanned = ingest.scan_raw_table(spark, raw, table)
        if scanned is not None:
            rows = scanned.select(*ingest.BUSINESS_COLUMNS[table], "_source_file",
                                  F.current_timestamp().alias("_loaded_at"))
            rows.write.mode("overwrite").parquet(path)
    incremental.load_incremental(spark, f"{raw.rstrip('/')}/sales", table_path(tables, "raw_pos_sales"),
                                 f"{checkpoints.rstrip('/')}/raw_pos_sales")
    w = Warehouse(spark, tables)
    counts = reconcile.reconcile_raw_counts({t: w.raw(t) for t in RAW_TABLES}).select(
        F.lit("raw_rows").alias("step"), F.col("table_name").alias("item"), F.col("row_count").alias("value"))
    report = quality.quality_report(spark, {name: w.staged(name) for name in STAGING}).select(
        F.lit("rule_failures").alias("step"),
        F.concat_ws(".", "model", "column_name", "test").alias("item"), F.col("failures").alias("value"))
    return reduce(DataFrame.unionByName, [before, counts, report])
