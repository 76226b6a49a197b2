"""Reconciliation reports over the raw tables of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import reconcile
from shelfwise.plans.tables import Warehouse
from shelfwise.sources.raw import RAW_TABLES


def reconcile_raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row counts of the seven raw tables."""
    w = Warehouse(spark, folder)
    return reconcile.reconcile_raw_counts({t: w.raw(t) for t in RAW_TABLES})


def rows_per_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows per loaded source file."""
    return reconcile.rows_per_source_file(Warehouse(spark, folder).raw("raw_pos_sales"))


def first_source_files(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw sales source files by name, with row counts."""
    return reconcile.first_source_files(Warehouse(spark, folder).raw("raw_pos_sales"), n)


def rows_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales rows per month of sale, with the grand total."""
    return reconcile.rows_per_month(Warehouse(spark, folder).sales)


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows delivered in a monthly file of another month."""
    return reconcile.late_rows_by_file(Warehouse(spark, folder).sales)


def repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales files loaded more than once, one row per load."""
    return reconcile.repeated_loads(Warehouse(spark, folder).raw("raw_pos_sales"))
