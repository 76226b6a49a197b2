"""Load reconciliation: row counts per table, file, month and load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def first_loads(rows: DataFrame) -> DataFrame:
    """Staged rows without those that a later load of the same source file repeats.

    The load times, one per file, are sent to every task, so the rows are not shuffled by file.
    """
    first = rows.groupBy(F.col("source_file").alias("file")).agg(F.min("loaded_at").alias("first_loaded_at"))
    kept = rows.join(F.broadcast(first), F.col("source_file").eqNullSafe(F.col("file")))
    return kept.where(F.col("loaded_at").eqNullSafe(F.col("first_loaded_at"))).select(*rows.columns)


def reconcile_raw_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw table with its stored row count (documents, not records, for JSON tables).

    A global count always yields one row, so an empty table reports 0.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name.upper()).alias("table_name"), "row_count")
             for name, df in raw_tables.items()]
    return reduce(DataFrame.unionByName, parts)


def rows_per_source_file(raw_sales: DataFrame) -> DataFrame:
    return (raw_sales.groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def first_source_files(raw_sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` source files that sort first by name (byte order), with their row counts."""
    return rows_per_source_file(raw_sales).orderBy("source_file").limit(n)


def rows_per_month(sales: DataFrame) -> DataFrame:
    """Rows per month of sale (``yyyy_MM``; null dates form their own row) plus a TOTAL row.

    One rollup pass computes both; ``grouping`` tells the total row apart
    from the group of null dates.
    """
    month = F.date_format(F.col("sale_date"), "yyyy_MM").alias("month")
    out = (sales.select(month).rollup("month")
           .agg(F.count(F.lit(1)).alias("row_count"), F.grouping("month").alias("g")))
    return out.select(F.when(F.col("g") == 1, F.lit("TOTAL")).otherwise(F.col("month")).alias("month"),
                      "row_count")


FILE_MONTH = r"pos_sales_([0-9]{4})_([0-9]{2})[^/]*$"


def late_rows_by_file(sales: DataFrame) -> DataFrame:
    """Per monthly file, the rows whose sale month differs from the month in the file name."""
    file_month = F.concat_ws("_", F.regexp_extract("source_file", FILE_MONTH, 1),
                             F.regexp_extract("source_file", FILE_MONTH, 2))
    named = F.col("source_file").rlike(FILE_MONTH)
    late = sales.where(F.col("sale_date").isNotNull() & named
                       & (F.date_format("sale_date", "yyyy_MM") != file_month))
    return (late.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("sale_date").alias("first_sale_date"),
                 F.max("sale_date").alias("last_sale_date")))


def repeated_loads(raw_sales: DataFrame) -> DataFrame:
    """Files loaded at two or more distinct times, one row per file and load."""
    loads = (raw_sales.groupBy(F.col("_source_file").alias("source_file"), F.col("_loaded_at").alias("loaded_at"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    per_file = Window.partitionBy("source_file")
    ordered = per_file.orderBy("loaded_at")
    return (loads.withColumn("loads", F.count(F.lit(1)).over(per_file))
            .where(F.col("loads") > 1)
            .select("source_file", "loaded_at", "row_count",
                    F.row_number().over(ordered).cast("int").alias("load_number")))
