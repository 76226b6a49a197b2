"""Landing to raw: convert landed files and append them to the raw tables.

Landing holds files exactly as delivered (CSV, JSON). Conversion keeps every
column as text. Loads append to raw tables and stamp each row with its
source file (relative path) and one load time per load statement.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources import files, storage, versioned
from shelfwise.sources.raw import (BUSINESS_COLUMNS, DOCUMENT_TABLES, RAW_TABLES, business_schema, raw_schema,
                                   table_path)
from shelfwise.sources.writers import open_files, relative_path, write_named_files

SALES_FILE = re.compile(r"^pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$")

# Where each raw table's files live below the raw container, as (folder, path pattern). A master
# may be one file or a folder of part files under the same name.
PARTS = r"(/[^/]+\.parquet)?"
RAW_SOURCES = {
    "raw_products": ("master", r"(.*/)?products\.parquet" + PARTS),
    "raw_stores": ("master", r"(.*/)?stores\.parquet" + PARTS),
    "raw_price_history": ("master", r"(.*/)?price_history\.parquet" + PARTS),
    "raw_promotions": ("master", r"(.*/)?promotions\.parquet" + PARTS),
    "raw_pos_sales": ("sales", r".*\.parquet"),
    "raw_competitor_prices": ("competitor", r".*\.json"),
    "raw_weather": ("weather", r".*\.json"),
}


def _single_parquet(writer, path):
    writer.mode("overwrite").option("compression", "snappy").parquet(path)


def ingest_master_files(spark: SparkSession, landing: str, raw: str, names: list[str] | None = None) -> DataFrame:
    """Convert landed master CSV files into one Snappy Parquet file each, every column as text.

    ``names`` are paths relative to ``landing`` (default: every CSV below
    ``master/``). Each CSV is read with its own header, since the masters
    differ in layout; the output ``raw/<same path>.parquet`` replaces an
    earlier file of that name. Returns one row per written file with its
    row count and header names.
    """
    if names is None:
        names = storage.readable(sorted(
            "master/" + e.path for e in storage.list_tree(spark, f"{landing.rstrip('/')}/master", "*.csv")))
    results = []
    for name in names:
        df = files.scan_csv(spark, f"{landing.rstrip('/')}/{name}")
        target = re.sub(r"\.csv$", ".parquet", name)
        write_named_files(spark, df.withColumn("_name", F.lit(target)), "_name", raw, _single_parquet)
        written = spark.read.parquet(f"{raw.rstrip('/')}/{target}")
        results.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(target).alias("file"), "row_count", F.lit(",".join(df.columns)).alias("column_names")))
    if not results:
        return spark.createDataFrame([], "file string, row_count bigint, column_names string")
    return reduce(DataFrame.unionByName, results)


def name_files(spark: SparkSession, folder: str, stem: str) -> None:
    """Give the part files of one written partition the delivery name: ``stem.parquet``, then ``stem.partN.parquet``."""
    for i, path in enumerate(storage.data_files(spark, folder)):
        target = f"{folder}/{stem}.parquet" if i == 0 else f"{folder}/{stem}.part{i}.parquet"
        if path.rsplit("/", 1)[-1] != target.rsplit("/", 1)[-1]:
            storage.rename(spark, path, target)


@dataclass
class SalesIngest:
    written: DataFrame      # the converted rows read back: year, month, then the text columns
    rejected: list[str]     # landing files whose name does not follow pos_sales_YYYY_MM.csv


SALES_READ_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
                                 + business_schema("raw_pos_sales").fields)


def ingest_sales_by_month(spark: SparkSession, landing: str, raw: str, folder: str = "sales",
                          only: set[str] | None = None) -> SalesIngest:
    """Convert monthly sales CSV files into Parquet partitioned by year and month from each file's name.

    Every folder below ``landing/<folder>`` is converted in one scan to the
    same folder below ``raw/<folder>``; rows keep the partition of their
    file even when their sale date belongs to another month. Badly named
    files are reported and skipped. Only the partitions present in the input
    are replaced. With ``only``, other files (paths below ``landing``) are left out.
    """
    entries = storage.list_tree(spark, f"{landing.rstrip('/')}/{folder}", "*.csv")
    accepted = [e for e in entries if SALES_FILE.match(e.path.rsplit("/", 1)[-1])
                and (only is None or f"{folder}/{e.path}" in only)]
    rejected = sorted(f"{folder}/{e.path}" for e in entries if not SALES_FILE.match(e.path.rsplit("/", 1)[-1]))
    by_dir: dict[str, list[str]] = {}
    for e in accepted:
        sub = e.path.rsplit("/", 1)[0] if "/" in e.path else ""
        by_dir.setdefault(sub, []).append(e.path)
    outputs = []
    for sub, names in sorted(by_dir.items()):
        src = f"{landing.rstrip('/')}/{folder}" + (f"/{sub}" if sub else "")
        dst = f"{raw.rstrip('/')}/{folder}" + (f"/{sub}" if sub else "")
        paths = [f"{landing.rstrip('/')}/{folder}/{n}" for n in names]
        df = files.scan_csv(spark, paths, business_schema("raw_pos_sales"))
        name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
        # Partition values stay text so folders read month=07, as delivered names do;
        # reading back with an integer schema turns them into numbers.
        parts = df.select(F.regexp_extract(name, SALES_FILE.pattern, 1).alias("year"),
                          F.regexp_extract(name, SALES_FILE.pattern, 2).alias("month"), *df.columns)
        with open_files(spark):
            (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "month").parquet(dst))
        for n in names:
            year, month = SALES_FILE.match(n.rsplit("/", 1)[-1]).groups()
            name_files(spark, f"{dst}/year={year}/month={month}", f"pos_sales_{year}_{month}")
        outputs.append((src, dst))
    if not outputs:
        return SalesIngest(spark.createDataFrame([], SALES_READ_SCHEMA), rejected)
    written = reduce(DataFrame.unionByName, [
        spark.read.schema(SALES_READ_SCHEMA).option("basePath", dst).parquet(dst) for _, dst in outputs])
    written = written.select(*SALES_READ_SCHEMA.fieldNames())
    return SalesIngest(written, rejected)


def _copy_text(writer, path):
    writer.mode("overwrite").option("lineSep", "\n").text(path)


def ingest_feed_documents(spark: SparkSession, landing: str, raw: str,
                          folders: tuple[str, ...] = ("competitor", "weather"), name_glob: str = "*.json") -> DataFrame:
    """Copy every landed JSON document whole into the raw container at the same relative path.

    Each file is read as one value, checked to be valid JSON (a malformed
    file fails the job) and written back unflattened. Returns one row per
    copied file with the copied document.
    """
    names = storage.readable(sorted(f"{f}/{e.path}" for f in folders
                                    for e in storage.list_tree(spark, f"{landing.rstrip('/')}/{f}", name_glob)))
    if not names:
        return spark.createDataFrame([], "source_file string, document string")
    docs = files.scan_json_documents(spark, [f"{landing.rstrip('/')}/{n}" for n in names], landing)
    write_named_files(spark, docs.select(F.col("raw_json").alias("value"), "_source_file"), "_source_file", raw,
                      _copy_text)
    copied = spark.read.text([f"{raw.rstrip('/')}/{n}" for n in names], wholetext=True)
    return copied.select(relative_path(spark, raw).alias("source_file"), F.col("value").alias("document"))


def scan_raw_table(spark: SparkSession, raw: str, table: str) -> DataFrame | None:
    """Rows of the raw files that feed ``table``, with ``_source_file`` relative to ``raw``."""
    folder, pattern = RAW_SOURCES[table]
    paths = [f"{raw.rstrip('/')}/{p}" for p in files.matching_files(spark, raw, folder, f"{folder}/{pattern}")]
    if not paths:
        return None
    if table in DOCUMENT_TABLES:
        return files.scan_json_documents(spark, paths, raw)
    return files.scan_parquet_by_name(spark, paths, business_schema(table), raw)


def load_raw_tables(spark: SparkSession, raw: str, tables_root: str,
                    tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Append the raw files into the raw tables stored below ``tables_root``, one load statement each.

    Business columns match by name ignoring case (missing ones are null,
    extra ones dropped); every row gets its relative source path and the
    statement's load time. Tables are stored as ``<tables_root>/<table>.parquet``
    so the staging relations can read them directly. Returns each table as
    stored after the load.
    """
    loaded = {}
    for table in tables or list(RAW_SOURCES):
        scanned = scan_raw_table(spark, raw, table)
        target = table_path(tables_root, table)
        if scanned is not None:
            rows = scanned.select(*BUSINESS_COLUMNS[table], "_source_file",
                                  F.current_timestamp().alias("_loaded_at"))
            rows.write.mode("append").parquet(target)
        if storage.exists(spark, target):
            loaded[table] = spark.read.parquet(target)
    return loaded


def reset_raw_tables(spark: SparkSession, root: str) -> str:
    """Replace the raw tables below ``root`` with empty ones and return the folder that holds them.

    The tables and the progress of their incremental loads share one folder. A reset fills a new folder and
    then makes it the current one, so a reset that fails midway leaves the earlier tables in use. Their files
    stay for readers that still have them open.
    """
    folder = f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}"
    for table in RAW_TABLES:
        spark.createDataFrame([], raw_schema(table)).write.parquet(table_path(folder, table))
    versioned.commit(spark, spark.createDataFrame([(folder,)], "folder string"), f"{root.rstrip('/')}/current")
    return folder


def current_raw_tables(spark: SparkSession, root: str) -> str:
    """The folder that holds the raw tables below ``root``; the first call creates them empty."""
    current = versioned.read_latest(spark, f"{root.rstrip('/')}/current")
    return reset_raw_tables(spark, root) if current is None else current.first()["folder"]


def progress_path(folder: str, table: str) -> str:
    """Where the incremental load of a raw table keeps the list of files it has taken."""
    return f"{folder.rstrip('/')}/progress/{table}"
