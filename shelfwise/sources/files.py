"""Scans of landed and raw files: CSV, whole JSON documents, Parquet by name, manifests."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.casts import valid_json
from shelfwise.sources import storage
from shelfwise.sources.writers import relative_path

# Landing CSV dialect: header line, comma separator, double-quote quoting,
# backslash escape; an empty field is null.
LANDING_CSV = {"header": "true", "sep": ",", "quote": '"', "escape": "\\", "nullValue": "",
               "inferSchema": "false", "mode": "FAILFAST", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])


def scan_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Header CSV with every column as text, named by the header (or checked against ``schema``)."""
    reader = spark.read.options(**LANDING_CSV)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(paths)


def scan_csv_null_tokens(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                         tokens: tuple[str, ...] = ("", "NULL")) -> DataFrame:
    """CSV whose header is skipped and whose columns come from ``schema``; fields equal to a token are null.

    Only one null token can be given to the CSV reader, so fields are read as
    text and mapped to null afterwards; every other field is kept unchanged.
    """
    df = (spark.read.schema(schema).option("header", "true").option("enforceSchema", "true")
          .option("quote", '"').option("escape", '"').option("nullValue", None)
          .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false").option("mode", "FAILFAST").csv(paths))
    return df.select(*[F.when(~F.col(c).isin(list(tokens)), F.col(c)).alias(c) for c in schema.fieldNames()])


def scan_json_documents(spark: SparkSession, paths: str | list[str], root: str) -> DataFrame:
    """One row per JSON file holding its whole document as text, with its path relative to ``root``.

    A file that is not exactly one valid JSON document fails the job.
    """
    docs = spark.read.text(paths, wholetext=True).select(
        F.col("value").alias("raw_json"), relative_path(spark, root).alias("_source_file"))
    return docs.select(valid_json(F.col("raw_json")).alias("raw_json"), "_source_file")


def scan_parquet_by_name(spark: SparkSession, paths: str | list[str], schema: T.StructType, root: str) -> DataFrame:
    """Parquet files read into ``schema``: columns match by name ignoring case, missing ones are null.

    Files are searched at any depth; folder names are not turned into columns.
    """
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(
        *([paths] if isinstance(paths, str) else paths))
    return df.select(*schema.fieldNames(), relative_path(spark, root).alias("_source_file"))


def list_files(spark: SparkSession, root: str, folder: str = "", name_glob: str = "*") -> DataFrame:
    """Manifest of every file below ``root/folder`` whose name matches the glob.

    Paths are relative to ``root``; times are truncated to whole seconds.
    Empty files are listed too.
    """
    base = f"{root.rstrip('/')}/{folder.strip('/')}" if folder else root
    prefix = f"{folder.strip('/')}/" if folder else ""
    rows = [(prefix + e.path, e.length, e.modified_ms // 1000) for e in storage.list_tree(spark, base, name_glob)]
    raw = spark.createDataFrame(rows, "path string, length long, seconds long")
    return raw.select("path", "length", F.timestamp_seconds("seconds").alias("modified_at"))


def matching_files(spark: SparkSession, root: str, prefix: str, pattern: str) -> list[str]:
    """Relative paths below ``root/prefix`` that match ``pattern`` as a whole."""
    regex = re.compile(pattern)
    base = f"{root.rstrip('/')}/{prefix.strip('/')}"
    found = [f"{prefix.strip('/')}/{e.path}" for e in storage.list_tree(spark, base)]
    return storage.readable(sorted(p for p in found if regex.fullmatch(p)))


def scan_matching(spark: SparkSession, root: str, prefix: str, pattern: str, schema: T.StructType) -> DataFrame:
    """Read only the Parquet files below a prefix whose relative path matches a regular expression."""
    paths = [f"{root.rstrip('/')}/{p}" for p in matching_files(spark, root, prefix, pattern)]
    if not paths:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("_source_file", T.StringType())]))
    return scan_parquet_by_name(spark, paths, schema, root)
