"""Writing rows to files with exact, caller-chosen names.

Spark names its output files itself. To produce one file per key at a chosen
path, rows are hash-partitioned by the target name (so each target is
written by exactly one task, in parallel across targets) and written with
``partitionBy``; each single part file is then moved to its target name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import fresh_dir
from shelfwise.sources import storage

TARGET = "_target"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, most: int = 4) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``most`` files open.

    Rows are then written as they come. Otherwise, or with more files in a task, Spark first sorts them by file.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_named_files(spark: SparkSession, df: DataFrame, target: str, root: str,
                      write: Callable[[object, str], None], replace: bool = True) -> list[str]:
    """Write the rows of each distinct ``target`` value to the single file ``root/<target>``.

    ``write(writer, path)`` performs the format-specific write on the
    ``DataFrameWriter`` already partitioned by target. Returns the written
    target names.
    """
    staging = fresh_dir(spark, "named-files")
    keyed = df.withColumnRenamed(target, TARGET)
    with open_files(spark):
        write(keyed.repartition(TARGET).write.partitionBy(TARGET), staging)
    written = []
    for folder in storage.child_dirs(spark, staging):
        if not folder.startswith(f"{TARGET}="):
            continue
        name = storage.unescape_partition(folder[len(TARGET) + 1:])
        parts = storage.data_files(spark, f"{staging}/{folder}")
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {name}, found {len(parts)}")
        storage.rename(spark, parts[0], f"{root.rstrip('/')}/{name}", replace=replace)
        written.append(name)
    return sorted(written)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows once below the shared folder and read them back."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def relative_path(spark: SparkSession, root: str) -> F.Column:
    """The scanned file's path relative to ``root``, '/' separated and without %XX escapes."""
    base = storage.unescape_partition(storage.qualified(spark, root)).rstrip("/") + "/"
    decoded = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return F.when(decoded.startswith(base), F.substr(decoded, F.lit(len(base) + 1)))
