"""A file layout in which a search by any of several columns reads only part of the files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.writers import stored

BITS = 4


def limits(rows: DataFrame, columns: list[str], sample_rows: int = 50_000) -> dict[str, list[str]]:
    """Values that cut each column into 16 parts of about equal rows, from a bounded sample."""
    share = min(1.0, sample_rows / max(rows.count(), 1))
    sample = rows.select(*columns).sample(share, seed=1).limit(2 * sample_rows).toArrow()
    found = {}
    for column in columns:
        values = sorted(v for v in sample.column(column).to_pylist() if v is not None)
        found[column] = [values[len(values) * i // 2 ** BITS] for i in range(1, 2 ** BITS)] if values else []
    return found


def place_on_curve(cuts: dict[str, list[str]]) -> Column:
    """Number of a row's cell on a curve that takes one bit of each column in turn, so near cells share columns' parts."""
    parts = [reduce(lambda a, b: a + b, [F.coalesce((F.col(c) >= v).cast("int"), F.lit(0)) for v in values], F.lit(0)) for c, values in cuts.items()]
    bits = [F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(parts) + i) for i, part in enumerate(parts) for bit in range(BITS)]
    return reduce(lambda a, b: a + b, bits)


def write_clustered(rows: DataFrame, columns: list[str], path: str, files: int = 64) -> None:
    """Write every row unchanged to ``files`` files of about equal size, along a curve over all ``columns``.

    Each file then spans a small range of every column, which its Parquet statistics show to readers. Cells with many
    rows are split further by the columns themselves.
    """
    place = place_on_curve(limits(rows, columns))
    rows.repartitionByRange(files, place, *columns, F.xxhash64(*rows.columns)).write.parquet(path)


def file_values(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column in each file, stored so that text is compared among these few rows only."""
    return stored(rows.select(F.col("_metadata.file_path").alias("file"), column).distinct(), "file-values")


def read_shares(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Per column, the mean share of files that a search for one of its values has to read.

    A file's smallest and greatest value are taken from its distinct ones, since Spark sorts all rows that it compares
    as text.
    """
    rows = spark.read.parquet(path)
    parts = []
    for column in columns:
        held = file_values(rows, column)
        spans = held.groupBy("file").agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()
        within = [F.coalesce(F.col(column).between(s["low"], s["high"]).cast("int"), F.lit(0)) for s in spans]
        hits = reduce(lambda a, b: a + b, within, F.lit(0))
        parts.append(held.select(column).where(F.col(column).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("distinct_values"), F.avg(hits).alias("hits"))
                     .select(F.lit(column).alias("column_name"), "distinct_values", F.lit(len(spans)).cast("bigint").alias("files"),
                             (F.col("hits") / max(len(spans), 1)).alias("read_share")))
    return reduce(DataFrame.union, parts)
