"""Exact duplicates: keep one row of every group of equal texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def largest_id_of_copies(rows: DataFrame, salts: int = 32) -> DataFrame:
    """``(digest, keep_id, group_size)`` for every text that occurs more than once.

    ``rows`` has ``id``, ``digest`` and ``content``. Copies are combined in three steps: inside each task
    before the first shuffle, per (text, salt) after it, and per text at last, so a text held by a third of
    all rows reaches the last step as at most ``salts`` rows. Each step groups by the content itself, and
    two contents under one digest stop the job.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(salts))
    by_salt = (rows.groupBy("digest", "content", salt.alias("salt"))
               .agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n")))
    by_text = by_salt.groupBy("digest", "content").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    by_digest = by_text.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                                              F.count(F.lit(1)).alias("contents"))
    return (by_digest.where("group_size > 1")
            .select("digest", "keep_id",
                    F.when(F.col("contents") == 1, F.col("group_size"))
                    .otherwise(F.raise_error(F.lit("two different texts share one SHA-256 digest")).cast("long"))
                    .alias("group_size")))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text: Column | None = None) -> DataFrame:
    """One row per document with the id of the copy that stays.

    Columns: the id, ``keep_id`` (largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. A null id counts as smaller than any other; a group of
    null ids only has a null ``keep_id``. Of repeated rows with the same id and text exactly one is kept.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    content = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.sha2(content, 256).alias("digest"), content.alias("content"))
    found = largest_id_of_copies(rows)
    marked = (rows.select("id", "digest").join(found, "digest", "left")
              .select("id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "digest"))
    repeat = F.row_number().over(Window.partitionBy("digest", "id").orderBy("id"))
    return marked.select(F.col("id").alias(id_column), "keep_id", "group_size",
                         (F.col("id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"),
                         F.col("digest").alias("text_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal text that stays in its place."""
    return mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
