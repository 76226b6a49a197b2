"""Storage manifests: which landed files still need converting, and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_NAME = r"^landing/sales/(.*/)?pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$"


def expected_raw_path(path: F.Column) -> F.Column:
    """Raw path a landing file converts to; null when the name has no conversion rule.

    Monthly sales land in year and month partitions taken from the file
    name; other CSV files become Parquet; JSON files are copied unchanged.
    """
    is_sales = path.startswith("landing/sales/") & path.endswith(".csv")
    body = F.regexp_replace(path, "^landing/", "")
    sales_target = F.concat(
        F.lit("raw/sales/"), F.regexp_extract(path, SALES_NAME, 1),
        F.lit("year="), F.regexp_extract(path, SALES_NAME, 2),
        F.lit("/month="), F.regexp_extract(path, SALES_NAME, 3),
        F.lit("/pos_sales_"), F.regexp_extract(path, SALES_NAME, 2), F.lit("_"),
        F.regexp_extract(path, SALES_NAME, 3), F.lit(".parquet"))
    return (F.when(is_sales & path.rlike(SALES_NAME), sales_target)
            .when(is_sales, F.lit(None).cast("string"))
            .when(path.endswith(".csv"), F.concat(F.lit("raw/"), F.regexp_replace(body, r"\.csv$", ".parquet")))
            .when(path.endswith(".json"), F.concat(F.lit("raw/"), body)))


def landing_with_targets(listing: DataFrame, overwrite: bool = False) -> DataFrame:
    """Landing files with their expected raw path and whether they are pending."""
    landing = (listing.where(F.col("container") == "landing")
               .select("path", "length", expected_raw_path(F.col("path")).alias("target")))
    raw = listing.where(F.col("container") == "raw").select(F.col("path").alias("target"),
                                                            F.lit(True).alias("converted"))
    flagged = landing.join(raw, "target", "left")
    pending = F.lit(True) if overwrite else F.col("converted").isNull()
    return flagged.select("path", "target", "length", pending.alias("pending"))


def pending_landing_files(listing: DataFrame, overwrite: bool = False) -> DataFrame:
    """Landing files whose expected raw path is not in the listing (every file when ``overwrite``)."""
    return landing_with_targets(listing, overwrite).where(F.col("pending")).select("path", "target", "length")


def ingest_summary(listing: DataFrame) -> DataFrame:
    """Files to take and skip, and bytes to take, per top landing folder."""
    flagged = landing_with_targets(listing).withColumn("folder", F.split(F.col("path"), "/").getItem(1))
    return (flagged.groupBy("folder")
            .agg(F.count_if(F.col("pending")).alias("files_new"), F.count_if(~F.col("pending")).alias("files_skipped"),
                 F.coalesce(F.sum(F.when(F.col("pending"), F.col("length"))), F.lit(0)).cast("bigint")
                 .alias("bytes_new")))
