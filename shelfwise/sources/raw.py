"""Raw-layer tables: every business column is text, plus load lineage.

Each raw table is read with an explicit all-text schema, never by type
inference (an EAN must stay text). Columns are matched by name, so a file
written with upper-case names or an extra column reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINEAGE = ["_source_file", "_loaded_at"]

BUSINESS_COLUMNS = {
    "raw_products": ["product_id", "ean", "product_name", "category", "brand", "unit_size",
                     "unit_cost", "initial_list_price"],
    "raw_stores": ["store_id", "store_name", "city", "region", "store_format", "opened_date"],
    "raw_price_history": ["product_id", "list_price", "valid_from", "valid_to"],
    "raw_promotions": ["promo_id", "product_id", "start_date", "end_date", "discount_pct"],
    "raw_pos_sales": ["sale_date", "store_id", "product_id", "units_sold", "unit_price", "promo_flag"],
    "raw_competitor_prices": ["raw_json"],
    "raw_weather": ["raw_json"],
}

RAW_TABLES = list(BUSINESS_COLUMNS)

# Feeds that come beside the seven raw tables.
FEED_COLUMNS = {
    "raw_sales_redeliveries": BUSINESS_COLUMNS["raw_pos_sales"],
    "raw_price_notices": ["product_id", "valid_from", "list_price", "status"],
    "raw_shelf_checks": ["store_id", "competitor", "ean", "price", "observed_at"],
}

DOCUMENT_TABLES = {"raw_competitor_prices", "raw_weather"}

FILE_LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("container", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])


def business_schema(table: str) -> T.StructType:
    """All-text schema of a raw table's business columns."""
    return T.StructType([T.StructField(c, T.StringType()) for c in (BUSINESS_COLUMNS | FEED_COLUMNS)[table]])


def raw_schema(table: str) -> T.StructType:
    """Schema of a stored raw table: business text columns plus lineage."""
    fields = list(business_schema(table).fields)
    fields.append(T.StructField("_source_file", T.StringType()))
    fields.append(T.StructField("_loaded_at", T.TimestampType()))
    return T.StructType(fields)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a stored raw table ``<folder>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(raw_schema(table)).parquet(table_path(folder, table))


def read_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read a storage listing table ``<folder>/file_listing.parquet``."""
    return spark.read.schema(FILE_LISTING_SCHEMA).parquet(table_path(folder, "file_listing"))
