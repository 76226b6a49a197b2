"""Current dimension rows: one product row and one store row per key.

A master may list a key more than once (a re-listed product, a reopened
store). These resolve each key to one row with a deterministic rule and an
ordinary aggregation, so the work is partial-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_row(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Per non-null ``key``, the row that is greatest by ``order`` (nulls lowest)."""
    payload = F.struct(*[F.col(c) for c in columns])
    ranking = F.struct(*[F.col(c) for c in order])
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(payload, ranking).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns]))


# Attributes the reports read from the current rows. The winning row is
# carried through an aggregation, where Spark cannot prune unused fields, so
# only these are carried (long free-text columns such as names stay behind).
PRODUCT_COLUMNS = ["ean", "category", "unit_cost_eur", "initial_list_price_eur", "loaded_at"]

STORE_COLUMNS = ["store_format", "opened_date", "loaded_at"]


def product_rows(stg_products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per product_id the row with the latest load time, then the greatest initial list price."""
    return latest_row(stg_products, "product_id", ["loaded_at", "initial_list_price_eur"], columns or PRODUCT_COLUMNS)


def store_rows(stg_stores: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per store_id the row with the latest load time, then the latest opening date."""
    return latest_row(stg_stores, "store_id", ["loaded_at", "opened_date"], columns or STORE_COLUMNS)
