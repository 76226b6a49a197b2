"""Landing-file manifests over a storage listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import manifest
from shelfwise.plans.tables import Warehouse


def pending_landing_files(spark: SparkSession, folder: str, overwrite: bool = False) -> DataFrame:
    """Landing files not yet converted into the raw container, by name."""
    return manifest.pending_landing_files(Warehouse(spark, folder).file_listing, overwrite)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files to take and skip, and bytes to take, per landing folder."""
    return manifest.ingest_summary(Warehouse(spark, folder).file_listing)
