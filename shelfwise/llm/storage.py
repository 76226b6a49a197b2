"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import fresh_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows once below the shared folder and read them back.

    Later steps then read files that outlive any executor, and every reader sees the same rows even if
    the plan behind them would split or order its input anew.
    """
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
