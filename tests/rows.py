"""Small raw tables built by the tests, with lineage columns filled in."""

from __future__ import annotations

import datetime as dt

from shelfwise.sources.raw import BUSINESS_COLUMNS, raw_schema

LOADED = dt.datetime(2024, 7, 2, 4, 0, 0)


def raw(spark, table, rows, source="test/file.parquet", loaded=LOADED):
    """Rows of business text values; lineage defaults to one file and one load time."""
    width = len(BUSINESS_COLUMNS[table])
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == width:
            r = r + (source, loaded)
        elif len(r) == width + 1:
            r = r + (loaded,)
        full.append(r)
    return spark.createDataFrame(full, raw_schema(table))
