"""Monthly files that did not arrive in time, reported from a stream of storage listings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.sources.raw import FILE_LISTING_SCHEMA
from shelfwise.streaming.aggregates import read_log, write_batch
from shelfwise.streaming.incremental import file_stream

MONTHLY_FILE = r"^raw/(sales|competitor)/([^/]+)/(?:.*/)?[^/]*_([0-9]{4})_(0[1-9]|1[0-2])\.[^/.]+$"
UPDATES = "feed string, division string, month int, due long, arrived long"
STATE = "first int, judged int, in_time array<int>"


def due_ms(month: int, day: int) -> int:
    """Midnight UTC on ``day`` of the following month; months count from year 0."""
    year, following = divmod(month + 1, 12)
    return int(dt.datetime(year, following + 1, day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def judge_division(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState, day: int) -> Iterator[pd.DataFrame]:
    """Log a division's arrivals, and each owed month once when its due time has passed without a file.

    The state holds the first month with a file, the month up to which all are judged, and the months whose
    file came in time: a few numbers per division, whatever the size of the listing.
    """
    if key[0] is None:
        return
    old_first, judged, in_time = state.get if state.exists else (None, None, [])
    first, in_time = old_first, set(in_time)
    for batch in batches:
        arrived = batch.groupby("month")["modified"].min()
        if len(arrived):
            months = [int(month) for month in arrived.index]
            first = min(months if first is None else [first, *months])
            in_time |= {month for month, at in zip(months, arrived) if at < due_ms(month, day) * 1000}
            yield pd.DataFrame({"feed": key[0], "division": key[1], "month": months, "due": None, "arrived": arrived.to_numpy()})
    # The watermark stays one millisecond behind the latest listing entry.
    clock = state.getCurrentWatermarkMs() + 1
    month, late = first, []
    while due_ms(month, day) <= clock:
        if month not in in_time and (judged is None or not old_first <= month < judged):
            late.append(month)
        month += 1
    if late:
        yield pd.DataFrame({"feed": key[0], "division": key[1], "month": late, "due": [due_ms(m, day) * 1000 for m in late],
                            "arrived": None})
    state.update((first, month, sorted(in_time)))
    state.setTimeoutTimestamp(due_ms(month, day) - 2)


def start_overdue_files(spark: SparkSession, source: str, out: str, checkpoint: str, day: int = 10,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Watch a storage listing, streamed in order of ``modified_at``, for monthly files that are overdue.

    A feed's division owes one file for every month from the first month it has a file for, due on ``day`` of the
    following month. The clock is the latest entry of the whole listing, so the entries of one division, or of no
    monthly file at all, make the files of others overdue. Timers in the keyed state report a missing file when
    that happens, without waiting for it to arrive.
    """
    listing = file_stream(spark, source, FILE_LISTING_SCHEMA, max_files_per_trigger)
    part = [F.regexp_extract("path", MONTHLY_FILE, i) for i in range(1, 5)]
    monthly = F.col("path").rlike(MONTHLY_FILE)
    # Other files stay in the stream under a null key: a filter on them would be moved below the watermark.
    files = listing.withWatermark("modified_at", "1 millisecond").select(
        "modified_at", F.unix_micros("modified_at").alias("modified"), F.when(monthly, part[0]).alias("feed"),
        F.when(monthly, part[1]).alias("division"),
        F.when(monthly, part[2].cast("int") * 12 + part[3].cast("int") - 1).alias("month"))
    updates = files.groupBy("feed", "division").applyInPandasWithState(
        lambda key, batches, state: judge_division(key, batches, state, day),
        UPDATES, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    return (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
            .trigger(**(trigger or {"availableNow": True})).start())


def overdue_files(spark: SparkSession, out: str) -> DataFrame:
    """Each file reported as overdue, with its first arrival if it has come since."""
    log = read_log(spark, out)
    if log is None:
        log = spark.createDataFrame([], UPDATES)
    return (log.groupBy("feed", "division", "month").agg(F.max("due").alias("due"), F.min("arrived").alias("arrived"))
            .where("due IS NOT NULL")
            .select("feed", "division", F.expr("make_date(month div 12, month % 12 + 1, 1)").alias("month"),
                    F.timestamp_micros("due").alias("due_at"), F.timestamp_micros("arrived").alias("arrived_at")))
