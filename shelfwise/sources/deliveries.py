"""A raw table whose source files can be delivered again.

Rows are stored once per batch of deliveries and never changed. A small index says which delivery each source
file currently shows; committing its next version switches all files of a batch at once. A batch that fails
midway is in no index version, so readers go on seeing the earlier rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources import versioned
from shelfwise.sources.raw import raw_schema


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, root: str) -> None:
    """Let each delivered file replace all rows of its earlier delivery; other files keep theirs.

    ``deliveries`` has the columns of the raw table. Of several deliveries of a file the latest ``_loaded_at``
    counts, and one that is not later than what the table holds changes nothing.
    """
    index = versioned.read_latest(spark, f"{root}/index")
    latest = deliveries.groupBy("_source_file").agg(F.max("_loaded_at").alias("_loaded_at"))
    if index is not None:
        held = index.select("_source_file", F.col("_loaded_at").alias("_held"))
        latest = (latest.join(held, "_source_file", "left")
                  .where(F.col("_held").isNull() | (F.col("_loaded_at") > F.col("_held"))).drop("_held"))
    batch = f"b{uuid.uuid4().hex}"
    path = f"{root}/rows/batch={batch}"
    deliveries.join(latest, ["_source_file", "_loaded_at"], "left_semi").write.parquet(path)
    taken = (spark.read.schema(deliveries.schema).parquet(path).select("_source_file", "_loaded_at").distinct()
             .withColumn("batch", F.lit(batch)))
    if index is not None:
        taken = index.join(taken, "_source_file", "left_anti").select(taken.columns).union(taken)
    versioned.commit(spark, taken, f"{root}/index")


def read_deliveries(spark: SparkSession, root: str, table: str = "raw_pos_sales") -> DataFrame:
    """The raw table as its latest deliveries have it."""
    index = versioned.read_latest(spark, f"{root}/index")
    if index is None:
        return spark.createDataFrame([], raw_schema(table))
    schema = T.StructType([*raw_schema(table).fields, T.StructField("batch", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{root}/rows")
    return rows.join(index.select("_source_file", "batch"), ["_source_file", "batch"], "left_semi").drop("batch")
