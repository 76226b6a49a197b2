"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return the columns of
``documents``. A stage works on everything its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import encode_documents
from shelfwise.llm.lines import drop_repeated_lines
from shelfwise.llm.mixing import mix_documents
from shelfwise.llm.perplexity import judge_documents
from shelfwise.llm.similar import group_similar
from shelfwise.llm.storage import stored


def pick(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose id and text occur in ``keys`` (``left_semi``) or do not (``left_anti``)."""
    wanted = keys.select(F.struct("doc_id", "content").alias("_key"))
    return docs.join(wanted, F.struct(F.col("doc_id"), F.xxhash64("text").alias("content")).eqNullSafe(F.col("_key")), how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    return pick(docs, judge_documents(docs).where("not kept"), "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten documents or more share from all but the first, so one of many copies stays whole."""
    left = drop_repeated_lines(docs, keep_first=True)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one of its repeated rows."""
    groups = stored(group_similar(docs), "groups")
    losers = groups.where("doc_id != component_id")
    repeated = (groups.where("doc_id = component_id and n_shingles > 0").groupBy("doc_id", "content")
                .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    once = pick(docs, losers.select("doc_id", "content").union(repeated.select("doc_id", "content")), "left_anti")
    return once.union(pick(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that each source reaches its share; a document may come up to three times."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    coded = encode_documents(docs, "byte_bpe_multi_50k.tiktoken")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
