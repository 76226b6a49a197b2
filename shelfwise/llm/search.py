"""Ranked lexical search: the best documents for each query text, by an integer form of BM25.

Documents are searched in chunks, each with its own inverted lists, so the work spreads over tasks however
often a word occurs. Within a chunk the short lists of a query are summed first, term by term. Their sums then
act as one more list with a known bound inside a document-at-a-time search, which reads the long lists only in
those blocks of documents whose bounds can still reach the best scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columnwords import column_words, counted, find, flat_lists, parts
from shelfwise.llm.storage import stored

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
BLOCK = 256
NORM_FREE, NORM_LENGTH = 10, 90


def find_terms(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's length in terms, and which terms of the vocabulary it holds how often."""
    for batch in batches:
        for part in parts(batch):
            words = column_words(part.column("text"), SEPARATORS)
            at, known = find(vocabulary, words.hashes())
            terms, counts = counted(words.rows[known], at[known], len(part), len(vocabulary))
            length = np.bincount(words.rows, minlength=len(part))
            yield pa.record_batch([part.column("doc_id"), pa.array(length, pa.int64()), terms, counts],
                                  names=["doc_id", "n", "terms", "counts"])


class Chunk(NamedTuple):
    """Inverted lists over consecutive documents: ``rows`` and ``gains`` of term ``t`` lie at ``first[t]:first[t + 1]``."""

    ids: np.ndarray
    rows: np.ndarray
    gains: np.ndarray
    first: np.ndarray


def invert(rows: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int) -> Chunk:
    """Lists of a chunk with what each occurrence adds to a score."""
    terms, owner = flat_lists(rows.column("terms").combine_chunks())
    often = flat_lists(rows.column("counts").combine_chunks())[0].astype(np.int64)
    length = rows.column("n").to_numpy()
    norm = NORM_FREE + NORM_LENGTH * length * n_docs // max(n_terms, 1)
    gains = weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * norm[owner]))
    order = np.argsort(terms, kind="stable")
    return Chunk(rows.column("doc_id").to_numpy(), owner[order], gains[order],
                 np.searchsorted(terms[order], np.arange(len(weights) + 1)))


class LongList:
    """A list with the start and the greatest gain of each block of documents."""

    def __init__(self, rows: np.ndarray, gains: np.ndarray, blocks: int):
        self.rows, self.gains = rows, gains
        self.starts = np.searchsorted(rows, np.arange(blocks + 1) * BLOCK)
        self.most = np.zeros(blocks, dtype=np.int64)
        np.maximum.at(self.most, rows // BLOCK, gains)


def search(chunk: Chunk, queries: list[np.ndarray], k: int, short: float = 1 / 16) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best documents of a chunk for each query, as (query, rows, scores); no score is 0.

    Lists of up to ``short`` times the documents count as short. Sums stay below 2**53, so adding them up as
    doubles is exact.
    """
    n = len(chunk.ids)
    blocks = -(-n // BLOCK)
    sizes = np.diff(chunk.first)
    long_lists: dict[int, LongList] = {}
    for number, terms in enumerate(queries):
        terms = terms[sizes[terms] > 0]
        if not len(terms):
            continue
        few = [np.arange(chunk.first[t], chunk.first[t + 1]) for t in terms[sizes[terms] <= short * n]]
        at = np.concatenate(few) if few else np.empty(0, dtype=np.int64)
        summed = np.zeros(blocks * BLOCK, dtype=np.int64)
        summed[:n] = np.bincount(chunk.rows[at], chunk.gains[at], minlength=n)
        bound = summed.reshape(blocks, BLOCK).max(axis=1)
        lists = []
        for t in terms[sizes[terms] > short * n].tolist():
            if t not in long_lists:
                own = slice(chunk.first[t], chunk.first[t + 1])
                long_lists[t] = LongList(chunk.rows[own], chunk.gains[own], blocks)
            lists.append(long_lists[t])
            bound = bound + long_lists[t].most
        rows, scores, least = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 1
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] < least:
                break
            start = block * BLOCK
            score = summed[start:start + BLOCK].copy()
            for own in lists:
                inside = slice(own.starts[block], own.starts[block + 1])
                score[own.rows[inside] - start] += own.gains[inside]
            good = np.flatnonzero(score >= least)
            rows, scores = np.concatenate([rows, good + start]), np.concatenate([scores, score[good]])
            if len(rows) > k:
                best = np.lexsort((chunk.ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
                least = int(scores[-1])
        yield number, rows, scores


def search_chunks(batches: Iterable[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, n_docs: int,
                  n_terms: int, k: int, postings: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Best documents of each chunk of about ``postings`` list entries."""
    held: list[pa.RecordBatch] = []
    size = 0

    def found() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        chunk = invert(pa.Table.from_batches(held), weights, n_docs, n_terms)
        for number, rows, scores in search(chunk, queries, k):
            yield pa.record_batch([pa.array(np.full(len(rows), number), pa.int32()), pa.array(chunk.ids[rows]), pa.array(scores)],
                                  names=["query", "doc_id", "score"])

    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= postings:
            yield from found()
            held, size = [], 0
    yield from found()


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_per_pass: int = 1000) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased, compared by 64-bit hashes.
    Rare terms count more, repeats count less each time, and long documents need more of them. Equal scores are
    ranked by ``doc_id``; documents without any term of an item are not listed. Items are searched for in
    passes of about ``items_per_pass``, which bounds what is sent to each task. Rows that share an ``item_id``
    are one item with the terms of all. Null and empty texts hold no terms; repeated documents are listed one
    by one; other columns are ignored; an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    passes = max(1, math.ceil(items.count() / items_per_pass))
    asked = items.select("item_id", "text", F.pmod(F.xxhash64("item_id"), F.lit(passes)).alias("turn"))
    found = [search_once(spark, docs, asked.where(F.col("turn") == turn), k) for turn in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def search_once(spark: SparkSession, docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search for all items of one pass."""
    items = asked.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text")).toArrow()
    words = column_words(items.column("text").combine_chunks(), SEPARATORS)
    vocabulary, terms = np.unique(words.hashes(), return_inverse=True)
    queries = [np.unique(terms[words.rows == row]) for row in range(len(items))]
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    sent = spark.sparkContext.broadcast((vocabulary, queries))
    lists = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: find_terms(batches, sent.value[0]), f"{kinds}, n long, terms array<int>, counts array<int>"), "terms")
    total = lists.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in lists.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    n_docs, n_terms = total.docs, total.terms
    best = lists.where(F.size("terms") > 0).mapInArrow(
        lambda batches: search_chunks(batches, sent.value[1], weights, n_docs, n_terms, k), f"query int, {kinds}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = items.select(["item_id"]).append_column("query", pa.array(range(len(items)), pa.int32()))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .join(spark.createDataFrame(names), "query").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matching documents for each benchmark item."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
