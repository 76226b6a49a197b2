"""Remove lines that many documents share."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

LINE = "k1 long, k2 long, doc long, content long, position int, n_lines int"
KEYS = ("k1", "k2", "doc", "content", "position", "n_lines")


def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line with a 128-bit hash of its key; lines with an empty key are left out.

    The key is the line without white space at its ends, ASCII capitals lower-cased.
    """
    for batch in batches:
        hashes, owners, positions, totals = [], [], [], []
        for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
            lines = text.lower().split(b"\n")
            for position, line in enumerate(lines):
                key = line.strip()
                if key:
                    hashes.append(xxhash.xxh3_128_digest(key))
                    owners.append(row)
                    positions.append(position)
                    totals.append(len(lines))
        keys = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
        yield pa.record_batch([pa.array(keys[:, 0]), pa.array(keys[:, 1]), batch.column("doc").take(pa.array(owners, pa.int64())),
                               batch.column("content").take(pa.array(owners, pa.int64())),
                               pa.array(positions, pa.int32()), pa.array(totals, pa.int32())], names=list(KEYS))


class Run:
    """The lines of one key met so far in a sorted stream."""

    def __init__(self, at_edge: bool) -> None:
        self.at_edge, self.docs, self.held, self.first = at_edge, 0, [], None


def stream_repeats(batches: Iterable[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Pass on the lines whose key occurs in ``min_docs`` documents or more.

    The stream is sorted by key, document and position, and a document's lines of one key never straddle two
    partitions. Only lines of a key's first ``min_docs - 1`` documents are held back. The first and last key of
    a partition may go on in a neighbour, so these parts add a row of their own with ``part_docs``, and their
    lines stay open (``decided`` false) until the parts are summed. ``leads`` marks lines of the first document
    with the key in this partition.
    """
    run, last_key, last_doc, leading = None, None, None, False

    def rows(found: list[np.ndarray], decided: bool, part_docs: int | None = None) -> pa.RecordBatch:
        table = np.concatenate(found) if found else np.empty((0, len(KEYS) + 1), dtype=np.int64)
        arrays = [pa.array(table[:, i]) for i in range(4)] + [pa.array(table[:, i].astype(np.int32)) for i in (4, 5)]
        return pa.record_batch([*arrays, pa.array(table[:, 6] > 0), pa.array([decided] * len(table), pa.bool_()),
                                pa.array([part_docs] * len(table), pa.int64())], names=[*KEYS, "leads", "decided", "part_docs"])

    def close(run: Run, at_edge: bool) -> Iterator[pa.RecordBatch]:
        if run.at_edge or at_edge:
            yield rows([run.first], False, run.docs)
            if run.held:
                yield rows(run.held, False)

    for batch in batches:
        table = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in KEYS])
        if not len(table):
            continue
        before = np.vstack([table[:1] if last_key is None else np.array([[*last_key, *last_doc, 0, 0]]), table[:-1]])
        new_key = (table[:, :2] != before[:, :2]).any(axis=1)
        new_doc = new_key | (table[:, 2:4] != before[:, 2:4]).any(axis=1)
        if last_key is None:
            new_key[0] = new_doc[0] = True
        doc_starts = np.maximum.accumulate(np.where(new_doc, np.arange(len(table)), -1))
        leads = np.where(doc_starts < 0, leading, new_key[doc_starts])
        table, leading = np.column_stack([table, leads]), bool(leads[-1])
        starts = np.flatnonzero(new_key)
        docs = np.add.reduceat(new_doc.astype(np.int64), starts) if len(starts) else np.empty(0, np.int64)
        head = starts[0] if len(starts) else len(table)
        if head:
            run.docs += int(new_doc[:head].sum())
            run.held.append(table[:head])
            if run.docs >= min_docs:
                yield rows(run.held, True)
                run.held = []
        if len(starts):
            if run is not None:
                yield from close(run, False)
            ends = np.r_[starts[1:], len(table)]
            first_of_all = last_key is None
            inner = np.ones(len(starts), dtype=bool)
            inner[-1] = False
            if first_of_all and len(starts) > 1:
                edge = Run(True)
                edge.docs, edge.first, edge.held = int(docs[0]), table[:1], [table[:ends[0]]]
                if edge.docs >= min_docs:
                    yield rows(edge.held, True)
                    edge.held = []
                yield from close(edge, True)
                inner[0] = False
            chosen = np.repeat(inner & (docs >= min_docs), ends - starts)
            yield rows([table[head:][chosen]], True)
            run = Run(first_of_all and len(starts) == 1)
            run.docs, run.first, run.held = int(docs[-1]), table[starts[-1]:starts[-1] + 1], [table[starts[-1]:]]
            if run.docs >= min_docs:
                yield rows(run.held, True)
                run.held = []
        last_key, last_doc = table[-1, :2], table[-1, 2:4]
    if run is not None:
        yield from close(run, True)


def pack_keep_bits(positions: pd.Series, totals: pd.Series) -> pd.Series:
    """Compressed bitmaps with one bit per line, 1 for lines that stay."""
    def pack(dropped: np.ndarray, total: int) -> bytes:
        keep = np.ones(total, dtype=bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pd.Series([pack(np.asarray(p), t) for p, t in zip(positions, totals)], dtype=object)


def keep_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    """Apply keep bitmaps: the joined lines that stay, with the counts of all lines and of dropped ones."""
    kept, totals, dropped = [], [], []
    for text, bitmap in zip(texts, bitmaps):
        lines = text.split("\n")
        if bitmap is None:
            kept.append(text)
            dropped.append(0)
        else:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines)).tolist()
            kept.append("\n".join(line for line, stays in zip(lines, keep) if stays))
            dropped.append(len(lines) - sum(keep))
        totals.append(len(lines))
    return pd.DataFrame({"text": kept, "n_lines": totals, "n_dropped": dropped})


def document_keys() -> tuple:
    """Two numbers that name a document by id and text, null ids included."""
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.coalesce("doc_id", F.xxhash64(F.lit("no id"), content)), content


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """``(doc, content, bitmap)`` for each document that loses lines found in ``min_docs`` documents or more.

    Line hashes are dealt out by range and sorted by document and position, so one pass over the stream sees
    each key's first document first and needs no table of keys. With ``keep_first`` that document keeps its
    lines, so one of several copies stays whole; otherwise all go. A line held by a third of all documents spreads over as many tasks as its rows fill.
    Repeated rows (same id and text) count as one document.
    """
    doc, content = document_keys()
    texts = docs.select(doc.alias("doc"), content.alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    lines = texts.mapInArrow(hash_lines, LINE)
    ordered = lines.repartitionByRange("k1", "k2", "doc", "content").sortWithinPartitions("k1", "k2", "doc", "content", "position")
    found = stored(ordered.mapInArrow(lambda rows: stream_repeats(rows, min_docs), LINE + ", leads boolean, decided boolean, part_docs long"), "lines")
    holder = F.struct("doc", "content")
    # Two rows per partition at most, so the table of parts is small whatever the corpus.
    parts = (found.where("part_docs is not null").groupBy("k1", "k2")
             .agg(F.sum("part_docs").alias("docs"), F.min(holder).alias("first")))
    repeats = found.where("part_docs is null").join(F.broadcast(parts), ["k1", "k2"], "left").where(F.col("decided") | (F.col("docs") >= min_docs))
    if keep_first:
        repeats = repeats.where(F.coalesce(holder != F.col("first"), ~F.col("leads")))
    pack = F.pandas_udf(pack_keep_bits, "binary")
    return (repeats.groupBy("doc", "content").agg(F.collect_set("position").alias("dropped"), F.max("n_lines").alias("n_lines"))
            .select("doc", "content", pack("dropped", "n_lines").alias("bitmap")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` with the remaining text of each document, and ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line, and lines without visible characters always stay. Other columns
    pass through. An empty table gives an empty result.
    """
    bitmaps = keep_bitmaps(docs, min_docs, keep_first)
    doc, content = document_keys()
    named = docs.select("*", F.struct(doc.alias("doc"), content.alias("content")).alias("_own"))
    kept = F.pandas_udf(keep_lines, "text string, n_lines long, n_dropped long")
    both = named.join(bitmaps.select(F.struct("doc", "content").alias("_found"), F.col("bitmap").alias("_bitmap")),
                      F.col("_own") == F.col("_found"), "left")
    return (both.withColumn("_kept", kept(F.coalesce("text", F.lit("")), "_bitmap"))
            .select(*[F.col("_kept.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")],
                    "_kept.n_lines", "_kept.n_dropped"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, with a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
