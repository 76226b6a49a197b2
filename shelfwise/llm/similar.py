"""Groups of documents that share most of their five-word shingles.

Two sets of shingles link when their intersection holds 75 % of their union or more, that is when seven times
the overlap reaches three times the sum of their sizes. The global order of shingle hashes is cut into fragments:
each fragment counts what documents share within it, and the counts are summed, per document to find those
that can have a partner at all, and per pair to decide a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import stored
from shelfwise.llm.textbytes import text_bytes
from shelfwise.llm.wordhash import mix, shingles

SEGMENT = "chunk long, fragment int, docs binary, grams binary, owners binary"
NAME = "struct<doc_id: long, content: long>"
SUMMARY = np.dtype([("doc_id", "<i8"), ("content", "<i8"), ("n", "<i8"), ("d1", "<i8"), ("d2", "<i8"), ("shared", "<i8")])


def set_digest(grams: np.ndarray) -> tuple[int, int]:
    """Two numbers that name a set of hashes."""
    if not len(grams):
        return 0, 0
    return int(np.bitwise_xor.reduce(grams).view(np.int64)), int(mix(grams).sum(dtype=np.uint64).view(np.int64))


def cut_segments(batches: Iterable[pa.RecordBatch], fragments: int, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut the shingles of about ``chunk_bytes`` of text at a time into one row per fragment.

    Shingles that several documents of the chunk share are counted here and sent once, without an owner, so
    a shingle of very many documents reaches its fragment once per chunk. A summary of the chunk's documents
    travels with one of the rows.
    """
    part, number = TaskContext.get().partitionId(), 0

    def cut(docs: list[tuple], sets: list[np.ndarray]) -> pa.RecordBatch:
        nonlocal number
        summary = np.array(docs, dtype=SUMMARY)
        grams, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))
        order = np.argsort(grams)
        grams, owners = grams[order], owners[order]
        starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.empty(0, np.int64)
        lengths = np.diff(np.r_[starts, len(grams)])
        summary["shared"] = np.bincount(owners[np.repeat(lengths > 1, lengths)], minlength=len(sets))
        grams, owners = grams[starts], np.where(lengths > 1, -1, owners[starts]).astype(np.int32)
        borders = np.searchsorted((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32), np.arange(fragments + 1))
        short = grams.astype(np.uint32)
        chunk = part << 32 | number
        number += 1
        filled = [f for f in range(fragments) if borders[f] < borders[f + 1]] or [0]
        return pa.record_batch([
            pa.array([chunk] * len(filled), pa.int64()), pa.array(filled, pa.int32()),
            pa.array([summary.tobytes()] + [None] * (len(filled) - 1), pa.binary()),
            pa.array([short[borders[f]:borders[f + 1]].tobytes() for f in filled], pa.binary()),
            pa.array([owners[borders[f]:borders[f + 1]].tobytes() for f in filled], pa.binary())],
            names=["chunk", "fragment", "docs", "grams", "owners"])

    docs, sets, size = [], [], 0
    for batch in batches:
        ids, contents = batch.column("doc_id").to_pylist(), batch.column("content").to_pylist()
        for doc_id, content, data in zip(ids, contents, text_bytes(batch.column("text"))):
            grams = shingles(data)
            docs.append((doc_id, content, len(grams), *set_digest(grams), 0))
            sets.append(grams)
            size += len(data)
            if size >= chunk_bytes:
                yield cut(docs, sets)
                docs, sets, size = [], [], 0
    if docs:
        yield cut(docs, sets)


def count_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Within a fragment, count per document the shingles that other documents hold too."""
    grams = np.concatenate([np.frombuffer(g, np.uint32) for g in rows["grams"]])
    owners = np.concatenate([np.frombuffer(o, np.int32) for o in rows["owners"]])
    ends = np.cumsum([len(g) // 4 for g in rows["grams"]])
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    same = np.r_[False, ordered[1:] == ordered[:-1]]
    shared = np.zeros(len(grams), dtype=bool)
    shared[order] = same | np.r_[same[1:], False]
    counted = [np.bincount(own[more & (own >= 0)]).astype(np.int32).tobytes()
               for own, more in zip(np.split(owners, ends[:-1]), np.split(shared, ends[:-1]))]
    return pd.DataFrame({"chunk": rows["chunk"], "docs": rows["docs"], "counts": counted})


def sum_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum the counts of all fragments for the documents of a chunk."""
    docs = np.frombuffer(next(d for d in rows["docs"] if d is not None), SUMMARY).copy()
    for counts in rows["counts"]:
        counts = np.frombuffer(counts, np.int32)
        docs["shared"][:len(counts)] += counts
    return pd.DataFrame({name: docs[name] for name in SUMMARY.names})


def summarise(docs: DataFrame, fragment_bytes: int) -> DataFrame:
    """Per document: size and digest of its set, and how many of its shingles other documents hold too."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(32, total // fragment_bytes)
    summary = "doc_id long, content long, n long, d1 long, d2 long, shared long"
    return (docs.mapInArrow(lambda rows: cut_segments(rows, fragments, fragment_bytes), SEGMENT)
            .groupBy("fragment").applyInPandas(count_shared, "chunk long, docs binary, counts binary")
            .groupBy("chunk").applyInPandas(sum_shared, summary))


def set_segments(batches: Iterable[pa.RecordBatch], fragments: int = 8) -> Iterator[pa.RecordBatch]:
    """The shingles of each text by fragment of the global order."""
    for batch in batches:
        for name, data in zip(batch.column("name").to_pylist(), text_bytes(batch.column("text"))):
            grams = shingles(data)
            borders = np.searchsorted(grams >> np.uint64(61), np.arange(fragments + 1))
            parts = [grams[a:b].view(np.int64) for a, b in zip(borders[:-1], borders[1:])]
            yield pa.record_batch([pa.array([name] * fragments, batch.column("name").type), pa.array([len(grams)] * fragments, pa.int64()),
                                   pa.array(range(fragments), pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                                  names=["name", "n", "fragment", "grams"])


def can_link(overlap: Column, n1: Column, n2: Column) -> Column:
    return 7 * overlap >= 3 * (n1 + n2)


def rare_shingles(segments: DataFrame) -> DataFrame:
    """For each set, the rarest shingles of which any partner must hold one.

    In the order from rare to frequent, linked sets meet within the first quarter of either. ``most`` bounds
    the overlap of a pair that meets here first, and ``reach`` the size of a partner.
    """
    grams = segments.select("name", "n", F.explode("grams").alias("gram"))
    frequent = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    common = grams.join(frequent, "gram")
    own = Window.partitionBy("name")
    ranked = (common.withColumn("common", F.count(F.lit(1)).over(own))
              .withColumn("place", F.col("n") - F.col("common") + F.row_number().over(own.orderBy("sets", "gram"))))
    return (ranked.where("4 * common >= 3 * n and place <= n - ceil(0.75 * n) + 1")
            .withColumn("most", F.least("common", F.col("n") - F.col("place") + 1))
            .withColumn("reach", F.floor(7 * F.col("most") / 3) - F.col("n"))
            .select("gram", "name", "n", "common", "most", "reach"))


def central_pairs(rare: DataFrame) -> DataFrame:
    """Pair each set with the most typical set of every rare shingle it holds, one pair per set and shingle at most."""
    centre = rare.groupBy("gram").agg(F.max(F.struct((F.col("common") / F.col("n")).alias("typical"), "name", "n", "common")).alias("c"))
    pairs = rare.join(centre, "gram").where(can_link(F.least("common", "c.common"), F.col("n"), F.col("c.n")))
    return ordered_pairs(pairs.select("name", F.col("c.name").alias("other")))


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    return (pairs.where("name != other").select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct())


def remaining_pairs(rare: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of different components that may still link.

    Under each shingle, a set stays only if some set of another component is small enough for it and reaches
    far enough itself. This is decided from the extremes per component, so members of one large group are
    never paired with each other.
    """
    placed = (rare.join(components.withColumnRenamed("node", "name"), "name", "left")
              .withColumn("component", F.coalesce("component", "name")))
    extremes = placed.groupBy("gram", "component").agg(F.min("n").alias("low"), F.max("reach").alias("high"))
    up = Window.partitionBy("gram").orderBy("component").rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy("gram").orderBy(F.desc("component")).rowsBetween(Window.unboundedPreceding, -1)
    others = extremes.select("gram", "component", F.least(F.min("low").over(up), F.min("low").over(down)).alias("low"),
                             F.greatest(F.max("high").over(up), F.max("high").over(down)).alias("high")).where("low is not null")
    open_sets = placed.join(others, ["gram", "component"]).where("reach >= low and n <= high").drop("low", "high")
    a, b = open_sets.alias("a"), open_sets.alias("b")
    meet = ((F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") < F.col("b.component"))
            & can_link(F.least("a.most", "b.most"), F.col("a.n"), F.col("b.n")))
    return ordered_pairs(a.join(b, meet).select(F.col("a.name").alias("name"), F.col("b.name").alias("other")))


def linked(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The pairs that link: overlaps are counted per fragment and summed per pair."""
    first = segments.select(F.col("name").alias("a"), F.col("n").alias("n1"), "fragment", F.col("grams").alias("grams1"))
    second = segments.select(F.col("name").alias("b"), F.col("n").alias("n2"), "fragment", F.col("grams").alias("grams2"))
    overlap = F.size(F.array_intersect("grams1", "grams2"))
    return (pairs.join(first, "a").join(second, ["b", "fragment"]).select("a", "b", "n1", "n2", overlap.alias("overlap"))
            .groupBy("a", "b", "n1", "n2").agg(F.sum("overlap").alias("overlap"))
            .where(can_link(F.col("overlap"), F.col("n1"), F.col("n2"))).select("a", "b"))


def group_similar(docs: DataFrame, fragment_bytes: int = 1 << 24) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``content`` per document.

    Documents with equal sets are one set from the start. Documents whose shingles are mostly their own drop out
    after one pass. The others are first compared with one typical set per rare shingle, which joins large
    groups of near copies with about one comparison each; then every pair of different groups that can still
    link is compared, so no link between groups is missed. A set is named by the id and text it comes first with,
    as different texts may share an id.

    ``fragment_bytes`` is the amount of text whose shingles one task holds. A text without words has no set and
    links with nothing, as does a row without id. Repeated rows get equal results. Other columns are ignored;
    an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    with_id = texts.where("doc_id is not null")
    summary = stored(summarise(with_id, fragment_bytes), "sets")
    key = ["n", "d1", "d2"]
    sets = (summary.where("n > 0").groupBy(key)
            .agg(F.min(F.struct("doc_id", "content")).alias("first"), F.max("shared").alias("shared"), F.count(F.lit(1)).alias("copies")))
    partial = sets.where("4 * shared >= 3 * n").select("first.doc_id", "first.content", F.col("first").alias("name"))
    segments = stored(with_id.join(partial, ["doc_id", "content"]).select("name", "text").dropDuplicates(["name"])
                      .mapInArrow(set_segments, f"name {NAME}, n long, fragment int, grams array<long>"), "segments")
    rare = stored(rare_shingles(segments), "rare")
    links = stored(linked(central_pairs(rare), segments), "links")
    more = linked(remaining_pairs(rare, connected_components(links)), segments)
    components = connected_components(links.union(more))
    named = (sets.select(*key, F.col("first").alias("node"), "copies").join(components, "node", "left")
             .where("copies > 1 or component is not null").select(*key, F.coalesce("component", "node")["doc_id"].alias("component")))
    found = summary.join(named, key, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"), "content")
    nameless = texts.where("doc_id is null")
    sizes = F.pandas_udf(lambda texts: pd.Series([len(shingles(np.frombuffer((t or "").encode(), np.uint8))) for t in texts]), "long")
    return found.union(nameless.select("doc_id", sizes("text"), F.col("doc_id"), "content"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return group_similar(spark.read.parquet(f"{folder}/documents.parquet")).drop("content")
