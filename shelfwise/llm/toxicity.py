"""Toxicity of documents, judged by the labelled examples that are most like them.

A text is compared by those words and word beginnings that tell toxic from other examples, weighted by TF-IDF over
all documents. The examples lie in an inverted index cut into blocks of examples. Each term knows its greatest
weight per block, so a search reads only blocks that can still hold one of the nearest examples, and its result is
exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columnwords import column_words, counted, find, flat_lists, parts
from shelfwise.llm.search import SEPARATORS
from shelfwise.llm.storage import stored

BEGINNINGS = (4, 5, 6, 7)
BLOCK = 64
SAME = 1e-9


def word_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all words, and of the first 4 to 7 bytes of longer words."""
    words = column_words(column, SEPARATORS)
    rows, starts, ends, kinds = [words.rows], [words.starts], [words.ends], [np.zeros(len(words.rows), dtype=np.uint64)]
    for size in BEGINNINGS:
        longer = words.ends - words.starts > size
        rows.append(words.rows[longer])
        starts.append(words.starts[longer])
        ends.append(words.starts[longer] + size)
        kinds.append(np.full(len(rows[-1]), size, dtype=np.uint64))
    every = words._replace(starts=np.concatenate(starts), ends=np.concatenate(ends))
    return np.concatenate(rows), every.hashes() + np.concatenate(kinds)


def count_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many examples hold each term, and how many of these are toxic."""
    for batch in batches:
        for part in parts(batch):
            rows, terms = word_parts(part.column("text"))
            order = np.lexsort((rows, terms))
            rows, terms = rows[order], terms[order]
            new = np.r_[True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])][:len(terms)]
            rows, terms = rows[new], terms[new]
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[rows].astype(np.int64)
            first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
            yield pa.record_batch([pa.array(terms[first].view(np.int64)), pa.array(np.diff(np.r_[first, len(terms)])),
                                   pa.array(np.add.reduceat(toxic, first) if len(first) else toxic)], names=["term", "n", "toxic"])


def telling_terms(examples: DataFrame, most: int, least: float = 5.0) -> np.ndarray:
    """Hashes of up to ``most`` terms whose share of toxic examples is ``least`` standard errors off the common one."""
    share = examples.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return np.empty(0, dtype=np.uint64)
    off = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))
    counts = examples.select("text", "toxic").mapInArrow(count_labels, "term long, n long, toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    found = counts.withColumn("off", off).where((F.col("n") >= 3) & (F.col("off") >= least)).orderBy(F.desc("off"), "term").limit(most)
    return np.sort(found.select("term").toArrow().column("term").to_numpy().view(np.uint64))


def find_features(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            rows, terms = word_parts(part.column("text"))
            at, known = find(vocabulary, terms)
            yield pa.record_batch([part.column("doc_id"), *counted(rows[known], at[known], len(part), len(vocabulary))],
                                  names=["doc_id", "terms", "counts"])


def count_holders(batches: Iterable[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term, summed over a whole task."""
    holders = np.zeros(terms, dtype=np.int64)
    for batch in batches:
        holders += np.bincount(flat_lists(batch.column("terms"))[0], minlength=terms)
    held = np.flatnonzero(holders)
    yield pa.record_batch([pa.array(held), pa.array(holders[held])], names=["term", "n"])


class Neighbours(NamedTuple):
    examples: np.ndarray
    likeness: np.ndarray


class ExampleIndex:
    """Unit vectors of the examples as inverted lists, with the greatest weight of each term in each block."""

    def __init__(self, rows: pa.Table, rarity: np.ndarray):
        self.rarity = rarity
        terms, owner = flat_lists(rows.column("terms").combine_chunks())
        counts = flat_lists(rows.column("counts").combine_chunks())[0]
        ids, toxic = rows.column("doc_id").to_numpy(), rows.column("toxic").to_numpy().astype(np.float64)
        weight = rarity[terms] * (1 + np.log(counts))
        heaviest = np.full(len(ids), -1, dtype=np.int64)
        rising = np.argsort(weight, kind="stable")
        heaviest[owner[rising]] = terms[rising]
        order = np.lexsort((ids, heaviest, toxic))
        place = np.argsort(order)
        self.ids, self.toxic, self.blank = ids[order], toxic[order], heaviest[order] < 0
        length = np.sqrt(np.bincount(owner, weight ** 2, minlength=len(ids)))
        by_term = np.lexsort((place[owner], terms))
        self.rows, self.weights = place[owner][by_term], (weight / length[owner])[by_term]
        self.blocks = -(-len(ids) // BLOCK)
        cells = terms[by_term].astype(np.int64) * self.blocks + self.rows // BLOCK
        self.starts = np.searchsorted(cells, np.arange(len(rarity) * self.blocks + 1))
        self.most = np.zeros(len(rarity) * self.blocks)
        np.maximum.at(self.most, cells, self.weights)
        self.most = self.most.reshape(len(rarity), self.blocks)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int) -> Neighbours:
        """The ``k`` examples with the highest cosine and all others that are as near as the last of them.

        A text without terms is as near as can be to the examples without terms, and to no other.
        """
        if not len(terms):
            blank = np.flatnonzero(self.blank)
            return Neighbours(blank, np.ones(len(blank)))
        own = self.rarity[terms] * (1 + np.log(counts))
        own /= np.sqrt((own ** 2).sum())
        bounds = own @ self.most[terms]
        order = np.argsort(-bounds)
        examples, likeness, least, at, step = np.empty(0, dtype=np.int64), np.empty(0), 2 * SAME, 0, 8
        while at < self.blocks and bounds[order[at]] >= least - SAME:
            chosen = np.sort(order[at:at + step])
            cells = (terms[:, None].astype(np.int64) * self.blocks + chosen).ravel()
            begin, size = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
            entries = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            rows = self.rows[entries]
            slot = np.searchsorted(chosen, rows // BLOCK) * BLOCK + rows % BLOCK
            cosine = np.bincount(slot, self.weights[entries] * np.repeat(np.repeat(own, len(chosen)), size), minlength=len(chosen) * BLOCK)
            good = np.flatnonzero(cosine >= least - SAME)
            examples = np.concatenate([examples, chosen[good // BLOCK] * BLOCK + good % BLOCK])
            likeness = np.concatenate([likeness, cosine[good]])
            if len(examples) > k:
                least = np.partition(likeness, -k)[-k]
                near = likeness >= least - SAME
                examples, likeness = examples[near], likeness[near]
            at, step = at + step, step * 2
        return Neighbours(examples, likeness)


def vote(batches: Iterable[pa.RecordBatch], index: ExampleIndex, k: int, shown: int) -> Iterator[pa.RecordBatch]:
    """Share of toxic examples among the nearest, nearer ones weighing more; an example has no vote on itself."""
    common = float(index.toxic.mean())
    known: dict[tuple[bytes, bytes], Neighbours] = {}
    for batch in batches:
        votes, shown_ids, shown_likeness = [], [], []
        lists = zip(*(np.split(values, np.flatnonzero(np.diff(rows)) + 1) for values, rows in [flat_lists(batch.column("terms")), flat_lists(batch.column("counts"))]))
        filled = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False) > 0
        nothing = np.empty(0, dtype=np.int32)
        for doc, full in zip(batch.column("doc_id").to_pylist(), filled.tolist()):
            terms, counts = next(lists) if full else (nothing, nothing)
            key = terms.tobytes(), counts.tobytes()
            if key not in known:
                if len(known) >= 10_000:
                    known.clear()
                known[key] = index.nearest(terms, counts, k + 1)
            examples, likeness = known[key]
            others = index.ids[examples] != doc
            examples, likeness = examples[others], likeness[others]
            weight = 1 / (1.05 - np.minimum(likeness, 1))
            votes.append(float((weight @ index.toxic[examples] + common) / (weight.sum() + 1)))
            best = np.lexsort((index.ids[examples], -np.round(likeness, 9)))[:shown]
            shown_ids.append(index.ids[examples[best]])
            shown_likeness.append(likeness[best])
        yield pa.record_batch([batch.column("doc_id"), pa.array(votes, pa.float64()), pa.array(shown_ids, pa.list_(pa.from_numpy_dtype(index.ids.dtype))),
                               pa.array(shown_likeness, pa.list_(pa.float64()))], names=["doc_id", "vote", "neighbours", "likeness"])


def rising_shares(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of toxic examples that rise with the vote: neighbouring votes are pooled until none falls.

    Returns the mean vote and the share of each pool.
    """
    pools: list[list[float]] = []
    values, place = np.unique(np.round(votes, 6), return_inverse=True)
    for value, n, found in zip(values, np.bincount(place), np.bincount(place, toxic)):
        pools.append([value * n, n, found])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total, n, found = np.array(pools).T
    return total / n, found / n


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 20_000, terms: int = 4096, k: int = 15, shown: int = 5) -> DataFrame:
    """Probability that a document is toxic, with the labelled examples that speak for it.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) for some documents. About ``examples`` of them, drawn by a
    hash of the id, make up the index; equal texts count once. The votes of a document's ``k`` nearest examples are
    turned into a probability by what the same votes meant for the examples themselves.

    Columns: ``doc_id``, ``score``, ``neighbours`` (ids of up to ``shown`` nearest examples) and ``likeness`` (their
    cosines). Null and empty texts are judged like examples without telling terms. Labels that are null or belong to no
    document are ignored, as are other columns; of several labels for an id the highest counts. Repeated rows
    are scored alike. Without any labelled document every score is 0; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("examples")), 11) / float(1 << 53)
    taken = known.where(draw * known.count() < examples)
    sample = stored(docs.select("doc_id", "text").join(taken, "doc_id").withColumn("content", F.xxhash64("text"))
                    .groupBy("content").agg(F.min_by(F.struct("doc_id", "toxic", "text"), "doc_id").alias("row")).select("row.*"), "examples")
    vocabulary = telling_terms(sample, terms)
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: find_features(batches, vocabulary), f"doc_id {kind}, terms array<int>, counts array<int>"), "features")
    rows = features.join(sample.select("doc_id", "toxic"), "doc_id").dropDuplicates(["doc_id"]).toArrow()
    if not len(rows):
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("neighbours", f"array<{kind}>"), ("likeness", "array<double>"))]
        return features.select("doc_id", F.lit(0.0).alias("score"), *nothing)
    holders = np.zeros(len(vocabulary))
    counts = features.select("terms").mapInArrow(lambda batches: count_holders(batches, len(vocabulary)), "term long, n long")
    for term, n in counts.groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    index = spark.sparkContext.broadcast(ExampleIndex(rows, np.log((features.count() + 1) / (holders + 0.5))))
    votes = stored(features.mapInArrow(lambda batches: vote(batches, index.value, k, shown),
                                       f"doc_id {kind}, vote double, neighbours array<{kind}>, likeness array<double>"), "votes")
    fitted = votes.join(sample.select("doc_id", "toxic"), "doc_id").select("vote", "toxic").toArrow()
    steps, shares = rising_shares(fitted.column("vote").to_numpy(), fitted.column("toxic").to_numpy())

    @F.pandas_udf("double")
    def probability(vote: pd.Series) -> pd.Series:
        return pd.Series(np.interp(vote, steps, shares))

    return votes.select("doc_id", probability("vote").alias("score"), "neighbours", "likeness")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids never serves as example, so it can test the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "neighbours")
