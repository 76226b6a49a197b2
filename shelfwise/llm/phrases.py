"""Phrases whose words keep company far more often than chance would have it.

Phrases are counted over the whole corpus, shorter ones first, since no phrase is more frequent than its parts.
The counts then form two ordered streams, one by first words and one by last words. Merging each length with the
next shorter one in both orders gives a phrase the counts of all its beginnings and endings, and merging with the
next longer one shows whether it only ever occurs as part of that.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columnwords import Words, column_words, parts
from shelfwise.llm.hashbits import HashBits
from shelfwise.llm.runs import joined, runs
from shelfwise.llm.storage import stored
from shelfwise.llm.wordhash import window_hashes

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x09, 0x20]] = True
LONGEST = 5
COUNTS = "lang string, words int, phrase string, n long"


def hashes_by_language(words: Words, langs: list[str]) -> np.ndarray:
    """One hash per word that also depends on the language of its row."""
    seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    return words.hashes() ^ np.array([seeds[lang] for lang in langs], dtype=np.uint64)[words.rows]


def distinct_phrases(words: Words, langs: list[str], hashes: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, pa.RecordBatch]:
    """Hashes and counts of the phrases of ``width`` words that start at the words ``at``, spelled with single spaces."""
    found, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
    begin, end = at[first], at[first] + width - 1
    raw = words.data.tobytes()
    texts = [raw[s:e] for s, e in zip(words.starts[begin].tolist(), words.ends[end].tolist())]
    if width > 1 and texts:
        uneven = (words.starts[1:] - words.ends[:-1] != 1) | (words.data[words.ends[:-1]] != 0x20)
        before = np.r_[0, np.cumsum(uneven)]
        for i in np.flatnonzero(before[end] > before[begin]).tolist():
            texts[i] = b" ".join(texts[i].split())
    owners = words.rows[begin].tolist()
    return found, pa.record_batch([pa.array([langs[row] for row in owners], pa.string()), pa.array(np.full(len(texts), width), pa.int32()),
                            pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                           names=["lang", "words", "phrase", "n"])


def piece_numbers(words: Words) -> np.ndarray:
    """A number per word that changes wherever a break or another text lies between two words."""
    return np.cumsum(BREAKS[words.data])[words.starts] + words.rows


def linked(words: Words, hashes: np.ndarray, width: int, known: int, frequent: HashBits) -> np.ndarray:
    """First words of the phrases of ``width`` words within one piece whose parts of ``known`` words may all be frequent."""
    parts_alive = frequent.may_hold(window_hashes(hashes, known))
    alive = parts_alive[:max(0, len(hashes) - width + 1)]
    for step in range(1, width - known + 1):
        alive = alive & parts_alive[step:][:len(alive)]
    at, piece = np.flatnonzero(alive), piece_numbers(words)
    return at[piece[at] == piece[at + width - 1]]


def count_hashes(batches: Iterable[pa.RecordBatch], pairs: HashBits | None, held: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Counts of hashed phrases, summed over about ``held`` phrases at a time.

    These are all words and pairs or, once the frequent pairs are known, all phrases of three words made of them.
    """
    found: list[np.ndarray] = []

    def summed() -> pa.RecordBatch:
        hashes, counts = runs(joined(found, np.uint64))
        return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    for batch in batches:
        for part in parts(batch):
            words = column_words(part.column("text"), SEPARATORS)
            hashes = hashes_by_language(words, part.column("lang").to_pylist())
            if pairs is None:
                piece = piece_numbers(words)
                found += [window_hashes(hashes, 1), window_hashes(hashes, 2)[piece[:-1] == piece[1:]]]
            else:
                found.append(window_hashes(hashes, 3)[linked(words, hashes, 3, 2, pairs)])
            if sum(map(len, found)) >= held:
                yield summed()
    yield summed()


def count_phrases(batches: Iterable[pa.RecordBatch], pairs: HashBits, triples: HashBits, held: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Counts of frequent phrases of up to three words and of longer ones made of these, summed over about ``held`` of them.

    The number of all words of each language comes with them, as a phrase of none.
    """
    total: Counter[str] = Counter()
    found: list[tuple[np.ndarray, pa.RecordBatch]] = []

    def summed() -> Iterator[pa.RecordBatch]:
        if found:
            _, first, same = np.unique(np.concatenate([hashes for hashes, _ in found]), return_index=True, return_inverse=True)
            rows = pa.Table.from_batches([batch for _, batch in found])
            counts = np.bincount(same, rows.column("n").to_numpy(), len(first)).astype(np.int64)
            yield from rows.take(first).set_column(3, "n", pa.array(counts)).to_batches()

    for batch in batches:
        for part in parts(batch):
            words, langs = column_words(part.column("text"), SEPARATORS), part.column("lang").to_pylist()
            for lang, n in zip(langs, np.bincount(words.rows, minlength=len(langs)).tolist()):
                total[lang] += n
            hashes = hashes_by_language(words, langs)
            for width in range(1, LONGEST + 1):
                known = min(width, 3)
                at = linked(words, hashes, width, known, triples if known == 3 else pairs)
                found.append(distinct_phrases(words, langs, window_hashes(hashes, width), at, width))
            if sum(len(batch) for _, batch in found) >= held:
                yield from summed()
                found = []
    yield from summed()
    yield pa.record_batch([pa.array(list(total), pa.string()), pa.array([0] * len(total), pa.int32()), pa.array([""] * len(total), pa.string()),
                           pa.array(list(total.values()), pa.int64())], names=["lang", "words", "phrase", "n"])


def count_frequent(docs: DataFrame, least: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words found at least ``least`` times in a language, and the words of each language.

    Words and pairs, then phrases of three words are first counted by their hashes alone, which tells where
    frequent phrases can be at all. The phrases there are then counted as they are spelled.
    """
    spark, texts = docs.sparkSession, docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known: list[HashBits] = []
    for _ in range(2):
        pairs = spark.sparkContext.broadcast(known[0] if known else None)
        counts = texts.mapInArrow(lambda batches, pairs=pairs: count_hashes(batches, pairs.value), "hash long, n long")
        known.append(HashBits(counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least), bits))
    sent = spark.sparkContext.broadcast(known)
    counts = stored(texts.mapInArrow(lambda batches: count_phrases(batches, *sent.value), COUNTS)
                    .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)), "phrases")
    return counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("n").alias("total"))


def lowest_cut(width: int) -> Column:
    """Score, place and part counts of the weakest of the cuts between the words of a phrase."""
    def cut(k: int) -> Column:
        left, right = F.col("lefts")[k - 1], F.col("rights")[width - k - 1]
        wide = [c.cast("decimal(19,0)") for c in (left, right, F.col("n"), F.col("total") * 1000)]
        score = F.call_function("div", wide[2] * wide[3], wide[0] * wide[1])
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
    return F.least(*(cut(k) for k in range(1, width))) if width > 2 else cut(1)


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, absorbed: int = 100, bits: int = 27) -> DataFrame:
    """The phrases of two to five words whose words belong together most, per language.

    Texts are split into pieces at line ends and ``.,;:!?``, and pieces into words at spaces and tabs, with A-Z
    lower-cased. A phrase found at least ``least`` times scores by its weakest cut into two parts: how many times
    more often the parts meet than they would by chance, in thousandths. A phrase is left out if a longer one
    holds it in ``absorbed`` percent of its occurrences or more. ``bits`` sets the memory for telling frequent
    phrases while counting; more bits mean fewer rows to shuffle, never other results.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (of the parts), ``n`` (words of
    the language), ``score``. A null text has no words and a null language counts as ``und``; repeated rows and
    copies count each time; other columns are ignored; an empty table gives an empty result.
    """
    counts, total = count_frequent(docs, least, bits)
    key = ["lang", "phrase"]
    shorter = counts.where("words = 1").select(*key, "n", F.array().cast("array<long>").alias("lefts"), F.array().cast("array<long>").alias("rights"))
    scored = None
    for width in range(2, LONGEST + 1):
        own = counts.where(F.col("words") == width).select(
            *key, "n", F.substring_index("phrase", " ", width - 1).alias("head"), F.substring_index("phrase", " ", 1 - width).alias("tail"))
        heads = shorter.select("lang", F.col("phrase").alias("head"), F.array_append("lefts", F.col("n")).alias("lefts"))
        tails = shorter.select("lang", F.col("phrase").alias("tail"), F.array_append("rights", F.col("n")).alias("rights"))
        merged = own.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])
        shorter = stored(merged.select(*key, "n", "lefts", "rights", "head", "tail"), "merged-phrases")
        if width < LONGEST:
            longer = counts.where(F.col("words") == width + 1)
            sides = [F.substring_index("phrase", " ", width), F.substring_index("phrase", " ", -width)]
            around = (longer.select("lang", F.explode(F.array(*sides)).alias("phrase"), F.col("n").alias("longer"))
                      .groupBy(*key).agg(F.max("longer").alias("longer")))
            kept = shorter.join(around.hint("merge"), key, "left").where(
                F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("n")))
        else:
            kept = shorter
        cuts = kept.join(total, "lang").select(*key, F.col("n").alias("a"), F.col("total").alias("n"), lowest_cut(width).alias("cut"))
        scored = cuts if scored is None else scored.union(cuts)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
