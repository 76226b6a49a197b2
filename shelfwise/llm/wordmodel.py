"""A modified Kneser-Ney model of word pairs, counted by Spark and kept as sorted hash arrays in fragments.

Words carry their language, so languages share no counts. The vocabulary holds words of two texts or more that make up
more than one in 2**20 of all words: fewer than 2**20 of them, whatever the corpus. All other words are one class,
and a text's number of them is returned beside its surprisal. Word pairs have no such bound. Their counts are split by hash into
fragments whose number grows with the corpus, and each text asks every fragment for the pairs it holds there.
Only pairs that make up more than one in 2**20 of all pairs, again fewer than 2**20, are sent to every task, which
also keeps any one fragment from being asked for the same pair by a large part of all texts.

Copies count as one text, whatever the size of the corpus; languages share it by their number of copies.

A text is scored by what the other texts say: its own pairs are taken off the counts first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columnwords import find
from shelfwise.llm.hashbits import HashBits
from shelfwise.llm.runs import joined, runs
from shelfwise.llm.storage import stored
from shelfwise.llm.textbytes import text_bytes
from shelfwise.llm.wordhash import mix, word_bounds, word_hashes

BITS = 20
SHARED_BITS = 1 << 26
FRAGMENT = "fragment int, asks boolean, pairs binary, counts binary, texts binary, words binary, asker long"
ASKING = np.dtype([("content", "<i8"), ("times", "<i4"), ("pairs", "<i4")])
FACTS = np.dtype([("word", "<i4"), ("total", "<f8"), ("once", "<f8"), ("twice", "<f8"), ("often", "<f8"), ("before", "<f8")])


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


def pack(pairs: np.ndarray) -> bytes:
    """Word pairs as five bytes each, which hold both 20-bit word numbers."""
    return pairs.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    wide[:, :5] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 5)
    return wide.reshape(-1).view("<i8")


def language_words(hashes: np.ndarray, lang: str) -> np.ndarray:
    """A hash of each word together with its language."""
    return mix(hashes ^ np.uint64(crc32(lang.encode()))).view(np.int64)


class Copies(NamedTuple):
    """Texts found more than once: a broadcast :class:`HashBits` of them, and each once per language
    with the language's share of its rows.

    The table also holds the few other texts that the bits cannot tell from copied ones.
    """

    marks: Broadcast
    texts: DataFrame


def marked(batches: Iterable[pa.RecordBatch], marks: HashBits, wanted: bool) -> Iterator[pa.RecordBatch]:
    """Rows whose text may have copies, or all others."""
    for batch in batches:
        yield batch.filter(pa.array(marks.may_hold(batch.column("content").to_numpy().view(np.uint64)) == wanted))


def copied_texts(texts: DataFrame, bits: int = 25) -> Copies:
    """Find the copies among ``texts`` (``content``, ``lang``, ``text``). Only texts that may have some are shuffled."""
    often = texts.groupBy("content").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("content").alias("hash"))
    marks = texts.sparkSession.sparkContext.broadcast(HashBits(often, bits))
    own = texts.select("content", "lang", "text")
    found = own.mapInArrow(lambda batches: marked(batches, marks.value, True), own.schema)
    once = found.groupBy("content", "lang").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("content"))
    return Copies(marks, stored(once.select("content", "lang", "text", share.alias("share")), "copied-texts"))


def map_distinct(texts: DataFrame, copies: Copies, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` over every text once per language, with the ``share`` for which it counts there."""
    marks = copies.marks
    single = texts.select("content", "lang", "text", F.lit(1.0).alias("share")).mapInArrow(lambda batches: function(marked(batches, marks.value, False)), schema)
    return single.union(copies.texts.mapInArrow(function, schema))


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, str, np.ndarray]]:
    yield from zip(batch.column("content").to_pylist(), batch.column("lang").to_pylist(), text_bytes(batch.column("text")))


def count_words(batches: Iterable[pa.RecordBatch], chunk: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Words with their occurrences and the number of texts that hold them, summed over about ``chunk`` words at a time."""
    held, size = [], 0

    def flushed() -> Iterator[pa.RecordBatch]:
        if held:
            words, n = summed(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
            texts = summed(np.concatenate([h[0] for h in held]), np.concatenate([h[2] for h in held]))[1]
            yield pa.record_batch([pa.array(words), pa.array(n), pa.array(texts)], names=["word", "n", "texts"])

    for batch in batches:
        for share, (_, lang, data) in zip(batch.column("share").to_pylist(), texts_of(batch)):
            words, n = runs(language_words(word_hashes(data, *word_bounds(data)), lang))
            held.append((words, n * share, np.full(len(words), share)))
            size += len(words)
            if size >= chunk:
                yield from flushed()
                held, size = [], 0
    yield from flushed()


def text_pairs(hashes: np.ndarray, lang: str, vocabulary: np.ndarray) -> np.ndarray:
    """Each word with the one before it; 0 stands for words outside the vocabulary and for the start."""
    at, known = find(vocabulary, language_words(hashes, lang))
    words = np.where(known, at + 1, 0)
    return np.r_[0, words[:-1]] << BITS | words if len(words) else words


def fragment_of(pairs: np.ndarray, fragments: int) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) % np.uint64(fragments)).astype(np.int64)


def shared_places(pairs: np.ndarray, fragments: int) -> np.ndarray:
    """Places of pairs among the bits of their fragment; all fragments together have ``SHARED_BITS``."""
    return (mix(pairs.astype(np.uint64)) // np.uint64(fragments) % np.uint64(SHARED_BITS // fragments)).astype(np.int64)


def by_fragment(pairs: np.ndarray, fragments: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the pairs that belong to each fragment, in their order."""
    own = fragment_of(pairs, fragments)
    order = np.argsort(own, kind="stable")
    ends = np.cumsum(np.bincount(own, minlength=fragments))
    for fragment, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        if end > start:
            yield fragment, order[start:end]


def fragment_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4, pa.int64()]
    names = [field.split()[0] for field in FRAGMENT.split(", ")]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def count_pairs(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray, fragments: int, chunk: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Counts of word pairs, summed over about ``chunk`` words at a time and split into fragments."""
    held: dict[float, list[np.ndarray]] = {}
    size = 0

    def flushed() -> Iterator[pa.RecordBatch]:
        for share, parts in held.items():
            pairs, counts = runs(joined(parts, np.int64))
            for fragment, here in by_fragment(pairs, fragments):
                yield fragment_rows([(fragment, False, pack(pairs[here]), (counts[here] * share).tobytes(), None, None, None)])

    for batch in batches:
        for share, (_, lang, data) in zip(batch.column("share").to_pylist(), texts_of(batch)):
            pairs = text_pairs(word_hashes(data, *word_bounds(data)), lang, vocabulary)
            held.setdefault(share, []).append(pairs)
            size += len(pairs)
            if size >= chunk:
                yield from flushed()
                held, size = {}, 0
    yield from flushed()


def merge_fragments(batches: Iterable[pa.RecordBatch], fragments: int) -> Iterator[pa.RecordBatch]:
    """One sorted array per fragment from its partial counts, which come one fragment after another.

    Pairs seen once are left out, since no other text can use them, but they still count in the facts about words.
    The column ``texts`` holds a bit for each pair that stays, so that texts need not ask for the others.
    """
    current, held, waiting = None, [], 0

    def merge() -> None:
        held[:] = [summed(np.concatenate([pairs for pairs, _ in held]), np.concatenate([counts for _, counts in held]))]

    def merged() -> Iterator[pa.RecordBatch]:
        merge()
        pairs, n = held[0][0], np.rint(held[0][1].round(6)).astype(np.int64)  # halves made of thirds must round alike
        before, after = pairs >> BITS, pairs & (1 << BITS) - 1
        words = np.unique(np.r_[before, after])
        facts = np.zeros(len(words) + 1, dtype=FACTS)
        facts["word"] = np.r_[-1, words]
        facts[0] = (-1, n.sum(), *((n == k).sum() for k in (1, 2, 3, 4)))
        at, size = np.searchsorted(words, before), len(words)
        for name, values in (("total", n), ("once", n == 1), ("twice", n == 2), ("often", n > 2)):
            facts[name][1:] = np.bincount(at, values, size)
        facts["before"][1:] = np.bincount(np.searchsorted(words, after), minlength=size)
        shared = np.zeros(SHARED_BITS // fragments, dtype=bool)
        shared[shared_places(pairs[n > 1], fragments)] = True
        yield fragment_rows([(current, False, pack(pairs[n > 1]), n[n > 1].tobytes(), np.packbits(shared).tobytes(), facts.tobytes(), None)])

    for batch in batches:
        for fragment, pairs, counts in zip(*(batch.column(name) for name in ("fragment", "pairs", "counts"))):
            if fragment.as_py() != current:
                if current is not None:
                    yield from merged()
                current, held, waiting = fragment.as_py(), [], 0
            held.append((unpack(pairs.as_py()), np.frombuffer(counts.as_py())))
            waiting += len(held[-1][0])
            if waiting > max(1 << 20, len(held[0][0])):
                merge()
                waiting = 0
    if current is not None:
        yield from merged()


def word_facts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("words").to_pylist():
            facts = np.frombuffer(data, dtype=FACTS)
            yield pa.record_batch([pa.array(facts[name].copy()) for name in FACTS.names], names=list(FACTS.names))


def frequent_pairs(batches: Iterable[pa.RecordBatch], total: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
            n = np.frombuffer(counts, dtype=np.int64)
            often = n * 2.0 ** BITS > total
            yield pa.record_batch([pa.array(unpack(pairs)[often]), pa.array(n[often])], names=["pair", "n"])


def discounts(seen: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discount for items seen 0, 1, 2, and 3 or more times, from how many are seen 1 to 4 times."""
    if not all(seen):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1 * k, k) for k in (1, 2, 3))])


class WordModel(NamedTuple):
    """What every task holds: facts about the vocabulary and the frequent pairs."""

    vocabulary: np.ndarray
    total: np.ndarray
    spare: np.ndarray
    single: np.ndarray
    cut: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    fragments: int
    shared: np.ndarray

    def shorter(self, pairs: np.ndarray) -> np.ndarray:
        """Share of each pair's last word by the number of different words it follows, as far as the first word leaves room."""
        return self.spare[pairs >> BITS] * self.single[pairs & (1 << BITS) - 1]

    def gain(self, pairs: np.ndarray, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How much each pair's count in other texts lowers the surprisal."""
        others = np.maximum(counts - own, 0)
        share = (others - self.cut[np.minimum(others, 3)]) / np.maximum(self.total[pairs >> BITS], 1)
        return own * np.log1p(share / self.shorter(pairs))

    def pairs_of(self, hashes: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pairs of a text with their counts, their places among the frequent pairs, and which of them are there."""
        pairs, own = runs(text_pairs(hashes, lang, self.vocabulary))
        return pairs, own, *find(self.pairs, pairs)

    def asked(self, data: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of a text that a fragment may know, with their counts."""
        pairs, own, _, known = self.pairs_of(word_hashes(data, *word_bounds(data)), lang)
        pairs, own = pairs[~known], own[~known]
        place = shared_places(pairs, self.fragments)
        found = (self.shared[fragment_of(pairs, self.fragments), place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
        return pairs[found], own[found]

    def score(self, data: np.ndarray, lang: str, hashes: np.ndarray | None = None) -> tuple[float, int]:
        """Surprisal of a text as far as this model knows, and its words outside the vocabulary; ``hashes`` are those
        of its words, if at hand."""
        pairs, own, at, known = self.pairs_of(word_hashes(data, *word_bounds(data)) if hashes is None else hashes, lang)
        cost = -(own * np.log(self.shorter(pairs))).sum()
        cost -= self.gain(pairs[known], own[known], self.counts[at[known]]).sum()
        return float(cost), int(own[pairs & (1 << BITS) - 1 == 0].sum())


def fit_words(texts: DataFrame, copies: Copies) -> tuple[WordModel, DataFrame]:
    """The model of ``texts`` (``content``, ``lang``, ``text``), and the table of its fragments."""
    spark = texts.sparkSession
    words = stored(map_distinct(texts, copies, count_words, "word long, n double, texts double")
                   .groupBy("word").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0.0))).first()[0]
    vocabulary = np.sort(words.where((F.col("texts") > 1.5) & (F.col("n") * 2.0 ** BITS > total)).select("word")
                         .toPandas()["word"].to_numpy().astype(np.int64))
    sent = spark.sparkContext.broadcast(vocabulary)
    fragments = 8 + int(total) // (1 << 22)
    table = stored(map_distinct(texts, copies, lambda batches: count_pairs(batches, sent.value, fragments), FRAGMENT)
                   .repartition(fragments, "fragment").sortWithinPartitions("fragment")
                   .mapInArrow(lambda batches: merge_fragments(batches, fragments), FRAGMENT), "pairs")
    columns = ["total", "once", "twice", "often", "before"]
    facts = (table.select("words").mapInArrow(word_facts, "word int, " + ", ".join(f"{name} double" for name in columns))
             .groupBy("word").agg(*[F.sum(name).alias(name) for name in columns]).toPandas())
    known = np.zeros((len(vocabulary) + 2, len(columns)))
    known[facts["word"].to_numpy() + 1] = facts[columns].to_numpy()
    (pairs_total, *seen), known = known[0], known[1:]
    cut = discounts(np.array(seen))
    spare = np.where(known[:, 0] > 0, known[:, 1:4] @ cut[1:] / np.maximum(known[:, 0], 1), 1.0)
    before = known[:, 4].astype(np.int64)
    single_cut = discounts(np.array([(before == k).sum() for k in (1, 2, 3, 4)]))[np.minimum(before, 3)]
    single = (before - single_cut + single_cut.sum() / len(before)) / max(before.sum(), 1)
    single = np.maximum(single, 1e-12)
    frequent = (table.select("pairs", "counts").mapInArrow(lambda batches: frequent_pairs(batches, pairs_total), "pair long, n long")
                .toPandas().sort_values("pair"))
    shared = np.zeros((fragments, -(-(SHARED_BITS // fragments) // 8)), dtype=np.uint8)
    for fragment, bits in table.select("fragment", "texts").toLocalIterator():
        shared[fragment] = np.frombuffer(bits, dtype=np.uint8)
    return WordModel(vocabulary, known[:, 0], spare, single, cut, frequent["pair"].to_numpy().astype(np.int64),
                     frequent["n"].to_numpy().astype(np.int64), fragments, shared), table


def ask_fragments(batches: Iterable[pa.RecordBatch], model: WordModel, chunk: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """For each fragment, the pairs that texts need from it; copies that come together ask once.

    Texts that ask together share an ``asker``, which brings their answers together again.
    """
    held: dict[int, list] = {}
    size = 0

    def flushed() -> Iterator[pa.RecordBatch]:
        asked = [(content, *item) for content, item in held.items() if len(item[1])]
        if not asked:
            return
        text = np.repeat(np.arange(len(asked)), [len(pairs) for *_, pairs, _ in asked])
        pairs, own = np.concatenate([item[2] for item in asked]), np.concatenate([item[3] for item in asked])
        names, times = (np.array([item[k] for item in asked]) for k in (0, 1))
        for fragment, here in by_fragment(pairs, model.fragments):
            asking, lengths = runs(text[here])
            heads = np.empty(len(asking), dtype=ASKING)
            heads["content"], heads["times"], heads["pairs"] = names[asking], times[asking], lengths
            yield fragment_rows([(fragment, True, pack(pairs[here]), own[here].astype(np.int32).tobytes(), heads.tobytes(), None, asked[0][0])])

    for batch in batches:
        for content, lang, data in texts_of(batch):
            if content in held:
                held[content][0] += 1
                continue
            held[content] = [1, *model.asked(data, lang)]
            size += len(held[content][1]) + 1
            if size >= chunk:
                yield from flushed()
                held, size = {}, 0
    yield from flushed()


def answer(batches: Iterable[pa.RecordBatch], model: WordModel) -> Iterator[pa.RecordBatch]:
    """What the texts of each asker gain from a fragment, whose counts come before the texts that ask for them."""
    current, pairs, counts = None, np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            if not row["asks"]:
                current, pairs, counts = row["fragment"], unpack(row["pairs"]), np.frombuffer(row["counts"], dtype=np.int64)
                continue
            if row["fragment"] != current:
                raise ValueError(f"fragment {row['fragment']} of the word model is missing")
            wanted, own = unpack(row["pairs"]), np.frombuffer(row["counts"], dtype=np.int32)
            texts = np.frombuffer(row["texts"], dtype=ASKING)
            at, known = find(pairs, wanted)
            gains = np.zeros(len(wanted))
            gains[known] = model.gain(wanted[known], own[known], counts[at[known]])
            owner = np.repeat(np.arange(len(texts)), texts["pairs"])
            gains = np.bincount(owner, gains, len(texts)) * texts["times"]
            some = gains != 0
            yield pa.record_batch([pa.array([row["asker"]], pa.int64()), pa.array([texts["content"][some].tobytes()], pa.binary()),
                                   pa.array([gains[some].tobytes()], pa.binary())], names=["asker", "texts", "gains"])


def add_answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The gains of each text summed over the fragments; the answers to one asker come together."""
    current, texts, gains = None, np.empty(0, np.int64), np.empty(0)
    for batch in batches:
        for row in batch.to_pylist():
            if row["asker"] != current:
                yield pa.record_batch([pa.array(texts), pa.array(gains)], names=["content", "gain"])
                current, texts, gains = row["asker"], np.empty(0, np.int64), np.empty(0)
            texts, gains = summed(np.r_[texts, np.frombuffer(row["texts"], dtype=np.int64)], np.r_[gains, np.frombuffer(row["gains"])])
    yield pa.record_batch([pa.array(texts), pa.array(gains)], names=["content", "gain"])


def fragment_gains(texts: DataFrame, table: DataFrame, model, fragments: int) -> DataFrame:
    """Per distinct text, the gain from all fragments, summed over its rows; ``model`` is a broadcast :class:`WordModel`."""
    asked = texts.mapInArrow(lambda batches: ask_fragments(batches, model.value), FRAGMENT)
    both = table.withColumns({name: F.lit(None).cast("binary") for name in ("texts", "words")}).union(asked)
    return (both.repartition(fragments, "fragment").sortWithinPartitions("fragment", "asks")
            .mapInArrow(lambda batches: answer(batches, model.value), "asker long, texts binary, gains binary")
            .repartition("asker").sortWithinPartitions("asker").mapInArrow(add_answers, "content long, gain double")
            .groupBy("content").agg(F.sum("gain").alias("gain")))
