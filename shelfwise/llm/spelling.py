"""A byte n-gram model per language, which tells invented words from words spelled like the others."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.runs import joined, runs
from shelfwise.llm.wordmodel import Copies, map_distinct, texts_of

START = np.frombuffer(b"\n\n", dtype=np.uint8)


def trigrams(data: np.ndarray) -> np.ndarray:
    """One number below 2**24 for each byte with the two before it; a text starts after two line feeds."""
    padded = np.concatenate([START, data]).astype(np.uint32)
    return padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]


def count_trigrams(batches: Iterable[pa.RecordBatch], chunk: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language, summed over about ``chunk`` bytes of text at a time."""
    held: dict[tuple[str, float], list[np.ndarray]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, share), parts in held.items():
            grams, counts = runs(joined(parts, np.uint32))
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(counts * share)],
                                  names=["lang", "gram", "n"])

    for batch in batches:
        for share, (_, lang, data) in zip(batch.column("share").to_pylist(), texts_of(batch)):
            held.setdefault((lang, share), []).append(trigrams(data))
            size += len(data)
            if size >= chunk:
                yield from counted()
                held, size = {}, 0
    yield from counted()


def discounts(counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discount for items seen 0, 1, 2, and 3 or more times."""
    n = [int((counts == k).sum()) for k in range(5)]
    if not all(n[1:]):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n[1] / (n[1] + 2 * n[2])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k + 1] / n[k], 0.1 * k, k) for k in (1, 2, 3))])


def discounted(context: np.ndarray, counts: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of each item within its context after discounting, and the share each context gives to shorter ones."""
    cut = discounts(counts)[np.minimum(counts, 3)]
    total = np.maximum(np.bincount(context, counts, contexts), 1)
    spared = np.bincount(context, cut, contexts) / total
    return (counts - cut) / total[context], np.where(np.bincount(context, minlength=contexts) > 0, spared, 1.0)


def fit_model(grams: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Modified Kneser-Ney estimates from trigram counts, as sorted arrays with a surprisal per n-gram.

    Three bytes pack into one number without collisions, so the packed n-gram is its own hash. Shorter
    n-grams are counted by the number of different bytes seen before them.
    """
    order = np.argsort(grams)
    grams, counts = grams[order].astype(np.int64), counts[order]
    pairs, before_pair = runs(grams & 0xFFFF)
    singles, before_single = runs(pairs & 0xFF)
    p1 = np.full(256, 1 / 256)
    share, spare = discounted(np.zeros(len(singles), np.int64), before_single, 1)
    p1 *= spare[0]
    p1[singles] += share
    share, spare2 = discounted(pairs >> 8, before_pair, 256)
    p2 = share + spare2[pairs >> 8] * p1[pairs & 0xFF]
    share, spare3 = discounted(grams >> 8, counts, 1 << 16)
    p3 = share + spare3[grams >> 8] * p2[np.searchsorted(pairs, grams & 0xFFFF)]
    contexts = np.unique(grams >> 8)
    return {"grams": grams.astype(np.uint32), "cost": -np.log(p3), "pairs": pairs.astype(np.uint32), "pair_cost": -np.log(p2),
            "contexts": contexts.astype(np.uint32), "context_cost": -np.log(np.maximum(spare3[contexts], 1e-9)),
            "byte_cost": -np.log(p1), "byte_context_cost": -np.log(np.maximum(spare2, 1e-9))}


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of wanted keys in a sorted array, and which of them it holds."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], keys[at] == wanted


def surprisal(model: dict[str, np.ndarray], data: np.ndarray) -> float:
    """Mean surprisal per byte in nats, the logarithm of the perplexity; 0 for an empty text, which needs no model."""
    if not len(data):
        return 0.0
    grams, counts = runs(trigrams(data))
    cost, seen = look_up(model["grams"], model["cost"], grams)
    if not seen.all():
        new = grams[~seen]
        pair_cost, pair_seen = look_up(model["pairs"], model["pair_cost"], new & 0xFFFF)
        shorter = model["byte_cost"][new & 0xFF] + model["byte_context_cost"][new >> 8 & 0xFF]
        context_cost, context_seen = look_up(model["contexts"], model["context_cost"], new >> 8)
        cost[~seen] = np.where(pair_seen, pair_cost, shorter) + np.where(context_seen, context_cost, 0.0)
    return float((cost * counts).sum() / len(data))


def language_models(texts: DataFrame, copies: Copies) -> dict[str, dict[str, np.ndarray]]:
    """A model per language from the trigrams of all texts; copies count once.

    Spark counts the trigrams; a language has at most 2**24 of them (tens of thousands in practice), so the
    summed table is bounded whatever the corpus.
    """
    counts = (map_distinct(texts, copies, count_trigrams, "lang string, gram int, n double")
              .groupBy("lang", "gram").agg(F.ceil(F.sum("n") - 1e-6).alias("n"))).toPandas()
    return {lang: fit_model(own["gram"].to_numpy(), own["n"].to_numpy()) for lang, own in counts.groupby("lang")}
