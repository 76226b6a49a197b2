"""Quality rules for documents: word statistics and the perplexity under a model of word pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.spelling import language_models, surprisal
from shelfwise.llm.storage import stored
from shelfwise.llm.textbytes import text_bytes
from shelfwise.llm.wordhash import window_hashes, word_bounds, word_hashes
from shelfwise.llm.wordmodel import WordModel, copied_texts, fit_words, fragment_gains

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def word_statistics(data: np.ndarray, hashes: np.ndarray, window: int = 8) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated windows of ``window`` words.

    ``hashes`` are those of the words.
    """
    n = len(hashes)
    if not n:
        return 0, 0, int(SYMBOLS[data].sum()), 0, 0
    chars = int(((data & 0xC0) != 0x80).sum()) - int((data == 0x20).sum()) - int(((data >= 0x09) & (data <= 0x0D)).sum())
    lines, repeated_lines = set(), 0
    for line in data.tobytes().split(b"\n"):
        if line and not line.isspace():
            repeated_lines += line in lines
            lines.add(line)
    windows = window_hashes(hashes, window)
    repeated_words = 0
    if len(windows) > 1:
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            again = np.zeros(len(windows), dtype=bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            at = np.flatnonzero(again)
            steps = np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1)
            repeated_words = int((np.cumsum(steps)[:n] > 0).sum())
    return n, chars, int(SYMBOLS[data].sum()), repeated_lines, repeated_words


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(batches: Iterable[pa.RecordBatch], model: WordModel, spellings: dict[str, dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = list(text_bytes(batch.column("text")))
        langs = batch.column("lang").to_pylist()
        hashes = [word_hashes(data, *word_bounds(data)) for data in texts]
        statistics = np.array([word_statistics(*own) for own in zip(texts, hashes)], dtype=np.int64).reshape(-1, len(STATISTICS))
        scores = [model.score(*own) for own in zip(texts, langs, hashes)]
        spelled = [surprisal(spellings.get(lang, {}), data) for lang, data in zip(langs, texts)]
        yield pa.record_batch([batch.column("doc_id"), batch.column("content"), batch.column("lang"), *map(pa.array, statistics.T),
                               pa.array([len(data) for data in texts], pa.int64()), pa.array([cost for cost, _ in scores], pa.float64()),
                               pa.array([unknown for _, unknown in scores], pa.int64()), pa.array(spelled, pa.float64())],
                              names=["doc_id", "content", "lang", *STATISTICS, "n_bytes", "cost", "n_unknown", "spelling"])


MEASURES = ("surprisal", "unknown", "spelling")


def median(values: Column) -> Column:
    return F.percentile_approx(values, 0.5, F.lit(10000))


def language(column: str = "lang") -> Column:
    """The two or three letters of a code without region or script; everything else is one language, so malformed codes do not split it."""
    code = F.regexp_extract(F.lower(column), r"^([a-z]{2,3})([-_].*)?\z", 1)
    return F.when(code != "", code).otherwise("other")


def judge_documents(docs: DataFrame, width: float = 5.0, long_text: int = 500) -> DataFrame:
    """Word statistics, perplexity and verdict for every document.

    A document fails the base rules with fewer than 20 words, or when more than 30 % of its words lie in
    repeated 8-word windows. Others stay if their log-perplexity lies in the band of their language, and no more of
    their words than its band allows are outside the vocabulary: invented words look alike to the model, so their
    order says nothing. Their spelling must lie in a band of its own, by a byte n-gram model. A band reaches from the median over distinct texts ``width`` standard deviations up and down,
    each estimated from the median deviation on its side, so junk does not widen it. Short texts vary more, so bands
    widen with ``sqrt(1 + long_text / bytes)``. Copies count once in the model and in the bands, so a text does not
    become typical by being copied. A band is at least as wide as the one of all languages pooled, since few texts say
    little about their spread.

    The vocabulary is judged by the logarithm of the known share, which keeps apart many and all words unknown.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, ``perplexity`` (per word), ``unknown_share``, ``content`` (hash of the text). A null text has
    no words and fails; null and malformed language codes count as one language. Repeated rows are judged alike, other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), language().alias("lang"), "text")
    copies = copied_texts(texts)
    model, table = fit_words(texts, copies)
    spellings = docs.sparkSession.sparkContext.broadcast(language_models(texts, copies))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = ("doc_id long, content long, lang string, " + ", ".join(f"{name} long" for name in STATISTICS)
              + ", n_bytes long, cost double, n_unknown long, spelling double")
    measured = stored(texts.mapInArrow(lambda batches: measure(batches, sent.value, spellings.value), schema), "quality")
    gains = stored(fragment_gains(texts, table, sent, model.fragments), "gains")
    rows = measured.groupBy("content").agg(F.count(F.lit(1)).alias("rows"))
    known = stored(rows.join(gains, "content").select("content", (F.col("gain") / F.col("rows")).alias("gain")), "text-gains")
    words = F.greatest("n_words", F.lit(1))
    measured = measured.join(known, "content", "left").withColumns({
        "surprisal": (F.col("cost") - F.coalesce("gain", F.lit(0.0))) / words,
        "unknown": -F.log((F.col("n_words") - F.col("n_unknown") + 1) / (F.col("n_words") + 1))})
    distinct = measured.where("n_words > 0").select("lang", "content", "n_bytes", *MEASURES).distinct()
    middles = distinct.groupBy("lang").agg(*[median(F.col(m)).alias(f"middle_{m}") for m in MEASURES])
    spread = F.sqrt(1 + long_text / F.greatest("n_bytes", F.lit(1)))
    off = {m: (F.col(m) - F.col(f"middle_{m}")) / spread for m in MEASURES}
    sides = {f"{side}_{m}": F.when(sign * off[m] > 0, sign * off[m]) for m in MEASURES for side, sign in (("over", 1), ("under", -1))}
    centred = distinct.join(F.broadcast(middles), "lang")
    own = centred.groupBy("lang").agg(*[median(value).alias(name) for name, value in sides.items()])
    pooled = centred.agg(*[median(value).alias(f"all_{name}") for name, value in sides.items()])
    limit = {name: width * 1.4826 * F.greatest(name, f"all_{name}", F.lit(0.001)) for name in sides}
    inside = ((off["surprisal"] <= limit["over_surprisal"]) & (off["surprisal"] >= -limit["under_surprisal"])
              & (off["unknown"] <= limit["over_unknown"]) & (off["spelling"] <= limit["over_spelling"])
              & (off["spelling"] >= -limit["under_spelling"]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(F.broadcast(middles), "lang", "left").join(F.broadcast(own), "lang", "left").join(F.broadcast(pooled))
            .select("doc_id", *STATISTICS, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"),
                    F.exp("surprisal").alias("perplexity"), (F.col("n_unknown") / words).alias("unknown_share"), "content"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word statistics and verdict."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("content")
