"""Token counts of documents, with a table of counts that are already known."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import fresh_dir
from shelfwise.sources.storage import exists

CACHE = "content string, tokenizer string, n_tokens long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts as the library for the tokenizer file does.

    A byte-level vocabulary whose ids follow its merges is counted by ``tiktoken``, which gives the same
    tokens several times faster; every other file goes to its own library.
    """
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (spec.get("normalizer") is None and plain.items() <= split.items() and not model.get("ignore_merges")
            and all(model["vocab"].get(m) == 256 + i for i, m in enumerate(merged))
            and all(t["special"] and not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in spec["added_tokens"])):
        import tiktoken
        symbols = byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda texts: [len(encoding.encode(text, allowed_special="all")) for text in texts]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def tokenizer_path(name: str) -> str:
    """A tokenizer file by path, or by name in the folder that TOKENIZER_DIR names on each machine."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_batches(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    count = counter(tokenizer_path(tokenizer))
    for batch in batches:
        yield pa.record_batch([batch.column("content"), pa.array(count(batch.column("text").to_pylist()), pa.int64())],
                              names=["content", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 512) -> DataFrame:
    """Tokens of each text, encoding only texts that the cache table does not know.

    ``cache`` is a Parquet folder of (content digest, tokenizer digest, tokens); distinct new texts are encoded
    once and appended to it, so a changed tokenizer file never meets old counts. Columns: ``doc_id``,
    ``n_bytes``, ``n_tokens``, ``over_limit``. A null text counts as empty, repeated rows stay, other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer_path(tokenizer))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("content"), text.alias("text"))

    def known() -> DataFrame:
        found = spark.read.schema(CACHE).parquet(cache) if exists(spark, cache) else spark.createDataFrame([], CACHE)
        return found.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = rows.select("content", "text").distinct()
    if exists(spark, cache):
        misses = misses.join(known(), "content", "left_anti")
    (misses.mapInArrow(lambda batches: count_batches(batches, tokenizer), "content string, n_tokens long")
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache))
    return (rows.select("doc_id", "n_bytes", "content").join(known(), "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def token_counts(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", cache: str | None = None) -> DataFrame:
    """Tokens of every document; without a cache folder a new one is taken in the shared folder."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, cache or fresh_dir(spark, "token-cache"))
