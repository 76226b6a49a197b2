"""Encoding and token counts against the tokenizer libraries. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shelfwise.llm import bpe, tokencounts

TEXTS = [None, "", "   ", "it's 12 o'clock!!\n\n  x", "a" * 3000, "日本語 🙂🙂 ñandú", "a <|endoftext|> b", "word " * 500, "word " * 500]


@pytest.fixture(scope="module")
def encoder():
    return bpe.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=encoder.ranks, special_tokens={})


def test_documents_encode_as_the_library_does_and_decode_back(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = bpe.encode_documents(docs, "byte_bpe_multi_50k.tiktoken").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_appends_and_edits_equal_a_fresh_encoding(encoder, library):
    rng = random.Random(3)
    draw = lambda n: "".join(rng.choice("ab '\n\té日sre1.!") for _ in range(n))
    for _ in range(400):
        text, new = draw(40), draw(rng.randint(0, 6))
        start = rng.randint(0, 40)
        end = rng.randint(start, 40)
        own = bpe.EncodedText(encoder, text)
        own.replace(start, end, new)
        own.append(new)
        assert own.ids() == library.encode_ordinary(text[:start] + new + text[end:] + new)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library_and_known_texts_are_not_encoded_again(spark, tmp_path, name):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    cache = str(tmp_path / "cache")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in tokencounts.count_tokens(docs, name, cache).collect()} == want
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
