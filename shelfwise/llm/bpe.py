"""Byte-pair encoding that can go on from any prefix."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class Prefixes:
    """For each prefix of some bytes: its last token (-1 for the empty prefix), and the search state there."""

    def __init__(self) -> None:
        self.last, self.states = [-1], [0]

    def cut(self, length: int) -> Prefixes:
        """Keep the entries of the first ``length`` bytes."""
        del self.last[length + 1:], self.states[length + 1:]
        return self


class BytePairEncoder:
    """Encodes by the last token of each prefix.

    The encoding of a prefix ends in exactly one token: the one that, next to the last token of what comes
    before it, would not be merged differently. Walking back over these tokens gives the encoding, the time is
    linear in the bytes, and more bytes only add entries.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.lengths = {i: len(token) for token, i in ranks.items()}
        self.starts = {token[:i] for token in ranks for i in range(len(token) + 1)}
        self.states, self.numbers, self.ending, self.follow = [b""], {b"": 0}, [[]], {}
        self.ends: dict[int, tuple[list, list] | None] = {}
        self.stays: dict[int, bool] = {}

    def edges(self, token: int) -> tuple[list, list] | None:
        """How a token's first and last part grow while its bytes are merged by rank.

        Each list holds ``(part, rank)``: the part at that end, and the rank of the merge that takes it up. None
        for a token that its own bytes do not merge into.
        """
        data, end = self.tokens[token], len(self.ranks)
        parts, first, last = [data[i:i + 1] for i in range(len(data))], [], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, end), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == end:
                return None
            if i == 0:
                first.append((parts[0], rank))
            if i == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (data, end)], [*last, (data, end)]

    def stays_apart(self, before: int, token: int) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are merged together.

        Merges happen in order of rank, so both ends at the border grow on two known timetables. The border
        falls when the parts that meet there merge before either is taken up by its own token; of equal
        ranks the merge further left comes first.
        """
        for own in (before, token):
            if own >= 0 and own not in self.ends:
                self.ends[own] = self.edges(own)
        left, right = self.ends.get(before), self.ends[token]
        apart = right is not None and (before < 0 or left is not None)
        if apart and before >= 0:
            i = j = 0
            while True:
                (a, a_until), (b, b_until) = left[1][i], right[0][j]
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    apart = False
                    break
                if i == len(left[1]) - 1 and j == len(right[0]) - 1:
                    break
                if a_until <= b_until:
                    i += 1
                else:
                    j += 1
        self.stays[before << 20 | token] = apart
        return apart

    def step(self, state: int, byte: int) -> int:
        """The longest start of any token that ends here, one byte further on; found once and remembered."""
        start = self.states[state] + bytes([byte])
        while start not in self.starts:
            start = start[1:]
        if start not in self.numbers:
            self.numbers[start] = len(self.states)
            self.states.append(start)
            ends = [start[i:] for i in range(len(start))]
            self.ending.append([(self.ranks[e], -len(e) - 1) for e in ends if e in self.ranks])
        self.follow[state << 8 | byte] = self.numbers[start]
        return self.numbers[start]

    def extend(self, table: Prefixes, data: bytes) -> Prefixes:
        """Extend the table of the prefixes of ``data`` to all of them."""
        follow, ending, known = self.follow.get, self.ending, self.stays.get
        last, state = table.last, table.states[-1]
        for byte in data[len(last) - 1:]:
            after = follow(state << 8 | byte)
            state = self.step(state, byte) if after is None else after
            last.append(-1)
            for token, back in ending[state]:
                pair = last[back] << 20 | token
                apart = known(pair)
                if apart or apart is None and self.stays_apart(last[back], token):
                    last[-1] = token
                    break
            table.states.append(state)
        return table

    def walk_back(self, table: Prefixes) -> list[int]:
        """The encoding that a table describes."""
        last, lengths = table.last, self.lengths
        found, end = [], len(last) - 1
        while end:
            token = last[end]
            found.append(token)
            end -= lengths[token]
        found.reverse()
        return found

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.walk_back(self.extend(Prefixes(), data))


class EncodedText:
    """A text with its pieces and their tables, for appends and edits that only encode what changed."""

    def __init__(self, encoder: BytePairEncoder, text: str = "") -> None:
        self.encoder, self.text, self.starts, self.tables = encoder, "", [], []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``end``.

        A piece depends on at most two characters beyond its end. Splitting starts again at the first piece that
        the edit may touch and stops at the first old border behind it; a piece that begins as before keeps
        the part of its table that covers the same bytes.
        """
        old, text = self.text, self.text[:start] + new + self.text[end:]
        ends = [*self.starts[1:], len(old)] if self.starts else []
        first = next((i for i, e in enumerate(ends) if e > start - 2), len(ends))
        at = self.starts[first] if first < len(ends) else len(old)
        shift, borders = len(text) - len(old), {s: i for i, s in enumerate(self.starts) if s >= end}
        starts, tables, rest = [], [], len(self.starts)
        for match in SPLIT.finditer(text, at):
            if match.start() >= start + len(new) and match.start() - shift in borders:
                rest = borders[match.start() - shift]
                break
            data, table = match.group().encode(), Prefixes()
            if not starts and first < len(ends):
                before = old[at:ends[first]].encode()
                same = len(os.path.commonprefix([before, data]))
                table = self.tables[first].cut(same)
            starts.append(match.start())
            tables.append(self.encoder.extend(table, data))
        self.starts[first:] = starts + [s + shift for s in self.starts[rest:]]
        self.tables[first:] = tables + self.tables[rest:]
        self.text = text

    def ids(self) -> list[int]:
        return [token for table in self.tables for token in self.encoder.walk_back(table)]


class PieceCache(dict):
    """Packed ids by piece; emptied before it would hold more than ``limit`` pieces."""

    def __init__(self, encoder: BytePairEncoder, limit: int = 400_000) -> None:
        super().__init__()
        self.encoder, self.limit = encoder, limit

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order, so that each goes on from the prefix it shares with the last."""
        if len(self) + len(pieces) > self.limit:
            self.clear()
        new = sorted(pieces.difference(self))
        if not new:
            return
        data = [piece.encode() for piece in new]
        heads = np.array([b"", *data], dtype="S16").view(np.uint8).reshape(-1, 16)
        same = np.logical_and.accumulate((heads[1:] == heads[:-1]) & (heads[1:] != 0), axis=1).sum(axis=1).tolist()
        extend, walk_back, whole, table = self.encoder.extend, self.encoder.walk_back, self.encoder.ranks.get, Prefixes()
        for piece, own, shared in zip(new, data, same):
            extend(table.cut(shared), own)
            token = whole(own)
            self[piece] = array("I", walk_back(table) if token is None else (token,)).tobytes()


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    with open(path, "rb") as file:
        return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def encode_batches(batches: Iterable[pa.RecordBatch], ranks: str, chunk: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Encode and decode texts, about ``chunk`` characters at a time."""
    encoder = load_encoder(ranks if os.path.isabs(ranks) else os.path.join(os.environ["TOKENIZER_DIR"], ranks))
    cache, token = PieceCache(encoder), encoder.tokens.__getitem__

    def encoded(docs: list, texts: list[str]) -> pa.RecordBatch:
        pieces = [SPLIT.findall(text) for text in texts]
        cache.learn(set().union(*pieces))
        ids = [b"".join(map(cache.__getitem__, own)) for own in pieces]
        decoded = [b"".join(map(token, np.frombuffer(packed, "<u4").tolist())) for packed in ids]
        return pa.record_batch([pa.array(docs, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                               names=["doc_id", "ids", "decoded"])

    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            docs.append(doc)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chunk:
                yield encoded(docs, texts)
                docs, texts, size = [], [], 0
    yield encoded(docs, texts)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: token ids as little-endian 32-bit integers, and the bytes they stand for.

    ``ranks`` is a rank file by path, or by name in the folder that TOKENIZER_DIR names on each machine. A
    null text counts as empty; repeated rows stay; other columns are ignored; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda rows: encode_batches(rows, ranks), "doc_id long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
