"""Encode texts as byte-pair tokens in one pass over each piece, and decode them.

Byte-pair merging is defined by repeated merges, but a piece can be encoded from
left to right: every prefix has exactly one last token. Among the tokens that
end at a position (an automaton reports them all) it is the one that stays apart
from the last token of the prefix before it. Back-pointers from the end of the
piece then give its ids.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .pieces import REMEMBERED, Encoder, byte_letters, special_token, tokenizer_file
from .shared import documents, small_batches


class PrefixEncoder:
    """Byte-pair encoding of single pieces from the vocabulary and merges of a tokenizer."""

    def __init__(self, spec: str):
        model, letters = json.loads(spec)["model"], byte_letters()
        ids = model["vocab"]
        self.bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items() if set(token) <= letters.keys()}
        self.rank: dict[tuple[int, int], int] = {}
        # how each token was merged: rank, left part, right part; single bytes have none
        self.made = {i: (-1, i, i) for i in self.bytes}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair_ids = ids[left], ids[right]
            self.rank[pair_ids] = rank
            self.made[ids[left + right]] = (rank, *pair_ids)
        self.apart: dict[tuple[int, int], bool] = {}
        self.whole: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()
        for i in sorted(self.bytes, key=lambda i: self.made[i][0]):
            rank, left, right = self.made[i]
            # a token that its own bytes do not merge into never occurs
            parts = [self.bytes[left].decode("latin-1"), self.bytes[right].decode("latin-1")]
            if rank < 0 and len(self.bytes[i]) == 1 or rank >= 0 and all(p in self.whole for p in parts) and self._stay_apart(left, right, rank):
                token = self.bytes[i].decode("latin-1")
                self.whole[token] = i
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge across the border of two tokens comes before ``limit``.

        The merges that made the tokens are undone, the latest first; two parts
        that once stood at the border would have merged if their merge ranks
        before the merge that ended their being neighbours. Of equal merges the
        leftmost comes first.
        """
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            (rank_left, _, inner), (rank_right, outer, _) = self.made[left], self.made[right]
            if rank_left < 0 and rank_right < 0:
                return True
            if rank_left > rank_right:
                left, limit = inner, rank_left
            else:
                right, limit = outer, rank_right + 1

    def piece(self, text: str) -> list[int]:
        letters = text.encode().decode("latin-1")
        if letters in self.whole:
            return [self.whole[letters]]
        last: list[tuple[int, int] | None] = [None] * (len(letters) + 1)
        for at, (token, size) in self.automaton.iter(letters):
            end, start = at + 1, at + 1 - size
            if last[end] is not None or start and last[start] is None:
                continue
            if start:
                pair = last[start][0], token
                fits = self.apart.get(pair)
                if fits is None:
                    fits = self.apart[pair] = self._stay_apart(*pair, len(self.rank))
                if not fits:
                    continue
            last[end] = token, start
        found, end = [], len(letters)
        while end:
            token, end = last[end]
            found.append(token)
        return found[::-1]

    def pieces(self, texts: list[str]) -> list[list[int]]:
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        return list(map(self.piece, texts))


@lru_cache(maxsize=1)
def _worker(spec: str) -> tuple[Encoder, list[str], list[bytes]]:
    """Encoder, decimal text and bytes of every id; made once per Python worker."""
    merges, special = PrefixEncoder(spec), special_token(spec)
    known = merges.bytes | {special[1]: special[0].encode()}
    return Encoder(merges.pieces, special, []), [str(i) for i in range(max(known) + 1)], [known.get(i, b"") for i in range(max(known) + 1)]


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. The text of its
    special token is that token; a null text has no ids. An input column named
    ``ids`` is replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    docs = docs.drop("ids")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker(spec.value)[0]
        for batch in small_batches(batches, at):
            ids = pa.array(list(encoder(batch.column(at).to_pylist())), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], ids, *batch.columns[at + 1 :]], names)

    names = ["ids" if c == "text" else c for c in docs.columns]
    kinds = [f"`{c}` {'array<int>' if c == 'ids' else t}" for c, (_, t) in zip(names, docs.dtypes)]
    return docs.mapInArrow(run, ", ".join(kinds))


def decode(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace ``ids`` by ``text``, special tokens included."""
    spec = rows.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    rows = rows.drop("text")
    at = rows.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _worker(spec.value)[2]
        for batch in batches:
            texts = [b"".join(map(known.__getitem__, ids or ())).decode(errors="replace") for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 :]], names)

    names = ["text" if c == "ids" else c for c in rows.columns]
    kinds = [f"`{c}` {'string' if c == 'text' else t}" for c, (_, t) in zip(names, rows.dtypes)]
    return rows.mapInArrow(run, ", ".join(kinds))


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: what encoding and decoding give.

    Encodes, decodes and digests in one pass, so ids and decoded texts never
    leave the worker. ``ids_sha256`` is that of the decimal ids with commas.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decimal, known = _worker(spec.value)
        for batch in small_batches(batches, 1):
            sizes, coded, decoded = [], [], []
            for array in encoder(batch.column(1).to_pylist()):
                ids = array.tolist()
                text = b"".join(map(known.__getitem__, ids)).decode(errors="replace")
                sizes.append(len(ids))
                coded.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its token count and digests of its ids and of the decoded text."""
    return token_digests(documents(spark, data_dir))
