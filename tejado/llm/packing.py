"""Pack tokenised documents into as few sequences of a fixed size as possible.

A sequence is a set of pieces that fit together, and only the pieces' sizes matter.
So the plan is made from a histogram of sizes, which is small however many documents
there are. First, sets that provably belong to a best packing are fixed for good, by
the dominance criterion of Martello and Toth: a set that could take the place of any
other set with its largest piece, since the pieces of the other set fit in its own.
Best fit packs the few pieces that are left. Each piece then finds its place by its
size and its number among the pieces of that size.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import tokenizer_file
from .shared import documents, saved

SEQUENCE = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Distinct words remembered by a worker, and bytes of text encoded at once.
REMEMBERED = 1_000_000
BATCH = 4 << 20
MARKS = ".,;:!?"

_PIECE = "piece int, start long, length int, ids_crc32 long, ids array<int>, block int, place long"
# Copies of a sequence, and its contents as (size, number of pieces).
Pattern = tuple[int, list[tuple[int, int]]]


def dominating_set(counts: np.ndarray, size: int, room: int) -> tuple[int, ...] | None:
    """The sizes of a set with a piece of ``size`` that is part of a best packing, if one is certain.

    ``counts`` tells how many pieces there are of each size. Sets of up to three
    pieces are considered.
    """
    left = room - size
    counts = counts[: left + 1].copy()
    if size <= left:
        counts[size] -= 1
    others = np.flatnonzero(counts)
    if not len(others):
        return (size,)
    largest = int(others[-1])
    least = np.cumsum(np.repeat(others[:3], np.minimum(counts[others[:3]], 3))[:3])
    if largest == left or len(least) < 2 or least[1] > left:
        return size, largest
    if len(least) > 2 and least[2] <= left:
        return None
    # at most two others fit: compare the pairs by their smaller piece
    small = others[others <= left // 2]
    partner = others[np.searchsorted(others, left - small, side="right") - 1]
    possible = (partner > small) | (counts[small] > 1)
    small, partner = small[possible], partner[possible]
    if largest >= (small + partner).max(initial=0):
        return size, largest
    beside = others[others <= left - largest]
    if len(beside) and beside[-1] >= small.max() and (beside[-1] < largest or counts[largest] > 1):
        return size, largest, int(beside[-1])
    return None


def fixed_patterns(counts: np.ndarray, room: int) -> Iterator[Pattern]:
    """Take out of ``counts`` all sets that are certain, until no more is found."""
    found = True
    while found:
        found = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (chosen := dominating_set(counts, size, room)):
                contents = Counter(chosen)
                copies = min(int(counts[s]) // k for s, k in contents.items())
                for s, k in contents.items():
                    counts[s] -= copies * k
                yield copies, list(contents.items())
                found = True


def best_fit_patterns(counts: np.ndarray, room: int) -> Iterator[Pattern]:
    """Pack pieces, the largest first, each into the fullest sequence that can take it.

    Sequences with equal contents are handled together, so the work depends on the
    number of different sizes and not on that of the pieces.
    """
    by_room: dict[int, list[Pattern]] = {}
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        for free in [*sorted(r for r in by_room if r >= size), room]:
            # a sequence that got one such piece is now the fullest that can take another
            each = free // size
            waiting = by_room.pop(free, []) if free < room else [(-(-left // each), [])]
            while waiting and left:
                copies, contents = waiting.pop()
                full = min(copies, left // each)
                if full:
                    by_room.setdefault(free - each * size, []).append((full, [*contents, (size, each)]))
                left -= full * each
                if copies > full and left:
                    by_room.setdefault(free - left * size, []).append((1, [*contents, (size, left)]))
                    full, left = full + 1, 0
                if copies > full:
                    waiting.append((copies - full, contents))
            if waiting and free < room:
                by_room.setdefault(free, []).extend(waiting)
            if not left:
                break
    for patterns in by_room.values():
        yield from patterns


def plan_sequences(counts: np.ndarray, room: int) -> np.ndarray:
    """Where the pieces of each size go, as rows ``(size, first, sequence, pieces, offset)``.

    The pieces of ``size`` from number ``first`` on fill sequences from ``sequence`` on,
    with ``pieces`` in each from ``offset`` on. There are at most a few rows for each
    pair of sizes up to ``room``, and usually few for each size.
    """
    counts, used, sequence, rows = counts.copy(), Counter(), 0, []
    for make in (fixed_patterns, best_fit_patterns):
        for copies, contents in make(counts, room):
            offset = 0
            for size, pieces in contents:
                rows.append((size, used[size], sequence, pieces, offset))
                used[size] += copies * pieces
                offset += size * pieces
            sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


@lru_cache(maxsize=1)
class WordEncoder:
    """Encodes texts word by word: no token of this kind of tokenizer crosses a blank.

    Of a plain word, the letters in lower case and the marks after them are encoded
    apart, which leaves fewer different words.
    """

    def __init__(self, spec: str):
        bare = json.loads(spec) | {"normalizer": None}
        bare["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.words, self.letters = (self._encoder(text) for text in (spec, json.dumps(bare)))
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _encoder(spec: str) -> Callable[[list[str]], Iterator[tuple[bytes, bytes]]]:
        from tokenizers import Tokenizer

        # Spark runs a task on each core, so threads would only wait for each other
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words: list[str]) -> Iterator[tuple[bytes, bytes]]:
            for word, found in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                yield word.encode(), array("I", found.ids).tobytes()

        return encode

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        held, size = [], 0
        for text in texts:
            held.append((text or "").encode().split())
            size += len(text or "")
            if size >= BATCH:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        other, plain, letters, marks = {b""}, [], [], []
        for word in set().union(*texts):
            if word not in known:
                text = word.decode()
                held = text.rstrip(MARKS)
                lower = held.lower()
                # letters from U+0300 on may combine, which takes the tokenizer's own normalisation
                if held.isalpha() and lower.isalpha() and max(lower) < "\u0300":
                    plain.append(word)
                    letters.append(lower.encode())
                    marks.append(word[len(held.encode()) :])
                else:
                    other.add(word)
        known.update(self.letters([w.decode() for w in set(letters) if w not in known]))
        known.update(self.words([w.decode() for w in other.union(marks) if w not in known]))
        known.update(zip(plain, map(add, map(known.__getitem__, letters), map(known.__getitem__, marks))))
        for words in texts:
            yield b"".join(map(known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every row of ``docs(doc_id, text)``, cut into pieces of at most ``size``.

    ``end_id`` closes each document; a null text has only that. Only documents longer
    than ``size`` are cut, and only their last piece is shorter. ``start`` counts the
    ids of the document before the piece. ``block``, ``length`` and ``place`` number
    the pieces: ``place`` counts those of equal length that one task wrote.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, TOKENIZER))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, block = WordEncoder(spec.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            holders, rows, ids = [], [], []
            for at, found in enumerate(encoder(batch.column(1).to_pylist())):
                found += end
                for piece, first in enumerate(range(0, len(found), 4 * size)):
                    part = found[first : first + 4 * size]
                    length = len(part) // 4
                    holders.append(at)
                    ids.append(part)
                    rows.append((piece, first // 4, length, zlib.crc32(part), block, seen[length]))
                    seen[length] += 1
            table = np.array(rows, np.int64).reshape(-1, 6).T
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(table[2])].astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
            columns = [*(pa.array(c) for c in table[:4]), lists, *(pa.array(c) for c in table[4:])]
            columns = [c.cast(pa.int32()) if k in (0, 2, 5) else c for k, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(holders, pa.int64())), *columns], names)

    rows = docs.select("doc_id", "text")
    names = ["doc_id", *(part.split()[0] for part in _PIECE.split(", "))]
    return saved(rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, {_PIECE}"), "token-pieces")


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give every piece of ``token_pieces`` its ``sequence_id`` and ``offset``; ids are left out.

    The pieces in a sequence follow each other without gaps. Pieces are numbered
    within each size by block, so no task holds all pieces of one size.
    """
    blocks = saved(pieces.groupBy("length", "block").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for length, n in blocks.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, size))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    before = blocks.select("length", "block", F.coalesce(earlier, F.lit(0)).alias("before"))
    numbered = pieces.drop("ids").join(before, ["length", "block"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "block", "place", (F.col("before") + F.col("place")).alias("number")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a size and a number in one key, in the order of the plan
        sizes, first, sequence, each, offset = plan.value.T
        keys = (sizes << 48) + first
        for batch in batches:
            length, number = batch.column(3).to_numpy().astype(np.int64), batch.column(7).to_numpy()
            row = np.searchsorted(keys, (length << 48) + number, side="right") - 1
            turn, within = np.divmod(number - first[row], each[row])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:7], pa.array(sequence[row] + turn), pa.array(offset[row] + within * length)], names
            )

    names = [*numbered.columns[:7], "sequence_id", "offset"]
    kinds = ", ".join(f"{name} {kind}" for name, kind in numbered.dtypes[:7])
    return numbered.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences, ready for training."""
    key = ["length", "block", "place"]
    placed = pieces.select(*key, "ids").join(packed.select(*key, "sequence_id", "offset"), key)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of every document, its ids' checksum and its place in a sequence."""
    return pack(token_pieces(documents(spark, data_dir))).drop("block", "place")
