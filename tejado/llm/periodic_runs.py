"""Find stretches of words that repeat with a period, and keep one round of each.

Long periods come from string synchronising sets. At each scale (fragments of 8,
16, 32, ... words) a hash selects places by the words that follow them, so equal
stretches have the same places selected. Two neighbouring places with equal
contexts propose their distance as a period, and the proposal is extended to both
sides as far as the words repeat. Fragments that repeat with a small period
themselves are left out of the selection, which stays sparse that way; the periods
below the first scale are found by comparing each word with the one a period later.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least so many words and so many rounds of its period.
WORDS, ROUNDS = 6, 4
# Words of the fragments at the first scale; shorter periods are compared directly.
FIRST_SCALE = 8
# Bytes of text that are searched at once.
BATCH = 4 << 20
_NONE = np.uint64(2**64 - 1)
_RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def fragment_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, up to ``longest``: a hash of the fragment at every place."""
    levels = [_mixed(words)]
    while 2 << len(levels) - 1 <= longest:
        half, size = levels[-1], 1 << len(levels) - 1
        levels.append(_mixed(half[:-size] * np.uint64(0x9E3779B97F4A7C15) + half[size:]))
    return levels


def _window_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values."""
    blocks = np.append(values, np.full(-len(values) % size, _NONE)).reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def _synchronised(hashes: np.ndarray, size: int, runs: np.ndarray) -> np.ndarray:
    """Places at which a fragment of ``size`` words has the least hash of its
    neighbourhood, as the first or the last one. ``runs`` tells the fragments with a
    period of a quarter of their size or less, which are left out."""
    dense = runs[(ROUNDS * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    if len(dense):
        edges = np.zeros(len(hashes) + 1, np.int32)
        np.add.at(edges, dense[:, 0], 1)
        np.add.at(edges, dense[:, 1] - size + 1, -1)
        hashes = np.where(np.cumsum(edges[:-1]) > 0, _NONE, hashes)
    least = _window_least(hashes, size + 1)
    return np.flatnonzero((least != _NONE) & ((least == hashes[: len(least)]) | (least == hashes[size:])))


def _agreeing(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b > a`` on are equal, or how many before them."""
    found = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        moved = -found - (1 << k) if back else found
        at = np.flatnonzero((a + moved >= 0) & (b + moved < len(levels[k])))
        at = at[levels[k][(a + moved)[at]] == levels[k][(b + moved)[at]]]
        found[at] += 1 << k
    return found


def _small_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    for period in range(1, min(FIRST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.diff(same)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
        yield np.column_stack([starts, ends, np.full(len(starts), period)])


def _long_enough(runs: np.ndarray) -> np.ndarray:
    return runs[runs[:, 1] - runs[:, 0] >= np.maximum(WORDS, ROUNDS * runs[:, 2])]


def runs_in(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs ``(start, end, period)`` of an array of word hashes, by start and period.

    ``longest`` bounds the words of a run. Several texts can stand in one array if
    each is followed by a number that occurs nowhere else.
    """
    levels = fragment_hashes(words, longest)
    runs = np.concatenate([np.empty((0, 3), np.int64), *map(_long_enough, _small_periods(levels[0]))])
    for k in range(FIRST_SCALE.bit_length() - 1, len(levels) - 2):
        size = 1 << k
        places = _synchronised(levels[k], size, runs)
        contexts = levels[k + 1][places]
        order = np.argsort(contexts, kind="stable")
        same = contexts[order[1:]] == contexts[order[:-1]]
        first, second = places[order[:-1][same]], places[order[1:][same]]
        near = (second - first >= size) & (second - first < 2 * size)
        first, second = first[near], second[near]
        start, end = first - _agreeing(levels, first, second, True), second + _agreeing(levels, first, second, False)
        runs = np.concatenate([runs, _long_enough(np.column_stack([start, end, second - first]))])
    # a multiple of a run's period spans the same words
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[str | None]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and the text without the later rounds."""
    words = [(text or "").encode().split() for text in texts]
    sizes = np.array(list(map(len, words)))
    found: list[np.ndarray] = [np.empty((0, 3), np.int64)] * len(texts)
    scale = np.frexp(sizes)[1]
    # texts of like length share an array, so that short ones need few scales
    for group in np.unique(scale[sizes >= WORDS]):
        members = np.flatnonzero(scale == group)
        ends = np.cumsum(sizes[members] + 1)
        values = np.fromiter((hash(word) for k in members for word in (*words[k], k)), np.int64, ends[-1]).view(np.uint64)
        values[ends - 1] = _mixed(np.arange(1, len(ends) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        runs = runs_in(values, int(sizes[members].max()))
        holder = np.searchsorted(ends, runs[:, 0], side="right")
        runs[:, :2] -= (ends - sizes[members] - 1)[holder, None]
        for k in np.unique(holder):
            found[members[k]] = runs[holder == k]
    for held, runs in zip(words, found):
        if len(runs):
            kept = np.ones(len(held), bool)
            for start, end, period in runs:
                kept[start + period : end] = False
            held = compress(held, kept)
        yield runs, b" ".join(held)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``.

    ``runs`` lists ``(start, length, period)`` of each stretch of words that repeats
    with that smallest period at least ``ROUNDS`` times and has ``WORDS`` words or
    more, by start and period. ``collapsed`` holds the words, with single spaces, that
    are in no run after its first round. Words stand between ASCII blanks. A null or
    empty text has no runs and an empty ``collapsed``. Input columns of these names
    are replaced. Each text is searched in one task, which takes about 200 bytes of
    memory a word.
    """
    docs = docs.drop("runs", "collapsed")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held, size, found = batch.column(at), [], 0, []
            for text in texts.to_pylist():
                held.append(text)
                size += len(text or "")
                if size >= BATCH:
                    found.extend(_search(held))
                    held, size = [], 0
            found.extend(_search(held))
            runs = np.concatenate([np.empty((0, 3), np.int64), *(r for r, _ in found)])
            columns = [runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]]
            offsets = np.cumsum([0, *(len(r) for r, _ in found)], dtype=np.int32)
            each = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, each), pa.array([text.decode() for _, text in found], pa.string())], names
            )

    names = [*docs.columns, "runs", "collapsed"]
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(run, f"{kinds}, runs array<{_RUN}>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the number of runs, the one with most rounds, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a round)
    describe the run with the greatest ``length / period``, the first of equal ones;
    they are null if there is none. ``runs_sha256`` covers all runs, a line each, and
    ``collapsed_sha256`` the text without the later rounds.
    """

    def more_rounds(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.aggregate("runs", F.lit(None).cast(_RUN), more_rounds)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.*", F.expr("best.length * 1000 DIV best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
