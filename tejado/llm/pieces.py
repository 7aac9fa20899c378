"""Split texts into the pieces that a byte-level BPE tokenizer encodes one by one.

Works on arrays of code points, so a batch of texts is split by a few passes
of numpy, and every distinct piece is encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

# Marks that no text can hold: the end of a text, and the special token.
END, SPECIAL = 0x110000, 0x110001
OTHER, LETTER, NUMBER, WHITE, MARK = range(5)
# Characters split at once, and distinct pieces remembered by a worker.
BATCH_CHARS = 1 << 18
REMEMBERED = 400_000


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.

    Read where the job starts and sent to the tasks, which need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def special_token(spec: str) -> tuple[str, int]:
    token = json.loads(spec)["added_tokens"][0]
    return token["content"], token["id"]


def largest_id(spec: str) -> int:
    found = json.loads(spec)
    return max(*found["model"]["vocab"].values(), *(token["id"] for token in found["added_tokens"]))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    codes = np.r_[0:0xD800, 0xE000:0x110000]
    text = "".join(map(chr, codes))
    found = np.full(SPECIAL + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for match in regex.finditer(pattern, text):
            found[codes[match.start() : match.end()]] = kind
    found[END:] = MARK
    return found


@lru_cache(maxsize=1)
def _char_numbers() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 2**64, SPECIAL + 1, np.uint64)


def _place_numbers(size: int) -> np.ndarray:
    """An odd pseudo-random number for every place in a piece."""
    x = (np.arange(size, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))) | np.uint64(1)


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where pieces start: runs of letters, digits or other signs, each with a
    single space before it; white space up to that; English contractions; marks."""
    kinds = _classes()[codes]
    new = np.ones(len(codes), bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == MARK)
    after = np.flatnonzero((kinds[1:] != WHITE) & (kinds[1:] != MARK) & (kinds[:-1] == WHITE)) + 1
    new[after - 1] = True
    new[after] = codes[after - 1] != ord(" ")
    quotes = np.flatnonzero((codes[:-1] == ord("'")) & new[:-1])
    for at in quotes[kinds[quotes + 1] == LETTER]:
        found = re.match("[stmd]|re|ve|ll", "".join(chr(c) for c in codes[at + 1 : at + 3] if c < END))
        if found:
            new[at + 1] = False
            end = at + 1 + found.end()
            if end < len(kinds) and kinds[end] == LETTER:
                new[end] = True
    return np.flatnonzero(new)


def ragged(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``pool[start : start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Encoder:
    """Encodes texts with a function for pieces and remembers its results.

    ``encode`` takes a list of pieces and returns their ids; ``end`` is appended
    to every text. Above ``REMEMBERED`` pieces the memory starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], special: tuple[str, int], end: list[int]):
        self.encode, self.special, self.end = encode, special, end
        self._forget()

    def _forget(self) -> None:
        # sorted hashes of the pieces, and where each has its start and size
        self.hashes, self.entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.sizes = np.empty(1 << 16, np.int64), np.empty(1 << 16, np.int64)
        first = np.uint64(_place_numbers(1)[0])
        with np.errstate(over="ignore"):
            marks = _char_numbers()[[END, SPECIAL]] * first
        self._learn(marks, [self.end, [self.special[1]]])

    def _learn(self, hashes: np.ndarray, found: list[list[int]]) -> None:
        flat = np.fromiter(chain.from_iterable(found), np.uint32)
        sizes, at = np.fromiter(map(len, found), np.int64, len(found)), len(self.hashes)
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while len(self.sizes) < at + len(found):
            self.sizes = np.concatenate([self.sizes, np.empty_like(self.sizes)])
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.starts[at : at + len(found)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[at : at + len(found)] = sizes
        order = np.argsort(hashes)
        places = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, places, hashes[order])
        self.entries = np.insert(self.entries, places, at + order)
        self.used += len(flat)

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        parts: list[tuple[str, int]] = []
        size = 0
        open_ids: list[np.ndarray] = []
        for text in texts:
            for part, mark in self._cut(text or ""):
                parts.append((part, mark))
                size += len(part)
                if size >= BATCH_CHARS:
                    open_ids = yield from self._flush(parts, open_ids)
                    parts, size = [], 0
        yield from self._flush(parts, open_ids)

    def _cut(self, text: str) -> Iterator[tuple[str, int]]:
        """Parts of at most about ``BATCH_CHARS`` with the mark after each, -1 for none.

        A single space between two word characters always starts a piece."""
        *firsts, last = text.split(self.special[0])
        for part, mark in [*((x, SPECIAL) for x in firsts), (last, END)]:
            while len(part) > BATCH_CHARS and (cut := re.compile(r"(?<=\w) (?=\w)").search(part, BATCH_CHARS - 1000)):
                yield part[: cut.start()], -1
                part = part[cut.start() :]
            yield part, mark

    def _flush(self, parts: list[tuple[str, int]], before: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Encode the parts and give out each text that ends; returns what stays open."""
        if not parts:
            return before
        codes = np.frombuffer("".join(part for part, _ in parts).encode("utf-32-le"), np.uint32)
        marks = np.array([mark for _, mark in parts])
        places = np.cumsum([len(part) for part, _ in parts])
        codes = np.insert(codes, places[marks >= 0], marks[marks >= 0].astype(np.uint32))
        if not len(codes):
            return before
        starts = piece_starts(codes)
        lengths = np.diff(starts, append=len(codes))
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        hashes = np.add.reduceat(_char_numbers()[codes] * _place_numbers(int(lengths.max()))[place], starts)
        distinct, first, labels = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self._forget()
        near = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        entry = np.where(self.hashes[near] == distinct, self.entries[near], -1)
        new = np.flatnonzero(entry < 0)
        if len(new):
            text = np.where(codes < END, codes, 0).astype("<u4").tobytes().decode("utf-32-le")
            places = starts[first[new]], (starts + lengths)[first[new]]
            found = self.encode([text[start:end] for start, end in zip(*map(np.ndarray.tolist, places))])
            entry[new] = np.arange(len(self.hashes), len(self.hashes) + len(new))
            self._learn(distinct[new], found)
        entry = entry[labels]
        sizes = self.sizes[entry]
        ids = ragged(self.ids, self.starts[entry], sizes)
        at = 0
        for end in np.cumsum(sizes)[codes[starts] == END]:
            yield np.concatenate([*before, ids[at:end]])
            before, at = [], end
        return [*before, ids[at:]]
