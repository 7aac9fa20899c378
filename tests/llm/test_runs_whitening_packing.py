"""Periodic runs, whitening and packing against brute force and their laws."""

import hashlib
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tejado.llm import packing, periodic_runs, whitening

from .rows import odd_rows, ordered, prose, table


def runs_of(words):
    """Every period compared with every word."""
    found, n = set(), len(words)
    for period in range(1, n // 4 + 1):
        same = [words[k] == words[k + period] for k in range(n - period)] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            if not equal and start is not None:
                if k + period - start >= max(6, 4 * period):
                    found.add((start, k + period - start, period))
                start = None
    least = {}
    for start, length, period in sorted(found, key=lambda r: -r[2]):
        least[start, length] = period
    return sorted(((s, n, p) for (s, n), p in least.items()), key=lambda r: (r[0], r[2]))


def repeating_texts(seed, n):
    r = random.Random(seed)
    for _ in range(n):
        words = [r.choice("ab" if r.random() < 0.3 else "abcdefgh") for _ in range(r.choice([5, 30, 100, 500]))]
        for _ in range(r.randint(0, 3)):
            start = r.randrange(len(words))
            period = r.randint(1, max(1, (len(words) - start) // 4))
            for k in range(start + period, r.randint(start + period, max(start + period, len(words)))):
                words[k] = words[k - period]
        block = (["a"] * r.randint(1, 40) + ["b"]) * r.randint(1, 3) + ["c"]
        yield r.choice([" ", "\n\t"]).join(words + block * r.randint(0, 6))


def test_runs_equal_brute_force_and_their_later_rounds_go(spark):
    rows = odd_rows() + [(100 + k, text) for k, text in enumerate(repeating_texts(1, 150))]
    expected = []
    for i, text in rows:
        words = [w for w in (text or "").replace("\x0b", " ").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = periodic_runs.collapse_runs(table(spark, rows)).collect()
    assert ordered((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found) == ordered(expected)
    assert sum(len(r.runs) for r in found) > 300


def test_run_summary_names_the_run_with_most_rounds(spark):
    text = "x " + "a b " * 5 + "y " + "c " * 7 + "z " + "d " * 7
    one, none, null = periodic_runs.run_summary(spark.createDataFrame([(1, text), (2, "a b"), (3, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 12, 7, 1, 7000)
    assert one.runs_sha256 == hashlib.sha256(b"1,10,2\n12,7,1\n20,7,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b y c z d").hexdigest()
    assert none[1:6] == null[1:6] == (0, None, None, None, None)
    assert null.runs_sha256 == null.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string")


def test_whitened_vectors_are_uncorrelated_with_variance_one(spark):
    x = (np.random.default_rng(1).standard_normal((300, 6)) * [400, 200, 100, 50, 25, 0] @ np.random.default_rng(2).standard_normal((6, 6))).astype(int) + 10**6
    rows = [(k % 250, v.tolist(), "x") for k, v in enumerate(x)] + [(None, x[0].tolist(), "x"), (1, None, "x"), (2, [1, 2], "x")]
    x = np.vstack([x, x[:1]])
    found = whitening.whitened_components(vectors_of(spark, rows).repartition(5), components=4).collect()
    assert len(found) == 4 * 301
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    exact = [sum((301 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert sorted(r.deviation for r in found if r.component == 1) == sorted(exact)
    for k in range(4):
        held = np.sort([r.whitened for r in found if r.component == k + 1])
        assert min(np.abs(held - np.sort(sign * expected[:, k])).max() for sign in (1, -1)) < 1e-9
        assert {round(r.explained, 9) for r in found if r.component == k + 1} == {round(values[::-1][k] / values.sum(), 9)}
    assert {r.n for r in found} == {301} and max(r.identity_error for r in found) < 1e-9


def test_whitening_without_variance_or_vectors(spark):
    assert whitening.whitened_components(vectors_of(spark, [(1, [3, 4], "x"), (2, [3, 4], "x")])).count() == 0
    assert whitening.whitened_components(vectors_of(spark, [(1, None, "x")])).count() == 0
    assert whitening.whitened_components(vectors_of(spark, [])).count() == 0
    odd = [(1, [1.0, None]), (2, [1.0, float("nan")]), (3, [float("-inf"), 1.0]), (4, None), (5, [0.5, 1.0]), (6, [])]
    assert {r.vec_id for r in whitening.finite_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<float>")).collect()} == {5, 6}


def test_components_of_repeated_and_zero_eigenvalues():
    for diagonal in ([3.0] * 5, [2.0, 2.0, 1.0, 1.0, 0.0, 0.0], [1e6, 1.0, 1e-6], [0.0, 0.0], [5.0]):
        turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(diagonal),) * 2))
        matrix = turn * diagonal @ turn.T
        values, axes = whitening.principal_components((matrix + matrix.T) / 2)
        assert np.allclose(values, sorted(diagonal, reverse=True), atol=1e-14 * max(diagonal[0], 1))
        assert np.allclose(axes.T @ axes, np.eye(len(diagonal)), atol=1e-13)


def fewest(sizes, room):
    """The fewest sequences for a few pieces, by trying every place for each."""
    best = len(sizes)

    def place(k, free):
        nonlocal best
        if len(free) >= best:
            return
        if k == len(sizes):
            best = len(free)
            return
        for at in {f: j for j, f in enumerate(free) if f >= sizes[k]}.values():
            place(k + 1, [f - sizes[k] * (j == at) for j, f in enumerate(free)])
        place(k + 1, [*free, room - sizes[k]])

    place(0, [])
    return best


def best_fit(sizes, room):
    """The sequences that best fit alone needs, piece by piece."""
    free = []
    for size in sizes:
        fits = [f for f in free if f >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else room) - size)
    return len(free)


def test_best_fit_of_a_histogram_packs_like_best_fit_of_pieces():
    r = random.Random(6)
    for _ in range(200):
        room = r.choice([10, 64, 100])
        sizes = sorted((r.randint(1, r.choice([5, room])) for _ in range(r.randint(0, 60))), reverse=True)
        patterns = list(packing.best_fit_patterns(np.bincount(sizes, minlength=room + 1), room))
        held = sorted((size for copies, contents in patterns for size, n in contents for _ in range(copies * n)), reverse=True)
        assert held == sizes and sum(copies for copies, _ in patterns) == best_fit(sizes, room)
        assert all(sum(size * n for size, n in contents) <= room for _, contents in patterns)


def test_fixed_sets_belong_to_a_best_packing():
    r = random.Random(5)
    for _ in range(300):
        room = r.choice([10, 17, 30])
        sizes = sorted((r.randint(r.choice([1, room // 4]), room) for _ in range(r.randint(1, 9))), reverse=True)
        counts = np.bincount(sizes, minlength=room + 1)
        fixed = sum(copies for copies, _ in packing.fixed_patterns(counts, room))
        left = np.repeat(np.arange(room + 1), counts)[::-1].tolist()
        assert fixed + (fewest(left, room) if left else 0) == fewest(sizes, room), (room, sizes)


def test_packing_keeps_every_token_and_leaves_no_gaps(spark):
    spec = packing.tokenizer_file(None, packing.TOKENIZER)
    tokenizer = Tokenizer.from_str(spec)
    odd = "ΑΣ 'Σ' é ́x don't\x0bİ\x1c <|endoftext|>x 中文 123"
    rows = odd_rows() + [(k, prose(k, k % 37)) for k in range(50, 150)] + [(200, odd), (201, " " + odd * 9)]
    docs = table(spark, rows).repartition(6)
    pieces = packing.token_pieces(docs, size=64)
    packed = packing.pack(pieces, size=64).collect()
    expected = []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 64):
            expected.append((i, k // 64, k, len(ids[k : k + 64]), zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())))
    assert ordered((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == ordered(expected)
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length, r.ids_crc32))
    for held in places.values():
        held.sort()
        assert [at for at, *_ in held] == np.cumsum([0, *(n for _, n, _ in held)])[:-1].tolist()
    total = sum(r.length for r in packed)
    assert len(places) <= best_fit(sorted((r.length for r in packed), reverse=True), 64)
    full = packing.sequences(pieces, packing.pack(pieces, size=64)).collect()
    assert sum(len(r["ids"]) for r in full) == total and max(len(r["ids"]) for r in full) == 64
    for r in full:
        assert all(zlib.crc32(np.array(r["ids"][at : at + n], "<u4").tobytes()) == crc for at, n, crc in places[r.sequence_id])
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0
