"""Group documents whose sets of word shingles are nearly equal.

Candidates come from circulant MinHash: one permutation scatters the shingles
over a ring, and a second one, shifted by one place for each coordinate, gives
all coordinates of the signature. Bands of the signature are buckets. In each
bucket a few documents are compared with the others on their full sets, and only
documents that are still in different groups go on to the next comparison, so a
group of thousands of copies costs a few comparisons for each copy.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.operators.components import connected_components

from .pieces import ragged
from .shared import BLANKS, broadcast_if_small, documents, join_rows, saved, small_batches, text_key

SHINGLE = 5
# Least similarity in percent: shared shingles against all shingles of both texts.
PERCENT = 75
# 32 bands of 4 coordinates miss a pair at the limit once in 200,000 times.
BANDS, ROWS = 32, 4
RING = 1 << 20
# Members of a bucket that all others are compared with first. More make more links that say the same.
CENTRES = 1
# Texts and bytes of a block, for buckets whose members stay apart.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 4 << 20
# Bytes of text that are hashed at once.
BATCH = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the bytes, blanks 0 and A-Z as a-z; odd factors; the ring's permutation,
    as a view whose row ``k`` holds the coordinates of place ``k``."""
    random = np.random.default_rng(4)
    numbers = random.integers(1, 2**64, 256, np.uint64)
    numbers[[ord(c) for c in BLANKS]] = 0
    numbers[65:91] = numbers[97:123]
    ring = random.permutation(RING).astype(np.uint32)
    wrapped = np.concatenate([ring, ring[: BANDS * ROWS - 1]])
    return numbers, random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1), np.lib.stride_tricks.sliding_window_view(wrapped, BANDS * ROWS)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text.

    Words stand between blanks, A-Z in lower case. A text of fewer than
    ``SHINGLE`` words has one shingle, a text without words none.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= BATCH:
            yield from _sets(held)
            held, size = [], 0
    yield from _sets(held)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    numbers, factors, _ = _tables()
    values = numbers[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    starts = np.flatnonzero((values[1:] != 0) & (values[:-1] == 0)) + 1
    if len(starts):
        place = np.arange(len(values)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(values)]))
        words = _mixed(np.add.reduceat(values * (_mixed(place.astype(np.uint64) + factors[63]) | np.uint64(1)), starts))
    else:
        words = np.empty(0, np.uint64)
    joined = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        joined[: max(0, len(words) - k)] += words[k:] * factors[k]
    joined = _mixed(joined)
    ends = np.cumsum([len(text) + 1 for text in texts]) + 1
    last = 0
    for end in np.searchsorted(starts, ends):
        if end - last >= SHINGLE:
            yield np.unique(joined[last : end - SHINGLE + 1])
        elif end > last:
            yield _mixed((words[last:end] * factors[: end - last]).sum(keepdims=True))
        else:
            yield joined[:0]
        last = end


def bands_of(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the circulant MinHash signature."""
    _, factors, ring = _tables()
    places = (_mixed(shingles) >> np.uint64(44)).astype(np.int64)
    low = np.full(BANDS * ROWS, RING, np.uint32)
    for at in range(0, len(places), 4096):
        np.minimum(low, ring[places[at : at + 4096]].min(axis=0), out=low)
    rows = low.reshape(BANDS, ROWS).astype(np.uint64) * factors[:ROWS]
    return _mixed(rows.sum(axis=1) + np.arange(BANDS, dtype=np.uint64) * factors[5]).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n, node, bands)``: equal sets of shingles have equal nodes, empty ones null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            sizes, nodes, bands = [], [], []
            for shingles in shingle_sets(batch.column(2).to_pylist()):
                sizes.append(len(shingles))
                nodes.append(b64encode(hashlib.blake2b(shingles.tobytes(), digest_size=12).digest()).decode() if len(shingles) else None)
                bands.append(bands_of(shingles) if len(shingles) else None)
            new = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.string()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new], ["doc_id", "text_key", "n", "node", "bands"])

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, text_key long, n long, node string, bands array<long>")


@lru_cache(maxsize=32)
def _set_of(text: str) -> np.ndarray:
    return next(shingle_sets([text]))


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(src, dst)`` whose full sets reach ``PERCENT``; ``texts`` has ``(node, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            linked = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, two = _set_of(a), _set_of(b)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= PERCENT * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    one, two = (texts.select(F.col("node").alias(k), F.col("text").alias(f"{k}_text")) for k in ("src", "dst"))
    both = pairs.join(one, "src").join(two, "dst").select("src", "dst", "src_text", "dst_text")
    return both.mapInArrow(run, "src string, dst string")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, component, kept)`` for every row of ``docs``.

    Documents are linked if they share ``PERCENT`` of their shingles; a component
    holds everything that links reach, and ``component_id`` is its smallest
    ``doc_id``. That document is kept. A text without words is linked with
    nothing. Rows that repeat an id are separate documents, told apart by their
    text; a row without an id is kept only where its component has no id at all.
    ``component`` also tells components with the same smallest id apart; it is
    null for a text without words.
    """
    rows = saved(signatures(docs), "signatures")
    sets = saved(
        rows.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("first"), F.max("n").alias("n")), "distinct-sets"
    )
    bands = rows.where(F.col("node").isNotNull()).dropDuplicates(["node"]).select("node", "n", F.explode("bands").alias("band"))
    shared = _open_buckets(bands.withColumn("own", F.lit(0)).withColumn("group", F.xxhash64("node")))
    texts = _texts(docs, rows, shared)
    own = saved(own_shingles(texts), "own-shingles")
    members = _open_buckets(shared.drop("own").join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0))))
    centres = members.groupBy("band").agg(*[_centre(k).alias(f"c{k}") for k in range(CENTRES)])
    centres = saved(centres.select("band", F.array(*[f"c{k}" for k in range(CENTRES)]).alias("centres")), "centres")
    met = members.join(centres, "band")
    pairs = saved(
        met.withColumn("centre", F.explode(F.array_distinct("centres")))
        .where((F.col("node") != F.col("centre.node")) & _may_reach(F.col("centre.n"), F.col("centre.own")))
        .select(F.least("centre.node", "node").alias("src"), F.greatest("centre.node", "node").alias("dst")).distinct(),
        "pairs",
    )
    links = saved(similar(pairs, texts), "links")
    groups = connected_components(docs.sparkSession, links)
    # the centres have met everybody in their bucket; the others go on if they are not in one group yet
    rest = met.where(~F.exists("centres", lambda c: c["node"] == F.col("node"))).select("band", "node", "n", "own")
    rest = _open_buckets(rest.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")))
    if not rest.isEmpty():
        groups = connected_components(docs.sparkSession, links.unionByName(saved(block_links(rest, texts), "block-links")))
    every = rows.join(sets.select("node", "first"), "node", "left")
    named = groups.join(sets, "node").groupBy("component").agg(F.min("first").alias("least"))
    every = every.join(saved(groups.join(named, "component").select("node", "component", "least"), "components"), "node", "left")
    component = F.coalesce("least", "first", "doc_id")
    found = every.select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce("component", "node").alias("component")
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def own_shingles(texts: DataFrame) -> DataFrame:
    """``(node, own)``: how many shingles of each text no other text has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            for node, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist())):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(shingles), node)), pa.array(shingles.view(np.int64))], ["key", "shingle"]
                )

    keyed = texts.select(F.xxhash64("node").alias("key"), "text")
    once = keyed.mapInArrow(run, "key long, shingle long").groupBy("shingle").agg(F.min("key").alias("key"), F.count("*").alias("n"))
    counts = once.where("n = 1").groupBy("key").agg(F.count("*").alias("own"))
    return texts.select("node", F.xxhash64("node").alias("key")).join(counts, "key").select("node", "own")


def _may_reach(n: Column, own: Column) -> Column:
    """Whether a member can reach ``PERCENT`` with a text of ``n`` shingles, ``own`` of them its own.

    Shingles that only one text has are never shared, which bounds the similarity exactly."""
    shared = F.least(F.col("n") - F.col("own"), n - own)
    return 100 * shared >= PERCENT * (F.col("n") + n - shared)


def _centre(k: int) -> Column:
    """A member for others to be compared with: the one with the smallest share of own shingles, then any."""
    order = F.col("own") / F.col("n") if k == 0 else F.xxhash64("node", F.lit(k)).cast("double")
    return F.min_by(F.struct("node", "n", "own", "group"), F.struct(order, "node"))


def block_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` between members of a bucket that are in different groups.

    A bucket is dealt into blocks of bounded size and every two blocks meet in one
    task, which counts shared shingles by posting lists. Only links that join two
    groups leave the task, never all pairs.
    """
    sizes = members.join(texts, "node").groupBy("band").agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    dealt = members.join(saved(sizes.select("band", blocks.alias("blocks")), "blocks"), "band").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")
    )
    met = dealt.select(
        "band", "node", "group", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("band", "node", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return met.join(texts, "node").groupBy("band", "low", "high").applyInArrow(_links_in_block, "src string, dst string").distinct()


def _links_in_block(table: pa.Table) -> pa.Table:
    nodes, groups = table["node"].to_pylist(), table["group"].to_pylist()
    sets = list(shingle_sets(table["text"].to_pylist()))
    sizes = np.array(list(map(len, sets)))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    starts, ends = np.cumsum(counts) - counts, np.cumsum(sizes)
    parent = {group: group for group in groups}

    def root(group: str) -> str:
        while parent[group] != group:
            parent[group] = group = parent[parent[group]]
        return group

    found = []
    for k, (end, size) in enumerate(zip(ends, sizes)):
        own = codes[end - size : end]
        shared = np.bincount(ragged(holders, starts[own], counts[own]), minlength=len(sets))
        for other in np.flatnonzero(100 * shared[:k] >= PERCENT * (size + sizes[:k] - shared[:k])):
            one, two = root(groups[k]), root(groups[other])
            if one != two:
                parent[one] = two
                found.append((nodes[k], nodes[other]))
    return pa.table({"src": pa.array([a for a, _ in found], pa.string()), "dst": pa.array([b for _, b in found], pa.string())})


def _open_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets with several groups that may still be linked to another member."""
    members = members.select("band", "node", "n", "own", "group")
    several = members.groupBy("band").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.min("n").alias("least")
    ).where("low != high").select("band", "least")
    met = members.join(several, "band")
    smallest = F.greatest("least", F.col("n") * PERCENT / 100)
    return saved(met.where(_may_reach(smallest, F.lit(0))).drop("least"), "members")


def _texts(docs: DataFrame, rows: DataFrame, members: DataFrame) -> DataFrame:
    """``(node, text)`` for every node of the members, from one document each."""
    wanted = members.select("node").distinct()
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    holders = saved(rows.join(wanted, "node", "left_semi").groupBy("node").agg(one).select("node", "one.*"), "holders")
    found = join_rows(docs.select("doc_id", "text"), broadcast_if_small(holders))
    return saved(found.select("node", "text").dropDuplicates(["node"]), "texts")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of shingles, its component, and whether it stays."""
    return near_duplicates(documents(spark, data_dir).select("doc_id", "text")).drop("text_key", "component")
