"""Deal a corpus into shards of bounded size by extendible hashing.

A directory maps prefixes of a document's hash bits to shards. All documents
start in one bucket; only a bucket above the byte limit is split on one more
bit, so shards differ in depth and small ones are never touched.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import broadcast_if_small, documents, join_rows, saved, text_key

# Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20
# Hash bits that the first pass over the sizes decides on, and each later one, which
# only sees buckets above the limit. So a directory has at most 2 ** FIRST_STEP entries,
# or 2 ** STEP for each bucket that is split.
FIRST_STEP, STEP = 14, 6
BITS = 128


def shard_by_size(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``(doc_id, text_key, shard, depth, shard_bytes, oversized)`` for every row of ``docs``.

    ``shard`` is the hash prefix as text of ``depth`` bits. The hash is that of
    the id, continued by that of the text. A document larger than the limit, or
    rows equal in id and text that together exceed it, cannot be split: they
    form a shard of their own with ``oversized`` true. A null text has 0 bytes.
    """
    bits = F.concat(*[F.lpad(F.bin(h), 64, "0") for h in (F.xxhash64("doc_id"), F.col("text_key"))])
    left = saved(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
        .withColumn("bits", bits),
        "sizes",
    )
    parts = []
    for depth, last in pairwise([0, *range(FIRST_STEP, BITS, STEP), BITS]):
        directory = saved(_directory(left, depth, last, limit), "directory")
        placed = left.withColumn("entry", F.substring("bits", 1, last)).join(broadcast_if_small(directory), "entry")
        closed = placed.where("closed").withColumn("oversized", F.col("shard_bytes") > limit)
        parts.append(closed.select("doc_id", "text_key", "shard", F.length("shard").alias("depth"), "shard_bytes", "oversized"))
        if directory.where("NOT closed").isEmpty():
            break
        left = saved(placed.where("NOT closed").select(*left.columns), "oversized-buckets")
    return reduce(DataFrame.unionByName, parts)


def _directory(rows: DataFrame, depth: int, last: int, limit: int) -> DataFrame:
    """The shard of every prefix of ``last`` bits that occurs in ``rows``.

    A bucket is a shard if it fits the limit and the bucket it was split from
    does not. Buckets that still exceed the limit after ``last`` bits are left
    open, unless all their rows share one hash.
    """
    cells = rows.groupBy(F.substring("bits", 1, last).alias("entry")).agg(
        F.sum("bytes").alias("bytes"), F.min("bits").alias("low"), F.max("bits").alias("high")
    )
    every = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")).withColumn(
        "shard", F.expr("substring(entry, 1, depth)")
    )
    buckets = every.groupBy("shard", "depth").agg(
        F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("one")
    )
    fits = buckets.withColumn("fits", (F.col("shard_bytes") <= limit) | F.col("one"))
    pointed = every.select("entry", "shard").join(fits, "shard")
    best = F.min_by(F.struct("shard", "shard_bytes"), F.when(F.col("fits"), F.col("depth")))
    return pointed.groupBy("entry").agg(best.alias("to"), F.bool_or("fits").alias("closed")).select(
        "entry", "to.shard", "to.shard_bytes", "closed"
    )


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` to ``folder``, one sub-folder and one file for each shard."""
    shards = shard_by_size(docs, limit).select("doc_id", "text_key", "shard").distinct()
    join_rows(docs.drop("shard"), shards).repartition("shard").write.partitionBy("shard").parquet(folder)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its shard, the hash bits of the shard and the shard's size."""
    return shard_by_size(documents(spark, data_dir).select("doc_id", "text")).drop("text_key")
