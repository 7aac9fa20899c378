"""Helpers the corpus operators share: row keys, words, and tables kept in the
shared folder between two jobs of one run."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.session import checkpoint_dir
from tejado.sources.tables import read_table

# Blank characters that separate words and pad lines.
BLANKS = " \t\n\x0b\x0c\r"
# Largest table that is copied to every executor, in bytes of its rows.
BROADCAST_BYTES = 32 << 20
# Bytes of text that a Python worker unpacks at once.
UNPACKED_BYTES = 1 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path below the session's shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: a lost executor repeats reads of the written files
    and not the work that made them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a saved table for broadcast if its rows are known to fit ``limit``.

    The size is counted, at 16 bytes a fixed-size value and by length for
    texts; above the limit Spark plans a shuffle join.
    """
    size = F.lit(0)
    for name, kind in df.dtypes:
        size = size + (F.coalesce(F.octet_length(name), F.lit(0)) + 32 if kind == "string" else F.lit(16))
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= limit else df


def small_batches(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``UNPACKED_BYTES`` in the column number ``text``.

    A worker then holds few texts and results as Python objects, however many
    rows Spark sends at once. A longer text has a batch of its own or ends one.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // UNPACKED_BYTES)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def blank_words(text: Column) -> Column:
    """The words between blanks; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def text_key(text: Column) -> Column:
    """Tells rows with the same id and different texts apart."""
    return F.xxhash64(text)


def join_rows(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``found(doc_id, text_key, ...)`` to the rows of the same id and text, nulls equal.

    ``rows`` has the text or its ``text_key``, and keeps its columns; the keys of
    ``found`` are left out of the result.
    """
    named = found.withColumnRenamed("doc_id", "_found_id").withColumnRenamed("text_key", "_found_key")
    key = text_key(F.col("text")) if "text" in rows.columns else F.col("text_key")
    on = F.col("doc_id").eqNullSafe(F.col("_found_id")) & key.eqNullSafe(F.col("_found_key"))
    return rows.join(named, on, how).drop("_found_id", "_found_key")
