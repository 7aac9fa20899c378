"""Drop lines that many documents share: menus, licence texts, notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import BLANKS, ascii_lower, broadcast_if_small, documents, join_rows, saved, text_key

# A line goes if at least this many documents hold it.
MIN_DOCUMENTS = 10


def line_keys(text: Column) -> Column:
    """Hash of every line without the blanks at its ends and with A-Z in lower
    case; null for a line that is empty then."""
    lines = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1)

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(lines, key)


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove every line whose key occurs in ``min_documents`` documents or more.

    Returns the rows and columns of ``docs`` with the new ``text`` and adds
    ``n_lines`` (before dropping) and ``n_dropped``. Lines are exploded,
    normalised and hashed; the documents of each hash are counted after a
    map-side sum, and the texts themselves are shuffled once, to meet the
    positions that they lose.

    A null or empty text is one empty line and becomes an empty text. Blank
    lines are always kept. Every row is a document, also one that repeats the
    id or the text of another. Input columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keys = saved(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), line_keys(F.col("text")).alias("_keys")), "line-keys"
    )
    common = saved(
        keys.select(F.explode(F.array_distinct("_keys")).alias("_key")).where(F.col("_key").isNotNull())
        .groupBy("_key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("_key"),
        "common-lines",
    )
    dropped = (
        keys.select("doc_id", "text_key", F.posexplode("_keys").alias("_at", "_key"))
        .join(broadcast_if_small(common), "_key", "left_semi")
        .groupBy("doc_id", "text_key").agg(F.collect_set("_at").alias("_gone"))
    )
    n = F.size("_lines")
    stays = F.array_except(F.sequence(F.lit(0), n - 1), F.col("_gone"))
    kept = F.array_join(F.transform(stays, lambda at: F.get("_lines", at)), "\n")
    return (
        join_rows(docs, dropped, "left").withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
        .withColumn("n_lines", n.cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept))
        .select(*docs.columns, "n_lines", "n_dropped")
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, the dropped ones, and a digest of what is left."""
    return drop_common_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
