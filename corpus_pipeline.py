"""From raw documents to token ids: the stages of corpus preparation in order.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.llm import bpe, contamination, line_dedup, near_dup, quality_rules
from tejado.llm.shared import broadcast_if_small, documents, join_rows, saved
from tejado.operators.rows import keep_where
from tejado.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither the basic limits nor the learned rules reject."""
    judged = quality_rules.judge(docs, read_table(spark, data_dir, "labels"))
    return keep_where(judged, F.col("kept")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    left = line_dedup.drop_common_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, then
    the smallest key of its text, and one of rows that repeat both. Texts without
    words are in no group and stay."""
    grouped = near_dup.near_duplicates(docs).where("component IS NOT NULL").select("doc_id", "text_key", "component")
    grouped = saved(grouped, "grouped")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = saved(grouped.groupBy("component").agg(F.min(order).alias("row")).select("row.doc_id", "row.text_key"), "first-of-group")
    left = _without(docs, join_rows(grouped, first, "left_anti"))
    repeated = saved(grouped.groupBy("doc_id", "text_key").count().where("count > 1").drop("count"), "repeated")
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated)
    once = join_rows(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return join_rows(left, repeated, "left_anti").unionByName(once)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark, not even with its words in another order."""
    found = contamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0 OR n_near > 0"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text."""
    return bpe.encode(docs)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = broadcast_if_small(saved(rejected.select("doc_id", "text_key").distinct(), "rejected"))
    return join_rows(docs, rejected, "left_anti")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to what the last one kept."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
