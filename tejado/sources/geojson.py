"""File sources for GeoJSON inputs and Parquet parts.

* A GeoJSON *FeatureCollection* is one JSON document, so a file is read
  whole by one task; read it once and write it as GeoJSON lines
  (``tejado.plans.exports.feature_line``) for splittable reads afterwards.
* A GeoJSON-lines folder holds one Feature per line and splits freely; its
  lines go through ``tejado.sources.footprints.parse_lines``, which keeps
  unparsable lines with a status instead of failing or dropping them.
* Parquet parts may differ in columns (merged by name, missing ones null) and
  unreadable parts can be skipped rather than failing the whole read.

Geometry coordinates are kept as raw JSON text and properties as a
``map<string,string>`` (numbers keep their text, a JSON null stays a key with
a null value), exactly the layout of the ``municipality_features`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_COLLECTION_SCHEMA = (
    "type string, features array<struct<type:string, properties:map<string,string>, "
    "geometry:struct<type:string, coordinates:string>>>"
)


def read_feature_collection(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per feature of one or more FeatureCollection files:
    ``source_file``, ``feature_no`` (1-based position in its file),
    ``properties`` (empty map when absent) and ``geometry``."""
    docs = (
        spark.read.schema(FEATURE_COLLECTION_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(list(paths))
        .select(F.input_file_name().alias("source_file"), "features")
    )
    f = docs.select("source_file", F.posexplode("features").alias("_pos", "_f"))
    return f.select(
        "source_file",
        (F.col("_pos") + 1).cast("bigint").alias("feature_no"),
        F.coalesce(F.col("_f.properties"), F.create_map().cast("map<string,string>")).alias("properties"),
        F.col("_f.geometry").alias("geometry"),
    )


def read_feature_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw lines of GeoJSON-lines files or folders: ``source_file``, ``line``.
    Blank lines are left out."""
    t = spark.read.text(list(paths)).select(F.input_file_name().alias("source_file"), F.col("value").alias("line"))
    return t.where(F.trim(F.col("line")) != "")


def read_parquet_parts(spark: SparkSession, *paths: str, skip_unreadable: bool = True) -> DataFrame:
    """Parquet parts read as one table; columns are merged by name (missing
    ones are null) and, with ``skip_unreadable``, corrupt parts are skipped."""
    return (
        spark.read.option("mergeSchema", True)
        .option("ignoreCorruptFiles", skip_unreadable)
        .parquet(*paths)
    )
