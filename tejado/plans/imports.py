"""Import footprint files as their producers deliver them.

One producer delivers GeoParquet parts, another a single FeatureCollection document.
Both become one layer with a shape, a source and a confidence for each footprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.sources.feature_documents import read_feature_documents
from tejado.sources.footprints import number, parse_lines, prop
from tejado.sources.geoparquet import read_geoparquet


def footprint_layer(spark: SparkSession, parquet_folder: str, document: str) -> DataFrame:
    """``(line_id, source, confidence, geom_type, mp)`` of every feature of both deliveries.

    ``geom_type`` and ``mp`` are null for a feature without a usable shape. Parquet files
    that can't be read are skipped; ``geoparquet_files`` reports them.
    """
    columns = ["line_id", "source", "confidence", "geom_type", "mp"]
    parts = read_geoparquet(spark, parquet_folder).withColumnRenamed("dataset", "source")
    features = parse_lines(read_feature_documents(spark, document)).select(
        prop("line_id").cast("long").alias("line_id"), prop("dataset").alias("source"), number("confidence").alias("confidence"),
        F.when(F.col("mp").isNotNull(), F.col("geom_type")).alias("geom_type"), "mp",
    )
    return parts.select(*columns).unionByName(features)


def measured_layer(layer: DataFrame) -> DataFrame:
    """Per footprint of a layer, the size of its outline and its roof area (0.0 without a shape)."""
    area = G.utm_area(F.col("mp"), G.utm_zone(G.centroid(F.col("mp"))["lon"]))
    return layer.select(
        "line_id", "source", "geom_type", G.n_vertices(F.col("mp")).alias("n_vertices"), F.coalesce(area, F.lit(0.0)).alias("area_m2"), "confidence"
    )
