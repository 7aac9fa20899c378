"""GeoJSON-lines outputs and the mapping of prepared feature lines.

Feature lines are built with ``to_json`` over a struct whose geometry is a
parsed JSON value, so coordinates keep their structure, non-ASCII text is
written as is, and each line is produced in the same task that read it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.llm.shared import saved
from tejado.operators.rows import keep_where
from tejado.plans import footprints as FP
from tejado.plans import municipalities as M
from tejado.sources.footprints import has_prop, number, parse_lines, prop
from tejado.sources.tables import read_table
from tejado.sources.versioned import replace_table

KEEP_NULLS = {"ignoreNullFields": "false"}


def geometry_json(type_col: Column, coords_text: Column) -> Column:
    """GeoJSON geometry as a JSON value (null when there is no geometry)."""
    return F.when(
        type_col.isNotNull(),
        F.parse_json(F.to_json(F.struct(type_col.alias("type"), F.parse_json(F.coalesce(coords_text, F.lit("null"))).alias("coordinates")), KEEP_NULLS)),
    )


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one JSON text per row as a GeoJSON-lines folder."""
    df.select(column).write.mode("overwrite").text(path)


# ---------------------------------------------------------------------------
# municipality feature lines
# ---------------------------------------------------------------------------

def feature_line(geometry: Column, properties: Column) -> Column:
    """A GeoJSON feature line with exactly two members: the geometry
    (``struct<type, coordinates text>``; JSON null when null) and the
    properties map (``{}`` when null; null values stay null)."""
    geom = F.when(geometry.isNotNull(), geometry_json(geometry["type"], geometry["coordinates"]))
    props = F.coalesce(properties, F.create_map().cast("map<string,string>"))
    return F.to_json(F.struct(geom.alias("geometry"), props.alias("properties")), KEEP_NULLS)


def municipality_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoJSON line per raw municipality feature: geometry and properties only."""
    f = read_table(spark, data_dir, "municipality_features")
    return f.select("feature_no", feature_line(F.col("geometry"), F.col("properties")).alias("line"))


# ---------------------------------------------------------------------------
# Google preparation
# ---------------------------------------------------------------------------

def google_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    p = keep_where(FP.parsed_lines(spark, data_dir).where(F.col("dataset") == "Google"), F.col("parse_ok"))
    area = F.coalesce(F.when(F.col("mp").isNotNull(), G.web_mercator_area(F.col("mp"))), F.lit(0.0))
    return p.select(
        "line_id",
        area.alias("area_m2"),
        number("confidence").alias("confidence"),
        F.when(F.col("mp").isNotNull(), geometry_json(F.col("geom_type"), F.col("coords_text"))).alias("_geometry"),
    )


def google_footprint_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Google lines with Web-Mercator area and optional confidence."""
    return google_prepared(spark, data_dir).select("line_id", "area_m2", "confidence")


def run_google_prepare(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the prepared Google features as GeoJSON lines; a null confidence is left out, a null geometry is not."""
    g = google_prepared(spark, data_dir)
    line = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.col("_geometry").alias("geometry"),
        F.map_filter(
            F.create_map(F.lit("area_m2"), "area_m2", F.lit("confidence"), "confidence"), lambda _, value: value.isNotNull()
        ).alias("properties"),
    ), KEEP_NULLS)
    path = os.path.join(out_dir, "google_prepared")
    write_lines(g.select(line.alias("line")), path)
    return path


# ---------------------------------------------------------------------------
# buildings export
# ---------------------------------------------------------------------------

def buildings_geojsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded buildings as GeoJSON feature lines with area and municipality properties."""
    c = FP.classified_lines(spark, data_dir)
    rows = FP.building_rows(FP.assess(c, M.municipalities(spark, data_dir)))
    props = F.struct("source", "municipality_code", "municipality_name", "department", "area_m2", "confidence")
    line = F.to_json(
        F.struct(F.lit("Feature").alias("type"), F.parse_json("geometry").alias("geometry"), props.alias("properties")),
        KEEP_NULLS,
    )
    return rows.select("building_id", line.alias("line"))


def run_buildings_export(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "buildings_geojsonl")
    write_lines(buildings_geojsonl_export(spark, data_dir), path)
    return path


# ---------------------------------------------------------------------------
# prepared lines -> documents
# ---------------------------------------------------------------------------

def prepared_documents(lines: DataFrame) -> DataFrame:
    """Map measured and assigned feature lines to building documents.

    A line is an error when it is not JSON or its ``area_m2`` property is
    present but null or not a number; otherwise area defaults to 0.0 and
    names to ''.
    """
    p = parse_lines(lines)
    area = number("area_m2")
    bad_area = has_prop("area_m2") & area.isNull()
    ok = F.col("parse_ok") & ~bad_area
    return p.select(
        "line_id",
        ok.alias("ok"),
        F.when(ok, F.coalesce(prop("municipality_code"), F.lit(""))).alias("municipality_code"),
        F.when(ok, F.coalesce(prop("municipality_name"), F.lit(""))).alias("municipality_name"),
        F.when(ok, F.coalesce(prop("department"), prop("departamento"), F.lit(""))).alias("department"),
        F.when(ok, F.coalesce(area, F.lit(0.0))).alias("area_m2"),
        F.when(ok, F.col("dataset")).alias("source"),
        F.when(ok, number("confidence")).alias("confidence"),
    )


def load_prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building documents mapped from every raw line whose properties already
    carry area and municipality (see ``prepared_documents``)."""
    return prepared_documents(read_table(spark, data_dir, "footprint_lines"))


def replace_buildings(lines: DataFrame, table: str, load_no: int) -> dict[str, int]:
    """Replace the buildings table by the documents of prepared lines; returns loaded and rejected lines.

    Both are counted by the pass that writes. If the load fails, readers keep the table
    as it was (``tejado.sources.versioned``), and the load can simply be repeated.
    """
    counts = Observation("prepared lines")
    docs = prepared_documents(lines).observe(counts, F.count_if("ok").alias("loaded"), F.count_if(~F.col("ok")).alias("rejected"))
    rows = keep_where(docs, F.col("ok")).select(
        F.col("line_id").alias("building_id"), "source", "municipality_code", "municipality_name", "department", "area_m2", "confidence",
        F.lit(load_no).alias("load_no"),
    )
    replace_table(rows, table)
    return counts.get


def prepared_load_counts(docs: DataFrame) -> DataFrame:
    """Loaded, error and success-percentage counts of a prepared-lines load."""
    return docs.agg(F.count_if("ok").alias("loaded"), F.count_if(~F.col("ok")).alias("errors")).withColumn(
        "pct_success",
        F.round(F.try_divide(F.col("loaded") * 100.0, F.col("loaded") + F.col("errors")), 2),
    )


def prepared_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report of loading the prepared feature lines: documents loaded,
    lines rejected as errors and the success percentage."""
    return prepared_load_counts(load_prepared_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# one document
# ---------------------------------------------------------------------------

def write_feature_collection(features: DataFrame, path: str, order: str = "feature_no", column: str = "line") -> None:
    """Write features (one JSON text a row) as a single FeatureCollection document.

    ``path`` becomes a folder that holds the document. One task writes it, since a file
    has one writer; it holds a row at a time. The texts are made once, by many tasks, and saved. ``order`` names a column without repeated
    values. Prefer GeoJSON lines where readers allow it.
    """
    rows = features.select(F.lit(1).alias("part"), F.col(order).cast("long").alias("at"), F.col(column).alias("text"))
    rows = saved(rows, "feature-texts")
    first = rows.agg(F.min("at")).first()[0]
    rows = rows.withColumn("text", F.concat(F.when(F.col("at") == first, "").otherwise(","), "text"))
    ends = features.sparkSession.createDataFrame(
        [(0, 0, '{"type":"FeatureCollection","features":['), (2, 0, "]}")], "part int, at long, text string"
    )
    ends.unionByName(rows).orderBy("part", "at").select("text").coalesce(1).write.text(path)
