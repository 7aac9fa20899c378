"""One inventory of the buildings that two sources drew independently.

Detections that cover each other for the most part show the same building. The
inventory has each building once, so roof area and solar energy are not counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators.box_grid import overlapping_boxes
from tejado.operators.components import connected_components
from tejado.operators.rows import keep_where
from tejado.plans import footprints as FP
from tejado.plans import municipalities as M
from tejado.plans.solar import PLANNING_SCENARIO
from tejado.session import checkpoint_dir
from tejado.sources.tables import read_table

# Part of the smaller detection that has to lie in the other one.
SHARED_PART = 0.5


def distinct_outlines(detections: DataFrame) -> DataFrame:
    """The valid outlines of ``detections``, each once, with the detections that have it.

    Copies of a detection are counted here, before any pairs are formed, however many
    there are. Written to the checkpoint folder, since several joins read the result.
    """
    checkpoint_dir(detections.sparkSession)
    each = detections.where("geometry IS NOT NULL").groupBy("geometry.type", "geometry.coordinates").agg(
        F.min("detection_id").alias("outline"),
        F.count_if(F.col("source") == "Microsoft").alias("n_ms"),
        F.count_if(F.col("source") == "Google").alias("n_google"),
    )
    mp = F.col("mp")
    parsed = keep_where(each.withColumn("mp", G.parse_multipolygon(F.col("type"), F.col("coordinates"))), mp.isNotNull())
    valid = keep_where(parsed, G.rings_closed(mp) & G.rings_min_vertices(mp, 4) & ~G.mp_self_intersects(mp))
    centred = valid.withColumn("centre", G.centroid(mp)).withColumn("oriented", G.repair_multipolygon(mp))
    return centred.select(
        "outline", "n_ms", "n_google", "centre",
        G.utm_area(mp, G.utm_zone(F.col("centre.lon"))).alias("area_m2"),
        G.bounds(mp).alias("b"), G.mp_edges(F.col("oriented")).alias("edges"), G.planar_area(F.col("oriented")).alias("area"),
    ).checkpoint()


def same_building(outlines: DataFrame) -> DataFrame:
    """Pairs ``(src, dst)`` of outlines that share more than half of the smaller one."""
    rows = outlines.select("outline", "b", "edges", "area")
    pairs = overlapping_boxes(rows, rows, F.col("l.outline") < F.col("r.outline"))
    shared = G.intersection_area(F.col("l.edges"), F.col("r.edges"))
    found = pairs.select(
        F.col("l.outline").alias("src"), F.col("r.outline").alias("dst"), F.least("l.area", "r.area").alias("smaller"), shared.alias("shared")
    )
    return keep_where(found, F.col("shared") > SHARED_PART * F.col("smaller")).select("src", "dst")


def buildings(detections: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per building, with the centre ``(lon, lat)`` of its largest outline."""
    outlines = distinct_outlines(detections)
    groups = connected_components(detections.sparkSession, same_building(outlines))
    member = outlines.drop("b", "edges", "area").join(groups, F.col("outline") == F.col("node"), "left")
    largest = F.max(F.struct("area_m2", (-F.col("outline")).alias("last"), "centre")).alias("kept")
    merged = member.groupBy(F.coalesce("component", "outline").alias("building_id")).agg(
        F.sum("n_ms").alias("n_ms"), F.sum("n_google").alias("n_google"), largest
    )
    placed = merged.select(
        "building_id", (-F.col("kept.last")).alias("kept_id"), "n_ms", "n_google", "kept.area_m2",
        F.col("kept.centre.lon").alias("lon"), F.col("kept.centre.lat").alias("lat"),
    )
    located = FP.assign_centroids(
        placed.withColumnsRenamed({"lon": "centroid_lon", "lat": "centroid_lat"}), municipalities
    )
    return located.select(
        "building_id", "kept_id", "n_ms", "n_google", "area_m2", F.col("_mcode").alias("municipality_code"),
        F.col("centroid_lon").alias("lon"), F.col("centroid_lat").alias("lat"),
    )


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return buildings(read_table(spark, data_dir, "building_detections"), M.municipalities(spark, data_dir))


def merged_building_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building once: how often each source has it, and area and municipality of its largest outline."""
    return _inventory(spark, data_dir).drop("lon", "lat")


def roof_report(inventory: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per municipality, buildings, roof area, yearly energy, and the share of each
    source's buildings that the other one found too."""
    both = (F.col("n_ms") > 0) & (F.col("n_google") > 0)
    sums = inventory.groupBy(F.col("municipality_code").alias("codigo_dane")).agg(
        F.count("*").alias("n_buildings"), F.sum("area_m2").alias("roof_area_m2"), F.count_if(both).alias("n_both"),
        F.count_if(F.col("n_ms") > 0).alias("ms"), F.count_if(F.col("n_google") > 0).alias("google"),
    )
    names = municipalities.select("codigo_dane", "nombre", "departamento", "subregion_pdet")

    def known(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).alias(column)

    return names.join(sums, "codigo_dane", "left").select(
        *names.columns, known("n_buildings"), known("roof_area_m2"),
        F.coalesce(PLANNING_SCENARIO.kwh_year(F.col("roof_area_m2")), F.lit(0.0)).alias("kwh_year"), known("n_both"),
        F.try_divide("n_both", "google").alias("found_ms"), F.try_divide("n_both", "ms").alias("found_google"),
    )


def merged_roof_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings and roof area of every municipality without counting a roof twice."""
    return roof_report(_inventory(spark, data_dir), M.municipalities(spark, data_dir))


def write_roof_report(inventory: DataFrame, municipalities: DataFrame, folder: str) -> dict:
    """Write the roof report as CSV with a header; returns buildings and roof area outside all municipalities."""
    roof_report(inventory, municipalities).coalesce(1).write.option("header", True).csv(folder)
    outside = inventory.where("municipality_code IS NULL")
    return outside.agg(F.count("*").alias("n_buildings"), F.coalesce(F.sum("area_m2"), F.lit(0.0)).alias("roof_area_m2")).first().asDict()
