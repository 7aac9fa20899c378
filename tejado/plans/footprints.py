"""Footprint jobs: parse, measure, validate, assign and load raw footprint lines.

Every job starts from ``parse_lines`` (one ``from_json`` per line) and adds
column expressions, so a whole job is one scan and one projection until an
aggregation or write. Assignment to municipalities uses the broadcast grid
index of ``tejado.operators.spatial_index``; the footprint side is never
shuffled for it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators import rules as R
from tejado.operators.rows import keep_where
from tejado.operators import spatial_index as S
from tejado.plans import municipalities as M
from tejado.sources.footprints import has_prop, number, parse_lines, prop
from tejado.sources.tables import read_table
from tejado.sources.versioned import read_current, replace_table

# Largest municipality table that is broadcast to attach names to matches.
MAX_BROADCAST_MUNICIPALITIES = 100_000


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "footprint_lines"))


def usable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with a usable Polygon or MultiPolygon geometry."""
    return keep_where(parsed_lines(spark, data_dir), F.col("mp").isNotNull())


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines that are JSON objects."""
    return keep_where(parsed_lines(spark, data_dir), F.col("parse_ok"))


def with_measures(p: DataFrame) -> DataFrame:
    """Add centroid, UTM zone and rounded UTM area (0.0 when unusable)."""
    p = p.withColumn("_cen", G.centroid(F.col("mp")))
    p = p.withColumn("centroid_lon", F.col("_cen.lon")).withColumn("centroid_lat", F.col("_cen.lat")).drop("_cen")
    p = p.withColumn("zone", G.utm_zone(F.col("centroid_lon")))
    area = F.round(G.utm_area(F.col("mp"), F.col("zone")), 2)
    return p.withColumn("area_m2", F.coalesce(F.when(F.col("mp").isNotNull(), area), F.lit(0.0)))


# ---------------------------------------------------------------------------
# per-line descriptions and measures
# ---------------------------------------------------------------------------

def footprint_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line: whether it parses and the structure of its geometry."""
    p = parsed_lines(spark, data_dir)
    mp = F.col("mp")
    return p.select(
        "line_id",
        "parse_ok",
        "geom_type",
        G.n_parts(mp).alias("n_parts"),
        G.n_rings(mp).alias("n_rings"),
        G.n_vertices(mp).alias("n_vertices"),
        F.col("props").isNotNull().alias("has_properties"),
    )


def footprint_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid of every usable footprint geometry."""
    p = usable_lines(spark, data_dir)
    c = G.centroid(F.col("mp"))
    return p.select("line_id", c.alias("c")).select(
        "line_id", F.col("c.lon").alias("centroid_lon"), F.col("c.lat").alias("centroid_lat")
    )


def footprint_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of every usable footprint geometry."""
    p = usable_lines(spark, data_dir)
    return p.select("line_id", G.bounds(F.col("mp")).alias("b")).select("line_id", "b.*")


def footprint_area_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTM zone and roof area (m^2, 2 decimals) of every line that parses."""
    p = with_measures(json_lines(spark, data_dir))
    return p.select("line_id", "zone", "area_m2")


def footprint_area_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar Web-Mercator area of every line that parses (0.0 when unusable)."""
    p = json_lines(spark, data_dir)
    area = F.coalesce(F.when(F.col("mp").isNotNull(), G.web_mercator_area(F.col("mp"))), F.lit(0.0))
    return p.select("line_id", area.alias("area_m2"))


def utm_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and UTM zone: footprints, total and mean UTM area.

    Shows which projection zones a delivery spans (a longitude shifted out
    of the country lands in a foreign zone); lines without a usable geometry
    form the null zone with area 0. A partial aggregate, so a hot zone is
    summed map-side.
    """
    p = with_measures(json_lines(spark, data_dir))
    return p.groupBy("dataset", "zone").agg(
        F.count("*").alias("n_footprints"),
        F.sum("area_m2").alias("area_total_m2"),
        F.avg("area_m2").alias("area_mean_m2"),
    )


# ---------------------------------------------------------------------------
# assignment
# ---------------------------------------------------------------------------

def municipality_attributes(munis: DataFrame) -> DataFrame:
    """code, name and department of the loaded municipalities, ready to broadcast."""
    attrs = munis.select(
        F.col("codigo_dane").alias("_mcode"),
        F.col("nombre").alias("_mname"),
        F.col("departamento").alias("_mdept"),
    )
    n = attrs.count()
    return F.broadcast(attrs) if n <= MAX_BROADCAST_MUNICIPALITIES else attrs


def assign_centroids(
    p: DataFrame, munis: DataFrame, cell: float = S.DEFAULT_CELL_DEG, index: S.GridIndex | None = None
) -> DataFrame:
    """Add ``_mcode``, ``_mname``, ``_mdept``: the municipality with the smallest
    code whose polygon strictly contains the centroid (null when none).
    A job that assigns several inputs against the same layer passes the
    ``index`` it built once."""
    index = index if index is not None else S.build_index(munis, cell)
    j = S.containing_codes(p, index, "centroid_lon", "centroid_lat", "_codes")
    j = j.withColumn("_match", F.get(F.col("_codes"), 0)).drop("_codes")
    attrs = municipality_attributes(munis)
    return j.join(attrs, F.col("_match") == F.col("_mcode"), "left").drop("_match")


def assign_municipality_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality whose polygon strictly contains each usable footprint's centroid."""
    p = usable_lines(spark, data_dir)
    c = G.centroid(F.col("mp"))
    p = p.select("line_id", c.alias("c")).select(
        "line_id", F.col("c.lon").alias("centroid_lon"), F.col("c.lat").alias("centroid_lat")
    )
    a = assign_centroids(p, M.municipalities(spark, data_dir))
    return a.select(
        "line_id",
        F.col("_mcode").alias("municipality_code"),
        F.col("_mname").alias("municipality_name"),
        F.col("_mdept").alias("department"),
    )


# ---------------------------------------------------------------------------
# building rules, quarantine, load
# ---------------------------------------------------------------------------

def building_rules() -> list[R.Rule]:
    """Rules a raw footprint line must pass to become a building row."""
    mp = F.col("mp")
    usable = mp.isNotNull()
    ok = F.col("parse_ok")
    src = prop("source")
    conf = prop("confidence")
    return [
        ("parse_error", ~ok),
        ("geometry_required", ok & ~F.col("has_geometry")),
        ("geometry_type", ok & F.col("has_geometry") & ~usable),
        ("ring_closed", ok & usable & ~(G.rings_closed(mp) & G.rings_min_vertices(mp, 4))),
        ("self_intersection", ok & usable & G.mp_self_intersects(mp)),
        ("coordinate_range", ok & usable & ~G.in_box(mp)),
        ("source_enum", ok & has_prop("source") & ~F.coalesce(src == F.col("dataset"), F.lit(False))),
        ("confidence_range", ok & conf.isNotNull() & ~F.coalesce(number("confidence").between(0, 1), F.lit(False))),
    ]


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with their ``violations`` (empty = loadable)."""
    return parsed_lines(spark, data_dir).withColumn("violations", R.violations(building_rules()))


def footprint_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the building load rejects, with every rule each one breaks."""
    c = classified_lines(spark, data_dir)
    return keep_where(c, F.size("violations") > 0).select("line_id", "dataset", "violations")


def _geometry_text(type_col: Column, coords_col: Column) -> Column:
    return F.concat(F.lit('{"type":"'), type_col, F.lit('","coordinates":'), coords_col, F.lit("}"))


BUILDING_SCHEMA = (
    "building_id bigint, source string, municipality_code string, municipality_name string, "
    "department string, area_m2 double, confidence double, centroid_lon double, centroid_lat double, "
    "geometry string, fecha_carga timestamp"
)
BUILDING_COLUMNS = (
    "building_id", "source", "municipality_code", "municipality_name", "department", "area_m2",
    "confidence", "centroid_lon", "centroid_lat", "geometry", "fecha_carga",
)


def assess(c: DataFrame, munis: DataFrame, index: S.GridIndex | None = None) -> DataFrame:
    """Classified lines with measures and centroid assignment (all lines)."""
    return assign_centroids(with_measures(c), munis, index=index)


def building_rows(assessed: DataFrame, load_time: Column | None = None, keep_flag: bool = False) -> DataFrame:
    """Loadable assessed lines -> building rows. A matched municipality gives
    code, name and department; otherwise the line's own properties are kept.
    ``keep_flag`` adds ``assigned`` (the centroid matched a municipality)."""
    load_time = load_time if load_time is not None else F.current_timestamp()
    matched = F.col("_mcode").isNotNull()
    extra = [matched.alias("assigned")] if keep_flag else []
    return keep_where(assessed, F.size("violations") == 0).select(
        F.col("line_id").alias("building_id"),
        F.col("dataset").alias("source"),
        F.when(matched, F.col("_mcode")).otherwise(F.coalesce(prop("municipality_code"), F.lit(""))).alias("municipality_code"),
        F.when(matched, F.col("_mname")).otherwise(F.coalesce(prop("municipality_name"), F.lit(""))).alias("municipality_name"),
        F.when(matched, F.col("_mdept")).otherwise(F.coalesce(prop("department"), F.lit(""))).alias("department"),
        "area_m2",
        prop("confidence").try_cast("double").alias("confidence"),
        "centroid_lon",
        "centroid_lat",
        _geometry_text(F.col("geom_type"), F.col("coords_text")).alias("geometry"),
        load_time.cast("timestamp").alias("fecha_carga"),
        *extra,
    )


def footprint_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, measured, municipality-assigned building rows of both sources."""
    c = classified_lines(spark, data_dir)
    return building_rows(assess(c, M.municipalities(spark, data_dir)))


def _metrics_columns(m: DataFrame) -> DataFrame:
    return m.select(
        "processed", "parsed", "loaded", "rejected", "assigned",
        (F.col("loaded") - F.col("assigned")).alias("unassigned"),
        "area_total_m2", "area_mean_m2",
        F.round(F.try_divide(F.col("assigned") * 100.0, F.col("loaded")), 2).alias("pct_assigned"),
        F.round(F.try_divide(F.col("loaded") * 100.0, F.col("processed")), 2).alias("pct_loaded"),
    )


def run_metrics(assessed: DataFrame) -> DataFrame:
    """One-row run report in a single aggregation over all assessed lines."""
    ok = F.size("violations") == 0
    m = assessed.agg(
        F.count("*").alias("processed"),
        F.count_if("parse_ok").alias("parsed"),
        F.count_if(ok).alias("loaded"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & F.col("_mcode").isNotNull()).alias("assigned"),
        F.sum(F.when(ok, F.col("area_m2"))).alias("area_total_m2"),
        F.avg(F.when(ok, F.col("area_m2"))).alias("area_mean_m2"),
    )
    return _metrics_columns(m)


def footprint_etl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report of the footprint load."""
    c = classified_lines(spark, data_dir)
    return run_metrics(assess(c, M.municipalities(spark, data_dir)))


def run_footprint_etl(
    spark: SparkSession, lines: DataFrame, features: DataFrame, out_dir: str, load_time: Column | None = None
) -> dict:
    """Load raw lines: buildings to ``out_dir/buildings`` (partitioned by source),
    rejected lines with their violations to ``out_dir/quarantine``, the run report to
    ``out_dir/run_metrics``. The first two replace their tables as a whole; read them
    with ``tejado.sources.versioned.read_current``.

    The buildings table carries an ``assigned`` flag (centroid inside a
    municipality). The quarantine pass re-reads the lines but skips measuring
    and assignment; the report is computed from the two written tables, so
    no intermediate result is held in memory.
    """
    munis, _ = M.load_frames(features)
    munis = munis.cache()
    c = parse_lines(lines).withColumn("violations", R.violations(building_rules()))
    assessed = assess(c, munis)
    buildings_path = os.path.join(out_dir, "buildings")
    quarantine_path = os.path.join(out_dir, "quarantine")
    rows = building_rows(assessed, load_time, keep_flag=True)
    replace_table(rows, buildings_path, ("source",))
    rejected = keep_where(c, F.size("violations") > 0)
    replace_table(rejected.select("line_id", "dataset", "tile_id", "line_no", "ingested_at", "line", "violations"), quarantine_path)
    b = read_current(spark, buildings_path).select(
        F.lit(True).alias("is_loaded"), "area_m2", "assigned", F.lit(False).alias("perr")
    )
    q = read_current(spark, quarantine_path).select(
        F.lit(False).alias("is_loaded"), F.lit(None).cast("double").alias("area_m2"),
        F.lit(False).alias("assigned"), F.array_contains("violations", "parse_error").alias("perr"),
    )
    m = b.unionByName(q).agg(
        F.count_if("is_loaded").alias("loaded"),
        F.count_if(~F.col("is_loaded")).alias("rejected"),
        F.count_if("perr").alias("_perr"),
        F.count_if("assigned").alias("assigned"),
        F.sum("area_m2").alias("area_total_m2"),
        F.avg("area_m2").alias("area_mean_m2"),
    )
    m = m.withColumn("processed", F.col("loaded") + F.col("rejected")).withColumn(
        "parsed", F.col("processed") - F.col("_perr")
    )
    m = _metrics_columns(m)
    m.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "run_metrics"))
    munis.unpersist()
    return spark.read.json(os.path.join(out_dir, "run_metrics")).first().asDict()
