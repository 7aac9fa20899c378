"""Line-level checks and reports over raw footprint lines.

Geometry checks are per-row column expressions. Per-tile reports aggregate
first (map-side partial aggregation) and join the small per-tile results
back where a second pass needs them; a very large tile is split by AQE's
skew handling instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators.rows import keep_where
from tejado.plans import footprints as FP
from tejado.sources.footprints import parse_lines, prop
from tejado.sources.tables import read_table

# Largest per-tile table that is broadcast; above it the join shuffles on tile_id.
MAX_BROADCAST_TILES = 1_000_000


def _small(df: DataFrame, limit: int = MAX_BROADCAST_TILES) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per topology and coordinate rule for every geometry object."""
    p = keep_where(FP.parsed_lines(spark, data_dir), F.col("has_geometry"))
    mp = F.col("mp")
    wf = mp.isNotNull()
    closed = F.when(wf, G.rings_closed(mp))
    minv = F.when(wf, G.rings_min_vertices(mp, 4))
    simple = F.when(wf, ~G.mp_self_intersects(mp))
    inside = F.when(wf, G.in_box(mp))
    out = p.select("line_id", wf.alias("well_formed"), closed.alias("rings_closed"), minv.alias("min_vertices"),
                   simple.alias("no_self_intersection"), inside.alias("in_country"))
    valid = F.coalesce(
        F.col("well_formed") & F.col("rings_closed") & F.col("min_vertices") & F.col("no_self_intersection")
        & F.col("in_country"),
        F.lit(False),
    )
    return out.withColumn("valid", valid)


def geometry_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring repair (dedupe, close, orient) and what stays invalid afterwards."""
    p = FP.usable_lines(spark, data_dir)
    fixed = p.select("line_id", "geom_type", "mp", G.repair_multipolygon(F.col("mp")).alias("fixed"))
    still = ~G.rings_min_vertices(F.col("fixed"), 4) | G.mp_self_intersects(F.col("fixed"))
    return fixed.select(
        "line_id",
        (F.col("fixed") != F.col("mp")).alias("repaired"),
        still.alias("still_invalid"),
        F.concat(
            F.lit('{"type":"'), F.col("geom_type"), F.lit('","coordinates":'),
            G.to_geojson_coordinates(F.col("fixed"), F.col("geom_type")), F.lit("}"),
        ).alias("geometry"),
    )


def footprints_in_bbox(
    spark: SparkSession, data_dir: str, min_lon: float = -79.1, min_lat: float = -4.3,
    max_lon: float = -66.8, max_lat: float = 13.5,
) -> DataFrame:
    """Usable footprints whose shape touches the closed box (not clipped)."""
    p = FP.usable_lines(spark, data_dir)
    return keep_where(p, G.intersects_box(F.col("mp"), (min_lon, min_lat, max_lon, max_lat))).select(
        "line_id", "dataset"
    )


def tile_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue tile and per unknown tile: lines, unparsable lines, last line number."""
    p = parse_lines(read_table(spark, data_dir, "footprint_lines"))
    per_tile = p.groupBy("tile_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(~F.col("parse_ok")).alias("n_unparsable"),
        F.max("line_no").alias("max_line_no"),
    )
    items = read_table(spark, data_dir, "tile_items").select(F.col("item_id").alias("tile_id"), "collection")
    j = items.join(per_tile, "tile_id", "full_outer")
    return j.select(
        "tile_id",
        "collection",
        F.col("collection").isNotNull().alias("in_catalogue"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_unparsable", F.lit(0)).cast("bigint").alias("n_unparsable"),
        "max_line_no",
    )


def late_line_report(spark: SparkSession, data_dir: str, d: float = 1.0) -> DataFrame:
    """Tiles with lines arriving more than ``d`` days after the tile's first line."""
    lines = read_table(spark, data_dir, "footprint_lines").select("tile_id", "ingested_at")
    first = lines.groupBy("tile_id").agg(F.min("ingested_at").alias("first_ingested_at"))
    j = lines.join(_small(first), "tile_id")
    late = (F.unix_micros("ingested_at") - F.unix_micros("first_ingested_at")) > F.lit(float(d) * 86400e6)
    g = j.groupBy("tile_id", "first_ingested_at").agg(
        F.count("*").alias("n_lines"),
        F.count_if(late).alias("n_late"),
        F.max("ingested_at").alias("_last"),
    )
    return g.where(F.col("n_late") > 0).select(
        "tile_id", "first_ingested_at", "n_lines", "n_late",
        ((F.unix_micros("_last") - F.unix_micros("first_ingested_at")) / 3.6e9).alias("max_delay_hours"),
    )


def distinct_tiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and UTC day: lines, distinct tiles and distinct claimed codes.

    The counts are exact. A HyperLogLog sketch at 1 % standard error misses
    by more than 5 % on small days (one register collision among 17 tiles is
    already 6 %), while exact distinct counts scale too: Spark plans them as
    a two-level aggregation that first de-duplicates (dataset, day, value)
    map-side and shuffles on it, so no task holds a whole day.
    """
    p = parse_lines(read_table(spark, data_dir, "footprint_lines"))
    code = F.when(F.col("parse_ok") & (prop("municipality_code") != ""), prop("municipality_code"))
    return p.groupBy("dataset", F.to_date("ingested_at").alias("day")).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("tile_id").alias("n_tiles"),
        F.count_distinct(code).alias("n_codes"),
    )


# Independent statements for DuckDB over the raw tables (default parameters).
DISTINCT_TILES_SQL = """
SELECT dataset, CAST(ingested_at AS DATE) AS day, count(*) AS n_lines,
       count(DISTINCT tile_id) AS n_tiles,
       count(DISTINCT CASE WHEN coalesce(json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false)
                            AND json_extract_string(line, '$.properties.municipality_code') <> ''
                           THEN json_extract_string(line, '$.properties.municipality_code') END) AS n_codes
FROM footprint_lines
GROUP BY dataset, CAST(ingested_at AS DATE)
"""

LATE_LINE_REPORT_SQL = """
WITH f AS (
  SELECT tile_id, min(ingested_at) AS first_ingested_at FROM footprint_lines GROUP BY tile_id
)
SELECT l.tile_id, f.first_ingested_at, count(*) AS n_lines,
       count(*) FILTER (WHERE l.ingested_at > f.first_ingested_at + INTERVAL 1 DAY) AS n_late,
       date_diff('microsecond', f.first_ingested_at, max(l.ingested_at)) / 3600000000.0 AS max_delay_hours
FROM footprint_lines l JOIN f ON l.tile_id = f.tile_id
GROUP BY l.tile_id, f.first_ingested_at
HAVING count(*) FILTER (WHERE l.ingested_at > f.first_ingested_at + INTERVAL 1 DAY) > 0
"""

TILE_LINE_COUNTS_SQL = """
WITH p AS (
  SELECT tile_id, line_no, coalesce(json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false) AS parse_ok
  FROM footprint_lines
), t AS (
  SELECT tile_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT parse_ok) AS n_unparsable,
         max(line_no) AS max_line_no
  FROM p GROUP BY tile_id
)
SELECT coalesce(i.item_id, t.tile_id) AS tile_id, i.collection, i.item_id IS NOT NULL AS in_catalogue,
       coalesce(t.n_lines, 0) AS n_lines, coalesce(t.n_unparsable, 0) AS n_unparsable, t.max_line_no
FROM tile_items i FULL OUTER JOIN t ON i.item_id = t.tile_id
"""
