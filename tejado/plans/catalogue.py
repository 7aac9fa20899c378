"""Footprint tile catalogue: choose tiles to fetch and merge fetched tiles.

The catalogue (``tile_items``) and the fetch record (``tile_manifest``) are
plain tables; selection is a chain of column expressions plus one anti join.
The keep-all fallback needs one scalar (is there any hit at all?), taken with
a ``limit(1)`` probe rather than a global window, so no task ever holds the
whole catalogue.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators.rows import keep_where
from tejado.sources.footprints import parse_lines
from tejado.sources.tables import read_table

# Lower-case markers of the country in an item id or an asset href.
COUNTRY_MARKERS = ("colombia", "countryname=colombia", "regionname=southamerica", "south america")
# Asset roles in order of preference.
ASSET_ROLES = ("parquet", "data", "geojson")
# Query-string keys that mark a signed download URL.
SIGNATURE_KEYS = ("sig=", "se=", "sv=")
# Largest id set (catalogue items, fetched tiles) that is broadcast; above it joins shuffle.
MAX_BROADCAST_ITEMS = 1_000_000


def _contains_marker(text: Column) -> Column:
    t = F.lower(text)
    return F.coalesce(
        F.greatest(*[t.contains(m) for m in COUNTRY_MARKERS]), F.lit(False)
    )


def _bbox_overlaps(bbox: Column, box=G.COUNTRY_BOX) -> Column:
    min_x, min_y, max_x, max_y = box
    return (
        (F.get(bbox, 0) <= max_x) & (F.get(bbox, 2) >= min_x)
        & (F.get(bbox, 1) <= max_y) & (F.get(bbox, 3) >= min_y)
    )


def chosen_asset(assets: Column) -> Column:
    """struct(role, href): parquet, else data, else geojson, else the first stored asset."""
    roles = F.map_keys(assets)
    role = F.coalesce(
        *[F.when(F.array_contains(roles, r), F.lit(r)) for r in ASSET_ROLES], F.get(roles, 0)
    )
    return F.when(role.isNotNull(), F.struct(role.alias("role"), F.try_element_at(assets, role)["href"].alias("href")))


def usable_href(href: Column) -> Column:
    signed = F.greatest(*[href.contains(k) for k in SIGNATURE_KEYS])
    return F.coalesce(href.startswith("https://") & signed, F.lit(False))


def _small(df: DataFrame, limit: int = MAX_BROADCAST_ITEMS) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def select_tiles(items: DataFrame, manifest: DataFrame) -> dict[str, DataFrame]:
    """Selected tiles plus the side records: items already fetched and items
    without a usable asset."""
    in_box = items.where(_bbox_overlaps(F.col("bbox")))
    hit = _contains_marker(F.col("item_id")) | F.exists(
        F.map_values("assets"), lambda a: _contains_marker(a["href"])
    )
    flagged = in_box.withColumn("_hit", hit)
    any_hit = flagged.where("_hit").limit(1).count() > 0
    kept = flagged.where("_hit") if any_hit else flagged
    with_asset = kept.withColumn("_a", chosen_asset(F.col("assets")))
    usable = with_asset.where(F.col("_a").isNotNull() & usable_href(F.col("_a.href")))
    no_asset = with_asset.where(~(F.col("_a").isNotNull() & usable_href(F.col("_a.href")))).select(
        "item_id", "collection", F.col("_a.role").alias("asset_role"), F.col("_a.href").alias("href")
    )
    fetched = _small(manifest.select("item_id").distinct())
    candidates = usable.select(
        "item_id",
        "collection",
        F.col("_a.role").alias("asset_role"),
        F.col("_a.href").alias("href"),
        F.when(F.col("_a.href").contains(".parquet"), "parquet").otherwise("geojson").alias("format"),
    )
    selected = candidates.join(fetched, "item_id", "left_anti")
    skipped = candidates.join(fetched, "item_id", "left_semi")
    return {"selected": selected, "already_fetched": skipped, "no_usable_asset": no_asset}


def catalogue_tile_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles to fetch: country filter with keep-all fallback, best asset, signed URL, not yet fetched."""
    return select_tiles(read_table(spark, data_dir, "tile_items"), read_table(spark, data_dir, "tile_manifest"))[
        "selected"
    ]


def run_tile_selection(spark: SparkSession, items: DataFrame, manifest: DataFrame, out_dir: str) -> dict:
    """Write the selection and its two side records; return their row counts."""
    parts = select_tiles(items, manifest)
    counts = {}
    for name, df in parts.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    return counts


# ---------------------------------------------------------------------------
# unified layer
# ---------------------------------------------------------------------------

def _layer_frames(spark: SparkSession, data_dir: str, box=G.COUNTRY_BOX) -> tuple[DataFrame, DataFrame]:
    items = read_table(spark, data_dir, "tile_items")
    manifest = read_table(spark, data_dir, "tile_manifest")
    tiles = select_tiles(items, manifest)["selected"].select(F.col("item_id").alias("tile_id")).unionByName(
        manifest.select(F.col("item_id").alias("tile_id"))
    ).distinct()
    tiles = _small(tiles)
    lines = read_table(spark, data_dir, "footprint_lines").join(tiles, "tile_id", "left_semi")
    p = parse_lines(lines)
    unparsable = p.where(~F.col("parse_ok")).groupBy("tile_id").agg(F.count("*").alias("n_unparsable"))
    layer = keep_where(p, F.col("mp").isNotNull() & G.intersects_box(F.col("mp"), box)).select(
        "line_id",
        "tile_id",
        F.col("dataset").alias("source"),
        F.concat(F.lit('{"type":"'), F.col("geom_type"), F.lit('","coordinates":'), F.col("coords_text"), F.lit("}")).alias("geometry"),
        F.coalesce(F.get_json_object(F.col("line"), "$.properties"), F.lit("{}")).alias("properties"),
    )
    return layer, unparsable


def catalogue_unified_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints of the selected and fetched tiles that touch the country box, uncut."""
    return _layer_frames(spark, data_dir)[0]


def run_unified_layer(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the layer as Parquet and return the unparsable-line count per tile."""
    layer, unparsable = _layer_frames(spark, data_dir)
    layer.write.mode("overwrite").parquet(os.path.join(out_dir, "unified_layer"))
    unparsable.write.mode("overwrite").parquet(os.path.join(out_dir, "unparsable_per_tile"))
    return spark.read.parquet(os.path.join(out_dir, "unparsable_per_tile"))
