"""Which footprint tiles a municipality needs, and which of them are still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators import spatial_index as S
from tejado.operators.box_grid import overlapping_boxes
from tejado.plans import municipalities as M
from tejado.sources.tables import read_table


def touched_boxes(layer: DataFrame, boxes: DataFrame) -> DataFrame:
    """``(code, box)`` where a polygon of ``layer`` and a closed rectangle ``b`` share a point.

    A border that meets the rectangle settles it, so edges are joined with rectangles, and
    no polygon is tested whole. A rectangle that no border meets lies wholly inside or
    outside, or in a hole, which one of its corners tells.
    """
    ends = {"min_lon": F.least("x1", "x2"), "min_lat": F.least("y1", "y2"), "max_lon": F.greatest("x1", "x2"), "max_lat": F.greatest("y1", "y2")}
    edges = S.polygon_edges(layer).withColumn("b", F.struct(*[value.alias(name) for name, value in ends.items()]))
    x1, y1, x2, y2 = (F.col(f"l.{c}") for c in ("x1", "y1", "x2", "y2"))
    left, low, right, high = (F.col(f"r.b.{c}") for c in ends)
    # a line through a rectangle crosses one of its diagonals
    meets = (
        (x1.between(left, right) & y1.between(low, high)) | (x2.between(left, right) & y2.between(low, high))
        | G.segments_intersect(x1, y1, x2, y2, left, low, right, high) | G.segments_intersect(x1, y1, x2, y2, left, high, right, low)
    )
    border = overlapping_boxes(edges, boxes.select("b")).where(meets).select("l.code", "r.b")
    corners = boxes.select("b", F.col("b.min_lon").alias("x"), F.col("b.min_lat").alias("y"))
    inside = S.containing_codes(corners, S.build_index(layer), "x", "y").select(F.explode("codes").alias("code"), "b")
    return border.unionByName(inside).distinct()


def tile_coverage(layer: DataFrame, items: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per municipality and collection of ``items``: tiles needed, fetched and missing."""
    box = F.struct(*[F.get("bbox", k).alias(name) for k, name in enumerate(("min_lon", "min_lat", "max_lon", "max_lat"))])
    tiles = items.select("item_id", "collection", box.alias("b"))
    done = fetched.select("item_id", F.lit(True).alias("done")).distinct()
    needed = touched_boxes(layer, tiles.select("b").distinct()).join(tiles.join(done, "item_id", "left"), "b")
    counts = needed.groupBy("code", "collection").agg(
        F.count("*").alias("n_tiles"), F.count("done").alias("n_fetched"),
        F.array_sort(F.collect_list(F.when(F.col("done").isNull(), F.col("item_id")))).alias("missing"),
    )
    collections = F.array(*[F.lit(row[0]) for row in items.select("collection").distinct().collect()]).cast("array<string>")
    every = layer.select(F.col("codigo_dane").alias("code"), F.explode(collections).alias("collection"))
    missing = F.coalesce("missing", F.array().cast("array<string>"))
    n_tiles = F.coalesce("n_tiles", F.lit(0))
    return every.join(counts, ["code", "collection"], "left").select(
        F.col("code").alias("codigo_dane"), "collection", n_tiles.alias("n_tiles"), F.coalesce("n_fetched", F.lit(0)).alias("n_fetched"),
        missing.alias("missing"), ((n_tiles > 0) & (F.size(missing) == 0)).alias("complete"),
    )


def municipality_tile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles that each municipality needs of each catalogue collection, to plan the next downloads."""
    items = read_table(spark, data_dir, "tile_items")
    return tile_coverage(M.municipalities(spark, data_dir), items, read_table(spark, data_dir, "tile_manifest"))
