"""Grid index over a polygon layer and the point-in-polygon join built on it.

The polygon layer (municipalities) is small and bounded; the point side
(building centroids) is the big one. The index turns containment into two
equi-joins on grid keys so the big side is never shuffled:

* ``cells``: ``(cell_x, cell_y) -> array<struct<code, part, inside>>``: every
  grid cell a polygon part touches. ``inside = true`` marks cells no edge
  touches and whose centre lies inside the part: any point there is inside
  without further work. Other listed cells are *boundary* cells.
* ``rows``: ``cell_y -> array<struct<code, part, min_x, max_x, edges>>``: for
  each horizontal band of cell height, the edges of each part whose latitude
  range overlaps the band. A ray cast towards +x from a point of the band only
  meets edges of its own band, so these edges decide boundary-cell points
  exactly.

Both tables are broadcast after their size has been measured against a
limit; above it the joins fall back to ordinary shuffle joins on the same
keys, which are correct at any size (AQE splits hot cells).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado.functions import geometry as G

DEFAULT_CELL_DEG = 0.05
# Upper bound of index entries (edges in bands + cell candidates) that may be broadcast.
DEFAULT_MAX_BROADCAST_ENTRIES = 2_000_000

EDGE_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _cell(v: Column, c: float) -> Column:
    return F.floor(v / F.lit(float(c)))


def polygon_edges(layer: DataFrame, code_col: str = "codigo_dane", mp_col: str = "mp") -> DataFrame:
    """One row per edge: code, part, x1, y1, x2, y2."""
    parts = layer.select(F.col(code_col).alias("code"), F.posexplode(mp_col).alias("part", "poly"))
    rings = parts.select("code", "part", F.explode("poly").alias("ring"))
    edges = rings.select("code", "part", F.explode(G.ring_edges(F.col("ring"))).alias("e"))
    return edges.select("code", "part", "e.*")


@dataclass
class GridIndex:
    cell: float
    cells: DataFrame
    rows: DataFrame
    broadcast_ok: bool

    def _maybe_broadcast(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcast_ok else df


def build_index(
    layer: DataFrame,
    cell: float = DEFAULT_CELL_DEG,
    code_col: str = "codigo_dane",
    mp_col: str = "mp",
    max_broadcast_entries: int = DEFAULT_MAX_BROADCAST_ENTRIES,
) -> GridIndex:
    """Build the grid index of a polygon layer (see module docstring)."""
    c = float(cell)
    edges = polygon_edges(layer, code_col, mp_col).cache()

    # edges per band (row)
    banded = edges.select(
        "code", "part", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(_cell(F.least("y1", "y2"), c), _cell(F.greatest("y1", "y2"), c))).alias("cell_y"),
    )
    row_parts = banded.groupBy("cell_y", "code", "part").agg(
        F.min(F.least("x1", "x2")).alias("min_x"),
        F.max(F.greatest("x1", "x2")).alias("max_x"),
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
    )
    rows = row_parts.groupBy("cell_y").agg(
        F.collect_list(F.struct("code", "part", "min_x", "max_x", "edges")).alias("parts")
    )

    # boundary cells: cells covered by an edge's bounding box
    boundary = edges.select(
        "code", "part",
        F.explode(F.sequence(_cell(F.least("x1", "x2"), c), _cell(F.greatest("x1", "x2"), c))).alias("cell_x"),
        "y1", "y2",
    ).select(
        "code", "part", "cell_x",
        F.explode(F.sequence(_cell(F.least("y1", "y2"), c), _cell(F.greatest("y1", "y2"), c))).alias("cell_y"),
    ).distinct()

    # remaining cells of each part's bounding box: wholly inside or wholly outside
    part_box = edges.groupBy("code", "part").agg(
        F.min(F.least("x1", "x2")).alias("bx0"), F.max(F.greatest("x1", "x2")).alias("bx1"),
        F.min(F.least("y1", "y2")).alias("by0"), F.max(F.greatest("y1", "y2")).alias("by1"),
    )
    box_cells = part_box.select(
        "code", "part",
        F.explode(F.sequence(_cell(F.col("bx0"), c), _cell(F.col("bx1"), c))).alias("cell_x"),
        "by0", "by1",
    ).select(
        "code", "part", "cell_x",
        F.explode(F.sequence(_cell(F.col("by0"), c), _cell(F.col("by1"), c))).alias("cell_y"),
    )
    free = box_cells.join(boundary, ["code", "part", "cell_x", "cell_y"], "left_anti")
    # No edge touches a free cell, so its centre is strictly inside the part
    # exactly when an odd number of edges cross the row's centre line to the
    # right of it. Crossings and free cells of one (part, row) are ranked by
    # x in one small window: a running count, no per-cell ray cast.
    centre_y = (F.col("cell_y") + F.lit(0.5)) * F.lit(c)
    crossing = (F.col("y1") > centre_y) != (F.col("y2") > centre_y)
    x_cross = F.col("x1") + (centre_y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    crossings = banded.where(crossing).select(
        "code", "part", "cell_y", F.lit(None).cast("bigint").alias("cell_x"), x_cross.alias("_x"), F.lit(1).alias("_cross")
    )
    centres = free.select(
        "code", "part", "cell_y", F.col("cell_x").cast("bigint").alias("cell_x"),
        ((F.col("cell_x") + F.lit(0.5)) * F.lit(c)).alias("_x"), F.lit(0).alias("_cross"),
    )
    right = Window.partitionBy("code", "part", "cell_y").orderBy(F.desc("_x"), F.desc("_cross")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = crossings.unionByName(centres).withColumn("_n_right", F.sum("_cross").over(right))
    inside = ranked.where((F.col("_cross") == 0) & (F.pmod(F.col("_n_right"), F.lit(2)) == 1)).select(
        "code", "part", "cell_x", "cell_y", F.lit(True).alias("inside")
    )
    cell_rows = boundary.withColumn("inside", F.lit(False)).unionByName(inside)
    cells = cell_rows.groupBy("cell_x", "cell_y").agg(
        F.collect_list(F.struct("code", "part", "inside")).alias("cands")
    )

    cells = cells.cache()
    rows = rows.cache()
    n_entries = cells.select(F.sum(F.size("cands"))).first()[0] or 0
    n_entries += rows.select(F.sum(F.aggregate("parts", F.lit(0), lambda a, p: a + F.size(p["edges"])))).first()[0] or 0
    edges.unpersist()
    return GridIndex(c, cells, rows, n_entries <= max_broadcast_entries)


def _band_edges(parts: Column, code: Column, part: Column) -> Column:
    hit = F.filter(parts, lambda r: (r["code"] == code) & (r["part"] == part))
    return F.coalesce(F.get(hit, 0)["edges"], F.array().cast(EDGE_TYPE))


def containing_codes(points: DataFrame, index: GridIndex, x: str, y: str, out: str = "codes") -> DataFrame:
    """Add ``out``: sorted distinct codes whose polygon strictly contains the
    point ``(x, y)`` (boundary points are outside; holes respected). Rows are
    kept one for one and stay in their partitions (broadcast hash joins)."""
    c = index.cell
    pts = points.withColumn("_cx", _cell(F.col(x), c)).withColumn("_cy", _cell(F.col(y), c))
    cells = index._maybe_broadcast(index.cells.withColumnRenamed("cell_x", "_ix").withColumnRenamed("cell_y", "_iy"))
    rows = index._maybe_broadcast(index.rows.withColumnRenamed("cell_y", "_ry"))
    j = pts.join(cells, (F.col("_cx") == F.col("_ix")) & (F.col("_cy") == F.col("_iy")), "left")
    j = j.join(rows, F.col("_cy") == F.col("_ry"), "left")
    px, py = F.col(x), F.col(y)
    matched = F.filter(
        F.coalesce(F.col("cands"), F.array().cast("array<struct<code:string,part:int,inside:boolean>>")),
        lambda cand: cand["inside"]
        | G.strictly_inside(px, py, _band_edges(F.col("parts"), cand["code"], cand["part"])),
    )
    codes = F.array_sort(F.array_distinct(F.transform(matched, lambda m: m["code"])))
    return j.withColumn(out, codes).drop("_cx", "_cy", "_ix", "_iy", "_ry", "cands", "parts")
