"""The grid index must give exactly the brute-force containment answer."""

import random

from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators import spatial_index as S


def _layer(spark):
    # made-up polygons: a square with a hole, a concave L, a two-part polygon,
    # a triangle overlapping the square (so the smallest code must win)
    rows = [
        ("00001", "Polygon", "[[[0,0],[1,0],[1,1],[0,1],[0,0]],[[0.3,0.3],[0.3,0.6],[0.6,0.6],[0.6,0.3],[0.3,0.3]]]"),
        ("00002", "Polygon", "[[[2,0],[3,0],[3,0.4],[2.4,0.4],[2.4,1],[2,1],[2,0]]]"),
        ("00003", "MultiPolygon", "[[[[4,0],[4.5,0],[4.5,0.5],[4,0.5],[4,0]]],[[[4.6,0.6],[5,0.6],[5,1],[4.6,1],[4.6,0.6]]]]"),
        ("00000", "Polygon", "[[[0.5,0.5],[1.5,0.5],[0.5,1.5],[0.5,0.5]]]"),
    ]
    df = spark.createDataFrame(rows, "codigo_dane string, t string, c string")
    return df.select("codigo_dane", G.parse_multipolygon(F.col("t"), F.col("c")).alias("mp"))


def test_index_matches_brute_force(spark):
    layer = _layer(spark)
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-0.2, 5.2), rnd.uniform(-0.2, 1.6)) for i in range(1500)]
    # boundary and vertex points, which must be outside
    pts += [(2000, 1.0, 0.5), (2001, 0.0, 0.0), (2002, 0.3, 0.45), (2003, 2.4, 0.7), (2004, 4.6, 0.8)]
    # cell-edge coordinates and a point in a hole
    pts += [(2005, 0.1, 0.1), (2006, 0.45, 0.45), (2007, 2.2, 0.2)]
    points = spark.createDataFrame(pts, "id long, x double, y double")
    parts = [
        (r.codigo_dane, [[tuple(p) for p in ring] for ring in poly])
        for r in layer.collect()
        for poly in r.mp
    ]
    want = {pid: sorted({code for code, rings in parts if _inside(x, y, rings)}) for pid, x, y in pts}
    for cell in (0.05, 0.3, 2.0):
        index = S.build_index(layer, cell)
        got = {r.id: r.codes for r in S.containing_codes(points, index, "x", "y").select("id", "codes").collect()}
        assert got == want, cell


def _on_segment(x, y, a, b):
    (x1, y1), (x2, y2) = a, b
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)


def _inside(x, y, rings):
    """Independent even-odd test; boundary points are outside."""
    odd = False
    for ring in rings:
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if _on_segment(x, y, a, b):
                return False
            (x1, y1), (x2, y2) = a, b
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                odd = not odd
    return odd


def test_boundary_points_are_outside(spark):
    layer = _layer(spark)
    index = S.build_index(layer, 0.25)
    pts = spark.createDataFrame([(1, 0.0, 0.5), (2, 0.3, 0.3), (3, 1.0, 1.0), (4, 0.9, 0.9)], "id long, x double, y double")
    got = {r.id: r.codes for r in S.containing_codes(pts, index, "x", "y").collect()}
    assert got[1] == [] and got[2] == [] and got[3] == []
    assert got[4] == ["00000", "00001"]
