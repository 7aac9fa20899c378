import json
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from tejado.functions import geometry as G

from . import brute

H = 0.0001
X, Y = -75.08, 6.91
SQUARE = f"[[[{X-H},{Y-H}],[{X+H},{Y-H}],[{X+H},{Y+H}],[{X-H},{Y+H}],[{X-H},{Y-H}]]]"
HOLE = "[[[0,0],[2,0],[2,2],[0,2],[0,0]],[[0.5,0.5],[0.5,1],[1,1],[1,0.5],[0.5,0.5]]]"
MULTI = "[[[[0,0],[1,0],[1,1],[0,1],[0,0]]],[[[2,0],[3,0],[2,1],[2,0]]]]"
BOWTIE = "[[[0,0],[1,1],[1,0],[0,1],[0,0]]]"
OPEN = "[[[0,0],[1,0],[1,1],[0,1]]]"


def geo(spark, rows):
    df = spark.createDataFrame(rows, "id int, t string, c string")
    return df.withColumn("mp", G.parse_multipolygon(F.col("t"), F.col("c")))


def test_utm_and_mercator_area_of_small_square(spark):
    df = geo(spark, [(1, "Polygon", SQUARE)])
    cen = G.centroid(F.col("mp"))
    r = df.select(
        F.round(G.utm_area(F.col("mp"), G.utm_zone(cen["lon"])), 2).alias("utm"),
        G.web_mercator_area(F.col("mp")).alias("merc"),
        G.utm_zone(cen["lon"]).alias("zone"),
    ).first()
    assert r.utm == 488.49
    assert r.merc == pytest.approx(499.31, abs=0.01)
    assert r.zone == 18


def test_planar_area_hole_and_multipolygon(spark):
    df = geo(spark, [(1, "Polygon", HOLE), (2, "MultiPolygon", MULTI)])
    got = {r.id: r.a for r in df.select("id", G.planar_area(F.col("mp")).alias("a")).collect()}
    assert got == {1: pytest.approx(3.75), 2: pytest.approx(1.5)}


def test_centroid_weights_parts_and_subtracts_holes(spark):
    df = geo(spark, [(1, "Polygon", HOLE), (2, "MultiPolygon", MULTI), (3, "Polygon", OPEN)])
    got = {r.id: (r.c.lon, r.c.lat) for r in df.select("id", G.centroid(F.col("mp")).alias("c")).collect()}
    # hole: (4*(1,1) - 0.25*(0.75,0.75)) / 3.75
    assert got[1] == pytest.approx((3.8125 / 3.75, 3.8125 / 3.75))
    # square (0.5,0.5) area 1 and triangle centroid (7/3,1/3) area 0.5
    assert got[2] == pytest.approx(((0.5 + 0.5 * 7 / 3) / 1.5, (0.5 + 0.5 / 3) / 1.5))
    # an open ring is closed implicitly
    assert got[3] == pytest.approx((0.5, 0.5))


def test_zero_area_centroid_is_mean_of_distinct_positions(spark):
    df = geo(spark, [(1, "Polygon", "[[[0,0],[1,1],[2,2],[0,0]]]")])
    c = df.select(G.centroid(F.col("mp")).alias("c")).first().c
    assert (c.lon, c.lat) == pytest.approx((1.0, 1.0))


def test_bounds_cover_all_parts(spark):
    b = geo(spark, [(1, "MultiPolygon", MULTI)]).select(G.bounds(F.col("mp")).alias("b")).first().b
    assert (b.min_lon, b.min_lat, b.max_lon, b.max_lat) == (0.0, 0.0, 3.0, 1.0)


def test_malformed_coordinates_are_unusable(spark):
    rows = [(1, "Polygon", '[[[1,"a"],[2,3]]]'), (2, "Polygon", "[[1,2]]"), (3, "Point", "[1,2]"),
            (4, "MultiPolygon", SQUARE), (5, "Polygon", "[[[1,2,3],[4,5,6]]]"), (6, None, None)]
    got = {r.id: r.mp for r in geo(spark, rows).select("id", "mp").collect()}
    assert all(v is None for v in got.values())


def test_ring_rules(spark):
    df = geo(spark, [(1, "Polygon", SQUARE), (2, "Polygon", BOWTIE), (3, "Polygon", OPEN),
                     (4, "Polygon", "[[[0,0],[1,0],[0,0]]]"), (5, "Polygon", HOLE)])
    got = {
        r.id: (r.closed, r.minv, r.si)
        for r in df.select(
            "id", G.rings_closed(F.col("mp")).alias("closed"), G.rings_min_vertices(F.col("mp")).alias("minv"),
            G.mp_self_intersects(F.col("mp")).alias("si"),
        ).collect()
    }
    assert got[1] == (True, True, False)
    assert got[2] == (True, True, True)
    assert got[3] == (False, True, False)
    assert got[4] == (True, False, True)
    assert got[5] == (True, True, False)


def long_rings():
    """Rings of 33 to 300 edges: round ones, combs along both axes, and each with two positions swapped."""
    rng = random.Random(3)
    for n in (33, 40, 120, 300):
        round_ring = []
        for k in range(n):
            radius = rng.uniform(0.5, 1)
            round_ring.append([radius * math.cos(2 * math.pi * k / n), radius * math.sin(2 * math.pi * k / n)])
        comb = [[k, 1 + k % 2 * 9] for k in range(n - 2)] + [[n - 3, 0], [0, 0]]
        for ring in (round_ring, comb, [[y, x] for x, y in comb]):
            yield [*ring, ring[0]]
            for _ in range(3):
                mixed, k = list(ring), rng.randrange(n - 4)
                mixed[k], mixed[k + 3] = mixed[k + 3], mixed[k]
                yield [*mixed, mixed[0]]


def test_self_intersection_of_long_rings_equals_a_comparison_of_all_pairs(spark):
    rings = list(long_rings())
    rows = [(k, "Polygon", json.dumps([ring])) for k, ring in enumerate(rings)]
    got = {r.id: r.si for r in geo(spark, rows).select("id", G.mp_self_intersects(F.col("mp")).alias("si")).collect()}
    assert got == {k: brute.ring_self_intersects(ring) for k, ring in enumerate(rings)}
    assert {*got.values()} == {True, False}


def test_a_ring_of_100000_positions_is_checked_whole(spark):
    n = 100_000
    ring = [[math.cos(2 * math.pi * k / n), math.sin(2 * math.pi * k / n)] for k in range(n)]
    crossed = ring[: n - 9] + [ring[n - 7], ring[n - 8]] + ring[n - 6 :]
    rows = [(k, "Polygon", json.dumps([[*r, r[0]]])) for k, r in enumerate((ring, crossed))]
    got = {r.id: r.si for r in geo(spark, rows).select("id", G.mp_self_intersects(F.col("mp")).alias("si")).collect()}
    assert got == {0: False, 1: True}


def test_point_in_polygon_boundary_and_hole(spark):
    df = geo(spark, [(1, "Polygon", HOLE)]).select(G.mp_edges(F.col("mp")).alias("e"))
    pts = [(1.5, 1.5, True), (0.75, 0.75, False), (2.0, 1.0, False), (0.0, 0.0, False),
           (0.5, 0.75, False), (1.0, 0.2, True), (3.0, 1.0, False)]
    for x, y, want in pts:
        r = df.select(G.strictly_inside(F.lit(x), F.lit(y), F.col("e")).alias("v")).first().v
        assert r is want, (x, y)


def test_segments_intersect_touching_and_collinear(spark):
    cases = [((0, 0, 2, 2, 0, 2, 2, 0), True), ((0, 0, 1, 0, 1, 0, 2, 0), True),
             ((0, 0, 1, 0, 2, 0, 3, 0), False), ((0, 0, 1, 1, 0, 1, 1, 2), False),
             ((0, 0, 2, 0, 1, 0, 1, 5), True)]
    for args, want in cases:
        cols = [F.lit(float(v)) for v in args]
        got = spark.range(1).select(G.segments_intersect(*cols).alias("v")).first().v
        assert got is want, args


def circle(spark, n):
    """A clockwise ring of ``n`` positions."""
    turn = F.lit(-2 * math.pi / n)
    ring = F.transform(F.sequence(F.lit(0), F.lit(n)), lambda i: F.array(-75 + F.cos(turn * (i % n)) / 100, F.sin(turn * (i % n)) / 100))
    return spark.range(1).select(F.array(F.array(ring)).alias("mp")).localCheckpoint()


def test_repair_of_a_long_ring_takes_time_in_proportion(spark):
    began = time.monotonic()
    ring = circle(spark, 20_000).select(G.repair_multipolygon(F.col("mp")).alias("fixed"), "mp").first()
    assert ring.fixed[0][0] == ring.mp[0][0][::-1]
    assert time.monotonic() - began < 20
