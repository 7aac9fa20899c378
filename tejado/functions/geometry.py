"""Geometry measures and predicates as Spark column expressions.

A geometry is held as a *multipolygon array* ``array<array<array<array<double>>>>``:
parts -> rings -> positions -> ``[lon, lat]``. A GeoJSON Polygon becomes a
one-part multipolygon, so every function below handles both types. All work
is done with built-in higher-order functions (``transform``, ``aggregate``,
``exists``), so nothing leaves the JVM and no Python UDF is involved.

Rings are read as given: a ring whose last position differs from its first
is closed implicitly by the wrap-around edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"

# Country box used by the range rules and the catalogue filter:
# min lon, min lat, max lon, max lat (WGS84 degrees).
COUNTRY_BOX = (-79.1, -4.3, -66.8, 13.5)

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
# Web-Mercator sphere radius.
MERCATOR_R = 6378137.0
# Mean Earth radius used for great-circle distances.
EARTH_MEAN_RADIUS_M = 6371008.8
# Edges of a ring up to which comparing all pairs is faster than sorting them.
FEW_EDGES = 32


def _lit(v) -> Column:
    return F.lit(float(v))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Higher-order functions re-evaluate a captured expression every time a
    lambda references it; binding it through a one-element array avoids that.
    """
    return F.get(F.transform(F.array(value), body), 0)


# ---------------------------------------------------------------------------
# parsing
# ---------------------------------------------------------------------------

def parse_multipolygon(geom_type: Column, coordinates: Column) -> Column:
    """GeoJSON ``(type, raw coordinate text)`` -> multipolygon array, or null.

    Null unless the type is Polygon or MultiPolygon and the coordinates are
    numeric arrays of exactly that depth with two numbers per position.
    """
    raw = F.when(geom_type == "Polygon", F.array(F.from_json(coordinates, POLYGON_TYPE))).when(
        geom_type == "MultiPolygon", F.from_json(coordinates, MULTIPOLYGON_TYPE)
    )
    return let(raw, lambda mp: F.when(is_well_formed(mp), mp))


def is_well_formed(mp: Column) -> Column:
    """True when every part, ring and position is non-null and positions hold two numbers."""
    return mp.isNotNull() & F.forall(
        mp,
        lambda part: part.isNotNull()
        & F.forall(
            part,
            lambda ring: ring.isNotNull()
            & F.forall(
                ring,
                lambda p: p.isNotNull()
                & (F.size(p) == 2)
                & F.get(p, 0).isNotNull()
                & F.get(p, 1).isNotNull(),
            ),
        ),
    )


def all_positions(mp: Column) -> Column:
    """Flat array of every position of every ring and part."""
    return F.flatten(F.flatten(mp))


def outer_rings(mp: Column) -> Column:
    return F.transform(mp, lambda part: F.get(part, 0))


def n_parts(mp: Column) -> Column:
    return F.size(mp)


def n_rings(mp: Column) -> Column:
    return F.aggregate(mp, F.lit(0), lambda acc, part: acc + F.size(part))


def n_vertices(mp: Column) -> Column:
    return F.aggregate(
        mp, F.lit(0), lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a, r: a + F.size(r))
    )


def to_geojson_coordinates(mp: Column, geom_type: Column) -> Column:
    """Coordinates JSON text in the shape of ``geom_type`` (Polygon or MultiPolygon)."""
    return F.when(geom_type == "Polygon", F.to_json(F.get(mp, 0))).otherwise(F.to_json(mp))


# ---------------------------------------------------------------------------
# bounds
# ---------------------------------------------------------------------------

def bounds(mp: Column) -> Column:
    """struct(min_lon, min_lat, max_lon, max_lat) over all positions."""
    pts = all_positions(mp)
    xs = F.transform(pts, lambda p: F.get(p, 0))
    ys = F.transform(pts, lambda p: F.get(p, 1))
    return F.struct(
        F.array_min(xs).alias("min_lon"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"),
        F.array_max(ys).alias("max_lat"),
    )


# ---------------------------------------------------------------------------
# planar ring sums (shoelace with wrap-around, relative to a reference point)
# ---------------------------------------------------------------------------

def _ring_sums(ring_xy: Column, x0: Column, y0: Column) -> Column:
    """struct(a, mx, my) of a ring of struct<x,y> relative to ``(x0, y0)``:
    signed area and first moments (shoelace with the wrap-around edge).

    Each edge term is produced once by an indexed ``transform`` and then summed,
    so no sub-expression is evaluated twice.
    """
    n = F.size(ring_xy)
    terms = F.transform(
        ring_xy,
        lambda p, i: F.struct(
            (p["x"] - x0).alias("px"),
            (p["y"] - y0).alias("py"),
            (F.get(ring_xy, F.pmod(i + 1, n))["x"] - x0).alias("qx"),
            (F.get(ring_xy, F.pmod(i + 1, n))["y"] - y0).alias("qy"),
        ),
    )
    crosses = F.transform(
        terms,
        lambda t: F.struct(
            (t["px"] * t["qy"] - t["qx"] * t["py"]).alias("c"),
            (t["px"] + t["qx"]).alias("sx"),
            (t["py"] + t["qy"]).alias("sy"),
        ),
    )
    zero = F.struct(_lit(0).alias("a"), _lit(0).alias("mx"), _lit(0).alias("my"))
    return F.aggregate(
        crosses,
        zero,
        lambda acc, c: F.struct(
            (acc["a"] + c["c"] / 2).alias("a"),
            (acc["mx"] + c["sx"] * c["c"] / 6).alias("mx"),
            (acc["my"] + c["sy"] * c["c"] / 6).alias("my"),
        ),
    )


def _ring_signed_area(ring_xy: Column) -> Column:
    """Signed shoelace area of a ring of struct<x,y> relative to its first
    vertex; the same sums as ``_ring_sums`` without the moments."""
    first = F.get(ring_xy, 0)
    x0, y0 = first["x"], first["y"]
    n = F.size(ring_xy)
    crosses = F.transform(
        ring_xy,
        lambda p, i: let(
            F.get(ring_xy, F.pmod(i + 1, n)),
            lambda q: (p["x"] - x0) * (q["y"] - y0) - (q["x"] - x0) * (p["y"] - y0),
        ),
    )
    return F.aggregate(crosses, _lit(0), lambda acc, c: acc + c / 2)


def _lonlat_xy(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))


def _sum_doubles(arr: Column) -> Column:
    return F.aggregate(arr, _lit(0), lambda acc, v: acc + v)


def _mp_area(mp_xy: Column) -> Column:
    """Outer rings minus holes, summed over parts, for a multipolygon of struct<x,y> rings."""
    ring_terms = F.flatten(
        F.transform(
            mp_xy,
            lambda part: F.transform(
                part,
                lambda ring, k: F.abs(_ring_signed_area(ring)) * F.when(k == 0, _lit(1)).otherwise(_lit(-1)),
            ),
        )
    )
    return _sum_doubles(ring_terms)


def planar_area(mp: Column) -> Column:
    """Area in square degrees (plane lon/lat)."""
    return _mp_area(F.transform(mp, lambda part: F.transform(part, _lonlat_xy)))


# ---------------------------------------------------------------------------
# centroid
# ---------------------------------------------------------------------------

def centroid(mp: Column) -> Column:
    """Area-weighted centroid struct(lon, lat) in plane lon/lat.

    Holes subtract; ring orientation does not matter. When the total area is
    zero the mean of the distinct positions of the outer rings is returned.
    Sums are taken relative to the first vertex to keep precision.
    """
    first = F.get(F.get(F.get(mp, 0), 0), 0)
    x0, y0 = F.get(first, 0), F.get(first, 1)
    mp_xy = F.transform(mp, lambda part: F.transform(part, _lonlat_xy))
    raw = F.flatten(
        F.transform(
            mp_xy,
            lambda part: F.transform(
                part,
                lambda ring, k: F.struct(
                    _ring_sums(ring, x0, y0).alias("m"),
                    F.when(k == 0, _lit(1)).otherwise(_lit(-1)).alias("w"),
                ),
            ),
        )
    )
    # orient every ring positively, then outer rings add and holes subtract
    signed = F.transform(
        raw,
        lambda r: F.struct(
            (F.signum(r["m"]["a"]) * r["w"] * r["m"]["a"]).alias("a"),
            (F.signum(r["m"]["a"]) * r["w"] * r["m"]["mx"]).alias("mx"),
            (F.signum(r["m"]["a"]) * r["w"] * r["m"]["my"]).alias("my"),
        ),
    )
    pts = F.array_distinct(F.flatten(F.filter(outer_rings(mp), lambda r: r.isNotNull())))
    npts = F.size(pts)
    mean_x = F.try_divide(F.aggregate(pts, _lit(0), lambda a, p: a + F.get(p, 0)), npts)
    mean_y = F.try_divide(F.aggregate(pts, _lit(0), lambda a, p: a + F.get(p, 1)), npts)
    zero = F.struct(_lit(0).alias("a"), _lit(0).alias("mx"), _lit(0).alias("my"))
    tot = F.aggregate(
        signed,
        zero,
        lambda acc, m: F.struct(
            (acc["a"] + m["a"]).alias("a"),
            (acc["mx"] + m["mx"]).alias("mx"),
            (acc["my"] + m["my"]).alias("my"),
        ),
        lambda acc: F.when(acc["a"] == 0, F.struct(mean_x.alias("lon"), mean_y.alias("lat"))).otherwise(
            F.struct((x0 + acc["mx"] / acc["a"]).alias("lon"), (y0 + acc["my"] / acc["a"]).alias("lat"))
        ),
    )
    # the distinct positions are only built in the zero-area case; emptiness is a cheap size test
    empty = F.forall(mp, lambda part: F.coalesce(F.size(F.get(part, 0)), F.lit(0)) <= 0)
    return F.when(mp.isNull() | empty, F.lit(None).cast("struct<lon:double,lat:double>")).otherwise(tot)


# ---------------------------------------------------------------------------
# projected areas
# ---------------------------------------------------------------------------

def utm_zone(lon: Column) -> Column:
    """UTM zone number of a longitude: floor((lon + 180) / 6) + 1."""
    return (F.floor((lon + 180) / 6) + 1).try_cast("int")


_N = WGS84_F / (2 - WGS84_F)
_E = math.sqrt(WGS84_F * (2 - WGS84_F))
_A_RECT = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Kruger series coefficients alpha_1..alpha_4 (forward transverse Mercator).
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)


def _utm_ring(ring: Column, lon0_rad: Column) -> Column:
    """Ring of [lon, lat] -> ring of struct<x,y> in metres (no false easting/northing)."""
    s1 = F.transform(
        ring,
        lambda p: F.struct(
            F.sinh(F.atanh(F.sin(F.radians(F.get(p, 1))))
                   - _lit(_E) * F.atanh(_lit(_E) * F.sin(F.radians(F.get(p, 1))))).alias("t"),
            (F.radians(F.get(p, 0)) - lon0_rad).alias("dl"),
        ),
    )
    s2 = F.transform(
        s1,
        lambda s: F.struct(
            F.atan2(s["t"], F.cos(s["dl"])).alias("xi"),
            F.asinh(F.sin(s["dl"]) / F.sqrt(s["t"] * s["t"] + F.cos(s["dl"]) * F.cos(s["dl"]))).alias("eta"),
        ),
    )
    k = _lit(UTM_K0 * _A_RECT)

    def series_x(s):
        acc = s["eta"]
        for j, a in enumerate(_ALPHA, start=1):
            acc = acc + _lit(a) * F.cos(_lit(2 * j) * s["xi"]) * F.sinh(_lit(2 * j) * s["eta"])
        return k * acc

    def series_y(s):
        acc = s["xi"]
        for j, a in enumerate(_ALPHA, start=1):
            acc = acc + _lit(a) * F.sin(_lit(2 * j) * s["xi"]) * F.cosh(_lit(2 * j) * s["eta"])
        return k * acc

    return F.transform(s2, lambda s: F.struct(series_x(s).alias("x"), series_y(s).alias("y")))


def utm_area(mp: Column, zone: Column) -> Column:
    """Area in m^2 after projecting every vertex to the transverse Mercator of ``zone``."""
    lon0 = F.radians(zone.cast("double") * 6 - 183)
    return let(lon0, lambda at: _mp_area(F.transform(mp, lambda part: F.transform(part, lambda r: _utm_ring(r, at)))))


def _mercator_ring(ring: Column) -> Column:
    return F.transform(
        ring,
        lambda p: F.struct(
            (_lit(MERCATOR_R) * F.radians(F.get(p, 0))).alias("x"),
            (_lit(MERCATOR_R) * F.ln(F.tan(_lit(math.pi / 4) + F.radians(F.get(p, 1)) / 2))).alias("y"),
        ),
    )


def web_mercator_area(mp: Column) -> Column:
    """Planar Web-Mercator area in m^2 (not rounded)."""
    return _mp_area(F.transform(mp, lambda part: F.transform(part, _mercator_ring)))


# ---------------------------------------------------------------------------
# segments and edges
# ---------------------------------------------------------------------------

def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _between(v, a, b) -> Column:
    return (v >= F.least(a, b)) & (v <= F.greatest(a, b))


def point_on_segment(px, py, x1, y1, x2, y2) -> Column:
    """Closed segment contains the point (exact orientation test)."""
    return (_orient(x1, y1, x2, y2, px, py) == 0) & _between(px, x1, x2) & _between(py, y1, y2)


def segments_intersect(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Closed segments [a,b] and [c,d] share at least one point."""
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (
        proper
        | ((o1 == 0) & _between(cx, ax, bx) & _between(cy, ay, by))
        | ((o2 == 0) & _between(dx, ax, bx) & _between(dy, ay, by))
        | ((o3 == 0) & _between(ax, cx, dx) & _between(ay, cy, dy))
        | ((o4 == 0) & _between(bx, cx, dx) & _between(by, cy, dy))
    )


def segments_cross_properly(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Segments cross at a single interior point of both (no touching, no collinearity)."""
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    return (o1 * o2 < 0) & (o3 * o4 < 0)


def ring_edges(ring: Column) -> Column:
    """Edges struct(x1,y1,x2,y2) of a ring, closing it implicitly when open."""
    n = F.size(ring)
    closed = n >= 2
    first, last = F.get(ring, 0), F.get(ring, n - 1)
    is_closed = (F.get(first, 0) == F.get(last, 0)) & (F.get(first, 1) == F.get(last, 1))
    m = F.when(is_closed, n - 1).otherwise(n)
    return F.when(
        closed & (m >= 1),
        F.transform(
            F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0))),
            lambda i: F.struct(
                F.get(F.get(ring, i), 0).alias("x1"),
                F.get(F.get(ring, i), 1).alias("y1"),
                F.get(F.get(ring, F.pmod(i + 1, n)), 0).alias("x2"),
                F.get(F.get(ring, F.pmod(i + 1, n)), 1).alias("y2"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def mp_edges(mp: Column) -> Column:
    """All edges of all rings of all parts."""
    return F.flatten(F.flatten(F.transform(mp, lambda part: F.transform(part, ring_edges))))


def ring_is_closed(ring: Column) -> Column:
    n = F.size(ring)
    first, last = F.get(ring, 0), F.get(ring, n - 1)
    return (n >= 1) & (F.get(first, 0) == F.get(last, 0)) & (F.get(first, 1) == F.get(last, 1))


def rings_closed(mp: Column) -> Column:
    return F.forall(mp, lambda part: F.forall(part, ring_is_closed))


def rings_min_vertices(mp: Column, k: int = 4) -> Column:
    return F.forall(mp, lambda part: F.forall(part, lambda r: F.size(r) >= k))


def ring_self_intersects(ring: Column) -> Column:
    """Two non-adjacent edges share a point, or adjacent edges overlap beyond their common vertex."""
    return let(ring_edges(ring), lambda e: (F.size(e) >= 2) & (_turns_back(e) | _edges_cross(e)))


def _turns_back(e: Column) -> Column:
    """An edge runs back over the one before it."""
    m = F.size(e)

    def overlaps_next(i):
        a = F.get(e, i)
        b = F.get(e, F.pmod(i + 1, m))
        # a ends where b starts; they overlap if collinear and b turns back onto a.
        ux, uy = a["x1"] - a["x2"], a["y1"] - a["y2"]
        vx, vy = b["x2"] - b["x1"], b["y2"] - b["y1"]
        return ((ux * vy - uy * vx) == 0) & ((ux * vx + uy * vy) > 0)

    return F.exists(_indices(m), lambda i: ((i < m - 1) | (m >= 3)) & overlaps_next(i))


def _indices(m: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0)))


def _edges_cross(e: Column) -> Column:
    """Two edges that do not follow each other share a point.

    A ring of few edges has every pair compared. Those of a longer one are
    sorted by their lower end along one axis, and each is compared with the
    edges that begin before it ends: the axis is the one along which fewer
    edges lie side by side.
    """
    m = F.size(e)
    every_pair = F.exists(
        _indices(m),
        lambda i: (i <= m - 3)
        & F.exists(
            F.sequence(i + 2, F.greatest(m - 1, i + 2)),
            lambda j: (j <= m - 1) & ~((i == 0) & (j == m - 1)) & _edges_meet(F.get(e, i), F.get(e, j)),
        ),
    )

    def sweep(sorted_edges):
        def begun(limit):
            """The number of edges that begin at ``limit`` or before, by halving steps."""
            return F.aggregate(
                F.filter(F.array(*[F.lit(1 << k) for k in reversed(range(31))]), lambda step: step <= m),
                F.lit(0),
                lambda n, step: F.when(F.get(sorted_edges, n + step - 1)["low"] <= limit, n + step).otherwise(n),
            )

        def meets_later(a, i):
            def meets(j):
                b = F.get(sorted_edges, j)
                gap = F.abs(a["at"] - b["at"])
                return (j > i) & (gap > 1) & (gap < m - 1) & _edges_meet(a["edge"], b["edge"])

            return F.exists(F.sequence(i, F.greatest(begun(a["high"]) - 1, i)), meets)

        return F.exists(_indices(m), lambda i: let(F.get(sorted_edges, i), lambda a: meets_later(a, i)))

    def along(axis):
        return F.array_sort(
            F.transform(
                e,
                lambda edge, i: F.struct(
                    F.least(edge[f"{axis}1"], edge[f"{axis}2"]).alias("low"),
                    F.greatest(edge[f"{axis}1"], edge[f"{axis}2"]).alias("high"),
                    i.alias("at"),
                    edge.alias("edge"),
                ),
            )
        )

    def side_by_side(axis):
        """The summed length of the edges along an axis, in lengths of the ring along it."""
        length = F.aggregate(e, _lit(0), lambda total, edge: total + F.abs(edge[f"{axis}2"] - edge[f"{axis}1"]))
        ends = F.transform(e, lambda edge: edge[f"{axis}1"])
        return F.coalesce(F.try_divide(length, F.array_max(ends) - F.array_min(ends)), _lit(float("inf")))

    return F.when(m <= FEW_EDGES, every_pair).otherwise(
        let(F.when(side_by_side("x") <= side_by_side("y"), along("x")).otherwise(along("y")), sweep)
    )


def _edges_meet(a: Column, b: Column) -> Column:
    return _boxes_overlap(a, b) & segments_intersect(
        a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"], b["x2"], b["y2"]
    )


def _boxes_overlap(a: Column, b: Column) -> Column:
    """Bounding boxes of two edges overlap (closed): a cheap pre-check."""
    return (
        (F.greatest(a["x1"], a["x2"]) >= F.least(b["x1"], b["x2"]))
        & (F.greatest(b["x1"], b["x2"]) >= F.least(a["x1"], a["x2"]))
        & (F.greatest(a["y1"], a["y2"]) >= F.least(b["y1"], b["y2"]))
        & (F.greatest(b["y1"], b["y2"]) >= F.least(a["y1"], a["y2"]))
    )


def mp_self_intersects(mp: Column) -> Column:
    return F.exists(mp, lambda part: F.exists(part, ring_self_intersects))


def in_box(mp: Column, box=COUNTRY_BOX) -> Column:
    """Every vertex lies inside the closed lon/lat box."""
    min_x, min_y, max_x, max_y = box
    return F.forall(
        all_positions(mp),
        lambda p: F.get(p, 0).between(min_x, max_x) & F.get(p, 1).between(min_y, max_y),
    )


# ---------------------------------------------------------------------------
# point-in-polygon over an edge list
# ---------------------------------------------------------------------------

def crossing_parity(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd ray cast (ray towards +lon): true when the crossing count is odd."""
    n = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc
        + F.when(
            (e["y1"] > py) != (e["y2"] > py),
            F.when(px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"], 1).otherwise(0),
        ).otherwise(0),
    )
    return F.pmod(n, F.lit(2)) == 1


def on_any_edge(px: Column, py: Column, edges: Column) -> Column:
    return F.exists(edges, lambda e: point_on_segment(px, py, e["x1"], e["y1"], e["x2"], e["y2"]))


def strictly_inside(px: Column, py: Column, edges: Column) -> Column:
    """Point strictly inside the region bounded by ``edges`` (boundary points are outside)."""
    return crossing_parity(px, py, edges) & ~on_any_edge(px, py, edges)


def inside_or_on(px: Column, py: Column, edges: Column) -> Column:
    return crossing_parity(px, py, edges) | on_any_edge(px, py, edges)


# ---------------------------------------------------------------------------
# distances and shapes
# ---------------------------------------------------------------------------

def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_MEAN_RADIUS_M) -> Column:
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return _lit(2 * radius) * F.asin(F.least(F.sqrt(h), _lit(1)))


def square_ring(lon: Column, lat: Column, half: float) -> Column:
    """Closed 5-position counter-clockwise square ring around a centre."""
    h = _lit(half)
    return F.array(
        F.array(lon - h, lat - h),
        F.array(lon + h, lat - h),
        F.array(lon + h, lat + h),
        F.array(lon - h, lat + h),
        F.array(lon - h, lat - h),
    )


# ---------------------------------------------------------------------------
# shape against a box
# ---------------------------------------------------------------------------

def _box_edges(box) -> Column:
    x0, y0, x1, y1 = (float(v) for v in box)
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    return F.array(*[
        F.struct(_lit(a[0]).alias("x1"), _lit(a[1]).alias("y1"), _lit(b[0]).alias("x2"), _lit(b[1]).alias("y2"))
        for a, b in zip(corners, corners[1:] + corners[:1])
    ])


def part_edges(part: Column) -> Column:
    """All edges of all rings of one polygon part."""
    return F.flatten(F.transform(part, ring_edges))


def intersects_box(mp: Column, box) -> Column:
    """The shape and the closed box share at least one point: a vertex in the
    box, a box corner inside or on the shape, or an edge crossing the box."""
    x0, y0, x1, y1 = (float(v) for v in box)
    b = bounds(mp)
    envelope = (b["min_lon"] <= x1) & (b["max_lon"] >= x0) & (b["min_lat"] <= y1) & (b["max_lat"] >= y0)
    vertex_in = F.exists(
        all_positions(mp), lambda p: F.get(p, 0).between(x0, x1) & F.get(p, 1).between(y0, y1)
    )
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    corner_in = F.exists(
        mp,
        lambda part: let(
            part_edges(part),
            lambda e: F.greatest(*[inside_or_on(_lit(cx), _lit(cy), e) for cx, cy in corners]),
        ),
    )
    box_e = _box_edges(box)
    crossing = F.exists(
        mp_edges(mp),
        lambda e: F.exists(
            box_e, lambda q: segments_intersect(e["x1"], e["y1"], e["x2"], e["y2"], q["x1"], q["y1"], q["x2"], q["y2"])
        ),
    )
    return envelope & (vertex_in | corner_in | crossing)


# ---------------------------------------------------------------------------
# repair
# ---------------------------------------------------------------------------

def _dedupe_consecutive(ring: Column) -> Column:
    return F.transform(
        F.filter(
            F.transform(ring, lambda p, i: F.struct(p.alias("p"), i.alias("i"))),
            lambda s: (s["i"] == 0) | (s["p"] != F.get(ring, s["i"] - 1)),
        ),
        lambda s: s["p"],
    )


def _close_ring(ring: Column) -> Column:
    return F.when(
        (F.size(ring) > 0) & ~ring_is_closed(ring), F.concat(ring, F.array(F.get(ring, 0)))
    ).otherwise(ring)


def repair_multipolygon(mp: Column) -> Column:
    """Drop consecutive repeated positions, close open rings, orient outer
    rings counter-clockwise and holes clockwise (plane lon/lat)."""
    fixed = F.transform(mp, lambda part: F.transform(part, lambda r: let(_dedupe_consecutive(r), _close_ring)))
    return F.transform(
        fixed,
        lambda part: F.transform(
            part,
            lambda ring, k: let(
                let(_lonlat_xy(ring), _ring_signed_area),
                lambda a: F.when(((k == 0) & (a < 0)) | ((k > 0) & (a > 0)), F.reverse(ring)).otherwise(ring),
            ),
        ),
    )


# ---------------------------------------------------------------------------
# polygon intersection area
# ---------------------------------------------------------------------------

def _edge_box_overlap(e: Column, f: Column) -> Column:
    return (
        (F.greatest(e["x1"], e["x2"]) >= F.least(f["x1"], f["x2"]))
        & (F.greatest(f["x1"], f["x2"]) >= F.least(e["x1"], e["x2"]))
        & (F.greatest(e["y1"], e["y2"]) >= F.least(f["y1"], f["y2"]))
        & (F.greatest(f["y1"], f["y2"]) >= F.least(e["y1"], e["y2"]))
    )


def _split_params(e: Column, f: Column) -> Column:
    """Parameters t in [0, 1] along edge e where it meets edge f (crossing,
    touching, or the ends of a collinear overlap)."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    ex, ey = f["x2"] - f["x1"], f["y2"] - f["y1"]
    wx, wy = f["x1"] - e["x1"], f["y1"] - e["y1"]
    denom = dx * ey - dy * ex
    t = (wx * ey - wy * ex) / denom
    u = (wx * dy - wy * dx) / denom
    len2 = dx * dx + dy * dy
    tr = (wx * dx + wy * dy) / len2
    ts = ((f["x2"] - e["x1"]) * dx + (f["y2"] - e["y1"]) * dy) / len2
    empty = F.array().cast("array<double>")
    crossing = F.when(t.between(0, 1) & u.between(0, 1), F.array(t)).otherwise(empty)
    collinear = F.filter(F.array(tr, ts), lambda v: v.between(0, 1))
    return F.when(len2 == 0, empty).when(denom != 0, crossing).when(
        (wx * dy - wy * dx) == 0, collinear
    ).otherwise(empty)


def _inside_pieces(edges: Column, other: Column, keep_shared: bool, x0: Column, y0: Column) -> Column:
    """Sum of shoelace terms (relative to (x0, y0)) over the pieces of
    ``edges`` that lie inside the region of ``other``. With ``keep_shared``
    pieces lying on an equally directed edge of ``other`` count too, so a
    shared boundary is counted exactly once.

    Every intermediate array (the edges of ``other`` near an edge, the split
    parameters along it) is bound once with ``let``; referencing it again
    would make the interpreter recompute it at each use.
    """

    def piece(e, near, s):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        t0, t1 = s["t0"], s["t1"]
        mx = e["x1"] + (t0 + t1) / 2 * dx
        my = e["y1"] + (t0 + t1) / 2 * dy
        ax, ay = e["x1"] + t0 * dx - x0, e["y1"] + t0 * dy - y0
        bx, by = e["x1"] + t1 * dx - x0, e["y1"] + t1 * dy - y0
        on_same = F.exists(near, lambda f: point_on_segment(mx, my, f["x1"], f["y1"], f["x2"], f["y2"])
                           & ((dx * (f["x2"] - f["x1"]) + dy * (f["y2"] - f["y1"])) > 0))
        on_any = on_any_edge(mx, my, near)
        counted = F.when(on_any, on_same if keep_shared else F.lit(False)).otherwise(crossing_parity(mx, my, other))
        return F.when((t1 > t0) & counted, (ax * by - bx * ay) / 2).otherwise(_lit(0))

    def with_splits(e, near):
        ts = F.array_sort(F.array_distinct(F.concat(
            F.array(_lit(0), _lit(1)), F.flatten(F.transform(near, lambda f: _split_params(e, f)))
        )))
        return let(ts, lambda t: F.aggregate(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(t) - 2, F.lit(0))),
                lambda k: F.struct(F.get(t, k).alias("t0"), F.get(t, k + 1).alias("t1")),
            ),
            _lit(0),
            lambda acc, s: acc + piece(e, near, s),
        ))

    def edge_term(e):
        return let(F.filter(other, lambda f: _edge_box_overlap(e, f)), lambda near: with_splits(e, near))

    return F.aggregate(edges, _lit(0), lambda acc, e: acc + edge_term(e))


def intersection_area(edges_a: Column, edges_b: Column) -> Column:
    """Planar area shared by two polygon regions given as edge lists with outer
    rings counter-clockwise and holes clockwise (see ``repair_multipolygon``)."""
    first = F.get(edges_a, 0)
    x0, y0 = first["x1"], first["y1"]
    return _inside_pieces(edges_a, edges_b, True, x0, y0) + _inside_pieces(edges_b, edges_a, False, x0, y0)
