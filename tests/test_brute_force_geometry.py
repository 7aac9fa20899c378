"""Geometry checks, repair, box filter, layer bounds and the Google preparation
against plain Python, on the smallest tables and the dirty copy."""

import json
import os

import pytest

from tejado.plans import exports as X
from tejado.plans import lines as L
from tejado.plans import municipalities as M

from . import brute

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def lines(spark, data_root):
    out = {}
    for s in SCALES:
        df = spark.read.parquet(os.path.join(data_root, s, "footprint_lines.parquet"))
        out[s] = {r.line_id: (r.dataset, r.line) for r in df.select("line_id", "dataset", "line").collect()}
    return out


def _edges(ring):
    pts = ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring
    m = len(pts)
    return [(pts[i], pts[(i + 1) % m]) for i in range(m)]


def _adjacent_overlap(ring):
    e = _edges(ring)
    m = len(e)
    for i in range(m if m >= 3 else m - 1):
        (a, b), (_, c) = e[i], e[(i + 1) % m]
        ux, uy, vx, vy = a[0] - b[0], a[1] - b[1], c[0] - b[0], c[1] - b[1]
        if ux * vy - uy * vx == 0 and ux * vx + uy * vy > 0:
            return True
    return False


def _simple(ring):
    return not brute.ring_self_intersects(ring) and not _adjacent_overlap(ring)


def _validity(geom):
    parts = brute.parts_of(geom)
    if parts is None:
        return (False, None, None, None, None, False)
    rings = [r for p in parts for r in p]
    closed = all(len(r) >= 1 and r[0] == r[-1] for r in rings)
    minv = all(len(r) >= 4 for r in rings)
    simple = all(_simple(r) for r in rings)
    inside = all(brute.BOX[0] <= q[0] <= brute.BOX[2] and brute.BOX[1] <= q[1] <= brute.BOX[3] for r in rings for q in r)
    return (True, closed, minv, simple, inside, closed and minv and simple and inside)


@pytest.mark.parametrize("scale", SCALES)
def test_geometry_validity(spark, data_root, lines, scale):
    got = {r.line_id: tuple(r)[1:] for r in L.geometry_validity(spark, os.path.join(data_root, scale)).collect()}
    want = {}
    for lid, (_, line) in lines[scale].items():
        d = brute.load(line)
        if d is not None and isinstance(d.get("geometry"), dict):
            want[lid] = _validity(d["geometry"])
    assert got == want


def _signed(ring):
    x0, y0 = ring[0]
    return brute._ring_moments(ring, x0, y0)[0]


def _repair(parts):
    out = []
    for p in parts:
        rings = []
        for k, r in enumerate(p):
            d = [q for i, q in enumerate(r) if i == 0 or q != r[i - 1]]
            if d and d[0] != d[-1]:
                d = d + [d[0]]
            a = _signed(d) if d else 0.0
            if (k == 0 and a < 0) or (k > 0 and a > 0):
                d = d[::-1]
            rings.append(d)
        out.append(rings)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_geometry_repair(spark, data_root, lines, scale):
    got = {r.line_id: r for r in L.geometry_repair(spark, os.path.join(data_root, scale)).collect()}
    n_repaired = 0
    seen = set()
    for lid, (_, line) in lines[scale].items():
        d = brute.load(line)
        parts = brute.parts_of(d.get("geometry")) if d is not None else None
        if parts is None:
            continue
        seen.add(lid)
        fixed = _repair(parts)
        rings = [r for p in fixed for r in p]
        still = any(len(r) < 4 or not _simple(r) for r in rings)
        g = json.loads(got[lid].geometry)
        coords = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        assert g["type"] == d["geometry"]["type"]
        assert coords == fixed, lid
        assert got[lid].repaired == (fixed != parts), lid
        assert got[lid].still_invalid == still, lid
        n_repaired += fixed != parts
    assert set(got) == seen
    assert n_repaired > 0


def _touches_box(parts, box):
    x0, y0, x1, y1 = box
    if any(x0 <= q[0] <= x1 and y0 <= q[1] <= y1 for p in parts for r in p for q in r):
        return True
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    for p in parts:
        for cx, cy in corners:
            odd, on = False, False
            for r in p:
                for a, b in _edges(r):
                    if brute._orient(a, b, (cx, cy)) == 0 and brute._on(a, b, (cx, cy)):
                        on = True
                    if (a[1] > cy) != (b[1] > cy) and cx < (b[0] - a[0]) * (cy - a[1]) / (b[1] - a[1]) + a[0]:
                        odd = not odd
            if odd or on:
                return True
    box_edges = list(zip(corners, corners[1:] + corners[:1]))
    return any(brute._meet(a, b, c, d) for p in parts for r in p for a, b in _edges(r) for c, d in box_edges)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("box", [(-79.1, -4.3, -66.8, 13.5), (-75.2, 6.0, -74.0, 7.2), (-74.5, 4.5, -74.49, 4.51)])
def test_footprints_in_bbox(spark, data_root, lines, scale, box):
    got = {r.line_id for r in L.footprints_in_bbox(spark, os.path.join(data_root, scale), *box).collect()}
    want = set()
    for lid, (_, line) in lines[scale].items():
        d = brute.load(line)
        parts = brute.parts_of(d.get("geometry")) if d is not None else None
        if parts is not None and _touches_box(parts, box):
            want.add(lid)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_municipality_layer_bounds(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    pts, n = [], 0
    for r in M.municipality_load(spark, d).collect():
        c = json.loads(r.coordinates)
        parts = [c] if r.geom_type == "Polygon" else c
        pts += [q for p in parts for ring in p for q in ring]
        n += 1
    got = M.municipality_layer_bounds(spark, d).first()
    xs, ys = [q[0] for q in pts], [q[1] for q in pts]
    assert tuple(got) == (min(xs), min(ys), max(xs), max(ys), n)


@pytest.mark.parametrize("scale", SCALES)
def test_google_prepare(spark, data_root, lines, scale):
    got = {r.line_id: (r.area_m2, r.confidence) for r in X.google_footprint_prepare(spark, os.path.join(data_root, scale)).collect()}
    want = {}
    for lid, (ds, line) in lines[scale].items():
        d = brute.load(line)
        if ds != "Google" or d is None:
            continue
        parts = brute.parts_of(d.get("geometry"))
        props = d.get("properties") if isinstance(d.get("properties"), dict) else {}
        c = props.get("confidence")
        try:
            conf = None if c is None or isinstance(c, (bool, dict, list)) else float(c)
        except ValueError:
            conf = None
        want[lid] = (brute.mercator_area(parts) if parts is not None else 0.0, conf)
    assert set(got) == set(want)
    for lid, (area, conf) in want.items():
        assert got[lid][0] == pytest.approx(area, rel=1e-9, abs=1e-6)
        assert got[lid][1] == conf
