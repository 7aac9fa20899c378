"""Catalogue selection and shape-against-municipality queries against plain Python."""

import json
import os

import pytest

from tejado.plans import catalogue as C
from tejado.plans import municipalities as M

from . import brute

MARKERS = ("colombia", "countryname=colombia", "regionname=southamerica", "south america")


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_catalogue_tile_selection(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    items = spark.read.parquet(os.path.join(d, "tile_items.parquet")).collect()
    fetched = {r.item_id for r in spark.read.parquet(os.path.join(d, "tile_manifest.parquet")).collect()}
    x0, y0, x1, y1 = brute.BOX
    in_box = [r for r in items if r.bbox[0] <= x1 and r.bbox[2] >= x0 and r.bbox[1] <= y1 and r.bbox[3] >= y0]

    def hit(r):
        texts = [r.item_id] + [a.href for a in (r.assets or {}).values() if a is not None and a.href is not None]
        return any(m in t.lower() for t in texts for m in MARKERS)

    kept = [r for r in in_box if hit(r)] or in_box
    want = {}
    for r in kept:
        assets = r.assets or {}
        role = next((k for k in ("parquet", "data", "geojson") if k in assets), next(iter(assets), None))
        if role is None:
            continue
        href = assets[role].href if assets[role] is not None else None
        if href is None or not href.startswith("https://") or not any(k in href for k in ("sig=", "se=", "sv=")):
            continue
        if r.item_id in fetched:
            continue
        want[r.item_id] = (r.collection, role, href, "parquet" if ".parquet" in href else "geojson")
    got = {r.item_id: tuple(r)[1:] for r in C.catalogue_tile_selection(spark, d).collect()}
    assert got == want
    assert want


def _edges(ring):
    pts = ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring
    return [(pts[i], pts[(i + 1) % len(pts)]) for i in range(len(pts))]


def _inside_or_on(p, part):
    odd = False
    for ring in part:
        for a, b in _edges(ring):
            if brute._orient(a, b, p) == 0 and brute._on(a, b, p):
                return True
            if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
                odd = not odd
    return odd


def _near(edges, box):
    bx0, by0, bx1, by1 = box
    return [(a, b) for a, b in edges if max(a[0], b[0]) >= bx0 and min(a[0], b[0]) <= bx1
            and max(a[1], b[1]) >= by0 and min(a[1], b[1]) <= by1]


def _parts_intersect(fp, mp, fbox):
    f_edges = [e for r in fp for e in _edges(r)]
    m_edges = _near([e for r in mp for e in _edges(r)], fbox)
    if any(brute._meet(a, b, c, d) for a, b in f_edges for c, d in m_edges):
        return True
    return _inside_or_on(fp[0][0], mp) or _inside_or_on(mp[0][0], fp)


@pytest.fixture(scope="module")
def layer(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = []
    for r in M.municipality_load(spark, d).collect():
        c = json.loads(r.coordinates)
        parts = [c] if r.geom_type == "Polygon" else c
        out.append((r.codigo_dane, parts, brute.bounds(parts)))
    lines = spark.read.parquet(os.path.join(d, "footprint_lines.parquet")).select("line_id", "dataset", "line").collect()
    usable = {}
    for r in lines:
        doc = brute.load(r.line)
        parts = brute.parts_of(doc.get("geometry")) if doc is not None else None
        if parts is not None:
            usable[r.line_id] = (r.dataset, parts, brute.bounds(parts))
    return sorted(out), usable


def _boxes_meet(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalogue_unified_layer(spark, data_root, scale):
    from .test_brute_force_geometry import _touches_box

    d = os.path.join(data_root, scale)
    selected = {r.item_id for r in C.catalogue_tile_selection(spark, d).collect()}
    fetched = {r.item_id for r in spark.read.parquet(os.path.join(d, "tile_manifest.parquet")).collect()}
    tiles = selected | fetched
    want = {}
    for r in spark.read.parquet(os.path.join(d, "footprint_lines.parquet")).collect():
        if r.tile_id not in tiles:
            continue
        doc = brute.load(r.line)
        parts = brute.parts_of(doc.get("geometry")) if doc is not None else None
        if parts is not None and _touches_box(parts, brute.BOX):
            want[r.line_id] = (r.tile_id, r.dataset, doc["geometry"], doc.get("properties") or {})
    got = {
        r.line_id: (r.tile_id, r.source, json.loads(r.geometry), json.loads(r.properties))
        for r in C.catalogue_unified_layer(spark, d).collect()
    }
    assert got == want
    assert want
