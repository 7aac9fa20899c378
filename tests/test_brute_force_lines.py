"""Per-line footprint queries against the plain-Python statements in ``brute``,
on the smallest tables and on the copy with dirty, null and repeated rows."""

import os

import pytest

from tejado.plans import footprints as FP

from . import brute

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def lines(spark, data_root):
    out = {}
    for s in SCALES:
        df = spark.read.parquet(os.path.join(data_root, s, "footprint_lines.parquet"))
        out[s] = {r.line_id: (r.dataset, r.line) for r in df.select("line_id", "dataset", "line").collect()}
    return out


def _usable(lines):
    out = {}
    for lid, (_, line) in lines.items():
        d = brute.load(line)
        parts = brute.parts_of(d.get("geometry")) if d is not None else None
        if parts is not None:
            out[lid] = parts
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_parse_description(spark, data_root, lines, scale):
    got = {r.line_id: tuple(r)[1:] for r in FP.footprint_parse(spark, os.path.join(data_root, scale)).collect()}
    want = {lid: brute.describe(line) for lid, (_, line) in lines[scale].items()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_bounds_and_centroid(spark, data_root, lines, scale):
    d = os.path.join(data_root, scale)
    usable = _usable(lines[scale])
    b = {r.line_id: tuple(r)[1:] for r in FP.footprint_bounds(spark, d).collect()}
    assert b == {lid: brute.bounds(p) for lid, p in usable.items()}
    c = {r.line_id: (r.centroid_lon, r.centroid_lat) for r in FP.footprint_centroid(spark, d).collect()}
    assert set(c) == set(usable)
    for lid, parts in usable.items():
        assert c[lid] == pytest.approx(brute.centroid(parts), rel=1e-12, abs=1e-9), lid


@pytest.mark.parametrize("scale", SCALES)
def test_projected_areas(spark, data_root, lines, scale):
    d = os.path.join(data_root, scale)
    usable = _usable(lines[scale])
    parsed = {lid for lid, (_, line) in lines[scale].items() if brute.load(line) is not None}
    u = {r.line_id: (r.zone, r.area_m2) for r in FP.footprint_area_utm(spark, d).collect()}
    assert set(u) == parsed
    flips = 0
    for lid in parsed:
        if lid not in usable:
            assert u[lid] == (None, 0.0)
            continue
        zone, area = brute.utm(usable[lid])
        assert u[lid][0] == zone
        assert abs(u[lid][1] - area) <= 0.0100001, lid
        flips += u[lid][1] != area
    # rounding may differ only where the unrounded areas straddle a half cent
    assert flips <= max(2, len(usable) // 1000)
    m = {r.line_id: r.area_m2 for r in FP.footprint_area_web_mercator(spark, d).collect()}
    assert set(m) == parsed
    for lid in parsed:
        want = brute.mercator_area(usable[lid]) if lid in usable else 0.0
        assert m[lid] == pytest.approx(want, rel=1e-9, abs=1e-6), lid


def test_utm_check_value():
    sq = [[[[-75.0801, 6.9099], [-75.0799, 6.9099], [-75.0799, 6.9101], [-75.0801, 6.9101], [-75.0801, 6.9099]]]]
    assert brute.utm(sq)[1] == 488.49


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_rules(spark, data_root, lines, scale):
    got = {r.line_id: list(r.violations) for r in FP.footprint_quarantine(spark, os.path.join(data_root, scale)).collect()}
    want = {}
    for lid, (ds, line) in lines[scale].items():
        v = brute.violations(line, ds)
        if v:
            want[lid] = v
    assert got == want
