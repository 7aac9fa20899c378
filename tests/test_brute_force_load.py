"""The footprint load and its assignment against plain Python, on the smallest
tables and the copy with dirty, null and repeated rows."""

import json
import os

import pytest

from tejado.plans import footprints as FP

from .load_brute import expected_load

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def expected(spark, data_root):
    return {s: expected_load(spark, os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_assignment_by_centroid(spark, data_root, expected, scale):
    assign = expected[scale][0]
    got = {
        r.line_id: None if r.municipality_code is None else (r.municipality_code, r.municipality_name, r.department)
        for r in FP.assign_municipality_by_centroid(spark, os.path.join(data_root, scale)).collect()
    }
    assert got == assign
    assert sum(v is not None for v in got.values()) > len(got) // 2


@pytest.mark.parametrize("scale", SCALES)
def test_footprint_etl_rows(spark, data_root, expected, scale):
    rows = expected[scale][1]
    got = FP.footprint_etl(spark, os.path.join(data_root, scale)).collect()
    assert {r.building_id for r in got} == set(rows)
    assert len({r.fecha_carga for r in got}) == 1
    for r in got:
        source, names, area, conf, (cx, cy), _ = rows[r.building_id]
        assert (r.source, (r.municipality_code, r.municipality_name, r.department)) == (source, names)
        assert abs(r.area_m2 - area) <= 0.0100001
        assert r.confidence == conf
        assert (r.centroid_lon, r.centroid_lat) == pytest.approx((cx, cy), rel=1e-12, abs=1e-9)
        g = json.loads(r.geometry)
        assert g["type"] in ("Polygon", "MultiPolygon")


@pytest.mark.parametrize("scale", SCALES)
def test_run_metrics(spark, data_root, expected, scale):
    assign, rows, processed, parsed = expected[scale]
    m = FP.footprint_etl_run_metrics(spark, os.path.join(data_root, scale)).first()
    loaded = len(rows)
    assigned = sum(assign[i] is not None for i in rows)
    assert (m.processed, m.parsed, m.loaded, m.rejected) == (processed, parsed, loaded, processed - loaded)
    assert (m.assigned, m.unassigned) == (assigned, loaded - assigned)
    assert m.pct_assigned == round(100 * assigned / loaded, 2)
    assert m.pct_loaded == round(100 * loaded / processed, 2)
    assert m.area_total_m2 == pytest.approx(sum(v[2] for v in rows.values()), abs=0.011 * loaded)
