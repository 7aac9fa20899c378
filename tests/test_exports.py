"""GeoJSON-lines exports: exact round trips against their inputs."""

import json
import os

import pytest

from tejado.plans import exports as X
from tejado.plans import footprints as FP

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_municipality_feature_lines_round_trip(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    raw = {r.feature_no: r for r in spark.read.parquet(os.path.join(d, "municipality_features.parquet")).collect()}
    got = {r.feature_no: r.line for r in X.municipality_feature_lines(spark, d).collect()}
    assert set(got) == set(raw)
    non_ascii = 0
    for no, line in got.items():
        obj = json.loads(line)
        assert set(obj) == {"geometry", "properties"}
        g = raw[no].geometry
        want_g = None if g is None else {
            "type": g.type, "coordinates": None if g.coordinates is None else json.loads(g.coordinates)}
        assert obj["geometry"] == want_g, no
        assert obj["properties"] == dict(raw[no].properties or {}), no
        if any(ord(ch) > 127 for v in (raw[no].properties or {}).values() if v for ch in v):
            non_ascii += 1
            assert "\\u" not in line and any(ord(ch) > 127 for ch in line)
    assert non_ascii > 0


@pytest.mark.parametrize("scale", SCALES)
def test_buildings_export_round_trip(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    rows = {r.building_id: r for r in FP.footprint_etl(spark, d).collect()}
    got = {r.building_id: r.line for r in X.buildings_geojsonl_export(spark, d).collect()}
    assert set(got) == set(rows)
    for bid, line in got.items():
        obj = json.loads(line)
        r = rows[bid]
        assert obj["type"] == "Feature"
        assert obj["geometry"] == json.loads(r.geometry)
        assert obj["properties"] == {
            "source": r.source, "municipality_code": r.municipality_code, "municipality_name": r.municipality_name,
            "department": r.department, "area_m2": r.area_m2, "confidence": r.confidence,
        }


def test_google_prepare_lines_leave_out_null_confidence(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    path = X.run_google_prepare(spark, d, str(tmp_path))
    want = {r.line_id: r for r in X.google_footprint_prepare(spark, d).collect()}
    lines = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert len(lines) == len(want)
    by_area = {}
    for obj in lines:
        props = obj["properties"]
        assert set(props) <= {"area_m2", "confidence"} and "area_m2" in props
        assert "confidence" not in props or props["confidence"] is not None
        by_area.setdefault(props["area_m2"], []).append(props.get("confidence"))
    n_null = sum(1 for r in want.values() if r.confidence is None)
    assert n_null > 0
    assert sum(c is None for cs in by_area.values() for c in cs) == n_null
