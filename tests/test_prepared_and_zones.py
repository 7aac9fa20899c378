"""Mapping of prepared lines, its load summary, and the UTM zone summary."""

import datetime as dt
import os

import pytest

from tejado.plans import exports as X
from tejado.plans import footprints as FP

SQ = "[[[-75.0801,6.9099],[-75.0799,6.9099],[-75.0799,6.9101],[-75.0801,6.9101],[-75.0801,6.9099]]]"


def feature(props):
    return '{"type":"Feature","geometry":{"type":"Polygon","coordinates":%s},"properties":%s}' % (SQ, props)


# made-up prepared lines, one per mapping rule
LINES = [
    (1, "Microsoft", feature('{"area_m2":12.5,"municipality_code":"05001","municipality_name":"Medellín","department":"Antioquia","confidence":0.9}')),
    (2, "Microsoft", feature('{"area_m2":null}')),
    (3, "Google", feature('{"area_m2":"x"}')),
    (4, "Google", feature('{"departamento":"Chocó"}')),
    (5, "Google", "{bad json"),
    (6, "Microsoft", feature('{"area_m2":-1,"department":"Meta","departamento":"Otro"}')),
]


def test_prepared_documents_rules(spark):
    rows = [(i, d, "t", i, dt.datetime(2025, 1, 1), line) for i, d, line in LINES]
    df = spark.createDataFrame(rows, "line_id long, dataset string, tile_id string, line_no int, ingested_at timestamp, line string")
    got = {r.line_id: r for r in X.prepared_documents(df).collect()}
    assert [i for i in sorted(got) if got[i].ok] == [1, 4, 6]
    assert (got[1].municipality_code, got[1].municipality_name, got[1].department, got[1].area_m2, got[1].confidence) == (
        "05001", "Medellín", "Antioquia", 12.5, 0.9)
    assert (got[4].municipality_code, got[4].department, got[4].area_m2, got[4].source, got[4].confidence) == (
        "", "Chocó", 0.0, "Google", None)
    assert (got[6].department, got[6].area_m2) == ("Meta", -1.0)
    assert got[2].municipality_code is None and got[5].source is None
    s = X.prepared_load_counts(X.prepared_documents(df)).first()
    assert (s.loaded, s.errors, s.pct_success) == (3, 3, 50.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summaries_add_up(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    per_line = FP.footprint_area_utm(spark, d).toPandas()
    lines = spark.read.parquet(os.path.join(d, "footprint_lines.parquet")).select("line_id", "dataset").toPandas()
    per_line = per_line.merge(lines, on="line_id")
    want = per_line.fillna({"zone": -1}).groupby(["dataset", "zone"]).agg(n=("line_id", "size"), a=("area_m2", "sum"))
    got = FP.utm_zone_summary(spark, d).toPandas().fillna({"zone": -1}).set_index(["dataset", "zone"]).sort_index()
    assert list(got.index) == list(want.sort_index().index)
    assert list(got.n_footprints) == list(want.sort_index().n)
    assert got.area_total_m2.tolist() == pytest.approx(want.sort_index().a.tolist(), rel=1e-9)
    docs = X.load_prepared_lines(spark, d).toPandas()
    s = X.prepared_load_summary(spark, d).first()
    assert s.loaded == int(docs.ok.sum()) and s.errors == int((~docs.ok).sum())
    assert s.loaded + s.errors == len(lines)
