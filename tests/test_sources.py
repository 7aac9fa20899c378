"""File sources: FeatureCollection documents, GeoJSON-lines folders and
Parquet parts, on small files the tests write, with exact round trips."""

import json

from pyspark.sql import functions as F

from tejado.plans.exports import feature_line, write_lines
from tejado.sources.footprints import parse_lines
from tejado.sources.geojson import read_feature_collection, read_feature_lines, read_parquet_parts

SQUARE = [[[-75.0, 6.9], [-74.9, 6.9], [-74.9, 7.0], [-75.0, 7.0], [-75.0, 6.9]]]

# made-up municipality features: accents, a number, a JSON null, no geometry, a MultiPolygon
FEATURES = [
    {"type": "Feature", "properties": {"mpio_cdpmp": "05001", "mpio_cnmbr": "Medellín", "mpio_narea": 374.8},
     "geometry": {"type": "Polygon", "coordinates": SQUARE}},
    {"type": "Feature", "properties": {"codigo_dane": "27001", "NOMBRE_MPIO": "Quibdó", "mpio_narea": None},
     "geometry": None},
    {"type": "Feature", "geometry": {"type": "MultiPolygon", "coordinates": [SQUARE]}},
]


def test_feature_collection_to_lines_round_trip(spark, tmp_path):
    src = tmp_path / "municipios.geojson"
    src.write_text(json.dumps({"type": "FeatureCollection", "features": FEATURES}, ensure_ascii=False, indent=2))
    f = read_feature_collection(spark, str(src)).orderBy("feature_no")
    rows = f.collect()
    assert [r.feature_no for r in rows] == [1, 2, 3]
    assert rows[0].properties == {"mpio_cdpmp": "05001", "mpio_cnmbr": "Medellín", "mpio_narea": "374.8"}
    assert rows[1].properties == {"codigo_dane": "27001", "NOMBRE_MPIO": "Quibdó", "mpio_narea": None}
    assert rows[1].geometry is None
    assert rows[2].properties == {}
    assert json.loads(rows[2].geometry.coordinates) == [SQUARE]

    out = str(tmp_path / "lines")
    write_lines(f.select(feature_line(F.col("geometry"), F.col("properties")).alias("line")), out)
    back = read_feature_lines(spark, out).collect()
    assert len(back) == 3
    assert any("Quibdó" in r.line for r in back)  # non-ASCII written as is
    parsed = sorted((json.loads(r.line) for r in back), key=lambda d: json.dumps(d["properties"], sort_keys=True))
    want = [{"geometry": x.get("geometry"), "properties": {k: (None if v is None else str(v)) for k, v in x.get("properties", {}).items()}}
            for x in FEATURES]
    want = sorted(want, key=lambda d: json.dumps(d["properties"], sort_keys=True))
    assert parsed == want


def test_feature_lines_keep_unparsable_lines(spark, tmp_path):
    d = tmp_path / "fl"
    d.mkdir()
    good = json.dumps({"type": "Feature", "properties": {"confidence": 0.8}, "geometry": {"type": "Polygon", "coordinates": SQUARE}})
    # made-up broken lines: truncated text and a bare array
    (d / "part-0.geojsonl").write_text(good + "\n{bad json\n\n[1,2]\n")
    lines = read_feature_lines(spark, str(d))
    p = parse_lines(lines).select("line", "parse_ok", F.col("mp").isNotNull().alias("usable")).collect()
    assert len(p) == 3
    assert sorted((r.parse_ok, r.usable) for r in p) == [(False, False), (False, False), (True, True)]


def test_parquet_parts_merge_columns_and_skip_unreadable(spark, tmp_path):
    a = str(tmp_path / "a.parquet")
    b = str(tmp_path / "b.parquet")
    spark.createDataFrame([(1, "x")], "id long, name string").write.parquet(a)
    spark.createDataFrame([(2, 0.5)], "id long, confidence double").write.parquet(b)
    bad = tmp_path / "c.parquet"
    bad.mkdir()
    (bad / "part-0.parquet").write_bytes(b"made-up bytes, not a parquet file")
    df = read_parquet_parts(spark, a, b, str(bad))
    got = sorted(tuple(r) for r in df.select("id", "name", "confidence").collect())
    assert got == [(1, "x", None), (2, None, 0.5)]


def test_a_line_with_more_than_one_value_is_no_feature(spark):
    feature = {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": SQUARE}, "properties": {"area": 1}}
    line, braces = json.dumps(feature), json.dumps(feature | {"properties": {"note": "}{"}})
    bare = json.dumps(feature | {"properties": None})
    whole = [line, braces, bare, f" {line}\t"]
    broken = [line + line, f"{line},{line}", line + "}", f"{line} {{}}", f"{line} x }}", bare + "{}", f"{bare}}}", f"{bare} x }}", line[:-1]]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(whole + broken)], "id int, line string")
    got = [r.parse_ok for r in parse_lines(rows).orderBy("id").collect()]
    assert got == [True] * len(whole) + [False] * len(broken)
