"""Binary geometry, GeoParquet folders, and FeatureCollection documents read in ranges."""

import json
import math
import random
import struct
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tejado.functions.wkb import from_wkb, to_wkb
from tejado.plans.exports import write_feature_collection
from tejado.plans.imports import footprint_layer, measured_layer
from tejado.sources.feature_documents import read_feature_documents
from tejado.sources.geoparquet import geoparquet_files, read_geoparquet, write_geoparquet

SQUARE = [[-75.0, 6.9], [-74.9, 6.9], [-74.9, 7.0], [-75.0, 7.0], [-75.0, 6.9]]
HOLE = [[-74.97, 6.92], [-74.95, 6.92], [-74.95, 6.95]]
SHAPES = [
    ("Polygon", [[SQUARE]]), ("Polygon", [[SQUARE, HOLE]]), ("MultiPolygon", [[SQUARE]]), ("MultiPolygon", [[SQUARE, HOLE], [HOLE]]),
    ("MultiPolygon", []), ("Polygon", [[]]), ("Polygon", [[[]]]), ("Polygon", None), (None, None), ("Polygon", [[[[0.1, 1 / 3]]]]),
]
SHAPE = "geom_type string, mp array<array<array<array<double>>>>"


def test_binary_geometry_round_trip(spark):
    rows = [(k, *shape) for k, shape in enumerate(SHAPES)]
    table = spark.createDataFrame(rows, f"id int, {SHAPE}").repartition(3)
    back = table.select("id", from_wkb(to_wkb("geom_type", "mp")).alias("g")).select("id", "g.*").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(k, None if mp is None else kind, mp) for k, kind, mp in rows]


def test_binary_geometry_of_other_writers(spark):
    ring = struct.pack(">I", 2) + struct.pack(">6d", 1, 2, 9, 3, 4, 9)
    blobs = [
        struct.pack(">BII", 0, 1003, 1) + ring,  # heights, standard form
        struct.pack(">BIII", 0, 0xA0000003, 4326, 1) + ring,  # heights and a reference system, extended form
        struct.pack("<BIdd", 1, 1, 5, 6), b"\x01\x03", b"", None, struct.pack("<BI", 1, 99),
    ]
    table = spark.createDataFrame(list(enumerate(blobs)), "id int, data binary")
    found = [tuple(r.g) for r in table.select("id", from_wkb("data").alias("g")).orderBy("id").collect()]
    flat = ("Polygon", [[[[1.0, 2.0], [3.0, 4.0]]]])
    assert found == [flat, flat, ("Point", None), (None, None), (None, None), (None, None), (None, None)]


def test_geoparquet_has_a_footer_and_skips_damaged_files(spark, tmp_path):
    layer = spark.createDataFrame([(k, *shape) for k, shape in enumerate(SHAPES)], f"id int, {SHAPE}").repartition(4)
    folder = str(tmp_path / "layer")
    write_geoparquet(layer, folder)
    files = sorted((tmp_path / "layer").glob("*.parquet"))
    footer = json.loads(pq.read_metadata(files[0]).metadata[b"geo"])
    assert footer["columns"][footer["primary_column"]]["encoding"] == "WKB" and not list((tmp_path / "layer").glob("_*"))
    # a made-up file that is no Parquet
    (tmp_path / "layer" / "broken.parquet").write_bytes(b"PAR1 not a table")
    assert sorted(r.id for r in read_geoparquet(spark, folder).collect()) == list(range(len(SHAPES)))
    report = geoparquet_files(spark, folder).collect()
    assert len(report) == len(files) + 1 and [r.path.rsplit("/", 1)[1] for r in report if r.problem] == ["broken.parquet"]


def made_up_features(n, seed=1):
    """Features whose texts hold everything that looks like the structure of a document."""
    r = random.Random(seed)
    odd = ['"', "\\", '\\"', "{", "}", "[", "]", ",", '{"type":"Feature"}', "é", "🙂", "\n", "\\\\", "x" * 50]
    for k in range(n):
        text = "".join(r.choice(odd) for _ in range(r.randint(0, 12)))
        yield {"type": "Feature", "properties": {"id": k, text: text, "more": [{"a": [text]}]}, "geometry": r.choice([None, {"type": "Polygon", "coordinates": [SQUARE]}])}


@pytest.mark.parametrize("range_bytes", [7, 64, 1000, 1 << 20])
def test_every_feature_of_a_document_is_read_once(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr("tejado.sources.feature_documents.TAIL_BYTES", 50)
    features = list(made_up_features({7: 2, 64: 12}.get(range_bytes, 80)))
    document = {"type": "FeatureCollection", "crs": {"properties": {"name": "x"}}, "links": [{"href": "y"}], "features": features, "bbox": [1, 2]}
    for name, style in (("flat", {"separators": (",", ":")}), ("indented", {"indent": 2, "ensure_ascii": False})):
        (tmp_path / name).write_text(json.dumps(document, **style), encoding="utf-8")
        found = read_feature_documents(spark, str(tmp_path / name), range_bytes=range_bytes).orderBy("place").collect()
        assert [json.loads(r.line) for r in found] == features
    (tmp_path / "empty").write_text('{"type":"FeatureCollection","features":[]}')
    assert read_feature_documents(spark, str(tmp_path / "empty"), range_bytes=range_bytes).count() == 0


def test_both_deliveries_become_one_layer_with_equal_areas(spark, tmp_path):
    shapes = [(k, "Polygon", [[SQUARE[:-1] + [[-75.0 - k / 100, 6.95], SQUARE[0]]]]) for k in range(20)]
    parts = spark.createDataFrame([(k, "A", 0.5, *shape) for k, *shape in shapes], f"line_id long, dataset string, confidence double, {SHAPE}")
    write_geoparquet(parts, str(tmp_path / "parts"))
    texts = [
        (100 + k, json.dumps({"type": "Feature", "properties": {"line_id": 100 + k, "dataset": "B", "confidence": "high"}, "geometry": {"type": kind, "coordinates": mp[0]}}))
        for k, kind, mp in shapes
    ] + [(999, '{"type":"Feature","properties":{"line_id":999,"dataset":"B","confidence":1},"geometry":null}')]
    write_feature_collection(spark.createDataFrame(texts, "id long, line string"), str(tmp_path / "document"), "id")
    (written,) = (tmp_path / "document").glob("*.txt")
    assert len(json.loads(written.read_text())["features"]) == 21
    found = {r.line_id: r for r in measured_layer(footprint_layer(spark, str(tmp_path / "parts"), str(tmp_path / "document"))).collect()}
    assert len(found) == 41 and found[999][1:] == ("B", None, None, 0.0, 1.0)
    for k, *_ in shapes:
        one, two = found[k], found[100 + k]
        assert one.area_m2 == two.area_m2 > 0 and one.n_vertices == two.n_vertices == 6 and (one.confidence, two.confidence) == (0.5, None)


def test_area_of_a_long_outline_takes_time_in_proportion(spark):
    n = 10_000
    ring = [[-75 + math.cos(2 * math.pi * k / n) / 100, math.sin(2 * math.pi * k / n) / 100] for k in range(n)]
    layer = spark.createDataFrame([(1, "A", 0.5, "Polygon", [[[*ring, ring[0]]]])], f"line_id long, source string, confidence double, {SHAPE}")
    began = time.monotonic()
    found = measured_layer(layer).first()
    assert found.n_vertices == n + 1 and found.area_m2 == pytest.approx(math.pi * 1113.2 * 1105.7, rel=0.01)
    assert time.monotonic() - began < 20
