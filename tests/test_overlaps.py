"""Building overlaps, clusters and cross-source matches on a small made-up
building table whose answers are known by construction."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tejado.functions import geometry as G

# Binary fractions keep every coordinate exact, so touching stays touching.
X0, Y0 = -75.0, 7.0
S = 2.0**-10


def square(i, j, di=0.0, dj=0.0, size=1.0):
    x, y = X0 + (i + di) * S, Y0 + (j + dj) * S
    w = size * S
    return [[x, y], [x + w, y], [x + w, y + w], [x, y + w], [x, y]]


def poly(*rings):
    return {"type": "Polygon", "coordinates": json.dumps(list(rings))}


# made-up buildings: (doc_id, source, geometry dict or None)
DOCS = [
    ("a1", "Microsoft", poly(square(0, 0))),
    ("a2", "Google", poly(square(0, 0, di=0.25))),  # IoU with a1 = 0.75 / 1.25 = 0.6
    ("a3", "Google", poly(square(0, 0, di=0.125))),  # IoU with a1 = 0.875 / 1.125
    ("b1", "Microsoft", poly(square(10, 0))),
    ("b2", "Google", poly(square(10, 0, di=0.5))),  # IoU 1/3: below threshold
    ("c1", "Microsoft", poly(square(20, 0))),
    ("c2", "Google", poly(square(21, 0))),  # shares an edge only
    ("d1", "Microsoft", poly(square(30, 0))),
    ("d2", "Microsoft", poly(square(30, 0))),  # repeated load of d1
    ("e1", "Google", poly(square(40, 0))),
    ("e2", "Google", poly(square(40, 0, di=0.75))),
    ("e3", "Google", poly(square(40, 0, di=1.5))),  # chain e1-e2-e3, e1 and e3 apart
    ("f1", "Microsoft", poly(square(50, 0, size=4), square(51, 1, size=2)[::-1])),  # square with a hole
    ("f2", "Google", poly(square(51.5, 1.5))),  # inside the hole
    ("f3", "Google", poly(square(50.5, 0.25, size=0.5))),  # inside the ring's solid part
    ("g1", "Microsoft", {"type": "MultiPolygon", "coordinates": json.dumps([[square(60, 0)], [square(70, 0)]])}),
    ("g3", "Google", {"type": "MultiPolygon", "coordinates": json.dumps([square(80, 0)])}),  # wrong depth: unusable
    ("g2", "Google", poly(square(70, 0, dj=0.5))),  # overlaps the second part of g1
    ("h1", "Google", None),  # no geometry
]


@pytest.fixture(scope="module")
def docs_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("docs")
    t = dt.datetime(2025, 1, 1)
    rows = [
        (doc, "", "", "", None if g is None else (g["type"], g["coordinates"]), 1.0, src, (t, 0.9))
        for doc, src, g in DOCS
    ]
    schema = (
        "doc_id string, municipality_code string, municipality_name string, department string, "
        "geometry struct<type:string, coordinates:string>, area_m2 double, source string, "
        "metadata struct<fecha_carga:timestamp, confidence:double>"
    )
    spark.createDataFrame(rows, schema).write.parquet(str(d / "building_docs.parquet"))
    return str(d)


@pytest.mark.parametrize(
    "a,b,want",
    [
        (square(0, 0), square(0, 0, di=0.5), 0.5),
        (square(0, 0), square(0, 0), 1.0),
        (square(0, 0), square(1, 0), 0.0),
        (square(0, 0), square(0, 0, di=0.25, dj=0.25, size=0.5), 0.25),
        (square(0, 0, size=2), square(1, 1, size=2), 1.0),
        (square(0, 0), square(5, 5), 0.0),
    ],
)
def test_intersection_area_of_squares(spark, a, b, want):
    df = spark.createDataFrame([(json.dumps([a]), json.dumps([b]))], "a string, b string")
    ea = G.mp_edges(G.repair_multipolygon(F.array(F.from_json("a", G.POLYGON_TYPE))))
    eb = G.mp_edges(G.repair_multipolygon(F.array(F.from_json("b", G.POLYGON_TYPE))))
    got = df.select(G.intersection_area(ea, eb).alias("i")).first().i
    assert got == pytest.approx(want * S * S, rel=1e-9, abs=1e-18)
