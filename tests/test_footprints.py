"""Quarantine rules and building rows on small made-up footprint lines."""

import datetime as dt

from pyspark.sql import functions as F

from tejado.operators import rules as R
from tejado.plans import footprints as FP
from tejado.sources.footprints import parse_lines

SQ = "[[[-75.0801,6.9099],[-75.0799,6.9099],[-75.0799,6.9101],[-75.0801,6.9101],[-75.0801,6.9099]]]"


def feature(geom, props):
    return '{"type":"Feature","geometry":%s,"properties":%s}' % (geom, props)


# made-up lines covering each rule once, plus clean ones
LINES = [
    (1, "Microsoft", feature('{"type":"Polygon","coordinates":%s}' % SQ, '{"source":"Microsoft","confidence":0.8}')),
    (2, "Microsoft", "{bad json"),
    (3, "Google", feature("null", '{"confidence":0.9}')),
    (4, "Google", feature('{"type":"Point","coordinates":[1,2]}', "{}")),
    (5, "Microsoft", feature('{"type":"Polygon","coordinates":[[[-75,6.9],[-74.9,6.9],[-74.9,7.0],[-75,7.0]]]}', "{}")),
    (6, "Microsoft", feature('{"type":"Polygon","coordinates":[[[-75,6.9],[-74.9,7.0],[-74.9,6.9],[-75,7.0],[-75,6.9]]]}', "{}")),
    (7, "Microsoft", feature('{"type":"Polygon","coordinates":[[[25,6.9],[25.1,6.9],[25.1,7.0],[25,7.0],[25,6.9]]]}', "{}")),
    (8, "Microsoft", feature('{"type":"Polygon","coordinates":%s}' % SQ, '{"source":"Bing"}')),
    (9, "Google", feature('{"type":"Polygon","coordinates":%s}' % SQ, '{"confidence":1.5}')),
    (10, "Google", feature('{"type":"Polygon","coordinates":%s}' % SQ, '{"confidence":null}')),
    (11, "Google", feature('{"type":"MultiPolygon","coordinates":[%s]}' % SQ, '{"confidence":"x"}')),
    (12, "Microsoft", '[1,2,3]'),
    (13, "Google", '{"type":"Feature","geometry":{"type":"Polygon","coordinates":%s}}' % SQ),
]


def lines_df(spark):
    rows = [(i, d, "t1", i, dt.datetime(2025, 1, 1), line) for i, d, line in LINES]
    return spark.createDataFrame(rows, "line_id long, dataset string, tile_id string, line_no int, ingested_at timestamp, line string")


def test_quarantine_rules(spark):
    c = parse_lines(lines_df(spark)).withColumn("violations", R.violations(FP.building_rules()))
    got = {r.line_id: r.violations for r in c.select("line_id", "violations").collect()}
    assert got == {
        1: [], 2: ["parse_error"], 3: ["geometry_required"], 4: ["geometry_type"], 5: ["ring_closed"],
        6: ["self_intersection"], 7: ["coordinate_range"], 8: ["source_enum"], 9: ["confidence_range"],
        10: [], 11: ["confidence_range"], 12: ["parse_error"], 13: [],
    }


def test_parse_description(spark):
    p = parse_lines(lines_df(spark))
    got = {r.line_id: (r.parse_ok, r.geom_type, r.mp is not None, r.props is not None) for r in p.collect()}
    assert got[1] == (True, "Polygon", True, True)
    assert got[2] == (False, None, False, False)
    assert got[3] == (True, None, False, True)
    assert got[4] == (True, "Point", False, True)
    assert got[11] == (True, "MultiPolygon", True, True)
    assert got[13] == (True, "Polygon", True, False)


def test_building_rows_keep_own_properties_without_match(spark):
    munis = spark.createDataFrame(
        [("05001", "Uno", "Dep", "Polygon", "[[[-80,0],[-60,0],[-60,5],[-80,5],[-80,0]]]")],
        "codigo_dane string, nombre string, departamento string, t string, c string",
    )
    from tejado.functions import geometry as G

    munis = munis.withColumn("mp", G.parse_multipolygon(F.col("t"), F.col("c")))
    c = parse_lines(lines_df(spark)).withColumn("violations", R.violations(FP.building_rules()))
    rows = {r.building_id: r for r in FP.building_rows(FP.assess(c, munis), F.lit("2025-02-01 00:00:00")).collect()}
    assert set(rows) == {1, 10, 13}
    # centroid at lat 6.91 lies outside the made-up municipality (lat 0..5): own properties, '' defaults
    assert rows[1].municipality_code == "" and rows[1].department == ""
    assert rows[1].area_m2 == 488.49
    assert rows[10].confidence is None
    assert rows[1].confidence == 0.8
