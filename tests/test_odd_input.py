"""Input that is easily misread: small made-up rows with known answers."""

import datetime as dt
import json
import os

import pytest

from tejado.operators import rules as R
from tejado.operators.components import connected_components
from tejado.plans import footprints as FP
from tejado.sources.footprints import parse_lines

LINES = "line_id bigint, dataset string, tile_id string, line_no int, ingested_at timestamp, line string"


@pytest.fixture(autouse=True)
def checkpoints(spark, tmp_path):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path))


def square(x, y, size):
    return [[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]


def feature(x, **properties):
    return json.dumps({"type": "Feature", "geometry": {"type": "Polygon", "coordinates": square(x, 4.0, 0.0001)}, "properties": properties})


def line_rows(spark, lines, days=()):
    start = dt.datetime(2024, 3, 1)
    times = days or range(len(lines))
    rows = [(k, "Google", "t", k, start + dt.timedelta(days=day), line) for k, (line, day) in enumerate(zip(lines, times))]
    return spark.createDataFrame(rows, LINES)


def test_a_code_ends_after_five_digits(spark):
    codes = spark.createDataFrame([("05001",), ("05001\n",), (None,)], "c string")
    assert [r[0] for r in codes.select(R.five_digit_code(codes.c)).collect()] == [True, False, False]


def test_only_whole_json_objects_are_parsed_and_a_null_source_is_a_fault(spark):
    good = feature(-74.0)
    lines = line_rows(spark, [good, good + " more", good.replace('"', "'"), good + "  ", feature(-74.0, source=None)])
    assert [r.parse_ok for r in parse_lines(lines).orderBy("line_id").collect()] == [True, False, False, True, True]
    marked = parse_lines(lines).withColumn("v", R.violations(FP.building_rules())).orderBy("line_id").collect()
    assert marked[0].v == [] and marked[4].v == ["source_enum"]


def test_long_chains_become_one_component(spark):
    chain = spark.range(150).selectExpr("id AS src", "id + 1 AS dst")
    assert {r.component for r in connected_components(spark, chain).collect()} == {0}
