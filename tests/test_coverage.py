"""Tiles needed by municipalities, against a plain test of every polygon with every tile."""

import os

import duckdb
import pytest

from tejado.plans import coverage, municipalities

ITEM = "item_id string, collection string, bbox array<double>"


def crosses(p, q, a, b):
    turn = lambda o, u, v: (u[0] - o[0]) * (v[1] - o[1]) - (u[1] - o[1]) * (v[0] - o[0])
    on = lambda o, u, v: turn(o, u, v) == 0 and min(o[0], u[0]) <= v[0] <= max(o[0], u[0]) and min(o[1], u[1]) <= v[1] <= max(o[1], u[1])
    return turn(p, q, a) * turn(p, q, b) < 0 and turn(a, b, p) * turn(a, b, q) < 0 or on(p, q, a) or on(p, q, b) or on(a, b, p) or on(a, b, q)


def shares_a_point(parts, box):
    x0, y0, x1, y1 = box
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    for rings in parts:
        edges = [(p, q) for ring in rings for p, q in zip(ring, ring[1:])]
        near = [(p, q) for p, q in edges if max(p[0], q[0]) >= x0 and min(p[0], q[0]) <= x1 and max(p[1], q[1]) >= y0 and min(p[1], q[1]) <= y1]
        if any(x0 <= p[0] <= x1 and y0 <= p[1] <= y1 for p, _ in near):
            return True
        if any(crosses(p, q, a, b) for p, q in near for a, b in zip(corners, corners[1:] + corners[:1])):
            return True
        odd = sum((p[1] > y0) != (q[1] > y0) and x0 < (q[0] - p[0]) * (y0 - p[1]) / (q[1] - p[1]) + p[0] for p, q in edges) % 2
        if odd:
            return True
    return False


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coverage_equals_brute_force(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    layer = {}
    for r in municipalities.municipalities(spark, folder).collect():
        layer[r.codigo_dane] = r.mp
    items = duckdb.sql(f"SELECT item_id, collection, bbox FROM '{folder}/tile_items.parquet'").fetchall()
    fetched = {i for i, in duckdb.sql(f"SELECT item_id FROM '{folder}/tile_manifest.parquet'").fetchall()}
    boxes = {tuple(box) for *_, box in items}
    expected = {}
    for code, parts in layer.items():
        touched = {box for box in boxes if shares_a_point(parts, box)}
        for collection in {c for _, c, _ in items}:
            needed = [i for i, c, box in items if c == collection and tuple(box) in touched]
            missing = sorted((i for i in needed if i not in fetched), key=str.encode)
            expected[code, collection] = (len(needed), len(needed) - len(missing), missing, bool(needed) and not missing)
    found = coverage.municipality_tile_coverage(spark, folder).collect()
    assert {(r.codigo_dane, r.collection): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert sum(r.n_tiles for r in found) > 0


def test_touching_holes_and_enclosing_tiles(spark):
    # a made-up municipality of 10 x 10 degrees with a hole in its middle
    ring = lambda a, b: [[a, a], [b, a], [b, b], [a, b], [a, a]]
    layer = spark.createDataFrame([("1", [[ring(0.0, 10.0), ring(4.0, 6.0)]])], "codigo_dane string, mp array<array<array<array<double>>>>")
    tiles = {
        "inside": [1, 1, 2, 2], "in the hole": [4.5, 4.5, 5.5, 5.5], "fills the hole": [4, 4, 6, 6], "touches a corner": [10, 10, 11, 11],
        "apart": [10.5, 0, 11, 1], "around all": [-5, -5, 15, 15], "cuts a corner": [9.5, -0.5, 10.5, 0.5], "touches a side": [-1, 2, 0, 3],
    }
    items = spark.createDataFrame([(k, "c", [float(v) for v in box]) for k, box in tiles.items()], ITEM)
    (row,) = coverage.tile_coverage(layer, items, items.where("item_id = 'inside'")).collect()
    assert row.missing == sorted(tiles.keys() - {"inside", "in the hole", "apart"}) and (row.n_tiles, row.n_fetched) == (6, 1)
