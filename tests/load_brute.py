"""Plain-Python expectation of the footprint load, shared by the brute-force tests."""

import json
import os

from tejado.plans import municipalities as M

from . import brute


def _inside_part(x, y, part):
    """Strictly inside one polygon part (holes respected, boundary outside)."""
    odd = False
    for ring in part:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                odd = not odd
    return odd


def expected_load(spark, d):
    """(assignment per usable line, expected building rows, lines processed, lines parsed)."""
    munis = []
    for r in M.municipality_load(spark, d).collect():
        c = json.loads(r.coordinates)
        parts = [c] if r.geom_type == "Polygon" else c
        munis.append((r.codigo_dane, r.nombre, r.departamento, parts, brute.bounds(parts)))
    munis.sort(key=lambda m: m[0])
    lines = spark.read.parquet(os.path.join(d, "footprint_lines.parquet")).select("line_id", "dataset", "line").collect()
    assign, rows = {}, {}
    for r in lines:
        doc = brute.load(r.line)
        parts = brute.parts_of(doc.get("geometry")) if doc is not None else None
        match = None
        if parts is not None:
            cx, cy = brute.centroid(parts)
            for code, name, dept, mparts, (x0, y0, x1, y1) in munis:
                if x0 <= cx <= x1 and y0 <= cy <= y1 and any(_inside_part(cx, cy, p) for p in mparts):
                    match = (code, name, dept)
                    break
            assign[r.line_id] = match
        if not brute.violations(r.line, r.dataset):
            props = doc.get("properties") if isinstance(doc.get("properties"), dict) else {}
            own = tuple("" if props.get(k) is None else props.get(k)
                        for k in ("municipality_code", "municipality_name", "department"))
            conf = props.get("confidence")
            rows[r.line_id] = (
                r.dataset, match or own, brute.utm(parts)[1],
                None if conf is None else float(conf), brute.centroid(parts), doc["geometry"]["type"],
            )
    return assign, rows, len(lines), sum(brute.load(r.line) is not None for r in lines)
