"""Plain-Python statements of the per-line footprint semantics, used as a
brute-force check of the Spark queries. Nothing here is shared with the
library: parsing uses ``json``, geometry uses ``math`` on Python floats."""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

BOX = (-79.1, -4.3, -66.8, 13.5)
A = 6378137.0
FL = 1 / 298.257223563
K0 = 0.9996
R_MERCATOR = 6378137.0


def load(line):
    """The parsed JSON object, or None when the line is not a JSON object."""
    try:
        d = json.loads(line)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ring_ok(r):
    return isinstance(r, list) and all(isinstance(p, list) and len(p) == 2 and all(_num(c) for c in p) for p in r)


def parts_of(geom):
    """List of parts (list of rings of [x, y]) of a usable Polygon/MultiPolygon, else None."""
    if not isinstance(geom, dict):
        return None
    t, c = geom.get("type"), geom.get("coordinates")
    if t == "Polygon" and isinstance(c, list) and all(_ring_ok(r) for r in c):
        return [c]
    if t == "MultiPolygon" and isinstance(c, list) and all(isinstance(p, list) and all(_ring_ok(r) for r in p) for p in c):
        return c
    return None


def describe(line):
    d = load(line)
    if d is None:
        return (False, None, None, None, None, False)
    geom = d.get("geometry")
    gtype = geom.get("type") if isinstance(geom, dict) else None
    if gtype is not None and not isinstance(gtype, str):
        gtype = json.dumps(gtype)
    parts = parts_of(geom)
    if parts is None:
        return (True, gtype, None, None, None, isinstance(d.get("properties"), dict))
    return (
        True, gtype, len(parts), sum(len(p) for p in parts), sum(len(r) for p in parts for r in p),
        isinstance(d.get("properties"), dict),
    )


def bounds(parts):
    pts = [q for p in parts for r in p for q in r]
    xs, ys = [q[0] for q in pts], [q[1] for q in pts]
    return (min(xs), min(ys), max(xs), max(ys))


def _ring_moments(ring, x0, y0, f=lambda x, y: (x, y)):
    """Signed area and first moments of a ring (closed implicitly), relative to (x0, y0)."""
    a = mx = my = 0.0
    n = len(ring)
    for i in range(n):
        px, py = f(*ring[i])
        qx, qy = f(*ring[(i + 1) % n])
        px, py, qx, qy = px - x0, py - y0, qx - x0, qy - y0
        c = px * qy - qx * py
        a += c / 2
        mx += (px + qx) * c / 6
        my += (py + qy) * c / 6
    return a, mx, my


def centroid(parts):
    x0, y0 = parts[0][0][0]
    ta = tx = ty = 0.0
    for p in parts:
        for k, r in enumerate(p):
            a, mx, my = _ring_moments(r, x0, y0)
            s = (1.0 if a > 0 else -1.0 if a < 0 else 0.0) * (1.0 if k == 0 else -1.0)
            ta += s * a
            tx += s * mx
            ty += s * my
    if ta == 0:
        pts = {tuple(q) for p in parts if p for q in p[0]}
        return (sum(q[0] for q in pts) / len(pts), sum(q[1] for q in pts) / len(pts))
    return (x0 + tx / ta, y0 + ty / ta)


def _tm(zone):
    n = FL / (2 - FL)
    e = math.sqrt(FL * (2 - FL))
    arect = A / (1 + n) * (1 + n * n / 4 + n**4 / 64)
    alpha = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        61 * n**3 / 240 - 103 * n**4 / 140,
        49561 * n**4 / 161280,
    )
    lon0 = math.radians(6 * zone - 183)

    def f(lon, lat):
        phi, dl = math.radians(lat), math.radians(lon) - lon0
        t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
        xi = math.atan2(t, math.cos(dl))
        eta = math.asinh(math.sin(dl) / math.sqrt(t * t + math.cos(dl) ** 2))
        x = eta + sum(a * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, a in enumerate(alpha, 1))
        y = xi + sum(a * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, a in enumerate(alpha, 1))
        return K0 * arect * x, K0 * arect * y

    return f


def _area(parts, f):
    total = 0.0
    for p in parts:
        for k, r in enumerate(p):
            x0, y0 = f(*r[0])
            a = abs(_ring_moments(r, x0, y0, f)[0])
            total += a if k == 0 else -a
    return total


def utm(parts):
    """(zone, area rounded half away from zero to 2 decimals)."""
    cx, _ = centroid(parts)
    zone = math.floor((cx + 180) / 6) + 1
    a = _area(parts, _tm(zone))
    return zone, float(Decimal(a).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def mercator_area(parts):
    def f(lon, lat):
        return R_MERCATOR * math.radians(lon), R_MERCATOR * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))

    return _area(parts, f)


def _orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (v > 0) - (v < 0)


def _on(a, b, p):
    return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _meet(a, b, c, d):
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return (o1 == 0 and _on(a, b, c)) or (o2 == 0 and _on(a, b, d)) or (o3 == 0 and _on(c, d, a)) or (
        o4 == 0 and _on(c, d, b))


def ring_self_intersects(ring):
    pts = ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring
    m = len(pts)
    edges = [(pts[i], pts[(i + 1) % m]) for i in range(m)]
    for i in range(m):
        for j in range(i + 2, m):
            if i == 0 and j == m - 1:
                continue
            if _meet(*edges[i], *edges[j]):
                return True
    return False


def violations(line, dataset):
    d = load(line)
    if d is None:
        return ["parse_error"]
    out = set()
    geom = d.get("geometry")
    parts = parts_of(geom)
    if geom is None:
        out.add("geometry_required")
    elif parts is None:
        out.add("geometry_type")
    else:
        rings = [r for p in parts for r in p]
        if any(len(r) < 4 or r[0] != r[-1] for r in rings):
            out.add("ring_closed")
        if any(ring_self_intersects(r) for r in rings):
            out.add("self_intersection")
        if any(not (BOX[0] <= q[0] <= BOX[2] and BOX[1] <= q[1] <= BOX[3]) for r in rings for q in r):
            out.add("coordinate_range")
    props = d.get("properties") if isinstance(d.get("properties"), dict) else {}
    src = props.get("source")
    if src is not None and src != dataset:
        out.add("source_enum")
    conf = props.get("confidence")
    if conf is not None:
        try:
            ok = not isinstance(conf, (bool, dict, list)) and 0 <= float(conf) <= 1
        except ValueError:
            ok = False
        if not ok:
            out.add("confidence_range")
    return sorted(out)
