"""Well-known binary (WKB), the geometry format of GeoParquet files.

Spark has no functions for binary numbers, so these two run in Python on Arrow
batches: coordinates move as whole arrays, never one by one.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructType

SHAPE = StructType().add("type", StringType()).add("mp", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType())))))
TYPES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon", 7: "GeometryCollection"}
POLYGON, MULTIPOLYGON = 3, 6
# Marks of the extended form: heights, measures, and a reference system number.
HAS_Z, HAS_M, HAS_SRID = 0x80000000, 0x40000000, 0x20000000


def _header(data: bytes, at: int) -> tuple[int, int, str, int]:
    """Type, numbers per position, byte order, and where the content starts."""
    order = "<" if data[at] else ">"
    (code,) = struct.unpack_from(f"{order}I", data, at + 1)
    at += 9 if code & HAS_SRID else 5
    extra, kind = divmod(code & 0x1FFFFFFF, 1000)
    width = 2 + (1, 1, 1, 2)[extra] * (extra > 0) + bool(code & HAS_Z) + bool(code & HAS_M)
    return kind, width, order, at


def _rings(data: bytes, at: int, width: int, order: str) -> tuple[list[np.ndarray], int]:
    (n,) = struct.unpack_from(f"{order}I", data, at)
    rings, at = [], at + 4
    for _ in range(n):
        (size,) = struct.unpack_from(f"{order}I", data, at)
        rings.append(np.frombuffer(data, f"{order}f8", size * width, at + 4).reshape(size, width)[:, :2])
        at += 4 + 8 * width * size
    return rings, at


def polygons(data: bytes) -> tuple[str, list[list[np.ndarray]] | None]:
    """The type of a WKB geometry, and its parts as lists of rings if it is a (multi)polygon."""
    kind, width, order, at = _header(data, 0)
    if kind == POLYGON:
        return TYPES[kind], [_rings(data, at, width, order)[0]]
    if kind != MULTIPOLYGON:
        return TYPES[kind], None
    (n,) = struct.unpack_from(f"{order}I", data, at)
    parts, at = [], at + 4
    for _ in range(n):
        _, width, order, at = _header(data, at)
        rings, at = _rings(data, at, width, order)
        parts.append(rings)
    return TYPES[kind], parts


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.cumsum([0, *sizes], dtype=np.int32)


@F.arrow_udf(SHAPE)
def from_wkb(column: pa.Array) -> pa.Array:
    """WKB -> ``struct<type, mp>`` with ``mp`` as in ``tejado.functions.geometry``.

    Byte orders may be mixed; heights and measures are dropped. ``mp`` is null for other
    types than Polygon and MultiPolygon, and both are null for null or damaged data.
    """
    kinds, found = [], []
    for data in column.to_pylist():
        try:
            kind, parts = polygons(data) if data else (None, None)
        except (struct.error, ValueError, KeyError, IndexError):
            kind, parts = None, None
        kinds.append(kind)
        found.append(parts)
    parts = [part for held in found for part in held or ()]
    rings = [ring for part in parts for ring in part]
    flat = np.concatenate([np.empty((0, 2)), *rings]).astype(float)
    array = pa.ListArray.from_arrays(np.arange(0, 2 * len(flat) + 1, 2, dtype=np.int32), flat.ravel())
    array = pa.ListArray.from_arrays(_offsets([len(ring) for ring in rings]), array)
    array = pa.ListArray.from_arrays(_offsets([len(part) for part in parts]), array)
    unknown = np.array([*(held is None for held in found), False])
    array = pa.ListArray.from_arrays(pa.array(_offsets([len(held or ()) for held in found]), mask=unknown), array)
    return pa.StructArray.from_arrays([pa.array(kinds, pa.string()), array], ["type", "mp"])


@F.arrow_udf(BinaryType())
def to_wkb(kinds: pa.Array, column: pa.Array) -> pa.Array:
    """``(type, mp)`` -> little-endian WKB; null unless the type is Polygon or MultiPolygon.

    The rings are written as they are, open ones too."""
    parts = column.flatten()
    rings = parts.flatten()
    points = rings.flatten()
    flat = points.flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()
    sizes, at, written = iter(rings.value_lengths().to_pylist()), 0, []
    for n in parts.value_lengths().to_pylist():
        pieces = [struct.pack("<BII", 1, POLYGON, n)]
        for _ in range(n):
            size = next(sizes)
            pieces += [struct.pack("<I", size), flat[at : at + 16 * size]]
            at += 16 * size
        written.append(b"".join(pieces))
    found, part = [], 0
    for kind, n in zip(kinds.to_pylist(), column.value_lengths().fill_null(-1).to_pylist()):
        held = written[part : part + max(n, 0)]
        part += max(n, 0)
        whole = struct.pack("<BII", 1, MULTIPOLYGON, max(n, 0)) + b"".join(held)
        found.append(None if n < 0 else held[0] if kind == "Polygon" and n == 1 else whole if kind == "MultiPolygon" else None)
    return pa.array(found, pa.binary())
