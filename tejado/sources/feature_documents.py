"""Read one large GeoJSON FeatureCollection document with many tasks.

A document can't be split at line ends: it may have none, and a text value may hold
any character. Whether a place lies inside a text and how deep it is nested depends on
everything before it. So each range of bytes is first summed up for both cases, that it
starts inside a text and that it starts outside; running totals of these sums then give
the true state at the start of every range, and each task cuts out the features that
begin in its ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.sources.stores import open_store

RANGE_BYTES = 8 << 20
# Bytes read at once to find the end of a feature that crosses the end of its range.
TAIL_BYTES = 1 << 20
QUOTE, BACKSLASH = ord('"'), ord("\\")
# Features stand in an array of the document, two brackets deep.
DEPTH = 2


def _escapes_before(file: BinaryIO, start: int) -> int:
    """How many backslashes stand directly before a place."""
    found = 0
    while found < start:
        size = min(64, start - found)
        file.seek(start - found - size)
        run = _trailing_backslashes(file.read(size), size)
        found += run
        if run < size:
            break
    return found


def _trailing_backslashes(data: bytes, end: int) -> int:
    run = 0
    while run < end and data[end - run - 1] == BACKSLASH:
        run += 1
    return run


def _marks(data: bytes, escapes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the quotes that open or close a text; places of brackets and their step in depth.

    ``escapes`` backslashes stand before the data."""
    codes = np.frombuffer(data, np.uint8)
    quotes = np.flatnonzero(codes == QUOTE)
    escaped = []
    for k in np.flatnonzero((codes[quotes - 1] == BACKSLASH) | (quotes == 0)).tolist():
        run = _trailing_backslashes(data, int(quotes[k]))
        if (run + escapes * (run == quotes[k])) % 2:
            escaped.append(k)
    # the codes of [ and { differ by one bit, and so do those of ] and }
    folded = codes | 32
    places = np.flatnonzero((folded == ord("{")) | (folded == ord("}")))
    return np.delete(quotes, escaped), places, np.where(folded[places] == ord("{"), 1, -1)


def _features(file: BinaryIO, start: int, end: int, inside: int, depth: int) -> Iterator[tuple[int, bytes]]:
    """``(place, text)`` of each element of the document's arrays that begins in a range.

    ``inside`` and ``depth`` tell the state at its start. The last element is read to its
    end, however far that is.
    """
    escapes, at, size = _escapes_before(file, start), start, end - start
    opened, held = None, []
    file.seek(start)
    while data := file.read(size):
        quotes, places, steps = _marks(data, escapes)
        outside = (np.searchsorted(quotes, places) + inside) % 2 == 0
        places, steps = places[outside], steps[outside]
        depths = depth + np.cumsum(steps)
        begins = places[(steps > 0) & (depths == DEPTH + 1)].tolist()
        ends = places[(steps < 0) & (depths == DEPTH)].tolist()
        if depth > DEPTH and ends:
            last = ends.pop(0)
            if opened is not None:
                yield opened, b"".join(held) + data[: last + 1]
                opened = None
        elif opened is not None:
            held.append(data)
        if at == start:
            yield from ((at + first, data[first : last + 1]) for first, last in zip(begins, ends))
            if len(begins) > len(ends):
                opened, held = at + begins[-1], [data[begins[-1] :]]
        if opened is None:
            return
        run = _trailing_backslashes(data, len(data))
        escapes = run + escapes * (run == len(data))
        inside, depth = (inside + len(quotes)) % 2, int(depths[-1]) if len(depths) else depth
        at, size = at + len(data), TAIL_BYTES


def read_feature_documents(spark: SparkSession, *paths: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(source_file, place, line)``: the features of FeatureCollection documents of any size.

    ``line`` is the text of a feature as it stands in the document (UTF-8), for
    ``tejado.sources.footprints.parse_lines``; ``place`` is its first byte, so features keep
    an order. Elements of other arrays of the document, such as links, are left out unless
    they are features too.
    """
    files = spark.read.format("binaryFile").load(list(paths)).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = files.select("path", starts, "length").select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    n = max(1, ranges.count())
    ranges = ranges.repartition(n, "path", "start")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    escapes = _escapes_before(file, start)
                    file.seek(start)
                    quotes, places, steps = _marks(file.read(end - start), escapes)
                within = np.searchsorted(quotes, places) % 2 == 1
                sums.append((len(quotes), int(steps[~within].sum()), int(steps[within].sum())))
            table = np.array(sums, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, table)], ["path", "start", "end", "quotes", "outer", "inner"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *state in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    found = list(_features(file, *state))
                lines = [text.decode(errors="replace") for _, text in found]
                yield pa.RecordBatch.from_pydict(
                    {"source_file": pa.array([path] * len(found), pa.string()), "place": pa.array([at for at, _ in found], pa.int64()), "line": pa.array(lines, pa.string())}
                )

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.mapInArrow(sum_up, "path string, start long, end long, quotes long, outer long, inner long")
    known = summed.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    step = F.when(F.col("inside") == 1, F.col("inner")).otherwise(F.col("outer"))
    known = known.withColumn("step", step).withColumn("depth", F.coalesce(F.sum("step").over(earlier), F.lit(0)))
    spread = known.select("path", "start", "end", "inside", "depth").repartition(n, "path", "start")
    found = spread.mapInArrow(cut, "source_file string, place long, line string")
    return found.where(F.get_json_object("line", "$.type") == "Feature")
