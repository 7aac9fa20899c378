"""GeoParquet files: Parquet with WKB geometry and a description of it in the footer."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tejado.functions.wkb import from_wkb, to_wkb
from tejado.sources.stores import open_store

FORMAT = "geoparquet-files"
GEOMETRY = "geometry"
FOOTER = {
    "version": "1.1.0",
    "primary_column": GEOMETRY,
    "columns": {GEOMETRY: {"encoding": "WKB", "geometry_types": ["Polygon", "MultiPolygon"], "edges": "planar"}},
}


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class GeoParquetWriter(DataSourceArrowWriter):
    """One file for each task. Files get names that readers see only after all tasks are done."""

    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = open_store(self.folder)
        schema = to_arrow_schema(self.schema).with_metadata({"geo": json.dumps(FOOTER)})
        name, file = f"part-{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if file is None:
                store.create_dir(root, recursive=True)
                file = pq.ParquetWriter(f"{root}/_{name}", schema, filesystem=store)
            file.write_batch(pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, schema)], schema=schema))
        if file:
            file.close()
        return Written(file and name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = open_store(self.folder)
        for message in messages:
            if message and message.name:
                store.move(f"{root}/_{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = open_store(self.folder)
        for message in messages:
            if message and message.name:
                store.delete_file(f"{root}/_{message.name}")


class GeoParquetFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> GeoParquetWriter:
        return GeoParquetWriter(self.options["path"], schema)


def write_geoparquet(layer: DataFrame, folder: str) -> None:
    """Add ``layer`` to a folder of GeoParquet files; ``geom_type`` and ``mp`` become ``geometry``."""
    layer.sparkSession.dataSource.register(GeoParquetFiles)
    rest = [c for c in layer.columns if c not in ("geom_type", "mp", GEOMETRY)]
    rows = layer.select(*rest, to_wkb("geom_type", "mp").alias(GEOMETRY))
    rows.write.format(FORMAT).mode("append").option("path", folder).save()


def geoparquet_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``(path, geometry, problem)`` of every file: its geometry column, or why it can't be read."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, problems = [], []
            for path in batch.column(0).to_pylist():
                store, file = open_store(path)
                column = problem = None
                try:
                    footer = pq.read_metadata(file, filesystem=store).metadata or {}
                    column = json.loads(footer[b"geo"])["primary_column"] if b"geo" in footer else None
                    problem = None if column else "no description of a geometry"
                except (pa.ArrowException, OSError, ValueError, KeyError) as error:
                    problem = str(error)
                columns.append(column)
                problems.append(problem)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns, pa.string()), pa.array(problems, pa.string())], names)

    names = ["path", GEOMETRY, "problem"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(list(paths)).select("path")
    return files.mapInArrow(look, "path string, geometry string, problem string")


def read_geoparquet(spark: SparkSession, *paths: str) -> DataFrame:
    """The rows of GeoParquet files with ``geom_type`` and ``mp`` in place of the geometry column.

    Columns are merged by name. Files that can't be read are skipped; report them with
    ``geoparquet_files``. The geometry column is the one that the footers name.
    """
    named = geoparquet_files(spark, *paths).select(GEOMETRY).where(f"{GEOMETRY} IS NOT NULL").distinct().orderBy(GEOMETRY)
    columns = [row[0] for row in named.collect()]
    if not columns:
        raise ValueError(f"no GeoParquet files in {', '.join(paths)}")
    parts = spark.read.option("mergeSchema", True).option("ignoreCorruptFiles", True).parquet(*paths)
    parts = parts.withColumn("_shape", from_wkb(F.coalesce(*columns)))
    return parts.select(*[c for c in parts.columns if c not in (*columns, "_shape")], F.col("_shape.type").alias("geom_type"), "_shape.mp")
