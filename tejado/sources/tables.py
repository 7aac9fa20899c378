"""Parquet table access by name inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("municipality_features", "footprint_lines", "tile_items", "tile_manifest", "building_docs")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder; filters and projections
    applied later are pushed into this scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
