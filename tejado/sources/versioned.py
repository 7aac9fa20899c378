"""Tables that are replaced as a whole, so that readers see one finished load or another.

Each load goes into a folder of its own. The last step of a load creates a small file
that names the folder; the file with the highest number counts. A load that fails never
gets there, so readers keep the table of the load before. Folders of earlier loads stay,
for readers that are still at work; expire them by age.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _pointers(spark: SparkSession, table: str) -> tuple[JavaObject, JavaObject]:
    """The store of a table, and the folder of the files that name its loads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table, "current")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def loads(spark: SparkSession, table: str) -> list[str]:
    """The names of all finished loads, the latest last."""
    store, folder = _pointers(spark, table)
    names = [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []
    return sorted(name for name in names if not name.startswith("."))


def replace_table(rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as the new content of a table. Until the end, readers get the old content.

    Of loads at the same time, one wins as a whole.
    """
    spark, name = rows.sparkSession, uuid.uuid4().hex
    rows.write.partitionBy(*partition_by).parquet(f"{table}/loads/{name}")
    store, folder = _pointers(spark, table)
    number = int(max(loads(spark, table), default="0-").split("-")[0]) + 1
    store.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012}-{name}"), False).close()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The content of the last finished load; a reader keeps it even if a new load ends meanwhile."""
    finished = loads(spark, table)
    if not finished:
        raise FileNotFoundError(f"no load of {table} has finished")
    return spark.read.parquet(f"{table}/loads/{finished[-1].split('-')[1]}")
