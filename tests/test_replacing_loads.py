"""Loads that replace a table, and loads that stop and go on."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tejado.plans import exports, footprints
from tejado.sources.tables import read_table
from tejado.sources.versioned import loads, read_current, replace_table


def test_readers_see_finished_loads_only(spark, tmp_path):
    table = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_current(spark, table)
    numbers = lambda n: spark.range(0, n, 1, 4).withColumn("half", F.col("id") % 2)
    replace_table(numbers(10), table)
    before = read_current(spark, table)
    replace_table(numbers(20), table, ("half",))
    assert (before.count(), read_current(spark, table).count(), len(loads(spark, table))) == (10, 20, 2)
    broken = numbers(30).withColumn("id", F.when(F.col("id") == 29, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(PySparkException):
        replace_table(broken, table)
    assert read_current(spark, table).count() == 20
    for n in range(30, 40):
        replace_table(numbers(n), table)
    assert read_current(spark, table).count() == 39


def test_replacing_prepared_buildings_reports_rejected_lines(spark, small_dir, tmp_path):
    lines, table = read_table(spark, small_dir, "footprint_lines"), str(tmp_path / "buildings")
    counts = exports.replace_buildings(lines, table, 7)
    expected = exports.prepared_load_counts(exports.prepared_documents(lines)).first()
    assert (counts["loaded"], counts["rejected"]) == (expected.loaded, expected.errors)
    written = read_current(spark, table)
    assert written.count() == expected.loaded and written.select("load_no").distinct().first()[0] == 7


def test_load_writes_buildings_quarantine_and_report(spark, small_dir, tmp_path):
    lines, features = (read_table(spark, small_dir, name) for name in ("footprint_lines", "municipality_features"))
    report = footprints.run_footprint_etl(spark, lines, features, str(tmp_path))
    assert report["loaded"] == read_current(spark, str(tmp_path / "buildings")).count() > 0
    assert report["rejected"] == read_current(spark, str(tmp_path / "quarantine")).count() > 0
    assert report["loaded"] + report["rejected"] == lines.count()
