"""Physical plans: scans read only the needed columns and take the cheap filters."""

import os
from tejado.plans import footprints as FP
from tejado.plans import reports as R


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(R.source_totals(spark, os.path.join(data_root, "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    read = " ".join(schemas)
    assert "source" in read and "area_m2" in read
    assert "geometry" not in read and "doc_id" not in read


def test_confidence_filter_reaches_the_scan(spark, data_root):
    plan = _plan(R.confident_buildings(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in plan and "metadata.confidence" in plan


def test_municipality_layer_is_broadcast_in_the_load(spark, data_root):
    plan = _plan(FP.footprint_etl(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _parses(df):
    df.sparkSession.conf.set("spark.sql.maxPlanStringLength", 10_000_000)
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")


def _parses_before_layer(df):
    """The parses of the rows that meet a saved municipality layer, without those of the layer."""
    df.sparkSession.conf.set("spark.sql.maxPlanStringLength", 10_000_000)
    return df._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0].count("from_json")
