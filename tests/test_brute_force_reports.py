"""Strict first-version rules, approximate summaries and name variants
against plain Python, on the smallest tables and the dirty copy."""

import math
import os
import re
import unicodedata

import pandas as pd
import pytest

from tejado.plans import lines as L
from tejado.plans import reports as R

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_area_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    docs = pd.read_parquet(os.path.join(d, "building_docs.parquet"), columns=["source", "municipality_code", "area_m2"])
    got = R.area_quantiles_approx(spark, d).toPandas()
    groups = docs.groupby(["source", "municipality_code"]).area_m2
    assert len(got) == groups.ngroups
    for r in got.itertuples():
        vals = sorted(groups.get_group((r.source, r.municipality_code)))
        n = len(vals)
        assert r.n_buildings == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert p in vals
            target = math.ceil(q * n)
            first, last = vals.index(p) + 1, n - vals[::-1].index(p)
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n, (r.source, r.municipality_code, q)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_tiles_within_five_percent(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    from tejado.sources.footprints import parse_lines
    from pyspark.sql import functions as F

    p = parse_lines(spark.read.parquet(os.path.join(d, "footprint_lines.parquet"))).select(
        "dataset", F.to_date("ingested_at").alias("day"), "tile_id",
        F.when(F.col("parse_ok"), F.col("props").getItem("municipality_code")).alias("code"),
    ).toPandas()
    got = {(r.dataset, r.day): r for r in L.distinct_tiles_approx(spark, d).collect()}
    want = p.groupby(["dataset", "day"])
    assert len(got) == want.ngroups
    for (ds, day), g in want:
        r = got[(ds, day)]
        assert r.n_lines == len(g)
        n_tiles = g.tile_id.nunique()
        n_codes = g.code[(g.code.notna()) & (g.code != "")].nunique()
        assert abs(r.n_tiles - n_tiles) <= 0.05 * n_tiles
        assert abs(r.n_codes - n_codes) <= 0.05 * n_codes


@pytest.mark.parametrize("scale", SCALES)
def test_municipality_name_variants(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    docs = pd.read_parquet(os.path.join(d, "building_docs.parquet"), columns=["municipality_code", "municipality_name"])
    docs = docs[docs.municipality_code != ""]
    want = {}
    for code, g in docs.groupby("municipality_code"):
        names = set(g.municipality_name)
        if len(names) > 1:
            norm = {unicodedata.normalize("NFC", n).lower().strip() for n in names}
            want[code] = (len(names), len(norm))
    got = {r.municipality_code: (r.n_variants, r.n_normalized) for r in R.municipality_name_variants(spark, d).collect()}
    assert got == want
    assert any(a > b for a, b in want.values())
