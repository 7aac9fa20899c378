"""Exact percentiles against numpy on made-up skewed groups."""

import numpy as np
import pytest

from tejado.operators.quantiles import exact_percentiles


def _rows():
    rng = np.random.default_rng(5)
    rows = []
    # a big group where one value holds a third of the rows, with ties elsewhere
    big = np.concatenate([np.zeros(1500), np.round(rng.gamma(2.0, 80.0, 3000), 1)])
    rows += [("big", float(v)) for v in big]
    # an unrounded group with distinct values
    rows += [("wide", float(v)) for v in rng.normal(300.0, 50.0, 2500)]
    rows += [("one", 7.0)]
    rows += [("two", 1.0), ("two", 4.0)]
    rows += [("three", 5.0), ("three", 1.0), ("three", 3.0)]
    rows += [("nulls", None), ("nulls", 2.0)]
    return rows


@pytest.mark.parametrize("accuracy", [50, 100_000])
def test_exact_percentiles_match_numpy(spark, accuracy):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.g: (r.n, r.percentiles) for r in exact_percentiles(df, ["g"], "v", qs, accuracy=accuracy).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n, ps = got[g]
        assert n == len(vals)
        want = np.quantile(np.array(vals), qs, method="linear")
        assert ps == pytest.approx(list(want), rel=1e-12, abs=1e-9), g
