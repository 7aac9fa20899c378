"""Row selection on expensive predicates.

Catalyst pushes a filter below the projection that defines its columns and
substitutes the column definitions into the predicate. For a predicate over a
parsed geometry or a rule list, that evaluates the whole expression twice:
once in the filter and again in the projection. ``keep_where`` selects rows
with a generator instead, which the optimizer does not push down, so the
projected values are computed once and reused. Use it only after the cheap,
pushable filters. ``with_once`` protects a column in the same way from all
filters that follow, those that Spark adds for joins and nulls too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, without pushing ``cond`` below ``df``'s projection."""
    marker = "_keep_where"
    return df.select("*", F.explode(F.when(cond, F.array(F.lit(True)))).alias(marker)).drop(marker)


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a new column that is computed once a row, whatever later filters and columns use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))
