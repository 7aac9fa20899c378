"""Declarative row rules: a rule is a name and a *broken* predicate.

``violations`` turns a rule list into the sorted, duplicate-free array of
broken rule names of each row; ``split`` separates valid rows from a
quarantine. Everything stays a single projection, so rule checks fuse into
the scan's whole-stage code and cost no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def violations(rules: Sequence[Rule]) -> Column:
    """Sorted distinct names of the rules whose predicate is true (null counts as passing)."""
    flagged = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def split(df: DataFrame, rules: Sequence[Rule], column: str = "violations") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``violations`` array)."""
    checked = df.withColumn(column, violations(rules))
    return (
        checked.where(F.size(column) == 0).drop(column),
        checked.where(F.size(column) > 0),
    )


def five_digit_code(c: Column) -> Column:
    """Five ASCII digits, nothing else."""
    return F.coalesce(c.rlike(r"^[0-9]{5}\z"), F.lit(False))
