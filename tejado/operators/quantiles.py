"""Exact percentiles per group without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not fit when a group (a data source) holds
hundreds of millions of distinct areas. Here the exact answer is found in
two passes that only aggregate:

1. a mergeable quantile sketch (``percentile_approx``) gives, per group and
   percentile, a value bracket ``[lo, hi]`` that must contain the wanted
   ranks (its rank error is at most ``n / accuracy``; the bracket is several
   times wider; a group of at most ``accuracy`` values takes its whole range);
2. one grouped count per (group, percentile) tallies the values below the
   bracket and each distinct value inside it. Only the bracket's distinct
   values (about ``8·n / accuracy``) reach the final step, where running
   counts locate the two closest ranks and interpolate linearly between them.

A value repeated by a third of all rows is one counted row, not a hot key.
If a bracket ever missed its rank the job fails loudly instead of returning
a wrong value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000
# Groups x percentiles below which the bracket table is broadcast.
MAX_BROADCAST_BRACKETS = 1_000_000


def exact_percentiles(
    df: DataFrame, group_cols: list[str], value: str, qs: list[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per group: ``n`` (non-null values) and ``percentiles``, an array with
    the exact linearly interpolated percentile for each ``q`` of ``qs``
    (position ``q·(n−1)`` in sorted order)."""
    delta = 4.0 / accuracy
    probes = []
    for q in qs:
        probes += [max(q - delta, 0.0), min(q + delta, 1.0)]
    v = df.select(*group_cols, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sketch = v.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_p"),
    )
    # the sketch's rank error (n / accuracy) leaves room for the bracket only
    # when n >= accuracy; a smaller group brackets its whole range instead,
    # which is at most ``accuracy`` values
    small = F.col("n") <= accuracy
    brackets = sketch.select(
        *group_cols, "n",
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_i", "_q"),
        "_min", "_max", "_p",
    ).select(
        *group_cols, "n", "_i", "_q",
        F.when(small | (F.col("_q") - delta <= 0), F.col("_min")).otherwise(F.get("_p", F.col("_i") * 2)).alias("_lo"),
        F.when(small | (F.col("_q") + delta >= 1), F.col("_max")).otherwise(F.get("_p", F.col("_i") * 2 + 1)).alias("_hi"),
        (F.col("_q") * (F.col("n") - 1)).alias("_pos"),
    )
    # a few rows per group, read three times below: keep them once
    brackets = brackets.cache()
    if brackets.count() <= MAX_BROADCAST_BRACKETS:
        brackets = F.broadcast(brackets)
    j = v.join(brackets, group_cols)
    side = F.when(F.col("_v") < F.col("_lo"), F.lit(-1)).when(F.col("_v") > F.col("_hi"), F.lit(1)).otherwise(F.lit(0))
    tally = j.groupBy(*group_cols, "_i", "_pos", side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_key")).agg(
        F.count("*").alias("_c")
    )
    below = tally.where(F.col("_side") == -1).select(*group_cols, "_i", F.col("_c").alias("_below"))
    inside = tally.where(F.col("_side") == 0).join(below, group_cols + ["_i"], "left")
    w = Window.partitionBy(*group_cols, "_i").orderBy("_key")
    ranked = inside.withColumn(
        "_end", F.coalesce(F.col("_below"), F.lit(0)) + F.sum("_c").over(w)
    ).withColumn("_start", F.col("_end") - F.col("_c"))
    lo_rank, hi_rank = F.floor("_pos"), F.ceil("_pos")
    hits = ranked.groupBy(*group_cols, "_i", "_pos").agg(
        F.min(F.when((F.col("_start") <= lo_rank) & (lo_rank < F.col("_end")), F.col("_key"))).alias("_vlo"),
        F.min(F.when((F.col("_start") <= hi_rank) & (hi_rank < F.col("_end")), F.col("_key"))).alias("_vhi"),
    )
    found = F.when(
        F.col("_vlo").isNotNull() & F.col("_vhi").isNotNull(),
        F.col("_vlo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_vhi") - F.col("_vlo")),
    ).otherwise(F.raise_error(F.lit("percentile bracket missed its rank")).cast("double"))
    per_q = hits.select(*group_cols, "_i", found.alias("_value"))
    out = per_q.groupBy(*group_cols).agg(F.sort_array(F.collect_list(F.struct("_i", "_value"))).alias("_vals"))
    counts = brackets.where(F.col("_i") == 0).select(*group_cols, "n")
    return counts.join(out, group_cols).select(
        *group_cols, "n", F.transform("_vals", lambda s: s["_value"]).alias("percentiles")
    )
