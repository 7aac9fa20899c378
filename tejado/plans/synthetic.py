"""Sample buildings generated inside the loaded municipalities.

For every municipality up to ``10·n`` candidate centres are drawn uniformly
in its bounding box; those strictly inside the municipality are kept, the
first ``n`` by draw number. Each kept centre becomes a small square
footprint. Draws come from a hash of (seed, code, draw number), not from a
per-partition random stream, so the same seed gives the same rows whatever
the partitioning or the number of task retries.

Candidates are spread over the cluster by a hash of (code, draw number)
before the containment test; the only per-municipality step is the choice of
the first ``n`` kept draws, a window over at most ``10·n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators import spatial_index as S
from tejado.plans import municipalities as M

# Half the side of a sample footprint, in degrees.
SQUARE_HALF_SIZE_DEG = 0.0001
# Confidence of a sample footprint is uniform in this range, rounded to 2 decimals.
CONFIDENCE_RANGE = (0.70, 0.99)
_UNIT = 2**53


def _uniform(seed: int, code: Column, i: Column, stream: str) -> Column:
    """Deterministic uniform draw in [0, 1) from (seed, code, draw number, stream)."""
    h = F.xxhash64(F.lit(int(seed)), code, i, F.lit(stream))
    return F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def synthetic_buildings(
    spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Up to ``n`` square sample buildings strictly inside each loaded municipality."""
    munis = M.municipalities(spark, data_dir)
    tries = 10 * int(n)
    parts = partitions or spark.sparkContext.defaultParallelism
    boxes = munis.select(
        F.col("codigo_dane").alias("municipality_code"),
        F.col("nombre").alias("municipality_name"),
        "feature_no",
        G.bounds(F.col("mp")).alias("b"),
    )
    cands = boxes.select("*", F.explode(F.sequence(F.lit(0), F.lit(tries - 1))).alias("draw")).repartition(
        parts, "municipality_code", "draw"
    )
    code, draw = F.col("municipality_code"), F.col("draw")
    cands = cands.select(
        "municipality_code", "municipality_name", "feature_no", "draw",
        (F.col("b.min_lon") + _uniform(seed, code, draw, "lon") * (F.col("b.max_lon") - F.col("b.min_lon"))).alias(
            "center_lon"
        ),
        (F.col("b.min_lat") + _uniform(seed, code, draw, "lat") * (F.col("b.max_lat") - F.col("b.min_lat"))).alias(
            "center_lat"
        ),
        F.round(
            F.lit(CONFIDENCE_RANGE[0]) + _uniform(seed, code, draw, "confidence") * F.lit(
                CONFIDENCE_RANGE[1] - CONFIDENCE_RANGE[0]
            ),
            2,
        ).alias("confidence"),
    )
    index = S.build_index(munis)
    inside = S.containing_codes(cands, index, "center_lon", "center_lat").where(
        F.array_contains(F.col("codes"), F.col("municipality_code"))
    )
    w = Window.partitionBy("municipality_code").orderBy("draw")
    kept = inside.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n)
    ring = G.square_ring(F.col("center_lon"), F.col("center_lat"), SQUARE_HALF_SIZE_DEG)
    geometry = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")))
    return kept.select(
        (F.col("feature_no") * F.lit(tries) + F.col("draw")).cast("bigint").alias("building_id"),
        "municipality_code", "municipality_name", "center_lon", "center_lat",
        geometry.alias("geometry"), "confidence",
    )
