"""Reports over the loaded building store (``building_docs``).

All reports are declarative group-bys: Spark runs them as partial (map-side)
plus final hash aggregation, so a municipality holding a large share of all
buildings costs one pre-aggregated row per task, not a hot shuffle key. The
municipality layer joined in a few reports is bounded and is broadcast after
its row count has been checked.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.operators.quantiles import exact_percentiles
from tejado.plans import municipalities as M
from tejado.sources.tables import read_table

MICROSOFT = "Microsoft"
GOOGLE = "Google"
SOURCES = (MICROSOFT, GOOGLE)
MAX_BROADCAST_MUNICIPALITIES = 100_000


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "building_docs")


def _small(df: DataFrame, limit: int = MAX_BROADCAST_MUNICIPALITIES) -> DataFrame:
    """Broadcast hint for a table whose row count is checked against ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def _muni_table(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return M.municipality_load(spark, data_dir).select(*cols)


# ---------------------------------------------------------------------------
# overview
# ---------------------------------------------------------------------------

def general_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: PDET municipalities, and per source buildings, total and mean area."""
    m = _muni_table(spark, data_dir, "codigo_dane").select(
        F.lit(True).alias("municipality"), F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("area_m2")
    )
    b = docs(spark, data_dir).select(F.lit(False).alias("municipality"), F.col("source").alias("kind"), "area_m2")
    u = m.unionByName(b)
    ms, gg = F.col("kind") == MICROSOFT, F.col("kind") == GOOGLE
    return u.agg(
        F.count_if("municipality").alias("municipios_pdet"),
        F.count_if(ms).alias("edificios_microsoft"),
        F.count_if(gg).alias("edificios_google"),
        F.coalesce(F.sum(F.when(ms, F.col("area_m2"))), F.lit(0.0)).alias("area_total_ms_m2"),
        F.coalesce(F.avg(F.when(ms, F.col("area_m2"))), F.lit(0.0)).alias("area_promedio_ms_m2"),
        F.coalesce(F.sum(F.when(gg, F.col("area_m2"))), F.lit(0.0)).alias("area_total_gg_m2"),
        F.coalesce(F.avg(F.when(gg, F.col("area_m2"))), F.lit(0.0)).alias("area_promedio_gg_m2"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_overview(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The overview row and the totals per source, each as a CSV folder of ``out_dir``."""
    write_csv(general_statistics(spark, data_dir), os.path.join(out_dir, "general_statistics"))
    write_csv(source_totals(spark, data_dir).orderBy("source"), os.path.join(out_dir, "source_totals"))


def municipality_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and code ('' included): name, department, count, total and mean area."""
    return docs(spark, data_dir).groupBy("source", "municipality_code").agg(
        F.min("municipality_name").alias("name"),
        F.min("department").alias("department"),
        F.count("*").alias("n_buildings"),
        F.sum("area_m2").alias("area_total_m2"),
        F.avg("area_m2").alias("area_mean_m2"),
    )


def top_municipalities_by_area(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Per source, the ``n`` codes with the largest total roof area, ranked."""
    g = docs(spark, data_dir).groupBy("source", "municipality_code").agg(
        F.min("municipality_name").alias("municipio"),
        F.min("department").alias("departamento"),
        F.count("*").alias("num_edificios"),
        F.sum("area_m2").alias("area_total_m2"),
        F.avg("area_m2").alias("area_promedio_m2"),
    )
    # one row per (source, code): bounded by the number of municipalities
    w = Window.partitionBy("source").orderBy(F.desc("area_total_m2"), F.asc("municipality_code"))
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(
        F.col("source").alias("fuente"),
        "rank",
        F.col("municipality_code").alias("_id"),
        "municipio",
        "departamento",
        "num_edificios",
        "area_total_m2",
        "area_promedio_m2",
        (F.col("area_total_m2") / 1_000_000).alias("area_total_km2"),
        F.concat_ws(", ", "municipio", "departamento").alias("label"),
    )


def write_top_municipalities(top: DataFrame, out_dir: str) -> dict:
    """One CSV per source (only non-empty ones) plus the chart order (ascending area)."""
    written = {}
    for (src,) in top.select("fuente").distinct().collect():
        part = top.where(F.col("fuente") == src)
        if part.limit(1).count():
            path = os.path.join(out_dir, f"top_municipios_{src.lower()}")
            write_csv(part.orderBy("rank"), path)
            write_csv(part.orderBy(F.asc("area_total_m2"), F.desc("_id")), path + "_chart")
            written[src] = path
    return written


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source value: building count and total area in km^2."""
    return docs(spark, data_dir).groupBy("source").agg(
        F.count("*").alias("n_buildings"), (F.sum("area_m2") / 1_000_000).alias("area_total_km2")
    )


def top_municipality_names_by_count(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` municipality names (exact text) by building count."""
    g = docs(spark, data_dir).groupBy("municipality_name").agg(
        F.count("*").alias("n_buildings"), F.sum("area_m2").alias("area_total_m2")
    )
    top = g.orderBy(F.desc("n_buildings"), F.asc("municipality_name")).limit(n)
    w = Window.orderBy(F.desc("n_buildings"), F.asc("municipality_name"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "municipality_name", "n_buildings", "area_total_m2"
    )


def municipality_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-empty codes, both sources together, positioned by total area."""
    g = docs(spark, data_dir).where(F.col("municipality_code") != "").groupBy("municipality_code").agg(
        F.count("*").alias("n_buildings"), F.sum("area_m2").alias("area_total_m2")
    )
    # one row per code: bounded by the number of municipalities
    w = Window.orderBy(F.desc("area_total_m2"), F.asc("municipality_code"))
    return g.withColumn("position", F.row_number().over(w).cast("int")).select(
        "position", "municipality_code", "n_buildings", "area_total_m2"
    )


def _by_code_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty code, counts and areas of both sources in one aggregation."""
    ms = F.col("source") == MICROSOFT
    gg = F.col("source") == GOOGLE
    return docs(spark, data_dir).where(F.col("municipality_code") != "").groupBy("municipality_code").agg(
        F.count_if(ms).alias("n_ms"),
        F.coalesce(F.sum(F.when(ms, F.col("area_m2"))), F.lit(0.0)).alias("area_ms_m2"),
        F.count_if(gg).alias("n_google"),
        F.coalesce(F.sum(F.when(gg, F.col("area_m2"))), F.lit(0.0)).alias("area_google_m2"),
    )


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes present in both sources, their counts and areas side by side."""
    g = _by_code_both_sources(spark, data_dir)
    return g.where((F.col("n_ms") > 0) & (F.col("n_google") > 0))


def source_comparison_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of either source, with differences and ratios (null when dividing by 0)."""
    g = _by_code_both_sources(spark, data_dir).where((F.col("n_ms") > 0) | (F.col("n_google") > 0))
    return g.select(
        "municipality_code", "n_ms", "area_ms_m2", "n_google", "area_google_m2",
        (F.col("n_ms") - F.col("n_google")).alias("diff_n"),
        (F.col("area_ms_m2") - F.col("area_google_m2")).alias("diff_area_m2"),
        F.try_divide(F.col("n_ms").cast("double"), F.col("n_google").cast("double")).alias("ratio_n"),
        F.when(F.col("area_google_m2") != 0, F.col("area_ms_m2") / F.col("area_google_m2")).alias("ratio_area"),
    )


def mean_confidence_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and code: rows, rows with confidence and their mean."""
    return docs(spark, data_dir).groupBy("source", "municipality_code").agg(
        F.count("*").alias("n_buildings"),
        F.count("metadata.confidence").alias("n_with_confidence"),
        F.avg("metadata.confidence").alias("mean_confidence"),
    )


def confident_buildings(spark: SparkSession, data_dir: str, t: float = 0.8) -> DataFrame:
    """Buildings whose confidence is known and at least ``t``."""
    d = docs(spark, data_dir)
    return d.where(F.col("metadata.confidence") >= F.lit(float(t))).select(
        "doc_id", "source", "municipality_code", "area_m2", F.col("metadata.confidence").alias("confidence")
    )


def municipality_load_by_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and department: buildings, area and distinct non-empty codes."""
    return docs(spark, data_dir).groupBy("source", "department").agg(
        F.count("*").alias("n_buildings"),
        F.sum("area_m2").alias("area_total_m2"),
        F.count_distinct(F.when(F.col("municipality_code") != "", F.col("municipality_code"))).alias(
            "n_municipalities"
        ),
    )


# ---------------------------------------------------------------------------
# joins with the municipality layer
# ---------------------------------------------------------------------------

def building_municipality_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality attributes attached to each building by exact code."""
    m = _small(_muni_table(spark, data_dir, "codigo_dane", "nombre", "codigo_departamento", "subregion_pdet", "is_pdet"))
    d = docs(spark, data_dir).select("doc_id", "municipality_code")
    return d.join(m, d["municipality_code"] == m["codigo_dane"], "left").select(
        "doc_id", "municipality_code", "nombre", "codigo_departamento", "subregion_pdet", "is_pdet"
    )


def orphan_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings whose non-empty code names no loaded municipality."""
    m = _small(_muni_table(spark, data_dir, "codigo_dane"))
    d = docs(spark, data_dir).where(F.col("municipality_code") != "").select("doc_id", "municipality_code", "source")
    return d.join(m, d["municipality_code"] == m["codigo_dane"], "left_anti")


def subregion_source_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings and area per (subregion, source), subtotals per subregion, grand total."""
    m = _small(_muni_table(spark, data_dir, "codigo_dane", "subregion_pdet"))
    d = docs(spark, data_dir).select("municipality_code", "source", "area_m2")
    j = d.join(m, d["municipality_code"] == m["codigo_dane"], "inner")
    return j.rollup("subregion_pdet", "source").agg(
        F.count("*").alias("n_buildings"), F.sum("area_m2").alias("area_total_m2")
    )


# ---------------------------------------------------------------------------
# delivery audit
# ---------------------------------------------------------------------------

def collection_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the municipality and the two building collections."""
    m = _muni_table(spark, data_dir, "codigo_dane").select(F.lit("municipalities").alias("collection"))
    b = docs(spark, data_dir).select(
        F.when(F.col("source") == MICROSOFT, "buildings_microsoft")
        .when(F.col("source") == GOOGLE, "buildings_google")
        .alias("collection")
    )
    counts = m.unionByName(b).where(F.col("collection").isNotNull()).groupBy("collection").agg(
        F.count("*").alias("n_rows")
    )
    names = spark.createDataFrame(
        [("municipalities",), ("buildings_microsoft",), ("buildings_google",)], "collection string"
    )
    return names.join(counts, "collection", "left").select(
        "collection",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) > 0).alias("non_empty"),
    )


# Independent statement of ``collection_census`` for DuckDB, over the
# independent statement of the municipality load.
COLLECTION_CENSUS_SQL = f"""
WITH m AS ({M.MUNICIPALITY_LOAD_SQL})
SELECT 'municipalities' AS collection, count(*) AS n_rows, count(*) > 0 AS non_empty FROM m
UNION ALL
SELECT 'buildings_microsoft', count(*), count(*) > 0 FROM building_docs WHERE source = 'Microsoft'
UNION ALL
SELECT 'buildings_google', count(*), count(*) > 0 FROM building_docs WHERE source = 'Google'
"""


def assignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: share of buildings with a municipality code; passes above one half."""
    g = docs(spark, data_dir).where(F.col("source").isin(*SOURCES)).groupBy("source").agg(
        F.count("*").alias("n_total"),
        F.count("municipality_code").alias("n_with_field"),
        F.count_if(F.col("municipality_code") != "").alias("n_assigned"),
    )
    names = spark.createDataFrame([(s,) for s in SOURCES], "source string")
    j = names.join(g, "source", "left").select(
        "source",
        F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce("n_with_field", F.lit(0)).cast("bigint").alias("n_with_field"),
        F.coalesce("n_assigned", F.lit(0)).cast("bigint").alias("n_assigned"),
    )
    return j.select(
        "source", "n_total", "n_with_field", "n_assigned",
        F.round(F.try_divide(F.col("n_assigned") * 100.0, F.col("n_total")), 2).alias("pct_assigned"),
        ((F.col("n_total") > 0) & (F.col("n_assigned") * 2 > F.col("n_total"))).alias("passed"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass/fail row per data check plus the overall verdict.

    The stored buildings are read once: they are counted per source and code, and all checks
    follow from these few counts and the municipality codes."""
    codes = _muni_table(spark, data_dir, "codigo_dane").select(F.col("codigo_dane").alias("code"), F.lit(1).alias("loaded"))
    stored = docs(spark, data_dir).groupBy("source", F.col("municipality_code").alias("code")).agg(F.count("*").alias("n"))
    by_code = codes.unionByName(stored, allowMissingColumns=True).groupBy("code").agg(
        F.coalesce(F.sum("loaded"), F.lit(0)).alias("loaded"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        *[F.coalesce(F.sum(F.when(F.col("source") == s, F.col("n"))), F.lit(0)).alias(s) for s in SOURCES],
    )
    orphan = (F.col("loaded") == 0) & (F.col("code") != "")
    totals = by_code.agg(
        F.sum("loaded").alias("municipalities"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphans"),
        *[F.sum(s).alias(s) for s in SOURCES],
        *[F.sum(F.when(F.col("code") != "", F.col(s))).alias(f"{s}_assigned") for s in SOURCES],
    ).na.fill(0)

    def check(name: str, passed: Column, detail: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), passed.alias("passed"), F.coalesce(detail.cast("string"), F.lit("")).alias("detail"))

    sizes = {"municipalities": "municipalities", "buildings_microsoft": MICROSOFT, "buildings_google": GOOGLE}
    checks = [check(f"non_empty_{name}", F.col(c) > 0, F.col(c)) for name, c in sizes.items()]
    for s in SOURCES:
        share = F.round(F.try_divide(F.col(f"{s}_assigned") * 100.0, F.col(s)), 2)
        checks.append(check(f"coverage_{s}", F.col(f"{s}_assigned") * 2 > F.col(s), share))
    checks.append(check("no_orphan_codes", F.col("orphans") == 0, F.col("orphans")))
    found = totals.select(F.array(*checks).alias("checks"))
    overall = check("all_passed", F.forall("checks", lambda c: c["passed"]), F.lit(""))
    return found.select(F.inline(F.concat("checks", F.array(overall))))


# ---------------------------------------------------------------------------
# data quality of the store
# ---------------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def nfc_lower_trim(s):
    """Unicode NFC, lower case, outer white space removed (vectorised per Arrow batch)."""
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower().strip())


def municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose buildings spell the municipality name in more than one way."""
    d = docs(spark, data_dir).where(F.col("municipality_code") != "").select("municipality_code", "municipality_name")
    # one row per distinct (code, name) before the Python step: bounded by spellings, not buildings
    pairs = d.distinct().withColumn("norm", nfc_lower_trim(F.col("municipality_name")))
    g = pairs.groupBy("municipality_code").agg(
        F.count_distinct("municipality_name").alias("n_variants"),
        F.count_distinct("norm").alias("n_normalized"),
    )
    return g.where(F.col("n_variants") > 1)


def validate_building_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored building documents checked against the current building rules."""
    from tejado.operators import rules as R

    g = F.col("geometry")
    conf = F.col("metadata.confidence")
    rules = [
        ("geometry_type", g.isNull() | ~F.coalesce(g["type"].isin("Polygon", "MultiPolygon"), F.lit(False))),
        ("area_min", F.col("area_m2") < 0),
        ("source_enum", ~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False))),
        ("confidence_range", conf.isNotNull() & ~conf.between(0, 1)),
        ("load_date_required", F.col("metadata").isNull() | F.col("metadata.fecha_carga").isNull()),
    ]
    return docs(spark, data_dir).select("doc_id", R.violations(rules).alias("violations")).where(
        F.size("violations") > 0
    )


def area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings outside [q1 - 1.5 iqr, q3 + 1.5 iqr] of their source's stored areas.

    Quartiles are exact (linear interpolation between closest ranks), found
    with ``exact_percentiles``: a sketch brackets each quartile and only the
    values inside the bracket are counted, so no task holds a source's areas.
    """
    d = docs(spark, data_dir).select("doc_id", "source", "area_m2")
    q = exact_percentiles(d, ["source"], "area_m2", [0.25, 0.75])
    q = q.select("source", F.col("percentiles")[0].alias("q1"), F.col("percentiles")[1].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = d.join(_small(q), "source")  # one row per source
    kind = F.when(F.col("area_m2") < F.col("q1") - 1.5 * F.col("iqr"), "low").when(
        F.col("area_m2") > F.col("q3") + 1.5 * F.col("iqr"), "high"
    )
    return j.select("doc_id", "source", "area_m2", kind.alias("kind")).where(F.col("kind").isNotNull())


# Independent statement of ``area_outliers`` for DuckDB (quantile_cont interpolates linearly).
AREA_OUTLIERS_SQL = """
WITH q AS (
  SELECT source, quantile_cont(area_m2, 0.25) AS q1, quantile_cont(area_m2, 0.75) AS q3
  FROM building_docs GROUP BY source
)
SELECT d.doc_id, d.source, d.area_m2,
       CASE WHEN d.area_m2 < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS kind
FROM building_docs d JOIN q ON d.source = q.source
WHERE d.area_m2 < q.q1 - 1.5 * (q.q3 - q.q1) OR d.area_m2 > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def area_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of area per (source, code), mergeable sketches per task."""
    g = docs(spark, data_dir).groupBy("source", "municipality_code").agg(
        F.count("*").alias("n_buildings"),
        F.percentile_approx("area_m2", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return g.select(
        "source", "municipality_code", "n_buildings",
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the store reports return; the
# tables are views under their own names.
# ---------------------------------------------------------------------------

_MUNIS = M.MUNICIPALITY_LOAD_SQL

GENERAL_STATISTICS_SQL = f"""
SELECT (SELECT count(*) FROM ({_MUNIS})) AS municipios_pdet,
  count(*) FILTER (WHERE source = 'Microsoft') AS edificios_microsoft,
  count(*) FILTER (WHERE source = 'Google') AS edificios_google,
  coalesce(sum(area_m2) FILTER (WHERE source = 'Microsoft'), 0.0) AS area_total_ms_m2,
  coalesce(avg(area_m2) FILTER (WHERE source = 'Microsoft'), 0.0) AS area_promedio_ms_m2,
  coalesce(sum(area_m2) FILTER (WHERE source = 'Google'), 0.0) AS area_total_gg_m2,
  coalesce(avg(area_m2) FILTER (WHERE source = 'Google'), 0.0) AS area_promedio_gg_m2
FROM building_docs
"""

MUNICIPALITY_AREA_STATS_SQL = """
SELECT source, municipality_code, min(municipality_name) AS name, min(department) AS department,
       count(*) AS n_buildings, sum(area_m2) AS area_total_m2, avg(area_m2) AS area_mean_m2
FROM building_docs GROUP BY source, municipality_code
"""

TOP_MUNICIPALITIES_BY_AREA_SQL = """
WITH g AS (
  SELECT source, municipality_code, min(municipality_name) AS municipio, min(department) AS departamento,
         count(*) AS num_edificios, sum(area_m2) AS area_total_m2, avg(area_m2) AS area_promedio_m2
  FROM building_docs GROUP BY source, municipality_code
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY area_total_m2 DESC, municipality_code) AS rk FROM g
)
SELECT source AS fuente, CAST(rk AS INTEGER) AS rank, municipality_code AS _id, municipio, departamento, num_edificios,
       area_total_m2, area_promedio_m2, area_total_m2 / 1000000 AS area_total_km2,
       municipio || ', ' || departamento AS label
FROM r WHERE rk <= 15
"""

SOURCE_TOTALS_SQL = """
SELECT source, count(*) AS n_buildings, sum(area_m2) / 1000000 AS area_total_km2 FROM building_docs GROUP BY source
"""

TOP_MUNICIPALITY_NAMES_BY_COUNT_SQL = """
WITH g AS (SELECT municipality_name, count(*) AS n_buildings, sum(area_m2) AS area_total_m2
           FROM building_docs GROUP BY municipality_name)
SELECT CAST(row_number() OVER (ORDER BY n_buildings DESC, municipality_name) AS INTEGER) AS rank,
       municipality_name, n_buildings, area_total_m2
FROM g ORDER BY n_buildings DESC, municipality_name LIMIT 5
"""

MUNICIPALITY_TOTALS_SORTED_SQL = """
WITH g AS (SELECT municipality_code, count(*) AS n_buildings, sum(area_m2) AS area_total_m2
           FROM building_docs WHERE municipality_code <> '' GROUP BY municipality_code)
SELECT CAST(row_number() OVER (ORDER BY area_total_m2 DESC, municipality_code) AS INTEGER) AS position,
       municipality_code, n_buildings, area_total_m2
FROM g
"""

_BY_CODE_SQL = """
SELECT municipality_code,
  count(*) FILTER (WHERE source = 'Microsoft') AS n_ms,
  coalesce(sum(area_m2) FILTER (WHERE source = 'Microsoft'), 0.0) AS area_ms_m2,
  count(*) FILTER (WHERE source = 'Google') AS n_google,
  coalesce(sum(area_m2) FILTER (WHERE source = 'Google'), 0.0) AS area_google_m2
FROM building_docs WHERE municipality_code <> '' GROUP BY municipality_code
"""

SOURCE_COMPARISON_SQL = f"""
SELECT * FROM ({_BY_CODE_SQL}) WHERE n_ms > 0 AND n_google > 0
"""

SOURCE_COMPARISON_DETAILED_SQL = f"""
SELECT municipality_code, n_ms, area_ms_m2, n_google, area_google_m2,
  n_ms - n_google AS diff_n, area_ms_m2 - area_google_m2 AS diff_area_m2,
  CASE WHEN n_google = 0 THEN NULL ELSE n_ms::DOUBLE / n_google END AS ratio_n,
  CASE WHEN area_google_m2 = 0 THEN NULL ELSE area_ms_m2 / area_google_m2 END AS ratio_area
FROM ({_BY_CODE_SQL}) WHERE n_ms > 0 OR n_google > 0
"""

MEAN_CONFIDENCE_BY_MUNICIPALITY_SQL = """
SELECT source, municipality_code, count(*) AS n_buildings, count(metadata.confidence) AS n_with_confidence,
       avg(metadata.confidence) AS mean_confidence
FROM building_docs GROUP BY source, municipality_code
"""

CONFIDENT_BUILDINGS_SQL = """
SELECT doc_id, source, municipality_code, area_m2, metadata.confidence AS confidence
FROM building_docs WHERE metadata.confidence >= 0.8
"""

MUNICIPALITY_LOAD_BY_SOURCE_COUNTS_SQL = """
SELECT source, department, count(*) AS n_buildings, sum(area_m2) AS area_total_m2,
       count(DISTINCT CASE WHEN municipality_code <> '' THEN municipality_code END) AS n_municipalities
FROM building_docs GROUP BY source, department
"""

BUILDING_MUNICIPALITY_LOOKUP_SQL = f"""
SELECT d.doc_id, d.municipality_code, m.nombre, m.codigo_departamento, m.subregion_pdet, m.is_pdet
FROM building_docs d LEFT JOIN ({_MUNIS}) m ON d.municipality_code = m.codigo_dane
"""

ORPHAN_MUNICIPALITY_CODES_SQL = f"""
SELECT doc_id, municipality_code, source FROM building_docs d
WHERE municipality_code <> '' AND NOT EXISTS (SELECT 1 FROM ({_MUNIS}) m WHERE m.codigo_dane = d.municipality_code)
"""

SUBREGION_SOURCE_ROLLUP_SQL = f"""
SELECT m.subregion_pdet, d.source, count(*) AS n_buildings, sum(d.area_m2) AS area_total_m2
FROM building_docs d JOIN ({_MUNIS}) m ON d.municipality_code = m.codigo_dane
GROUP BY ROLLUP (m.subregion_pdet, d.source)
"""

ASSIGNMENT_COVERAGE_SQL = """
WITH s(source) AS (VALUES ('Microsoft'), ('Google')),
g AS (SELECT s.source, count(d.source) AS n_total, count(d.municipality_code) AS n_with_field,
             count(*) FILTER (WHERE d.municipality_code <> '') AS n_assigned
      FROM s LEFT JOIN building_docs d ON d.source = s.source GROUP BY s.source)
SELECT source, n_total, n_with_field, n_assigned,
       CASE WHEN n_total = 0 THEN NULL ELSE round(n_assigned * 100.0 / n_total, 2) END AS pct_assigned,
       n_total > 0 AND n_assigned * 2 > n_total AS passed
FROM g
"""

VALIDATE_BUILDING_DOCS_SQL = """
WITH v AS (
  SELECT doc_id, list_sort(list_filter([
    CASE WHEN geometry IS NULL OR geometry."type" NOT IN ('Polygon', 'MultiPolygon') THEN 'geometry_type' END,
    CASE WHEN area_m2 < 0 THEN 'area_min' END,
    CASE WHEN source IS NULL OR source NOT IN ('Microsoft', 'Google') THEN 'source_enum' END,
    CASE WHEN metadata.confidence IS NOT NULL AND (metadata.confidence < 0 OR metadata.confidence > 1) THEN 'confidence_range' END,
    CASE WHEN metadata IS NULL OR metadata.fecha_carga IS NULL THEN 'load_date_required' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM building_docs
)
SELECT doc_id, violations FROM v WHERE len(violations) > 0
"""
