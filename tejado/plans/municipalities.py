"""Municipality layer: mapping of raw features, validation, load and reports.

The raw FeatureCollection arrives as one row per feature with a property map
whose keys come in several spellings. ``map_features`` resolves each field
to the first present, non-null spelling; ``load`` keeps valid features with
a unique code (lowest ``feature_no`` wins) and sends the rest to a
quarantine. The layer is small and bounded (one row per municipality of the
country), so the window that picks the code winner runs on a tiny input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.functions import geometry as G
from tejado.operators import rules as R
from tejado.sources.tables import read_table

# Property spellings per field, in priority order.
CODE_KEYS = ("mpio_cdpmp", "Código DANE Municipio", "codigo_dane")
NAME_KEYS = ("mpio_cnmbr", "Municipio", "NOMBRE_MPIO")
DEPT_KEYS = ("dpto_cnmbr", "Departamento", "NOMBRE_DPT")
DEPT_CODE_KEYS = ("dpto_ccdgo", "Código DANE Departamento")
SUBREGION_KEYS = ("Subregión PDET",)
AREA_KEY = "mpio_narea"
YEAR_KEY = "mpio_nano"
KIND_KEY = "mpio_tipo"
DEFAULT_YEAR = 2024
DEFAULT_KIND = "MUNICIPIO"
SOURCE_NAME = "municipality FeatureCollection"


def _first(props: Column, keys, default) -> Column:
    return F.coalesce(*[props.getItem(k) for k in keys], F.lit(default))


def map_features(features: DataFrame) -> DataFrame:
    """Raw features -> canonical municipality columns (before any rejection)."""
    p = F.col("properties")
    return features.select(
        "feature_no",
        _first(p, CODE_KEYS, "").alias("codigo_dane"),
        _first(p, NAME_KEYS, "").alias("nombre"),
        _first(p, DEPT_KEYS, "").alias("departamento"),
        _first(p, DEPT_CODE_KEYS, "").alias("codigo_departamento"),
        _first(p, SUBREGION_KEYS, "").alias("subregion_pdet"),
        F.lit(True).alias("is_pdet"),
        F.col("geometry.type").alias("geom_type"),
        F.col("geometry.coordinates").alias("coordinates"),
        F.coalesce(p.getItem(AREA_KEY).try_cast("double"), F.lit(0.0)).alias("area_km2"),
        F.coalesce(p.getItem(YEAR_KEY).try_cast("int"), F.lit(DEFAULT_YEAR)).alias("anio"),
        F.coalesce(p.getItem(KIND_KEY), F.lit(DEFAULT_KIND)).alias("tipo"),
        F.map_contains_key(p, F.lit(AREA_KEY)).alias("_has_area"),
        p.getItem(AREA_KEY).alias("_area_text"),
        G.parse_multipolygon(F.col("geometry.type"), F.col("geometry.coordinates")).alias("mp"),
    )


def load_rules() -> list[R.Rule]:
    """Rules a municipality must pass to enter the table."""
    mp = F.col("mp")
    return [
        ("code_pattern", ~R.five_digit_code(F.col("codigo_dane"))),
        ("name_required", F.col("nombre") == ""),
        ("department_required", F.col("departamento") == ""),
        ("geometry_required", F.col("geom_type").isNull()),
        ("geometry_type", F.col("geom_type").isNotNull() & mp.isNull()),
        ("ring_closed", mp.isNotNull() & ~G.rings_closed(mp)),
        ("ring_min_positions", mp.isNotNull() & ~G.rings_min_vertices(mp, 4)),
    ]


def _ranked(valid: DataFrame) -> DataFrame:
    w = Window.partitionBy("codigo_dane").orderBy("feature_no")
    return valid.withColumn("kept_feature_no", F.first("feature_no").over(w))


OUTPUT_COLUMNS = (
    "codigo_dane", "nombre", "departamento", "codigo_departamento", "subregion_pdet", "is_pdet",
    "geom_type", "coordinates", "area_km2", "anio", "tipo", "feature_no",
)


def load_frames(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted municipalities with ``mp``, rejected features with violations).

    Duplicated codes among otherwise valid features are rejected with
    ``duplicate_code``; the lowest ``feature_no`` keeps the code.
    """
    mapped = map_features(features)
    valid, rejected = R.split(mapped, load_rules())
    ranked = _ranked(valid)
    accepted = ranked.where(F.col("feature_no") == F.col("kept_feature_no")).drop("kept_feature_no")
    dups = ranked.where(F.col("feature_no") != F.col("kept_feature_no")).withColumn(
        "violations", F.array(F.lit("duplicate_code"))
    )
    quarantine = rejected.select("feature_no", "codigo_dane", "nombre", "violations").unionByName(
        dups.select("feature_no", "codigo_dane", "nombre", "violations")
    )
    return accepted.select(*OUTPUT_COLUMNS, "mp"), quarantine


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted municipality table (with the parsed ``mp`` geometry)."""
    accepted, _ = load_frames(read_table(spark, data_dir, "municipality_features"))
    return accepted


def municipality_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical municipality rows: one per accepted feature."""
    return municipalities(spark, data_dir).select(*OUTPUT_COLUMNS)


def run_municipality_load(spark: SparkSession, features: DataFrame, out_dir: str) -> dict:
    """Write the municipalities table (replacing it) and its quarantine;
    return loaded, rejected and per-department counts."""
    accepted, quarantine = load_frames(features)
    table = accepted.select(*OUTPUT_COLUMNS)
    table.write.mode("overwrite").parquet(os.path.join(out_dir, "municipalities"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "municipalities_quarantine"))
    written = spark.read.parquet(os.path.join(out_dir, "municipalities"))
    per_dept = {r["departamento"]: r["n"] for r in written.groupBy("departamento").agg(F.count("*").alias("n")).collect()}
    return {
        "loaded": written.count(),
        "rejected": spark.read.parquet(os.path.join(out_dir, "municipalities_quarantine")).count(),
        "per_department": per_dept,
    }


def municipality_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rejected only because an earlier feature holds the same code."""
    mapped = map_features(read_table(spark, data_dir, "municipality_features"))
    valid, _ = R.split(mapped, load_rules())
    ranked = _ranked(valid)
    return ranked.where(F.col("feature_no") != F.col("kept_feature_no")).select(
        "feature_no", "codigo_dane", "nombre", "kept_feature_no"
    )


def validate_municipalities_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-version municipality rules over every mapped feature."""
    mapped = map_features(read_table(spark, data_dir, "municipality_features"))
    rules = [
        ("code_pattern", ~R.five_digit_code(F.col("codigo_dane"))),
        ("name_length", (F.char_length("nombre") < 1) | (F.char_length("nombre") > 100)
         | (F.char_length("departamento") < 1) | (F.char_length("departamento") > 100)),
        ("geometry_type", F.col("geom_type").isNull() | ~F.col("geom_type").isin("Polygon", "MultiPolygon")),
        ("area_min", F.col("area_km2") < 0),
        ("area_type", F.col("_has_area") & F.col("_area_text").isNotNull()
         & F.col("_area_text").try_cast("double").isNull()),
    ]
    return (
        mapped.select("feature_no", "codigo_dane", R.violations(rules).alias("violations"))
        .where(F.size("violations") > 0)
    )


def municipalities_per_department(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` departments with most loaded municipalities, ranked."""
    counts = municipality_load(spark, data_dir).groupBy("departamento").agg(F.count("*").alias("n_municipalities"))
    w = Window.orderBy(F.desc("n_municipalities"), F.asc("departamento"))
    return (
        counts.orderBy(F.desc("n_municipalities"), F.asc("departamento")).limit(n)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "departamento", "n_municipalities")
    )


def pdet_municipality_sample(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """First ``n`` PDET municipalities by code: a quick look after a load."""
    return (
        municipality_load(spark, data_dir).where("is_pdet")
        .orderBy("codigo_dane").limit(n).select("codigo_dane", "nombre", "departamento")
    )


def municipality_layer_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bounding box around every vertex of every loaded municipality."""
    m = municipalities(spark, data_dir).select(G.bounds(F.col("mp")).alias("b"))
    return m.agg(
        F.min("b.min_lon").alias("min_lon"),
        F.min("b.min_lat").alias("min_lat"),
        F.max("b.max_lon").alias("max_lon"),
        F.max("b.max_lat").alias("max_lat"),
        F.count("*").alias("n_municipalities"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the municipality queries return;
# the tables are views under their own names.
# ---------------------------------------------------------------------------

MUNICIPALITY_LOAD_SQL = """
WITH mapped AS (
  SELECT feature_no,
    coalesce(properties['mpio_cdpmp'], properties['Código DANE Municipio'], properties['codigo_dane'], '') AS codigo_dane,
    coalesce(properties['mpio_cnmbr'], properties['Municipio'], properties['NOMBRE_MPIO'], '') AS nombre,
    coalesce(properties['dpto_cnmbr'], properties['Departamento'], properties['NOMBRE_DPT'], '') AS departamento,
    coalesce(properties['dpto_ccdgo'], properties['Código DANE Departamento'], '') AS codigo_departamento,
    coalesce(properties['Subregión PDET'], '') AS subregion_pdet,
    TRUE AS is_pdet,
    geometry."type" AS geom_type,
    geometry.coordinates AS coordinates,
    coalesce(try_cast(properties['mpio_narea'] AS DOUBLE), 0.0) AS area_km2,
    coalesce(try_cast(properties['mpio_nano'] AS INTEGER), 2024) AS anio,
    coalesce(properties['mpio_tipo'], 'MUNICIPIO') AS tipo,
    CASE geometry."type"
      WHEN 'Polygon' THEN [try_cast(geometry.coordinates AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN try_cast(geometry.coordinates AS DOUBLE[][][][])
    END AS mp
  FROM municipality_features
), checked AS (
  SELECT *,
    regexp_full_match(codigo_dane, '[0-9]{5}') AND nombre <> '' AND departamento <> ''
    AND mp IS NOT NULL
    AND list_bool_and(list_transform(mp, lambda part: part IS NOT NULL)) IS NOT FALSE
    AND coalesce(list_bool_and(list_transform(flatten(mp), lambda r: r IS NOT NULL AND len(r) >= 4
          AND list_bool_and(list_transform(r, lambda p: p IS NOT NULL AND len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL))
          AND r[1] = r[len(r)])), TRUE) AS ok
  FROM mapped
)
SELECT codigo_dane, nombre, departamento, codigo_departamento, subregion_pdet, is_pdet, geom_type,
       coordinates, area_km2, anio, tipo, feature_no
FROM checked
WHERE ok AND feature_no = (SELECT min(c2.feature_no) FROM checked c2 WHERE c2.ok AND c2.codigo_dane = checked.codigo_dane)
"""

MUNICIPALITIES_PER_DEPARTMENT_SQL = f"""
WITH m AS ({MUNICIPALITY_LOAD_SQL}), g AS (
  SELECT departamento, count(*) AS n_municipalities FROM m GROUP BY departamento
)
SELECT CAST(row_number() OVER (ORDER BY n_municipalities DESC, departamento) AS INTEGER) AS rank,
       departamento, n_municipalities
FROM g ORDER BY n_municipalities DESC, departamento LIMIT 10
"""

PDET_MUNICIPALITY_SAMPLE_SQL = f"""
WITH m AS ({MUNICIPALITY_LOAD_SQL})
SELECT codigo_dane, nombre, departamento FROM m WHERE is_pdet ORDER BY codigo_dane LIMIT 3
"""

MUNICIPALITY_DUPLICATE_CODES_SQL = MUNICIPALITY_LOAD_SQL.split("SELECT codigo_dane, nombre, departamento, codigo_departamento")[0] + """
SELECT feature_no, codigo_dane, nombre,
       (SELECT min(c2.feature_no) FROM checked c2 WHERE c2.ok AND c2.codigo_dane = checked.codigo_dane) AS kept_feature_no
FROM checked
WHERE ok AND feature_no > (SELECT min(c2.feature_no) FROM checked c2 WHERE c2.ok AND c2.codigo_dane = checked.codigo_dane)
"""
