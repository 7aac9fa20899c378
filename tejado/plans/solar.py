"""Rooftop solar estimates and site ranking from the loaded building store.

The yearly energy of a roof is a product of its area and four scenario
parameters (usable share of the roof, yearly irradiance, module efficiency
and performance ratio). The estimate is linear in the area, so the per-group
sums are partial aggregates computed map-side: a municipality that holds a
large share of all buildings costs one pre-aggregated row per task.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.plans import municipalities as M
from tejado.plans.quality import stored_copy_key
from tejado.sources.tables import read_table

MAX_BROADCAST_MUNICIPALITIES = 100_000


@dataclass(frozen=True)
class SolarScenario:
    """Parameters of the rooftop energy estimate."""

    usable_fraction: float
    irradiance_kwh_m2_year: float
    efficiency: float
    performance_ratio: float

    def factor(self) -> float:
        """kWh per year and square metre of roof."""
        return self.usable_fraction * self.irradiance_kwh_m2_year * self.efficiency * self.performance_ratio

    def kwh_year(self, area_m2: Column) -> Column:
        """Yearly energy of a roof."""
        kwh = area_m2
        for parameter in asdict(self).values():
            kwh = kwh * F.lit(parameter)
        return kwh


# A planning scenario for rooftops in the tropics: 60 % of the roof usable,
# about 5 kWh/m² a day of global horizontal irradiance, 20 % efficient
# modules and a performance ratio of 0.8. Reports that need other values pass
# their own scenario.
PLANNING_SCENARIO = SolarScenario(
    usable_fraction=0.6,
    irradiance_kwh_m2_year=1825.0,
    efficiency=0.20,
    performance_ratio=0.80,
)


def solar_potential(
    spark: SparkSession,
    data_dir: str,
    *,
    usable_fraction: float,
    irradiance_kwh_m2_year: float,
    efficiency: float,
    performance_ratio: float,
) -> DataFrame:
    """Per source and municipality code ('' included): buildings, roof area and
    yearly energy, each building's kWh being its area times the four parameters."""
    s = SolarScenario(usable_fraction, irradiance_kwh_m2_year, efficiency, performance_ratio)
    b = read_table(spark, data_dir, "building_docs").select("source", "municipality_code", "area_m2")
    return b.groupBy("source", "municipality_code").agg(
        F.count("*").alias("n_buildings"),
        F.sum("area_m2").alias("roof_area_m2"),
        F.sum(s.kwh_year(F.col("area_m2"))).alias("kwh_year"),
    )


def solar_potential_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """``solar_potential`` under the documented planning scenario."""
    return solar_potential(spark, data_dir, **asdict(PLANNING_SCENARIO))


def recommended_municipalities(
    spark: SparkSession,
    data_dir: str,
    scenario: SolarScenario = PLANNING_SCENARIO,
    top_n: int = 10,
) -> DataFrame:
    """Rank loaded PDET municipalities as sites for rooftop solar projects.

    Both sources map the same roofs, so their areas are not added: a
    municipality's roof area is that of the source that covers it best (the
    larger total). Its yearly energy follows from the scenario. Municipalities
    are ranked by that energy (ties by smaller code), the first ``top_n``
    flagged as recommended; mean detection confidence over both sources is
    reported so a planner can discount weakly detected roofs. Municipalities
    without buildings rank last with zero energy.
    """
    b = read_table(spark, data_dir, "building_docs").select("source", "municipality_code", "area_m2", "metadata")
    per_source = b.where(F.col("municipality_code") != "").groupBy("municipality_code", "source").agg(
        F.count("*").alias("n"),
        F.sum("area_m2").alias("area"),
        F.sum("metadata.confidence").alias("conf_sum"),
        F.count("metadata.confidence").alias("conf_n"),
    )
    per_code = per_source.groupBy("municipality_code").agg(
        F.max_by(F.struct("n", "area"), F.struct("area", "source")).alias("best"),
        F.try_divide(F.sum("conf_sum"), F.sum("conf_n")).alias("mean_confidence"),
    )
    munis = M.municipality_load(spark, data_dir).select("codigo_dane", "nombre", "departamento", "subregion_pdet")
    if munis.count() <= MAX_BROADCAST_MUNICIPALITIES:
        munis = F.broadcast(munis)
    j = per_code.join(munis, per_code["municipality_code"] == munis["codigo_dane"], "right")
    area = F.coalesce(F.col("best.area"), F.lit(0.0))
    out = j.select(
        "codigo_dane", "nombre", "departamento", "subregion_pdet",
        F.coalesce(F.col("best.n"), F.lit(0)).alias("n_buildings"),
        area.alias("roof_area_m2"),
        (area * F.lit(scenario.factor())).alias("kwh_year"),
        "mean_confidence",
    )
    # one row per municipality of a bounded layer: a global window is small here
    w = Window.orderBy(F.desc("kwh_year"), "codigo_dane")
    ranked = out.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "rank", "codigo_dane", "nombre", "departamento", "subregion_pdet", "n_buildings",
        "roof_area_m2", "kwh_year", "mean_confidence", (F.col("rank") <= top_n).alias("recommended"),
    )


# Independent statement of ``solar_potential_planning`` for DuckDB over the raw table.
SOLAR_POTENTIAL_PLANNING_SQL = """
SELECT source, municipality_code,
       count(*) AS n_buildings,
       sum(area_m2) AS roof_area_m2,
       sum(area_m2 * 0.6 * 1825.0 * 0.20 * 0.80) AS kwh_year
FROM building_docs
GROUP BY source, municipality_code
"""


def pilot_roof_candidates(
    spark: SparkSession, data_dir: str, k: int = 15, scenario: SolarScenario = PLANNING_SCENARIO
) -> DataFrame:
    """The ``k`` largest roofs of every municipality and source with their yearly energy.

    A building stored by repeated loads counts once, as first loaded. Spark cuts
    each group to ``k`` rows in every task before the shuffle, so a large
    municipality does not fill one task.
    """
    b = read_table(spark, data_dir, "building_docs")
    row = F.struct(F.col("metadata.fecha_carga").alias("loaded"), "doc_id", "source", "municipality_code", "area_m2")
    once = b.groupBy(stored_copy_key().alias("key")).agg(F.min(row).alias("b")).select("b.*").where("municipality_code != ''")
    order = Window.partitionBy("source", "municipality_code").orderBy(F.desc("area_m2"), "doc_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "source", "municipality_code", "rank", "doc_id", "area_m2", scenario.kwh_year(F.col("area_m2")).alias("kwh_year")
    )


# Independent statement of ``pilot_roof_candidates`` for DuckDB.
PILOT_ROOF_CANDIDATES_SQL = """
WITH kept AS (
  SELECT * FROM building_docs
  QUALIFY row_number() OVER (
    PARTITION BY source, geometry.type, geometry.coordinates ORDER BY metadata.fecha_carga, doc_id) = 1
)
SELECT source, municipality_code,
       CAST(row_number() OVER (PARTITION BY source, municipality_code ORDER BY area_m2 DESC, doc_id) AS INTEGER) AS rank,
       doc_id, area_m2, area_m2 * 175.2 AS kwh_year
FROM kept WHERE municipality_code != '' QUALIFY rank <= 15
"""


def write_buildings_by_roof_size(spark: SparkSession, data_dir: str, path: str) -> None:
    """All stored buildings in order of municipality code, the largest roofs first."""
    order = [F.asc("municipality_code"), F.desc("area_m2")]
    read_table(spark, data_dir, "building_docs").repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
