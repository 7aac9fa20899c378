"""Parsing of raw GeoJSON footprint lines.

Each line is parsed exactly once with ``from_json`` into a fixed struct whose
``geometry.coordinates`` is kept as raw JSON text (Polygon and MultiPolygon
have different depths) and whose properties are a ``map<string,string>``
(numbers keep their text, JSON null stays a key with a null value). The
coordinate text is then decoded into the multipolygon array used by
``tejado.functions.geometry``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejado.functions import geometry as G

FEATURE_SCHEMA = (
    "type string, geometry struct<type:string, coordinates:string>, "
    "properties map<string,string>, _corrupt_record string"
)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_feature(line: Column) -> Column:
    return F.from_json(line, FEATURE_SCHEMA, _JSON_OPTIONS)


def is_json_object(line: Column, parsed: Column) -> Column:
    """The line is a JSON object with nothing after it. A clean parse proves it; a line flagged
    corrupt (bad text or a member of unexpected type) is re-checked for being
    an object at all, which only costs time on the rare flagged lines. The parser
    stops after the first value. That value is the whole line if it needs every
    closing brace in it: one for the feature, its geometry and its properties. For
    other lines the values are counted, as those of an array that one more value closes."""
    braces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("}")))
    needed = parsed["geometry"].isNotNull() & parsed["properties"].isNotNull() & parsed["_corrupt_record"].isNull()
    counted = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    single = F.when(needed & (braces == 3), F.lit(True)).otherwise(counted)
    ends = F.endswith(F.btrim(line, F.lit(" \t\r\n")), F.lit("}"))
    return (
        F.when(parsed.isNull() | ~ends | ~F.coalesce(single, F.lit(False)), F.lit(False))
        .when(parsed["_corrupt_record"].isNull(), F.lit(True))
        .otherwise(F.from_json(line, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull())
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """footprint_lines -> parsed lines.

    Adds: ``parse_ok`` (line is a JSON object), ``has_geometry`` (a geometry
    object is present), ``geom_type``, ``coords_text``, ``props`` (property
    map, null when absent), ``mp`` (usable multipolygon, else null).
    Unparsable lines are kept with ``parse_ok = false``.
    """
    p = lines.withColumn("_f", parse_feature(F.col("line")))
    p = p.withColumn("parse_ok", is_json_object(F.col("line"), F.col("_f")))
    p = p.select(
        *[c for c in lines.columns],
        "parse_ok",
        F.when(F.col("parse_ok"), F.col("_f.geometry")).alias("_g"),
        F.when(F.col("parse_ok"), F.col("_f.properties")).alias("props"),
    )
    return p.select(
        *[c for c in lines.columns],
        "parse_ok",
        F.col("_g").isNotNull().alias("has_geometry"),
        F.col("_g.type").alias("geom_type"),
        F.col("_g.coordinates").alias("coords_text"),
        "props",
        G.parse_multipolygon(F.col("_g.type"), F.col("_g.coordinates")).alias("mp"),
    )


def prop(name: str) -> Column:
    """A property value as text (null when missing or JSON null)."""
    return F.col("props").getItem(name)


def is_number(name: str) -> Column:
    """Whether a property that is present holds a JSON value other than a text such as "0.8".

    Only lines that may hold a text under that name are parsed again."""
    may_be_text = F.col("line").rlike(rf'"{name}"\s*:\s*"|\\u')
    value = F.try_variant_get(F.try_parse_json("line"), f"$.properties.{name}", "variant")
    return F.when(may_be_text, F.schema_of_variant(value) != "STRING").otherwise(F.lit(True))


def number(name: str) -> Column:
    """A property value as a number (null when it is missing or anything else)."""
    return F.when(prop(name).isNotNull() & is_number(name), prop(name).try_cast("double"))


def has_prop(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("props"), F.lit(name)), F.lit(False))
