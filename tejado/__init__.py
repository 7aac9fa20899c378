"""tejado: building-footprint analytics on Spark.

Reads raw GeoJSON footprint lines and municipality features, measures and
validates geometries with plain DataFrame column expressions, assigns
footprints to municipalities with a map-side spatial index, and reports
building counts and roof area per municipality and data source.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
