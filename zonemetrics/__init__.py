"""District-level property and city-data analytics on Apache Spark.

The package turns raw public files (yearly property sales, district polygons,
commune statistics, crime counts, located places, sensor feeds, listing
changes) into clean tables, per-district aggregates, star-schema marts and
live streaming aggregates. Every operator is a DataFrame -> DataFrame function;
only ``sources``, ``streaming`` and ``plans`` touch storage.
"""

__version__ = "0.1.0"
