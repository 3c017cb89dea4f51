"""Register the long tables as temporary views for Spark SQL users.

SQL and DataFrame code compile to the same plans; the views only give names
to the reshaped archive and the station dimension.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stratus.operators.binding import enrich_stations
from stratus.plans.common import bound_readings, table
from stratus.sources import archive


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Create views ``observations`` (bound readings with country and zone),
    ``descriptions`` (weather description cells) and ``station_dimension``."""
    views = {
        "observations": bound_readings(spark, base_dir, country=True, tz=True),
        "descriptions": archive.description_cells(table(spark, base_dir, "wide_lines")),
        "station_dimension": enrich_stations(table(spark, base_dir, "stations"),
                                             table(spark, base_dir, "places"),
                                             table(spark, base_dir, "tz_zones")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
