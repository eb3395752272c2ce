"""The two standard planning configurations for a directory of input tables."""

from pyspark.sql import SparkSession

from dockhop.plans.planning import Planning
from dockhop.settings import SHOWCASE_WINDOW, Settings
from dockhop.sources.tables import ParquetFolder


def hourly_planning(spark: SparkSession, data_dir: str) -> Planning:
    """Create a ``Planning`` for every hour of the three-month archive."""
    return Planning(ParquetFolder(spark, data_dir))


def showcase_planning(spark: SparkSession, data_dir: str) -> Planning:
    """Create a ``Planning`` for a single midday window of the live tables."""
    return Planning(
        ParquetFolder(spark, data_dir), Settings(SHOWCASE_WINDOW), layout="live"
    )
