"""A Spark session configured for the travel jobs.

Adaptive execution re-plans joins and shuffle sizes from runtime statistics and
splits skewed join partitions; the session time zone is pinned to UTC so dates
never shift. Cluster deployments usually build their own session and only need
the same SQL settings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs rely on to an existing session."""
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wayfare") -> SparkSession:
    """A local session, for development and tests."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app) \
        .config("spark.ui.enabled", "false") \
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions)) \
        .config("spark.driver.memory", "8g")
    for k, v in SQL_SETTINGS.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
