"""Session settings for tables of long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows that travel to a Python worker at once. Spark's default of 10,000 suits short rows.
TEXTS_PER_BATCH = 500


def for_texts(spark: SparkSession) -> SparkSession:
    """Let Python workers hold few texts at a time; a lower setting stays as it is."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, str(TEXTS_PER_BATCH))
    return spark
