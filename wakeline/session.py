"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {"spark.sql.session.timeZone": "UTC"}


def build_session(app_name: str = "wakeline") -> SparkSession:
    """Get or create a session, applying defaults for any settings that the deployment hasn't configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
