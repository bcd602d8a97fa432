"""Analyst questions as parameterised Spark SQL over the registered health tables.

Tables are registered as temporary views under their own names and the
question runs with named parameters (``:name``) bound by Spark, never by
string formatting, so values cannot change the statement.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_question(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], args: Mapping | None = None) -> DataFrame:
    """Register ``tables`` as views and run ``sql`` with named ``args``; returns a lazy DataFrame."""
    register_views(tables)
    return spark.sql(sql, args=dict(args or {}))
