"""Spark SQL over named frames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, views: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Run ``text``, in which ``{name}`` stands for the frame of that name in ``views``.

    Nothing stays registered in the session. The query is planned by Catalyst like any
    DataFrame, so filters and projections still reach the underlying scans.
    """
    return spark.sql(text, **views)
