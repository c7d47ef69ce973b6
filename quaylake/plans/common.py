"""Helpers shared by the job modules: where published tables go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaylake.sources import sinks
from quaylake.workspace import shared_root


def published_dir(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Folder of a published table: under ``out`` if given, else under the shared root."""
    base = out.rstrip("/") if out else f"{shared_root(spark)}/quaylake/published"
    return f"{base}/{name}"


def publish(spark: SparkSession, df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Publish ``df`` as a new snapshot version of table ``name`` and read it back.

    The catalog table ``name`` is switched to the new version; the returned
    frame reads exactly the files just written.
    """
    path = sinks.publish_snapshot(df, published_dir(spark, name, out), table=name)
    return spark.read.parquet(path)
