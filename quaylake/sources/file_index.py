"""Find the records of few keys in a change log without reading the whole log.

The index lists which files hold which key. It is sorted by key, so a lookup reads a few of its
row groups, and then only the files it names. Loads that were added later are indexed on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.sources import files


def _data_files(spark: SparkSession, log_dir: str) -> set[str]:
    return {f for f in files.list_files(spark, log_dir) if not f.rsplit("/", 1)[-1].startswith(("_", "."))}


def index_files(spark: SparkSession, log_dir: str, index_dir: str, column: str) -> int:
    """Index the files of a log that the index does not know yet; returns their number.

    A file without any key is listed with a missing one, so that it is not read again.
    """
    known = {r[0] for r in spark.read.parquet(index_dir).select("file").distinct().collect()} if files.exists(spark, index_dir) else set()
    new = sorted(_data_files(spark, log_dir) - known)
    if new:
        held = spark.read.parquet(*new).select(F.col(column).alias("key"), F.col("_metadata.file_path").alias("file")).distinct()
        held.repartitionByRange("key").sortWithinPartitions("key").write.mode("append").parquet(index_dir)
    return len(new)


def find_records(spark: SparkSession, log_dir: str, index_dir: str, column: str, keys: Sequence) -> DataFrame:
    """All rows of the log whose ``column`` is one of ``keys``, read from the files that hold them.

    Files that are not indexed yet are indexed first.
    """
    index_files(spark, log_dir, index_dir, column)
    holders = spark.read.parquet(index_dir).where(F.col("key").isin(list(keys))).select("file").distinct()
    paths = sorted(r[0] for r in holders.collect())
    rows = spark.read.parquet(*paths) if paths else spark.read.option("recursiveFileLookup", "true").parquet(log_dir).limit(0)
    return rows.where(F.col(column).isin(list(keys)))
