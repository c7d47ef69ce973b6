"""Writing change logs, snapshots and date-partitioned tables.

Conventions:

* A **change log** is a folder with one sub-folder per load. A load is written
  with ``overwrite`` into its own sub-folder, so re-running a load (or
  replaying a stream batch) replaces it instead of adding duplicates, and the
  initial and incremental loads share one folder.
* A **snapshot table** is replaced, never overwritten in place: each publish
  writes a new version folder and then switches the catalog table to it, so
  readers see either the old or the new version and never a half-written one.
* A **date-partitioned table** is written with dynamic partition overwrite,
  replacing only the dates present in the batch, and its partitions are then
  registered in the catalog.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.sources import files

SUCCESS = "_SUCCESS"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def append_load(df: DataFrame, log_dir: str, load_name: str) -> str:
    """Write one load into its own sub-folder of a change log; returns its path."""
    path = f"{log_dir.rstrip('/')}/{load_name}"
    df.write.mode("overwrite").parquet(path)
    return path


def new_version_name() -> str:
    """A sortable, unique snapshot version name."""
    now = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"version-{now}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(df: DataFrame, table_dir: str, table: str | None = None) -> str:
    """Write ``df`` as a new version of a snapshot table and switch readers to it.

    Returns the version folder. When ``table`` is given, the catalog table of
    that name is created on first publish and re-pointed afterwards.
    """
    spark = df.sparkSession
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    if table is not None:
        point_table(spark, table, path)
    return path


def point_table(spark: SparkSession, table: str, path: str) -> None:
    """Create the catalog table over ``path``, or move an existing one to it.

    A table whose columns have changed is registered anew; that touches no files.
    """
    columns = spark.read.parquet(path).schema.simpleString()
    if spark.catalog.tableExists(table) and spark.table(table).schema.simpleString() != columns:
        spark.sql(f"DROP TABLE {_quote(table)}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot version under ``table_dir``, if any."""
    for name in reversed(files.list_dirs(spark, table_dir)):
        if name.startswith("version-") and files.exists(spark, f"{table_dir}/{name}/{SUCCESS}"):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = current_version(spark, table_dir)
    return None if version is None else spark.read.parquet(version)


def write_by_date(
    df: DataFrame,
    table_dir: str,
    date_column: str,
    table: str | None = None,
) -> None:
    """Replace the date partitions present in ``df`` and register them.

    ``rebalance`` on the date lets adaptive execution split a busy date over
    several tasks and merge quiet ones, so each date gets files of sensible
    size instead of one task per date.
    """
    spark = df.sparkSession
    (
        df.hint("rebalance", date_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column)
        .parquet(table_dir)
    )
    if table is not None:
        register_partitions(spark, table, table_dir, df.schema, date_column)


def register_partitions(
    spark: SparkSession, table: str, path: str, schema: T.StructType, date_column: str
) -> None:
    """Make newly written date folders queryable through the catalog table.

    A table registered over another folder is re-registered over this one
    (the table is external: dropping it drops only catalog metadata).
    """
    if spark.catalog.tableExists(table) and table_location(spark, table) != _qualified(spark, path):
        spark.sql(f"DROP TABLE {_quote(table)}")
    if not partitioned_table(spark, table, path, schema, date_column):
        spark.catalog.recoverPartitions(table)


def write_fanout(df: DataFrame, sinks: Sequence[tuple[Sequence, str, str, dict]]) -> None:
    """Write one input to several sinks, each with its own projection and format.

    ``sinks`` holds ``(columns, format, path, options)``. The input is persisted
    around the writes so it is read and prepared once, not once per sink.
    """
    shared = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for columns, fmt, path, options in sinks:
            shared.select(*columns).write.mode("overwrite").options(**options).format(fmt).save(path)
    finally:
        shared.unpersist()


def partitioned_table(
    spark: SparkSession, table: str, table_dir: str, schema: T.StructType, partition_column: str
) -> bool:
    """Create (or re-attach after a restart) a catalog table over a partitioned folder.

    Returns whether the table was created; a new table picks up the partitions
    already in the folder.
    """
    if spark.catalog.tableExists(table):
        return False
    fields = [f for f in schema.fields if f.name != partition_column]
    fields += [f for f in schema.fields if f.name == partition_column]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(
        f"CREATE TABLE {_quote(table)} ({ddl}) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) LOCATION '{table_dir}'"
    )
    if files.exists(spark, table_dir):
        spark.catalog.recoverPartitions(table)
    return True


def append_batch(df: DataFrame, log_dir: str, column: str, batch_id: str) -> list:
    """Append one micro-batch to a log partitioned by ``column`` then batch id.

    Dynamic partition overwrite replaces only this batch's folders, so a
    replayed batch rewrites its own rows instead of adding them twice.
    Returns the non-NULL ``column`` values the batch touched (bounded by the
    partitioning: buckets or calendar days). ``df`` is read twice, so callers
    persist the batch it comes from.
    """
    touched = sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
    (
        df.withColumn("batch", F.lit(batch_id))
        .hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column, "batch")
        .parquet(log_dir)
    )
    return touched


def read_partitions(
    spark: SparkSession, log_dir: str, column: str, values: Sequence, schema: T.StructType, without_batch: str | None = None
) -> DataFrame:
    """Rows (of ``schema``) of the given partitions only, listed by path; none for no partitions.

    The files of ``without_batch`` are left out, for callers that still hold its rows.
    """
    if not values:
        return spark.createDataFrame([], schema)
    paths = [f"{log_dir.rstrip('/')}/{column}={_path_value(v)}" for v in values]
    rows = spark.read.schema(schema).option("basePath", log_dir).parquet(*paths)
    if without_batch is not None:
        rows = rows.where(F.col("batch") != without_batch)
    return rows.select(*schema.fieldNames())


def _path_value(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def table_location(spark: SparkSession, table: str) -> str | None:
    """The storage location the catalog records for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()
