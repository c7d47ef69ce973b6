"""Partitioned tables whose readers switch to a new state all at once.

A release folder holds one or several tables. Their rows lie in folders named by release and
partition, and a small manifest says which of those folders make up each table. A release first
writes its rows aside and its manifest last, so readers see the state before it or after it,
in all tables alike. Partitions that lose all their rows only leave the manifest. Folders of
earlier releases stay, so running readers are not disturbed.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.sources import files, sinks

#: Folder name that Spark gives to a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
RELEASE = "release"
MANIFEST = "table_name string, part string, schema string, folders map<string, array<string>>"


class Release:
    """Changes to the tables of ``base`` that take effect together on ``commit``.

    ``read`` shows the tables with the changes made so far; a new ``Release`` shows the last committed state.
    Only one writer may work on a folder at a time.
    """

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark, self.base, self.name = spark, base.rstrip("/"), sinks.new_version_name()
        manifest = sinks.read_current(spark, f"{self.base}/manifest")
        self.tables = {r.table_name: (r.part, T.StructType.fromJson(json.loads(r.schema)), dict(r.folders))
                       for r in (manifest.collect() if manifest else [])}

    def put(self, table: str, rows: DataFrame, part: str, touched: Collection | None = None, *, append: bool = False) -> None:
        """Replace the ``touched`` partitions of ``table`` by ``rows``, or only add ``rows``.

        By default, the partitions that ``rows`` has are touched. ``rows`` has none of other partitions. Partition values are numbers or dates.
        A table can change once in a release.
        """
        fields = [f for f in rows.schema if f.name != part] + [rows.schema[part]]
        out = f"{self.base}/{table}/{RELEASE}={self.name}"
        rows.hint("rebalance", part).write.partitionBy(part).parquet(out)
        present = [name.removeprefix(f"{part}=") for name in files.list_dirs(self.spark, out) if name.startswith(f"{part}=")]
        folders = dict(self.tables[table][2]) if table in self.tables else {}
        for gone in () if append or touched is None else touched:
            folders.pop(NO_VALUE if gone is None else str(gone), None)
        for p in present:
            folders[p] = [*(folders.get(p, []) if append else []), self.name]
        self.tables[table] = part, T.StructType(fields), folders

    def read(self, table: str, parts: Collection | None = None) -> DataFrame:
        """The rows of ``table``, or of some of its partitions; folders of others are not listed."""
        part, schema, folders = self.tables[table]
        wanted = folders if parts is None else {str(p) for p in parts} & folders.keys()
        paths = [f"{self.base}/{table}/{RELEASE}={r}/{part}={p}" for p in sorted(wanted) for r in folders[p]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.base}/{table}").parquet(*paths).select(*schema.fieldNames())

    def commit(self) -> None:
        """Switch readers to the new state of all tables."""
        rows = [(name, part, schema.json(), folders) for name, (part, schema, folders) in self.tables.items()]
        sinks.publish_snapshot(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{self.base}/manifest")


def read_released(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The last released state of ``table``."""
    return Release(spark, base).read(table)


def pack(spark: SparkSession, base: str, table: str, most_files: int = 1) -> DataFrame:
    """Pack partitions of more than ``most_files`` files into files of the size Spark aims at, and switch readers to them.

    Returns ``(<partition>, n_rows, files_before, files_after)``. No row changes; adaptive
    execution joins small files and splits a partition that is too large for one.
    """
    release = Release(spark, base)
    part = release.tables[table][0]

    def counted(name: str) -> DataFrame:
        file = F.col("_metadata.file_path")
        return release.read(table).groupBy(part).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(file).alias(name))

    before = counted("files_before").drop("n_rows").withColumnRenamed(part, "packed")
    many = [r[0] for r in before.where(F.col("files_before") > most_files).select("packed").collect()]
    if many:
        release.put(table, release.read(table, many), part)
        release.commit()
    return counted("files_after").join(before, F.col(part).eqNullSafe(F.col("packed"))).select(part, "n_rows", "files_before", "files_after")
