"""Keep curated tables current while change records stream in.

A curated table cannot be maintained from its own previous output: a key
that vanished or was soft-deleted still has maxima that decide later
matches. So a summary of the changes read so far lies beside it: the rows
that can still decide what is published. Each micro-batch

1. finds the hash buckets of keys that its rows touch;
2. merges its rows into the summary of those buckets;
3. applies the curation rule to these summaries;
4. releases exactly those buckets of all summaries and published tables together.

Old changes are not read again, so a batch costs as much after years as on the
first day. A table whose rule has no summary keeps its whole change log instead,
partitioned by bucket and then by batch id (a replayed batch overwrites its own
folders), and each batch rereads the log of the buckets it touches.

After any batch the published tables equal the rules applied to every record
read so far, whatever the batch boundaries, order or restarts, and a reader
sees all of them before the batch or after it. Buckets bound the work of a
batch: a batch touching few keys rewrites few buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.sources import sinks
from quaylake.sources.releases import Release, read_released
from quaylake.streaming.ingest import stream_tag

BUCKET = "bucket"
SUMMARY = "_summary"


@dataclass(frozen=True)
class StreamedTable:
    """A table curated from a folder in which change files land.

    ``curate`` maps a change log to the published rows; its output must keep the ``key`` columns.
    ``summary`` maps a change log to fewer rows for which ``curate`` gives the same, also together
    with later changes and if some changes are merged twice; it must keep the ``key`` columns too.
    """

    source_dir: str
    schema: T.StructType
    curate: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    summary: Callable[[DataFrame], DataFrame] | None = None


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of a key, equal across runs and Spark versions of one family."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def merge_changes(release: Release, name: str, table: StreamedTable, changes: DataFrame, bucket: Column, touched: Sequence[int]) -> None:
    """Merge ``changes`` into the summary of the buckets they touch and publish those buckets anew."""
    known = name + SUMMARY
    if known in release.tables:
        earlier = release.read(known, touched).drop(BUCKET)
        changes = earlier.union(changes.select(*earlier.columns))
    release.put(known, table.summary(changes).withColumn(BUCKET, bucket), BUCKET, touched)
    release.put(name, table.curate(release.read(known, touched).drop(BUCKET)).withColumn(BUCKET, bucket), BUCKET, touched)


def keep_tables_current(
    spark: SparkSession,
    tables: Mapping[str, StreamedTable],
    work_dir: str,
    *,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    derive: Callable[[Release], None] | None = None,
) -> None:
    """Consume every change file not yet read and bring all ``tables`` up to date together.

    One stream reads all folders, so one checkpoint holds the progress of the whole set.
    State lies under ``work_dir``: ``checkpoint``, the release folder ``tables``, and ``log``
    (change logs by bucket of tables without a summary). ``derive`` may add further tables to a
    release before it takes effect; they are released in the same step. ``max_files_per_trigger``
    counts for each folder.
    """
    log_dir, checkpoint = f"{work_dir}/log", f"{work_dir}/checkpoint"

    def landing(name: str, table: StreamedTable) -> DataFrame:
        reader = spark.readStream.schema(table.schema).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(table.source_dir).select(F.lit(name).alias("table_name"), F.struct("*").alias(name))

    streams = [landing(name, table) for name, table in tables.items()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_tag(spark, checkpoint)}-{batch_id:08d}"
        release = Release(spark, f"{work_dir}/tables")
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, table in tables.items():
                rows = batch.where(F.col("table_name") == name).select(f"{name}.*")
                bucket = bucket_of(table.key, buckets)
                if table.summary is not None:
                    touched = sorted(r[0] for r in rows.select(bucket).distinct().collect())
                    if touched or name not in release.tables:
                        merge_changes(release, name, table, rows, bucket, touched)
                    continue
                touched = sinks.append_batch(rows.withColumn(BUCKET, bucket), f"{log_dir}/{name}", BUCKET, tag)
                if touched or name not in release.tables:
                    log = sinks.read_partitions(spark, f"{log_dir}/{name}", BUCKET, touched, table.schema)
                    release.put(name, table.curate(log).withColumn(BUCKET, bucket), BUCKET, touched)
        finally:
            batch.unpersist()
        if derive is not None:
            derive(release)
        release.commit()

    query = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_curated(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """The last released state of a streamed table."""
    return read_released(spark, f"{work_dir}/tables", table).drop(BUCKET)
