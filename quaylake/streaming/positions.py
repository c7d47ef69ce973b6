"""Keep the date-partitioned position table current as landing files stream in.

Curated positions are a filter and a distinct per reading, so each New York
local date can be recomputed on its own. Each micro-batch appends its landing
rows to a log partitioned by local date, then recomputes and releases only
the dates it touched, from its own rows and those that earlier batches left in
these date partitions of the log. A reading that arrives weeks late lands in its
own date, which is rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.functions import parse_time_text, utc_to_local
from quaylake.plans.telemetry import POSITION_COLUMNS, POSITIONS_FROM, curated_positions
from quaylake.sources import sinks
from quaylake.sources.releases import Release, read_released
from quaylake.streaming.ingest import stream_tag

DATE = "sourcesystemdate"
POSITION = "position"
# No published reading has a local date before this (the UTC cut-off shifted west).
FIRST_LOCAL_DATE = (POSITIONS_FROM - dt.timedelta(days=1)).date()


def keep_positions_current(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    work_dir: str,
    *,
    columns: Sequence[str] = POSITION_COLUMNS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume new landing files and rewrite the local dates they touch."""
    log_dir, checkpoint = f"{work_dir}/log", f"{work_dir}/checkpoint"
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_dir)
    local_date = F.to_date(utc_to_local(parse_time_text("rovertimestamp")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_tag(spark, checkpoint)}-{batch_id:08d}"
        rows = batch.withColumn(DATE, local_date).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sinks.append_batch(rows, log_dir, DATE, tag)
            # Rows without a parsable reading time, or local dates wholly before
            # the publication cut-off, never publish; their dates are not rewritten.
            touched = [day for day in touched if day >= FIRST_LOCAL_DATE]
            release = Release(spark, f"{work_dir}/tables")
            if touched or POSITION not in release.tables:
                earlier = sinks.read_partitions(spark, log_dir, DATE, touched, schema, without_batch=tag)
                log = earlier.union(rows.select(*schema.fieldNames()))
                release.put(POSITION, curated_positions(log, columns), DATE, touched)
                release.commit()
        finally:
            rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_positions(spark: SparkSession, work_dir: str, columns: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """The last released state of the position table."""
    return read_released(spark, f"{work_dir}/tables", POSITION).select(*columns)
