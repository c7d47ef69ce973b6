"""Ingest landing files into a change log with Structured Streaming.

Each run starts a file stream with ``trigger(availableNow=True)``: it reads
every file not yet recorded in the checkpoint, in as many micro-batches as
needed, and stops. The checkpoint makes every file count exactly once across
runs; a run that finds no new file writes nothing.

Batches are written with ``foreachBatch`` into the change-log folder shared
with snapshot loads (a streaming file sink's own folder would hide files
written by batch jobs). Each micro-batch goes to a sub-folder named by its
query and batch id with ``overwrite``, so a batch replayed after a failure replaces its
own output instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quaylake.sources import landing, sinks
from quaylake.workspace import run_clock


def stream_tag(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark stored for the stream when it began the checkpoint.

    Batch ids restart at 0 under a new checkpoint, also one at an old path.
    Output folders tagged with the stored id keep a new stream from overwriting
    the batches of an earlier one, while a restarted stream finds its own.
    """
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]


def _file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int | None,
    archive_dir: str | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        # Spark moves each file into the archive once the batch that read it
        # has committed; nothing is deleted.
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(landing_dir)


def ingest_changes(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    log_dir: str,
    checkpoint_dir: str,
    *,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    run_ts: dt.datetime | None = None,
    to_log: Callable[[DataFrame, dt.datetime], DataFrame] = landing.change_load,
) -> dt.datetime:
    """Append the change files that landed since the last run to the change log.

    ``to_log`` turns a batch of landed rows into change-log rows stamped with
    the run's load time; the default handles telemetry landing rows (rows of
    snapshot files are skipped, since they go through the snapshot load).
    Every row written by this run carries the same whole-second load time,
    which is returned.
    """
    run_ts = run_ts or run_clock()
    stream = _file_stream(spark, landing_dir, schema, max_files_per_trigger, archive_dir)
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = to_log(batch, run_ts)
        tag = stream_tag(spark, checkpoint_dir)
        sinks.append_load(rows, log_dir, f"stream-{tag}-{batch_id:08d}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return run_ts
