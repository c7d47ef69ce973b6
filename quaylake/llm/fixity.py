"""Store pages as WARC records, read WARC files, and audit replicas of the archives.

The records of an archive, in order of offset, are hashed into a tree of offset ranges. Two
replicas compare their roots; only ranges that differ are opened, down to the records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.workspace import materialize

#: Bits of the offset that the ranges of each level leave out, from the leaves' parents (64 kB) to the root (a whole archive).
LEVELS = (16, 20, 24, 63)
#: What ends a record, and what ends its header.
GAP = b"\r\n\r\n"
#: Pages without an id are spread over this many archives of their own.
NAMELESS_ARCHIVES = 1000
#: Bytes that leave a reading task, or enter a decompressor, at a time.
CHUNK = 1 << 22


def warc_records(pages: DataFrame, *, per_archive: int = 2000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``(archive, record_id, record)``: a resource record for every row of ``pages (page_id, url, html)``.

    Archives hold the pages of ``per_archive`` consecutive ids. Pages without an id get a negative
    one from their content. A missing page or address is an empty one. ``date`` is the time of capture.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    content = F.xxhash64("url", "html")
    record_id = F.coalesce(F.col("page_id").cast("long"), content.bitwiseOR(F.lit(-(2**63))))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), record_id.cast("string"),
                    F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_archive), -1 - F.pmod(content, F.lit(NAMELESS_ARCHIVES))).alias("archive"),
        record_id.alias("record_id"), F.concat(F.encode(head, "UTF-8"), body, F.lit(GAP)).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write ``(archive, record_id, record)`` as one WARC file for each archive, in order of id."""
    text = F.expr(f"substring(record, 1, octet_length(record) - {len(GAP)})").cast("string").alias("value")
    ordered = records.repartition("archive").sortWithinPartitions("archive", "record_id", "record")
    ordered.select("archive", text).write.partitionBy("archive").option("lineSep", GAP.decode()).text(folder)


def _member(data: memoryview, at: int) -> tuple[int, bytes]:
    """The end and the content of the gzip member at ``at``."""
    unpacker, parts, fed = zlib.decompressobj(31), [], at
    while not unpacker.eof and fed < len(data):
        parts.append(unpacker.decompress(data[fed : fed + CHUNK // 64]))
        fed = min(fed + CHUNK // 64, len(data))
    if not unpacker.eof:
        raise zlib.error("the member is cut short")
    return fed - len(unpacker.unused_data), b"".join(parts)


def split_records(data: bytes) -> Iterator[tuple[int, str | None, bytes]]:
    """Offset, id and bytes of each record of a WARC file, plain or with one gzip member for each record.

    A record whose header or length is damaged ends where the next one starts; nothing is left out.
    """
    at, view = 0, memoryview(data)
    while at < len(data):
        packed = data.startswith(b"\x1f\x8b", at)
        end = record = None
        if packed:
            try:
                end, record = _member(view, at)
            except zlib.error:
                pass
            head = record[: record.find(GAP) + 2] if record else b""
        else:
            body = data.find(GAP, at) + len(GAP)
            head = data[at : body - 2] if body >= len(GAP) and data.startswith(b"WARC/", at) else b""
            if size := re.search(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", head, re.IGNORECASE):
                stop = body + int(size[1]) + len(GAP)
                end = stop if data[stop - len(GAP) : stop] == GAP else None
        if end is None:
            start = b"\x1f\x8b\x08" if packed else GAP + b"WARC/"
            found = data.find(start, at + 1)
            end = len(data) if found < 0 else found + (0 if packed else len(GAP))
        name = re.search(rb"\r\nwarc-record-id:[ \t]*(.*?)[ \t]*\r\n", head, re.IGNORECASE)
        yield at, name[1].decode("utf-8", "replace") if name else None, data[at:end] if record is None else record
        at = end


def _records_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", "offset", "record_id", "record"]
    types = [pa.string(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content"), strict=True):
            rows, size = [], 0
            for offset, name, record in split_records(content.as_py()):
                rows.append((archive, offset, name, record))
                size += len(record)
                if size >= CHUNK:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(archive, offset, record_id, record)`` of all WARC files of up to 2 GB under ``folder``.

    An archive is named by its folder if that is called ``archive=name``, else by its file.
    """
    files = spark.read.format("binaryFile").load(folder)
    name = F.col("archive").cast("string") if "archive" in files.columns else F.element_at(F.split("path", "/"), -1)
    return files.select(name.alias("archive"), "content").mapInArrow(_records_of_files, "archive string, offset long, record_id string, record binary")


@dataclass(frozen=True)
class HashTree:
    """Hashes of records, and of the offset ranges of each level from the smallest to whole archives."""

    records: DataFrame
    ranges: tuple[DataFrame, ...]


def range_of(level: int) -> Column:
    return F.shiftright("offset", LEVELS[level]).alias("range")


def record_hashes(records: DataFrame) -> DataFrame:
    """``(archive, offset, record_id, hash)``. Records leave the tasks that read them only as hashes.

    Records without an ``offset`` follow each other in order of id.
    """
    hashed = records.select("archive", "record_id", F.sha2("record", 256).alias("hash"), *(["offset"] if "offset" in records.columns else [F.octet_length("record").alias("size")]))
    if "size" in hashed.columns:
        before = Window.partitionBy("archive").orderBy("record_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
        hashed = hashed.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return hashed.select("archive", "offset", "record_id", "hash")


def hash_tree(records: DataFrame) -> HashTree:
    """Hash ``(archive, record_id, record)``, with an ``offset`` if it is known."""
    leaves = materialize(record_hashes(records))
    below, levels = leaves, []
    for level in range(len(LEVELS)):
        children = F.array_sort(F.collect_list(F.struct("offset", "hash")))
        text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["offset"], c["hash"])), "\n")
        below = materialize(below.groupBy("archive", range_of(level)).agg(F.min("offset").alias("offset"), F.sha2(text, 256).alias("hash")))
        levels.append(below)
    return HashTree(leaves, tuple(levels))


def damaged_records(ours: HashTree, theirs: HashTree) -> DataFrame:
    """``(archive, offset, record_id, fault)`` of the records in which two replicas differ.

    ``fault`` is ``changed``, ``missing`` (only ours has the record) or ``extra``. Records that are
    whole but stand at another offset, because bytes before them were lost, are not reported.
    Copies of a record with one id are one row, and so are all records of an archive whose id is unreadable.
    """
    open_ranges = None
    for level in reversed(range(len(LEVELS))):
        sides = [tree.ranges[level] for tree in (ours, theirs)]
        if open_ranges is not None:
            sides = [s.join(open_ranges, (s["archive"] == open_ranges["in"]) & (F.shiftright(s["offset"], LEVELS[level + 1]) == open_ranges["at"]), "left_semi") for s in sides]
        a, b = (s.select("archive", "range", F.col("hash").alias(name)) for s, name in zip(sides, ("a", "b"), strict=True))
        differ = a.join(b, ["archive", "range"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
        open_ranges = materialize(differ.select(F.col("archive").alias("in"), F.col("range").alias("at")))
    sides = [tree.records.join(open_ranges, (F.col("archive") == F.col("in")) & (F.shiftright("offset", LEVELS[0]) == F.col("at")), "left_semi")
             .select("archive", "record_id", "hash", "offset", F.lit(side).alias("side")) for side, tree in ((1, ours), (-1, theirs))]
    # Equal records cancel out wherever they stand.
    left = sides[0].union(sides[1]).groupBy("archive", "record_id", "hash").agg(F.sum("side").alias("side"), F.min("offset").alias("offset")).where("side <> 0")
    fault = F.when(F.min("side") > 0, "missing").when(F.max("side") < 0, "extra").otherwise("changed")
    offset = F.coalesce(F.min(F.when(F.col("side") > 0, F.col("offset"))), F.min("offset"))
    return left.groupBy("archive", "record_id").agg(offset.alias("offset"), fault.alias("fault")).select("archive", "offset", "record_id", "fault")
