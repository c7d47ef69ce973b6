"""Drop lines that many documents repeat, keeping them in one document.

Only DataFrame functions are used. Lines become 128-bit hashes of their keys, are
range-partitioned by hash and sorted by document; a streaming rank of the documents counts
those that hold a line and finds the one that keeps it. Documents get a sparse bitmap of the
lines to keep, and texts are cut only where a caller asks for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.text import WHITE_SPACE, lower_ascii, row_key, whole
from quaylake.sources.tables import read_table
from quaylake.workspace import materialize

#: Parts into which the documents holding one line are dealt, so that a line found everywhere is sorted by many tasks.
SLABS = 64


def keep_bitmaps(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Sparse bitmaps of the lines each document keeps: ``(row_key, keep, n_dropped)``.

    A line's key is the line without white space at its ends, A-Z in lower case. Keys of at
    least ``min_chars`` characters held by at least ``min_docs`` documents stay only in the
    document with the largest id, where every repeat stays. ``keep`` maps a line number
    divided by 64 to a mask of kept lines; a missing entry keeps all 64. Documents that lose
    nothing have no row. Rows sharing an id are one document; rows without an id are one
    document before all others; missing texts are one empty line.
    """
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    rows = docs.select(doc.alias("doc"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"),
                       F.posexplode(F.split(whole(F.col(text_col)), "\n", -1)).alias("line", "words"))
    key = lower_ascii(F.btrim(F.col("words"), F.lit(WHITE_SPACE)))
    lines = materialize(rows.withColumn("words", key).where(F.char_length("words") >= min_chars)
             .select("doc", "row_key", "line", F.xxhash64("words").alias("h"), F.xxhash64(F.lit(7), "words").alias("g"),
                     F.pmod(F.xxhash64("doc"), F.lit(SLABS)).alias("slab")))
    held = Window.partitionBy("h", "g", "slab").orderBy(F.desc("doc"))
    slabs = (lines.repartitionByRange("h", "slab")
             .withColumn("nth", F.dense_rank().over(held))
             .groupBy("h", "g", "slab").agg(F.max("doc").alias("keeper"), F.max("nth").alias("holders")))
    line = Window.partitionBy("h", "g")  # as many rows as there are slabs, at most
    repeated = (slabs.select("h", "g", "slab", F.max("keeper").over(line).alias("keeper"), F.sum("holders").over(line).alias("holders"))
                .where(F.col("holders") >= min_docs).drop("holders"))
    dropped = lines.join(repeated, ["h", "g", "slab"]).where(F.col("doc") < F.col("keeper"))
    masks = dropped.groupBy("row_key", F.expr("line div 64").cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(line % 64 as int)))").alias("mask"))
    return masks.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("mask")))).alias("keep"),
        F.sum(F.bit_count("mask")).alias("n_dropped"))


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines its bitmap drops."""
    def kept(_: Column, i: Column) -> Column:
        mask = F.try_element_at(keep, F.floor(i / 64).cast("int"))
        return mask.isNull() | (F.call_function("getbit", mask, (i % 64).cast("int")) == 1)

    return F.when(keep.isNull(), whole(text)).otherwise(F.array_join(F.filter(F.split(whole(text), "\n", -1), kept), "\n"))


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rule: int) -> DataFrame:
    """``docs`` with repeated lines cut from the text; every row and every other column stays.

    See ``keep_bitmaps`` for the rule. A missing text comes back empty.
    """
    bitmaps = keep_bitmaps(docs, id_col=id_col, text_col=text_col, **rule)
    packed = docs.select(F.struct("*").alias("row"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    joined = packed.join(bitmaps, "row_key", "left")
    return joined.select(*[(kept_text(F.col("row")[c], F.col("keep")) if c == text_col else F.col("row")[c]).alias(c)
                           for c in docs.columns])


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, the bitmap and a hash of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    joined = docs.withColumn("row_key", row_key(F.col("doc_id"), F.col("text"))).join(keep_bitmaps(docs), "row_key", "left")
    return joined.select(
        "doc_id", F.size(F.split(whole(F.col("text")), "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"), "keep")
