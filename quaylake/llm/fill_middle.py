"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut after two of its lines. The three parts get sentinels in a byte array, and the
blocks change places there by rotation: two blocks are reversed each and then together. The
same rotation the other way restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.llm.shingles import text_slices
from quaylake.sources.tables import read_table

#: Marks in front of the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` in place."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def arranged(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text cut at two bytes, as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``)."""
    prefix, suffix, middle = marks
    data = bytearray(text)
    data[second:second] = suffix
    data[first:first] = middle
    data[:0] = prefix
    moved = second + len(prefix) + len(middle)
    rotate(data, len(prefix) + first if form == "psm" else 0, moved, len(data))
    return data


def put_back(output: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """The text that ``arranged`` got."""
    if form == "plain":
        return output
    prefix, suffix, middle = marks
    data = bytearray(output)
    start = data.index(suffix)
    rotate(data, start, data.index(middle if form == "psm" else prefix), len(data))
    for mark in (suffix, middle, prefix):
        at = data.index(mark)
        del data[at : at + len(mark)]
    return bytes(data)


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string(), safe=False)


def _cut(batches: Iterator[pa.RecordBatch], rate: int, suffix_first: int, marks: tuple[bytes, bytes, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            part = batch.slice(row, len(offsets) - 1)
            n, forms, outputs, sizes = [], [], [], []
            for a, b, (h1, h2, h3, h4) in zip(offsets[:-1], offsets[1:], part.column("draws").to_pylist(), strict=True):
                own = data[a:b]
                text = own.tobytes()
                ends = np.flatnonzero(own == 10) + 1
                ends = np.concatenate([[0], ends, [] if text.endswith(b"\n") or not text else [len(text)]]).astype(np.int64)
                n.append(len(ends) - 1)
                if not text or h3 % 100 >= rate or any(mark in text for mark in marks):
                    forms.append("plain")
                    outputs.append(text)
                    sizes.append((None, None))
                    continue
                first, second = sorted((int(ends[h1 % len(ends)]), int(ends[h2 % len(ends)])))
                forms.append("spm" if h4 % 100 < suffix_first else "psm")
                outputs.append(bytes(arranged(text, first, second, forms[-1], marks)))
                sizes.append((_characters(own[:first]), _characters(own[first:second])))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n": pa.array(n, pa.int64()), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array([p for p, _ in sizes], pa.int64()), "middle_chars": pa.array([m for _, m in sizes], pa.int64()),
                "output": _strings(outputs)})


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rate: int = 100, suffix_first: int = 50,
                   seed: int = 7, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    A text of ``n`` lines is cut after two numbers of lines drawn from a hash of seed and id.
    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with the
    suffix in front (``spm``, else ``psm``). Empty texts and texts that hold a sentinel stay as
    they are (``plain``, no sizes). A missing text is empty; rows without an id share their draws.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(drawn, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), draws.alias("draws"))
    marks = tuple(s.encode() for s in sentinels)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _cut(batches, rate, suffix_first, marks),
                           f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(rows: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``rows`` with the original ``text`` in place of ``output``, rebuilt from ``output`` and ``form`` alone."""
    at, marks = rows.columns.index("output"), tuple(s.encode() for s in sentinels)

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("output")):
                part = batch.slice(row, len(offsets) - 1)
                texts = [put_back(data[a:b].tobytes(), form, marks)
                         for a, b, form in zip(offsets[:-1], offsets[1:], part.column("form").to_pylist(), strict=True)]
                yield part.set_column(at, "text", _strings(texts))

    fields = [T.StructField("text", T.StringType()) if f.name == "output" else f for f in rows.schema]
    return rows.mapInArrow(back, T.StructType(fields))


def middle_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where it was cut, its form, and hashes of the rearranged and of the restored text."""
    cut = fill_in_middle(read_table(spark, root, "documents")).withColumn("output_sha256", F.sha2("output", 256))
    return restored(cut).withColumn("restored_sha256", F.sha2("text", 256)).drop("text")
