"""Cut byte strings that already occur earlier in the corpus.

Every string of a given length has an anchor: the smallest hash among its short pieces. Equal
strings have equal anchors, so consecutive strings with one anchor travel as one run and only
runs with equal anchors can share strings. Runs that are equal as a whole are settled by their
hash. The others send their bytes to the task of their anchor, which sorts the suffixes there:
prefix polynomial hashes and binary search find how far two suffixes agree, a mergesort
compares by that, and neighbours are verified byte by byte.

A phrase that stands in very many texts would send a run of each to one task. Such anchors are
found beforehand in a few windows of the texts, and their strings travel alone, each to the task
of its own hash, where equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.shingles import BASE, INVERSE, mixed, powers
from quaylake.llm.text import row_key
from quaylake.sources.tables import read_table
from quaylake.workspace import fresh_dir, materialize

#: Bytes of a text whose strings are anchored at a time; longer texts are cut with an overlap.
SEGMENT = 1 << 22
_AT = np.uint64(SEGMENT * 2 - 1)
#: Bytes of open runs that are sorted together; all runs of an anchor that isn't crowded are.
SORTED_BYTES = 1 << 17
#: Crowded anchors are looked for in one of EVERY windows of WINDOW bytes; they lead to at least CROWD different runs there.
WINDOW, EVERY, CROWD = 1 << 14, 100, 100
#: Tasks are sent at most this many crowded anchors, the heaviest; each other one leads to under two in MOST of all runs.
MOST = 1 << 20
NONE = np.zeros(0, np.int64)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    terms = mixed(data.astype(np.uint64) + np.uint64(1)) if len(data) < 256 else mixed(np.arange(1, 257, dtype=np.uint64))[data]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms * powers(BASE, len(data)), dtype=np.uint64)])


def span_hashes(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return (sums[starts + lengths] - sums[starts]) * powers(INVERSE, len(sums))[starts]


def anchored_runs(data: np.ndarray, length: int, piece: int, crowded: np.ndarray = NONE) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first start, number of strings, the anchor's hash and the hash of all their bytes.

    A string whose anchor is among the sorted ``crowded`` ones is a run of its own, and its hash is mixed into the anchor's.
    """
    sums = prefix_sums(data)
    hashes = mixed(span_hashes(sums, np.arange(len(data) - piece + 1), piece))
    least, width, want = (hashes & ~_AT) | np.arange(len(hashes), dtype=np.uint64), 1, length - piece + 1
    while width < want:
        step = min(width, want - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    cuts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(np.append(cuts, len(least)))
    anchor = hashes[(least[cuts] & _AT).astype(np.int64)].astype(np.int64)
    alone = np.zeros(len(cuts), bool)
    if len(crowded):
        alone = crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)] == anchor
    if alone.any():
        times = np.where(alone, sizes, 1)
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        cuts, sizes, anchor, alone = np.repeat(cuts, times) + within, np.repeat(np.where(alone, 1, sizes), times), np.repeat(anchor, times), np.repeat(alone, times)
    whole = mixed(span_hashes(sums, cuts, sizes + length - 1) + sizes.astype(np.uint64)).astype(np.int64)
    anchor[alone] = mixed((anchor[alone] + whole[alone]).astype(np.uint64)).astype(np.int64)
    return cuts, sizes, anchor, whole


def _glimpsed(batches: Iterator[pa.RecordBatch], length: int, piece: int, every: int) -> Iterator[pa.RecordBatch]:
    """Anchors and hashes of the runs in some windows of the texts."""
    for batch in batches:
        found = []
        for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text"), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            windows = np.arange(0, len(data) - length + 1, WINDOW)
            chosen = mixed(windows.astype(np.uint64) + np.uint64(key % 2**64)) % np.uint64(every) == 0
            found += [anchored_runs(data[at : at + WINDOW + length - 1], length, piece)[2:] for at in windows[chosen].tolist()]
        if found:
            anchor, whole = map(np.concatenate, zip(*found, strict=True))
            yield pa.record_batch({"part": pa.array(anchor), "whole": pa.array(whole)})


def crowded_anchors(texts: DataFrame, length: int, piece: int) -> np.ndarray:
    """Sorted anchors that lead to very many different runs, at most ``MOST``. Which ones are found decides where strings meet, not what is found."""
    every, magnitude = EVERY, F.floor(F.log2("count"))
    runs = texts.select("row_key", "text").mapInArrow(lambda b: _glimpsed(b, length, piece, every), "part long, whole long").distinct()
    found = materialize(runs.groupBy("part").count().where(F.col("count") >= CROWD))
    sizes = sorted(found.groupBy(magnitude.alias("magnitude")).agg(F.count("part").alias("n")).collect(), reverse=True)
    fitting = [r.magnitude for r, total in zip(sizes, np.cumsum([r.n for r in sizes]), strict=True) if total <= MOST]
    if not fitting:
        return NONE
    return np.sort(found.where(magnitude >= min(fitting)).select("part").toArrow().column("part").to_numpy())


RUNS = "part long, covered boolean, row_key long, place long, start long, size int, whole long"


def settled(anchor: np.ndarray, key: np.ndarray, place: np.ndarray, start: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which runs repeat an earlier equal one."""
    order = np.lexsort((start, place, whole, anchor))
    again = np.zeros(len(order), bool)
    same = (whole[order][1:] == whole[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
    # Rows alike in id and text are one document: a run and its double both count as the first.
    first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
    twin = (place[order] == place[order][first]) & (start[order] == start[order][first])
    again[order] = ~twin
    return again


def _runs(batches: Iterator[pa.RecordBatch], length: int, piece: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for key, place, text in zip(*(batch.column(c).to_pylist() for c in ("row_key", "place", "text")), strict=True):
            data = np.frombuffer(text, np.uint8) if text else np.zeros(0, np.uint8)
            for at in range(0, max(1, len(data) - length + 1), SEGMENT - length + 1):
                if len(own := data[at : at + SEGMENT]) >= length:
                    start, size, anchor, whole = anchored_runs(own, length, piece, crowded)
                    found.append((anchor, np.full(len(start), key), np.full(len(start), place), start + at, size, whole))
        if found:
            anchor, key, place, start, size, whole = map(np.concatenate, zip(*found, strict=True))
            again = settled(anchor, key, place, start, whole)
            yield pa.record_batch([pa.array(np.where(again, key, anchor)), pa.array(again), pa.array(key), pa.array(place), pa.array(start.astype(np.int64)),
                                   pa.array(size.astype(np.int32)), pa.array(whole)], names=["part", "covered", "row_key", "place", "start", "size", "whole"])


def _settled_or_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the runs of some anchors: those that repeat an earlier run, and those whose anchor leads to other runs too."""
    parts = []
    for batch in batches:
        done = batch.column("covered")
        yield batch.filter(done).drop_columns(["whole"])
        parts.append(batch.filter(pa.array(~done.to_numpy(zero_copy_only=False))))
    if not parts or not (table := pa.Table.from_batches(parts)).num_rows:
        return
    anchor, key, place, start, whole = (table.column(c).to_numpy() for c in ("part", "row_key", "place", "start", "whole"))
    again = settled(anchor, key, place, start, whole)
    first = np.flatnonzero(~again)
    _, group, counts = np.unique(anchor[first], return_inverse=True, return_counts=True)
    keep = again.copy()
    keep[first] = counts[group] > 1
    table = table.set_column(1, "covered", pa.array(again)).filter(pa.array(keep)).drop_columns(["whole"])
    yield from table.to_batches()


def _bytes_of_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["part"], key, place, r["start"], text[r["start"] : r["start"] + r["size"] + length - 1])
                for key, place, text, runs in zip(*(batch.column(c).to_pylist() for c in ("row_key", "place", "text", "runs")), strict=True) for r in runs]
        if rows:
            part, key, place, start, held = zip(*rows, strict=True)
            yield pa.record_batch({"part": pa.array(part, pa.int64()), "row_key": pa.array(key, pa.int64()), "place": pa.array(place, pa.int64()),
                                   "start": pa.array(start, pa.int64()), "held": pa.array(held, pa.binary())})


class Suffixes:
    """Suffixes of a byte buffer, compared over ``length`` bytes by hashes of spans of 1, 2, 4, ... bytes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length = np.concatenate([data, np.zeros(2 * length, np.uint8)]), length
        sums = prefix_sums(self.data)
        self.steps = [1 << i for i in reversed(range(length.bit_length()))]
        self.spans = {s: span_hashes(sums, np.arange(len(self.data) - s + 1), s) for s in self.steps}
        wide = self.data.astype(np.uint64)
        self.heads = sum(wide[i : len(wide) - 7 + i] << np.uint64(56 - 8 * i) for i in range(8))

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes agree, at most ``length``, by binary search."""
        n = np.zeros(len(a), np.int64)
        for s in self.steps:
            n += s * ((n + s <= self.length) & (self.spans[s][a + n] == self.spans[s][b + n]))
        return n

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Most suffixes differ in their first eight bytes; only the others are searched."""
        one, two = self.heads[a], self.heads[b]
        out = one < two
        deep = np.flatnonzero(one == two)
        a, b = a[deep], b[deep]
        n = self.agree(a, b)
        out[deep] = (n < self.length) & (self.data[a + n] < self.data[b + n])
        return out

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """A mergesort whose merges place all elements at once: each by its rank in the other half."""
        order, width = starts.copy(), 1
        n = len(order)
        while width < n:
            index = np.arange(n)
            block = index // (2 * width) * (2 * width)
            left = index < block + width
            low = np.where(left, np.minimum(block + width, n), block)
            begin, high = low.copy(), np.where(left, np.minimum(block + 2 * width, n), np.minimum(block + width, n))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                own, other, on_left = order[open_], order[middle], left[open_]
                # From the left half, go past smaller ones; from the right half, past smaller and equal ones.
                first, second = np.where(on_left, other, own), np.where(on_left, own, other)
                past = self.less(first, second) == on_left
                low[open_] = np.where(past, middle + 1, low[open_])
                high[open_] = np.where(past, high[open_], middle)
            merged = np.empty_like(order)
            merged[np.where(left, index, index - width) + low - begin] = order
            order, width = merged, 2 * width
        return order


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Take the runs, which come by anchor, some anchors at a time."""
    waiting, size = [], 0
    for batch in batches:
        anchors = batch.column("part").to_numpy()
        ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
        bytes_to = np.cumsum(pc.binary_length(batch.column("held")).to_numpy().astype(np.int64))
        begin = 0
        for end in ends.tolist() if len(anchors) else ():
            # The anchor before this boundary is complete unless the boundary is the batch's end.
            if begin == 0 and waiting and size >= SORTED_BYTES and waiting[-1].column("part")[-1].as_py() != anchors[0]:
                yield from _repeated_strings(pa.Table.from_batches(waiting), length)
                waiting, size = [], 0
            if end < len(anchors) and size + bytes_to[end - 1] - (bytes_to[begin - 1] if begin else 0) >= SORTED_BYTES:
                yield from _repeated_strings(pa.Table.from_batches([*waiting, batch.slice(begin, end - begin)]), length)
                waiting, size, begin = [], 0, end
        if begin < len(anchors):
            waiting.append(batch.slice(begin))
            size += int(bytes_to[-1] - (bytes_to[begin - 1] if begin else 0))
    if waiting:
        yield from _repeated_strings(pa.Table.from_batches(waiting), length)


def _repeated_strings(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Strings of open runs that an earlier run holds too, as spans of consecutive starts."""
    held = table.column("held").to_pylist()
    key, place, start = (table.column(c).to_numpy() for c in ("row_key", "place", "start"))
    sizes = np.array([len(h) - length + 1 for h in held])
    data = np.frombuffer(b"".join(held), np.uint8)
    run = np.repeat(np.arange(len(held)), sizes)
    within = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = within + run * (length - 1) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    suffixes = Suffixes(data, length)
    # A string whose hash stands alone has no equal; the rest is sorted.
    _, group, counts = np.unique(span_hashes(prefix_sums(data), at, length), return_inverse=True, return_counts=True)
    some = np.flatnonzero(counts[group] > 1)
    if not len(some):
        return
    number = np.zeros(len(data), np.int64)
    number[at[some]] = some
    ranked = number[suffixes.sort(at[some])]
    a, b = at[ranked[:-1]], at[ranked[1:]]
    same = suffixes.agree(a, b) == length
    for i in range(length):  # hashes that collide would show here
        same &= data[a + i] == data[b + i]
    group = np.concatenate([[0], np.cumsum(~same)])
    order = np.lexsort((start[run[ranked]] + within[ranked], place[run[ranked]], group))
    ranked, group = ranked[order], group[order]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(len(group)), 0))
    where = start[run] + within
    later = np.sort(ranked[(place[run[ranked]] != place[run[ranked[first]]]) | (where[ranked] != where[ranked[first]])])
    if len(later):
        cuts = np.flatnonzero(np.concatenate([[True], (later[1:] != later[:-1] + 1) | (run[later[1:]] != run[later[:-1]])]))
        yield pa.record_batch({"row_key": pa.array(key[run[later[cuts]]]), "start": pa.array(where[later[cuts]]),
                               "size": pa.array(np.diff(np.append(cuts, len(later))).astype(np.int32))})


def repeated_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 100, piece: int = 16) -> DataFrame:
    """``(row_key, spans)``: for texts with repeats, the starts and numbers of ``length``-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one. Texts are UTF-8
    bytes; a missing text is empty. Rows alike in id and text are one document; rows without
    an id come first.
    """
    spark = docs.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row_key"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("place"),
                        F.encode(F.col(text_col), "UTF-8").alias("text")).where(F.octet_length("text") >= length)
    crowded = crowded_anchors(texts, length, piece)
    runs = texts.mapInArrow(lambda b: _runs(b, length, piece, crowded), RUNS).repartition(width, "part")
    out = fresh_dir(spark, "repeated-runs")
    runs.mapInArrow(_settled_or_open, RUNS.removesuffix(", whole long")).write.parquet(out)
    known = spark.read.parquet(out)
    wanted = known.where("not covered").groupBy("row_key").agg(F.collect_set(F.struct("part", "start", "size")).alias("runs"))
    pieces = texts.join(wanted, "row_key").mapInArrow(lambda b: _bytes_of_runs(b, length), "part long, row_key long, place long, start long, held binary")
    fine = pieces.repartition(width, "part").sortWithinPartitions("part").mapInArrow(lambda b: _repeats(b, length), "row_key long, start long, size int")
    spans = known.where("covered").select("row_key", "start", "size").union(fine)
    return spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "size")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text, kept, end, removed, n = text or b"", [], 0, 0, 0
            for start, stop in sorted((s["start"], s["start"] + s["size"] + length - 1) for s in spans or ()):
                if start > end or not n:
                    kept.append(text[end:start])
                    n += 1
                    end = start
                removed += max(0, stop - end)
                end = max(end, stop)
            kept.append(text[end:])
            rows.append((len(text), removed, n, b"".join(kept)))
        if rows:
            sizes, removed, n, kept = zip(*rows, strict=True)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                   "n_spans": pa.array(n, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 100, piece: int = 16) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row: the bytes that stay once repeated strings are cut."""
    spans = repeated_spans(docs, id_col=id_col, text_col=text_col, length=length, piece=piece)
    texts = docs.select(F.col(id_col).alias("doc_id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"), F.encode(F.col(text_col), "UTF-8").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        lambda b: _cut(b, length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier text of at least 100 bytes, in how many places, and a hash of the rest."""
    cut = without_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
