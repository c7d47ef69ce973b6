"""Join documents whose word shingles overlap, and name the groups that the links make.

The document by shingle incidence matrix is never whole anywhere. It is dealt out in binary
blocks of shingles, which tell how many documents hold each shingle. A document can only
have a link if enough of its shingles occur elsewhere; for those, the rarest shingles that a
link cannot miss lead to groups that may hold links. Within a group the matrix is multiplied
with its transpose, block by block, to count overlaps, and pairs below the bound that follows
from their sizes are discarded. In large groups, blocks that share none of these shingles are
not multiplied. Documents with equal shingle sets are one row of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.graph import components
from quaylake.llm.shingles import mixed, shingle_sets, text_slices
from quaylake.sources.tables import read_table
from quaylake.workspace import materialize

#: Shingles gathered before a piece of the matrix is dealt out.
PIECE = 1 << 20
#: Groups with more rows are multiplied in pairs of blocks of about half as many.
BLOCK_ROWS = 1000
#: A list of the sets in large groups is sent to all tasks if it is no longer than this (24 bytes each).
BROADCAST_ROWS = 1 << 20
BLOCK_COLUMNS = 4096


def set_name(grams: np.ndarray) -> int:
    """One signed 64-bit hash of a sorted shingle set."""
    total = np.array([grams.sum(), np.bitwise_xor.reduce(grams), len(grams)], np.uint64)
    return int(mixed(np.array([(mixed(total) * np.array([3, 5, 7], np.uint64)).sum()], np.uint64)).astype(np.int64)[0]) if len(grams) else 0


def _named(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, sizes = [], []
        for _, data, offsets in text_slices(batch.column("text")):
            sets = shingle_sets(data, offsets, k)
            names += map(set_name, sets)
            sizes += map(len, sets)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "name": pa.array(names, pa.int64()), "n_shingles": pa.array(sizes, pa.int64())})


def _pieces(batches: Iterator[pa.RecordBatch], k: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The matrix by blocks of shingles: the sets of a piece once (part of row 0), then its entries by part."""
    task, sets, held, piece = TaskContext.get().partitionId(), {}, 0, 0

    def dealt() -> pa.RecordBatch:
        names = np.fromiter(sets, np.int64, len(sets))
        sizes = np.fromiter(map(len, sets.values()), np.int64, len(sets))
        grams, rows = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
        part = (grams >> np.uint64(32)).astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        grams, rows = grams[order], rows[order]
        full = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
        key = (task << 24) + piece
        return pa.record_batch({
            "part": pa.array([key % parts, *full], pa.int32()), "piece": pa.array([key] * (1 + len(full)), pa.int64()),
            "names": pa.array([names.tobytes()] + [None] * len(full), pa.binary()),
            "counts": pa.array([sizes.tobytes()] + [None] * len(full), pa.binary()),
            "rows": pa.array([None] + [rows[cuts[p] : cuts[p + 1]].tobytes() for p in full], pa.binary()),
            "grams": pa.array([None] + [grams[cuts[p] : cuts[p + 1]].tobytes() for p in full], pa.binary())})

    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text")):
            for grams in shingle_sets(data, offsets, k):
                if len(grams) and (name := set_name(grams)) not in sets:
                    sets[name] = grams
                    held += len(grams)
                if held >= PIECE:
                    yield dealt()
                    sets, held, piece = {}, 0, piece + 1
    if sets:
        yield dealt()


PIECES = "part int, piece long, names binary, counts binary, rows binary, grams binary"


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the entries whose shingle another row holds too; ``counts`` says how many rows do."""
    blocks = []
    for batch in batches:
        heads = batch.filter(pc.is_valid(batch.column("names")))
        if heads.num_rows:
            yield heads
        blocks += batch.filter(pc.is_valid(batch.column("grams"))).select(["part", "piece", "rows", "grams"]).to_pylist()
    if not blocks:
        return
    grams = np.concatenate([np.frombuffer(b["grams"], np.uint64) for b in blocks])
    order = np.argsort(grams)
    ranked = grams[order]
    cuts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]]))
    counts = np.empty(len(grams), np.uint32)
    counts[order] = np.repeat(np.diff(cuts), np.diff(cuts))
    at = 0
    for b in blocks:
        rows = np.frombuffer(b["rows"], np.uint32)
        own, n = counts[at : at + len(rows)], grams[at : at + len(rows)]
        at += len(rows)
        if (keep := own > 1).any():
            yield pa.record_batch({
                "part": pa.array([b["part"]], pa.int32()), "piece": pa.array([b["piece"]], pa.int64()), "names": pa.array([None], pa.binary()),
                "counts": pa.array([own[keep].tobytes()], pa.binary()), "rows": pa.array([rows[keep].tobytes()], pa.binary()),
                "grams": pa.array([n[keep].tobytes()], pa.binary())})


def _linkable(piece: pa.Table, percent: int) -> pa.Table:
    """The sets of a piece that can have a link: their shared shingles, rarest first, and how many of them lead to others."""
    names, sizes, rows, grams, counts = [], [], [], [], []
    for b in piece.to_pylist():
        if b["names"] is not None:
            names, sizes = np.frombuffer(b["names"], np.int64), np.frombuffer(b["counts"], np.int64)
        else:
            rows.append(np.frombuffer(b["rows"], np.uint32))
            grams.append(np.frombuffer(b["grams"], np.uint64))
            counts.append(np.frombuffer(b["counts"], np.uint32))
    out = {"name": [], "size": [], "lead": [], "shared": []}
    if rows:
        rows, grams, counts = map(np.concatenate, (rows, grams, counts))
        order = np.lexsort((grams, counts, rows))
        cuts = np.searchsorted(rows[order], np.arange(len(names) + 1))
        grams = grams[order]
        least = -(-percent * sizes // 100)
        for i in np.flatnonzero(np.diff(cuts) >= least):
            out["name"].append(int(names[i]))
            out["size"].append(int(sizes[i]))
            out["lead"].append(int(cuts[i + 1] - cuts[i] - least[i] + 1))
            out["shared"].append(grams[cuts[i] : cuts[i + 1]].tobytes())
    return pa.table({"name": pa.array(out["name"], pa.int64()), "size": pa.array(out["size"], pa.int64()),
                     "lead": pa.array(out["lead"], pa.int64()), "shared": pa.array(out["shared"], pa.binary())})


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, leads = batch.column("name").to_numpy(), batch.column("lead").to_numpy()
        grams = [np.frombuffer(x, np.int64)[:n] for x, n in zip(batch.column("shared").to_pylist(), leads, strict=True)]
        if grams:
            yield pa.record_batch({"gram": pa.array(np.concatenate(grams)), "name": pa.array(np.repeat(names, leads))})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shingles that each two sets share: the incidence matrix times its transpose, some columns at a time."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    columns, rows = (np.cumsum(common) - 1)[columns[keep := common[columns]]], rows[keep]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    for start in range(0, int(common.sum()), BLOCK_COLUMNS):
        a, b = np.searchsorted(columns, [start, start + BLOCK_COLUMNS])
        block = np.zeros((len(sets), min(BLOCK_COLUMNS, int(common.sum()) - start)), np.float32)
        block[rows[a:b], columns[a:b] - start] = 1
        total += block @ block.T
    return total


def _links(group: pa.Table, percent: int) -> pa.Table:
    """Edges that join all linked sets of a group: each set with the smallest name it reaches."""
    first = dict(zip(group.column("name").to_pylist(), zip(group.column("size").to_pylist(), group.column("shared").to_pylist(), strict=True), strict=True))
    names = np.array(sorted(first), np.int64)
    sizes = np.array([first[n][0] for n in names.tolist()], np.float64)
    shared = overlaps([np.frombuffer(first[n][1], np.uint64) for n in names.tolist()])
    linked = 100.0 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(names)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(names)).min(axis=1)
        label = label[label]
    moved = label != np.arange(len(names))
    return pa.table({"a": pa.array(names[moved]), "b": pa.array(names[label[moved]])})


def block_pairs(leads: DataFrame, hubs: DataFrame, groups: DataFrame) -> DataFrame:
    """``(name, component, low, high)``: the pairs of blocks in which each set of ``groups (node, component)`` has to be multiplied.

    A small group is one block. In others, sets whose rarest shingles lead to the same set lie
    in one block, and a set goes only to blocks that hold one of its leading shingles, so a
    long chain of loosely related sets costs work in proportion to its length.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    named = groups.withColumnRenamed("node", "name").join(sizes, "component").select("name", "component", "n")
    small = named.where(F.col("n") <= BLOCK_ROWS).select("name", "component", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    large = materialize(named.where(F.col("n") > BLOCK_ROWS))
    rows = large.count()
    if not rows:
        return small
    marks = materialize(leads.join(F.broadcast(large) if rows <= BROADCAST_ROWS else large, "name").join(hubs, "gram"))
    anchors = marks.groupBy("name", "component", "n").agg(F.min("hub").alias("anchor"))
    crowds = anchors.groupBy("component", "anchor").agg(F.count(F.lit(1)).alias("crowd"))
    own = F.xxhash64("anchor", F.pmod(F.xxhash64("name"), F.ceil(2 * F.col("crowd") / BLOCK_ROWS)))
    shared = F.pmod(F.xxhash64("anchor"), F.ceil(2 * F.col("n") / BLOCK_ROWS))
    blocks = anchors.join(crowds, ["component", "anchor"]).select("name", F.when(4 * F.col("crowd") > BLOCK_ROWS, own).otherwise(shared).alias("block"))
    held = materialize(marks.select("gram", "name", "component").join(blocks, "name"))
    others = held.select("gram", F.col("block").alias("other")).distinct()
    pairs = held.join(others, "gram").select("name", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return small.union(pairs.distinct())


def shingle_components(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                       percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when the distinct shingles they share are at least ``percent`` percent
    of those either has. ``component_id`` is the smallest id reachable over links. Words are
    split at ASCII white space, A-Z in lower case. A text of fewer words than a shingle is one
    shingle; a missing or empty one has none, links with nothing and is its own component.
    Rows without an id take part; a component of only such rows has no id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    named = materialize(texts.mapInArrow(lambda b: _named(b, words), f"doc_id {id_type}, name long, n_shingles long"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * width
    shared = (texts.select("text").mapInArrow(lambda b: _pieces(b, words, parts), PIECES)
              .repartition(width, "part").mapInArrow(_shared, PIECES))
    sets = materialize(shared.groupBy("piece").applyInArrow(
        lambda piece: _linkable(piece, percent), "name long, size long, lead long, shared binary"))
    leads = sets.mapInArrow(_leads, "gram long, name long")
    hubs = leads.groupBy("gram").agg(F.min("name").alias("hub"), F.max("name").alias("other")).where("hub <> other").drop("other")
    groups = components(leads.join(hubs, "gram").where("name <> hub").select(F.col("name").alias("a"), F.col("hub").alias("b")))
    dealt = sets.join(block_pairs(leads, hubs, groups), "name")
    links = dealt.select("component", "low", "high", "name", "size", "shared").groupBy("component", "low", "high").applyInArrow(
        lambda group: _links(group, percent), "a long, b long")
    reach = components(links)
    smallest = named.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("least"))
    joined = smallest.join(reach.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = joined.join(least, "component").select("name", "component_id")
    empty = named.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.where("n_shingles > 0").join(ids, "name").select("doc_id", "n_shingles", "component_id").union(empty)


def one_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **how: int) -> DataFrame:
    """``docs`` without the rows whose component has a smaller id; rows that share that id all stay, and so do rows without an id."""
    found = shingle_components(docs, id_col=id_col, text_col=text_col, **how)
    copies = found.where("component_id < doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of distinct five-word shingles and its group of near copies."""
    return shingle_components(read_table(spark, root, "documents"))
