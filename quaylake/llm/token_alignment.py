"""Align the tokens of two tokenizers over the same texts.

Both cut a text into spans that cover all its bytes. The start of every token of one side finds
the token of the other side that covers it; both directions together give all overlaps, and
places where tokens of both sides end cut them into groups. Over the whole corpus, the number of
documents in which two token ids overlap tells which id is another's usual counterpart.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.shingles import text_slices
from quaylake.llm.token_counts import PATTERN
from quaylake.sources.tables import read_table
from quaylake.workspace import fresh_dir

#: Distinct id pairs of documents gathered before they are numbered together.
PIECE = 1 << 22
#: What stands before a token's id in the text of the groups: nothing, or the sign between tokens, sides or groups.
SIGNS = ("", ",", "|", ";")


@dataclass(frozen=True)
class Tokens:
    """A tokenizer: ids of a batch of texts, one array each; the bytes of every id; every id as text behind each sign."""

    encode: Callable[[list[str]], list[np.ndarray]]
    spelled: pa.Array
    written: pa.Array


def _tokens(encode: Callable, spelled: list[bytes]) -> Tokens:
    return Tokens(encode, pa.array(spelled, pa.binary()), pa.array([f"{s}{i}" for i in range(len(spelled)) for s in SIGNS]))


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible ones as they are, the others from U+0100 on in turn."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(4)
def read_tokens(path: str) -> Tokens:
    """A byte-level BPE vocabulary (``.json``, ids in the order of merges), or a piece model (``.model``)."""
    if path.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
        return _tokens(lambda texts: [np.array(ids, np.int64) for ids in pieces.encode(texts, num_threads=1)], spelled)
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    letters, special = byte_letters(), {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, entry)): i for entry, i in model["model"]["vocab"].items() if entry not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        spelled[i] = entry
    encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _tokens(lambda texts: [encoding.encode_to_numpy(f" {t}").astype(np.int64) for t in texts], spelled)


def _joined(strings: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Offsets of the strings of a fresh array, and all of them in one."""
    return np.frombuffer(strings.buffers()[1], np.int32)[: len(strings) + 1].astype(np.int64), memoryview(strings.buffers()[2] or b"").cast("B")


@dataclass
class Side:
    """The tokens of one side over texts that both sides cover."""

    doc: np.ndarray
    ids: np.ndarray
    start: np.ndarray
    first: np.ndarray | None = None  # whether a token begins a group
    group: np.ndarray | None = None


def covered_sides(texts: list[str], data: np.ndarray, offsets: np.ndarray, sides: tuple[Tokens, Tokens]) -> tuple[np.ndarray, list[Side]]:
    """Which texts both tokenizers give back byte by byte behind a space, and the tokens of those."""
    whole, found = np.diff(offsets) > 0, []
    for tokens in sides:
        ids = tokens.encode(texts)
        doc = np.repeat(np.arange(len(texts)), [len(i) for i in ids])
        ids = np.concatenate([np.zeros(0, np.int64), *ids])
        starts, spelled = _joined(tokens.spelled.take(pa.array(ids)))
        cuts = starts[np.searchsorted(doc, np.arange(len(texts) + 1))].tolist()
        for i in np.flatnonzero(whole):
            whole[i] = spelled[cuts[i] : cuts[i + 1]] == b" " + data[offsets[i] : offsets[i + 1]].tobytes()
        found.append((doc, ids, np.diff(starts)))
    kept = []
    for doc, ids, sizes in found:
        keep = whole[doc]
        kept.append(Side(doc[keep], ids[keep], np.cumsum(sizes[keep]) - sizes[keep]))
    return whole, kept


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens of both sides; marks where groups begin."""
    frames = [pd.DataFrame({"doc": s.doc, "start": s.start, "at": np.arange(len(s.ids))}) for s in (a, b)]
    over_a = pd.merge_asof(*frames, on="start", by="doc")["at_y"].to_numpy()
    over_b = pd.merge_asof(*reversed(frames), on="start", by="doc")["at_y"].to_numpy()
    for own, other, over in ((a, b, over_a), (b, a, over_b)):
        own.first = own.start == other.start[over]
        own.group = np.cumsum(own.first) - 1
    inside = np.flatnonzero(~b.first)
    return np.concatenate([np.arange(len(a.ids)), over_b[inside]]), np.concatenate([over_a, inside])


def written_groups(whole: np.ndarray, a: Side, b: Side, sides: tuple[Tokens, Tokens]) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text: the ids of both sides by group; null without tokens."""
    n_a, n_b = np.bincount(a.group), np.bincount(b.group)
    place_a = np.arange(len(a.ids)) + (np.cumsum(n_b) - n_b)[a.group]
    place_b = np.arange(len(b.ids)) + np.cumsum(n_a)[b.group]
    new = np.diff(a.doc, prepend=-1) != 0
    parts = pa.chunked_array([sides[0].written.take(pa.array(a.ids * 4 + np.where(new, 0, np.where(a.first, 3, 1)))),
                              sides[1].written.take(pa.array(b.ids * 4 + np.where(b.first, 2, 1)))])
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[place_a], order[place_b] = np.arange(len(a.ids)), len(a.ids) + np.arange(len(b.ids))
    ends, text = _joined(parts.combine_chunks().take(pa.array(order)))
    cuts = [*ends[place_a[new]].tolist(), len(text)]
    values = iter([str(text[x:y], "ascii") for x, y in zip(cuts, cuts[1:])])
    return pa.array([next(values) if w else None for w in whole.tolist()], pa.string())


def _squeezed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, byte by byte of equal weight, compressed."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _spread(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel().astype(np.int64)


LINKS = "n_a long, n_b long, n_groups long, n_links long, groups string, piece long, n_pairs long, numbers binary, repeats binary, pairs array<long>, held array<long>"


def _linked(batches: Iterator[pa.RecordBatch], names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """A row for each document with the numbers of its id pairs in its piece, and a row for each piece with its pairs and how many documents hold them."""
    sides = tuple(read_tokens(SparkFiles.get(n)) for n in names)
    width, task = len(sides[1].spelled), TaskContext.get().partitionId()
    rows, keys, repeats, counts, piece = [], [], [], [], 0

    def numbered() -> Iterator[pa.RecordBatch]:
        pairs, numbers, held = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        key, at, times = (task << 24) + piece, 0, np.concatenate(repeats)
        for columns, n in zip(rows, counts, strict=True):
            cuts = at + np.cumsum([0, *n])
            at = cuts[-1]
            spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
            yield pa.record_batch(columns | {
                "piece": pa.array([key] * len(n), pa.int64()), "n_pairs": pa.array(n),
                "numbers": pa.array([_squeezed(np.diff(numbers[x:y], prepend=0)) for x, y in spans], pa.binary()),
                "repeats": pa.array([_squeezed(times[x:y]) for x, y in spans], pa.binary()),
                "pairs": pa.nulls(len(n), pa.list_(pa.int64())), "held": pa.nulls(len(n), pa.list_(pa.int64()))})
        head = {name: pa.nulls(1, column.type) for name, column in rows[0].items()}
        yield pa.record_batch(head | {
            "piece": pa.array([key]), "n_pairs": pa.nulls(1, pa.int64()), "numbers": pa.nulls(1, pa.binary()), "repeats": pa.nulls(1, pa.binary()),
            "pairs": pa.array([pairs], pa.list_(pa.int64())), "held": pa.array([held], pa.list_(pa.int64()))})

    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            n = len(offsets) - 1
            part = batch.slice(row, n)
            texts = [t or "" for t in part.column("text").to_pylist()]
            whole, (a, b) = covered_sides(texts, data, offsets, sides)
            at_a, at_b = overlaps(a, b)
            doc = a.doc[at_a]
            key, times = np.unique((doc * len(sides[0].spelled) + a.ids[at_a]) * width + b.ids[at_b], return_counts=True)
            owner, key = np.divmod(key, len(sides[0].spelled) * width)
            counted = {"n_a": a.doc, "n_b": b.doc, "n_groups": a.doc[a.first], "n_links": doc}
            rows.append({"doc_id": part.column("doc_id")} | {c: pa.array(np.bincount(d, minlength=n).astype(np.int64)) for c, d in counted.items()}
                        | {"groups": written_groups(whole, a, b, sides)})
            keys.append(key)
            repeats.append(times)
            counts.append(np.bincount(owner, minlength=n).astype(np.int64))
            if sum(map(len, keys)) >= PIECE:
                yield from numbered()
                rows, keys, repeats, counts, piece = [], [], [], [], piece + 1
    if rows:
        yield from numbered()


def _summed(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up what the corpus says about the links of each document of a piece."""
    order = np.argsort(pairs.column("number").to_numpy())
    held, best = (pairs.column(c).to_numpy()[order] for c in ("in_documents", "best"))
    sums, bests = [], []
    for n, numbers, repeats in zip(*(docs.column(c).to_pylist() for c in ("n_pairs", "numbers", "repeats")), strict=True):
        own, times = np.cumsum(_spread(numbers, n)), _spread(repeats, n)
        sums.append(int((held[own] * times).sum()))
        bests.append(int(times[best[own]].sum()))
    docs = docs.drop_columns(["piece", "n_pairs", "numbers", "repeats"])
    return docs.append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def align_tokens(docs: DataFrame, first: str, second: str, *, id_col: str = "doc_id", text_col: str = "text",
                 groups: Column | None = None) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum)`` for every row of ``docs``.

    ``first`` and ``second`` are tokenizer files (see ``read_tokens``), which are sent to the
    executors; both read the text behind a space. ``n_links`` counts overlapping tokens,
    ``count_sum`` adds up for them in how many documents their two ids overlap, and ``n_best``
    counts those whose ids overlap in as many documents as the first id does with any other.
    ``groups`` lists the ids of both sides (``a1,a2|b1;a3|b2``), or is an expression over that
    column, such as its hash, where the lists need not be kept. Missing and empty texts, and
    texts that a tokenizer does not give back byte by byte, have no tokens and null groups.
    """
    spark = docs.sparkSession
    for path in (first, second):
        spark.sparkContext.addFile(path)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind, names = texts.schema["doc_id"].dataType.simpleString(), (os.path.basename(first), os.path.basename(second))
    out = fresh_dir(spark, "token-links")
    found = texts.mapInArrow(lambda batches: _linked(batches, names), f"doc_id {kind}, {LINKS}")
    found.withColumn("groups", F.col("groups") if groups is None else groups).write.parquet(out)
    pairs = spark.read.parquet(out).where("pairs is not null").select("piece", F.posexplode(F.arrays_zip("pairs", "held")).alias("number", "pair"))
    pairs = pairs.select("piece", "number", "pair.pairs", "pair.held")
    totals = pairs.groupBy("pairs").agg(F.sum("held").alias("in_documents"))
    width = F.lit(len(read_tokens(second).spelled))
    most = totals.groupBy(F.floor(F.col("pairs") / width).alias("a")).agg(F.max("in_documents").alias("most"))
    known = totals.join(most, F.floor(F.col("pairs") / width) == F.col("a")).select("pairs", "in_documents", (F.col("in_documents") == F.col("most")).alias("best"))
    answers = pairs.drop("held").join(known, "pairs").select("piece", "number", "in_documents", "best")
    own = spark.read.parquet(out).where("pairs is null").drop("pairs", "held")
    columns = own.drop("piece", "n_pairs", "numbers", "repeats").schema.add("n_best", "long").add("count_sum", "long")
    return own.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(_summed, columns)


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of a byte-level and of a piece vocabulary in the folder ``tokenizers`` (default: ``TOKENIZER_DIR``) align."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                         os.path.join(folder, "piece_bpe_32k.model"), groups=F.coalesce(F.sha2("groups", 256), F.lit("")))
    return found.withColumnRenamed("groups", "groups_sha256")
