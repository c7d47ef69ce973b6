"""Group documents whose SimHashes differ in few bits, looked up by Golay codes.

A 64-bit SimHash has three segments. Fingerprints that differ in at most two bits agree in one
segment, and in the next one they lie within two bits of each other. The perfect Golay code
gives every 23-bit vector one nearest codeword; two vectors within two bits share the codeword
of the vector between them, so the codewords nearest to a segment and to each of its one-bit
neighbours (six at most) make keys that no such pair can miss. Pairs that share a key are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.graph import components
from quaylake.sources.tables import read_table
from quaylake.workspace import materialize

#: First bit and width of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints may link if they differ in at most so many bits. The keys guarantee two.
RADIUS = 2
#: Keys shared by more fingerprints are not joined with themselves; see ``_crowded_links``.
CROWD = 100
#: Generator polynomial of the Golay code of 23 bits, 12 of them free.
GOLAY = 0b110001110101


def simhash(text: bytes, words: int = 3, seed: int = 42) -> int:
    """Each bit is 1 if more than half of the hashes of all word shingles have it; A-Z in lower case, 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int, seed: int) -> Iterator[pa.RecordBatch]:
    """One row for each fingerprint of a batch with the ids of its documents, so that copies travel together."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        found = np.array([simhash(t.as_py() or b"", words, seed) for t in texts], np.uint64).view(np.int64)
        order = np.argsort(found, kind="stable")
        values, firsts = np.unique(found[order], return_index=True)
        ids = pa.ListArray.from_arrays(pa.array([*firsts, len(found)], pa.int32()), batch.column("doc_id").take(pa.array(order)))
        yield pa.record_batch({"fingerprint": pa.array(values), "ids": ids})


def _remainders() -> np.ndarray:
    """Remainders by the generator polynomial of the twelve high bits of a vector."""
    values = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        values ^= np.where(values >> bit & 1, GOLAY << (bit - 11), 0)
    return values


HIGH = _remainders()


def syndromes(vectors: np.ndarray) -> np.ndarray:
    return (vectors & 0x7FF) ^ HIGH[vectors >> 11]


def _errors() -> np.ndarray:
    """The one pattern of at most three flipped bits behind every syndrome."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    errors[syndromes(patterns)] = patterns
    return errors


ERRORS = _errors()


def codewords(vectors: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords nearest to 23-bit vectors."""
    return (vectors ^ ERRORS[syndromes(vectors)]) >> 11


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: for each segment taken as it is, the codewords around the next segment."""
    bits = fingerprints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, same in enumerate(parts):
        j = (i + 1) % len(parts)
        near = parts[j][:, None] ^ np.array([0, *(1 << b for b in range(SEGMENTS[j][1]))], np.int64)
        words = np.sort(codewords(near), axis=1)
        new = np.ones(words.shape, bool)
        new[:, 1:] = words[:, 1:] != words[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append(((i << 22) + same[row] << 12) + words[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy()
        rows, keys = golay_keys(values)
        yield pa.record_batch({"key": pa.array(keys), "fingerprint": pa.array(values[rows])})


def _crowded_links(prints: DataFrame) -> DataFrame:
    """Links among the fingerprints of crowded keys, without pairing a crowd.

    Two fingerprints within two bits of each other are both within one bit of a third vector. At
    most 65 fingerprints are within one bit of a vector, and all of those link, so an edge from
    each to the smallest is enough.
    """
    flips = [0, *(1 << b if b < 63 else -(1 << 63) for b in range(64))]
    around = prints.select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f).cast("long")) for f in flips])).alias("vector"))
    met = around.groupBy("vector").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct values of ``fingerprint`` within two bits of each other."""
    keys = prints.mapInArrow(_keyed, "key long, fingerprint long")
    shared = materialize(keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key"))
    few = shared.where(F.col("n") <= CROWD).drop("n")
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), "key")
    near = pairs.where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS).select("a", "b")
    return near.union(_crowded_links(shared.where(F.col("n") > CROWD).select("fingerprint").distinct()))


def simhash_components(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their SimHashes over all shingles of ``words`` words differ in at most
    two bits; ``component_id`` is the smallest id reachable over links. A text of fewer words is
    one shingle; missing and empty texts have the fingerprint 0 and link like any other. Rows
    without an id take part; a component of only such rows has no id.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = materialize(texts.mapInArrow(lambda b: _fingerprints(b, words, seed), f"fingerprint long, ids array<{kind}>"))
    least = materialize(found.groupBy("fingerprint").agg(F.min(F.array_min("ids")).alias("least")))
    reach = components(fingerprint_links(least.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    joined = least.join(reach, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        F.explode("ids").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash and its group of documents within two bits of each other."""
    return simhash_components(read_table(spark, root, "documents"))
