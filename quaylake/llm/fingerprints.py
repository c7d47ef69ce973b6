"""Fingerprint documents and their edited texts with prefix polynomial hashes.

An array of prefix hashes, modulo the prime 2**61 - 1, gives the hash of any span in one step. A
fingerprint samples the spans of a text, so that two fingerprints tell how much two texts
share; the longest common extension of two texts is found by binary search in their arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.shingles import mixed
from quaylake.sources.tables import read_table

#: Code points in a sampled span, and samples in a fingerprint. A span ends at every code point; the first ones are shorter,
#: so that texts of a few code points share spans too.
SPAN, SAMPLES = 8, 64
_BOUNDS = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(58)


PRIME = np.uint64((1 << 61) - 1)
BASE = 0x14B7A1D2C93E5F68
INVERSE = pow(BASE, -1, int(PRIME))
_powers = {b: np.ones(1, np.uint64) for b in (BASE, INVERSE)}


def folded(x: np.ndarray) -> np.ndarray:
    """Any 64-bit number modulo the prime."""
    x = (x & PRIME) + (x >> np.uint64(61))
    return np.minimum(x, x - PRIME)  # below the prime, the difference wraps around and is larger


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime, from halves of 30 and 31 bits."""
    low, half = np.uint64((1 << 31) - 1), np.uint64(31)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a0 * b1 + a1 * b0
    return folded(a1 * b1 * np.uint64(2) + (middle >> np.uint64(30)) + ((middle & (low >> np.uint64(1))) << half) + a0 * b0)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo the prime, grown by doubling and kept."""
    while len(known := _powers[base]) < n:
        _powers[base] = np.concatenate([known, times(known, np.uint64(pow(base, len(known), int(PRIME))))])
    return known[:n]


class Prefixes:
    """Prefix hashes of one text."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.n = len(points)
        terms = times(folded(mixed(points + np.uint64(1))), powers(BASE, self.n))
        high, low = (np.cumsum(part, dtype=np.uint64) for part in (terms >> np.uint64(31), terms & np.uint64((1 << 31) - 1)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), folded(times(folded(high), np.uint64(1 << 31)) + low)])

    def spans(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the spans of ``length`` that begin at ``starts``; equal spans have equal hashes."""
        return times(folded(self.sums[starts + length] + (PRIME - self.sums[starts])), powers(INVERSE, self.n + 1)[starts])

    def extension(self, other: Prefixes, at: int = 0, other_at: int = 0) -> int:
        """How many code points agree from ``at`` here and ``other_at`` there."""
        low, high = 0, min(self.n - at, other.n - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(np.array([at]), middle)[0] == other.spans(np.array([other_at]), middle)[0]:
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """The text's hash, then the smallest span hash of each of 64 ranges; 16 bits a sample, 0 for an empty range.

        A span that a text repeats counts as often as it occurs.
        """
        whole = mixed(self.sums[-1:] + np.uint64(self.n))
        if not self.n:
            return f"{int(whole[0]):016x}" + "0000" * SAMPLES
        ends = np.arange(1, self.n + 1)
        lengths = np.minimum(ends, SPAN)
        hashes = np.sort(self.spans(ends - lengths, lengths))
        place = np.arange(self.n)
        earlier = place - np.maximum.accumulate(np.where(np.concatenate([[True], hashes[1:] != hashes[:-1]]), place, 0))
        hashes = np.sort(mixed(hashes + (earlier.astype(np.uint64) << np.uint64(32)) * np.uint64(BASE | 1)))
        first = np.searchsorted(hashes, _BOUNDS)
        found = hashes[np.minimum(first, len(hashes) - 1)]
        filled = (first < len(hashes)) & (found >> np.uint64(58) == _BOUNDS >> np.uint64(58))
        samples = np.where(filled, mixed(found) % np.uint64(65535) + np.uint64(1), np.uint64(0)).astype(">u2")
        return f"{int(whole[0]):016x}" + samples.tobytes().hex()


def likeness(one: str, other: str) -> float:
    """The share of their spans that two texts have in common, from 0 to 1, judged by their fingerprints."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x[16:]), ">u2") for x in (one, other))
    filled = ((a > 0) | (b > 0)).sum()
    common = ((a == b) & (a > 0)).sum() / max(1, filled)
    return float(2 * common / (1 + common))


def edited(text: str, following: str) -> str:
    """The last quarter of the code points replaced by as many of the first ones of another text."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


OUT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, common_start long"


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by bucket and position; each is done when the one after it arrives."""
    before = None
    for batch in batches:
        rows = []
        for bucket, ahead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "ahead", "doc_id", "text")), strict=True):
            text = text or ""
            same = before is not None and before[0] == bucket
            if ahead and not same:
                continue
            hashes = Prefixes(text)
            mark = hashes.fingerprint()
            if same:
                _, own_id, own_text, own_hashes, own_mark = before
                changed = edited(own_text, text)
                changed_hashes = Prefixes(changed)
                changed_mark = changed_hashes.fingerprint()
                rows.append((own_id, len(own_text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), own_mark, changed_mark,
                             likeness(own_mark, changed_mark), likeness(own_mark, mark), own_hashes.extension(changed_hashes)))
            before = None if ahead else (bucket, doc_id, text, hashes, mark)
        if rows:
            names = ["doc_id", *(c.split()[0] for c in OUT.split(", "))]
            yield pa.record_batch([pa.array(c, batch.schema.field("doc_id").type if n == "doc_id" else None) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names=names)


def compare_with_next(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, which ends like the next document begins.

    Documents are ordered by id, rows without an id first, rows sharing one by their text; the
    last is followed by the first. Missing texts are empty. Each text is shuffled once: ids are
    dealt into ranges, and the first document of a range is also sent to the end of the one
    before.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    least, cuts = docs.agg(F.min(place), F.percentile_approx(place, shares, F.lit(20 * ranges))).first()
    cuts = sorted({c for c in cuts or [] if c != least})
    starts = F.array(*map(F.lit, cuts)).cast("array<long>")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), place.alias("place"))
    rows = rows.withColumn("bucket", F.size(F.filter(starts, lambda s: s <= F.col("place"))))
    ahead = (F.when(F.col("place") == least, F.lit(len(cuts)))
             .when(F.array_contains(starts, F.col("place")), F.col("bucket") - 1)) if least is not None else F.lit(None).cast("int")
    dealt = rows.withColumn("dealt", F.explode(F.filter(F.array(
        F.struct("bucket", F.lit(False).alias("ahead")), F.struct(ahead.alias("bucket"), F.lit(True).alias("ahead"))), lambda d: d["bucket"].isNotNull())))
    ordered = (dealt.select("dealt.bucket", "dealt.ahead", "place", "doc_id", "text").repartition(ranges // 4, "bucket")
               .sortWithinPartitions("bucket", "ahead", "place", F.xxhash64("text")).drop("place"))
    return ordered.mapInArrow(_compared, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {OUT}")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document: fingerprints of its text and its edited text, and how alike they are to each other and to the next one's."""
    return compare_with_next(read_table(spark, root, "documents"))
