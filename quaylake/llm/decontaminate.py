"""Find benchmark passages in documents.

Only DataFrame functions are used. Item-sized windows of a document's words are aligned on
shingles that a similar passage cannot lack. Each window gets a SimHash; an index over blocks
of its bits returns every item within the radius, and the exact similarity of the weighted
shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.text import row_key, whole
from quaylake.sources.tables import read_table
from quaylake.workspace import materialize

#: First bit and width of the blocks of a 64-bit SimHash.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Bits flipped in a block of an item and of a window, and the radius within which that misses nothing: one block of five has at most 3 of 19 differing bits.
ITEM_FLIPS, WINDOW_FLIPS, RADIUS = 2, 1, 19
#: Rows of the benchmark's indexes that are broadcast at once (a few dozen bytes each).
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(whole(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def using(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, also where ``body`` uses it inside a function over elements."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text_words: Column, k: int) -> Column:
    """Hashes of every ``k`` words in a row, in order; none for shorter texts."""
    def hashes(words: Column) -> Column:
        starts = F.when(F.size(words) >= k, F.sequence(F.lit(0), F.size(words) - k)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)]))

    return using(text_words, hashes)


def counted(hashes: Column) -> Column:
    """Distinct marks of a bag of hashes: the second of two equal ones gets another mark than the first."""
    return using(F.sort_array(hashes), lambda ranked: F.transform(
        ranked, lambda h, i: F.xxhash64(h, i.cast("long") - F.array_position(ranked, h))))


def with_simhash(rows: DataFrame) -> DataFrame:
    """Add the SimHash of ``words``: 64 bits, each the majority of that bit over the words' hashes."""
    return rows.withColumn("simhash", F.expr("""
        get(transform(array(transform(words, w -> xxhash64(w))), hashes -> aggregate(sequence(0, 63), 0L, (bits, b) ->
            if(2 * size(filter(hashes, h -> getbit(h, b) = 1)) > size(hashes), bits | shiftleft(1L, b), bits))), 0)"""))


def near_values(sim: str, flips: int) -> Column:
    """Every value of every block of a SimHash column within ``flips`` bits."""
    def near(width: int) -> str:
        return ", ".join(f"{sum(1 << b for b in bits)}L" for n in range(flips + 1) for bits in combinations(range(width), n))

    return F.expr("flatten(array(" + ", ".join(
        f"transform(array({near(width)}), m -> struct({i} as block, (shiftrightunsigned({sim}, {at}) & {(1 << width) - 1}L) ^ m as value))"
        for i, (at, width) in enumerate(BLOCKS)) + "))")


def broadcast_blocks(rows: DataFrame) -> list[DataFrame]:
    """``rows`` in blocks small enough to broadcast; nearly always one, and each more costs another pass over what it is joined with."""
    rows = materialize(rows)
    blocks = max(1, -(-rows.count() // BROADCAST_ROWS))
    return [F.broadcast(rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)) == i)) for i in range(blocks)]


def small(rows: DataFrame) -> DataFrame:
    """Computed once, and broadcast if it has few enough rows; more are joined by shuffling."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, least: float = 0.8) -> DataFrame:
    """``(doc_id, row_key, item_id, similarity, first_word, n_words)`` for every benchmark item found in a document.

    ``benchmark`` has ``item_id`` and ``text``. An item is found where a run of as many words as
    it has shares with it at least ``least`` of the word shingles either has, repeats counted;
    the most similar place is returned. Case, punctuation and white space do not matter. An item
    of fewer words than a shingle is one shingle and is found where its words stand in a row;
    items without words match nothing.
    """
    worded = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    items = with_simhash(worded.where(F.size("words") >= words))
    items = items.withColumn("grams", shingle_hashes(F.col("words"), words))
    items = materialize(items.withColumn("item_marks", counted(F.col("grams"))))
    # A similar passage has at least so many of the item's shingles that it cannot lack all of these.
    anchors = F.slice(F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))), F.lit(1),
                      (F.size("grams") - F.ceil(F.size("grams") * F.lit(least)) + 1).cast("int"))
    index = items.select(F.size("words").alias("n_words"), F.inline(anchors)).distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"), words_of(F.col(text_col)).alias("all_words"))
    texts = texts.withColumn("grams", shingle_hashes(F.col("all_words"), words))
    # Exploding a plain column lets the join look up each shingle while the word list stays in place: only a match copies words, and no text is shuffled.
    places = texts.select("doc_id", "row_key", "all_words", F.posexplode_outer("grams").alias("pos", "gram"))
    # Inserted and dropped words move a passage against the shingle. A move by d words costs d + words - 1 shingles, so only few are possible.
    moves = F.greatest(F.lit(0), F.floor((F.col("n_words") - words + 1) * F.lit((1 - least) / (1 + least) + 1e-9)) - (words - 1)).cast("int")
    found = [places.join(block, "gram").withColumn("move", F.explode(F.sequence(-moves, moves))) for block in broadcast_blocks(index)]
    first = F.greatest(F.lit(0), F.col("pos") - F.col("at") + F.col("move"))
    found = [rows.select("doc_id", "row_key", first.alias("first_word"), "n_words", F.slice("all_words", first + 1, F.col("n_words")).alias("words"))
             for rows in found]
    windows = materialize(reduce(DataFrame.union, found).distinct())
    windows = windows.withColumn("content", F.xxhash64("words"))
    contents = with_simhash(windows.select("content", "words").distinct())
    contents = materialize(contents.withColumn("marks", counted(shingle_hashes(F.col("words"), words))))
    blocks = small(items.select("item_id", F.col("simhash").alias("item_simhash"), "item_marks", F.inline(near_values("simhash", ITEM_FLIPS))))
    near = (contents.select("content", "simhash", "marks", F.inline(near_values("simhash", WINDOW_FLIPS)))
            .join(blocks, ["block", "value"]).where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= RADIUS))
    both = F.size(F.array_intersect("marks", "item_marks"))
    alike = near.select("content", "item_id", (both / (F.size("marks") + F.size("item_marks") - both)).alias("similarity"))
    found = windows.drop("words").join(alike.where(F.col("similarity") >= least).distinct(), "content")
    found = found.select("doc_id", "row_key", "first_word", "n_words", "item_id", "similarity")
    short = materialize(worded.where((F.size("words") > 0) & (F.size("words") < words)))
    for n in sorted(r[0] for r in short.select(F.size("words")).distinct().collect()):
        wanted = short.where(F.size("words") == n).select("item_id", F.get(shingle_hashes(F.col("words"), n), F.lit(0)).alias("gram"))
        said = texts.select("doc_id", "row_key", F.posexplode(shingle_hashes(F.col("all_words"), n)).alias("first_word", "gram"))
        found = reduce(DataFrame.union, [found, *[
            said.join(block, "gram").select("doc_id", "row_key", "first_word", F.lit(n).alias("n_words"), "item_id", F.lit(1.0).alias("similarity"))
            for block in broadcast_blocks(wanted)]])
    return found.groupBy("doc_id", "row_key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best")).select(
        "doc_id", "row_key", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), "best.n_words")


def clean_documents(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **how: float) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    leaks = benchmark_leaks(docs, benchmark, id_col=id_col, text_col=text_col, **how).select("row_key").distinct()
    packed = docs.select(F.struct("*").alias("row"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    return packed.join(leaks, "row_key", "left_anti").select("row.*")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it, with the place and the similarity."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("row_key")
