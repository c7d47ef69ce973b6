"""Count tokens of documents and keep the counts right while texts are edited.

A document's pre-tokens lie in the leaves of a segment tree that sums characters and tokens.
An edit encodes anew only the leaves it touches and the text up to where the old pre-tokens
go on, and updates the sums above them.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(PATTERN)
#: Pre-tokens in a leaf.
LEAF = 32


@lru_cache(2)
def piece_counter(ranks_file: str) -> Callable[[str], int]:
    """Tokens of one pre-token by a file of ``base64 rank`` lines."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lru_cache(1 << 17)(lambda piece: len(encoding.encode_ordinary(piece)))


class TokenTree:
    """Token counts of one text. ``encoded`` is the number of characters encoded so far."""

    def __init__(self, text: str, count: Callable[[str], int]) -> None:
        self.text, self.count, self.encoded = text, count, len(text)
        leaves = list(self._leaves(0))
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        leaves += [(0, 0)] * (self.size - len(leaves))
        self.sums = [(0, 0)] * self.size + leaves
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _leaves(self, at: int) -> Iterator[tuple[int, int]]:
        chars = tokens = n = 0
        for piece in PIECES.findall(self.text, at):
            chars, tokens, n = chars + len(piece), tokens + self.count(piece), n + 1
            if n == LEAF:
                yield chars, tokens
                chars = tokens = n = 0
        if n:
            yield chars, tokens

    def _sum(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position - start >= self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node, start

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in place of ``length`` characters from ``start``; both are cut to the text."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # A pre-token may depend on the two characters after it, so the two before the edit are read again.
        first, at = self.leaf_at(max(0, start - 2))
        last, grown = first, at + self.sums[first][0]
        self.text = self.text[:start] + new + self.text[end:]
        shift, tokens, begin = len(new) - (end - start), 0, at
        for piece in PIECES.finditer(self.text, at):
            while last + 1 < 2 * self.size and (grown < end or grown + shift < piece.start()):
                last += 1
                grown += self.sums[last][0]
            if piece.start() == grown + shift and grown >= end and piece.start() > begin:
                break
            tokens, at = tokens + self.count(piece[0]), piece.end()
        else:
            last = 2 * self.size - 1
        self.encoded += at - begin
        for leaf in range(first, last + 1):
            self.sums[leaf] = (at - begin, tokens) if leaf == first else (0, 0)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def _counted(batches: Iterable[pa.RecordBatch], ranks_name: str) -> Iterator[pa.RecordBatch]:
    count = piece_counter(SparkFiles.get(ranks_name))
    for batch in batches:
        before, after, again = [], [], []
        for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist(), strict=True):
            tree = TokenTree(text or "", count)
            before.append(tree.tokens)
            for edit in edits or ():
                if edit:
                    tree.replace(edit["start"] or 0, edit["length"] or 0, edit["new"] or "")
            after.append(tree.tokens)
            again.append(tree.encoded - len(text or ""))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(before, pa.int64()), "edited_tokens": pa.array(after, pa.int64()),
                               "encoded_again": pa.array(again, pa.int64())})


def token_counts(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """``(doc_id, n_tokens, edited_tokens, encoded_again)`` for every row: tokens before and after its edits.

    ``edits`` is an array of ``(start, length, new)``, applied in turn, each to the text that the
    one before left; missing parts are 0 or empty. ``encoded_again`` is the number of characters
    that the edits made it encode anew. ``ranks_file`` is sent to the executors. A missing text is empty.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(edits_col).cast("array<struct<start:int,length:int,new:string>>").alias("edits"))
    name = ranks_file.rsplit("/", 1)[-1]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _counted(batches, name), f"doc_id {kind}, n_tokens long, edited_tokens long, encoded_again long")
