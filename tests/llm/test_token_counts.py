from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from quaylake.llm.token_counts import TokenTree, piece_counter, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXT = st.text("ab'st  \n\t1.é", max_size=300)


@settings(max_examples=400, deadline=None)
@given(TEXT, st.lists(st.tuples(st.integers(0, 320), st.integers(0, 60), st.text("a's \n1.é", max_size=40)), max_size=6))
def test_edited_counts_equal_counts_of_the_edited_text(text, edits):
    count = piece_counter(RANKS)
    tree = TokenTree(text, count)
    for start, length, new in edits:
        start = min(start, len(text))
        text = text[:start] + new + text[start + length :]
        tree.replace(start, length, new)
        assert (tree.text, tree.tokens, tree.sums[1][0]) == (text, TokenTree(text, count).tokens, len(text))


def test_long_texts_are_encoded_again_only_near_the_edit(spark):
    rows = [(1, "some words here " * 20000, [(100000, 3, "new words")]), (None, None, None), (3, "", [(0, 0, "two words"), None]), (3, "x", [(None, None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,new:string>>")
    found = token_counts(docs, RANKS).collect()
    assert [r.doc_id for r in found] == [1, None, 3, 3] and found[0].encoded_again < 1000
    assert [(r.n_tokens, r.edited_tokens) for r in found[1:]] == [(0, 0), (0, 2), (1, 1)]
    assert token_counts(docs.limit(0), RANKS).count() == 0
