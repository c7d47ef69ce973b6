from __future__ import annotations

import hashlib
import os.path

from hypothesis import given
from hypothesis import strategies as st

from quaylake.llm.fingerprints import Prefixes, compare_with_next, edited, likeness


@given(st.text("ab\x00é😀", max_size=40), st.text("ab\x00é😀", max_size=40))
def test_spans_and_extensions(a, b):
    x, y = Prefixes(a), Prefixes(b)
    assert x.extension(y) == len(os.path.commonprefix([a, b]))
    assert (x.fingerprint() == y.fingerprint()) == (a == b)
    assert 0 <= likeness(x.fingerprint(), y.fingerprint()) <= 1


def test_short_texts_are_near_their_edited_texts():
    """Invented texts of 4 to 60 code points, of which the last quarter changes."""
    text, other = "Gate 7 closes at noon; vans wait by the north quay until two", "ZYXWVUTSRQPONMLK"
    near = [likeness(Prefixes(text[:n]).fingerprint(), Prefixes(edited(text[:n], other)).fingerprint()) for n in range(4, len(text) + 1)]
    assert min(near) > 0.4
    assert likeness(Prefixes(text).fingerprint(), Prefixes(other * 3).fingerprint()) == 0


def test_every_document_meets_the_next(spark):
    """Invented documents: odd ids, missing and empty texts, characters beyond two bytes, one very long text."""
    texts = [f"{i} " + " ".join(f"wörd{(i * j) % 997}😀" for j in range(i * 3)) for i in range(60)] + [None, "", "abc", "long " * 50000]
    rows = [(7 * i - 20, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, bucket int").repartition(6)
    found = {r.doc_id: r for r in compare_with_next(docs).collect()}
    assert len(found) == len(rows)
    for (i, t), (_, n) in zip(rows, rows[1:] + rows[:1], strict=True):
        want = edited(t or "", n or "")
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(t or ""), hashlib.sha256(want.encode()).hexdigest())
        assert r.fingerprint == Prefixes(t or "").fingerprint() and r.edited_fingerprint == Prefixes(want).fingerprint()
        if len(t or "") > 500 and t != "long " * 50000:
            assert r.near_edited > 0.5 > r.near_next


def test_missing_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a" * 50), (None, None), (3, "x"), (3, "x"), (3, "y")], "doc_id long, text string")
    assert compare_with_next(docs).count() == 5
    assert compare_with_next(docs.limit(0)).count() == 0
    alone = compare_with_next(docs.where("text = 'y'")).first()
    assert (alone.near_next, alone.n_chars) == (1.0, 1)


def test_texts_that_defeat_hashes_modulo_a_power_of_two():
    """The two halves of a Thue-Morse word, invented from two letters, collide modulo 2**64 for any base."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = "".join("ba"[i.bit_count() % 2] for i in range(4096))
    assert Prefixes(word).extension(Prefixes(other)) == 0
    assert Prefixes(word).fingerprint() != Prefixes(other).fingerprint()


def test_likeness_counts_repeats():
    text, other = "a long day at the quay; " * 1500, "".join(chr(65 + i * i % 57) for i in range(9000))
    near = likeness(Prefixes(text).fingerprint(), Prefixes(edited(text, other)).fingerprint())
    assert 0.6 < near < 0.95
