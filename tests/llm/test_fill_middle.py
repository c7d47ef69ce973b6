from __future__ import annotations

import hashlib
import random
import re

from quaylake.llm import fill_middle


def by_hand(doc_id, text, rate=100):
    """The same rule over code points, with strings put together."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(lines)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < 50:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def texts():
    rnd = random.Random(3)
    yield from ("", "\n", "\n\n\n", "one line", "é\r\n\x0b漢字\n", "has <S> in it\nx", "ends with <\nP>", "<P\n><M\n", "long\n" * 300_000)
    for _ in range(200):
        yield "".join(rnd.choices("ab é漢\n\n<>PSM", k=rnd.randint(1, 60)))


def test_matches_strings_put_together_and_restores_exactly(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    for rate in (100, 40):
        cut = fill_middle.fill_in_middle(docs, rate=rate).cache()
        found = {r.doc_id: tuple(r)[1:] for r in cut.collect()}
        assert found == {i: by_hand(i, t, rate) for i, t in rows}
        assert {r.doc_id: r.text for r in fill_middle.restored(cut).collect()} == dict(rows)
    assert {r[1] for r in found.values()} == {"plain", "psm", "spm"}


def test_missing_values_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (3, None)], "doc_id long, text string")
    rows = fill_middle.fill_in_middle(docs).collect()
    assert rows[0] == rows[1] and tuple(rows[2]) == (3, 0, "plain", None, None, "")
    assert fill_middle.restored(fill_middle.fill_in_middle(docs.limit(0))).count() == 0
