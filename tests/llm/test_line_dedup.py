from __future__ import annotations

import hashlib
from collections import defaultdict

from quaylake.llm import line_dedup

WS = " \t\n\x0b\x0c\r"


def by_hand(rows, min_chars=40, min_docs=5):
    """The rule, line by line."""
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(WS).translate(low)
    held = defaultdict(set)
    order = lambda i: -(2**63) if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(order(i))
    gone = lambda i, k: len(k) >= min_chars and len(held[k]) >= min_docs and order(i) != max(held[k])
    return sorted((order(i), "\n".join(x for x in (text or "").split("\n") if not gone(i, key(x)))) for i, text in rows)


def made_up_rows():
    """Invented documents: repeated lines at the limits of length and count, odd white space and case."""
    notice = "All rights are reserved by the keepers of this É list"
    exact = "x" * 40
    rows = [(i, f"{'  ' * (i % 2)}{notice.upper() if i % 3 == 0 else notice}\t\nown line {i}\n{exact}\n{'y' * 39}") for i in range(7)]
    rows += [(10 + i, f"only four documents hold this rather long line of text\n{i}") for i in range(4)]
    rows += [(20, None), (21, ""), (22, "\n\n"), (None, f"{exact}\nlast"), (6, f"again {exact}\n{exact}"), (3, rows[3][1])]
    rows += [(30, "\n".join([exact, "é" * 50] * 100)), (31, "\n".join(f"{n}" for n in range(500)) + "\n" + exact)]
    return rows


def test_matches_the_rule_line_by_line(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, keep string, n_dropped int")
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    got = out.collect()
    assert {r.keep for r in got} == {"kept"}
    assert sorted((-(2**63) if r.doc_id is None else r.doc_id, r.text) for r in got) == by_hand(rows)


def test_repeats_in_one_document_count_once(spark):
    """Invented documents: one line five times in two of them, another once in each of five."""
    twice, wide = "a line that only two documents hold, again and again", "a line that all five of these documents hold just once"
    rows = [(1, "\n".join([twice] * 3 + [wide])), (2, "\n".join([twice, wide, twice])), (3, wide), (4, wide), (5, wide)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out) == [(1, "\n".join([twice] * 3)), (2, f"{twice}\n{twice}"), (3, ""), (4, ""), (5, wide)]


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_over_a_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in by_hand(rows)]
    report = line_dedup.line_dedup_report(spark, sf0001).collect()
    assert sorted((r.doc_id, r.kept_sha256) for r in report) == want
    assert all(r.n_lines == len((t or "").split("\n")) for r, (_, t) in zip(sorted(report), sorted(rows), strict=True))
