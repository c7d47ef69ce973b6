from __future__ import annotations

import random

import numpy as np

from quaylake.llm import repeated_spans


def by_hand(rows, length):
    """Every string looked up among those that start earlier."""
    first, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at : at + length], (i, at)) != (i, at):
                gone[at : at + length] = True
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out[i] = (len(data), int(gone.sum()), int((gone[1:] > gone[:-1]).sum() + gone[0]), kept)
    return out


def made_up_rows():
    """Invented texts: passages moved between documents, edits, runs of one letter, odd bytes, short and missing texts."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abé", k=3)) + " "
    passages = ["".join(word() for _ in range(rnd.randint(3, 60))) for _ in range(8)]
    rows = []
    for i in range(120):
        text = "".join(rnd.choice([rnd.choice(passages), word() * rnd.randint(1, 9), word()]) for _ in range(rnd.randint(0, 8)))
        cut = rnd.randint(0, 12)
        rows.append((3 * i - 7, text[cut : len(text) - rnd.randint(0, 12)]))
    return rows + [(900, None), (901, ""), (902, "z" * 3000), (903, passages[0] * 40)]


def test_cuts_exactly_what_starts_earlier(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SORTED_BYTES", 3000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    for length, piece in ((20, 5), (100, 16)):
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_spans.without_repeats(docs, length=length, piece=piece).collect()}
        assert found == by_hand(rows, length)


def test_a_phrase_found_everywhere_is_not_sorted_in_one_go(spark, monkeypatch):
    """Invented texts: one short phrase in 300 texts, each time in other surroundings; a long passage in some of them."""
    rnd = random.Random(8)
    noise = lambda n: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    phrase, passage = "a phrase that every one of these texts holds", noise(70)
    rows = [(i, noise(150) + phrase + (passage if i % 3 == 0 else "") + noise(150)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folders, fresh_dir = [], repeated_spans.fresh_dir
    monkeypatch.setattr(repeated_spans, "fresh_dir", lambda *a: folders.append(fresh_dir(*a)) or folders[-1])
    monkeypatch.setattr(repeated_spans, "EVERY", 1, raising=False)
    monkeypatch.setattr(repeated_spans, "CROWD", 50, raising=False)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_spans.without_repeats(docs).collect()}
    assert found == by_hand(rows, 100)
    assert sum(n > 0 for _, n, _, _ in found.values()) == 99
    together = spark.read.parquet(folders[0]).where("not covered").groupBy("part").count().collect()
    assert max((r["count"] for r in together), default=0) < 50


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "".join(f"{i} " for i in range(99))
    docs = spark.createDataFrame([(2, text), (2, text), (5, "x" + text), (None, "short")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in repeated_spans.without_repeats(docs).collect())
    assert found == [(0, 0), (2, 0), (2, 0), (5, len(text))]
    assert repeated_spans.without_repeats(docs.limit(0)).count() == 0


def test_suffix_sort():
    data = np.frombuffer(bytes(random.Random(5).choices(b"ab", k=700)), np.uint8)
    starts = np.arange(600)
    ranked = repeated_spans.Suffixes(data, 30).sort(starts)
    assert [bytes(data[i : i + 30]) for i in ranked] == sorted(bytes(data[i : i + 30]) for i in starts)


def test_only_the_heaviest_anchors_go_to_all_tasks(spark, monkeypatch):
    """Invented texts: one phrase in all of 200 texts, two in a fourth of them."""
    rnd = random.Random(5)
    noise = lambda n: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    phrases = [noise(60) for _ in range(3)]
    texts = [noise(99) + phrases[0] + noise(99) + (phrases[1] + noise(99) + phrases[2] + noise(99) if i % 4 == 0 else "") for i in range(200)]
    docs = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "row_key long, text binary")
    monkeypatch.setattr(repeated_spans, "EVERY", 1)
    monkeypatch.setattr(repeated_spans, "CROWD", 40)
    every = repeated_spans.crowded_anchors(docs, 100, 16)
    monkeypatch.setattr(repeated_spans, "MOST", len(every) - 1)
    some = repeated_spans.crowded_anchors(docs, 100, 16)
    assert 0 < len(some) < len(every) and set(some) < set(every)
    monkeypatch.setattr(repeated_spans, "MOST", 0)
    assert not len(repeated_spans.crowded_anchors(docs, 100, 16))
