from __future__ import annotations

import random
import re

from quaylake.llm import graph, jaccard_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, k=5):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def by_hand(rows):
    """Every pair compared, then the smallest id reachable."""
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in sets}
    links = [(a, b) for n, (a, x) in enumerate(sets) for b, y in sets[:n] if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets}


def made_up_rows():
    """Invented documents: copies, chains of edits, near misses of the bound, short, empty and very long texts."""
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("abcdeé", k=4))
    rows = []
    for _ in range(12):
        text = [word() for _ in range(rnd.randint(5, 160))]
        for _ in range(12):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rnd.randint(0, 1 + len(text) // 40)):
                text[rnd.randrange(len(text))] = word()
    rows += [None, "", " \n", "One two", "one\ttwo ", "one two three", "x " * 30000, "X\n" * 20000, "a b c d E", "a b c d e f"]
    rows += ["a b c\x1cd e f g h", "a b c\x1cd e f g h i"]
    rnd.shuffle(rows)
    return [(3 * i + 5, t) for i, t in enumerate(rows)]


def test_matches_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PIECE", 900)
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 5)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, name string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.shingle_components(docs).collect()}
    want = by_hand(rows)
    assert found == want
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text + " "), (None, None), (None, "alone")], "doc_id long, text string")
    found = sorted(map(str, (tuple(r) for r in jaccard_join.shingle_components(docs).collect())))
    assert found == sorted(map(str, [(None, 3, 4), (4, 3, 4), (4, 3, 4), (9, 3, 4), (None, 0, None), (None, 1, None)]))
    assert jaccard_join.shingle_components(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200)]
    found = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_a_long_chain_is_not_multiplied_in_full(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 20)
    n = 400
    leads = spark.createDataFrame([(g, name) for g in range(n) for name in (g, g + 1)], "gram long, name long")
    hubs = spark.createDataFrame([(g, g) for g in range(n)], "gram long, hub long")
    groups = spark.createDataFrame([(i, 0) for i in range(n + 1)], "node long, component long")
    pairs = jaccard_join.block_pairs(leads, hubs, groups).collect()
    assert len(pairs) <= 3 * (n + 1)
    places = {}
    for r in pairs:
        places.setdefault(r.name, set()).add((r.low, r.high))
    assert all(places[i] & places[i + 1] for i in range(n))
