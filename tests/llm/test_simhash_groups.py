from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from quaylake.llm import simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_by_one(text):
    """The fingerprint counted bit by bit."""
    words = WORD.findall((text or "").translate(LOWER))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints):
    """Every pair compared, then the smallest id reachable."""
    label = {i: i for i, _ in prints}
    links = [(a, b) for n, (a, x) in enumerate(prints) for b, y in prints[:n] if (x ^ y).bit_count() <= 2]
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_matches_comparing_all_pairs(spark):
    """Invented documents: chains of edits, copies, short, empty and very long texts."""
    rnd = random.Random(9)
    texts = [None, "", " \n\t", "One two", "one\x0btwo", "a b c", "É b\x1cc d", "x " * 70000, "X\n" * 50]
    for _ in range(15):
        words = rnd.choices([f"w{i}" for i in range(400)], k=rnd.randint(3, 400))
        for _ in range(12):
            texts.append(" ".join(words))
            words[rnd.randrange(len(words))] = "new"
    rnd.shuffle(texts)
    rows = [(7 * i + 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string").repartition(3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.simhash_components(docs).collect()}
    prints = [(i, one_by_one(t)) for i, t in rows]
    label = grouped(prints)
    assert found == {i: (f"{p:016x}", label[i]) for i, p in prints}
    assert len(set(label.values())) < len(rows) - 20


def test_links_of_fingerprints_with_and_without_crowds(spark, monkeypatch):
    rnd = random.Random(2)
    near = set()
    for _ in range(60):
        value = rnd.getrandbits(64)
        for _ in range(5):
            near.add(value)
            for bit in rnd.sample(range(64), rnd.randint(1, 3)):
                value ^= 1 << bit
    crowd = {0xABCDEF << 20 ^ 1 << a ^ 1 << b for a in range(43, 64) for b in range(43, 64)}
    prints = sorted(near | crowd)
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    want = grouped(list(enumerate(prints)))
    for limit in (100, 3):
        monkeypatch.setattr(simhash_groups, "CROWD", limit)
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash_groups.fingerprint_links(frame).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        at = {p: i for i, p in enumerate(prints)}
        label = {i: i for i in range(len(prints))}
        for _ in range(30):
            for a, b in links:
                label[at[a]] = label[at[b]] = min(label[at[a]], label[at[b]])
        assert label == want


def test_nearest_codewords():
    words = np.arange(1 << 12) << 11
    code = words ^ simhash_groups.syndromes(words)
    assert (simhash_groups.syndromes(code) == 0).all()
    assert min(int(c).bit_count() for c in code[1:]) == 7
    assert (simhash_groups.codewords(code ^ 0b10000000000000000000101) == np.arange(1 << 12)).all()


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "A b c d"), (9, "a  b c d"), (None, "alone here now")], "doc_id long, text string")
    rows = simhash_groups.simhash_components(docs).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in rows) == sorted(map(str, [(None, 4), (4, 4), (4, 4), (9, 4), (None, None)]))
    assert simhash_groups.simhash_components(docs.limit(0)).count() == 0
