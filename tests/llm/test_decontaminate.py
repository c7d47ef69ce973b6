from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quaylake.llm import decontaminate

RND = random.Random(8)


def invented(n):
    return ["".join(RND.choices("abcdefgé", k=5)) for _ in range(n)]


def bag(words, k=5):
    return Counter(tuple(words[i : i + k]) for i in range(len(words) - k + 1))


def by_hand(docs, items, least=0.8):
    """Every window of an item's length compared with the item."""
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    found = set()
    for d, text in docs:
        own = words(text)
        for i, item in items:
            want = words(item)
            for at in range(max(1, len(own) - len(want) + 1)) if want else ():
                k = min(5, len(want))
                a, b = bag(own[at : at + len(want)], k), bag(want, k)
                if (a & b).total() >= least * max(1, (a | b).total()):
                    found.add((d, i))
    return found


def test_finds_what_comparing_every_window_finds(spark):
    """Invented passages: exact, shouted, edited at an end, cut, and unrelated texts sharing a phrase."""
    texts = [invented(n) for n in (5, 9, 30, 45, 80)]
    items = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, "Too SHORT!"), (12, "short"), (13, ""), (10, None), (11, "ha " * 30), (None, " ".join(invented(20)))]
    docs, n = [], 0
    for t in texts:
        changed = t[:-2] + invented(2)
        for passage in (t, [w.upper() + "," for w in t], changed, t[len(t) // 2 :], t[:6], invented(40)):
            docs.append((n, " ".join(invented(RND.randint(0, 30)) + passage + invented(RND.randint(0, 30)))))
            n += 1
    docs += [(n + 4, "It is too - short."), (n + 5, "shorter, too"), (n + 6, "too")]
    docs += [(n, None), (n + 1, ""), (n + 2, "ha " * 5000), (n + 3, " ".join(invented(3000) + texts[3] + invented(3000)))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs + docs[:3]], "doc_id long, text string, leaking int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = decontaminate.benchmark_leaks(frame, benchmark).collect()
    want = by_hand(docs, items)
    assert len(want) > 12
    assert {(r.doc_id, r.item_id) for r in leaks} == want
    assert len(leaks) == len(want)
    clean = decontaminate.clean_documents(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {d for d, _ in want}
    assert decontaminate.benchmark_leaks(frame.limit(0), benchmark).count() == 0
    assert decontaminate.clean_documents(frame, benchmark.limit(0)).count() == frame.count()


def test_index_returns_every_fingerprint_within_the_radius(spark):
    pairs = []
    for _ in range(300):
        a = RND.getrandbits(64)
        b = a
        for bit in RND.sample(range(64), decontaminate.RADIUS):
            b ^= 1 << bit
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    rows = spark.createDataFrame(pairs, "a long, b long")
    met = F.size(F.array_intersect(decontaminate.near_values("a", decontaminate.WINDOW_FLIPS), decontaminate.near_values("b", decontaminate.ITEM_FLIPS))) > 0
    assert rows.where(~met).count() == 0


def test_finds_passages_with_inserted_and_dropped_words(spark):
    """Invented long passages near the limit, with words put in and taken out in one or two places."""
    item, docs = invented(130), []
    for n in range(60):
        passage = list(item)
        for _ in range(RND.choice([1, 1, 2])):
            at, size = RND.randrange(len(passage)), RND.randint(1, 6)
            passage[at : at + size * (n % 2)] = invented(size) if n % 3 else []
        docs.append((n, " ".join(invented(20) + passage + invented(20))))
    found = decontaminate.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    want = by_hand(docs, [(1, " ".join(item))])
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and 20 < len(want)
