from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from quaylake.llm import mixing


def targets_by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share by weight, cut at the caps, and share the excess again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    return target


def made_up_rows():
    """Invented documents over odd sources; one source holds half of all rows and many equal lengths."""
    rows = [(i, " ".join(["w"] * (i % 17)), "big" if i % 2 else f"s{i % 7}") for i in range(900)]
    return rows + [(None, "a b c", None), (5000, None, "s1"), (5001, "", "none"), (5002, "long " * 3000, "Z"), (5002, "long " * 3000, "Z"),
                   (5003, "é ü\x0bz", "é")]


def test_targets_and_taken_words(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string").withColumnRenamed("source", "site")
    mix = [r.asDict() for r in mixing.mix_sources(docs, source_col="site").collect()]
    assert len(mix) == docs.count()
    sizes, taken = Counter(), Counter()
    for r in mix:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    want = targets_by_hand(sizes)
    for r in mix:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6 * max(1, want[r["source"]])
    assert all(taken[s] <= want[s] + 1e-6 for s in want)
    assert want["big"] - taken["big"] < 1
    again = mixing.mix_sources(docs.repartition(7), source_col="site").collect()
    assert Counter(tuple(r) for r in again) == Counter(tuple(r.values()) for r in mix)


def test_mixed_documents_repeat_rows_as_the_mix_says(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string").selectExpr("*", "1 as copies", "source as row_key")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    want = defaultdict(int)
    for r in mixing.mix_sources(docs).collect():
        want[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: v for k, v in want.items() if v})


def test_empty_table(spark):
    assert mixing.mixed_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 40), st.integers(1, 6), min_size=1, max_size=8), st.integers(0, 400))
def test_budget_is_never_exceeded_and_met_as_well_as_possible(lengths, budget):
    sizes, counts = list(lengths), list(lengths.values())
    taken = mixing.fit_budget(budget, sizes, counts)
    words = sum(n * t for n, t in zip(sizes, taken, strict=True))
    assert all(0 <= t <= c for t, c in zip(taken, counts, strict=True))
    assert words <= budget
    reachable = {0}
    for n, c in lengths.items():
        reachable = {s + n * k for s in reachable for k in range(c + 1)}
    assert words == max(s for s in reachable if s <= budget)
