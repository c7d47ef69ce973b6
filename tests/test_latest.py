"""Curation rules on hand-written change logs, against brute force and known counts."""

import datetime as dt
import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaylake.operators import Version, fill, floor, floor_inside, latest, newest_batch, strict


def D(day):
    return dt.datetime(2024, 1, day)


# Edge cases: superseded rows, ties, crossed maxima, NULL key, tombstones,
# NULL operation and flag, NULL strict version. (row, key, op, load, changed, created, is_deleted)
CASES = [
    ("a", 1, "L", 1, None, 1, False),
    ("b", 1, "U", 2, 5, 1, False),
    ("c", 2, "L", 1, None, 1, False),
    ("d", 3, "L", 1, 2, 1, False),
    ("e", 3, "D", 2, 6, 1, True),
    ("f", 4, "U", 2, 4, 1, False),
    ("g", 4, "U", 2, 4, 1, False),
    ("h", 5, "U", 1, 9, 1, False),
    ("i", 5, "U", 2, 3, 2, False),
    ("j", None, "I", 2, 3, 1, False),
    ("k", 6, "U", 1, 7, 1, False),
    ("l", 6, "D", 2, 7, 1, True),
    ("m", 7, None, 2, 3, 1, None),
    ("n", 8, "U", 1, 3, None, False),
]
SCHEMA = "row string, key long, dboperationtype string, load timestamp_ntz, changed timestamp_ntz, " \
         "created timestamp_ntz, is_deleted boolean"


def _log(spark, cases=CASES):
    rows = [(r, k, op, D(lo), D(c) if c else None, D(cr) if cr else None, dl) for r, k, op, lo, c, cr, dl in cases]
    return spark.createDataFrame(rows, SCHEMA)


RULES = {
    "C1": dict(versions=[strict("load")]),
    "C2": dict(versions=[strict("load")], deletes="soft_after"),
    "C3": dict(versions=[floor("changed"), strict("created")], deletes="soft_after"),
    "C5": dict(versions=[strict("changed"), strict("created")], deletes="soft_after"),
    "C7": dict(versions=[strict("changed")], deletes="hard_before"),
    "C8": dict(versions=[strict("changed"), strict("created")], deletes="hard_before"),
    "C9": dict(versions=[strict("changed")], deletes="hard_max_only"),
    "C10": dict(versions=[fill("changed"), strict("created")]),
}
EXPECTED = {
    "C1": "b c e f g i l m n",
    "C2": "b c f g i n",
    "C3": "b c f g k",
    "C5": "b f g k",
    "C7": "b d f g h k n",
    "C8": "b d f g k",
    "C9": "b d f g h k l n",
    "C10": "b c e f g k l m",
}


@pytest.mark.parametrize("method", ["aggregate", "window"])
@pytest.mark.parametrize("rule", sorted(RULES))
def test_rule_survivors(spark, rule, method):
    out = latest(_log(spark), ["key"], columns=["row", "key", "changed"], method=method, **RULES[rule])
    assert sorted(r.row for r in out.collect()) == EXPECTED[rule].split()


def test_fill_publishes_the_sentinel(spark):
    out = latest(_log(spark), ["key"], columns=["row", "changed"], **RULES["C10"])
    assert {r.row: r.changed for r in out.collect()}["c"] == dt.datetime(1900, 1, 1)


def test_newest_batch(spark):
    out = newest_batch(_log(spark), "load", ["row"])
    assert sorted(r.row for r in out.collect()) == "b f g i j".split()


def test_floor_inside_differs_from_floor(spark):
    # One key: a NULL and a value below the sentinel. floor keeps the valued
    # row (max ignores NULL); floor_inside lets the NULL tie with the sentinel and win.
    rows = [("x", 1, None), ("y", 1, dt.datetime(1800, 1, 1))]
    df = spark.createDataFrame(rows, "row string, key long, v timestamp_ntz")
    a = latest(df, ["key"], [floor("v")], ["row"]).collect()
    b = latest(df, ["key"], [floor_inside("v")], ["row"]).collect()
    assert [r.row for r in a] == ["y"] and [r.row for r in b] == ["x"]


def test_carry_replaces_with_key_maximum(spark):
    rows = [(1, 5, dt.datetime(2024, 1, 1)), (1, 5, dt.datetime(2024, 1, 3)), (1, 4, dt.datetime(2024, 1, 9))]
    df = spark.createDataFrame(rows, "key long, link long, t timestamp_ntz")
    out = latest(df, ["key"], [strict("link")], ["key", "link", "t"], carry={"t": F.max("t")}).collect()
    assert [(r.link, r.t) for r in out] == [(5, dt.datetime(2024, 1, 9))]


def test_order_and_repeats_do_not_matter(spark):
    base = _log(spark)
    shuffled = _log(spark, random.Random(7).sample(CASES * 3, len(CASES) * 3)).repartition(5)
    for rule in RULES.values():
        a = sorted(tuple(r) for r in latest(base, ["key"], columns=["row", "key"], **rule).collect())
        b = sorted(tuple(r) for r in latest(shuffled, ["key"], columns=["row", "key"], **rule).collect())
        assert a == b


# --- brute force over random logs -------------------------------------------

def _brute(rows, versions, deletes):
    """Per-key maxima in plain Python, the rule stated directly."""
    s = 0
    def val(v, r):
        x = r[v["i"]]
        if v["p"] in ("floor", "floor_inside", "fill"):
            return s if x is None else x
        return x
    live = [r for r in rows if deletes != "hard_before" or r[4] not in (None, "D")]
    out = set()
    for key, grp in itertools.groupby(sorted([r for r in live if r[0] is not None], key=lambda r: r[0]), key=lambda r: r[0]):
        grp = list(grp)
        maxima = []
        for v in versions:
            pool = [r for r in grp if deletes != "hard_max_only" or r[4] not in (None, "D")]
            if v["p"] == "floor":
                vals = [r[v["i"]] for r in pool if r[v["i"]] is not None]
                maxima.append(max(vals) if vals else s)
            else:
                vals = [val(v, r) for r in pool if val(v, r) is not None]
                maxima.append(max(vals) if vals else None)
        for r in grp:
            if all(val(v, r) is not None and val(v, r) == m for v, m in zip(versions, maxima)):
                if deletes == "soft_after" and r[5] is not False:
                    continue
                out.add((r[0], r[6]))
    return out


small = st.one_of(st.none(), st.integers(-2, 3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 3)), small, small, small,
                  st.sampled_from([None, "D", "U", "I"]), st.sampled_from([None, True, False]),
                  st.integers(0, 5)),
        min_size=1, max_size=25,
    ),
    policies=st.lists(st.sampled_from(["strict", "floor", "floor_inside"]), min_size=1, max_size=3),
    deletes=st.sampled_from(["ignored", "soft_after", "hard_before", "hard_max_only"]),
)
def test_matches_brute_force(spark, rows, policies, deletes):
    df = spark.createDataFrame(rows, "key long, v1 long, v2 long, v3 long, op string, is_deleted boolean, payload long")
    versions = [{"i": i + 1, "p": p} for i, p in enumerate(policies)]
    specs = [Version(f"v{i + 1}", p, None if p == "strict" else 0) for i, p in enumerate(policies)]
    want = _brute(rows, versions, deletes)
    for method in ("aggregate", "window"):
        got = latest(df, ["key"], specs, ["key", "payload"], deletes=deletes, op="op", method=method).collect()
        assert {tuple(r) for r in got} == want


def test_spec_rejects_unknown_settings():
    from quaylake.spec import CurationSpec

    with pytest.raises(ValueError):
        CurationSpec("t", "log", ("k",), (strict("v"),), ("k", "v"), deletes="sometimes")
    with pytest.raises(ValueError):
        CurationSpec("t", "log", ("k",), (strict("v"),), ("k",), expressions={"v": "v + 1"})
