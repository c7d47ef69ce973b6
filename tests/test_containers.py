from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from quaylake.plans import containers, links, moves, operator_moves


def at(hour: float, day: int = 1) -> dt.datetime:
    return dt.datetime(2018, 6, day) + dt.timedelta(hours=hour)


def test_a_container_put_down_as_another_leaves_takes_its_place(spark):
    """Local days change at 04:00 UTC in June."""
    rows = [(1, "A", at(10), at(12)), (2, "A", at(12), at(13)), (3, "A", at(12.5), at(4, 2)), (1, "B", at(14), None), (1, "A", at(5, 2), None), (4, None, at(6), None)]
    stays = spark.createDataFrame(rows, "ufv_gkey long, to_pos_name string, t_put timestamp_ntz, next_fetch timestamp_ntz")
    got = {(r.to_pos_name, r.local_date.day): (r.peak, r.n_containers) for r in containers.occupancy(stays, at(6, 3)).collect()}
    assert got == {("A", 1): (2, 3), ("B", 1): (1, 1), ("B", 2): (1, 1), ("A", 2): (1, 1), ("A", 3): (1, 1)}


def test_occupancy_equals_a_count_at_every_hour(spark):
    """Whole hours, so that many stays begin or end at midnight (04:00 UTC) and at the same time; made up for the test."""
    rnd = random.Random(5)
    known = []
    for container in range(40):
        hours = sorted(rnd.sample(range(0, 240, 2), 6))
        known += [(container, rnd.choice(["A", "A", "B", "C", None]), at(h), rnd.choice([None, at(h + rnd.choice([1, 2, 26, 60]))])) for h in hours]
        known += [(container, "B", at(hours[0]), known[-6][3])]
    rows = [*known, *known[:50], (None, None, None, None)]
    until, standing, want = at(236), defaultdict(set), {}
    for container, place, put, fetched in known:
        later = [t for c, _, t, _ in known if c == container and t > put]
        moment, left = put, min([until, *later, *([fetched] if fetched else [])])
        while place and moment < left:
            standing[place, moment].add(container)
            moment += dt.timedelta(hours=1)
    for (place, moment), there in standing.items():
        peak, seen = want.get(day := (place, (moment - dt.timedelta(hours=4)).date()), (0, set()))
        want[day] = max(peak, len(there)), seen | there
    stays = spark.createDataFrame(rows, "ufv_gkey long, to_pos_name string, t_put timestamp_ntz, next_fetch timestamp_ntz")
    got = containers.occupancy(stays, until).collect()
    assert {(r.to_pos_name, r.local_date): (r.peak, r.n_containers) for r in got} == {k: (peak, len(seen)) for k, (peak, seen) in want.items()}
    assert len(got) == len(want)


def test_days_are_listed_after_the_last_shuffle_and_moves_are_curated_once(spark, odd):
    plan = containers.peak_occupancy(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(sequence(") < plan.index("Exchange")
    assert moves.container_stays(spark, odd)._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2


def test_timeline_compares_with_strictly_earlier_times(spark):
    rows = [("X", at(1), "put", "1"), ("X", at(1), "worked", None), ("X", at(1), "worked", None), ("X", at(3, 4), "put", "1"), (None, at(1), "put", "1"), ("X", None, "put", "1")]
    records = spark.createDataFrame(rows, "container_id string, event_time timestamp_ntz, event string, machine string")
    got = sorted((r.event_time, r.event, r.machine, r.seconds_since) for r in containers.timeline(records).collect())
    assert got == [(at(1), "put", "1", None), (at(1), "worked", None, None), (at(3, 4), "put", "1", 74 * 3600)]


def test_time_on_two_machines_counts_once(spark):
    rows = [("ann", at(1), at(3)), ("ann", at(2), at(4)), ("ann", at(1), at(1.5)), ("ann", at(6), at(7)), (None, at(1), at(1))]
    sessions = spark.createDataFrame(rows, "name string, logon timestamp_ntz, logoff timestamp_ntz")
    moved = spark.createDataFrame([(7, "ann", at(1)), (7, "ann", at(2)), (8, "ann", at(6)), (9, None, None)], "mve_gkey long, name string, logon timestamp_ntz")
    got = {r.name: (r.seconds, r.n_moves, r.moves_per_hour) for r in operator_moves.productivity(sessions, moved).collect()}
    assert got == {"ann": (4 * 3600, 2, 0.5), None: (0, 0, None)}


def test_missing_ids_of_every_link_get_a_table(spark, odd, scratch):
    counts = links.broken_links(spark, odd, scratch).collect()
    missing = spark.table("missing_links").groupBy("link").count().collect()
    assert len(counts) == len(links.LINKS)
    assert {r.link: r["count"] for r in missing} == {r.link: r.n_missing for r in counts if r.n_missing}
