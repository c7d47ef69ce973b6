"""Pages and damages in these tests are made up."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from quaylake.llm import fixity

PAGES = "page_id long, url string, html string"


def pages(spark):
    rows = [(i, f"http://a.example/{i}", "é" * (i * 37 % 900)) for i in range(3000)]
    rows += [(None, None, None), (None, "u\r\nv", "WARC/1.1\r\n\r\n"), (5000, None, "x" * 300000), (5001, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n")]
    return spark.createDataFrame(rows, PAGES)


def test_finds_exactly_the_damaged_records(spark):
    records = fixity.warc_records(pages(spark), per_archive=700).checkpoint()
    bad = {5: "changed", 2999: "changed", 5000: "changed", 77: "missing", 78: "missing"}
    flipped = F.when(F.col("record_id").isin(5, 2999, 5000), F.concat(F.expr("substring(record, 1, octet_length(record) - 1)"), F.lit(b"!"))).otherwise(F.col("record"))
    replica = records.where("record_id not in (77, 78)").withColumn("record", flipped)
    ours, theirs = fixity.hash_tree(records), fixity.hash_tree(replica)
    found = fixity.damaged_records(ours, theirs).collect()
    assert {r.record_id: r.fault for r in found} == bad and len(found) == len(bad)
    assert {r.record_id for r in fixity.damaged_records(theirs, ours).where("fault = 'extra'").collect()} == {77, 78}
    assert fixity.damaged_records(ours, ours).count() == 0
    assert fixity.damaged_records(ours, fixity.hash_tree(records.limit(0))).count() == records.count()


def test_written_archives_read_back_and_show_lost_bytes(spark, scratch):
    """The audit of two folders of files agrees with a plain comparison of all records."""
    records = fixity.warc_records(pages(spark), per_archive=700).checkpoint()
    fixity.write_archives(records, f"{scratch}/a")
    ours = fixity.read_archives(spark, f"{scratch}/a").checkpoint()
    assert sorted(bytes(r.record) for r in ours.collect()) == sorted(bytes(r.record) for r in records.collect())
    placed = {(r.archive, r.record_id): r.offset for r in fixity.record_hashes(records).collect()}
    assert {(int(r.archive), int(r.record_id[len("<urn:page:"):-1])): r.offset for r in ours.collect()} == placed
    # One archive loses bytes inside a record, another has a damaged header.
    fixity.write_archives(records.withColumn("record", F.when(F.col("record_id") == 920, F.expr("concat(substring(record, 1, 300), substring(record, 310))"))
                                             .when(F.col("record_id") == 5, F.concat(F.lit(b"?"), F.expr("substring(record, 2)"))).otherwise(F.col("record"))), f"{scratch}/b")
    theirs = fixity.read_archives(spark, f"{scratch}/b").checkpoint()
    found = {r.record_id: r.fault for r in fixity.damaged_records(fixity.hash_tree(ours), fixity.hash_tree(theirs)).collect()}
    sums = [{(r.archive, r.record_id, hashlib.sha256(r.record).digest()) for r in side.collect()} for side in (ours, theirs)]
    assert set(found) == {name for _, name, _ in sums[0] ^ sums[1]}
    assert found == {"<urn:page:920>": "changed", "<urn:page:5>": "missing", None: "extra"}


def test_splits_compressed_and_damaged_files():
    records = [b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, i * 50000, b"x" * i * 50000) for i in range(4)]
    members = [gzip.compress(r) for r in records]
    assert [r for _, _, r in fixity.split_records(b"".join(members))] == records
    broken = [*members[:2], members[2][:20] + b"\0\0\0" + members[2][23:], members[3]]
    got = list(fixity.split_records(b"".join(broken)))
    assert [name for _, name, _ in got if name] == ["<0>", "<1>", "<3>"]
    cut = b"".join(records)[:-5]
    assert b"".join(r for _, _, r in fixity.split_records(cut)) == cut and not list(fixity.split_records(b""))
