"""Stream jobs: results independent of batch boundaries, restarts and replays.

All rows are made up for the test.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from quaylake.plans import units
from quaylake.plans.telemetry import POSITION_COLUMNS, curated_positions
from quaylake.sources import sinks
from quaylake.sources.landing import LANDING_COLUMNS
from quaylake.streaming.curate import StreamedTable, keep_tables_current, read_curated
from quaylake.streaming.ingest import ingest_changes
from quaylake.streaming.positions import keep_positions_current, read_positions

UNIT_SCHEMA = (
    "sourcesystem string, dboperationtype string, audtdateadded timestamp_ntz, gkey long, id string, "
    "category string, freight_kind string, line_op long, visit_state string, goods_and_ctr_wt_kg double, "
    "requires_power long, create_time timestamp_ntz, created timestamp_ntz, changed timestamp_ntz, "
    "time_denorm_calc timestamp_ntz, remark string, deleted_dt timestamp_ntz, is_deleted boolean"
)


def D(day, h=0):
    return dt.datetime(2024, 1, day, h)


def unit(gkey, load, changed, created, deleted=False, state="1ACTIVE"):
    return ("TERM_A", "U", D(load), gkey, f"BOX{gkey}", "IMPRT", "FCL", 7, state, 1.5, 0,
            D(1), created and D(created), changed and D(changed), None, None, D(load) if deleted else None, deleted)


# Loads arrive in this order; each inner list is one landing file.
FILES = [
    [unit(1, 1, None, 1), unit(2, 1, 2, 1), unit(3, 1, 3, 1), unit(4, 1, 2, 1)],
    [unit(1, 2, 5, 1, state="2INBOUND"), unit(5, 2, 1, 1)],
    [unit(2, 3, 6, 1, deleted=True), unit(3, 3, 9, 1), unit(3, 3, 8, 2)],   # 2 tombstoned; 3 crossed maxima
    [unit(4, 4, 2, 1), unit(6, 4, None, None), unit(5, 4, 1, 1)],             # repeats; 6 never matches
]


def _write_files(spark, folder, files, schema, start=0):
    """Land each list of rows as one Parquet file in ``folder`` (written aside, then moved in)."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files, start=start):
        aside = f"{folder}-aside-{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(aside)
        (part,) = [f for f in os.listdir(aside) if f.endswith(".parquet")]
        os.replace(f"{aside}/{part}", f"{folder}/file-{i:03d}.parquet")


def _full(spark, files):
    return {tuple(r) for r in units.changed_created(
        spark.createDataFrame([r for f in files for r in f], UNIT_SCHEMA)).collect()}


def unit_stream(landing, schema):
    return {"unit": StreamedTable(landing, schema, units.changed_created, ["gkey"])}


def test_curated_table_equals_full_recompute_after_every_stop(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    schema = spark.createDataFrame([], UNIT_SCHEMA).schema
    _write_files(spark, landing, FILES[:2], UNIT_SCHEMA)
    keep_tables_current(spark, unit_stream(landing, schema), work, buckets=4, max_files_per_trigger=1)

    def published():
        return {tuple(r) for r in read_curated(spark, work, "unit").select(*units.UNIT_COLUMNS).collect()}

    assert published() == _full(spark, FILES[:2])
    # A restart with new files: keys 2 and 3 were published and must now disappear.
    _write_files(spark, landing, FILES[2:], UNIT_SCHEMA, start=2)
    keep_tables_current(spark, unit_stream(landing, schema), work, buckets=4, max_files_per_trigger=3)
    assert published() == _full(spark, FILES)
    assert {r[1] for r in published()} == {1, 4, 5}
    # A run that finds nothing new changes nothing.
    keep_tables_current(spark, unit_stream(landing, schema), work, buckets=4)
    assert published() == _full(spark, FILES)


def test_replayed_batch_adds_nothing(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    schema = spark.createDataFrame([], UNIT_SCHEMA).schema
    _write_files(spark, landing, FILES, UNIT_SCHEMA)
    keep_tables_current(spark, unit_stream(landing, schema), work, buckets=4, max_files_per_trigger=2)
    # Forget that the last batch committed, as if the job died after writing it.
    commits = sorted(int(f) for f in os.listdir(f"{work}/checkpoint/commits") if f.isdigit())
    last = commits[-1]
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{work}/checkpoint/commits/{name}"):
            os.remove(f"{work}/checkpoint/commits/{name}")
    keep_tables_current(spark, unit_stream(landing, schema), work, buckets=4, max_files_per_trigger=2)
    log_rows = spark.read.parquet(f"{work}/log/unit").count()
    assert log_rows == sum(len(f) for f in FILES)
    assert {tuple(r) for r in read_curated(spark, work, "unit").select(*units.UNIT_COLUMNS).collect()} == _full(spark, FILES)


def landing_row(path, op, rover, server="2018-06-01 00:00:00.000", chid="SC001", x=1):
    values = dict(file_path=path, dboperationtype=op, servertimestamp=server, rovertimestamp=rover, mjid=7,
                  chid=chid, localx=x, localy=2)
    return tuple(values.get(c) for c in LANDING_COLUMNS)


LANDING_SCHEMA = ", ".join(
    f"{c} {'string' if c in ('file_path', 'dboperationtype', 'servertimestamp', 'rovertimestamp', 'chid') else 'long'}"
    for c in LANDING_COLUMNS
)
LANDING_FILES = [
    [landing_row("p/LOAD001.csv", None, "2018-06-01 10:00:00.000"),
     landing_row("p/LOAD001.csv", None, "2018-06-01 10:00:00.000")],
    [landing_row("p/2018/06/02/a.csv", "I", "2018-06-02 10:00:00.000"),
     landing_row("p/2018/06/02/a.csv", "D", "2018-06-01 10:00:00.000"),
     landing_row("p/2018/06/02/a.csv", "U", "bad")],
    [landing_row("p/2018/06/03/b.csv", "I", "2018-06-01 11:00:00.000", x=5),   # late for June 1
     landing_row("p/2018/06/03/b.csv", "I", "2018-04-01 11:00:00.000")],       # before the cut-off
]


def test_ingest_each_file_once_and_archive(spark, scratch):
    landing, log, ckpt, archive = (f"{scratch}/{n}" for n in ("landing", "log", "ckpt", "archive"))
    schema = spark.createDataFrame([], LANDING_SCHEMA).schema
    _write_files(spark, landing, LANDING_FILES[:2], LANDING_SCHEMA)
    ingest_changes(spark, landing, schema, log, ckpt, archive_dir=archive, max_files_per_trigger=1)
    _write_files(spark, landing, LANDING_FILES[2:], LANDING_SCHEMA, start=2)
    ingest_changes(spark, landing, schema, log, ckpt, archive_dir=archive, max_files_per_trigger=1)
    ingest_changes(spark, landing, schema, log, ckpt, archive_dir=archive)
    rows = spark.read.option("recursiveFileLookup", "true").parquet(log)
    assert rows.count() == 5  # change-file rows only, each once
    assert rows.select("audtdateadded").distinct().count() <= 3
    assert rows.where(F.col("rovertimestamp").isNull()).count() == 1
    # Consumed files left the landing folder; nothing was deleted.
    archived = [f for _, _, fs in os.walk(archive) for f in fs if f.endswith(".parquet")]
    remaining = [f for _, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")]
    assert len(archived) + len(remaining) == len(LANDING_FILES)
    assert len(archived) >= 2


def test_positions_rewrite_touched_dates_only(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    schema = spark.createDataFrame([], LANDING_SCHEMA).schema
    _write_files(spark, landing, LANDING_FILES[:2], LANDING_SCHEMA)
    keep_positions_current(spark, landing, schema, work, max_files_per_trigger=1)
    _write_files(spark, landing, LANDING_FILES[2:], LANDING_SCHEMA, start=2)
    keep_positions_current(spark, landing, schema, work, max_files_per_trigger=1)
    everything = spark.createDataFrame([r for f in LANDING_FILES for r in f], LANDING_SCHEMA)
    want = {tuple(r) for r in curated_positions(everything).collect()}
    got = {tuple(r) for r in read_positions(spark, work).collect()}
    assert got == want
    assert {r.localx for r in read_positions(spark, work).where("sourcesystemdate = DATE'2018-06-01'").collect()} == {1, 5}
    assert [c for c in read_positions(spark, work).columns] == POSITION_COLUMNS


def test_a_batch_of_positions_reads_only_what_earlier_batches_logged(spark, scratch, monkeypatch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    schema = spark.createDataFrame([], LANDING_SCHEMA).schema
    read, logged = sinks.read_partitions, []

    def counted(*args, **how):
        rows = read(*args, **how)
        logged.append(rows.count())
        return rows

    monkeypatch.setattr(sinks, "read_partitions", counted)
    _write_files(spark, landing, LANDING_FILES, LANDING_SCHEMA)
    keep_positions_current(spark, landing, schema, work, max_files_per_trigger=1)
    # The second and third file have readings of June 1, of which two and then three rows are known.
    assert logged == [0, 2, 3]
    # The last batch is taken in again, as if the job had died before noting it.
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{work}/checkpoint/commits/{name}"):
            os.remove(f"{work}/checkpoint/commits/{name}")
    keep_positions_current(spark, landing, schema, work, max_files_per_trigger=1)
    assert logged == [0, 2, 3, 3]
    everything = spark.createDataFrame([r for f in LANDING_FILES for r in f], LANDING_SCHEMA)
    assert sorted(map(str, read_positions(spark, work).collect())) == sorted(map(str, curated_positions(everything).collect()))
