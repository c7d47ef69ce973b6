"""quaylake: change-data-capture curation on Spark.

Turns change logs extracted from a container terminal's operational systems
(terminal operations, vehicle telemetry, maintenance) into publishable
analytics tables:

* ``sources``   read tables and landing files, route and validate landing rows,
                write snapshots, change logs and date-partitioned tables.
* ``functions`` column-level helpers: time-text parsing, UTC to local time,
                whole-second arithmetic, id resolution, text cleaning.
* ``operators`` the reusable relational operators: the ``latest`` family of
                change-log curation rules, payload history, as-of pairing.
* ``spec``      ``CurationSpec``: one declaration per published table (source,
                key, versions, deletes, columns); ``plans.catalog`` lists them.
* ``plans``     the jobs: one function per published table or report, each
                taking ``(spark, root)`` where ``root`` holds the change logs.
* ``streaming`` incremental ingestion and curation with Structured Streaming.

Every timestamp is ``timestamp_ntz`` and means UTC unless a name says local.
"""

__all__ = ["functions", "operators", "plans", "sources", "spec", "streaming", "workspace"]
