"""towerlake: telecom call and change-data analytics on Apache Spark.

Call detail records and database change events arrive as message dumps (or
live topics).  The library decodes them into typed tables, keeps bronze,
silver and gold layers that are safe to rebuild, and answers traffic, usage,
billing and capacity questions with DataFrame and Spark SQL operations.

Sub-packages:

* ``functions``  -- column expressions (parsing, typing, validation).
* ``sources``    -- readers for message dumps, snapshots and JDBC tables.
* ``operators``  -- DataFrame-to-DataFrame building blocks (decode, latest
  state, enrichment, metrics, sessions, graphs, concurrency).
* ``plans``      -- end-to-end jobs and reports over a folder of tables.
* ``streaming``  -- Structured Streaming ingest and live views.
"""

__all__ = ["session"]
