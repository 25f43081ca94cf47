"""Named jobs: each is a function of ``(spark, folder)`` over the store's tables.

A job reads the Parquet tables in ``folder`` (``click_archive``,
``detection_log``, ``ban_store``, ``click_topic``, ``spool_lines``), applies
the library's operators with the job's fixed parameters, and returns a
DataFrame.  Some jobs also write tables (a rewritten archive, a refreshed
ban store, streaming sinks) under the session's shared folder and return
what they wrote, read back.

Where a job's result can be stated in SQL, the SQL sits beside it as a
constant named ``<JOB>_SQL``; it runs on DuckDB over the same tables and
is used by the tests as an independent check.
"""
