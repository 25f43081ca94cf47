"""Every job with an SQL statement of its result gives the same rows as that SQL on DuckDB.

Jobs and their SQL sit side by side in the job modules: job ``name`` has
the constant ``NAME_SQL``.  Both run over the same Parquet tables, the
smallest table set and a copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from botwatch.plans import archive_reports, ban_reports, streaming_jobs, topic_reports

import compare

MODULES = (archive_reports, ban_reports, topic_reports, streaming_jobs)


def jobs_with_sql():
    found = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(module, name, None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=name))
    return found


JOBS = jobs_with_sql()


def test_every_sql_has_a_job():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    df = job(spark, folder)
    got = compare.spark_rows(df)
    expected = compare.duckdb_rows(sql, folder, df.columns)
    assert sum(expected.values()) > 0 or tables == "small"
    assert got == expected, compare.diff(got, expected)


ZONED = ["archive_by_date", "ingest_rate_per_minute", "detection_delay_report",
         "banned_traffic_share", "distinct_ips_hourly", "stream_ban_episodes", "topic_ingest_stream",
         "active_ban_timeline"]


@pytest.mark.parametrize("job, sql", [j for j in JOBS if j.id in ZONED])
def test_jobs_do_not_depend_on_the_session_time_zone(spark, small, job, sql):
    zone = "spark.sql.session.timeZone"
    before = spark.conf.get(zone)
    spark.conf.set(zone, "America/Los_Angeles")
    try:
        df = job(spark, small)
        got = compare.spark_rows(df)
    finally:
        spark.conf.set(zone, before)
    expected = compare.duckdb_rows(sql, small, df.columns)
    assert got == expected, compare.diff(got, expected)


@pytest.fixture(scope="module")
def empty_tables(spark):
    from botwatch.schemas import TABLE_SCHEMAS
    from botwatch.session import run_dir
    root = run_dir(spark, "empty-tables")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql_on_empty_tables(spark, empty_tables, job, sql):
    df = job(spark, empty_tables)
    got = compare.spark_rows(df)
    expected = compare.duckdb_rows(sql, empty_tables, df.columns)
    assert got == expected, compare.diff(got, expected)
