"""Each job against its DuckDB statement, on the sf0.01 tables and the odd tables."""

import pytest

from msgflow import jobs
from msgflow.plans import sql
from tests.compare import duckdb_rows, multiset_diff, spark_rows

NAMES = sql.available()


def _check(spark, name, tables_dir):
    df = getattr(jobs, name)(spark, tables_dir)
    got = spark_rows(df)
    cols, want = duckdb_rows(sql.statement(name), tables_dir)
    assert df.columns == cols
    only_spark, only_duck = multiset_diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    return got


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sf001(spark, sf001, name):
    _check(spark, name, sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_odd(spark, odd_dir, name):
    _check(spark, name, odd_dir)


def test_daily_counts_sum_to_delivered_records(spark, sf001):
    from pyspark.sql import functions as F
    v = jobs.daily_volume(spark, sf001).agg(F.sum("count")).first()[0]
    d = jobs.filter_status(spark, sf001).count()
    assert v == d
