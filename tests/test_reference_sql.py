"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from barforge.plans import jobs, pipeline
from barforge.plans.oracle import oracle_queries
from compare import diff, duck, rows_of_duck, rows_of_spark

SQL = oracle_queries()


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, medium, con, name):
    job = getattr(jobs, name, None) or getattr(pipeline, name)
    df = job(spark, medium)
    cols, expected = rows_of_duck(con, SQL[name])
    assert df.columns == cols
    assert diff(rows_of_spark(df), expected) == ""


# Tables with NULLs, repeated rows and repeated keys, next to the scale folders when present.
FAILS_ON_PURPOSE = {"dimension_sync", "incremental_load_run"}  # a winning basket entry lacks an attribute there


@pytest.fixture(scope="module")
def odd(data_root):
    import os

    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables(spark, odd, name):
    job = getattr(jobs, name, None) or getattr(pipeline, name)
    if name in FAILS_ON_PURPOSE:
        with pytest.raises(Exception, match="basket entry"):
            job(spark, odd).collect()
        return
    df = job(spark, odd)
    cols, expected = rows_of_duck(duck(odd), SQL[name])
    assert df.columns == cols
    assert diff(rows_of_spark(df), expected) == ""
