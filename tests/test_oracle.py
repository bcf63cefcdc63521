"""Every named job against its reference SQL in DuckDB, on two input folders."""

import os

import pytest

from strata_etl.plans import entrypoints
from strata_etl.plans.oracle import ORACLE_SQL, ORACLE_SQL_WITHOUT_CLOCK
from tests.conftest import data_dir, duck_connection, duck_rows, rows_of

def _folder(name: str) -> str:
    return os.path.join(data_dir(), name)


_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck_connection(folder)
    return _cons[folder]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, folder_name):
    folder = _folder(folder_name)
    df = getattr(entrypoints, name)(spark, folder)
    expected, cols = duck_rows(_con(folder), ORACLE_SQL[name])
    assert df.columns == cols
    assert rows_of(df) == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL_WITHOUT_CLOCK))
def test_matches_reference_sql_apart_from_clock(spark, name, folder_name):
    folder = _folder(folder_name)
    df = getattr(entrypoints, name)(spark, folder)
    expected, cols = duck_rows(_con(folder), ORACLE_SQL_WITHOUT_CLOCK[name])
    clock = "_src_insert_dt" if name == "changes_from_snapshots" else "_insert_date"
    assert [c for c in df.columns if c != clock] == cols
    assert clock in df.columns
    assert rows_of(df, drop=(clock,)) == expected
