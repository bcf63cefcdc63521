"""A folder of order files: long ones in splits, each file once."""

import os

import pytest

from strata_etl.functions.schemas import ORDER_COLUMNS
from strata_etl.streaming.files import load_order_folder
from tests.conftest import rows_of


@pytest.fixture
def small_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")
    yield
    spark.conf.set(key, before)


def _write(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)


def test_files_of_any_length_load_once(spark, scratch, small_splits):
    folder = f"{scratch}/landing"
    names = "o_comment,o_orderkey"
    long_lines = [f"größe {i}\u2028\t ,{i}" for i in range(1000)]
    # A data line that repeats the header is data.
    _write(folder, "a/long [1] *.csv", "\r\n".join([names, *long_lines, names, ""]))
    _write(folder, "b/long.csv", "\n".join(["o_orderkey,o_comment", *(f'{i},"a ""b"", c"' for i in range(5000, 5800))]))
    _write(folder, "b/short.csv", f"{names}\nx,7000\n\n")
    _write(folder, "b/manifest.txt", "1,2")
    rows, batches = load_order_folder(spark, folder, f"{scratch}/tables")
    expected = [(f"größe {i}\u2028\t ", i, "a/long") for i in range(1000)] + [("o_comment", None, "a/long")]
    expected += [('a "b", c', i, "b/long") for i in range(5000, 5800)] + [("x", 7000, "b/short")]
    found = [(r["o_comment"], r["o_orderkey"], r["_source_file"][:6]) for r in rows.collect()]
    assert batches == 1 and sorted(found, key=str) == sorted(((*r[:2], r[2][:6]) for r in expected), key=str)

    same, batches = load_order_folder(spark, folder, f"{scratch}/tables")
    assert batches == 0 and same.count() == len(expected)
    _write(folder, "c/late.csv", f"{names}\nlate,8000\n")
    more, batches = load_order_folder(spark, folder, f"{scratch}/tables")
    assert batches == 1 and more.count() == len(expected) + 1
    assert rows_of(more.where("o_orderkey = 8000").select(*ORDER_COLUMNS))[0][-1] == "late"
