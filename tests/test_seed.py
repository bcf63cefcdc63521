"""Seeding and appending raw sources: create once, never restamp, append only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata_etl.functions.schemas import CUSTOMER_FEED_SCHEMA
from strata_etl.sources import seed
from strata_etl.sources.tables import read_table
from tests.conftest import data_dir, rows_of


def _snapshot(spark, name):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.001", f"{name}.parquet"))


def test_seed_customer_feed_once(spark, scratch):
    target = os.path.join(scratch, "feed")
    first = seed.seed_customer_feed(spark, _snapshot(spark, "customer"), target, now=dt.datetime(2024, 3, 4))
    stamps = {r[0] for r in first.select("_src_insert_dt").distinct().collect()}
    assert stamps == {dt.datetime(2024, 3, 1)}
    assert {r[0] for r in first.select("_src_action").distinct().collect()} == {"I"}
    again = seed.seed_customer_feed(spark, _snapshot(spark, "customer"), target, now=dt.datetime(2025, 1, 1))
    assert again.columns == first.columns
    assert rows_of(again) == rows_of(first)


def test_seed_order_source_once_and_typed(spark, scratch):
    target = os.path.join(scratch, "orders")
    src = seed.seed_order_source(spark, _snapshot(spark, "orders"), target)
    assert dict(src.dtypes)["o_totalprice"] == "decimal(18,2)"
    assert dict(src.dtypes)["o_orderdate"] == "date"
    assert src.where("o_clerk IS NOT NULL OR o_shippriority IS NOT NULL").count() == 0
    n = src.count()
    assert seed.seed_order_source(spark, _snapshot(spark, "orders").limit(3), target).count() == n


def test_append_copies_only_adds(spark, scratch):
    source = os.path.join(scratch, "order_source")
    feed = _snapshot(spark, "order_feed")
    feed.write.parquet(source)
    before = {r[0]: r[1] for r in feed.groupBy("o_orderkey").count().collect()}
    added = seed.append_copies(spark, source, 50)
    after_df = read_table(spark, source)
    assert added == 50 and after_df.count() == feed.count() + 50
    after = {r[0]: r[1] for r in after_df.groupBy("o_orderkey").count().collect()}
    assert all(after[k] >= v for k, v in before.items())
    newest = feed.agg(F.max("_ingested_at")).first()[0]
    assert after_df.where(F.col("_ingested_at") > newest).select("_ingested_at").distinct().count() == 1


def test_literal_rows_cast_or_fail(spark, scratch):
    feed = os.path.join(scratch, "feed")
    spark.createDataFrame([], CUSTOMER_FEED_SCHEMA).write.parquet(feed)
    # made-up customer rows for the test
    ok = [(1, "n", "a", 4, "p", 100, "BUILDING", "c", "I", "2024-03-15 01:00:00")]
    seed.append_literal_changes(spark, feed, ok)
    row = read_table(spark, feed).first()
    assert str(row["c_acctbal"]) == "100.00" and row["_src_insert_dt"] == dt.datetime(2024, 3, 15, 1)
    bad = [(2, "n", "a", "not a number", "p", 1, "B", "c", "I", "2024-03-15 01:00:00")]
    with pytest.raises(Exception):
        seed.append_literal_changes(spark, feed, bad)
    assert read_table(spark, feed).count() == 1
