"""End-to-end scenarios of the layered job: bad rows, a customer without segment, incremental loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata_etl.functions.rules import CUSTOMER_RULES
from strata_etl.operators import quality
from strata_etl.plans.layers import ORDER_FEED_SCHEMA, LayerInputs, Layers
from strata_etl.sources import seed
from strata_etl.sources.tables import InputPaths, read_table
from tests.conftest import data_dir

BAD_KEY = 987654321987


@pytest.fixture
def sources(spark, scratch):
    """Writable copies of the smallest order feed and customer feed."""
    src = InputPaths.in_folder(os.path.join(data_dir(), "sf0.001"))
    paths = InputPaths(
        order_feed=os.path.join(scratch, "order_feed"),
        order_landing=src.order_landing,
        customer_feed=os.path.join(scratch, "customer_feed"),
    )
    read_table(spark, src.order_feed).write.parquet(paths.order_feed)
    read_table(spark, src.customer_feed).write.parquet(paths.customer_feed)
    return paths


def _append_bad_orders(spark, path):
    # made-up orders breaking the status rule, the price rule, and with a NULL status
    t = dt.datetime(2024, 3, 20)
    rows = [
        (BAD_KEY, 7, "NA", "1200.25", "1997-02-03", "3-MEDIUM", "Clerk#000000017", 0, "bad 1", t),
        (BAD_KEY, 7, "O", "-7.50", "1997-02-04", "5-LOW", "Clerk#000000018", 0, "bad 2", t),
        (BAD_KEY, 7, None, "88.10", "1997-02-05", "2-HIGH", "Clerk#000000019", 0, "bad 3", t),
    ]
    seed.literal_rows(spark, rows, ORDER_FEED_SCHEMA).write.mode("append").parquet(path)


def test_bad_orders_stay_in_raw_only(spark, sources):
    _append_bad_orders(spark, sources.order_feed)
    layers = Layers(LayerInputs.read(spark, sources))
    key = F.col("o_orderkey") == BAD_KEY
    assert layers.inputs.order_feed.where(key).count() == 3
    assert layers.orders_bronze.where(key).count() == 0
    assert layers.orders_union_bronze.where(key).count() == 0
    assert layers.quarantined_orders.where(key).count() == 0
    reasons = sorted(tuple(r[0]) for r in layers.dropped_orders.where(key).select("_failed_rules").collect())
    assert reasons == [("Valid Order Price",), ("Valid Order Status",), ("Valid Order Status",)]


def test_customer_without_segment_reaches_both_dimensions(spark, sources):
    before = quality.rule_counts(read_table(spark, sources.customer_feed), CUSTOMER_RULES, "c").first()
    # a made-up customer with no market segment
    row = [(424242424, "Customer#x", "addr", 20, "11-555-010-0199", "310.75", None, "no segment", "I", "2024-03-15 03:00:00")]
    seed.append_literal_changes(spark, sources.customer_feed, row)
    layers = Layers(LayerInputs.read(spark, sources))
    key = F.col("c_custkey") == 424242424
    assert layers.customer_scd1.where(key).count() == 1
    assert layers.customer_scd2.where(key).count() == 1
    after = quality.rule_counts(layers.inputs.customer_feed, CUSTOMER_RULES, "c").first()
    assert after["failed_records"] == before["failed_records"] + 1
    assert after["passed_records"] == before["passed_records"]


def test_gold_rises_after_an_incremental_load(spark, sources):
    before = {r[0]: r[1] for r in Layers(LayerInputs.read(spark, sources)).gold_by_segment.select("c_mktsegment", "orders_count").collect()}
    seed.append_copies(spark, sources.order_feed, 10_000)
    after = {r[0]: r[1] for r in Layers(LayerInputs.read(spark, sources)).gold_by_segment.select("c_mktsegment", "orders_count").collect()}
    assert sum(after.values()) > sum(before.values())
    assert all(after.get(k, 0) >= v for k, v in before.items())


def test_current_versions_are_matched(spark, sources):
    """Orders must meet their customers: gold is never one NULL segment."""
    gold = Layers(LayerInputs.read(spark, sources)).gold_by_segment.collect()
    named = [r for r in gold if r["c_mktsegment"] is not None]
    assert len(named) >= 5
    assert sum(r["orders_count"] for r in named) > sum(r["orders_count"] for r in gold if r["c_mktsegment"] is None)
