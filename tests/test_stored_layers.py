"""Stored tables after replays, changed customers and damage, against batch plans over the inputs."""

import os

import pytest
from pyspark.sql import functions as F

from strata_etl.operators import aggregate
from strata_etl.plans import entrypoints
from strata_etl.plans.layers import LayerInputs, Layers, to_union_shape
from strata_etl.sources.tables import InputPaths
from strata_etl.streaming.cdc_state import DimensionState
from strata_etl.streaming.job import LayeredJob
from strata_etl.streaming.replay import readmitted_sales, replay_rejected
from tests.conftest import data_dir, rows_of

LOOSE = {"Valid Order Price": "o_totalprice > 0.0"}


def _layers(spark, name):
    return Layers(LayerInputs.read(spark, InputPaths.in_folder(os.path.join(data_dir(), name))), statuses="F,O")


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("layers"))
    job = LayeredJob(spark, InputPaths.in_folder(os.path.join(data_dir(), "sf0.001")), root, statuses="F,O", buckets=2)
    job.run()
    return job


def _stored(job, *names):
    return {name: rows_of(job.read_layer(name)) for name in names}


def test_gold_is_checked_against_stored_silver(spark, job):
    assert job.check_gold().where("not matches").count() == 0
    changed = job.read_gold("gold_status_o").withColumn("orders_count", F.col("orders_count") + 1)
    before = job.read_gold("gold_status_o").collect()
    spark.createDataFrame(changed.collect(), changed.schema).write.mode("overwrite").parquet(job.gold_path("gold_status_o"))
    wrong = job.check_gold().where("not matches")
    assert {r["o_orderstatus"] for r in wrong.collect()} == {"O"} and wrong.count() == len(before)
    spark.createDataFrame(before, changed.schema).write.mode("overwrite").parquet(job.gold_path("gold_status_o"))


def test_rejected_orders_return_once_under_looser_rules(spark, job):
    rejected = ["orders_bronze_dropped", "quarantined_orders"]
    before = _stored(job, *rejected)
    replay_rejected(job, LOOSE)
    layers = _layers(spark, "sf0.001")
    orders = to_union_shape(layers.inputs.order_feed).unionByName(layers.orders_files_bronze).where("o_totalprice > 0")
    expected = aggregate.sum_totals(aggregate.segment_totals(orders, layers.current_versions), "c_mktsegment")
    found = readmitted_sales(job)
    assert rows_of(found.select("c_mktsegment", "orders_count", "sales_sum")) == rows_of(expected)
    assert rows_of(job.read_gold().drop("_insert_date")) == rows_of(expected)
    after = _stored(job, *rejected, "orders_silver")
    for name in rejected:
        assert 0 < len(after[name]) < len(before[name])
        assert job.read_layer(name).where("o_totalprice > 0").count() == 0
    moved = sum(len(before[name]) - len(after[name]) for name in rejected)
    assert job.read_layer("readmitted_orders").count() == moved

    replay_rejected(job, LOOSE)
    assert _stored(job, *rejected, "orders_silver") == after
    # Every remaining order fits the next rule, so whole partitions become empty.
    replay_rejected(job, {"any": "true"})
    assert not any(_stored(job, *rejected).values())
    assert job.read_layer("orders_silver").count() == len(after["orders_silver"]) + sum(len(after[n]) for n in rejected)


def test_a_stopped_replay_is_finished_by_the_next(spark, monkeypatch, tmp_path):
    inputs = InputPaths.in_folder(os.path.join(data_dir(), "sf0.001"))
    job = LayeredJob(spark, inputs, str(tmp_path), statuses="F")
    job.run()
    rejected = sum(job.read_layer(n).where("o_totalprice > 0").count() for n in ("orders_bronze_dropped", "quarantined_orders"))
    silver = job.read_layer("orders_silver").count()

    def stop(self):
        raise RuntimeError("stopped before silver")

    with monkeypatch.context() as patch:
        patch.setattr(LayeredJob, "refresh_results", stop)
        with pytest.raises(RuntimeError, match="before silver"):
            replay_rejected(job, LOOSE)
    replay_rejected(job, {"none": "false"})
    assert job.read_layer("orders_silver").count() == silver + rejected


def test_outdated_orders_are_listed_and_enriched_again(spark):
    found = entrypoints.silver_reenrichment_audit(spark, os.path.join(data_dir(), "sf0.001"))
    layers = _layers(spark, "sf0.001")
    early = Layers(layers.inputs.arrived_by(entrypoints.INCREMENTAL_CUTOFF))
    versions = lambda of, name: of.current_versions.select(F.col("c_custkey").alias(f"{name}_key"), F.struct("*").alias(name))
    both = (
        early.valid_orders.join(versions(early, "old"), F.col("o_custkey") == F.col("old_key"), "left")
        .join(versions(layers, "new"), F.col("o_custkey") == F.col("new_key"), "left")
        .where("not old <=> new")
    )
    expected = both.selectExpr(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "_ingested_at", "_source_file",
        "old.c_mktsegment as old_mktsegment", "new.c_mktsegment as new_mktsegment",
        "old.__START_AT as old_start_at", "new.__START_AT as new_start_at",
    )
    assert expected.count() > 0 and found.columns == expected.columns
    assert rows_of(found) == rows_of(expected)


def test_a_growing_dimension_gets_more_buckets(spark, scratch):
    feed = _layers(spark, "odd").inputs.customer_feed
    state = DimensionState(spark, f"{scratch}/dimensions", per_bucket=100)
    sizes = []
    for number, part in enumerate([feed.limit(1), feed.where("c_custkey % 10 = 0"), feed]):
        state.apply(part, number)
        sizes.append(state.buckets)
    assert sizes[0] == 1 and sizes == sorted(sizes) and sizes[2] >= 4
    again = DimensionState(spark, f"{scratch}/dimensions")
    layers = _layers(spark, "odd")
    assert again.buckets == sizes[2]
    assert rows_of(again.read("scd2")) == rows_of(layers.customer_scd2)
    assert rows_of(again.customer_scd1()) == rows_of(layers.customer_scd1)
