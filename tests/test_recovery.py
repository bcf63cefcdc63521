"""Runs that stop halfway, late files and changed settings leave every stored table complete."""

import os
import time

import pytest
from pyspark.sql import functions as F

from strata_etl.operators import aggregate
from strata_etl.plans.layers import LayerInputs, Layers
from strata_etl.sources import seed
from strata_etl.sources.tables import InputPaths
from strata_etl.streaming.job import LayeredJob
from tests.conftest import data_dir, rows_of


@pytest.fixture
def sources(spark, scratch):
    src = InputPaths.in_folder(os.path.join(data_dir(), "sf0.001"))
    paths = InputPaths(f"{scratch}/in/order_feed", f"{scratch}/in/order_landing", f"{scratch}/in/customer_feed")
    spark.read.parquet(src.order_feed).where("o_orderkey % 5 <> 0").coalesce(1).write.parquet(paths.order_feed)
    spark.read.parquet(src.order_landing).limit(5).coalesce(1).write.parquet(paths.order_landing)
    spark.read.parquet(src.customer_feed).coalesce(1).write.parquet(paths.customer_feed)
    return src, paths


def test_old_files_stops_and_status_lists(spark, scratch, sources, monkeypatch):
    src, paths = sources
    root = f"{scratch}/layers"
    LayeredJob(spark, paths, root, statuses="F").run()

    # A file that arrives now but is dated ten days back.
    before = set(os.listdir(paths.order_feed))
    late = spark.read.parquet(src.order_feed).where("o_orderkey % 5 = 0")
    late.coalesce(1).write.mode("append").parquet(paths.order_feed)
    old = time.time() - 10 * 86_400
    for name in set(os.listdir(paths.order_feed)) - before:
        os.utime(os.path.join(paths.order_feed, name), (old, old))

    def stop(self):
        raise RuntimeError("stopped before gold")

    with monkeypatch.context() as patch:
        patch.setattr(LayeredJob, "_refresh_gold", stop)
        with pytest.raises(RuntimeError, match="before gold"):
            LayeredJob(spark, paths, root, statuses="F").run()

    expected = Layers(LayerInputs.read(spark, paths), statuses="F,f,O")
    job = LayeredJob(spark, paths, root, statuses="F,f,O")
    job.run()
    assert _measures(job.read_gold()) == _measures(expected.gold_by_segment)
    assert _measures(job.read_gold_per_status()) == _measures(expected.gold_per_status)
    assert job.read_gold_per_status().where("o_orderstatus = 'F'").count() > 0
    assert LayeredJob(spark, paths, root, statuses="").read_gold_per_status().count() == 0


def _measures(gold):
    return rows_of(gold.select(*[c for c in gold.columns if c in ("o_orderstatus", "c_mktsegment", "orders_count", "sales_sum")]))


def test_an_interrupted_seed_is_written_again(spark, scratch):
    orders = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "orders.parquet"))
    target = f"{scratch}/source"
    os.makedirs(f"{target}/_temporary/0")
    assert seed.seed_order_source(spark, orders, target).count() == orders.count()
    assert seed.seed_order_source(spark, orders, target).count() == orders.count()
    half = f"{scratch}/half"
    orders.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    with pytest.raises(RuntimeError, match="incomplete"):
        seed.seed_order_source(spark, orders, half)


def test_a_busy_customer_is_summed_before_the_join(spark):
    """Made-up orders: customer 7 places nearly all of them."""
    valid = spark.range(1000).selectExpr(
        "id as o_orderkey", "if(id < 990, 7L, id) as o_custkey", "if(id % 2 = 0, 'O', 'F') as o_orderstatus",
        "cast(2 as decimal(18,2)) as o_totalprice",
    )
    current = spark.createDataFrame([(7, "BUILDING")], "c_custkey long, c_mktsegment string")
    totals = aggregate.segment_totals(valid, current)
    assert totals.count() == 12
    gold = {r[0]: (r[1], int(r[2])) for r in aggregate.sum_totals(totals, "c_mktsegment").collect()}
    assert gold == {"BUILDING": (990, 1980), None: (10, 20)}


def test_impossible_literals_fail_without_ansi_mode(spark):
    schema = spark.createDataFrame([], "n int").schema
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a value of n"):
            seed.literal_rows(spark, [("x",)], schema).select(F.max("n")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
