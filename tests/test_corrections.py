"""Latest orders over growing input, and layers after input was withdrawn."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata_etl.plans.layers import LayerInputs, Layers
from strata_etl.sources.tables import InputPaths
from strata_etl.streaming.job import LayeredJob
from strata_etl.streaming.latest import LatestOrders, latest_rows
from strata_etl.streaming.withdraw import withdraw_input
from tests.conftest import data_dir, rows_of

UTC = dt.timezone.utc
LAYERS = [
    "orders_bronze", "orders_files_bronze", "orders_union_bronze", "orders_flagged", "quarantined_orders",
    "customer_scd1", "customer_scd2", "orders_silver", "gold_by_segment",
]


def _inputs(spark, name="sf0.001"):
    return LayerInputs.read(spark, InputPaths.in_folder(os.path.join(data_dir(), name)))


def _arrive(inputs, paths):
    for name in ("order_feed", "order_landing", "customer_feed"):
        getattr(inputs, name).write.mode("append").parquet(getattr(paths, name))


def _expected_latest(layers):
    segments = layers.current_versions.select("c_custkey", "c_mktsegment")
    latest = latest_rows(layers.valid_orders)
    return latest.join(segments, latest["o_custkey"] == segments["c_custkey"], "left").drop("c_custkey")


def _same_layers(job, layers):
    for name in LAYERS:
        assert rows_of(job.read_layer(name), drop=("_insert_date",)) == rows_of(getattr(layers, name), drop=("_insert_date",)), name


def test_latest_orders_do_not_depend_on_runs(spark, scratch):
    inputs, paths = _inputs(spark), InputPaths.in_folder(f"{scratch}/inputs")
    job = LayeredJob(spark, paths, f"{scratch}/layers", buckets=2)
    small = LatestOrders(spark, f"{scratch}/latest", job.dimensions, range_bits=8)
    cut = dt.datetime(2024, 3, 8, tzinfo=UTC)
    for part in (inputs.arrived_by(cut), inputs.arrived_after(cut)):
        _arrive(part, paths)
        job.refresh_layer("latest_orders")
        small.refresh(*job.valid_orders())
    expected = rows_of(_expected_latest(Layers(inputs)))
    assert rows_of(job.read_layer("latest_orders")) == expected
    assert rows_of(small.read()) == expected
    assert rows_of(small.sales_by_segment()) == rows_of(job.read_layer("latest_sales"))


def test_withdrawn_input_leaves_no_trace(spark, scratch):
    inputs, paths = _inputs(spark, "odd"), InputPaths.in_folder(f"{scratch}/inputs")
    _arrive(inputs, paths)
    job = LayeredJob(spark, paths, f"{scratch}/layers", buckets=3)
    job.run()
    job.refresh_layer("latest_orders")
    start, end = dt.datetime(2024, 3, 10, tzinfo=UTC), dt.datetime(2024, 3, 12, tzinfo=UTC)
    withdraw_input(job, start, end)
    late = lambda at: (at < F.lit(start)) | (at >= F.lit(end))
    rest = Layers(inputs._where(late))
    assert 0 < rest.orders_silver.count() < Layers(inputs).orders_silver.count()
    _same_layers(job, rest)
    assert rows_of(job.read_layer("latest_orders")) == rows_of(_expected_latest(rest))

    silver = rows_of(job.read_layer("orders_silver"))
    withdraw_input(job, start, end)
    job.run()
    assert rows_of(job.read_layer("orders_silver")) == silver
    job.run(full_refresh=True)
    _same_layers(job, rest)


def test_everything_can_be_withdrawn_in_steps(spark, scratch, monkeypatch):
    job = LayeredJob(spark, InputPaths.in_folder(os.path.join(data_dir(), "sf0.001")), scratch, buckets=2)
    job.run()
    job.refresh_layer("latest_orders")
    days = [dt.datetime(y, m, d, tzinfo=UTC) for y, m, d in ((1990, 1, 1), (2024, 3, 9), (2100, 1, 1))]

    def stop(self, *args, **kwargs):
        raise RuntimeError("stopped before gold")

    with monkeypatch.context() as patch:
        patch.setattr(LayeredJob, "_refresh_gold", stop)
        with pytest.raises(RuntimeError, match="before gold"):
            withdraw_input(job, days[0], days[1])
    withdraw_input(job, days[1], days[2])
    for name in [*LAYERS, "latest_orders", "latest_sales"]:
        assert job.read_layer(name).isEmpty(), name
