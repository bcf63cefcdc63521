"""The incremental job: growing input, restarts and empty runs end in the batch result."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata_etl.plans.layers import LayerInputs, Layers
from strata_etl.sources.tables import InputPaths
from strata_etl.streaming.job import LayeredJob
from tests.conftest import data_dir, rows_of

LAYERS = [
    "orders_bronze",
    "orders_files_bronze",
    "orders_union_bronze",
    "orders_flagged",
    "quarantined_orders",
    "orders_silver",
    "customer_scd1",
    "customer_scd2",
    "customer_scd2_with_deletes",
    "scd2_current_versions",
]


def _batch_layer(layers: Layers, name: str):
    if name == "customer_scd2_with_deletes":
        from strata_etl.operators import cdc

        return cdc.customer_scd2_with_deletes(layers.inputs.customer_feed)
    if name == "scd2_current_versions":
        return layers.current_versions
    return getattr(layers, name)


@pytest.fixture(scope="module")
def arriving_sources(spark):
    """The smallest input split into three arrivals, appended to writable folders."""
    src = os.path.join(data_dir(), "sf0.001")
    root = tempfile.mkdtemp(prefix="sources-")
    paths = InputPaths(
        order_feed=f"{root}/order_feed",
        order_landing=f"{root}/order_landing",
        customer_feed=f"{root}/customer_feed",
    )
    full = LayerInputs.read(spark, InputPaths.in_folder(src))
    cuts = ["2024-03-04", "2024-03-09", "2100-01-01"]

    def arrive(step):
        lo = cuts[step - 1] if step else "1900-01-01"
        hi = cuts[step]
        for df, col, path in [
            (full.order_feed, "_ingested_at", paths.order_feed),
            (full.customer_feed, "_ingested_at", paths.customer_feed),
            (full.order_landing, "arrived_at", paths.order_landing),
        ]:
            part = df.where((F.col(col) >= F.lit(lo).cast("timestamp")) & (F.col(col) < F.lit(hi).cast("timestamp")))
            part.write.mode("append").parquet(path)

    return paths, full, arrive


def test_runs_over_growing_input_equal_one_run(spark, arriving_sources):
    paths, full, arrive = arriving_sources
    job = LayeredJob(spark, paths, tempfile.mkdtemp(prefix="job-"), statuses="F,O", buckets=4)
    for step in range(3):
        arrive(step)
        job.run()
    idle = job.run()
    assert idle.batches == 0
    batch = Layers(full, statuses="F,O")
    for name in LAYERS:
        stored = job.read_layer(name).drop("_insert_date")
        expected = _batch_layer(batch, name).drop("_insert_date")
        assert rows_of(stored) == rows_of(expected), name
    assert dict(job.read_layer("orders_flagged").dtypes)["_is_quarantined"] == "boolean"
    gold = job.read_gold().drop("_insert_date")
    assert rows_of(gold) == rows_of(batch.gold_by_segment.drop("_insert_date"))
    per_status = job.read_gold_per_status().drop("_insert_date")
    assert rows_of(per_status) == rows_of(batch.gold_per_status.drop("_insert_date"))

    fresh = job.run(full_refresh=True)
    assert fresh.generation == 1 and fresh.batches > 0
    assert rows_of(job.read_gold().drop("_insert_date")) == rows_of(gold)
    counts = {(r["dataset"], r["expectation"]): (r["passed_records"], r["failed_records"]) for r in job.run_rule_counts(fresh.update_id).collect()}
    feed_rows = full.order_feed.count()
    assert sum(counts[("orders_bronze", "Valid Order Status")]) == feed_rows
    assert sum(counts[("customer_bronze_vw", "Valid Market Segment")]) == full.customer_feed.count()


def test_landing_folder_is_ingested_file_by_file(spark, arriving_sources):
    """CSV files arriving in a real folder: each read once, across two runs."""
    from strata_etl.sources.landing import parse_order_files

    _, full, _ = arriving_sources
    root = tempfile.mkdtemp(prefix="landing-")
    files = sorted(full.order_landing.collect(), key=lambda r: r["arrived_at"])
    half = len(files) // 2

    def arrive(rows):
        for r in rows:
            path = os.path.join(root, "in", r["file_path"])
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", newline="", encoding="utf-8") as fh:
                fh.write(r["body"])

    src = os.path.join(data_dir(), "sf0.001")
    paths = InputPaths(
        order_feed=os.path.join(src, "order_feed.parquet"),
        order_landing=os.path.join(root, "in"),
        customer_feed=os.path.join(src, "customer_feed.parquet"),
    )
    job = LayeredJob(spark, paths, os.path.join(root, "job"), buckets=2, landing_folder=True)
    arrive(files[:half])
    job.run()
    arrive(files[half:])
    job.run()
    assert job.run().batches == 0
    stored = job.read_layer("orders_files_bronze").drop("_ingested_at")
    expected = parse_order_files(full.order_landing).drop("_ingested_at")
    assert rows_of(stored) == rows_of(expected)


def test_a_failed_run_resumes_without_loss_or_repeats(spark, monkeypatch):
    """A run that fails inside a micro-batch is followed by one that finishes the work."""
    src = os.path.join(data_dir(), "sf0.001")
    paths = InputPaths.in_folder(src)
    job = LayeredJob(spark, paths, tempfile.mkdtemp(prefix="job-"), statuses="F,O", buckets=2)
    original = LayeredJob._downstream
    calls = {"n": 0}

    def failing(self, union_rows, flow, batch_id, outcomes):
        if flow == "orders_files":
            calls["n"] += 1
            # the union and flagged layers are written, then the run stops
            self.table("orders_union_bronze").write(union_rows, flow, batch_id)
            raise RuntimeError("stopped in the middle of a batch")
        return original(self, union_rows, flow, batch_id, outcomes)

    monkeypatch.setattr(LayeredJob, "_downstream", failing)
    with pytest.raises(Exception):
        job.run()
    assert calls["n"] == 1
    monkeypatch.setattr(LayeredJob, "_downstream", original)
    job.run()
    batch = Layers(LayerInputs.read(spark, paths), statuses="F,O")
    for name in ["orders_union_bronze", "orders_flagged", "quarantined_orders", "orders_silver", "customer_scd2"]:
        stored = job.read_layer(name).drop("_insert_date")
        assert rows_of(stored) == rows_of(_batch_layer(batch, name).drop("_insert_date")), name
    assert rows_of(job.read_gold().drop("_insert_date")) == rows_of(batch.gold_by_segment.drop("_insert_date"))


def test_one_run_in_many_small_batches(spark):
    """With one input file per micro-batch a single run takes several batches per flow."""
    src = os.path.join(data_dir(), "sf0.001")
    full = LayerInputs.read(spark, InputPaths.in_folder(src))
    root = tempfile.mkdtemp(prefix="small-batches-")
    paths = InputPaths(
        order_feed=f"{root}/order_feed",
        order_landing=os.path.join(src, "order_landing.parquet"),
        customer_feed=f"{root}/customer_feed",
    )
    for df, path in [(full.order_feed, paths.order_feed), (full.customer_feed, paths.customer_feed)]:
        for day in ["2024-03-05", "2024-03-10", "2100-01-01"]:
            lo = {"2024-03-05": "1900-01-01", "2024-03-10": "2024-03-05", "2100-01-01": "2024-03-10"}[day]
            df.where((F.col("_ingested_at") >= F.lit(lo).cast("timestamp")) & (F.col("_ingested_at") < F.lit(day).cast("timestamp"))).coalesce(1).write.mode("append").parquet(path)
    job = LayeredJob(spark, paths, f"{root}/job", statuses="F,O", buckets=2, max_files_per_trigger=1)
    result = job.run()
    assert result.batches >= 7
    batch = Layers(full, statuses="F,O")
    for name in ["orders_bronze", "orders_flagged", "orders_silver", "customer_scd1", "customer_scd2"]:
        stored = job.read_layer(name).drop("_insert_date")
        assert rows_of(stored) == rows_of(_batch_layer(batch, name).drop("_insert_date")), name


def test_event_log_feeds_the_quality_reports(spark):
    """The job's own events answer the latest-update report and the history."""
    src = os.path.join(data_dir(), "sf0.001")
    paths = InputPaths.in_folder(src)
    job = LayeredJob(spark, paths, tempfile.mkdtemp(prefix="events-"), buckets=2)
    first = job.run()
    second = job.run(full_refresh=True, cause="FULL_REFRESH")
    report = {(r["dataset"], r["expectation"]): (r["passing_records"], r["failing_records"]) for r in job.quality_report().collect()}
    counts = {(r["dataset"], r["expectation"]): (r["passed_records"], r["failed_records"]) for r in job.run_rule_counts(second.update_id).collect()}
    assert report == counts
    history = job.quality_history().select("update_id").distinct().collect()
    assert {r[0] for r in history} == {first.update_id, second.update_id}
    created = job.events.read().where("event_type = 'create_update'").collect()
    assert sorted(json.loads(r["details"])["create_update"]["full_refresh"] for r in created) == [False, True]


def test_orders_of_many_runs_equal_one(spark):
    """Orders arriving over many runs: silver equals the batch result."""
    src = os.path.join(data_dir(), "sf0.001")
    full = LayerInputs.read(spark, InputPaths.in_folder(src))
    root = tempfile.mkdtemp(prefix="deltas-")
    paths = InputPaths(
        order_feed=f"{root}/order_feed",
        order_landing=os.path.join(src, "order_landing.parquet"),
        customer_feed=os.path.join(src, "customer_feed.parquet"),
    )
    job = LayeredJob(spark, paths, f"{root}/job", statuses="F,O", buckets=1)
    cuts = ["1900-01-01", "2024-03-02", "2024-03-05", "2024-03-08", "2024-03-11", "2100-01-01"]
    for lo, hi in zip(cuts, cuts[1:]):
        part = full.order_feed.where(
            (F.col("_ingested_at") >= F.lit(lo).cast("timestamp")) & (F.col("_ingested_at") < F.lit(hi).cast("timestamp"))
        )
        part.write.mode("append").parquet(paths.order_feed)
        job.run()
    batch = Layers(full, statuses="F,O")
    assert rows_of(job.read_layer("orders_silver").drop("_insert_date")) == rows_of(batch.orders_silver.drop("_insert_date"))
    assert rows_of(job.read_gold().drop("_insert_date")) == rows_of(batch.gold_by_segment.drop("_insert_date"))


def test_odd_rows_through_the_job(spark):
    """Nulls, repeated rows and repeated keys: the stored layers equal the batch plans."""
    paths = InputPaths.in_folder(os.path.join(data_dir(), "odd"))
    job = LayeredJob(spark, paths, tempfile.mkdtemp(prefix="odd-"), statuses="F,O,P")
    job.run()
    batch = Layers(LayerInputs.read(spark, paths), statuses="F,O,P")
    for name in LAYERS:
        stored = job.read_layer(name).drop("_insert_date")
        assert rows_of(stored) == rows_of(_batch_layer(batch, name).drop("_insert_date")), name
    assert rows_of(job.read_gold_per_status().drop("_insert_date")) == rows_of(batch.gold_per_status.drop("_insert_date"))
