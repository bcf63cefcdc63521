"""Named jobs over a folder of input tables, each returning a DataFrame.

Every function takes ``(spark, folder)``: ``folder`` holds the inputs as
``<name>.parquet`` (see :class:`strata_etl.sources.tables.InputPaths`). The
stored layers are kept under the session's shared folder (``spark.checkpoint.dir``):
a job that returns one first takes in the input that arrived since the last call.
The other functions build lazy plans over the whole input.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata_etl.functions.rules import CUSTOMER_RULES, ORDER_RULES
from strata_etl.functions.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    END_AT,
    FEED_COLUMNS,
    INGESTED_AT,
    SOURCE_FILE,
)
from strata_etl.operators import aggregate, arrivals, cdc, monitor, quality, validate
from strata_etl.plans.layers import LayerInputs, Layers
from strata_etl.session import apply_job_settings, job_folder
from strata_etl.sources import landing, seed
from strata_etl.sources.tables import InputPaths, file_version, read_table

UTC = dt.timezone.utc

# Parameters the named jobs run with.
TRACE_CUSTOMER_KEY = 7
AS_OF_INSTANT = dt.datetime(2024, 3, 8, 12, 0, 0, tzinfo=UTC)
INCREMENTAL_CUTOFF = dt.datetime(2024, 3, 8, 0, 0, 0, tzinfo=UTC)
BAD_INPUT_FROM = dt.datetime(2024, 3, 10, tzinfo=UTC)
BAD_INPUT_UNTIL = dt.datetime(2024, 3, 12, tzinfo=UTC)
STATUS_LIST_CHECK = " F,O ,F,NA"
APPEND_BATCH_ROWS = 10_000
# Rules under which orders of any status are valid.
LOOSE_ORDER_RULES = {name: rule for name, rule in ORDER_RULES.items() if name == "Valid Order Price"}


def _inputs(spark: SparkSession, folder: str) -> LayerInputs:
    apply_job_settings(spark)
    return LayerInputs.read(spark, InputPaths.in_folder(folder))


def _layers(spark: SparkSession, folder: str, statuses: str | None = "NA") -> Layers:
    return Layers(_inputs(spark, folder), statuses=statuses)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).customer_feed


def _events(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, InputPaths.in_folder(folder).run_events)


def folder_key(spark: SparkSession, folder: str) -> str:
    """A short name for an input folder, to keep stored layers apart.

    A table that is a single file cannot be appended to; when such a file is
    replaced, the folder counts as another one.
    """
    paths = InputPaths.in_folder(folder)
    versions = [file_version(spark, p) for p in (paths.order_feed, paths.order_landing, paths.customer_feed)]
    return hashlib.sha1(f"{folder.rstrip('/')} {versions}".encode()).hexdigest()[:12]


# ------------------------------------------------------------------ customers


def customer_scd1(spark, folder):
    """Type 1 customer dimension with deletes and truncates."""
    return layered_job(spark, folder).refresh_layer("customer_scd1")


def customer_scd1_upserts_only(spark, folder):
    """Type 1 customer dimension where every accepted change upserts."""
    return cdc.customer_scd1_upserts_only(_feed(spark, folder))


def customer_scd2(spark, folder):
    """Type 2 customer history, no delete predicate."""
    return layered_job(spark, folder).refresh_layer("customer_scd2")


def customer_scd2_with_deletes(spark, folder):
    """Type 2 customer history where deletes close versions."""
    return cdc.customer_scd2_with_deletes(_feed(spark, folder))


def scd2_current_versions(spark, folder):
    """Open versions of the type 2 dimension."""
    return cdc.current_versions(_feed(spark, folder))


def scd2_key_history(spark, folder, key: int = TRACE_CUSTOMER_KEY):
    """All versions of one customer, oldest first."""
    return cdc.key_history(cdc.customer_scd2(_feed(spark, folder)), key)


def scd2_as_of_snapshot(spark, folder, instant: dt.datetime = AS_OF_INSTANT):
    """The type 2 dimension as it stood at an instant."""
    return cdc.as_of_snapshot(_feed(spark, folder), instant)


def cdc_rejected_changes(spark, folder):
    """Feed rows that dimension loading rejects, with the reason."""
    feed = _feed(spark, folder)
    return cdc.rejected_changes(feed, truncates=True).select(*FEED_COLUMNS, "reason")


def cdc_sequence_ties(spark, folder):
    """Keys with several changes at one sequence."""
    return cdc.sequence_ties(_feed(spark, folder))


def late_changes(spark, folder):
    """Changes that arrived after a newer change of their key."""
    return cdc.late_changes(_feed(spark, folder))


def scd_consistency_check(spark, folder):
    """Keys where the type 1 table and the open type 2 versions disagree."""
    feed = _feed(spark, folder)
    return cdc.scd_consistency(cdc.customer_scd1(feed), cdc.current_versions(feed))


def customer_key_trace(spark, folder, key: int = TRACE_CUSTOMER_KEY):
    """How one customer key appears in the feed and in both dimensions."""
    feed = _feed(spark, folder)
    layers = {
        "customer_feed": feed,
        "customer_scd1": cdc.customer_scd1(feed),
        "customer_scd2": cdc.customer_scd2(feed),
        "customer_scd2_open": cdc.current_versions(feed),
    }
    return validate.key_trace(layers, CUSTOMER_KEY, key)


def dimension_counts_per_load(spark, folder):
    """Dimension sizes after each UTC day of arriving changes."""
    feed = _feed(spark, folder)
    counts = cdc.dimension_counts_by_load(feed, F.to_date(F.col(INGESTED_AT)))
    return counts.withColumnRenamed("L", "load_date").orderBy("load_date")


def customer_rule_counts(spark, folder):
    """Market segment rule outcomes over the change feed."""
    return quality.rule_counts(_feed(spark, folder), CUSTOMER_RULES, "customer_bronze_vw")


def changes_from_snapshots(spark, folder, cutoff: dt.datetime = INCREMENTAL_CUTOFF):
    """Changes between two full customer snapshots: type 1 as it stood at a cutoff, and now."""
    inputs = _inputs(spark, folder)
    old, new = (cdc.customer_scd1(i.customer_feed).select(*CUSTOMER_COLUMNS) for i in (inputs.arrived_by(cutoff), inputs))
    return cdc.changes_between(old, new)


def dimension_change_volume(spark, folder):
    """Changes per customer and day, with the share of the busiest customers."""
    return arrivals.change_volume(_feed(spark, folder))


# ------------------------------------------------------------------ landing files


def orders_files_bronze(spark, folder):
    """Typed order rows of the landing CSV files."""
    return layered_job(spark, folder).refresh_layer("orders_files_bronze")


def landing_header_drift(spark, folder):
    """CSV files whose header differs from the order schema."""
    return landing.header_drift(_inputs(spark, folder).order_landing)


def landing_bad_records(spark, folder):
    """CSV data lines that cannot be read cleanly."""
    return landing.bad_records(_inputs(spark, folder).order_landing)


def landing_file_report(spark, folder):
    """Every landing file, whether it is read and its data lines."""
    return landing.file_report(_inputs(spark, folder).order_landing)


# ------------------------------------------------------------------ orders


def orders_bronze(spark, folder):
    """Order feed rows passing both order rules."""
    return layered_job(spark, folder).refresh_layer("orders_bronze")


def dropped_orders_with_reasons(spark, folder):
    """Order feed rows the bronze drop rejects, with the failed rules."""
    return layered_job(spark, folder).refresh_layer("orders_bronze_dropped")


def order_rule_counts(spark, folder):
    """Order rule outcomes over the raw order feed."""
    return _layers(spark, folder).order_rule_counts()


def orders_union_bronze(spark, folder):
    """Table-fed and file-fed bronze orders in one table."""
    return layered_job(spark, folder).refresh_layer("orders_union_bronze")


def orders_flagged(spark, folder):
    """Union orders with the quarantine flag."""
    return layered_job(spark, folder).refresh_layer("orders_flagged")


def valid_orders(spark, folder):
    """Union orders passing every order rule."""
    return _layers(spark, folder).valid_orders


def quarantined_orders(spark, folder):
    """Union orders breaking an order rule."""
    return layered_job(spark, folder).refresh_layer("quarantined_orders")


def quarantine_rule_breakdown(spark, folder):
    """Quarantined orders per landing file and failed-rule combination."""
    return quality.failed_rule_breakdown(_layers(spark, folder).quarantined_orders, ORDER_RULES, SOURCE_FILE)


def top_customers_by_sales(spark, folder, k: int = 10):
    """The customers with the greatest silver sales and their share of all sales."""
    return aggregate.top_customers_by_sales(_layers(spark, folder).orders_silver, k)


def quarantine_by_arrival_day(spark, folder):
    """Quarantined orders per arrival day and failed-rule combination."""
    return quality.quarantine_by_day(_layers(spark, folder).quarantined_orders, ORDER_RULES)


def orders_silver(spark, folder):
    """Valid orders enriched with the current customer version."""
    return layered_job(spark, folder).refresh_layer("orders_silver")


def latest_orders(spark, folder):
    """The latest valid state of each order, corrected and repeated orders once."""
    return layered_job(spark, folder).refresh_layer("latest_orders")


def latest_sales_by_segment(spark, folder):
    """Order count and sales per market segment over the latest state of each order."""
    return layered_job(spark, folder).refresh_layer("latest_sales")


def orphan_orders(spark, folder):
    """Valid orders without a current customer version."""
    return _layers(spark, folder).orphan_orders


def gold_by_segment(spark, folder):
    """Order count and sales per market segment."""
    return layered_job(spark, folder).refresh_layer("gold_by_segment")


def gold_per_status(spark, folder, statuses: str = STATUS_LIST_CHECK):
    """Per-status gold rows for a comma-separated status list."""
    job = layered_job(spark, folder, statuses)
    job.run()
    return job.read_gold_per_status()


def gold_by_status_and_segment(spark, folder):
    """Order count and sales per status and segment."""
    return _layers(spark, folder).gold_by_status_and_segment


def segment_restatement(spark, folder):
    """Sales per segment under which orders were first reported and segment of today."""
    layers = _layers(spark, folder)
    return arrivals.segment_restatement(layers.valid_orders, layers.inputs.customer_feed)


def repeated_orders_by_load(spark, folder):
    """Orders that had already arrived, and their sales, per load."""
    return arrivals.repeats_by_load(_layers(spark, folder).valid_orders)


def _stored_job(spark: SparkSession, folder: str):
    """The incremental job after taking in whatever arrived since its last run."""
    job = layered_job(spark, folder)
    job.run()
    return job


def layer_reconciliation(spark, folder):
    """Rows of stored silver per status against the order counts from which gold is summed."""
    job = _stored_job(spark, folder)
    gold = aggregate.sum_totals(job.silver.totals(), "o_orderstatus", "c_mktsegment")
    return validate.reconcile_status_counts(job.read_layer("orders_silver"), gold)


def most_repeated_order_key(order_feed: DataFrame) -> int | None:
    """The non-NULL order key with the most feed rows, ties to the smallest."""
    top = (
        order_feed.where(F.col("o_orderkey").isNotNull())
        .groupBy("o_orderkey")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.max(F.struct("n", (-F.col("o_orderkey")).alias("neg"))).alias("m"))
        .first()
    )
    return None if top is None or top["m"] is None else -top["m"]["neg"]


STORED_ORDER_LAYERS = ["orders_bronze", "orders_files_bronze", "orders_union_bronze", "quarantined_orders", "orders_silver"]


def order_key_trace(spark, folder, key: int | None = None):
    """Rows per stored layer holding one order key."""
    order_feed = _inputs(spark, folder).order_feed
    if key is None:
        key = most_repeated_order_key(order_feed)
    job = _stored_job(spark, folder)
    parts = {"order_feed": order_feed} | {name: job.read_layer(name) for name in STORED_ORDER_LAYERS}
    return validate.key_trace(parts, "o_orderkey", key)


def layer_row_counts(spark, folder):
    """Row counts of the inputs and every stored layer after a run over the whole input."""
    inputs, job = _inputs(spark, folder), _stored_job(spark, folder)
    orders = [*STORED_ORDER_LAYERS[:3], "orders_flagged", *STORED_ORDER_LAYERS[3:], "gold_by_segment"]
    parts = {"order_feed": inputs.order_feed} | {name: job.read_layer(name) for name in orders}
    parts |= {"customer_feed": inputs.customer_feed} | {n: job.read_layer(n) for n in ("customer_scd1", "customer_scd2")}
    parts["customer_scd2_open"] = job.read_layer("scd2_current_versions")
    return validate.row_counts(parts)


def incremental_load_check(spark, folder, cutoff: dt.datetime = INCREMENTAL_CUTOFF):
    """Gold by segment before and after the input that arrived after a cutoff."""
    inputs = _inputs(spark, folder)
    before = Layers(inputs.arrived_by(cutoff)).gold_by_segment
    after = Layers(inputs).gold_by_segment
    return validate.compare_gold(before, after)


# ------------------------------------------------------------------ event log


def latest_update(spark, folder):
    """The newest update of each pipeline."""
    return monitor.latest_update(_events(spark, folder))


def quality_report(spark, folder):
    """Rule totals of each pipeline's latest update."""
    return monitor.quality_report(_events(spark, folder))


def quality_history(spark, folder):
    """Rule totals per update across the event log."""
    return monitor.quality_history(_events(spark, folder))


def update_outcomes(spark, folder):
    """Final state, time span and failed flows of every pipeline update."""
    return monitor.update_outcomes(_events(spark, folder))


def flow_run_times(spark, folder):
    """Duration of every finished flow run against its flow's usual time."""
    return monitor.flow_run_times(_events(spark, folder))


# ------------------------------------------------------------------ seeding and snapshots


def segment_sales_from_snapshot(spark, folder):
    """Gold by segment from the orders and customer snapshots, the dimension seeded as inserts."""
    apply_job_settings(spark)
    paths = InputPaths.in_folder(folder)
    orders = seed.order_rows_from_snapshot(read_table(spark, paths.orders))
    valid = quality.expect_or_drop(orders, ORDER_RULES)
    changes = seed.change_rows_from_snapshot(
        read_table(spark, paths.customer), seed.seed_sequence()
    )
    current = cdc.current_versions(seed.as_changes(changes))
    joined = valid.join(current, valid["o_custkey"] == current[CUSTOMER_KEY], "left_outer")
    return aggregate.gold_by_segment(joined, clock=None)


def seed_order_source(spark, folder):
    """The raw order source created once from the orders snapshot."""
    apply_job_settings(spark)
    paths = InputPaths.in_folder(folder)
    target = job_folder(spark, f"sources/{folder_key(spark, folder)}/order_source")
    return seed.seed_order_source(spark, read_table(spark, paths.orders), target)


def seed_customer_feed(spark, folder):
    """The initial customer change feed seeded once from the snapshot."""
    apply_job_settings(spark)
    paths = InputPaths.in_folder(folder)
    target = job_folder(spark, f"sources/{folder_key(spark, folder)}/customer_feed")
    return seed.seed_customer_feed(spark, read_table(spark, paths.customer), target)


def _fresh_copy(spark: SparkSession, source: DataFrame, name: str) -> str:
    target = job_folder(spark, f"runs/{name}-{uuid.uuid4().hex[:12]}")
    source.write.mode("errorifexists").parquet(target)
    return target


def append_order_batch(spark, folder, n: int = APPEND_BATCH_ROWS):
    """The order source after appending ``n`` copies of existing rows.

    The source is a writable copy of the order feed made for this run, so the
    input tables are never written.
    """
    inputs = _inputs(spark, folder)
    target = _fresh_copy(spark, inputs.order_feed, "order_source")
    seed.append_copies(spark, target, n)
    return read_table(spark, target)


def feed_copy(spark: SparkSession, folder: str) -> str:
    """A writable copy of the customer feed for scenario appends."""
    return _fresh_copy(spark, _feed(spark, folder), "customer_feed")


# ------------------------------------------------------------------ incremental job


def layered_job(spark: SparkSession, folder: str, statuses: str | None = None):
    """The incremental job over an input folder, stored under the shared folder."""
    from strata_etl.streaming.job import LayeredJob

    apply_job_settings(spark)
    root = job_folder(spark, f"layers/{folder_key(spark, folder)}")
    return LayeredJob(spark, InputPaths.in_folder(folder), root, statuses=statuses)


def _new_job(spark: SparkSession, paths: InputPaths, name: str, statuses: str | None = None):
    """The incremental job over some inputs with tables of its own."""
    from strata_etl.streaming.job import LayeredJob

    return LayeredJob(spark, paths, job_folder(spark, f"runs/{name}-{uuid.uuid4().hex[:12]}"), statuses=statuses)


def silver_reenrichment_audit(spark, folder, cutoff: dt.datetime = INCREMENTAL_CUTOFF):
    """Stored orders whose customer's current version changed between a run at a cutoff and one over all input."""
    inputs = _inputs(spark, folder)
    root = job_folder(spark, f"runs/arrivals-{uuid.uuid4().hex[:12]}")
    paths = InputPaths.in_folder(root)
    job = _new_job(spark, paths, "audit")
    for arrived in (inputs.arrived_by(cutoff), inputs.arrived_after(cutoff)):
        for name in ("order_feed", "order_landing", "customer_feed"):
            getattr(arrived, name).write.mode("append").parquet(getattr(paths, name), compression="zstd")
        job.run()
    return job.read_layer("reenriched_orders").drop("bucket", "order_flow", "order_batch")


def replay_rejected_orders(spark, folder, rules: dict[str, str] = LOOSE_ORDER_RULES):
    """Sales per segment after rejected orders that pass looser rules were brought back."""
    from strata_etl.streaming import replay

    apply_job_settings(spark)
    job = _new_job(spark, InputPaths.in_folder(folder), "replay")
    job.run()
    replay.replay_rejected(job, rules)
    return replay.readmitted_sales(job)


def withdraw_bad_input(spark, folder, start: dt.datetime = BAD_INPUT_FROM, end: dt.datetime = BAD_INPUT_UNTIL):
    """Sales per segment before and after the input of a stretch of time was taken out of all layers."""
    from strata_etl.streaming import withdraw

    apply_job_settings(spark)
    job = _new_job(spark, InputPaths.in_folder(folder), "withdrawal")
    job.run()
    # Gold is written anew, so its few rows are kept aside: one per segment.
    gold = job.read_gold()
    before = spark.createDataFrame(gold.collect(), gold.schema)
    withdraw.withdraw_input(job, start, end)
    return validate.compare_gold(before, job.read_gold()).drop("orders_delta", "sales_delta")


def end_to_end_refresh(spark, folder):
    """Run the layered job on whatever input arrived since its last run; return stored gold."""
    job = layered_job(spark, folder)
    job.run()
    return job.read_gold()


def full_refresh(spark, folder):
    """Rebuild every layer from all input in a new generation; return stored gold."""
    job = layered_job(spark, folder)
    job.run(full_refresh=True, cause="FULL_REFRESH")
    return job.read_gold()


def run_rule_counts(spark, folder):
    """Rule outcome totals of one full run over all inputs, read back from the event log."""
    job = layered_job(spark, folder)
    result = job.run(full_refresh=True, cause="FULL_REFRESH")
    return job.run_rule_counts(result.update_id)
