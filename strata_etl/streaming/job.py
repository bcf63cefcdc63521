"""The layered job run incrementally: three source flows, then silver and gold.

Each raw input is read as an append-only stream with ``availableNow``: a run
drains whatever arrived since the previous run and stops. Three flows, each
with its own checkpoint, run side by side:

* ``customers``: customer_feed -> rule counts -> dimension state (both types);
* ``orders_bronze``: order_feed -> rule counts -> drop -> bronze, union flow;
* ``orders_files``: landing files -> typed CSV rows -> files bronze, union flow.

Both order flows continue inside the same micro-batch: flag the union rows
(stored partitioned by ``_is_quarantined``) and store the quarantined ones.
After the flows, silver is brought up to date against the dimension as it now
stands (:mod:`strata_etl.streaming.silver`): new valid orders are enriched,
and orders of customers whose versions changed are enriched again, so silver
always equals valid orders joined to the current versions, however the input
was split into runs. Gold is the sum of silver's partial aggregates,
rewritten after a run that changed silver, so gold never rescans silver.

Every per-batch write is an idempotent partition overwrite keyed by the flow
and the micro-batch id (see :mod:`strata_etl.streaming.store`), and every
layer is read back from storage before the next one is derived, which cuts
lineage at each layer. A stop at any point resumes at the first unprocessed
input; a run with no new input changes no table.

A full refresh starts a new *generation*: fresh tables, progress and state
under ``gen=<n+1>``. Older generations are left in place, untouched.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.functions.rules import (
    CUSTOMER_RULES,
    CUSTOMER_VIEW_DATASET,
    ORDER_QUARANTINE_DATASET,
    ORDER_RULES,
    ORDERS_BRONZE_DATASET,
    rule_count_columns,
)
from strata_etl.functions.schemas import (
    FLAGGED_COLUMNS,
    INGESTED_AT,
    ORDER_SCHEMA,
    INSERT_DATE,
    QUARANTINE_FLAG,
    SCD2_COLUMNS,
)
from strata_etl.operators import aggregate, cdc, quality
from strata_etl.plans.layers import LANDING_SCHEMA, ORDER_FEED_SCHEMA, to_union_shape
from strata_etl.session import apply_job_settings
from strata_etl.sources.landing import parse_order_files, read_order_files, stream_csv_names
from strata_etl.sources.tables import InputPaths, list_children, path_exists, stream_table
from strata_etl.streaming.cdc_state import DimensionState
from strata_etl.streaming.events import EventLog
from strata_etl.streaming.latest import LatestOrders
from strata_etl.streaming.silver import OrderSource, SilverTable
from strata_etl.streaming.store import BatchTable, describe_table, read_text, write_text

CUSTOMER_FLOW = "customers"
TABLE_FLOW = "orders_bronze"
FILES_FLOW = "orders_files"

# The flows that bring a stored layer up to date; the layers not named follow from all of them.
LAYER_FLOWS = {
    "orders_bronze": [TABLE_FLOW],
    "orders_bronze_dropped": [TABLE_FLOW],
    "orders_files_bronze": [FILES_FLOW],
    "orders_union_bronze": [TABLE_FLOW, FILES_FLOW],
    "orders_flagged": [TABLE_FLOW, FILES_FLOW],
    "quarantined_orders": [TABLE_FLOW, FILES_FLOW],
    "customer_scd1": [CUSTOMER_FLOW],
    "customer_scd2": [CUSTOMER_FLOW],
    "latest_orders": [CUSTOMER_FLOW, TABLE_FLOW, FILES_FLOW],
    "latest_sales": [CUSTOMER_FLOW, TABLE_FLOW, FILES_FLOW],
}

_UNION_SCHEMA = T.StructType(
    list(ORDER_FEED_SCHEMA.fields) + [T.StructField("_source_file", T.StringType())]
)
_FLAGGED_SCHEMA = T.StructType(list(_UNION_SCHEMA.fields) + [T.StructField(QUARANTINE_FLAG, T.BooleanType())])
_DROPPED_SCHEMA = T.StructType(
    list(ORDER_FEED_SCHEMA.fields) + [T.StructField("_failed_rules", T.ArrayType(T.StringType()))]
)

# Comment and quality tier of each stored table.
TABLE_DESCRIPTIONS = {
    "orders_bronze": ("Order feed rows passing the order rules", "bronze"),
    "orders_bronze_dropped": ("Order feed rows the bronze rules dropped, with the failed rules, for remediation", "bronze"),
    "orders_files_bronze": ("Order rows read from landing CSV files with the frozen schema", "bronze"),
    "orders_union_bronze": ("Table-fed and file-fed bronze orders, one append flow each", "bronze"),
    "orders_flagged": ("Union orders with the quarantine flag, partitioned by it", "bronze"),
    "quarantined_orders": ("Union orders breaking an order rule, kept for inspection", "bronze"),
    "readmitted_orders": ("Rejected orders that pass rules loosened later", "bronze"),
    "orders_silver": ("Valid orders joined to their customer's current version", "silver"),
    "latest_orders": ("The latest valid state of each order", "silver"),
    "gold": ("Order counts and sales per market segment and per status", "gold"),
}


@dataclass
class RunResult:
    update_id: str
    generation: int
    batches: int


class LayeredJob:
    """The whole layer graph over three raw inputs, stored under ``root``.

    ``max_files_per_trigger`` bounds a micro-batch (1,000 input files by
    default), so a large first load runs as several restartable batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: InputPaths,
        root: str,
        statuses: str | None = None,
        pipeline_id: str | None = None,
        pipeline_name: str = "strata_etl",
        buckets: int | None = None,
        max_files_per_trigger: int | None = 1000,
        landing_folder: bool = False,
    ):
        self.spark = spark
        self.inputs = inputs
        self.root = root.rstrip("/")
        if statuses is None:
            statuses = spark.conf.get("custom.orderStatus", "NA")
        self.statuses = aggregate.parse_status_list(statuses)
        self.pipeline_id = pipeline_id or str(uuid.uuid5(uuid.NAMESPACE_URL, self.root))
        self.buckets = buckets
        self.max_files_per_trigger = max_files_per_trigger
        self.landing_folder = landing_folder
        self.events = EventLog(spark, f"{self.root}/event_log", self.pipeline_id, pipeline_name)
        self.generation = self._current_generation()

    # ------------------------------------------------------------ layout

    def _current_generation(self) -> int:
        gens = [int(n[4:]) for n in list_children(self.spark, self.root) if n.startswith("gen=") and n[4:].isdigit()]
        return max(gens) if gens else 0

    @property
    def _gen_root(self) -> str:
        return f"{self.root}/gen={self.generation}"

    def table(self, name: str) -> BatchTable:
        schemas = {
            "orders_bronze": (ORDER_FEED_SCHEMA, ()),
            "orders_bronze_dropped": (_DROPPED_SCHEMA, ()),
            "orders_files_bronze": (_UNION_SCHEMA, ()),
            "orders_union_bronze": (_UNION_SCHEMA, ()),
            "orders_flagged": (_FLAGGED_SCHEMA, (QUARANTINE_FLAG,)),
            "quarantined_orders": (_FLAGGED_SCHEMA, ()),
            "readmitted_orders": (_FLAGGED_SCHEMA, ()),
        }
        schema, parts = schemas[name]
        folder = "_private/orders_flagged" if name == "orders_flagged" else name
        return BatchTable(self.spark, f"{self._gen_root}/tables/{folder}", schema, parts)

    def _silver_schema(self) -> T.StructType:
        cached = getattr(self, "_silver_schema_cache", None)
        if cached is None:
            cached = self._silver_schema_cache = self._derive_silver_schema()
        return cached

    def _derive_silver_schema(self) -> T.StructType:
        fields = {f.name: f for f in _FLAGGED_SCHEMA.fields}
        for f in self.dimensions.read("current").schema.fields:
            fields.setdefault(f.name, f)
        cols = FLAGGED_COLUMNS + SCD2_COLUMNS
        return T.StructType([fields[c] for c in cols] + [T.StructField(INSERT_DATE, T.TimestampType())])

    @property
    def dimensions(self) -> DimensionState:
        """The generation's dimension state (one object per generation, so its layout is read once)."""
        cached = getattr(self, "_dimensions", None)
        if cached is None or cached[0] != self.generation:
            state = DimensionState(self.spark, f"{self._gen_root}/state/customers", self.buckets)
            self._dimensions = (self.generation, state)
        return self._dimensions[1]

    @property
    def silver(self) -> SilverTable:
        return SilverTable(self.spark, f"{self._gen_root}/tables/orders_silver", self._silver_schema(), self.dimensions)

    @property
    def latest_orders(self) -> LatestOrders:
        """The latest state of each order, brought up to date when it is asked for."""
        return LatestOrders(self.spark, f"{self._gen_root}/tables/latest_orders", self.dimensions)

    def valid_orders(self) -> list[OrderSource]:
        """Where the valid orders are stored."""
        return [
            OrderSource(self.table("orders_flagged"), {QUARANTINE_FLAG: "false"}),
            OrderSource(self.table("readmitted_orders"), {}),
        ]

    def _checkpoint(self, flow: str) -> str:
        return f"{self._gen_root}/checkpoints/{flow}"

    def gold_path(self, name: str) -> str:
        return f"{self._gen_root}/tables/gold/{name}"

    def _frozen_order_schema(self) -> T.StructType:
        """The landing files' schema: the hinted order schema, stored on first use and reused."""
        path = f"{self._gen_root}/schemas/orders_files.json"
        stored = read_text(self.spark, path)
        if stored is None:
            write_text(self.spark, path, ORDER_SCHEMA.json())
            return ORDER_SCHEMA
        return T.StructType.fromJson(json.loads(stored))

    def _describe_tables(self) -> None:
        """Write each table's description once per generation."""
        for name, (comment, tier) in TABLE_DESCRIPTIONS.items():
            if name == "gold":
                path = f"{self._gen_root}/tables/gold"
            elif name == "orders_silver":
                path = self.silver.root
            elif name == "latest_orders":
                path = self.latest_orders.root
            else:
                path = self.table(name).path
            if not path_exists(self.spark, f"{path}/_table.json"):
                describe_table(self.spark, path, comment, tier)

    # ------------------------------------------------------------ running

    def run(self, full_refresh: bool = False, cause: str = "API_CALL", flows: list[str] | None = None) -> RunResult:
        """Process all input that arrived since the last run, then refresh silver and gold.

        With ``flows`` only the inputs of these flows are processed, and silver and
        gold are left for the next whole run.
        """
        apply_job_settings(self.spark)
        if full_refresh:
            self.generation = self._current_generation() + 1
        update_id = str(uuid.uuid4())
        self.events.create_update(update_id, cause, full_refresh)
        self._describe_tables()
        self._update_id = update_id
        self._batches = 0
        self._lock = threading.Lock()
        # The flows are independent until silver, which is refreshed after all
        # of them, so they run side by side and their jobs share the cluster.
        streams = {
            CUSTOMER_FLOW: (lambda: self._table_stream(self.inputs.customer_feed, _customer_schema()), self._customer_batch),
            TABLE_FLOW: (lambda: self._table_stream(self.inputs.order_feed, ORDER_FEED_SCHEMA), self._table_batch),
            FILES_FLOW: (self._landing_stream, self._files_batch),
        }
        self._drain_all([(flow, read(), take) for flow, (read, take) in streams.items() if flows is None or flow in flows])
        if flows is None:
            self.refresh_results()
        return RunResult(update_id, self.generation, self._batches)

    def refresh_results(self, silver_changed: bool = False) -> None:
        """Bring silver up to date, and gold if silver or the status list changed."""
        self.silver.refresh(*self.valid_orders())
        if silver_changed or read_text(self.spark, self._gold_mark) != self._gold_source():
            self._refresh_gold()

    def refresh_layer(self, name: str) -> DataFrame:
        """Process the new input that a stored layer depends on, and return the layer."""
        self.run(flows=LAYER_FLOWS.get(name))
        if name in ("latest_orders", "latest_sales"):
            self.latest_orders.refresh(*self.valid_orders())
        return self.read_layer(name)

    # ------------------------------------------------------------ withdrawn input

    @property
    def withdrawn_path(self) -> str:
        return f"{self.root}/_withdrawn.json"

    def withdrawn(self) -> list[dict]:
        """Stretches of time (``arrived``: start and end) whose input was withdrawn, in all generations."""
        return json.loads(read_text(self.spark, self.withdrawn_path) or "[]")

    def remaining(self, rows: DataFrame) -> DataFrame:
        """The rows whose input was not withdrawn."""
        for note in self.withdrawn():
            rows = rows.where(~arrived_within(*note["arrived"]))
        return rows

    def _table_stream(self, path: str, schema: T.StructType) -> DataFrame:
        return stream_table(self.spark, path, schema, self.max_files_per_trigger)

    def _landing_stream(self) -> DataFrame:
        """Landing files as a stream: rows of a landing table, or names of the CSV files of a folder."""
        if self.landing_folder:
            return stream_csv_names(self.spark, self.inputs.order_landing, self.max_files_per_trigger)
        return self._table_stream(self.inputs.order_landing, LANDING_SCHEMA)

    def _drain_all(self, flows) -> None:
        """Start every flow, wait for all of them, then re-raise the first failure."""
        queries = [
            stream.writeStream.queryName(f"{flow}_{self.generation}_{uuid.uuid4().hex[:6]}")
            .foreachBatch(handler)
            .option("checkpointLocation", self._checkpoint(flow))
            .trigger(availableNow=True)
            .start()
            for flow, stream, handler in flows
        ]
        failure = None
        for query in queries:
            try:
                query.awaitTermination()
            except Exception as exc:
                failure = failure or exc
        if failure is not None:
            raise failure

    def _count_batch(self) -> None:
        with self._lock:
            self._batches += 1

    def _batch_key(self) -> str:
        return f"{self.root}|gen={self.generation}"

    # ------------------------------------------------------------ customers

    def _customer_batch(self, batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"customer_rules_{batch_id}")
        reason = cdc.rejection_reason(truncates=True)
        counted = self.remaining(batch).observe(
            obs,
            *rule_count_columns(CUSTOMER_RULES),
            F.count_if(reason == "null_key").alias("rejected_null_key"),
            F.count_if(reason == "null_sequence").alias("rejected_null_sequence"),
        )
        self.dimensions.apply(counted, batch_id)
        metrics = obs.get
        outcomes = quality.observed_rule_counts(metrics, CUSTOMER_RULES, CUSTOMER_VIEW_DATASET)
        rejected = {
            "rejected_null_key": int(metrics.get("rejected_null_key", 0) or 0),
            "rejected_null_sequence": int(metrics.get("rejected_null_sequence", 0) or 0),
        }
        self.events.flow_progress(
            self._update_id, CUSTOMER_FLOW, self._batch_key(), batch_id, outcomes,
            int(metrics.get("rows", 0) or 0), rejected,
        )
        self._count_batch()

    # ------------------------------------------------------------ orders

    def _table_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.remaining(batch.select(*ORDER_FEED_SCHEMA.fieldNames()))
        self.table("orders_bronze_dropped").write(quality.dropped_with_reasons(rows, ORDER_RULES), TABLE_FLOW, batch_id)
        obs = Observation(f"bronze_rules_{batch_id}")
        bronze = quality.expect_or_drop(rows, ORDER_RULES, obs)
        self.table("orders_bronze").write(bronze, TABLE_FLOW, batch_id)
        outcomes = quality.observed_rule_counts(obs.get, ORDER_RULES, ORDERS_BRONZE_DATASET)
        stored = self.table("orders_bronze").read_batch(TABLE_FLOW, batch_id)
        self._downstream(to_union_shape(stored), TABLE_FLOW, batch_id, outcomes)

    def _files_batch(self, batch: DataFrame, batch_id: int) -> None:
        schema = self._frozen_order_schema()
        if self.landing_folder:
            rows = read_order_files(batch, self.inputs.order_landing, schema)
        else:
            rows = parse_order_files(batch, schema)
        self.table("orders_files_bronze").write(self.remaining(rows), FILES_FLOW, batch_id)
        stored = self.table("orders_files_bronze").read_batch(FILES_FLOW, batch_id)
        self._downstream(stored, FILES_FLOW, batch_id, [])

    def _downstream(self, union_rows: DataFrame, flow: str, batch_id: int, outcomes: list[dict]) -> None:
        union = self.table("orders_union_bronze")
        union.write(union_rows, flow, batch_id)

        obs = Observation(f"quarantine_rules_{flow}_{batch_id}")
        flagged = quality.flag(quality.expect(union.read_batch(flow, batch_id), ORDER_RULES, obs), ORDER_RULES)
        self.table("orders_flagged").write(flagged, flow, batch_id)
        outcomes = outcomes + quality.observed_rule_counts(obs.get, ORDER_RULES, ORDER_QUARANTINE_DATASET)

        flagged_table = self.table("orders_flagged")
        invalid = flagged_table.read_folders(flagged_table.batch_folders(flow, batch_id, _is_quarantined="true"))
        self.table("quarantined_orders").write(invalid.select(*_FLAGGED_SCHEMA.fieldNames()), flow, batch_id)

        self.events.flow_progress(self._update_id, flow, self._batch_key(), batch_id, outcomes)
        self._count_batch()

    # ------------------------------------------------------------ gold

    @property
    def _gold_mark(self) -> str:
        return f"{self._gen_root}/tables/gold/_source.json"

    def _gold_source(self) -> str:
        """What gold is built from: the silver version and the status list."""
        return json.dumps({"silver": self.silver.state(), "statuses": self.statuses})

    def _refresh_gold(self) -> None:
        now = F.current_timestamp()
        by_segment, by_status = self.silver.gold()
        by_segment.withColumn(INSERT_DATE, now).coalesce(1).write.mode("overwrite").parquet(
            self.gold_path("gold_by_segment")
        )
        per_status = by_status.where(F.col("o_orderstatus").isin(self.statuses)).withColumn(INSERT_DATE, now)
        for name, own in aggregate.status_tables(self.statuses).items():
            rows = per_status.where(F.col("o_orderstatus").isin(own))
            rows.coalesce(1).write.mode("overwrite").parquet(self.gold_path(name))
        # Written last: a run that stops before this builds gold again.
        write_text(self.spark, self._gold_mark, self._gold_source())

    # ------------------------------------------------------------ reading stored layers

    def read_gold(self, name: str = "gold_by_segment") -> DataFrame:
        return self.spark.read.parquet(self.gold_path(name))

    def read_gold_per_status(self) -> DataFrame:
        """The rows of all per-status tables; none for an empty status list."""
        schema = f"o_orderstatus string, c_mktsegment string, orders_count bigint, sales_sum decimal(28,2), {INSERT_DATE} timestamp"
        out = self.spark.createDataFrame([], schema)
        for name in aggregate.status_tables(self.statuses):
            out = out.unionByName(self.read_gold(name))
        return out

    def read_layer(self, name: str) -> DataFrame:
        if name == "customer_scd1":
            return self.dimensions.customer_scd1()
        if name in ("customer_scd2", "customer_scd2_with_deletes", "scd2_current_versions"):
            table = {"customer_scd2": "scd2", "customer_scd2_with_deletes": "scd2_deletes", "scd2_current_versions": "current"}[name]
            return self.dimensions.read(table)
        if name in ("gold_by_segment",):
            return self.read_gold(name)
        if name == "orders_silver":
            return self.silver.read()
        if name == "reenriched_orders":
            return self.silver.reenriched.read()
        if name == "latest_orders":
            return self.latest_orders.read()
        if name == "latest_sales":
            return self.latest_orders.sales_by_segment()
        return self.table(name).read()

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the stored layers as temporary views for SQL checks."""
        names = []
        for name in (
            "orders_bronze", "orders_bronze_dropped", "orders_files_bronze", "orders_union_bronze",
            "orders_flagged", "quarantined_orders", "orders_silver", "customer_scd1", "customer_scd2",
            "gold_by_segment",
        ):
            self.read_layer(name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        for table in aggregate.status_tables(self.statuses):
            self.read_gold(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def check_gold(self) -> DataFrame:
        """The stored gold tables against counts and sums taken afresh from stored silver."""
        from strata_etl.operators import validate

        gold = self.read_gold().withColumn("o_orderstatus", F.lit(None).cast("string"))
        return validate.compare_with_silver(gold.unionByName(self.read_gold_per_status()), self.silver.read(), self.statuses)

    def quality_report(self) -> DataFrame:
        """Rule totals of this job's latest update, read from its event log."""
        from strata_etl.operators import monitor

        return monitor.quality_report(self.events.read())

    def quality_history(self) -> DataFrame:
        """Rule totals per update of this job, read from its event log."""
        from strata_etl.operators import monitor

        return monitor.quality_history(self.events.read())

    def run_rule_counts(self, update_id: str) -> DataFrame:
        """Per dataset and rule, the outcome totals one update recorded."""
        from strata_etl.operators import monitor

        outcomes = monitor.rule_outcomes(self.events.update_events(update_id))
        totals = outcomes.groupBy("dataset", "expectation").agg(
            F.sum("passed").cast("bigint").alias("passed_records"),
            F.sum("failed").cast("bigint").alias("failed_records"),
        )
        expected = self.spark.createDataFrame(
            [(ORDERS_BRONZE_DATASET, n) for n in ORDER_RULES]
            + [(ORDER_QUARANTINE_DATASET, n) for n in ORDER_RULES]
            + [(CUSTOMER_VIEW_DATASET, n) for n in CUSTOMER_RULES],
            "dataset string, expectation string",
        )
        return expected.join(totals, ["dataset", "expectation"], "left").select(
            "dataset",
            "expectation",
            F.coalesce("passed_records", F.lit(0)).cast("bigint").alias("passed_records"),
            F.coalesce("failed_records", F.lit(0)).cast("bigint").alias("failed_records"),
        )


def arrived_within(start: str, end: str) -> Column:
    """Whether a row arrived at or after ``start`` and before ``end``."""
    arrival, time = F.col(INGESTED_AT), lambda text: F.lit(text).cast("timestamp")
    return F.coalesce((arrival >= time(start)) & (arrival < time(end)), F.lit(False))


def _customer_schema() -> T.StructType:
    from strata_etl.functions.schemas import CUSTOMER_FEED_SCHEMA

    return CUSTOMER_FEED_SCHEMA
