"""Silver kept equal to valid orders joined to the *current* dimension.

Silver is an ordinary table partitioned by customer bucket, flow and
micro-batch::

    <root>/parts=<n>/rows/bucket=<b>/_flow=<f>/_batch_id=<v>/      enriched orders
    <root>/parts=<n>/totals/...                                    their counts and sales per status and segment

A refresh enriches the orders of new micro-batches and, where the dimension has
changed, looks up which stored orders carry outdated customer values. Only the
partitions that hold such orders are written again. The outdated orders are kept
with their old and new values in ``reenriched_orders``, one partition per refresh.
Gold is the sum of the totals, so no refresh rescans silver.

Every write replaces whole partitions. ``_progress.json`` is written last; a refresh
that stopped while it replaced partitions is repeated from the valid orders.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.functions.schemas import CUSTOMER_COLUMNS, CUSTOMER_KEY, FLAGGED_COLUMNS, INGESTED_AT, SOURCE_FILE, START_AT
from strata_etl.operators import aggregate, enrich
from strata_etl.streaming.cdc_state import DimensionState
from strata_etl.streaming.store import BATCH, FLOW, BatchTable, gathered, read_text, replace_partitions, write_text

PARTITION = ["bucket", FLOW, BATCH]
TOTALS_SCHEMA = "o_orderstatus string, c_mktsegment string, orders_count bigint, sales_sum decimal(28,2), bucket int"
# What an order takes from its customer's current version.
ENRICHMENT = [*CUSTOMER_COLUMNS, START_AT]
REENRICHED_SCHEMA = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(18,2), _ingested_at timestamp, "
    "_source_file string, old_mktsegment string, new_mktsegment string, old_start_at timestamp, new_start_at timestamp, "
    "bucket int, order_flow string, order_batch bigint"
)

# So many customer keys (some 100 MB) are sent to every task rather than all orders to where their customers are.
FEW_CUSTOMERS = 4_000_000


def _few(customers: DataFrame) -> DataFrame | None:
    """The customer keys ready to be sent to every task, None if there are too many."""
    return F.broadcast(customers) if customers.count() <= FEW_CUSTOMERS else None


@dataclass
class OrderSource:
    """A table whose micro-batches bring orders to silver, and the partition values of those that count."""

    table: BatchTable
    values: dict[str, str]

    def batches(self) -> list[tuple[str, int]]:
        """Flow and number of every stored micro-batch with such orders."""
        return self.table.batches(**self.values)

    def read(self, batches: list[tuple[str, int]]) -> DataFrame:
        folders = [f for flow, batch in batches for f in self.table.batch_folders(flow, batch, **self.values)]
        return self.table.read_folders(folders).select(*FLAGGED_COLUMNS, FLOW, BATCH)


class SilverTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, dimensions: DimensionState):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.dimensions = dimensions

    @property
    def _folder(self) -> str:
        return f"{self.root}/parts={self.dimensions.buckets}"

    def _table(self, name: str, schema: T.StructType) -> BatchTable:
        return BatchTable(self.spark, f"{self._folder}/{name}", schema, ["bucket"])

    @property
    def _rows(self) -> BatchTable:
        return self._table("rows", T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())]))

    @property
    def _totals(self) -> BatchTable:
        return self._table("totals", T.StructType.fromDDL(TOTALS_SCHEMA))

    @property
    def reenriched(self) -> BatchTable:
        """Orders whose customer values a refresh brought up to date, one micro-batch per refresh."""
        return BatchTable(self.spark, f"{self.root}/reenriched_orders", T.StructType.fromDDL(REENRICHED_SCHEMA))

    def state(self) -> str | None:
        """What silver holds: the last micro-batch of every flow and of the dimension."""
        return read_text(self.spark, f"{self._folder}/_progress.json")

    def _save(self, done: dict, dimension: int, replacing: bool) -> None:
        body = json.dumps({"done": done, "dimension": dimension, "replacing": replacing}, sort_keys=True)
        write_text(self.spark, f"{self._folder}/_progress.json", body)

    def read(self) -> DataFrame:
        return self._rows.read().select(*self.schema.fieldNames())

    def totals(self) -> DataFrame:
        """Order counts and sales per partition of silver, status and segment."""
        return self._totals.read(keep_partitions=True)

    def gold(self) -> tuple[DataFrame, DataFrame]:
        """Order counts and sales per segment, and per status and segment."""
        totals = self.totals()
        return aggregate.sum_totals(totals, "c_mktsegment"), aggregate.sum_totals(totals, "o_orderstatus", "c_mktsegment")

    # ------------------------------------------------------------ refreshing

    def refresh(self, *sources: OrderSource) -> None:
        """Bring silver up to date with new orders and changed customers."""
        progress = json.loads(self.state() or "{}")
        if progress.get("replacing"):
            progress = {}
        done, seen = progress.get("done", {}), progress.get("dimension", -1)
        pending = [(s, [b for b in s.batches() if b[1] > done.get(b[0], -1)]) for s in sources]
        now = self.dimensions.latest()
        if progress and now == seen and not any(batches for _, batches in pending):
            return
        buckets = self.dimensions.buckets_changed_after(seen) if progress else []
        customers = self.dimensions.customers_changed_after(seen)
        outdated = self._find_outdated(buckets, customers, "silver", now)
        if outdated:
            self._save(done, seen, replacing=True)
            self._enrich_again(outdated, buckets, customers)
        for source, batches in pending:
            if batches:
                self._replace(source.read(batches), len(batches) * self.dimensions.buckets)
                self._sum_up([f for flow, batch in batches for f in self._rows.batch_folders(flow, batch)])
            for flow, batch in batches:
                done[flow] = max(batch, done.get(flow, -1))
        self._save(done, now, replacing=False)

    def remove(self, removed: Column, buckets: list[int], customers: DataFrame) -> None:
        """Take out the ``removed`` orders, and enrich others again whose customer changed.

        Only ``customers`` (their keys), all of them in ``buckets``, may have changed.
        """
        progress = json.loads(self.state() or "{}")
        if not progress:
            return
        self._save(progress["done"], progress["dimension"], replacing=True)
        mark = lambda rows: rows.withColumn("removed", removed)
        self.reenriched.remove(mark)
        places = self._rows.remove(mark)
        if places:
            totals = aggregate.order_totals(self._rows.read_places(places), *PARTITION, "o_orderstatus", "c_mktsegment")
            filled = {tuple(r) for r in totals.select(*PARTITION).distinct().collect()}
            replace_partitions(totals, self._totals.path, PARTITION, set(places) - filled)
        now = self.dimensions.latest()
        outdated = self._find_outdated(buckets, customers, "removal", now)
        if outdated:
            self._enrich_again(outdated, buckets, customers)
        # After a removal that stopped, the next refresh starts from all valid orders.
        self._save(progress["done"], now, progress["replacing"])

    def _enrich_again(self, partitions: list[str], buckets: list[int], customers: DataFrame) -> None:
        """Write the partitions again; only orders of the given customers are joined anew where these are few."""
        rows, keys = self._rows.read_folders(partitions), _few(customers)
        if keys is None:
            self._replace(rows, len(partitions), buckets)
        else:
            of_them = rows["o_custkey"] == keys[CUSTOMER_KEY]
            others = rows.join(keys, of_them, "left_anti")
            self._replace(rows.join(keys, of_them, "left_semi"), len(partitions), buckets, others)
        self._sum_up(partitions)

    def _find_outdated(self, buckets: list[int], customers: DataFrame, flow: str, batch: int) -> list[str]:
        """Record the stored orders whose customer changed; returns the partitions that hold them."""
        if not buckets:
            return []
        stored, keys = self._rows.read(keep_partitions=True).where(F.col("bucket").isin(buckets)), _few(customers)
        if keys is not None:
            stored = stored.join(keys, stored["o_custkey"] == keys[CUSTOMER_KEY], "left_semi")
        current = self.dimensions.read("current", buckets).select(F.struct(*ENRICHMENT).alias("new"))
        both = stored.join(current, stored["o_custkey"] == F.col("new.c_custkey"), "left")
        values = lambda of: F.struct(*(of(c) for c in ENRICHMENT))
        changed = ~values(F.col).eqNullSafe(values(lambda c: F.col(f"new.{c}")))
        outdated = both.where(changed).select(
            "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", INGESTED_AT, SOURCE_FILE,
            F.col("c_mktsegment").alias("old_mktsegment"), F.col("new.c_mktsegment").alias("new_mktsegment"),
            F.col(START_AT).alias("old_start_at"), F.col(f"new.{START_AT}").alias("new_start_at"),
            "bucket", F.col(FLOW).alias("order_flow"), F.col(BATCH).alias("order_batch"),
        )
        self.reenriched.write(outdated, flow, batch)
        places = self.reenriched.read_batch(flow, batch).select("bucket", "order_flow", "order_batch").distinct()
        # At most one row per partition of silver.
        return [f for p in places.collect() for f in self._rows.batch_folders(p["order_flow"], p["order_batch"], bucket=p["bucket"])]

    def _replace(
        self, orders: DataFrame, partitions: int, buckets: list[int] | None = None, enriched_rows: DataFrame | None = None
    ) -> None:
        """Write the ``partitions`` of the given orders, joined to the current versions (of some buckets).

        ``enriched_rows`` of the same partitions are written beside them as they are.
        """
        current = self.dimensions.read("current", buckets)
        enriched = enrich.enrich_orders(orders.select(*FLAGGED_COLUMNS, FLOW, BATCH), current, keep=[FLOW, BATCH])
        placed = enriched.withColumn("bucket", self.dimensions.bucket_of(F.col("o_custkey")))
        if enriched_rows is not None:
            placed = placed.unionByName(enriched_rows)
        self._rows.write_partitions(gathered(placed, partitions, *PARTITION))

    def _sum_up(self, folders: list[str]) -> None:
        """Replace the totals of the given partitions of silver."""
        rows = self._rows.read_folders(folders)
        self._totals.write_partitions(aggregate.order_totals(rows, *PARTITION, "o_orderstatus", "c_mktsegment"))
