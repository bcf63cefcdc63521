"""The latest state of every order, so that corrected and repeated orders count once.

::

    <root>/rows/key_range=<r>/      the latest valid row of each order key, with its customer's segment
    <root>/totals/key_range=<r>/    order counts and sales per segment of these rows

Order keys mostly grow with time, so a load touches few ranges of keys. Only these
are written again, and those with orders of customers who changed segment. Their old
totals go with them. ``_progress.json`` is written last; a refresh that stopped
while it replaced ranges is repeated from all valid orders.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.functions.schemas import INGESTED_AT, ORDER_COLUMNS, ORDER_SCHEMA, SOURCE_FILE, UNION_COLUMNS
from strata_etl.operators import aggregate
from strata_etl.sources.tables import path_exists
from strata_etl.streaming.cdc_state import DimensionState
from strata_etl.streaming.silver import OrderSource
from strata_etl.streaming.store import gathered, read_text, replace_partitions, write_text

KEY_RANGE = "key_range"
# A range holds the keys that are equal without so many of their last bits.
RANGE_BITS = 24
SEGMENT = "c_mktsegment"
# The later row of an order wins; between equals the greatest in these columns.
PRECEDENCE = [INGESTED_AT, *ORDER_COLUMNS[1:], SOURCE_FILE]

_ROWS_SCHEMA = T.StructType(
    [
        *ORDER_SCHEMA.fields,
        T.StructField(INGESTED_AT, T.TimestampType()),
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(SEGMENT, T.StringType()),
        T.StructField(KEY_RANGE, T.LongType()),
    ]
)
_TOTALS_SCHEMA = f"{SEGMENT} string, orders_count bigint, sales_sum decimal(28,2), {KEY_RANGE} bigint"


def latest_rows(orders: DataFrame) -> DataFrame:
    """The latest row of each order key; rows without a key are left out."""
    newest = orders.where("o_orderkey is not null").groupBy("o_orderkey").agg(F.max(F.struct(*PRECEDENCE)).alias("newest"))
    return newest.select("o_orderkey", "newest.*").select(*UNION_COLUMNS)


class LatestOrders:
    def __init__(self, spark: SparkSession, root: str, dimensions: DimensionState, range_bits: int = RANGE_BITS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dimensions = dimensions
        self.range_bits = range_bits

    def _read(self, name: str, schema: T.StructType | str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self) -> DataFrame:
        return self._read("rows", _ROWS_SCHEMA).drop(KEY_RANGE)

    def sales_by_segment(self) -> DataFrame:
        """Order count and sales per market segment, every order counted once."""
        return aggregate.sum_totals(self._read("totals", _TOTALS_SCHEMA), SEGMENT)

    def _range_of(self, key: str) -> Column:
        return F.shiftright(key, self.range_bits)

    # ------------------------------------------------------------ refreshing

    def _save(self, done: dict, dimension: int, replacing: bool) -> None:
        body = json.dumps({"done": done, "dimension": dimension, "replacing": replacing}, sort_keys=True)
        write_text(self.spark, f"{self.root}/_progress.json", body)

    def refresh(self, *sources: OrderSource) -> None:
        """Take in the orders of new micro-batches and the segments of changed customers."""
        progress = json.loads(read_text(self.spark, f"{self.root}/_progress.json") or "{}")
        if progress.get("replacing"):
            progress = {}
        done, seen, now = progress.get("done", {}), progress.get("dimension", -1), self.dimensions.latest()
        pending = [(s, [b for b in s.batches() if b[1] > done.get(b[0], -1)]) for s in sources]
        batches = [b for _, own in pending for b in own]
        if progress and now == seen and not batches:
            return
        arrived = reduce(DataFrame.unionByName, (s.read(own) for s, own in pending)).select(*UNION_COLUMNS)
        touched, emptied = self._ranges(arrived), set()
        stored = self._read("rows", _ROWS_SCHEMA)
        if progress:
            touched |= self._ranges(self._outdated(stored, self.dimensions.buckets_changed_after(seen)))
            arrived = stored.where(F.col(KEY_RANGE).isin(list(touched))).select(*UNION_COLUMNS).unionByName(arrived)
        else:
            emptied = self._ranges(stored) - touched
        self._save(done, seen, replacing=True)
        self._replace(arrived, touched, emptied)
        for flow, batch in batches:
            done[flow] = max(batch, done.get(flow, -1))
        self._save(done, now, replacing=False)

    def remove(self, removed: Column, buckets: list[int], *sources: OrderSource) -> None:
        """Put the next latest valid order in place of each ``removed`` one.

        Customers in ``buckets`` may have other segments than before, or none.
        """
        progress = json.loads(read_text(self.spark, f"{self.root}/_progress.json") or "{}")
        stored = self._read("rows", _ROWS_SCHEMA)
        touched = self._ranges(stored.where(removed)) | self._ranges(self._outdated(stored, buckets))
        if touched:
            self._save(progress["done"], progress["dimension"], replacing=True)
            valid = reduce(DataFrame.unionByName, (s.read(s.batches()) for s in sources)).select(*UNION_COLUMNS)
            rest = valid.where(self._range_of("o_orderkey").isin(list(touched)))
            filled = self._ranges(rest)
            self._replace(rest, filled, touched - filled)
            self._save(**progress)

    def _ranges(self, orders: DataFrame) -> set[int]:
        """Ranges of the orders' keys: at most one per partition of the table."""
        found = orders.where("o_orderkey is not null").select(self._range_of("o_orderkey")).distinct()
        return {r[0] for r in found.collect()}

    def _outdated(self, stored: DataFrame, buckets: list[int]) -> DataFrame:
        """Stored orders whose customer, in one of the dimension's ``buckets``, now has another segment."""
        current = self.dimensions.read("current", buckets).select("c_custkey", F.struct(SEGMENT).alias("new"))
        own = stored.where(self.dimensions.bucket_of(F.col("o_custkey")).isin(buckets))
        both = own.join(current, own["o_custkey"] == current["c_custkey"], "left")
        return both.where(~F.col(SEGMENT).eqNullSafe(F.col(f"new.{SEGMENT}")))

    def _replace(self, orders: DataFrame, ranges: set[int], emptied: set[int]) -> None:
        """Make the latest of ``orders`` all that the ranges hold, and sum them up."""
        latest = latest_rows(orders)
        current = self.dimensions.read("current").select("c_custkey", SEGMENT)
        rows = latest.join(current, latest["o_custkey"] == current["c_custkey"], "left").drop("c_custkey")
        placed = gathered(rows.withColumn(KEY_RANGE, self._range_of("o_orderkey")), len(ranges), KEY_RANGE)
        nothing = [(r,) for r in emptied]
        replace_partitions(placed, f"{self.root}/rows", [KEY_RANGE], nothing)
        written = self._read("rows", _ROWS_SCHEMA).where(F.col(KEY_RANGE).isin(list(ranges)))
        replace_partitions(aggregate.order_totals(written, KEY_RANGE, SEGMENT), f"{self.root}/totals", [KEY_RANGE], nothing)
