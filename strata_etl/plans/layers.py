"""The layer graph of the order/customer job as lazy DataFrame plans.

::

    order feed --drop bad rows--> orders bronze ----+
                                                    +--> union --> flagged --+--> quarantined
    landing CSV files ----------> files bronze -----+                        +--> valid --+
                                                                                         | left join
    customer feed --count rule--> SCD2 --> current versions ----------------------------+
                              +--> SCD1                                                  |
                                 gold by segment, gold per status  <------ silver <-----+

Every property is a plan over the *whole* input; nothing runs until an action.
The incremental job in :mod:`strata_etl.streaming.job` stores the same layers
run by run and must end in the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.functions.rules import CUSTOMER_RULES, ORDER_RULES
from strata_etl.functions.schemas import (
    CUSTOMER_FEED_SCHEMA,
    INGESTED_AT,
    INSERT_DATE,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    SOURCE_FILE,
    UNION_COLUMNS,
)
from strata_etl.operators import aggregate, cdc, enrich, quality
from strata_etl.sources.landing import parse_order_files
from strata_etl.sources.tables import InputPaths, read_table

ORDER_FEED_SCHEMA = T.StructType(
    list(ORDER_SCHEMA.fields) + [T.StructField(INGESTED_AT, T.TimestampType())]
)
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DEFAULT_STATUS_LIST = "NA"


@dataclass(frozen=True)
class LayerInputs:
    """The three raw inputs as DataFrames (batch or streaming)."""

    order_feed: DataFrame
    order_landing: DataFrame
    customer_feed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: InputPaths) -> LayerInputs:
        return cls(
            order_feed=read_table(spark, paths.order_feed).select(*ORDER_FEED_SCHEMA.fieldNames()),
            order_landing=read_table(spark, paths.order_landing).select(*LANDING_SCHEMA.fieldNames()),
            customer_feed=read_table(spark, paths.customer_feed).select(*CUSTOMER_FEED_SCHEMA.fieldNames()),
        )

    def arrived_by(self, cutoff) -> LayerInputs:
        """The inputs as they stood at ``cutoff``: rows and files that had arrived."""
        return self._where(lambda arrival: arrival <= F.lit(cutoff).cast(T.TimestampType()))

    def arrived_after(self, cutoff) -> LayerInputs:
        return self._where(lambda arrival: arrival > F.lit(cutoff).cast(T.TimestampType()))

    def _where(self, condition: Callable[[Column], Column]) -> LayerInputs:
        return LayerInputs(
            order_feed=self.order_feed.where(condition(F.col(INGESTED_AT))),
            order_landing=self.order_landing.where(condition(F.col("arrived_at"))),
            customer_feed=self.customer_feed.where(condition(F.col(INGESTED_AT))),
        )


def to_union_shape(bronze: DataFrame) -> DataFrame:
    """Table-fed bronze rows in the union's columns (no source file)."""
    return bronze.select(
        *ORDER_COLUMNS, INGESTED_AT, F.lit(None).cast(T.StringType()).alias(SOURCE_FILE)
    )


class Layers:
    """Lazy plans of every layer over the given inputs."""

    def __init__(
        self,
        inputs: LayerInputs,
        statuses: str | None = DEFAULT_STATUS_LIST,
        clock: Callable[[], Column] = F.current_timestamp,
    ):
        self.inputs = inputs
        self.status_list = aggregate.parse_status_list(statuses)
        self.clock = clock

    # ------------------------------------------------------------ orders

    @cached_property
    def orders_bronze(self) -> DataFrame:
        return quality.expect_or_drop(self.inputs.order_feed, ORDER_RULES)

    @cached_property
    def dropped_orders(self) -> DataFrame:
        return quality.dropped_with_reasons(self.inputs.order_feed, ORDER_RULES)

    @cached_property
    def orders_files_bronze(self) -> DataFrame:
        return parse_order_files(self.inputs.order_landing)

    @cached_property
    def orders_union_bronze(self) -> DataFrame:
        return to_union_shape(self.orders_bronze).unionByName(
            self.orders_files_bronze.select(*UNION_COLUMNS)
        )

    @cached_property
    def orders_flagged(self) -> DataFrame:
        return quality.flag(self.orders_union_bronze, ORDER_RULES)

    @cached_property
    def valid_orders(self) -> DataFrame:
        return quality.valid_rows(self.orders_flagged)

    @cached_property
    def quarantined_orders(self) -> DataFrame:
        return quality.invalid_rows(self.orders_flagged)

    # ------------------------------------------------------------ customers

    @cached_property
    def customer_scd1(self) -> DataFrame:
        return cdc.customer_scd1(self.inputs.customer_feed)

    @cached_property
    def customer_scd2(self) -> DataFrame:
        return cdc.customer_scd2(self.inputs.customer_feed)

    @cached_property
    def current_versions(self) -> DataFrame:
        return cdc.current_versions(self.inputs.customer_feed)

    # ------------------------------------------------------------ silver and gold

    @cached_property
    def orders_silver(self) -> DataFrame:
        return enrich.enrich_orders(self.valid_orders, self.current_versions, clock=self.clock)

    @cached_property
    def orphan_orders(self) -> DataFrame:
        return enrich.orphan_orders(self.valid_orders, self.current_versions)

    @cached_property
    def _segment_totals(self) -> DataFrame:
        return aggregate.segment_totals(self.valid_orders, self.current_versions)

    @cached_property
    def gold_by_segment(self) -> DataFrame:
        gold = aggregate.sum_totals(self._segment_totals, "c_mktsegment")
        return gold.withColumn(INSERT_DATE, self.clock())

    @cached_property
    def gold_per_status(self) -> DataFrame:
        gold = self.gold_by_status_and_segment.where(F.col("o_orderstatus").isin(self.status_list))
        return gold.withColumn(INSERT_DATE, self.clock())

    @cached_property
    def gold_by_status_and_segment(self) -> DataFrame:
        return aggregate.sum_totals(self._segment_totals, "o_orderstatus", "c_mktsegment")

    # ------------------------------------------------------------ SQL access

    VIEW_NAMES = (
        "orders_bronze",
        "orders_files_bronze",
        "orders_union_bronze",
        "orders_flagged",
        "valid_orders",
        "quarantined_orders",
        "customer_scd1",
        "customer_scd2",
        "orders_silver",
        "gold_by_segment",
        "gold_per_status",
    )

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every layer as a temporary view, for SQL checks such as
        ``SELECT COUNT(1) FROM orders_silver WHERE o_orderstatus = 'O'``."""
        names = []
        for name in self.VIEW_NAMES:
            getattr(self, name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        for table, own in aggregate.status_tables(self.status_list).items():
            self.gold_per_status.where(F.col("o_orderstatus").isin(own)).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    # ------------------------------------------------------------ rule outcomes

    def order_rule_counts(self) -> DataFrame:
        return quality.rule_counts(self.inputs.order_feed, ORDER_RULES, "orders_bronze")

    def quarantine_rule_counts(self) -> DataFrame:
        return quality.rule_counts(self.orders_union_bronze, ORDER_RULES, "order_quarantine")

    def customer_rule_counts(self) -> DataFrame:
        return quality.rule_counts(self.inputs.customer_feed, CUSTOMER_RULES, "customer_bronze_vw")


def segment_gold_from_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Gold by segment for orders against the dimension built from a change feed.

    Orders passing both rules are left-joined to the open type 2 versions of
    the changes (no delete predicate) and counted and summed per segment.
    """
    from strata_etl.sources.seed import as_changes

    valid = quality.expect_or_drop(orders, ORDER_RULES)
    current = cdc.current_versions(as_changes(changes))
    return aggregate.sum_totals(aggregate.segment_totals(valid, current), "c_mktsegment")


def dimension_counts_per_batch(changes: DataFrame, batch: str = "batch") -> DataFrame:
    """Dimension sizes after each numbered batch of changes, with the batch's row count."""
    from strata_etl.sources.seed import as_changes

    typed = with_batch(changes, batch)
    counts = cdc.dimension_counts_by_load(typed, F.col(batch))
    sizes = changes.groupBy(batch).agg(F.count(F.lit(1)).cast("bigint").alias("changes"))
    return (
        counts.withColumnRenamed("L", batch)
        .join(sizes, batch)
        .select(
            F.col(batch).cast("int").alias(batch),
            "changes",
            "scd1_rows",
            "scd2_rows",
            F.col("scd2_open_rows").alias("scd2_open"),
            "scd2_delete_rows",
            F.col("scd2_delete_open_rows").alias("scd2_delete_open"),
        )
        .orderBy(batch)
    )


def with_batch(changes: DataFrame, batch: str) -> DataFrame:
    """The changes in the change schema, keeping their batch number."""
    from strata_etl.functions.schemas import CHANGE_COLUMNS, CUSTOMER_FEED_SCHEMA
    from strata_etl.sources.seed import conform

    schema = T.StructType(
        [f for f in CUSTOMER_FEED_SCHEMA.fields if f.name in CHANGE_COLUMNS]
        + [T.StructField(batch, changes.schema[batch].dataType)]
    )
    return conform(changes, schema)
