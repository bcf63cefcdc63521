"""Cross-layer checks, re-aimed from reading tables by eye to DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata_etl.functions.schemas import SALES_TYPE
from strata_etl.operators import aggregate


def reconcile_status_counts(silver: DataFrame, per_status_gold: DataFrame) -> DataFrame:
    """Silver rows per status beside the summed gold order counts of that status.

    Both sides are aggregated to one row per status before they meet, so the
    null-safe full outer join is between two tables of a few rows.
    """
    s = silver.groupBy(F.col("o_orderstatus").alias("s_status")).agg(
        F.count(F.lit(1)).alias("silver_rows")
    )
    g = per_status_gold.groupBy(F.col("o_orderstatus").alias("g_status")).agg(
        F.sum("orders_count").alias("gold_orders")
    )
    joined = s.join(g, F.col("s_status").eqNullSafe(F.col("g_status")), "full_outer")
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    gold_orders = F.coalesce(F.col("gold_orders"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce("s_status", "g_status").alias("o_orderstatus"),
        silver_rows.alias("silver_rows"),
        gold_orders.alias("gold_orders"),
        (silver_rows - gold_orders).alias("difference"),
    )


def key_trace(layers: Mapping[str, DataFrame], column: str, value) -> DataFrame:
    """Rows holding ``column = value`` in each layer, one row per layer, zeros kept.

    The equality is applied to each layer before counting, so it reaches the
    Parquet scans of stored layers as a pushed filter.
    """
    parts = []
    for i, (name, df) in enumerate(layers.items()):
        parts.append(
            df.where(F.col(column) == F.lit(value)).agg(
                F.lit(name).alias("layer"),
                F.lit(i).alias("_pos"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
            )
        )
    return _union(parts).orderBy("_pos").drop("_pos")


def row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each layer, one row per layer in the given order."""
    parts = [
        df.agg(
            F.lit(name).alias("layer"),
            F.lit(i).alias("_pos"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
        for i, (name, df) in enumerate(layers.items())
    ]
    return _union(parts).orderBy("_pos").drop("_pos")


def compare_gold(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per segment, gold totals before and after a load and how they moved."""
    b = before.select(
        F.col("c_mktsegment").alias("seg_b"),
        F.col("orders_count").alias("ob"),
        F.col("sales_sum").alias("sb"),
    )
    a = after.select(
        F.col("c_mktsegment").alias("seg_a"),
        F.col("orders_count").alias("oa"),
        F.col("sales_sum").alias("sa"),
    )
    joined = b.join(a, F.col("seg_b").eqNullSafe(F.col("seg_a")), "full_outer")
    ob = F.coalesce("ob", F.lit(0)).cast("bigint")
    oa = F.coalesce("oa", F.lit(0)).cast("bigint")
    zero = F.lit(0).cast(SALES_TYPE)
    sb = F.coalesce(F.col("sb").cast(SALES_TYPE), zero)
    sa = F.coalesce(F.col("sa").cast(SALES_TYPE), zero)
    return joined.select(
        F.coalesce("seg_a", "seg_b").alias("c_mktsegment"),
        ob.alias("orders_before"),
        oa.alias("orders_after"),
        (oa - ob).alias("orders_delta"),
        sb.alias("sales_before"),
        sa.alias("sales_after"),
        (sa - sb).cast("decimal(29,2)").alias("sales_delta"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_with_silver(gold: DataFrame, silver: DataFrame, statuses: list[str]) -> DataFrame:
    """Rows of the gold tables beside what silver says they should hold.

    ``o_orderstatus`` names the table of a status, NULL the overall one. A row that
    only one side has is kept, with NULL measures on the other.
    """
    by_status = aggregate.order_totals(silver, "o_orderstatus", "c_mktsegment")
    overall = aggregate.sum_totals(by_status, "c_mktsegment").withColumn("o_orderstatus", F.lit(None).cast("string"))
    due = overall.unionByName(by_status.where(F.col("o_orderstatus").isin(statuses)))
    key = ["o_orderstatus", "c_mktsegment"]
    side = lambda df, name: df.select(F.struct(*key).alias(f"{name}_key"), F.struct("orders_count", "sales_sum").alias(name))
    both = side(gold, "gold").join(side(due, "silver"), F.col("gold_key").eqNullSafe(F.col("silver_key")), "full_outer")
    return both.select(
        F.coalesce("gold_key", "silver_key").alias("key"), "gold", "silver"
    ).select(
        "key.*",
        F.col("gold.orders_count").alias("gold_orders"),
        F.col("silver.orders_count").alias("silver_orders"),
        F.col("gold.sales_sum").alias("gold_sales"),
        F.col("silver.sales_sum").alias("silver_sales"),
        F.col("gold").eqNullSafe(F.col("silver")).alias("matches"),
    )
