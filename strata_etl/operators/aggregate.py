"""Gold: order counts and sales per market segment and per status."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata_etl.functions.schemas import INSERT_DATE, SALES_TYPE


def _measures() -> list[Column]:
    return [
        F.count("o_orderkey").cast("bigint").alias("orders_count"),
        F.sum("o_totalprice").cast(SALES_TYPE).alias("sales_sum"),
    ]


def order_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Order counts (non-NULL keys) and sales per ``keys``."""
    return orders.groupBy(*keys).agg(*_measures())


def sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Partial order counts and sales added up per ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("orders_count").cast("bigint").alias("orders_count"),
        F.sum("sales_sum").cast(SALES_TYPE).alias("sales_sum"),
    )


def segment_totals(valid: DataFrame, current: DataFrame) -> DataFrame:
    """Order counts and sales per customer and status, with the customer's current segment.

    Orders are summed before they meet the dimension, so a customer with a large
    share of all orders reaches the join as a few rows.
    """
    totals = valid.groupBy("o_custkey", "o_orderstatus").agg(*_measures())
    segments = current.select("c_custkey", "c_mktsegment")
    return totals.join(segments, totals["o_custkey"] == segments["c_custkey"], "left_outer")


def gold_by_segment(silver: DataFrame, clock: Callable[[], Column] | None = F.current_timestamp) -> DataFrame:
    """Orders (non-NULL keys) and sales per ``c_mktsegment``; NULL is a group."""
    out = silver.groupBy("c_mktsegment").agg(*_measures())
    if clock is not None:
        out = out.withColumn(INSERT_DATE, clock())
    return out


def gold_by_status_and_segment(silver: DataFrame) -> DataFrame:
    """Orders and sales for every (status, segment) pair, in one pass."""
    return silver.groupBy("o_orderstatus", "c_mktsegment").agg(*_measures())


def parse_status_list(setting: str | None) -> list[str]:
    """Split a comma-separated status list, trim values, drop empties and repeats."""
    seen: list[str] = []
    for raw in (setting or "").split(","):
        value = raw.strip()
        if value and value not in seen:
            seen.append(value)
    return seen


def gold_per_status(
    silver: DataFrame,
    statuses: list[str],
    clock: Callable[[], Column] | None = F.current_timestamp,
) -> DataFrame:
    """Per-status gold rows for the listed statuses, from one scan of silver.

    Status values are compared as data (``isin`` on literals), never spliced
    into query text. See :func:`status_tables` for where they are stored.
    """
    out = (
        silver.where(F.col("o_orderstatus").isin(statuses))
        .groupBy("o_orderstatus", "c_mktsegment")
        .agg(*_measures())
    )
    if clock is not None:
        out = out.withColumn(INSERT_DATE, clock())
    return out


def status_tables(statuses: list[str]) -> dict[str, list[str]]:
    """The gold table names of a status list, each with the statuses stored in it.

    Statuses that differ only in case or punctuation share a table, which keeps
    the status column.
    """
    tables: dict[str, list[str]] = {}
    for status in statuses:
        tables.setdefault(status_table_name(status), []).append(status)
    return tables


def status_table_name(status: str, prefix: str = "gold_status_") -> str:
    """Storage name of a status's gold table, lower-cased."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in status.lower())
    return f"{prefix}{safe}"


def top_customers_by_sales(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the greatest silver sales and their share of all sales.

    A top-k report: Spark keeps the best ``k`` rows per task and merges them,
    so no task sorts the whole table. Ties go to the smaller customer key.
    Orders without a current customer are left out.
    """
    per_customer = (
        silver.where(F.col("c_custkey").isNotNull())
        .groupBy("c_custkey")
        .agg(
            F.max("c_mktsegment").alias("c_mktsegment"),
            *_measures(),
        )
    )
    total = silver.agg(F.sum("o_totalprice").cast(SALES_TYPE).alias("t")).scalar()
    return (
        per_customer.orderBy(F.col("sales_sum").desc(), F.col("c_custkey").asc())
        .limit(k)
        .withColumn("sales_share", F.round(F.col("sales_sum") / total, 6).cast("double"))
    )
