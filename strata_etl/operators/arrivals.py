"""What the times at which orders and changes arrived say about sales and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata_etl.functions.schemas import (
    CUSTOMER_IMAGE,
    CUSTOMER_KEY,
    INGESTED_AT,
    ORDER_COLUMNS,
    SALES_TYPE,
    SEQUENCE,
    SOURCE_FILE,
)
from strata_etl.operators.aggregate import sum_totals
from strata_etl.operators.cdc import accepted_changes


def segment_restatement(valid: DataFrame, feed: DataFrame) -> DataFrame:
    """Order counts and sales per segment when the orders arrived and segment now.

    An order was reported under the newest change of its customer, by sequence,
    among those that had arrived by then; now it stands under the newest of all.
    Orders without a known customer have NULL segments.

    Orders are summed per customer and arrival time, and changes reduced to the
    newest of each arrival, before both meet in one ordered pass per customer.
    A customer with many orders therefore costs one row per load.
    """
    newest = F.max(F.struct(F.col(SEQUENCE).alias("seq"), *CUSTOMER_IMAGE)).alias("version")
    arrived = accepted_changes(feed, truncates=False).groupBy(F.col(CUSTOMER_KEY).alias("customer"), INGESTED_AT).agg(newest)
    totals = valid.groupBy(F.col("o_custkey").alias("customer"), INGESTED_AT).agg(
        F.count("o_orderkey").alias("orders_count"), F.sum("o_totalprice").cast(SALES_TYPE).alias("sales_sum"), F.lit(True).alias("is_order")
    )
    events = totals.unionByName(arrived, allowMissingColumns=True)
    customer = Window.partitionBy("customer")
    by_now = F.max("version").over(customer)
    # Changes that arrived together with an order count as known.
    by_then = F.max("version").over(customer.orderBy(INGESTED_AT).rangeBetween(Window.unboundedPreceding, 0))
    placed = events.select(
        by_then["c_mktsegment"].alias("reported_segment"),
        by_now["c_mktsegment"].alias("current_segment"),
        "orders_count",
        "sales_sum",
        "is_order",
    ).where("is_order")
    return sum_totals(placed, "reported_segment", "current_segment")


def repeats_by_load(valid: DataFrame) -> DataFrame:
    """Per load, how many of its orders had already arrived and their sales.

    A load is an arrival time and a file (NULL for the order source); those of one
    time are ordered by file, the order source first. Rows equal in all order
    columns, with an order key, are the same order; its first row is the original.
    """
    load = [INGESTED_AT, SOURCE_FILE]
    counted = F.col("o_orderkey").isNotNull()
    totals = valid.groupBy(*load).agg(
        F.count("o_orderkey").alias("orders_count"),
        F.sum("o_totalprice").cast(SALES_TYPE).alias("sales_sum"),
        F.sum(F.when(counted, F.col("o_totalprice"))).cast(SALES_TYPE).alias("keyed_sales"),
    )
    # NULL is the least value of a struct's field.
    firsts = valid.where(counted).groupBy(*ORDER_COLUMNS).agg(F.min(F.struct(*load)).alias("first"))
    originals = firsts.groupBy("first").agg(
        F.count("*").alias("originals"), F.sum("o_totalprice").cast(SALES_TYPE).alias("original_sales")
    )
    same_load = F.struct(*load).eqNullSafe(F.col("first"))
    none = F.lit(0).cast(SALES_TYPE)
    return totals.join(originals, same_load, "left").select(
        *load,
        "orders_count",
        (F.col("orders_count") - F.coalesce("originals", F.lit(0))).alias("repeated_count"),
        "sales_sum",
        (F.coalesce("keyed_sales", none) - F.coalesce("original_sales", none)).cast(SALES_TYPE).alias("repeated_sales"),
    )


def change_volume(feed: DataFrame) -> DataFrame:
    """Changes per customer and arrival day, with the share of the customers at least as busy.

    The cumulative share runs over the distinct numbers of changes of a day, of
    which there are few, not over its customers.
    """
    day, changes = "load_date", F.col("changes")
    per_customer = (
        accepted_changes(feed, truncates=False)
        .groupBy(F.to_date(INGESTED_AT).alias(day), CUSTOMER_KEY)
        .agg(F.count("*").alias("changes"))
    )
    levels = per_customer.groupBy(day, "changes").agg(F.sum("changes").alias("level_changes"))
    busiest = Window.partitionBy(day).orderBy(changes.desc())
    cumulative = levels.select(
        day,
        "changes",
        F.sum("level_changes").over(Window.partitionBy(day)).alias("day_changes"),
        F.sum("level_changes").over(busiest).alias("busiest_changes"),
    )
    return per_customer.join(cumulative, [day, "changes"]).select(
        day,
        CUSTOMER_KEY,
        "changes",
        "day_changes",
        (changes / F.col("day_changes")).alias("share"),
        (F.col("busiest_changes") / F.col("day_changes")).alias("busiest_share"),
    )
