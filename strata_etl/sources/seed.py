"""Seeding and appending raw sources: clone, add columns, stamp, append.

Raw sources are append-only Parquet folders. A seed is written once and is
never rewritten: seeding an existing source does nothing, and later rows are
appended as new files that the incremental readers pick up on their next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.functions.schemas import (
    ACTION,
    CHANGE_COLUMNS,
    CUSTOMER_FEED_SCHEMA,
    INGESTED_AT,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    SEQUENCE,
)
from strata_etl.sources.tables import list_children, path_exists, read_table


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types; absent ones are NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def order_rows_from_snapshot(orders: DataFrame) -> DataFrame:
    """An orders snapshot in the nine-column order schema.

    The price becomes decimal(18,2) rounded half up, the date is the date of
    the snapshot's timestamp; columns the snapshot lacks are typed NULLs.
    """
    typed = orders.withColumns(
        {
            "o_totalprice": F.round(F.col("o_totalprice"), 2).cast(T.DecimalType(18, 2)),
            "o_orderdate": F.col("o_orderdate").cast(T.DateType()),
        }
    )
    return conform(typed, ORDER_SCHEMA)


def is_seeded(spark: SparkSession, target: str) -> bool:
    """Whether a seed was written to the end.

    A folder that an interrupted write left without data counts as not seeded.
    One with data but without Spark's success marker raises: it may be half a
    seed, and is left for the caller to look at.
    """
    if path_exists(spark, f"{target}/_SUCCESS"):
        return True
    data = [name for name in list_children(spark, target) if not name.startswith(("_", "."))]
    if data:
        raise RuntimeError(f"{target} holds data but no _SUCCESS marker; it may be an incomplete seed")
    return False


def seed_order_source(spark: SparkSession, snapshot: DataFrame, target: str) -> DataFrame:
    """Create the raw order source from a snapshot, only if it does not exist."""
    if not is_seeded(spark, target):
        order_rows_from_snapshot(snapshot).write.mode("append").parquet(target)
    return read_table(spark, target, ORDER_SCHEMA)


def change_rows_from_snapshot(customers: DataFrame, sequence: Column) -> DataFrame:
    """Every snapshot row becomes one insert change at ``sequence``.

    The snapshot's columns stay as they are; ``_src_action`` and
    ``_src_insert_dt`` are added.
    """
    return customers.withColumns(
        {ACTION: F.lit("I"), SEQUENCE: sequence.cast(T.TimestampType())}
    )


def seed_sequence(now: dt.datetime | None = None, days_back: int = 3) -> Column:
    """The seed's sequence: ``days_back`` days before the run's clock."""
    clock = F.current_timestamp() if now is None else F.lit(now).cast(T.TimestampType())
    return clock - F.expr(f"INTERVAL {int(days_back)} DAYS")


def seed_customer_feed(
    spark: SparkSession, snapshot: DataFrame, target: str, now: dt.datetime | None = None
) -> DataFrame:
    """Create the customer change feed from a snapshot once, stamped before any stream reads it.

    An existing feed is left as it is: no columns added, nothing restamped.
    """
    if not is_seeded(spark, target):
        change_rows_from_snapshot(snapshot, seed_sequence(now)).write.mode("append").parquet(target)
    return read_table(spark, target)


def as_changes(df: DataFrame) -> DataFrame:
    """Any customer rows in the change schema: missing attributes read NULL."""
    return conform(df, T.StructType([f for f in CUSTOMER_FEED_SCHEMA.fields if f.name in CHANGE_COLUMNS]))


def append_copies(spark: SparkSession, source: str, n: int, ingested_at: Column | None = None) -> int:
    """Append ``n`` copies of existing order rows to an order source folder.

    Which rows are copied is left to Spark (the first ``n`` it reads); nothing
    is deduplicated. The appended rows share one ``_ingested_at`` later than
    every existing one. Returns the number of rows appended.
    """
    existing = read_table(spark, source)
    if ingested_at is None:
        newest = existing.agg(F.max(INGESTED_AT)).scalar()
        ingested_at = F.coalesce(newest + F.expr("INTERVAL 1 SECOND"), F.current_timestamp())
    batch = existing.select(*ORDER_COLUMNS).limit(int(n)).withColumn(INGESTED_AT, ingested_at)
    rows = batch.count()
    batch.write.mode("append").parquet(source)
    return rows


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """Positional literal rows cast to ``schema``; any failed cast raises.

    Values are first taken as text (NULL allowed) and then cast, whatever the
    session's ANSI mode, so ``100`` becomes ``100.00`` and text becomes a UTC timestamp,
    while an impossible value fails the whole batch before anything is written.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    as_text = [[None if v is None else str(v) for v in row] for row in rows]
    raw = spark.createDataFrame(as_text, text_schema)

    def typed(field: T.StructField) -> Column:
        text = F.col(field.name)
        value = text.try_cast(field.dataType)
        problem = F.raise_error(F.concat(F.lit(f"not a value of {field.name}: "), text))
        return F.when(text.isNotNull() & value.isNull(), problem.cast(field.dataType)).otherwise(value).alias(field.name)

    return raw.select(*map(typed, schema.fields))


def append_literal_changes(spark: SparkSession, feed: str, rows: Sequence[Sequence]) -> DataFrame:
    """Append literal change rows (feed column order, no ``_ingested_at``) to a feed folder."""
    schema = T.StructType([f for f in CUSTOMER_FEED_SCHEMA.fields if f.name != INGESTED_AT])
    typed = literal_rows(spark, rows, schema).withColumn(INGESTED_AT, F.current_timestamp())
    materialized = spark.createDataFrame(typed.collect(), typed.schema)
    materialized.write.mode("append").parquet(feed)
    return materialized
