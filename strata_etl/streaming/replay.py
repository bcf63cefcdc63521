"""Bringing rejected orders back after the order rules were loosened."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata_etl.functions.rules import passes_all
from strata_etl.functions.schemas import FLAGGED_COLUMNS, QUARANTINE_FLAG, SALES_TYPE, SOURCE_FILE
from strata_etl.streaming.job import LayeredJob
from strata_etl.streaming.store import BATCH, FLOW, read_text, write_text

REJECTED = ("orders_bronze_dropped", "quarantined_orders")


def replay_rejected(job: LayeredJob, rules: Mapping[str, str]) -> None:
    """Move dropped and quarantined orders that pass ``rules`` to silver and gold.

    First they are copied, partition by partition, into ``readmitted_orders``; then
    they leave the tables of rejected orders; then silver takes them in. Each step
    replaces whole partitions, and the rules are noted beforehand, so a replay that
    stopped is finished by the next call. When no order passes, no table changes.
    """
    note = f"{job.table('readmitted_orders').path}/_replay.json"
    state = json.loads(read_text(job.spark, note) or '{"number": 0, "rules": null}')
    for own_rules in ([state["rules"]] if state["rules"] else []) + [dict(rules)]:
        number = state["number"]
        write_text(job.spark, note, json.dumps({"number": number, "rules": own_rules}))
        moved = [_move(job, name, own_rules, number) for name in REJECTED]
        job.refresh_results()
        state = {"number": number + any(moved), "rules": None}
        write_text(job.spark, note, json.dumps(state))


def _move(job: LayeredJob, name: str, rules: Mapping[str, str], number: int) -> bool:
    """Move the passing orders of one table; returns whether there were any."""
    source, target = job.table(name), job.table("readmitted_orders")
    prefix = f"replay{number}-{name}-"
    passing = source.read(keep_partitions=True).where(passes_all(rules))
    if SOURCE_FILE not in passing.columns:
        passing = passing.withColumn(SOURCE_FILE, F.lit(None).cast("string"))
    target.write_partitions(
        passing.select(*(c for c in FLAGGED_COLUMNS if c != QUARANTINE_FLAG), F.lit(False).alias(QUARANTINE_FLAG), BATCH, FLOW)
        .withColumn(FLOW, F.concat(F.lit(prefix), FLOW))
    )
    moved = any(flow.startswith(prefix) for flow, _ in target.batches())
    if moved:
        source.remove(lambda rows: rows.withColumn("removed", passes_all(rules)))
    return moved


def readmitted_sales(job: LayeredJob) -> DataFrame:
    """Per market segment of silver, the orders and sales that replays brought and those of all orders."""
    totals = job.silver.totals()
    replayed = F.col(FLOW).startswith("replay")
    count = lambda orders: F.sum(orders).cast("bigint")
    return totals.groupBy("c_mktsegment").agg(
        count(F.when(replayed, F.col("orders_count")).otherwise(0)).alias("readmitted_count"),
        F.sum(F.when(replayed, F.coalesce("sales_sum", F.lit(0))).otherwise(0)).cast(SALES_TYPE).alias("readmitted_sales"),
        count("orders_count").alias("orders_count"),
        F.sum("sales_sum").cast(SALES_TYPE).alias("sales_sum"),
    )
