"""Taking input that should never have been delivered back out of the stored layers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from strata_etl.functions.schemas import CUSTOMER_KEY
from strata_etl.plans.layers import LayerInputs
from strata_etl.streaming.job import LayeredJob, arrived_within
from strata_etl.streaming.store import write_text

ORDER_LAYERS = (
    "orders_bronze",
    "orders_bronze_dropped",
    "orders_files_bronze",
    "orders_union_bronze",
    "orders_flagged",
    "quarantined_orders",
    "readmitted_orders",
)


def withdraw_input(job: LayeredJob, start: dt.datetime, end: dt.datetime) -> None:
    """Undo all rows and files that arrived at or after ``start`` and before ``end``.

    The stretch of time is noted first, so no later run and no full refresh loads
    it. Then every layer loses the rows, partition by partition: customers get the
    versions that the remaining feed gives them, and silver and gold follow. A
    withdrawal that stopped is finished by the next call; one that is complete is
    not repeated.
    """
    stretch = [t.astimezone(dt.timezone.utc).isoformat() for t in (start, end)]
    noted = job.withdrawn()
    if not any(n["arrived"] == stretch for n in noted):
        noted.append({"arrived": stretch, "complete": False})
        write_text(job.spark, job.withdrawn_path, json.dumps(noted))
    if all(n["complete"] for n in noted):
        return
    job.run()
    for note in noted:
        if not note["complete"]:
            _take_out(job, *note["arrived"])
            note["complete"] = True
            write_text(job.spark, job.withdrawn_path, json.dumps(noted))


def _take_out(job: LayeredJob, start: str, end: str) -> None:
    within = arrived_within(start, end)
    for name in ORDER_LAYERS:
        job.table(name).remove(lambda rows: rows.withColumn("removed", within))
    feed = LayerInputs.read(job.spark, job.inputs).customer_feed
    buckets = job.dimensions.remove(feed.where(within), job.remaining(feed))
    customers = feed.where(within).select(CUSTOMER_KEY).where(F.col(CUSTOMER_KEY).isNotNull()).distinct()
    job.silver.remove(within, buckets, customers)
    job.latest_orders.remove(within, buckets, *job.valid_orders())
    job.refresh_results(silver_changed=True)
