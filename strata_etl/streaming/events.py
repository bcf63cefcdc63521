"""The job's event log: run starts and per-batch rule outcomes as a table.

Events follow the layout the monitoring reports read (``id``, ``pipeline_id``,
``timestamp``, ``event_type``, ``level``, ``message``, ``origin``,
``details``). Each event id is derived from what it describes, and events are
stored with dynamic partition overwrite by id, so a retried micro-batch
rewrites its own event instead of adding a second one.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata_etl.operators import monitor
from strata_etl.sources.tables import path_exists


def event_id(*parts: object) -> str:
    digest = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()
    return f"{digest[:8]}-{digest[8:12]}-{digest[12:16]}-{digest[16:20]}-{digest[20:32]}"


class EventLog:
    def __init__(self, spark: SparkSession, path: str, pipeline_id: str, pipeline_name: str):
        self.spark = spark
        self.path = path
        self.pipeline_id = pipeline_id
        self.pipeline_name = pipeline_name

    def _row(self, eid, event_type, message, details, update_id, flow=None, dataset=None, batch_id=None):
        origin = (self.pipeline_id, self.pipeline_name, update_id, flow, dataset, batch_id)
        return (eid, self.pipeline_id, dt.datetime.now(dt.timezone.utc), event_type, "INFO", message, origin, details)

    def _append(self, rows: list[tuple]) -> None:
        df = self.spark.createDataFrame(rows, monitor.EVENT_SCHEMA)
        (
            df.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("id")
            .parquet(self.path)
        )

    def create_update(self, update_id: str, cause: str, full_refresh: bool) -> None:
        details = monitor.create_update_details(cause, full_refresh)
        message = f"Update {update_id[:6]} started by {cause}."
        self._append([self._row(event_id("create", update_id), "create_update", message, details, update_id)])

    def flow_progress(
        self,
        update_id: str,
        flow: str,
        batch_key: str,
        batch_id: int,
        outcomes: list[dict],
        output_rows: int | None = None,
        extra_metrics: dict | None = None,
    ) -> None:
        """Rule outcomes of one micro-batch, one event per dataset reported."""
        by_dataset: dict[str, list[dict]] = {}
        for o in outcomes:
            by_dataset.setdefault(o["dataset"], []).append(o)
        if not by_dataset:
            by_dataset[flow] = []
        rows = []
        for dataset, items in by_dataset.items():
            details = monitor.progress_details(items, output_rows, extra_metrics)
            eid = event_id("progress", batch_key, flow, batch_id, dataset)
            rows.append(
                self._row(eid, "flow_progress", f"Flow '{flow}' has completed.", details, update_id, flow, dataset, batch_id)
            )
        self._append(rows)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], monitor.EVENT_SCHEMA)
        return self.spark.read.schema(monitor.EVENT_SCHEMA).parquet(self.path).select(
            *monitor.EVENT_SCHEMA.fieldNames()
        )

    def update_events(self, update_id: str) -> DataFrame:
        return self.read().where(F.col("origin.update_id") == update_id)
