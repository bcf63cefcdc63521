"""Event log: run events, latest updates and rule-outcome reports.

The event log is a table of events with a JSON ``details`` payload. Progress
events of ruled flows carry their rule outcomes at
``$.flow_progress.data_quality.expectations`` as an array of
``{name, dataset, passed_records, failed_records}``. Counters are read as
bigint so values beyond 2^31 stay exact.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"
EXPECTATIONS_TYPE = (
    "array<struct<name: string, dataset: string, passed_records: bigint, failed_records: bigint>>"
)

ORIGIN_TYPE = T.StructType(
    [
        T.StructField("pipeline_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("update_id", T.StringType()),
        T.StructField("flow_name", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("pipeline_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("origin", ORIGIN_TYPE),
        T.StructField("details", T.StringType()),
    ]
)


def latest_update(events: DataFrame) -> DataFrame:
    """Newest ``create_update`` per pipeline; ties go to the greatest update id.

    A per-pipeline ``max`` over (timestamp, update id), computed with map-side
    partial aggregation instead of a sort.
    """
    newest = F.max(F.struct(F.col("timestamp"), F.col("origin.update_id").alias("update_id")))
    return (
        events.where(F.col("event_type") == "create_update")
        .groupBy("pipeline_id")
        .agg(newest.alias("n"))
        .select("pipeline_id", F.col("n.update_id").alias("update_id"), F.col("n.timestamp").alias("created_at"))
    )


def rule_outcomes(events: DataFrame) -> DataFrame:
    """One row per rule outcome element of every ``flow_progress`` event."""
    progress = events.where(F.col("event_type") == "flow_progress")
    parsed = F.from_json(F.get_json_object("details", EXPECTATIONS_PATH), EXPECTATIONS_TYPE)
    return progress.select(
        "pipeline_id",
        F.col("origin.update_id").alias("update_id"),
        F.explode(parsed).alias("e"),
    ).select(
        "pipeline_id",
        "update_id",
        F.col("e.dataset").alias("dataset"),
        F.col("e.name").alias("expectation"),
        F.col("e.passed_records").alias("passed"),
        F.col("e.failed_records").alias("failed"),
    )


def _sums():
    return [
        F.sum("passed").cast("bigint").alias("passing_records"),
        F.sum("failed").cast("bigint").alias("failing_records"),
    ]


def quality_report(events: DataFrame) -> DataFrame:
    """Per pipeline, dataset and rule: totals of the pipeline's latest update."""
    latest = latest_update(events).select("pipeline_id", "update_id")
    per_update = (
        rule_outcomes(events)
        .groupBy("pipeline_id", "update_id", "dataset", "expectation")
        .agg(*_sums())
    )
    return per_update.join(latest, ["pipeline_id", "update_id"]).select(
        "pipeline_id", "dataset", "expectation", "passing_records", "failing_records"
    )


def quality_history(events: DataFrame) -> DataFrame:
    """Per update, dataset and rule: totals across the whole event log."""
    updates = (
        events.where(F.col("event_type") == "create_update")
        .groupBy(F.col("origin.update_id").alias("update_id"))
        .agg(F.min(F.struct("timestamp", "pipeline_id")).alias("u"))
        .select("update_id", F.col("u.pipeline_id").alias("pipeline_id"), F.col("u.timestamp").alias("started_at"))
    )
    outcomes = (
        rule_outcomes(events)
        .groupBy("update_id", "dataset", "expectation")
        .agg(*_sums())
    )
    return outcomes.join(updates, "update_id").select(
        "pipeline_id",
        "update_id",
        "started_at",
        "dataset",
        "expectation",
        "passing_records",
        "failing_records",
    )


def update_outcomes(events: DataFrame) -> DataFrame:
    """Per update: when it was created and last heard of, its final state and the flows that failed."""
    is_type = lambda name: F.col("event_type") == name
    state = F.when(is_type("update_progress"), F.get_json_object("details", "$.update_progress.state"))
    failed = is_type("flow_progress") & (F.get_json_object("details", "$.flow_progress.status") == "FAILED")
    return (
        events.where(F.col("origin.update_id").isNotNull())
        .groupBy("pipeline_id", F.col("origin.update_id").alias("update_id"))
        .agg(
            F.min(F.when(is_type("create_update"), F.col("timestamp"))).alias("created_at"),
            F.max("timestamp").alias("ended_at"),
            # The newest event with a state; equal times go to the greatest id.
            F.max(F.when(state.isNotNull(), F.struct("timestamp", "id", state.alias("state"))))["state"].alias("state"),
            F.array_sort(F.collect_set(F.when(failed, F.col("origin.flow_name")))).alias("failed_flows"),
        )
        .where(F.col("created_at").isNotNull())
    )


def flow_run_times(events: DataFrame) -> DataFrame:
    """Duration and output of every finished flow run, beside the median duration of its flow."""
    status = F.get_json_object("details", "$.flow_progress.status")
    rows = F.get_json_object("details", "$.flow_progress.metrics.num_output_rows").try_cast("bigint")
    run = ["pipeline_id", "update_id", "flow_name"]
    runs = (
        events.where(F.col("event_type") == "flow_progress")
        .select("pipeline_id", "origin.update_id", "origin.flow_name", "timestamp", status.alias("status"), rows.alias("rows"))
        .dropna(subset=run)
        .groupBy(*run)
        .agg(
            F.min(F.when(F.col("status") == "QUEUED", F.col("timestamp"))).alias("queued_at"),
            F.max(F.when(F.col("status") == "COMPLETED", F.col("timestamp"))).alias("completed_at"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("output_rows"),
        )
        .where("queued_at is not null and completed_at is not null")
        .withColumn("run_seconds", (F.unix_micros("completed_at") - F.unix_micros("queued_at")) / 1e6)
    )
    usual = runs.groupBy("pipeline_id", "flow_name").agg(F.median("run_seconds").alias("usual_seconds"))
    return runs.join(usual, ["pipeline_id", "flow_name"]).select(
        *run, "queued_at", "completed_at", "run_seconds", "output_rows", "usual_seconds"
    )


def progress_details(
    outcomes: list[dict], output_rows: int | None = None, extra_metrics: dict | None = None
) -> str:
    """JSON payload of a ``flow_progress`` event carrying rule outcomes."""
    body: dict = {"status": "COMPLETED"}
    if outcomes:
        body["data_quality"] = {"expectations": outcomes}
    metrics = dict(extra_metrics or {})
    if output_rows is not None:
        metrics["num_output_rows"] = output_rows
    if metrics:
        body["metrics"] = metrics
    return json.dumps({"flow_progress": body}, sort_keys=True)


def create_update_details(cause: str, full_refresh: bool) -> str:
    return json.dumps({"create_update": {"cause": cause, "full_refresh": full_refresh}}, sort_keys=True)
