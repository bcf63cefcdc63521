"""Quality actions: count, drop, flag, split and capture rule violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata_etl.functions.rules import (
    failed_rule_names,
    passes,
    passes_all,
    quarantine_flag,
    rule_count_columns,
    rule_counts,
)
from strata_etl.functions.schemas import QUARANTINE_FLAG


def expect(df: DataFrame, rules: Mapping[str, str], observation: Observation) -> DataFrame:
    """Pass all rows on and count each rule's passes in the same scan.

    The counts become available from ``observation`` once an action on the
    returned DataFrame has finished; no second pass over the data is made.
    """
    return df.observe(observation, *rule_count_columns(rules))


def expect_or_drop(df: DataFrame, rules: Mapping[str, str], observation: Observation | None = None) -> DataFrame:
    """Keep only rows passing every rule; optionally count rule outcomes first."""
    if observation is not None:
        df = expect(df, rules, observation)
    return df.where(passes_all(rules))


def observed_rule_counts(metrics: Mapping[str, int], rules: Mapping[str, str], dataset: str) -> list[dict]:
    """Turn the metrics of :func:`expect` into per-rule records."""
    rows = int(metrics.get("rows", 0) or 0)
    out = []
    for i, name in enumerate(rules):
        passed = int(metrics.get(f"passed_{i}", 0) or 0)
        out.append(
            {
                "dataset": dataset,
                "name": name,
                "passed_records": passed,
                "failed_records": rows - passed,
            }
        )
    return out


def flag(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``_is_quarantined``: TRUE unless every rule is TRUE, never NULL."""
    return df.withColumn(QUARANTINE_FLAG, quarantine_flag(rules))


def valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col(QUARANTINE_FLAG))


def invalid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col(QUARANTINE_FLAG))


def dropped_with_reasons(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Rows failing at least one rule, with ``_failed_rules`` in rule order."""
    return df.withColumn("_failed_rules", failed_rule_names(rules)).where(
        F.size("_failed_rules") > 0
    )


def failed_rule_breakdown(df: DataFrame, rules: Mapping[str, str], by: str) -> DataFrame:
    """Row counts per ``by`` value and combination of failed rules."""
    return (
        df.groupBy(F.col(by), failed_rule_names(rules).alias("failed_rules"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def rule_split_counts(df: DataFrame, rules: Mapping[str, str], by: str) -> DataFrame:
    """Per group: rows, failures per rule, rows valid on all rules and the rest."""
    names = list(rules)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows")]
    for i, name in enumerate(names):
        aggs.append(F.count_if(~passes(rules[name])).cast("bigint").alias(f"fail_{i}"))
    aggs.append(F.count_if(passes_all(rules)).cast("bigint").alias("valid"))
    return df.groupBy(by).agg(*aggs).withColumn("invalid", F.col("rows") - F.col("valid"))


__all__ = [
    "dropped_with_reasons",
    "quarantine_by_day",
    "expect",
    "expect_or_drop",
    "failed_rule_breakdown",
    "flag",
    "invalid_rows",
    "observed_rule_counts",
    "rule_counts",
    "rule_split_counts",
    "valid_rows",
]


def quarantine_by_day(quarantined: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Quarantined rows per arrival day (UTC) and combination of failed rules."""
    return (
        quarantined.groupBy(
            F.to_date("_ingested_at").alias("arrival_date"),
            failed_rule_names(rules).alias("failed_rules"),
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("_source_file").cast("bigint").alias("files"),
        )
    )
