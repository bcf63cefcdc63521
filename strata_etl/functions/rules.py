"""Named data-quality rules and the columns that evaluate them.

A rule is a SQL predicate. A row passes a rule only when the predicate is
TRUE; FALSE and NULL both fail, so a NULL status or price counts as a
violation and no row can slip between the valid and the invalid side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule names and predicates of the order and customer datasets.
ORDER_RULES: dict[str, str] = {
    "Valid Order Status": "o_orderstatus IN ('O','F','P')",
    "Valid Order Price": "o_totalprice > 0.0",
}
CUSTOMER_RULES: dict[str, str] = {
    "Valid Market Segment": "c_mktsegment IS NOT NULL",
}

# Dataset names under which rule outcomes are reported.
ORDERS_BRONZE_DATASET = "orders_bronze"
ORDER_QUARANTINE_DATASET = "order_quarantine"
CUSTOMER_VIEW_DATASET = "customer_bronze_vw"


def passes(predicate: str) -> Column:
    """TRUE where the predicate holds, FALSE where it is FALSE or NULL."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def passes_all(rules: Mapping[str, str]) -> Column:
    """TRUE only where every rule holds."""
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & passes(predicate)
    return cond


def quarantine_flag(rules: Mapping[str, str]) -> Column:
    """The negated conjunction of the rules; never NULL."""
    return ~passes_all(rules)


def failed_rule_names(rules: Mapping[str, str]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    return F.array_compact(
        F.array(*[F.when(~passes(p), F.lit(name)) for name, p in rules.items()])
    )


def rule_count_columns(rules: Mapping[str, str]) -> list[Column]:
    """Aggregate columns counting passes per rule plus the row count.

    Named ``passed_<i>`` for the i-th rule and ``rows``; all rules are
    counted in one pass over the data.
    """
    cols = [F.count(F.lit(1)).alias("rows")]
    for i, predicate in enumerate(rules.values()):
        cols.append(F.count_if(passes(predicate)).alias(f"passed_{i}"))
    return cols


def rule_counts(df: DataFrame, rules: Mapping[str, str], dataset: str) -> DataFrame:
    """Per-rule passed and failed record counts of ``df``, one row per rule.

    Rules count independently: a row failing two rules counts in both.
    The aggregation is a single global aggregate with map-side partials, so
    it reads the input once whatever its size.
    """
    totals = df.agg(*rule_count_columns(rules))
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(dataset).alias("dataset"),
                    F.lit(name).alias("expectation"),
                    F.col(f"passed_{i}").cast("bigint").alias("passed_records"),
                    (F.col("rows") - F.col(f"passed_{i}")).cast("bigint").alias("failed_records"),
                )
                for i, name in enumerate(rules)
            ]
        )
    )
    return totals.select(stack)
