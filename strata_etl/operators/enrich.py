"""Silver: valid orders enriched with their customer's current version."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata_etl.functions.schemas import (
    CUSTOMER_KEY,
    FLAGGED_COLUMNS,
    INSERT_DATE,
    QUARANTINE_FLAG,
    SCD2_COLUMNS,
)


def enrich_orders(
    valid: DataFrame,
    current: DataFrame,
    clock: Callable[[], Column] = F.current_timestamp,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left outer join of valid orders to current dimension versions.

    One output row per order row; orders with a NULL or unknown customer keep
    NULL customer columns. ``keep`` names further columns of the orders. Spark
    broadcasts a small dimension by its size at run time; with a larger one it
    splits a customer with an outsized share of the orders across tasks.
    """
    dim = current.select(*SCD2_COLUMNS)
    joined = valid.join(dim, valid["o_custkey"] == dim[CUSTOMER_KEY], "left_outer")
    return joined.select(
        *[valid[c] for c in FLAGGED_COLUMNS],
        *[dim[c] for c in SCD2_COLUMNS],
        clock().alias(INSERT_DATE),
        *[valid[c] for c in keep],
    )


def orphan_orders(valid: DataFrame, current: DataFrame) -> DataFrame:
    """Valid orders whose customer has no current version (or no customer key)."""
    keys = current.select(F.col(CUSTOMER_KEY).alias("_k"))
    orphans = valid.join(keys, valid["o_custkey"] == keys["_k"], "left_anti")
    return orphans.select(*[c for c in FLAGGED_COLUMNS if c != QUARANTINE_FLAG])
