"""Quality rules: NULL fails, nothing slips between valid and invalid."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Observation

from strata_etl.functions.rules import ORDER_RULES
from strata_etl.operators import quality
from strata_etl.plans.layers import ORDER_FEED_SCHEMA

T0 = dt.datetime(2024, 3, 1)


def _orders(spark, pairs):
    rows = [
        (i, 7, status, None if price is None else Decimal(price), dt.date(1995, 1, 1), "p", "c", 0, "x", T0)
        for i, (status, price) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)


CASES = [("O", "1.00"), ("F", "0.00"), (None, "5.00"), ("o", "5.00"), ("O ", "5.00"), ("P", None), ("NA", "-1.00"), ("F​", "2.00"), ("P", "3.00")]


def test_flag_never_null_and_partitions_input(spark):
    flagged = quality.flag(_orders(spark, CASES), ORDER_RULES)
    assert flagged.where("_is_quarantined IS NULL").count() == 0
    valid = quality.valid_rows(flagged).count()
    invalid = quality.invalid_rows(flagged).count()
    assert (valid, invalid) == (2, len(CASES) - 2)


def test_drop_counts_and_reasons(spark):
    df = _orders(spark, CASES)
    obs = Observation("rules")
    kept = quality.expect_or_drop(df, ORDER_RULES, obs).count()
    counts = quality.observed_rule_counts(obs.get, ORDER_RULES, "orders_bronze")
    assert kept == 2
    assert [(c["name"], c["passed_records"], c["failed_records"]) for c in counts] == [
        ("Valid Order Status", 4, 5),
        ("Valid Order Price", 6, 3),
    ]
    dropped = {r["o_orderkey"]: r["_failed_rules"] for r in quality.dropped_with_reasons(df, ORDER_RULES).collect()}
    assert dropped[1] == ["Valid Order Price"]
    assert dropped[2] == ["Valid Order Status"]
    assert dropped[6] == ["Valid Order Status", "Valid Order Price"]
    assert len(dropped) + kept == len(CASES)
    table = {(r["expectation"]): (r["passed_records"], r["failed_records"]) for r in quality.rule_counts(df, ORDER_RULES, "orders_bronze").collect()}
    assert table == {"Valid Order Status": (4, 5), "Valid Order Price": (6, 3)}


def test_layers_answer_sql_checks(spark):
    """Per-status gold order counts equal silver's rows per status, asked in SQL."""
    import os

    from strata_etl.plans.layers import LayerInputs, Layers
    from strata_etl.sources.tables import InputPaths
    from tests.conftest import data_dir

    layers = Layers(LayerInputs.read(spark, InputPaths.in_folder(os.path.join(data_dir(), "sf0.001"))), statuses="F,O")
    names = layers.register_views(prefix="t_")
    assert "t_gold_status_f" in names
    silver_o = spark.sql("SELECT COUNT(1) FROM t_orders_silver WHERE o_orderstatus = 'O' AND o_orderkey IS NOT NULL").first()[0]
    gold_o = spark.sql("SELECT SUM(orders_count) FROM t_gold_status_o").first()[0]
    assert silver_o == gold_o
