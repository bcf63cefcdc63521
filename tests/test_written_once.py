"""How much the layered job moves and writes: what did not change is not moved or joined again."""

import datetime as dt

import pytest

from strata_etl.functions.schemas import CUSTOMER_FEED_SCHEMA
from strata_etl.operators import cdc
from strata_etl.plans.layers import LANDING_SCHEMA, ORDER_FEED_SCHEMA
from strata_etl.sources.tables import InputPaths
from strata_etl.streaming import latest, silver
from strata_etl.streaming.job import LayeredJob
from strata_etl.streaming.store import BatchTable, gathered
from strata_etl.streaming.withdraw import withdraw_input
from tests.conftest import rows_of

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _order(key, customer):
    values = {"o_orderkey": key, "o_custkey": customer, "o_orderstatus": "O", "o_totalprice": 10, "_ingested_at": DAY}
    return {f.name: values.get(f.name) for f in ORDER_FEED_SCHEMA.fields}


def _change(key, segment, day):
    at = DAY + dt.timedelta(days=day)
    values = {"c_custkey": key, "c_mktsegment": segment, "_src_action": "I", "_src_insert_dt": at, "_ingested_at": at}
    return {f.name: values.get(f.name) for f in CUSTOMER_FEED_SCHEMA.fields}


def _append(spark, path, schema, rows):
    from decimal import Decimal

    values = [tuple(Decimal(v) if k == "o_totalprice" else v for k, v in row.items()) for row in rows]
    spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture
def inputs(spark, scratch):
    """Orders of the customers 1 and 2, of nobody and of an unknown customer 3."""
    paths = InputPaths.in_folder(f"{scratch}/inputs")
    _append(spark, paths.order_feed, ORDER_FEED_SCHEMA, [_order(1, 1), _order(1, 1), _order(2, 2), _order(3, None), _order(4, 3)])
    _append(spark, paths.customer_feed, CUSTOMER_FEED_SCHEMA, [_change(1, "A", 0), _change(2, "B", 0)])
    _append(spark, paths.order_landing, LANDING_SCHEMA, [{"file_path": "notes.txt", "arrived_at": DAY, "body": ""}])
    return paths


def _segments(job):
    return sorted((r["o_orderkey"], r["c_mktsegment"]) for r in job.read_layer("orders_silver").collect())


def test_a_load_of_few_partitions_is_not_shuffled_for_its_files(spark, scratch, inputs, monkeypatch):
    plans, write = [], BatchTable.write_partitions

    def noted(self, df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        write(self, df)

    monkeypatch.setattr(BatchTable, "write_partitions", noted)
    LayeredJob(spark, inputs, f"{scratch}/job").run()
    assert plans and not any("Rebalance" in plan for plan in plans)
    many = gathered(spark.range(3), 1000, "id")
    assert "Rebalance" in many._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("few", [silver.FEW_CUSTOMERS, -1])
def test_only_orders_of_changed_customers_are_enriched_again(spark, scratch, inputs, monkeypatch, few):
    monkeypatch.setattr(silver, "FEW_CUSTOMERS", few)
    job = LayeredJob(spark, inputs, f"{scratch}/job")
    job.run()
    first = {r["o_orderkey"]: r["_insert_date"] for r in job.read_layer("orders_silver").collect()}
    assert _segments(job) == [(1, "A"), (1, "A"), (2, "B"), (3, None), (4, None)]
    _append(spark, inputs.customer_feed, CUSTOMER_FEED_SCHEMA, [_change(1, "C", 5), _change(3, "D", 5)])
    job.run()
    assert _segments(job) == [(1, "C"), (1, "C"), (2, "B"), (3, None), (4, "D")]
    assert job.read_layer("reenriched_orders").count() == 3
    assert job.check_gold().where("not matches").count() == 0
    if few > 0:
        again = {r["o_orderkey"] for r in job.read_layer("orders_silver").collect() if r["_insert_date"] != first[r["o_orderkey"]]}
        assert again == {1, 4}
    withdraw_input(job, DAY + dt.timedelta(days=4), DAY + dt.timedelta(days=6))
    assert _segments(job) == [(1, "A"), (1, "A"), (2, "B"), (3, None), (4, None)]


def test_dimensions_do_not_depend_on_how_changes_are_dealt(spark, scratch, inputs, monkeypatch):
    _append(spark, inputs.customer_feed, CUSTOMER_FEED_SCHEMA, [_change(1, "C", 5), _change(1, "C", 5), _change(None, "D", 5)])
    found = []
    for name, longest in (("short", cdc.VERSIONS_PER_GROUP), ("long", 0)):
        monkeypatch.setattr(cdc, "VERSIONS_PER_GROUP", longest)
        job = LayeredJob(spark, inputs, f"{scratch}/{name}")
        job.run(flows=["customers"])
        found.append([rows_of(job.read_layer(n)) for n in ("customer_scd1", "customer_scd2", "customer_scd2_with_deletes")])
    assert found[0] == found[1] and len(found[0][1]) == 3


def test_changes_are_moved_and_stored_with_one_image(spark):
    truncate = _change(3, "C", 0) | {"_src_action": "T"}
    feed = spark.createDataFrame([tuple(_change(1, "A", 0).values()), tuple(truncate.values())], CUSTOMER_FEED_SCHEMA)
    pairs = {r["c_custkey"]: r.asDict() for r in cdc.change_pairs(feed).collect()}
    images = {key: [name for name, value in row.items() if isinstance(value, tuple)] for key, row in pairs.items()}
    assert images == {1: ["changed"], 3: ["truncated"]}


def test_latest_orders_of_few_key_ranges_are_not_shuffled_for_their_files(spark, scratch, inputs, monkeypatch):
    plans, replace = [], latest.replace_partitions

    def noted(rows, *places):
        plans.append(rows._jdf.queryExecution().analyzed().toString())
        replace(rows, *places)

    monkeypatch.setattr(latest, "replace_partitions", noted)
    job = LayeredJob(spark, inputs, f"{scratch}/job")
    assert job.refresh_layer("latest_orders").count() == 4
    assert plans and not any("Rebalance" in plan for plan in plans)
