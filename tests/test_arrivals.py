"""Hand-worked cases of reports on arrival times and of changes between snapshots."""

import datetime as dt
from decimal import Decimal

from strata_etl.functions.schemas import CUSTOMER_COLUMNS, CUSTOMER_FEED_SCHEMA
from strata_etl.operators import arrivals, cdc
from strata_etl.plans.layers import ORDER_FEED_SCHEMA, to_union_shape
from tests.conftest import rows_of


def _day(n):
    return dt.datetime(2024, 3, n, tzinfo=dt.timezone.utc)


def _changes(spark, rows):
    """Rows of key, segment, action, sequence day and arrival day."""
    full = [(k, "n", "a", 1, "p", Decimal(1), s, "c", a, q and _day(q), _day(i)) for k, s, a, q, i in rows]
    return spark.createDataFrame(full, CUSTOMER_FEED_SCHEMA)


def _orders(spark, rows):
    """Rows of key, customer, price and arrival day."""
    full = [(k, c, "O", Decimal(p), None, None, None, 0, None, _day(i)) for k, c, p, i in rows]
    return to_union_shape(spark.createDataFrame(full, ORDER_FEED_SCHEMA))


def test_reported_segment_is_that_known_on_arrival(spark):
    feed = _changes(spark, [
        (1, "A", "I", 1, 1),
        (1, "B", "I", 5, 5),
        # An old change that arrives late, behind the order of day 5 and a newer change.
        (1, "C", "I", 3, 6),
        (2, "A", "I", 9, 9),
        (3, "A", "I", None, 1),
    ])
    orders = _orders(spark, [(10, 1, 1, 4), (11, 1, 2, 5), (12, 1, 4, 7), (13, 2, 8, 8), (14, 3, 16, 8), (None, None, 32, 8)])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in arrivals.segment_restatement(orders, feed).collect()}
    assert found == {
        ("A", "B"): (1, Decimal(1)),
        ("B", "B"): (2, Decimal(6)),
        (None, "A"): (1, Decimal(8)),
        (None, None): (1, Decimal(48)),
    }


def test_changes_turn_the_old_snapshot_into_the_new(spark):
    old = _changes(spark, [(1, "A", "I", 1, 1), (2, "A", "I", 1, 1), (3, None, "I", 1, 1), (4, None, "I", 1, 1)]).select(*CUSTOMER_COLUMNS)
    new = _changes(spark, [(1, "A", "I", 1, 1), (2, "a", "I", 1, 1), (4, None, "I", 1, 1), (5, "B", "I", 1, 1)]).select(*CUSTOMER_COLUMNS)
    changes = cdc.changes_between(old, new)
    assert sorted((r["c_custkey"], r["c_mktsegment"], r["_src_action"]) for r in changes.collect()) == [(2, "a", "I"), (3, None, "D"), (5, "B", "I")]
    before = old.selectExpr("*", "'I' as _src_action", "timestamp'2024-01-01' as _src_insert_dt")
    assert rows_of(cdc.customer_scd1(before.unionByName(changes)).select(*CUSTOMER_COLUMNS)) == rows_of(new)
    assert cdc.changes_between(new, new).count() == 0


def test_repeats_are_counted_after_the_first_row_of_the_first_load(spark):
    orders = _orders(spark, [(1, 1, 5, 1), (1, 1, 5, 1), (1, 1, 5, 2), (2, 1, 7, 2), (None, 1, 9, 2), (None, 1, 9, 2)])
    found = {r["_ingested_at"].day: tuple(r)[2:] for r in arrivals.repeats_by_load(orders).collect()}
    assert found == {1: (2, 1, Decimal(10), Decimal(5)), 2: (2, 1, Decimal(30), Decimal(5))}


def test_equally_busy_customers_share_their_rank(spark):
    feed = _changes(spark, [(1, "A", "I", 1, 1)] * 3 + [(2, "A", "I", 1, 1), (3, "A", None, 1, 1), (1, "A", "D", 1, 2), (4, "A", "I", None, 1)])
    found = {(r["load_date"].day, r["c_custkey"]): tuple(r)[2:] for r in arrivals.change_volume(feed).collect()}
    assert found == {(1, 1): (3, 5, 0.6, 0.6), (1, 2): (1, 5, 0.2, 1.0), (1, 3): (1, 5, 0.2, 1.0), (2, 1): (1, 1, 1.0, 1.0)}
