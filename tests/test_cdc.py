"""Dimensions from change feeds against a brute-force Python model.

Feeds are generated with hypothesis, covering NULL keys, NULL sequences,
ties at one sequence, deletes, truncates and unknown actions; the Spark result
must equal the model's, and incremental loading in any batching must equal a
single load.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from strata_etl.functions.schemas import CUSTOMER_FEED_SCHEMA
from strata_etl.operators import cdc
from strata_etl.streaming.cdc_state import DimensionState
from tests.conftest import rows_of

BASE = dt.datetime(2024, 3, 1)
IMAGE_COLS = ["c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment"]


def _nl(v):
    return (0,) if v is None else (1, v)


def _img_key(img):
    return tuple(_nl(v) for v in img)


def feed_row(key, hour, action, name=None, seg=None, bal=None, ingest=0):
    seq = None if hour is None else BASE + dt.timedelta(hours=hour)
    return (
        key, name, None, 1, None, None if bal is None else Decimal(bal), seg, None, action, seq,
        BASE + dt.timedelta(days=ingest),
    )


def image(r):
    return tuple(r[1:8])


def brute_scd1(rows):
    acc = [r for r in rows if r[9] is not None and not (r[0] is None and r[8] != "T")]
    truncs = [r[9] for r in acc if r[8] == "T"]
    mark = max(truncs) if truncs else None
    out = {}
    for key in {r[0] for r in acc if r[8] != "T"}:
        rs = [r for r in acc if r[0] == key and r[8] != "T"]
        top = max(r[9] for r in rs)
        at = [r for r in rs if r[9] == top]
        if any(r[8] == "D" for r in at) or (mark is not None and top <= mark):
            continue
        w = max(at, key=lambda r: _img_key(image(r) + (r[8],)))
        out[key] = image(w) + (w[8], w[9])
    return sorted(((k,) + v for k, v in out.items()), key=repr)


def brute_scd2(rows, deletes):
    acc = [r for r in rows if r[0] is not None and r[9] is not None]
    out = []
    for key in {r[0] for r in acc}:
        seqs = sorted({r[9] for r in acc if r[0] == key})
        for i, s in enumerate(seqs):
            at = [r for r in acc if r[0] == key and r[9] == s]
            end = seqs[i + 1] if i + 1 < len(seqs) else None
            if deletes:
                if any(r[8] == "D" for r in at):
                    continue
                w = max(at, key=lambda r: _img_key(image(r) + (r[8],)))
            else:
                w = max(at, key=lambda r: _img_key(image(r)))
            out.append((key,) + image(w) + (s, end))
    return sorted(out, key=repr)


def brute_upserts_only(rows):
    acc = [r for r in rows if r[0] is not None and r[9] is not None]
    out = []
    for key in {r[0] for r in acc}:
        rs = [r for r in acc if r[0] == key]
        top = max(r[9] for r in rs)
        w = max((r for r in rs if r[9] == top), key=lambda r: _img_key(image(r) + (r[8],)))
        out.append((key,) + image(w) + (w[8], w[9]))
    return sorted(out, key=repr)


change = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([0, 1, 2, 5, None]),
    st.sampled_from(["I", "D", "T", "U", None]),
    st.sampled_from(["x", "y", None]),
    st.sampled_from(["BUILDING", "building", " BUILDING", None]),
    st.sampled_from(["1.00", "-2.50", None]),
    st.integers(0, 3),
)


def _df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_FEED_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(st.lists(change, min_size=1, max_size=14))
def test_dimensions_equal_brute_force(spark, changes):
    rows = [feed_row(*c) for c in changes]
    feed = _df(spark, rows)
    assert rows_of(cdc.customer_scd1(feed)) == brute_scd1(rows)
    assert rows_of(cdc.customer_scd1_upserts_only(feed)) == brute_upserts_only(rows)
    assert rows_of(cdc.customer_scd2(feed)) == brute_scd2(rows, deletes=False)
    assert rows_of(cdc.customer_scd2_with_deletes(feed)) == brute_scd2(rows, deletes=True)
    current = [r for r in brute_scd2(rows, deletes=False) if r[-1] is None]
    assert rows_of(cdc.current_versions(feed)) == current


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(st.lists(change, min_size=2, max_size=12), st.integers(1, 3))
def test_incremental_state_equals_single_load(spark, changes, pieces):
    rows = [feed_row(*c) for c in changes]
    state = DimensionState(spark, tempfile.mkdtemp(prefix="dims-"), buckets=4)
    # reversed arrival order, split into several runs
    rev = list(reversed(rows))
    size = max(1, len(rev) // pieces)
    for version, start in enumerate(range(0, len(rev), size)):
        state.apply(_df(spark, rev[start:start + size]), version)
    assert rows_of(state.customer_scd1()) == brute_scd1(rows)
    assert rows_of(state.read("scd2")) == brute_scd2(rows, deletes=False)
    assert rows_of(state.read("scd2_deletes")) == brute_scd2(rows, deletes=True)
    assert rows_of(state.read("current")) == [r for r in brute_scd2(rows, deletes=False) if r[-1] is None]


def test_replayed_batch_changes_nothing(spark):
    rows = [feed_row(1, 0, "I", "a"), feed_row(1, 2, "I", "b"), feed_row(2, 1, "D", "c")]
    state = DimensionState(spark, tempfile.mkdtemp(prefix="dims-"), buckets=4)
    state.apply(_df(spark, rows[:2]), 0)
    state.apply(_df(spark, rows[2:]), 1)
    before = (rows_of(state.read("scd2")), rows_of(state.customer_scd1()))
    state.apply(_df(spark, rows[2:]), 1)
    assert (rows_of(state.read("scd2")), rows_of(state.customer_scd1())) == before


def test_customer_change_scenario(spark):
    """Seed, change, late change, delete, truncate and a NULL segment, one run each."""
    n = 10
    seed = [feed_row(k, 0, "I", f"c{k}", "AUTOMOBILE") for k in range(1, n + 1)]
    steps = [
        ([feed_row(6, 72, "I", "c6", "BUILDING")], n, n + 1),
        ([feed_row(6, 48, "I", "c6", "BUILDING")], n, n + 2),
        ([feed_row(6, 73, "D", "c6", "BUILDING")], n - 1, n + 3),
        ([feed_row(None, 74, "T", "c6", "BUILDING")], 0, n + 3),
        ([feed_row(9999, 75, "I", "c9999", None)], 1, n + 4),
    ]
    state = DimensionState(spark, tempfile.mkdtemp(prefix="dims-"), buckets=4)
    state.apply(_df(spark, seed), 0)
    assert state.customer_scd1().count() == n
    for version, (rows, scd1_rows, scd2_rows) in enumerate(steps, start=1):
        state.apply(_df(spark, rows), version)
        assert state.customer_scd1().count() == scd1_rows
        assert state.read("scd2").count() == scd2_rows
    history = state.read("scd2").where("c_custkey = 6").orderBy("__START_AT").collect()
    assert [r["__START_AT"].hour if r["__START_AT"].day == 1 else None for r in history][0] == 0
    ends = [r["__END_AT"] for r in history]
    assert ends[:-1] == [r["__START_AT"] for r in history[1:]] and ends[-1] is None


def test_rejected_changes_reasons(spark):
    rows = [
        feed_row(None, 1, "I"),
        feed_row(None, 1, None),
        feed_row(None, 1, "T"),
        feed_row(5, None, "I"),
        feed_row(None, None, "T"),
    ]
    out = rows_of(cdc.rejected_changes(_df(spark, rows)).select("reason"))
    assert out == sorted([("null_key",), ("null_key",), ("null_sequence",), ("null_sequence",)])


@pytest.mark.parametrize("deletes", [False, True])
def test_intervals_never_overlap(spark, deletes):
    rows = [feed_row(1, h, a, str(h)) for h, a in [(0, "I"), (3, "D"), (1, "I"), (2, "U"), (5, "I")]]
    fn = cdc.customer_scd2_with_deletes if deletes else cdc.customer_scd2
    hist = sorted(fn(_df(spark, rows)).collect(), key=lambda r: r["__START_AT"])
    for a, b in zip(hist, hist[1:]):
        assert a["__END_AT"] is not None and a["__END_AT"] <= b["__START_AT"]


def test_next_sequence_splits_a_hot_key(spark):
    """One key with most versions is cut into ranges; ends still chain exactly."""
    from strata_etl.operators.cdc import with_next_sequence

    seqs = {7: sorted({BASE + dt.timedelta(minutes=(3 * i * i) % 50000 + i) for i in range(3000)})}
    for k in range(1, 6):
        seqs[k] = [BASE + dt.timedelta(hours=k), BASE + dt.timedelta(days=1, hours=k)]
    rows = [(k, s) for k, ss in seqs.items() for s in ss]
    df = spark.createDataFrame(rows, "c_custkey long, seq timestamp")
    got = {(r[0], r[1]): r[2] for r in with_next_sequence(df, per_group=50).collect()}
    expected = {(k, a): b for k, ss in seqs.items() for a, b in zip(ss, ss[1:] + [None])}
    assert got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(st.lists(change, min_size=1, max_size=16))
def test_dimension_sizes_per_load_equal_rebuilds(spark, changes):
    from pyspark.sql import functions as F

    rows = [feed_row(*c) for c in changes]
    got = {
        r["L"]: tuple(r)[1:]
        for r in cdc.dimension_counts_by_load(_df(spark, rows), F.to_date("_ingested_at")).collect()
    }
    expected = {}
    for day in sorted({r[10].date() for r in rows}):
        seen = [r for r in rows if r[10].date() <= day]
        scd2 = brute_scd2(seen, deletes=False)
        dels = brute_scd2(seen, deletes=True)
        expected[day] = (
            len(brute_scd1(seen)),
            len(scd2),
            sum(1 for r in scd2 if r[-1] is None),
            len(dels),
            sum(1 for r in dels if r[-1] is None),
        )
    assert got == expected
