"""Event log reports on hand-written events (made up for the test)."""

import datetime as dt
import json

from strata_etl.operators import monitor
from tests.conftest import rows_of

T0 = dt.datetime(2024, 3, 1)


def _event(eid, pipeline, minutes, etype, update, details):
    origin = (pipeline, "p", update, None, None, None)
    return (eid, pipeline, T0 + dt.timedelta(minutes=minutes), etype, "INFO", "m", origin, details)


def _progress(rules):
    items = [{"name": n, "dataset": d, "passed_records": p, "failed_records": f} for n, d, p, f in rules]
    return json.dumps({"flow_progress": {"data_quality": {"expectations": items}}})


def _log(spark):
    big = 3_000_000_000
    rows = [
        _event("1", "A", 0, "create_update", "u1", "{}"),
        _event("2", "A", 1, "flow_progress", "u1", _progress([("r", "d", 5, 1)])),
        _event("3", "A", 10, "create_update", "u2", "{}"),
        _event("3b", "A", 10, "create_update", "u0", "{}"),
        _event("4", "A", 11, "flow_progress", "u2", _progress([("r", "d", big, 2)])),
        _event("5", "A", 12, "flow_progress", "u2", _progress([("r", "d", 1, 1), ("s", "d", 0, 4)])),
        _event("6", "A", 13, "flow_progress", "u2", json.dumps({"flow_progress": {"status": "RUNNING"}})),
        _event("7", "A", 14, "flow_progress", "u2", _progress([])),
        _event("8", "B", 3, "create_update", "v1", "{}"),
        _event("9", "B", 4, "flow_progress", "v9", _progress([("r", "d", 7, 7)])),
    ]
    return spark.createDataFrame(rows, monitor.EVENT_SCHEMA)


def test_latest_update_ties_to_greatest_id(spark):
    out = rows_of(monitor.latest_update(_log(spark)))
    assert out == [("A", "u2", T0 + dt.timedelta(minutes=10)), ("B", "v1", T0 + dt.timedelta(minutes=3))]


def test_quality_report_sums_latest_update_exactly(spark):
    out = rows_of(monitor.quality_report(_log(spark)))
    assert out == [("A", "d", "r", 3_000_000_001, 3), ("A", "d", "s", 0, 4)]


def test_quality_history_skips_updates_without_create_event(spark):
    out = rows_of(monitor.quality_history(_log(spark)).select("update_id", "expectation", "passing_records"))
    assert out == [("u1", "r", 5), ("u2", "r", 3_000_000_001), ("u2", "s", 0)]
