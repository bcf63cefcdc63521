"""Landing CSV files: file selection, header matching, quoting and bad lines."""

import datetime as dt
from decimal import Decimal

from strata_etl.sources import landing
from tests.conftest import rows_of

T0 = dt.datetime(2024, 3, 1, 12, 0)
HEADER = "o_orderkey,o_custkey,o_orderstatus,o_totalprice,o_orderdate,o_orderpriority,o_clerk,o_shippriority,o_comment"


def _files(spark, files):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(hours=i), b) for i, (p, b) in enumerate(files)],
        "file_path string, arrived_at timestamp, body string",
    )


def test_reads_only_csv_names_and_maps_reordered_headers(spark):
    files = _files(
        spark,
        [
            ("in/a.csv", HEADER + "\r\n1,7,O,10.50,1995-10-11,1-URGENT,C1,0,plain\r\n"),
            ("in/b.csv", "o_comment, o_orderkey ,o_totalprice,o_source\n\"x, y\",2,3\n"),
            ("in/c.CSV", HEADER + "\n9,9,O,1.00,1995-01-01,p,c,0,z\n"),
            ("in/d.csv.tmp", HEADER + "\n9,9,O,1.00,1995-01-01,p,c,0,z\n"),
            ("in/manifest.txt", "a.csv\n"),
            ("in/e.csv", HEADER),
        ],
    )
    out = rows_of(landing.parse_order_files(files))
    assert out == sorted(
        [
            (1, 7, "O", Decimal("10.50"), dt.date(1995, 10, 11), "1-URGENT", "C1", 0, "plain", T0, "in/a.csv"),
            (2, None, None, Decimal("3.00"), None, None, None, None, "x, y", T0 + dt.timedelta(hours=1), "in/b.csv"),
        ],
        key=repr,
    )


def test_unparsable_values_become_null_and_are_reported(spark):
    lines = [
        "1,7,O,N/A,1995/10/11,p,c,0,a",
        "2,7,O,$1500.00,11-10-1995,p,c,x,b",
        '3,7,O,"1,234.56",1995-02-30,p,c,0,c',
        "4,7,O,12.345,1995-10-11,p,c,0,d,extra",
        "5,7,O,12.3",
        "",
        "6, 7,O,+12,1995-10-11,p,c,-1,",
    ]
    files = _files(spark, [("f.csv", HEADER + "\n" + "\n".join(lines))])
    parsed = {r["o_orderkey"]: r for r in landing.parse_order_files(files).collect()}
    assert parsed[1]["o_totalprice"] is None and parsed[1]["o_orderdate"] is None
    assert parsed[2]["o_shippriority"] is None
    assert parsed[3]["o_totalprice"] is None and parsed[3]["o_orderdate"] is None
    assert parsed[4]["o_totalprice"] is None and parsed[4]["o_comment"] == "d"
    assert parsed[5]["o_totalprice"] == Decimal("12.30") and parsed[5]["o_orderdate"] is None
    assert parsed[6]["o_custkey"] is None and parsed[6]["o_totalprice"] == Decimal("12.00")
    assert parsed[6]["o_shippriority"] == -1 and parsed[6]["o_comment"] is None
    bad = {r["line_number"]: r["problems"] for r in landing.bad_records(files).collect()}
    assert bad == {
        2: ["unparsable_value"],
        3: ["unparsable_value"],
        4: ["unparsable_value"],
        5: ["extra_fields", "unparsable_value"],
        6: ["missing_fields"],
        8: ["unparsable_value"],
    }


def test_header_drift_and_file_report(spark):
    files = _files(
        spark,
        [
            ("ok.csv", HEADER + "\n1,1,O,1,1995-01-01,p,c,0,x\n\n"),
            ("moved.csv", "o_custkey,o_orderkey" + HEADER[len("o_orderkey,o_custkey"):] + ",o_source\n"),
            ("notes.txt", "hello\n"),
        ],
    )
    drift = {r["file_path"]: r for r in landing.header_drift(files).collect()}
    assert set(drift) == {"moved.csv"}
    assert drift["moved.csv"]["extra_columns"] == ["o_source"]
    assert drift["moved.csv"]["missing_columns"] == []
    assert drift["moved.csv"]["reordered"] is True
    report = {r["file_path"]: (r["read"], r["data_lines"], r["header_ok"]) for r in landing.file_report(files).collect()}
    assert report == {"ok.csv": (True, 1, True), "moved.csv": (True, 0, False), "notes.txt": (False, 0, None)}


def test_folder_of_files_reads_like_the_landing_table(spark, scratch):
    """Files written to a folder, read by Spark's file source, parse like table rows."""
    import os

    bodies = {
        "2024/03/01/a.csv": HEADER + "\r\n1,7,O,10.50,1995-10-11,1-URGENT,C1,0,plain\r\n",
        "2024/03/02/b.csv": "o_comment,o_orderkey\n\"x, y\",2\n",
        "2024/03/02/notes.txt": "not an order file\n",
    }
    for rel, body in bodies.items():
        path = os.path.join(scratch, "landing", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(body)
    folder = os.path.join(scratch, "landing")
    files = landing.landing_files_from_folder(spark, folder)
    assert sorted(r["file_path"] for r in files.collect()) == sorted(bodies)
    from_folder = rows_of(landing.parse_order_files(files).drop("_ingested_at"))
    table = _files(spark, list(bodies.items()))
    from_table = rows_of(landing.parse_order_files(table).drop("_ingested_at"))
    assert from_folder == from_table and len(from_folder) == 2
    only_csv = landing.landing_files_from_folder(spark, folder, glob="*.csv")
    assert sorted(r["file_path"] for r in only_csv.collect()) == ["2024/03/01/a.csv", "2024/03/02/b.csv"]


def test_field_split_equals_python_csv(spark):
    """Field splitting against Python's csv reader on generated lines, quotes included."""
    import csv
    import io

    from hypothesis import HealthCheck, Phase, given, settings
    from hypothesis import strategies as st

    text = st.text(alphabet="ab 1,.-x\"", max_size=8)
    rows = st.lists(st.lists(text, min_size=1, max_size=6), min_size=1, max_size=8)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
    @given(rows)
    def check(table):
        lines = []
        for fields in table:
            out = io.StringIO()
            csv.writer(out, lineterminator="", quoting=csv.QUOTE_MINIMAL).writerow(fields)
            lines.append(out.getvalue())
        df = spark.createDataFrame([(line,) for line in lines], "raw_line string")
        got = [r[0] for r in df.select(landing.split_fields(df["raw_line"])).collect()]
        expected = [next(csv.reader([line])) if line else [""] for line in lines]
        assert got == expected

    check()


def test_a_field_of_many_quotes_is_read(spark):
    quotes = '""' * 100_000
    rows = landing.parse_order_files(_files(spark, [("a.csv", f'o_orderkey,o_comment\n1,"{quotes}"\n2,x\n')]))
    assert {r["o_orderkey"]: r["o_comment"] for r in rows.collect()} == {1: '"' * 100_000, 2: "x"}


def test_only_one_carriage_return_ends_a_line(spark):
    body = "o_comment,o_orderkey\r\na\r,1\r\r\nb\r\u2028,2\nc,3\r\n"
    rows = landing.parse_order_files(_files(spark, [("a.csv", body)])).select("o_comment", "o_orderkey").collect()
    assert {tuple(r) for r in rows} == {("a\r", None), ("b\r\u2028", 2), ("c", 3)}
