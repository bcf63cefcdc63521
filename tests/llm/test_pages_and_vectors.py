"""WARC archives as exact round trips, and top-k search against all products."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest

from strata_etl.llm import topk, warc


def test_archives_give_back_every_page(spark, scratch):
    rows = [(i, f"http://a.example/{i} ü", f"<p>größe {i % 7}\r\n\r\n</p>" * (i % 5)) for i in range(40)]
    rows += [(90, None, None), (91, "http://b.example", ""), (92, "x\r\ny", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as sha", "2 as n")
    warc.write_archives(pages, f"{scratch}/warc", records_per_file=9)
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    payloads = {i: (html or "").encode() for i, _, html in rows}
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        latest = max(k for k, p in payloads.items() if p == payload)
        assert found[i]["payload_bytes"] == len(payload)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("response", None) if i == latest else ("revisit", latest))
        assert found[i]["payload"] == (payload if i == latest else None)
    part = next(n for n in sorted(os.listdir(f"{scratch}/warc")) if n.startswith("part-"))
    with open(f"{scratch}/warc/{part}", "rb") as archive:
        assert gzip.decompress(archive.read()).startswith(b"WARC/1.1\r\n")


def test_damaged_records_are_refused():
    member = gzip.decompress(warc.record(1, "http://a.example", b"payload", None))
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(member.replace(b"payload\r", b"PAYLOAD\r"))
    with pytest.raises(ValueError, match="within a record"):
        list(warc.members(warc.record(1, None, b"payload", None)[:-9]))


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "RANGE_ROWS", 200)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    generator = random.Random(2)
    rows = [(i, [generator.choice([-1.0, -0.5, 0.0, 0.3, 1.0]) for _ in range(6)]) for i in range(700)]
    rows += [(800, None), (801, [0.1, None]), (802, [float("inf")] * 6), (803, [float("nan")] * 6), (850, []), (804, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as part")
    usable = {i: np.floor(np.array(list(v) + [0.0] * (6 - len(v)), dtype=np.float32).astype(float) * 256) for i, v in rows if i not in (800, 801, 802, 803)}
    expected = []
    for query in (i for i in usable if i % 50 == 0):
        scores = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:5]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert sorted(map(tuple, topk.top_k(vectors, "vec_id % 50 = 0").collect())) == sorted(expected)
    assert topk.top_k(vectors.limit(0), "true").count() == 0
    assert topk.top_k(vectors.where("vec_id = 50"), "true").count() == 0


def test_large_components_are_scored_exactly(spark):
    big = float(1 << 40)
    rows = [(0, [big, 1.0]), (1, [big, 2.0]), (2, [big, 3.0]), (3, [0.5, 200_000.0]), (4, [0.5, 300_000.0]), (4, [0.5, 300_000.0])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id in (0, 3)", k=3).collect()
    dot = lambda a, b: min(sum(int(x * 256) * int(y * 256) for x, y in zip(rows[a][1], rows[b][1])), 2**63 - 1)
    expected = []
    for query in (0, 3):
        best = sorted((-dot(query, i), i) for i in range(5) if i != query)[:3]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
