"""Exact top-k search by inner product, pruned block by block.

Vectors are dealt by id range into blocks. A block keeps its vectors (its
forward index) and, per dimension, the largest and smallest component. A query
visits blocks in the order of the score that these extremes allow, and stops
when no remaining block can reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 64
# Vectors that one task searches, and queries that are searched together.
RANGE_ROWS = 1 << 14
QUERY_ROWS = 1 << 9
# Sums of products below this are exact in floats.
EXACT = 1 << 53
_LONGS = np.iinfo(np.int64)


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``terms``: the components times 256, rounded down.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    # An infinite or undefined component times zero is undefined.
    usable = F.expr(
        "vec_id is not null and embedding is not null"
        " and forall(embedding, x -> x is not null and not isnan(double(x) * 0))"
    )
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(usable).select("vec_id", terms.alias("terms"))


def _matrix(terms: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows; shorter ones are filled with zeros."""
    width = max([width or 0, *map(len, terms)])
    out = np.zeros((len(terms), width), dtype=np.int64)
    for row, own in zip(out, terms):
        row[: len(own)] = own
    return out


def search_exactly(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """As :func:`search_range`, but of any size: in Python's integers and without pruning, a query at a time."""
    rows, found = rows.astype(object), []
    for number, query in enumerate(queries.astype(object)):
        scores = sorted((-score, i) for i, score in zip(ids.tolist(), rows @ query) if i != query_ids[number])[:k]
        found += [(number, i, min(max(-score, _LONGS.min), _LONGS.max)) for score, i in scores]
    return tuple(np.array(part, dtype=np.int64) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The best ``k`` rows of each query among ordinary rows and, apart, those whose products exceed floats."""
    limit = int((EXACT // max(1, rows.shape[1])) ** 0.5)
    large, asking = (((m >= limit) | (m <= -limit)).any(axis=1) for m in (rows, queries))
    parts = []
    for take, ask, method in ((~large, ~asking, search_range), (large, ~asking, search_exactly), (large | True, asking, search_exactly)):
        if take.any() and ask.any():
            query, found, score = method(ids[take], rows[take], query_ids[ask], queries[ask], k)
            parts.append((np.flatnonzero(ask)[query], found, score))
    return tuple(np.concatenate(part) for part in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3


def search_range(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The best ``k`` rows for each query, never the query's own id: (query index, id, score), unordered."""
    queries = queries.astype(float)
    order = np.argsort(ids, kind="stable")
    blocks = -(-len(ids) // BLOCK_ROWS)
    forward = np.zeros((blocks * BLOCK_ROWS, rows.shape[1]))
    forward[: len(ids)] = rows[order]
    names = np.full(blocks * BLOCK_ROWS, -1)
    names[: len(ids)] = ids[order]
    held = (np.arange(blocks * BLOCK_ROWS) < len(ids)).reshape(blocks, BLOCK_ROWS)
    forward, names = forward.reshape(blocks, BLOCK_ROWS, -1), names.reshape(blocks, BLOCK_ROWS)
    bounds = np.maximum(queries, 0) @ forward.max(axis=1).T + np.minimum(queries, 0) @ forward.min(axis=1).T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(blocks):
        block = visits[active, step]
        # A block whose bound equals the k-th score may hold an equal score with a smaller id.
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        if not len(active):
            break
        score = np.matmul(forward[block], queries[active][:, :, None])[:, :, 0]
        score[~held[block] | (names[block] == query_ids[active][:, None])] = -np.inf
        merged = np.hstack([best[active], score])
        merged_ids = np.hstack([best_ids[active], names[block]])
        keep = np.lexsort((merged_ids, -merged), axis=1)[:, :k]
        best[active] = np.take_along_axis(merged, keep, axis=1)
        best_ids[active] = np.take_along_axis(merged_ids, keep, axis=1)
    query, slot = np.nonzero(best > -np.inf)
    return query, best_ids[query, slot], best[query, slot].astype(np.int64)


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest integer inner products.

    ``is_query`` is an SQL condition on ``vec_id`` that names the queries; all
    other rows are candidates for each. Ties go to the smaller id. A vector with
    fewer components counts as ending in zeros. Equal rows count once; different
    vectors of one id are separate candidates, and as queries share one ranking.
    Scores are exact; one that exceeds a long becomes the greatest (or least) long.
    """
    rows = scaled(vectors)
    n_ranges = max(1, -(-rows.count() // RANGE_ROWS))
    n_groups = max(1, -(-rows.where(is_query).count() // QUERY_ROWS))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64((F.col("vec_id") / BLOCK_ROWS).cast("long")), F.lit(n_ranges)))
    # Queries meet each range of candidates in blocks of rows, packed before they are sent.
    packed = (
        rows.where(is_query)
        .groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).alias("batch"))
        .agg(F.collect_set(F.struct("vec_id", "terms")).alias("queries"))
        .select("queries", F.explode(F.expr(f"sequence(0L, {n_ranges - 1}L)")).alias("part"))
    )

    def meet(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if candidates["vec_id"].duplicated().any():
            candidates = candidates[~candidates.assign(terms=candidates["terms"].map(tuple)).duplicated(["vec_id", "terms"])]
        if len(candidates):
            for batch in queries["queries"]:
                own = _matrix(pd.Series([q["terms"] for q in batch]))
                stored = _matrix(candidates["terms"], own.shape[1])
                own = np.pad(own, ((0, 0), (0, stored.shape[1] - own.shape[1])))
                names = np.array([q["vec_id"] for q in batch], dtype=np.int64)
                query, ids, score = search(candidates["vec_id"].to_numpy(), stored, names, own, k)
                found.append(pd.DataFrame({"query_id": names[query], "vec_id": ids, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    local = (
        dealt.groupBy("part")
        .cogroup(packed.groupBy("part"))
        .applyInPandas(meet, "query_id long, vec_id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        local.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
