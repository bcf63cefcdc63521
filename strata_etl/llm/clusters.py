"""Exact k-means over integer vectors with Shallot search.

A vector remembers its nearest and second-nearest centroid, an upper bound for
its distance to the first and a lower bound for the distances to all others.
Centroids that moved loosen the bounds; while they stay apart, the vector keeps
its centroid without a comparison. Otherwise the search starts from the closer
of the two and visits the other centroids by their distance from it, inside a
ball that shrinks with every nearer one found. Bounds are floats with some
slack; centroids inside them are compared by their squared distance in integers,
so ties go to the smaller number.

Each round reads the vectors with their bounds from the table that the round
before wrote, so a lost executor costs its own tasks only. The centroids alone
pass through the driver: their number is a parameter.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata_etl.session import shared_folder

# Relative error that the bounds allow for.
SLACK = 1e-9
# Integers up to this size have squared distances, over 64 components, that fit a long.
PLAIN = 1 << 27
_LONGEST = np.iinfo(np.int64).max

STATE = "vec_id long, terms array<long>, cluster int, second int, upper double, lower double"


@dataclass
class Clustering:
    """``vectors`` has ``vec_id``, ``cluster`` and ``distance`` (squared); ``centroids`` are in order of their number."""

    vectors: DataFrame
    centroids: list[list[int]]


def _integers(values) -> np.ndarray:
    """The values as longs, or as Python's integers where squares could overflow."""
    out = np.array(values, dtype=np.int64)
    return out if not out.size or (out.min() > -PLAIN and out.max() < PLAIN) else out.astype(object)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return (gap * gap).sum(axis=-1)


def _root(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float))


class Shallot:
    """Assigns vectors to the nearest of some centroids; ``before`` are those that the bounds refer to."""

    def __init__(self, centroids: list[list[int]], before: list[list[int]] | None = None):
        self.centroids = _integers(centroids)
        self.moved = _root(_squared(self.centroids, _integers(before))) if before else np.zeros(len(centroids))
        self.apart = _root(_squared(self.centroids[:, None], self.centroids[None]))
        self.near = np.argsort(self.apart, axis=1, kind="stable")
        # The farthest that any centroid but this one moved.
        most = np.argsort(self.moved)[::-1]
        self.others_moved = np.full(len(centroids), self.moved[most[0]])
        if len(centroids) > 1:
            self.others_moved[most[0]] = self.moved[most[1]]

    def assign(self, rows, cluster, second, upper, lower):
        """Nearest and second-nearest centroid of every row, and the new bounds."""
        upper = upper + self.moved[cluster] * (1 + SLACK)
        lower = lower - self.others_moved[cluster] * (1 + SLACK)
        # Where the bounds stay apart, no other centroid is as near.
        close = np.flatnonzero(upper >= lower)
        distance = _squared(rows[close], self.centroids[cluster[close]])
        upper[close] = _root(distance) * (1 + SLACK)
        still = upper[close] >= lower[close]
        search, distance = close[still], distance[still]
        if len(search):
            found = self._search(rows[search], cluster[search], second[search], distance)
            cluster[search], second[search], distance, runner_up = found
            upper[search], lower[search] = _root(distance) * (1 + SLACK), runner_up * (1 - SLACK)
        return cluster, second, upper, lower

    def _search(self, rows, first, second, first_distance):
        second_distance = _squared(rows, self.centroids[second])
        if len(self.centroids) == 1:
            return first, second, first_distance, np.full(len(rows), np.inf)
        first, second, first_distance, second_distance = _in_order(first, second, first_distance, second_distance)
        start, reach, known = first.copy(), _root(first_distance), second.copy()
        active = np.arange(len(rows))
        for step in range(len(self.centroids)):
            other = self.near[start[active], step]
            ball = (reach[active] + _root(second_distance[active])) * (1 + SLACK)
            inside = self.apart[start[active], other] <= ball
            active, other = active[inside], other[inside]
            if not len(active):
                break
            fresh = (other != start[active]) & (other != known[active])
            at, other = active[fresh], other[fresh]
            distance = _squared(rows[at], self.centroids[other])
            nearer, number, nearer_distance, number_distance = _in_order(second[at], other, second_distance[at], distance)
            best, runner_up, best_distance, runner_up_distance = _in_order(
                first[at], nearer, first_distance[at], nearer_distance
            )
            first[at], second[at], first_distance[at], second_distance[at] = best, runner_up, best_distance, runner_up_distance
        return first, second, first_distance, _root(second_distance)


def _in_order(a, b, a_distance, b_distance):
    """Two centroids per row, the nearer (on a tie the smaller number) first."""
    swap = (b_distance < a_distance) | ((b_distance == a_distance) & (b < a))
    return np.where(swap, b, a), np.where(swap, a, b), np.where(swap, b_distance, a_distance), np.where(swap, a_distance, b_distance)


def _assigned(vectors: DataFrame, centroids: list[list[int]], before: list[list[int]] | None) -> DataFrame:
    """The vectors with their new centroids and bounds."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Shallot(centroids, before)
        for batch in batches:
            if not len(batch):
                continue
            state = [batch[c].to_numpy().copy() for c in ("cluster", "second", "upper", "lower")]
            cluster, second, upper, lower = search.assign(_integers(np.stack(batch["terms"])), *state)
            yield batch.assign(cluster=cluster, second=second, upper=upper, lower=lower)

    return vectors.mapInPandas(assign, STATE)


def _measured(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``vec_id``, ``cluster`` and the squared distance to its centroid."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = _integers(centroids)
        for batch in batches:
            if len(batch):
                distance = _squared(_integers(np.stack(batch["terms"])), places[batch["cluster"]])
                yield batch[["vec_id", "cluster"]].assign(distance=np.minimum(distance, _LONGEST).astype(np.int64))

    return vectors.mapInPandas(measure, "vec_id long, cluster int, distance long")


def _moved_centroids(assigned: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid becomes the mean of its vectors, rounded down; one without vectors stays."""
    width = range(len(centroids[0]))
    # Sums of longs over any number of vectors fit this decimal.
    sums = [F.sum(F.col("terms")[i].cast("decimal(20,0)")).alias(f"sum_{i}") for i in width]
    out = list(centroids)
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        out[row["cluster"]] = [int(row[f"sum_{i}"]) // row["n"] for i in width]
    return out


def cluster_vectors(
    vectors: DataFrame, width: int, scale: int, k: int, rounds: int, first: Column
) -> Clustering:
    """Cluster the ``embedding`` of every row with a ``vec_id`` into ``k`` groups.

    Components are multiplied by ``scale`` and rounded down. Vectors of another
    width than ``width``, null ones and those with a null or non-finite component
    are left out. The ``k`` vectors with the smallest value of ``first`` (ties by
    their components) are the first centroids; with fewer vectors there are fewer
    centroids. After ``rounds`` rounds, in each of which all vectors are assigned and
    the centroids moved, all vectors are assigned once more. Repeated ids are
    separate vectors. A component that exceeds a long counts as the greatest long,
    as does such a distance.
    """
    spark = vectors.sparkSession
    # An infinite or undefined component times zero is undefined.
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double") * 0)
    )
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    scaled = vectors.where(usable).select(F.col("vec_id").cast("long"), terms.alias("terms"), first.alias("first"))
    centroids = [row["terms"] for row in scaled.orderBy("first", "terms").limit(k).collect()]
    # Bounds that exclude nothing make the first round search for every vector.
    state = scaled.selectExpr(
        "vec_id", "terms", "0 as cluster", f"{min(1, len(centroids) - 1)} as second",
        "double('inf') as upper", "double('-inf') as lower",
    )
    if not centroids:
        return Clustering(state.selectExpr("vec_id", "cluster", "0L as distance"), [])
    folder, before = f"{shared_folder(spark)}/clusters-{uuid.uuid4().hex}", None
    for number in range(rounds + 1):
        _assigned(state, centroids, before).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        if number < rounds:
            before, centroids = centroids, _moved_centroids(state, centroids)
    return Clustering(_measured(state, centroids), centroids)
