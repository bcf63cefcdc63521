"""Near-duplicate documents: similarity sketches, banding and exact verification.

A sketch has ``COORDINATES`` bins. In each round every shingle is hashed into
one bin, which keeps the smallest value it sees; later rounds only fill bins that
are still empty, and after ``COORDINATES`` rounds every shingle is offered to
one bin per round, so that all bins end up filled however small the set is.
Equal coordinates occur with the probability of the sets' Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata_etl.llm.components import connected_components
from strata_etl.llm.words import mix, shingle_set, word_hashes

COORDINATES = 128
# Four coordinates a band: of pairs at similarity 0.8, one in twenty million shares no band.
BAND_ROWS = 4
BANDS = COORDINATES // BAND_ROWS
# Different pivots that are dealt to bands besides the most central member.
PIVOTS = 4
SLICE_ROWS = 500
# Parts of the hash space in which shared shingles are counted, to rule out pairs.
PARTS = 64


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values per non-empty set."""
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    out = np.full((len(sets), COORDINATES), np.iinfo(np.uint64).max)
    for step in range(2 * COORDINATES):
        value = mix(items + np.uint64((step + 1) * 0xD1342543DE82EF95 % 2**64))
        place = value % np.uint64(COORDINATES) if step < COORDINATES else np.uint64(step - COORDINATES)
        # Values of earlier rounds are smaller than those of later ones.
        value = (value >> np.uint64(9)) | (np.uint64(step) << np.uint64(55))
        np.minimum.at(out.reshape(-1), owner * COORDINATES + place.astype(np.int64), value)
        open_sets = (out == np.iinfo(np.uint64).max).any(axis=1)
        if not open_sets.any():
            break
        going = open_sets[owner]
        items, owner = items[going], owner[going]
    return out


def _band_keys(rows: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(rows), axis=0)
    for part in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, part::BAND_ROWS])
    return keys.view(np.int64)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the shingle set, and its band keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.iloc[at : at + SLICE_ROWS]
                sets = [shingle_set(w, words) for w in word_hashes(part["text"].tolist())]
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if filled:
                    for i, own in zip(filled, _band_keys(sketch([sets[i] for i in filled]))):
                        keys[i] = own
                prints = [[int(np.bitwise_xor.reduce(s)), int(s.sum())] if len(s) else [0, 0] for s in sets]
                prints = np.array(prints, dtype=np.uint64).view(np.int64)
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "print_a": prints[:, 0],
                        "print_b": prints[:, 1],
                        "bands": keys,
                    }
                )

    schema = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"
    return documents.select("doc_id", "text").mapInPandas(run, schema)


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.iloc[at : at + SLICE_ROWS]
                sets = [shingle_set(w, words).view(np.int64) for w in word_hashes(part["text"].tolist())]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "shingles": sets})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are at least so similar."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b")
    return both.where(common * 100 >= percent * (total - common)).select("a", "b")


def _shared_counts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``node``, ``parts`` and ``m``: how many of its shingles another member has too, by part of the hashes and in all."""
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    own = sets.join(nodes, "doc_id", "left_semi")
    single = own.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    single = single.agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    part = F.pmod("shingle", F.lit(PARTS))
    alone = single.groupBy("doc_id").agg(F.array(*(F.count_if(part == i) for i in range(PARTS))).alias("alone"))
    held = F.array(*(F.expr(f"size(filter(shingles, x -> pmod(x, {PARTS}) = {i}))") for i in range(PARTS)))
    parts = F.when(F.col("alone").isNull(), held).otherwise(
        F.zip_with(held, "alone", lambda x, y: (x - y).cast("int"))
    )
    counted = own.join(alone, "doc_id", "left").select(F.col("doc_id").alias("node"), parts.alias("parts"))
    return counted.withColumn("m", F.aggregate("parts", F.lit(0), lambda x, y: x + y))


def _comparable(rest: DataFrame, percent: int) -> DataFrame:
    """Members of bands, without those that share too little to be linked with even the smallest set of their band.

    ``low`` is the smallest component of the band.
    """
    rest = rest.checkpoint()
    least = rest.groupBy("key").agg(F.min("n_shingles").alias("least"))
    other = F.greatest("least", "m")
    able = rest.join(least, "key").where(F.col("m") * 100 >= percent * (F.col("n_shingles") + other - F.col("m")))
    able = able.drop("least").checkpoint()
    mixed = able.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return able.join(mixed.where("low < high").select("key", "low"), "key").checkpoint()


def _met(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of columns node, n_shingles, node_b, n_shingles_b whose sizes allow a link."""
    sizes = f"node <> node_b and least(n_shingles, n_shingles_b) * 100 >= {percent} * greatest(n_shingles, n_shingles_b)"
    return pairs.where(sizes).select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def _pivot_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every member of a band with its most central member and with one of a few others."""
    pivot = F.struct(F.col("node").alias("node_b"), F.col("n_shingles").alias("n_shingles_b"))
    chosen = members.groupBy("key").agg(
        F.array(
            F.min_by(pivot, F.struct(-F.col("central"), "node")),
            F.min_by(pivot, F.xxhash64("node", F.col("band") % PIVOTS)),
        ).alias("pivots")
    )
    return _met(members.join(chosen, "key").select("node", "n_shingles", F.inline("pivots")), percent)


def _remaining_pairs(members: DataFrame, labels: DataFrame, sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Members of a band that are in different components and may have enough in common."""
    placed = members.join(labels, "node").select("key", "node", "component", "n_shingles")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = placed.join(mixed.where("low < high").select("key"), "key").checkpoint()
    rest = _comparable(rest.join(_shared_counts(rest, sets), "node"), percent)
    rest = rest.join(classes.select("node", "bands"), "node")
    columns = ["key", "node", "component", "n_shingles", "parts", "m", "bands"]
    # One large component is mostly what a band's other members are left to meet; it need not meet itself.
    others = rest.where("component > low").select(columns)
    both = rest.select(columns).join(others.toDF("key", *(f"{c}_b" for c in columns[1:])), "key")
    # Two sets have no more in common than each shares with any others, part by part.
    enough = lambda common: common * 100 >= percent * (F.col("n_shingles") + F.col("n_shingles_b") - common)
    by_part = F.aggregate(F.zip_with("parts", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    different = (F.col("component") < F.col("component_b")) & enough(F.least("m", "m_b"))
    # A pair meets in every band that it shares; the first one reports it.
    first = F.array_intersect("bands", "bands_b")[0] == F.col("key")
    once = different & F.when(different, first)
    return _met(both.where(once & F.when(once, enough(by_part))), percent)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` in a hundred; the component is the
    smallest id that a document reaches over links, and that document is kept. A
    text with fewer words is one shingle. A null text, or one without words, has
    no shingle and no link.

    Documents with equal sets are merged first and compared once. In a band,
    members meet two pivots rather than each other: the member that shares most
    bands with others, and one of a few dealt by hash. Only members that stay in
    different components, and have enough in common with any others, are then
    compared pair by pair, so no link is lost.
    """
    known = sketches(documents, words).checkpoint()
    filled = known.where("n_shingles > 0")
    classes = filled.groupBy("print_a", "print_b", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")
    )
    keyed = classes.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    found = keyed.join(shared, "key").checkpoint()
    # An original shares more bands with its edited copies than they do with each other.
    central = found.groupBy("node").agg(F.sum("n").alias("central"))
    members = found.drop("n").join(central, "node").checkpoint()
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    sets = shingle_sets(documents.select("doc_id", "text").join(nodes, "doc_id", "left_semi"), words).checkpoint()

    links = _verified(_pivot_pairs(members, percent), sets, percent)
    joined = connected_components(links).withColumnRenamed("node", "doc_id")
    labels = nodes.join(joined, "doc_id", "left").select(
        F.col("doc_id").alias("node"), F.coalesce("component", "doc_id").alias("component")
    ).checkpoint()
    links = _verified(_remaining_pairs(members, labels, sets, classes, percent), sets, percent)
    ends = links.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b").select("from", "to")
    merged = connected_components(ends).toDF("component", "joined")
    labels = labels.join(merged, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))

    named = classes.select("print_a", "print_b", "n_shingles", "node").join(labels, "node", "left")
    named = named.select("print_a", "print_b", "n_shingles", F.coalesce("component", "node").alias("found"))
    joined = known.drop("bands").join(named, ["print_a", "print_b", "n_shingles"], "left")
    component = F.coalesce("found", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
