"""Benchmark decontamination with spaced seeds, in DataFrame functions only.

A seed is a mask over a run of words; the words at its ignored positions may
differ, so a passage with substituted words still shares seeds with its source.
Hits name an alignment of a document with a benchmark item, which is then
compared word by word.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Aligned words that are compared, and how many in a hundred must be equal.
OVERLAP = 13
PERCENT = 80
# Offsets of the words that a seed looks at, by the fewest words of an item they
# are for. However the allowed substitutions lie, one seed fits between them somewhere.
SEEDS = {
    13: ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7)),
    10: ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7), (0, 1, 2, 3, 4)),
    8: ((0, 1, 2, 3),),
    5: ((0, 1, 2), (0, 1, 3)),
}
# A seed table of at most this many rows (16 bytes each) is broadcast.
BROADCAST_ROWS = 2_000_000


def word_array(text: Column) -> Column:
    """Hashes of the lower-case words of a text; empty for a null text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed_hashes(mask: tuple[int, ...]) -> Column:
    """The hashes of one seed at every position of the array ``words``; null if it fits nowhere."""
    last = F.size("words") - mask[-1]
    bits = sum(1 << offset for offset in mask)

    def at(position: Column) -> Column:
        return F.xxhash64(F.lit(bits), *(F.try_element_at("words", position + offset) for offset in mask))

    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), at))


def _seeds(table: DataFrame, key: str, fewest: list[int]) -> DataFrame:
    """A row for each seed of some item lengths at each position of ``words``: ``position`` and ``hash``."""
    masks = dict.fromkeys(mask for words in fewest for mask in SEEDS[words])
    rows = table.select(key, F.size("words").alias("length"), F.explode(F.array(*map(_seed_hashes, masks))).alias("hashes"))
    return rows.select(key, "length", F.posexplode("hashes").alias("position", "hash"))


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_equal`` and ``n_compared`` of each document that holds part of an item.

    A part is ``OVERLAP`` aligned words (the whole item, if shorter) of which
    ``PERCENT`` in a hundred are equal. ``n_equal`` and ``n_compared`` count the
    words of the best alignment of document and item. Items of fewer than five
    words say too little to name a source; they and null texts match nothing.
    """
    texts = documents.select("doc_id", "text")
    items = benchmark.select("item_id", word_array(F.col("text")).alias("words"))
    fewest = F.coalesce(*(F.when(F.size("words") >= n, n) for n in SEEDS))
    # At most one row for each length that has seeds of its own.
    lengths = [r[0] for r in items.select(fewest.alias("fewest")).where("fewest is not null").distinct().collect()]
    seeds = [_seeds(items.where(fewest == n), "item_id", [n]) for n in lengths or SEEDS]
    item_seeds = functools.reduce(DataFrame.unionByName, seeds).select(
        "item_id", "length", F.col("position").alias("item_position"), "hash"
    )
    if item_seeds.count() <= BROADCAST_ROWS:
        item_seeds = F.broadcast(item_seeds)
    hits = (
        _seeds(texts.select("doc_id", word_array(F.col("text")).alias("words")), "doc_id", lengths or list(SEEDS))
        .drop("length")
        .join(item_seeds, "hash")
        .select("doc_id", "item_id", "length", (F.col("position") - F.col("item_position")).alias("shift"))
        .distinct()
        .checkpoint()
        # Shuffled once more, they show their size, and Spark can spare the texts a shuffle for the join.
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "length", "shift")).alias("hits"))
    )
    # Only documents with a hit are read again. Their words are split once, and each hit keeps those beside its item.
    split = hits.join(texts, "doc_id").select("doc_id", "hits", F.explode(F.array(word_array(F.col("text")))).alias("text_words"))
    beside = lambda hit: F.struct(
        hit["item_id"].alias("item_id"),
        hit["shift"].alias("shift"),
        F.slice("text_words", F.greatest(hit["shift"], F.lit(0)) + 1, hit["length"]).alias("own"),
    )
    aligned = split.select("doc_id", F.inline(F.transform("hits", beside))).join(items, "item_id")
    # Words of the item that stand before the document's first.
    before = F.greatest(-F.col("shift"), F.lit(0))
    equal = F.transform(
        "words",
        lambda w, i: F.when(
            (i >= before) & (F.try_element_at("own", F.greatest(i - before, F.lit(0)) + 1) == w), 1
        ).otherwise(0),
    )
    width = F.least(F.size("words"), F.lit(OVERLAP))
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(1), F.size("words") - width + 1),
            lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda x, y: x + y),
        )
    )
    return (
        aligned.withColumn("equal", equal)
        .where(best * 100 >= width * PERCENT)
        .select(
            "doc_id",
            "item_id",
            F.aggregate("equal", F.lit(0), lambda x, y: x + y).cast("long").alias("n_equal"),
            F.size("words").cast("long").alias("n_compared"),
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_equal").alias("n_equal"), F.first("n_compared").alias("n_compared"))
    )
