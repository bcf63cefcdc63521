"""Documents dealt into chunks of bounded text, the unit in which tasks exchange statistics.

Asking for corpus-wide counts of every word or passage of a document would send
a row for each. Instead a chunk of documents asks once for all it holds, in one
packed message per bucket of keys, and gets one message back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 23
# Rows and bytes that a Python worker holds at once. Whole documents are long, the
# usual 10,000 of them fill a worker's memory, and numpy needs many times a text's size.
BATCH_ROWS = 2_000
BATCH_BYTES = 1 << 21


def prepare_session(spark: SparkSession) -> None:
    """Set, for the rest of the session, what jobs of many steps over long texts need.

    Python workers get documents in small batches, and shuffle files go as soon
    as the step that wrote them has ended; later steps read its checkpoint.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def in_chunks(documents: DataFrame) -> tuple[DataFrame, int]:
    """``chunk``, ``doc_id`` and ``text`` (never null), and the number of chunks.

    The number follows the total length of the texts; a document never leaves
    its chunk.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_chunks = max(1, -(-size // CHUNK_BYTES))
    return rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)).alias("chunk"), "doc_id", "text"), n_chunks


def by_bucket(buckets: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the indices of its entries in their order."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    return [(int(buckets[part[0]]), part) for part in np.split(order, cuts) if len(part)]
