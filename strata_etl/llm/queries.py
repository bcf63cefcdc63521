"""Jobs over a folder of tables, each a function of ``(spark, folder)``.

They apply the operators of this package to whole tables and derive compact
columns (counts, digests) from their results.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata_etl.llm import (
    chat,
    clusters,
    decontaminate,
    langid,
    lm_score,
    neardup,
    pieces,
    repeats,
    runs,
    secrets,
    topk,
    warc,
)
from strata_etl.llm.chunks import prepare_session
from strata_etl.session import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """The fold of a row by the checksum of its key's text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings that an earlier one holds, as counts and a digest."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors, by integer inner product, of every vector whose id 50 divides."""
    return topk.top_k(_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by textual kind, a digest of those spans, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(secrets.span_list(F.col("found"), secrets.BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = documents.withColumn("ids", pieces.encode(F.col("text")))
    same = pieces.decode(F.col("ids")) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), same.alias("round_trip"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word substitutions allowed."""
    return decontaminate.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds in four."""
    documents = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = langid.fit(documents.where(~held_out))
    found = langid.predict(spark, model, F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 percent alike."""
    return neardup.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score and word-frequency baseline of every document; one fold in seven teaches nothing."""
    scored = lm_score.score_documents(spark, _table(spark, folder, "documents"), _fold("doc_id", 7) != 2)
    return scored.withColumn("is_training", ~F.col("is_training")).withColumnRenamed("is_training", "held_out")


def count_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokenizer pieces of every document and the score of its best segmentation."""
    counted = _table(spark, folder, "documents").select("doc_id", pieces.count(F.col("text")).alias("found"))
    return counted.select("doc_id", "found.n_pieces", "found.score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back from them."""
    archives = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def check_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and list what can be read back from the result, one row each."""
    return chat.digest_conversations(chat.format_conversations(turns))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector with 64 components among 16, after three rounds, with how tight clusters are."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    found = clusters.cluster_vectors(_table(spark, folder, "embeddings"), width=64, scale=64, k=16, rounds=3, first=order)
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in found.centroids]
    # The centroids are few, and so are the sums of their clusters.
    sums = {row["cluster"]: row["s"] for row in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.vectors.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([sums.get(n, 0) for n in range(len(digests))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def summarize_repetition(documents: DataFrame) -> DataFrame:
    """Stretches of repeating words in every document: their number, the longest, and digests of all and of the rest."""
    found = documents.select("doc_id", runs.repetition(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest, then the first, then that with the smallest period.
    key = lambda run: F.struct(-run["length"], run["start"], run["period"], run["length"])
    longest = F.array_min(F.transform("runs", key))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
