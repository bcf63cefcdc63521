"""A corpus cleaned for training in five stages, each stored before the next one reads it.

Documents without a recognizable language go; of near duplicates one stays;
documents that hold a benchmark passage go; secrets are cut out of the text; the
rest is encoded as tokenizer pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata_etl.llm import decontaminate, langid, neardup, pieces, secrets
from strata_etl.llm.chunks import prepare_session
from strata_etl.session import shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without a letter go.

    Without any labelled document no language is learned, and all documents stay.
    """
    prepare_session(spark)
    model = langid.fit(docs)
    if not model.languages:
        return docs
    found = langid.predict(spark, model, docs["text"])
    return docs.where(found["lang"] != langid.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    prepare_session(spark)
    surplus = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    prepare_session(spark)
    found = decontaminate.overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets removed from their texts and the length adapted."""
    prepare_session(spark)
    cleaned = docs.withColumn("text", secrets.redact(F.col("text"), secrets.secret_spans(F.col("text"))))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``ids``, the piece ids of their texts, instead of the texts; an older ``ids`` is replaced."""
    prepare_session(spark)
    return docs.withColumn("ids", pieces.encode(F.col("text"))).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", cut_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored in the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
