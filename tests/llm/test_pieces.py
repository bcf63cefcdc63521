import random
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as pb

from strata_etl.llm import pieces

# Made up for the test: odd spacing, scripts outside the vocabulary, long runs without a space.
TEXTS = [
    "Hello world, the tokenizer of the words.",
    "  two  spaces\tand\nlines \r\n",
    "ﬁ é ß 漢字 \U0001f600 \U00012345 end",
    "x" * 3000,
    "abcdefghij" * 500 + " tail",
    " ",
    "a",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(pieces.default_model_path()).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    """The library's own unigram tokenizer over the same pieces and scores."""
    spec = pb.ModelProto.FromString(model)
    kinds = pb.ModelProto.SentencePiece
    spec.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    for piece in spec.pieces:
        if piece.type == kinds.NORMAL and (piece.score > pieces.NEVER or len(piece.piece) == 1):
            score = pieces.rank_score(-piece.score)
            piece.score = round(score / pieces.SCORE_STEP) * pieces.SCORE_STEP
        elif piece.type == kinds.NORMAL:
            piece.type = kinds.UNUSED
            piece.score = 0
    return sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())


def ids_of(vocabulary, text):
    return [i for s in vocabulary.segments(text) for i in pieces.encode_segment(vocabulary, s)]


def test_ids_equal_the_library_and_decode_to_the_text(model, library):
    vocabulary = pieces.load(model)
    generator = random.Random(3)
    words = ["the", "retition", "ouen", "éaux", "ß", "ing", "漢", "  ", "\n", "token=9f", "𝔘", "an" * 30]
    texts = TEXTS + [" ".join(generator.choices(words, k=40)) for _ in range(200)]
    for text in texts:
        ids = ids_of(vocabulary, text)
        assert ids == library.encode(text), text[:60]
        assert pieces.decode_ids(vocabulary, ids) == text
        solved = b"".join(next(pieces.Solver(vocabulary, True).solve([text])))
        assert np.frombuffer(solved, np.int32).tolist() == ids
        assert [n for n, _ in next(pieces.Solver(vocabulary, False).solve([text]))] == [
            len(pieces.encode_segment(vocabulary, s)) for s in vocabulary.segments(text)
        ]
        counted = [pieces.count_segment(vocabulary, s) for s in vocabulary.segments(text)]
        assert sum(n for n, _ in counted) == len(ids)


def test_columns_handle_nulls_and_empty_texts(spark):
    rows = [(1, None), (2, ""), (3, "the end"), (3, "the end")]
    df = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", pieces.encode(F.col("text")).alias("ids"), pieces.count(F.col("text")).alias("count")
    )
    out = df.withColumn("back", pieces.decode(F.col("ids"))).orderBy("doc_id").collect()
    assert [r["back"] for r in out] == ["", "", "the end", "the end"]
    assert [r["count"]["n_pieces"] for r in out] == [len(r["ids"]) for r in out]
    assert df.limit(0).count() == 0


def test_decoding_in_spark_equals_the_texts(spark, model):
    vocabulary = pieces.load(model)
    rows = [(i, text, ids_of(vocabulary, text)) for i, text in enumerate(TEXTS)]
    rows += [(100, None, None), (101, pieces.decode_ids(vocabulary, [vocabulary.byte_ids[0xFF]]), [vocabulary.byte_ids[0xFF]])]
    found = spark.createDataFrame(rows, "i int, text string, ids array<int>").withColumn("back", pieces.decode(F.col("ids")))
    assert [r["back"] for r in found.orderBy("i").collect()] == [text for _, text, _ in rows]


def test_repeated_segments_are_held_once(model):
    vocabulary = pieces.load(model)
    texts = ["some words that every text repeats " * 30] * 1000
    solver = pieces.Solver(vocabulary, True)
    tracemalloc.start()
    try:
        first = next(solver.solve(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert b"".join(first) == np.array(ids_of(vocabulary, texts[0]), dtype=np.int32).tobytes()
    # A reference for each of the 180,000 words, not a string.
    assert peak < 4_000_000
