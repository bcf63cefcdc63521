import random

import numpy as np
import pytest

from strata_etl.llm import repeats
from strata_etl.llm.suffixes import packed_words, suffix_array


def expected(rows):
    """Brute force over all strings of the window's length."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in texts:
        for at in range(len(data) - repeats.WINDOW + 1):
            key = data[at : at + repeats.WINDOW]
            first[key] = min(first.get(key, i), i)
    out = []
    for i, data in texts:
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - repeats.WINDOW + 1):
            if first[data[at : at + repeats.WINDOW]] < i:
                gone[at : at + repeats.WINDOW] = True
        spans = sum(gone[k] and (k == 0 or not gone[k - 1]) for k in range(len(data)))
        out.append((i, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return sorted(out)


def made_up_documents(seed):
    generator = random.Random(seed)
    words = ["the", "of", "größe", "and", "eau", "x", "retition", "a\0b"]
    passages = [" ".join(generator.choices(words, k=generator.randint(8, 40))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [generator.choice(passages) for _ in range(generator.randint(0, 4))]
        parts += [" ".join(generator.choices(words, k=generator.randint(0, 30))) for _ in range(3)]
        generator.shuffle(parts)
        rows.append((i * 7 % 61, " ".join(parts)))
    rows += [(100, "ab" * 200), (101, "ab" * 150 + "c"), (102, None), (103, ""), (104, "ab" * 200), (105, "z" * 49)]
    return rows + [(106, "z" * 300), (107, "z" * 120 + "y" * 60), (108, "y" * 60)]


def test_suffixes_are_in_order():
    generator = np.random.default_rng(5)
    for letters in (2, 4, 250):
        data = generator.integers(0, letters, 3000).astype(np.uint8)
        data[500:900] = data[1500:1900]
        data[-1] = 255
        order = suffix_array(data, packed_words(data, 24), 24)
        assert sorted(order) == list(range(len(data)))
        text = data.tobytes()
        heads = [text[i : i + 24] for i in order if i + 24 <= len(text)]
        assert heads == sorted(heads)


@pytest.mark.parametrize("common_chunks", [0, 1000])
def test_removal_equals_brute_force(spark, monkeypatch, common_chunks):
    monkeypatch.setattr("strata_etl.llm.chunks.CHUNK_BYTES", 2000)
    rows = made_up_documents(common_chunks)
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as chunk", "'x' as kept")
    found = repeats.remove_repeats(documents, common_chunks).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == expected(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_of_a_long_text_do_not_depend_on_its_parts(monkeypatch):
    text = np.random.default_rng(3).integers(97, 123, 20_000).astype(np.uint8)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1_000)
    whole = repeats.find_runs([text])
    monkeypatch.setattr(repeats, "PART_WINDOWS", 3_000)
    parts = repeats.find_runs([text])
    anchor_of = lambda runs: np.repeat(runs.anchor, runs.windows)
    assert (anchor_of(whole) == anchor_of(parts)).all() and parts.windows.sum() == len(text) - repeats.WINDOW + 1
    monkeypatch.undo()
    assert repeats.PART_WINDOWS + repeats.WINDOW - 1 <= int(repeats._PLACE)
