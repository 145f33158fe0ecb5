"""Whitening, quality ranking and phrases on small made-up rows, against plain versions."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import collocations, ranking, whitening
from tests.llm import brute


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [1, 1, 1, 1], [3, 3, 0, 0, 0], [1e8, 1, 1e-6, 0], [2], [7, -7, 7, -7], list(range(40, 0, -1))])
def test_components_of_known_matrices(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = whitening.components(matrix)
    scale = max(map(abs, values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale * size)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13 * size)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * scale * size)


def test_whitening_without_any_spread(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert [(r.n, int(r.deviation), r.whitened) for r in whitening.whiten(table).collect()] == [(1, 0, [])] * 5
    assert whitening.whiten(table.limit(0)).count() == 0


def test_exact_deviation_beyond_64_bits():
    centre = whitening.Centre(10**10, (10**16 + 7, 3 * 10**10))
    point = np.array([[1_000_900, 50]], np.int64)
    expected = (10**10 * 1_000_900 - 10**16 - 7) ** 2 + (10**10 * 47) ** 2
    assert int(centre.deviations(point)[0].as_py()) == expected > 2**63


def made_up_phrases() -> list[tuple]:
    """Invented texts with fixed phrases, breaks, copies and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "ß", "New", "york", "CITY", "the"]
    texts = []
    for _ in range(150):
        said = rng.choices(words, k=rng.randint(1, 80))
        for _ in range(4):
            said.insert(rng.randrange(len(said) + 1), rng.choice(["New York city", "of the", "a\tb", "x. y", "tick tick tick"]))
        texts.append(rng.choice([" ", " ", ", ", "\n"]).join(said))
    texts += [texts[0]] * 30 + [None, "", " ", "...", "the", "of the " * 3000]
    return [(i, t, rng.choice(["en", "fr", None]), "p") for i, t in enumerate(texts)]


@pytest.mark.parametrize("most_words,field_bits", [(3, 1 << 26), (4, 1 << 7)])
def test_frequent_phrases(spark, most_words, field_bits):
    rows = made_up_phrases()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(3)
    found = {(r.lang, r.phrase): r.a for r in collocations.frequent_phrases(docs, most_words, 10, field_bits).collect()}
    expected = brute.phrases([(t, lang) for _, t, lang, _ in rows], most_words)
    assert found == {k: v for k, v in expected.items() if v >= 10 or k[1] == ""}


def test_each_word_of_a_batch_is_hashed_once():
    asked = []

    class Asked(collocations._Hashes):
        def of(self, words):
            asked.extend(words)
            return super().of(words)

    chunks = [b"of the of the \xff \xff", b"the end of the \xff \xff"]
    batch = pa.RecordBatch.from_arrays([pa.array(chunks, pa.binary()), pa.array([1, 2])], names=["chunk", "times"])
    places = collocations._Places.of(batch, 2, Asked())
    assert sorted(asked) == [b"end", b"of", b"the", b"\xff"]
    assert places.spelled(np.array([0, 2, 7]), 2).to_pylist() == ["of the", "of the", "end of"]


def test_collocations(spark):
    rows = made_up_phrases()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(3)
    for top in (2000, 7):
        found = [tuple(r) for r in collocations.collocations(docs, top=top).orderBy("lang", "rank").collect()]
        assert found == brute.collocations([(t, lang) for _, t, lang, _ in rows], 3, 10, 50, top)
    assert any(r[2] == "new york city" for r in found)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_ranking_learns_and_holds_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    found = {r.doc_id: r for r in ranking.rank_quality(docs, labels).collect()}
    assert len(found) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in found.items())
    held = [(found[r.doc_id], r.quality) for r in labels.collect() if found[r.doc_id].held_out]
    assert len(held) > 50 and sum(r.predicted == q for r, q in held) >= 0.95 * len(held)

    # Turning the held-out labels round must not change any score.
    turned = labels.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert {r.doc_id: r.score for r in ranking.rank_quality(docs, turned).collect()} == {i: r.score for i, r in found.items()}


def test_ranking_learns_from_every_labelled_row(spark):
    rng = np.random.default_rng(8)
    good = np.arange(300) % 3 > 0
    rows = np.zeros((300, ranking.FEATURES))
    rows[:, :3] = rng.standard_normal((300, 3)) + good[:, None] * [1.0, 0.5, 0.0]
    rows = rows.astype(np.float32).astype(float)
    table = spark.createDataFrame([(int(g), r.tolist()) for g, r in zip(good, rows, strict=True)], "quality int, features array<float>")
    model = ranking.fit_ranking(table.repartition(5), threshold=0.3)

    # The loss over every single pair of a good and a bad row is flat at the model's weights.
    scale = rows[:, :3].std(axis=0)
    gaps = ((rows[good][:, None, :3] - rows[~good][None, :, :3]) / scale).reshape(-1, 3)
    weights = model.weights[:3] * scale
    slope = 1e-3 * weights - (gaps / (1 + np.exp(gaps @ weights))[:, None]).mean(axis=0)
    assert np.abs(slope).max() < 1e-3 and not model.weights[3:].any()
    assert abs((model.score(rows) >= 0.3).sum() - good.sum()) <= 1


def test_ranking_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 0), (None, "a b", 1), (3, "x " * 500_000, 1), (3, "x", 1)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (1, None), (3, 0), (None, 1)], "doc_id long, quality int")
    found = ranking.rank_quality(docs, labels).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in ranking.rank_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert ranking.rank_quality(docs.limit(0), labels).count() == 0
