"""Corpus operators on small made-up documents, against plain single-machine versions."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import line_dedup, mixing, near_dup, packing, quality, repeats, token_files
from ledgerwise.llm.common import row_key
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def made_up_documents() -> list[tuple]:
    """Invented texts: copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(400)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    base, passage = words(150), " ".join(words(90))
    texts = [" ".join(words(rng.randint(1, 200))) for _ in range(40)]
    texts += [" ".join(base)] * 5
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randint(1, 9)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [f"{' '.join(words(20))}\n  Shared LINE \n{' '.join(words(20))} {passage} {rng.random()}" for _ in range(12)]
    texts += [None, "", " ", "\n\n", "one", "one two", "\tone TWO\x0b", "ab " * 700, "É\nÉ\né", " ".join(words(9000))]
    return [(i, t, "en", f"s{min(i % 7, 3)}" if i % 11 else None, None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_common_lines(docs, rows):
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(docs, min_docs=4).collect()}
    assert found == brute.common_lines([r[:2] for r in rows], 4)
    assert sum(v[1] for v in found.values()) > 10


def test_near_duplicates(docs, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs, 4, 80).collect()}
    assert found == brute.near_duplicates([r[:2] for r in rows], 4, 80)
    left = near_dup.drop_near_duplicates(docs, 4, 80)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, c) in found.items() if i == c}


def test_near_duplicates_among_many_alike(spark):
    # Made-up form pages: two are filled in at each place, and only those two are close enough.
    form, places = [f"field{i}" for i in range(1000)], range(4, 892, 3)
    filled = [[f"value{copy}x{at}x{i}" for i in range(104)] for copy in (0, 1) for at in places]
    pages = [" ".join(form[:at] + own + form[at + 104 :]) for at, own in zip([*places, *places], filled, strict=True)]
    first, second, other = (brute.shingles(pages[i], 5) for i in (0, len(places), 1))
    assert len(first & second) >= 0.8 * len(first | second) and len(first & other) < 0.8 * len(first | other)
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs).collect()}
    assert found == {i: i % len(places) for i in range(len(pages))}


def test_near_duplicates_sort_no_bucket_in_one_task(docs, monkeypatch):
    plans, stored = [], near_dup.stored

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, *rest)

    monkeypatch.setattr(near_dup, "stored", noted)
    near_dup.near_duplicates(docs, 4, 80)
    assert plans and not any("Window" in plan for plan in plans)


def test_text_statistics(docs, rows):
    found = {r.doc_id: tuple(r)[1:6] for r in quality.rate_documents(docs).collect()}
    assert found == {r[0]: brute.text_statistics(r[1]) for r in rows}


def test_votes_agree_with_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rated = quality.rate_documents(spark.read.parquet(f"{folder}/documents.parquet")).where("n_words >= 10")
    right = rated.select("doc_id", "kept").join(labels, "doc_id").agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_repeated_passages(docs, rows):
    keys = docs.select("doc_id", *[k.alias(n) for k, n in zip(row_key("doc_id", "text"), ("row_1", "row_2"), strict=True)])
    found = repeats.repeated_passages(docs, 400).join(keys, ["row_1", "row_2"]).collect()
    expected = brute.repeated_bytes([r[:2] for r in rows], 400)
    assert {r.doc_id: (len(r.spans), bytes(r.kept)) for r in found} == {i: v[2:] for i, v in expected.items() if v[1]}


def test_no_task_compares_all_places_of_a_frequent_anchor(docs, rows, monkeypatch):
    find = repeats._find

    def checked(length):
        def run(batches):
            batches = list(batches)
            places = Counter(a for b in batches for a in b.column("anchor").to_pylist())
            assert max(places.values(), default=0) <= 3
            yield from find(length)(iter(batches))

        return run

    monkeypatch.setattr(repeats, "MANY", 3, raising=False)
    monkeypatch.setattr(repeats, "_find", checked)
    test_repeated_passages(docs, rows)


def test_mixture_reaches_its_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
        F.when(F.col("id") < 5000, "large").when(F.col("id") < 5900, "small").alias("source"))
    weights = spark.createDataFrame([("large", 1.0), ("small", 3.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(count) == {"large", "small"}
    assert abs(count["large"] - 1500) < 200 and abs(count["small"] - 4500) < 350
    again = mixing.mix_sources(docs.repartition(3), weights)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_packing_is_gapless_and_tight(docs, rows, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    packed = packing.pack(packing.tokenized_pieces(docs.unionAll(docs.limit(3)), path, 256), 256).collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 256 + 1
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        own = sorted({(r.piece, bytes(r.ids)) for r in packed if r.doc_id == doc_id})
        ids = np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_files_round_trip(spark, docs, rows, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    token_files.write_tokens(docs, str(tmp_path / "t"), path, end_id=1)
    found = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in
             token_files.read_tokens(spark.read.parquet(str(tmp_path / "t"))).collect()}
    tokenizer, at = Tokenizer.from_file(path), 0
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[doc_id] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_damaged_token_block_is_noticed():
    payload = bytearray(token_files.pack_frames([np.arange(5000, dtype=np.uint32)])[0])
    payload[-3000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack_frames([bytes(payload)])


def test_empty_tables_and_rows_without_ids(spark, docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    odd = spark.createDataFrame([(None, "a b c", None, None, None, None), (None, None, None, None, None, None),
                                 (1, "a b c", None, None, None, None), (1, "a b c", None, None, None, None)], SCHEMA)
    for table, size in ((docs.limit(0), 0), (odd, 4)):
        assert line_dedup.dedup_lines(table).count() == size
        assert near_dup.near_duplicates(table).count() == size
        assert quality.rate_documents(table).count() == size
        assert quality.keep_good(table).columns == table.columns
        assert packing.pack(packing.tokenized_pieces(table, path)).count() == size
        assert repeats.repeated_passages(table).count() == 0
        assert mixing.mix_sources(table).columns[: len(SCHEMA.split(","))] == table.columns
