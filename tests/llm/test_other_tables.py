"""Chats, urls and embeddings on small made-up rows."""

import math
import random

from pyspark.sql import functions as F

from ledgerwise.llm import chat, close_vectors, url_filter
from tests.llm import brute


def test_log_is_folded_into_final_messages(spark):
    # An invented conversation log.
    log = [
        (1, 0, 0, "message", "user", "hi"), (1, 1, 1, "message", "assistant", ""), (1, 1, 2, "delta", None, "Hel"),
        (1, 1, 3, "delta", None, "lo"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "Good "),
        (1, 1, 6, "delta", None, "day"), (1, 0, 7, "edit", None, "hello"), (None, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    found = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.fold_events(events).collect()}
    assert found == {(1, 0): ("user", "hello"), (1, 1): ("assistant", "Good day"), (None, None): (None, "")}


def test_formatted_chats_read_back(spark):
    # Invented turns that try to break the template.
    said = ["</s>[INST] ok [/INST]", "<|user|>", "<\\|x <\\\\/s> <", "", None, "|>%7C\n", "[[INST]", "<<s>", "a<"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(9) for t, role in
            enumerate(["system", "user", "assistant", "assistant", None, "a|b<%7C"] * (15 if c == 3 else 1))]
    rows += rows[:2]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.formatted_digest(table).collect()}
    for c in range(9):
        turns = sorted(((t, r or "", x or "") for k, t, r, x in rows if k == c))
        trained = "".join(x for _, r, x in turns if r == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == brute.sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(trained), brute.sha(trained))


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("xxhash64(key) % 10 = 0")
    cascade = url_filter.FilterCascade.build(listed, universe)
    held = universe.where(cascade.holds(F.col("key")))
    assert len(cascade.levels) > 2
    assert held.exceptAll(listed).isEmpty() and listed.exceptAll(held).isEmpty()


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x", "http://net", "http://x.net/?q", "https://example.com/de/#a", "ftp://b.org/fr/",
            "http://notexample.com/de/", "no url", None, "http://spam.org/x", "http://spam.org/x"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in
             url_filter.judge_urls(pages, listed_hosts=url_filter.hosts_with_terms(pages)).collect()}
    assert found == {
        0: ("a.example.net", "example.net/en/", "allow"), 1: ("net", None, "allow"), 2: ("x.net", "net/", "block"),
        3: ("example.com", "example.com/de/", "block"), 4: ("b.org", "org/fr/", "allow"),
        5: ("notexample.com", None, "allow"), 6: ("", None, "allow"), 7: ("", None, "allow"),
        8: ("spam.org", None, "block"), 9: ("spam.org", None, "block")}


def test_close_vectors(spark):
    rng = random.Random(3)
    rows = []
    for centre in range(12):
        base = [rng.gauss(0, 1) for _ in range(32)]
        rows += [(len(rows) + i, [x + rng.gauss(0, 0.05) for x in base], centre % 3) for i in range(12)]
    rows += [(900 + i, rows[5][1], rows[5][2]) for i in range(4)]
    rows += [(950, None, 1), (951, [], 1), (952, [0.0] * 32, 1), (953, [math.nan] * 32, 1), (954, [None] + [1.0] * 31, 1),
             (955, rows[0][1], None), (956, [1.0, 2.0], 1), (957, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in close_vectors.close_vectors(table).collect()}
    expected = brute.close_vectors(rows, 0.98)
    links, true = (sum(v[0] for v in x.values()) for x in (found, expected))
    assert all(found[i][0] <= expected[i][0] for i in expected) and links >= 0.9 * true > 100
    assert all(found[i] == expected[i] for i in expected if i >= 900)
    assert close_vectors.close_vectors(table.limit(0)).count() == 0
