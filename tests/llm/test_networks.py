"""The byte network, the quality scores and the secret scan."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.byte_network import ByteNetwork
from tidemark.llm.quality import held_out, train_quality_network, with_quality
from tidemark.llm.secret_scan import base_findings, find_secrets, listed, scan, train_judge


def test_gradients_follow_the_loss():
    network = ByteNetwork(dims=2, filters=3, hidden=2, seed=4)
    group, labels = [b"some text " * 40, b"", b"#### !!" * 60], np.array([1, 0, 1], np.float32)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}

    def loss():
        odds = network._forward(group)["odds"]
        return float(np.mean(np.log1p(np.exp(odds)) - labels * odds))

    for name, slope in network._gradients(group, labels).items():
        weights = network.weights[name].reshape(-1)
        for at in np.argsort(-np.abs(np.asarray(slope).reshape(-1)))[:3]:
            before = weights[at]
            weights[at] = before + 1e-5
            up = loss()
            weights[at] = before - 1e-5
            down = loss()
            weights[at] = before
            assert abs((up - down) / 2e-5 - np.asarray(slope).reshape(-1)[at]) < 1e-3, name


def test_scores_do_not_depend_on_neighbours():
    network = ByteNetwork()
    texts = ["", None, "a", "long " * 900, "x" * 127, "y" * 129]
    together = network.scores(texts)
    assert np.allclose(together, [network.scores([t])[0] for t in texts]) and together[0] == together[1]


def test_long_texts_are_scored_in_stretches_alike():
    network = ByteNetwork(seed=2)
    rng = np.random.default_rng(5)
    for size in (129, 511, 512, 513, 640, 5000, 12_345):
        text = "".join(map(chr, rng.integers(32, 126, size)))
        whole = network.log_odds([text], most_bytes=1 << 20)
        assert np.allclose(whole, network.log_odds([text, "short"], most_bytes=128)[:1], atol=1e-4), size
        assert np.allclose(whole, network.log_odds(["short", text], most_bytes=500)[1:], atol=1e-4), size


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    tested = docs.join(labels, "doc_id").where(held_out())
    scored = with_quality(tested, train_quality_network(docs, labels)).select("quality", "score").collect()
    right = np.mean([(r.score >= 0.7) == (r.quality == 1) for r in scored])
    kept = np.mean([r.score >= 0.7 for r in scored if r.quality == 1])
    assert right >= 0.93 and kept >= 0.95


def test_quality_without_labels_rejects_nothing(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (3, None)], "doc_id bigint, quality int")
    scored = with_quality(odd_documents, train_quality_network(odd_documents, labels))
    assert scored.count() == odd_documents.count() and {r.score for r in scored.collect()} == {1.0}


def test_base_findings():
    """All credentials here are made up for the test."""
    text = 'Token = "abc123" PASSWD:short api-key=zzzzzz apikey: "q/w+e=." AKIA' + "B" * 16 + " AKIAAB " + "0f" * 12 + " " + "0f" * 11
    assert [text[a:b] for a, _, b in base_findings(text)] == [
        'Token = "abc123', 'apikey: "q/w+e=.', "AKIA" + "B" * 16, "0f" * 12]
    assert base_findings("toKen=abcdefgh") == []


def test_secret_scan_adds_what_resembles_confirmed_ones(spark, odd_documents):
    """All credentials here are made up for the test."""
    rng = np.random.default_rng(0)
    word = lambda n, letters: "".join(rng.choice(list(letters), n))
    rows = []
    for i in range(300):
        rows.append((i, f"so 🙂 it was token = \"{word(32, '0123456789abcdef')}\" then"))
        rows.append((1000 + i, f"the order number {word(16, '0123456789')} was sent"))
    rows.append((5000, "so it was tokens = \"" + word(23, "0123456789abcdef") + "\" then"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in find_secrets(docs).select("doc_id", listed("found").alias("spans"), listed("base").alias("base")).collect()}
    assert len(got) == len(rows)
    assert re.fullmatch(r"assign:12:53,hex:21:53", got[0].base)
    assert sum("model" in got[1000 + i].spans for i in range(300)) <= 6
    assert got[5000].base == "" and got[5000].spans.startswith("model:")
    assert find_secrets(odd_documents).count() == odd_documents.count()
    assert find_secrets(odd_documents.limit(0)).count() == 0


def test_secret_scan_learns_from_every_candidate(spark):
    """All credentials here are made up for the test."""
    digits = lambda i: F.substring(F.sha2(F.concat(F.lit("made up"), i.cast("string")), 256), 1, 32)
    number = lambda i: F.rpad(F.crc32(F.concat(F.lit("order"), i.cast("string"))).cast("string"), 16, "7305")
    ids = spark.range(9000).select(F.col("id").alias("doc_id"), F.col("id"))
    docs = ids.select("doc_id", F.when(F.col("id") % 3 == 0, F.concat(F.lit('it was token = "'), digits(F.col("id")), F.lit('" then')))
                      .otherwise(F.concat(F.lit("the order number "), number(F.col("id")), F.lit(" was sent"))).alias("text"))
    scanned = scan(docs).checkpoint()
    judge = train_judge(scanned, share=5000)
    assert judge.learnt == docs.select("text").distinct().count() > 8900

    def passed(rows):
        found = [c for r in scanned.where(rows).limit(500).collect() for c in r.candidates]
        return np.mean(judge.odds([c.context for c in found], [c.half for c in found]) >= judge.threshold)

    assert passed("doc_id % 3 = 0") > 0.95 and passed("doc_id % 3 != 0") < 0.05
