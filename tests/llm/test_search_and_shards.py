"""Vector search, shards, and benchmark matches against direct computations."""

import os
import random
from collections import Counter

import numpy as np

from tidemark.llm.decontamination import benchmark_matches
from tidemark.llm.sharding import interleaved_shards
from tidemark.llm.vector_search import Forest, nearest_neighbours


def exact_neighbours(rows, k):
    """{query id: [(id, score), ...]} over all usable vectors."""
    usable = {i: np.array(v, float) for i, v in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    found = {}
    for q in (i for i in usable if i % 20 == 0):
        scores = [(float(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        found[q] = [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:k]]
    return found


def test_recall_on_real_vectors(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    want = exact_neighbours([(r.vec_id, r.embedding) for r in vectors.collect()], 20)
    got = {}
    for r in nearest_neighbours(vectors, "id % 20 = 0", forest=Forest(block_rows=200)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == set(want)
    hits = sum(len({r.vec_id for r in got[q]} & {i for i, _ in near}) for q, near in want.items())
    assert hits >= 0.9 * sum(map(len, want.values()))
    for near in got.values():
        assert [r["rank"] for r in near] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in near] == sorted((-r.score, r.vec_id) for r in near)


def test_equal_odd_and_repeated_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(50)] + [(i, [0.6, 0.8]) for i in range(50, 60)] + [
        (60, None), (80, [0.0, 0.0]), (100, [1.0, None]), (120, [float("nan"), 1.0]), (140, [float("inf"), 1.0]),
        (160, []), (180, [1.0, 1.0, 1.0]), (None, [1.0, 0.0]), (0, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in nearest_neighbours(vectors, "id % 20 = 0", k=5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i, _ in near] for q, near in exact_neighbours(rows[:-1], 5).items() if near}
    assert nearest_neighbours(vectors.limit(0), "id % 20 = 0").count() == 0


def test_every_shard_holds_the_mixture(spark, odd_documents):
    docs = spark.range(1003).selectExpr("id AS doc_id", "if(id % 3 = 0, 'hot', concat('s', id % 7)) AS source")
    rows = interleaved_shards(docs, 8).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == 1003 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    sizes = Counter(r.source for r in rows)
    for (shard, source), n in Counter((r.shard, r.source) for r in rows).items():
        assert abs(n - sizes[source] / 8) <= 2
    assert sorted(rows) == sorted(interleaved_shards(docs.repartition(5), 8).collect())
    odd = interleaved_shards(odd_documents, 3)
    assert odd.count() == odd_documents.count() and odd.columns.count("shard") == 1
    assert interleaved_shards(odd_documents.limit(0), 3).count() == 0


def test_benchmark_items_in_real_documents(spark, documents, data_root):
    benchmark = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet"))
    docs = {r.doc_id: " ".join(r.text.split()) for r in documents.collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in benchmark.collect()}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    assert want and {(r.doc_id, r.item_id) for r in benchmark_matches(documents, benchmark).collect()} == want


def test_reworded_questions_need_consistent_values(spark, odd_documents):
    question = "If Alice has 3 red apples and Bob gives Alice 5 kg of pears, how many apples does Alice have left over?"
    benchmark = spark.createDataFrame([(1, question), (2, "1 2 3 4 5 6 7 8 9 10"), (3, None), (4, "")], "item_id int, text string")
    again = question.replace("Alice", "Carol").replace("3", "12").replace("Bob", "Dan").replace("kg", "lb")
    docs = spark.createDataFrame(
        [(1, "See: " + question), (2, f"It was asked {again} Yes."), (3, again.replace("does Carol", "does Erin")),
         (4, "11 12 13 14 15 16 17 18 19 20"), (5, None), (6, "")], "doc_id int, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): True}
    assert benchmark_matches(odd_documents, benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_copies_of_little_but_placeholders_are_found(spark):
    items = ["What is 17 + 25 - 8 + 31 - 14 + 6 + 9 - 12?", "Which Famous Old River Flows Through Seven Large European Capital Cities"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    docs = spark.createDataFrame([(0, f"we ask: {items[0]} and more"), (1, f"it said {items[1]} on the page"),
                                  (2, "What is 18 + 26 - 9 + 32 - 15 + 7 + 10 - 13?")], "doc_id int, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == {(0, 0), (1, 1)}


def test_added_words_do_not_hide_an_item(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60)]
    named = [("Mary" if k % 7 == 3 else word) for k, word in enumerate(plain)]
    longer = " ".join(named).replace("Mary", "Mary Ann")
    padded = " ".join(word + " really" * (k % 12 == 11) for k, word in enumerate(plain))
    benchmark = spark.createDataFrame([(1, " ".join(named)), (2, " ".join(plain)), (3, longer)], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"so {longer} then"), (2, f"so {padded} then"), (3, " ".join(named))],
                                 "doc_id int, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()}
    assert got >= {(1, 1), (2, 2), (3, 3), (1, 3), (3, 1)}


def test_other_numbers_may_coincide_or_part(spark):
    # Questions made up for the test.
    asked = "a shop sold {} pens in april and then {} more in may so how many pens did the shop sell in both months"
    benchmark = spark.createDataFrame([(1, asked.format(48, 24)), (2, asked.replace("pens", "cakes").format(5, 5))],
                                      "item_id bigint, text string")
    docs = spark.createDataFrame([(1, asked.format(30, 30)), (2, asked.replace("pens", "cakes").format(9, 7))],
                                 "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(1, 1): True, (2, 2): True}


def test_instructions_that_items_share_are_no_item(spark):
    # Instructions and questions made up for the test.
    prompt = "read the following question with care then choose the one answer that fits best and write only its letter "
    asked = ["which of these birds sleeps through most of the winter and never leaves its nest",
             "what do bakers add to the dough so that it rises before they put it in the oven",
             "why does the moon seem larger when it stands close to the roofs of a distant town"]
    benchmark = spark.createDataFrame([(i, prompt + q) for i, q in enumerate(asked)], "item_id bigint, text string")
    docs = spark.createDataFrame([(10, prompt), (11, prompt + asked[1]), (12, asked[2])], "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == {(11, 1), (12, 2)}
