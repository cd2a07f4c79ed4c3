"""The trie of conversation beginnings and the draw by importance against plain computations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.importance_sampling import draw_like_target, joined_checksum, run_buckets
from tidemark.llm.prefix_trie import gather_turns, prefix_trie

TURNS = "conv_id bigint, turns array<struct<role: string, text: string>>"


def plain_trie(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv)
        ends[turns].append(conv)
    children = Counter(node[:-1] for node in members if node)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                     sum(not children[n] for n in below),
                     sum((len(members[n]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
                     hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(map(str, rows))


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_trie_equals_plain_tree(spark, partitions):
    rng = random.Random(4)
    # Turns made up for the test; conversations begin alike, repeat, stop early or hold nothing.
    said = [("user", "hello  there"), ("assistant", "a b\tc"), ("", ""), ("user", "Ünï code"), ("u", "serhello")]
    conversations = [(conv, tuple(rng.choices(said, [5, 2, 1, 1, 1], k=rng.choice([0, 1, 2, 3, 3, 4, 9])))) for conv in range(400)]
    conversations += [(1000 + k, (said[0],) * 3) for k in range(200)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = prefix_trie(spark.createDataFrame(conversations, TURNS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(str(tuple(r)) for r in got) == plain_trie(conversations)


def test_trie_of_odd_conversations(spark):
    # Conversations made up for the test.
    rows = [(1, None, None, None, "x"), (1, 0, "user", "first", "x"), (1, 0, "user", "first", "x"), (2, None, "", "", None),
            (None, 0, "user", "nobody", "x"), (3, 5, "user", "w " * 50_000, "x")]
    stored = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    gathered = gather_turns(stored)
    want = [(1, (("", ""), ("user", "first"), ("user", "first"))), (2, (("", ""),)), (3, (("user", "w " * 50_000),))]
    assert sorted((r.conv_id, tuple(map(tuple, r.turns))) for r in gathered.collect()) == want
    assert sorted(str(tuple(r)) for r in prefix_trie(gathered).collect()) == plain_trie(want)
    assert prefix_trie(gathered.limit(0)).count() == 0
    alone = prefix_trie(spark.createDataFrame([(4, []), (None, [])], TURNS)).collect()
    assert [tuple(r) for r in alone] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]


def test_checksums_of_joined_strings():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randrange(9)), rng.randbytes(rng.choice([0, 1, 5, 300, 70_000]))) for _ in range(50)]
    first, second = (np.array([zlib.crc32(pair[i]) for pair in pairs], np.uint32) for i in (0, 1))
    got = joined_checksum(first, second, np.array([len(b) for _, b in pairs]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def plain_runs(text, runs, buckets):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                        for n in range(runs[0], runs[1] + 1) for i in range(len(words) - n + 1)]


def test_runs_of_words_fall_into_their_buckets():
    texts = ["The cat_sat on\x0b2 ÄPFEL, the CAT", None, "", "...", "one", "x" * 5_000_000 + " tail", "many words " * 500_000 + "end"]
    for runs in ((1, 1), (1, 3), (2, 2)):
        rows, places, words = run_buckets(pa.array(texts), runs, 997)
        for i, text in enumerate(texts):
            count, want = plain_runs(text, runs, 997)
            assert words[i] == count and Counter(places[rows == i].tolist()) == Counter(want)


def test_draw_equals_plain_computation(spark, documents, odd_documents):
    target = spark.createDataFrame([("How many the of and apples",), (None,)], "text string")
    for docs, percent in ((documents, 10), (odd_documents, 100)):
        rows = [(r.doc_id, *plain_runs(r.text, (1, 1), 10_000)) for r in docs.collect()]
        s = Counter(b for _, _, found in rows for b in found)
        t = Counter(b for r in target.collect() for b in plain_runs(r.text, (1, 1), 10_000)[1])
        total, wanted = s.total(), t.total()
        gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in s}
        scored = []
        for doc, count, found in rows:
            weight = sum(gain[b] for b in found)
            h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
            scored.append((count, doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
        able = sorted((r for r in scored if r[0] >= 20), key=lambda r: (-r[4], r[1] is not None, r[1]))
        rank = {}
        for place, r in enumerate(able[:len(able) * percent // 100], 1):
            rank.setdefault(r[1:], []).append(place)
        want = sorted(str((*r[1:], rank[r[1:]].pop() if rank.get(r[1:]) else None)) for r in scored)
        assert sorted(str(tuple(r)) for r in draw_like_target(docs, target, percent).collect()) == want
    assert draw_like_target(documents.limit(0), target).count() == 0
