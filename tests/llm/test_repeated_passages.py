"""Repeated passages against a plain count of all passages."""

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import passage_dedup
from tidemark.llm.passage_dedup import without_repeated_passages
from tidemark.llm.word_index import WordIndex, repeated_passages


def plain_rest(texts, length):
    split = [re.findall("[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(words[i:i + length]) for words in split for i in range(len(words) - length + 1))
    rest = []
    for words in split:
        gone = {j for i in range(len(words) - length + 1) if seen[tuple(words[i:i + length])] > 1 for j in range(i, i + length)}
        rest.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return rest


def checked(docs, length):
    rows = docs.collect()
    want = sorted(str((r.doc_id, *rest)) for r, rest in zip(rows, plain_rest([r.text for r in rows], length)))
    assert sorted(str(tuple(r)) for r in without_repeated_passages(docs, length).collect()) == want
    return want


def test_index_finds_what_occurs_twice():
    rng = np.random.default_rng(0)
    for _ in range(100):
        length, kinds = int(rng.integers(1, 9)), int(rng.integers(1, 5))
        texts = [rng.integers(1, kinds + 1, rng.integers(length, 30)) for _ in range(rng.integers(1, 6))]
        words, sizes = np.concatenate([np.append(t, 0) for t in texts]), np.array([len(t) for t in texts])
        first = np.cumsum(sizes + 1) - sizes - 1
        covered = np.zeros(len(words), bool)
        for _, a, b in zip(*repeated_passages(WordIndex(words, 32), words, first, first + sizes - length, length)):
            covered[a:b] = True
        gone = [n for _, n, _ in plain_rest([" ".join(map(str, t)) for t in texts], length)]
        assert [int(covered[a:a + n].sum()) for a, n in zip(first, sizes)] == gone


def test_passages_of_stored_documents(documents):
    assert any(", 0, " not in row for row in checked(documents, 35))


def test_passages_of_odd_documents(odd_documents):
    checked(odd_documents, 5)
    checked(odd_documents, 35)
    assert without_repeated_passages(odd_documents.limit(0)).count() == 0


def test_passages_that_very_many_documents_share(spark, monkeypatch):
    # Texts made up for the test: one passage between words of their own, near copies, and white space of all kinds.
    rng = random.Random(3)
    common = " ".join(f"c{i}" for i in range(45))
    own = ["\x0b".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randrange(50))) for _ in range(150)]
    texts = [f"{text} \n{common}\t{text[::-1]}" for text in own]
    texts += [common.replace(f"c{rng.randrange(45)} ", "ü ") for _ in range(40)] + [own[0], "x\xa0y " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    plain = checked(docs, 20)
    monkeypatch.setattr(passage_dedup, "CROWDED", 10)
    monkeypatch.setattr(passage_dedup, "_INDEXED", 300)
    monkeypatch.setattr(passage_dedup, "_BYTES", 64)
    assert checked(docs, 20) == plain
