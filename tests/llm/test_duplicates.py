"""Near-duplicate lines and documents against brute force."""

import random
from itertools import combinations

import numpy as np
import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.line_dedup import repeated_lines, within_edits, without_repeated_lines
from tidemark.llm.simhash import near_fingerprints, simhash_components, text_fingerprint


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def edited(rng, text, times):
    """A made-up variant of a text with a number of character edits."""
    chars = list(text)
    for _ in range(times):
        at = rng.randrange(len(chars) + 1)
        chars[at:at + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(chars)


def test_banded_distance_equals_levenshtein(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab😀\n") for _ in range(rng.randrange(10))) for _ in range(1500)]
    pairs = spark.createDataFrame([(t, edited(rng, t, rng.randrange(5))) for t in texts], "a string, b string")
    for edits in (1, 2, 3):
        assert pairs.where(f"({within_edits('a', 'b', edits)}) != (levenshtein(a, b) <= {edits})").count() == 0


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(38, 60))) for _ in range(25)]
    lines = [edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3, 4])) for _ in range(160)]
    docs = [(d, "\n".join(lines[d * 4:d * 4 + 4])) for d in range(40)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    placed = [((d, n), line) for d, text in docs for n, line in enumerate(text.split("\n"))]
    close = spark.createDataFrame([(*a, *b, x, y) for (a, x), (b, y) in combinations(placed, 2)],
                                  "d1 int, n1 int, d2 int, n2 int, x string, y string").where(
        "x = y OR least(length(x), length(y)) >= 40 AND levenshtein(x, y) <= 2")
    want = {}
    for r in close.collect():
        want[r.d2, r.n2] = min(want.get((r.d2, r.n2), (99, 0)), (r.d1, r.n1))
    first = {}
    for place, line in placed:
        first.setdefault(line, place)
    # Equal lines share the earliest line near any of them.
    got = {(r.doc_id, s.line): (s.first_doc, s.first_line) for r in repeated_lines(frame).collect() for s in r.repeats}
    assert set(got) == set(want) and len(got) > 30
    assert all(got[place] <= place for place in got)
    kept = {r.doc_id: r.text for r in without_repeated_lines(frame).collect()}
    for d, text in docs:
        split = list(enumerate(text.split("\n")))
        left = "\n".join(line for n, line in split if (d, n) not in want or len(line) < 40)
        assert kept.get(d) == (None if all((d, n) in want for n, _ in split) else left)


def test_short_lines_repeat_only_equal_lines(spark):
    long = "a first line that is long enough to be compared with others"
    docs = [(1, f"{long}\n\nHaanth."), (2, f"{long}\n\nHaanth."), (3, "Haanth!\n\nHaanth."), (4, "\n \n")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {r.doc_id: [tuple(s) for s in r.repeats] for r in repeated_lines(frame).collect()}
    assert found == {2: [(0, 1, 0), (2, 1, 2)], 3: [(2, 1, 2)]}
    assert {r.doc_id: r.text for r in without_repeated_lines(frame).collect()} == {1: docs[0][1], 3: docs[2][1], 4: "\n \n"}


def test_code_keeps_its_brackets_and_copies_vanish(spark):
    # Functions made up for the test.
    body = "int {0}(int a)\n{{\n    int total = a * {1} + compute_the_rest_of_it({1}, a);\n    return 0;\n}}"
    texts = [body.format(name, n) for name, n in (("one", 1111), ("two", 2222), ("six", 6666), ("ten", 7890))]
    shared = "    /* a comment that stands in every one of these functions */\n"
    texts = [text.replace("    return", shared + "    return") for text in texts]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[2]])), "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert kept == {0: texts[0], **{n: texts[n].replace(shared, "") for n in (1, 2, 3)}}


def test_line_dedup_leaves_odd_documents_alone(odd_documents):
    kept = without_repeated_lines(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd_documents.collect()))
    assert without_repeated_lines(odd_documents.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat SAT on\x0bthe mat x the cat sat on the Äpfel"
    words = "the cat sat on the mat x the cat sat on the Äpfel".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text) == want
    assert text_fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert text_fingerprint(None) == text_fingerprint(" \t\n") == 0


def test_links_connect_all_fingerprints_within_four_bits(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 200, dtype=np.int64)
    bits = {int(s) for s in seeds}
    for seed in [*seeds, *[seeds[0]] * 300]:
        bits.add(int(seed) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False)))
    bits = sorted(bits)
    want = groups(bits, [(a, b) for a, b in combinations(bits, 2) if (a ^ b).bit_count() <= 4])
    found = near_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits bigint")).collect()
    assert groups(bits, [(r.node, r.near) for r in found]) == want


def test_components_of_odd_and_real_documents(documents, odd_documents):
    for docs in (documents, odd_documents):
        rows = [(r.doc_id, text_fingerprint(r.text)) for r in docs.collect()]
        prints = sorted({b for _, b in rows})
        root = groups(prints, [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4])
        name = {}
        for doc_id, b in rows:
            if doc_id is not None:
                name[root[b]] = min(doc_id, name.get(root[b], doc_id))
        want = sorted((str(d), f"{b:016x}", str(name.get(root[b]))) for d, b in rows)
        got = sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in simhash_components(docs).collect())
        assert got == want
    assert simhash_components(odd_documents.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node bigint, near bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
