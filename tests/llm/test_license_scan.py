"""Licences of standard texts and headers, of prose that mentions rights, and a plain cosine beside the scan."""

import math
import re
from collections import Counter

import pytest

from tidemark.llm.license_scan import scan_licences, short_notices, standard_texts


def test_licences_are_found_and_inherited(spark):
    filler = [(f"lib/pkg/f{i}.py", f"value {i} of the work is set under this name") for i in range(40)]
    rows = filler + [
        ("lib/LICENSE", "Copyright 2020\nReleased under the MIT License.\nMore text"),
        ("lib/gpl.c", "/* This work is licensed under the GNU General Public License, version 3. */\nint x;"),
        ("lib/deep/er/COPYING.txt", "Licensed under CC BY-NC 4.0."), ("lib/deep/er/still/a.txt", "no notice"),
        ("other/a.txt", "A driving license is not a notice of this kind"), ("b.txt", None), (None, "Licensed under CC BY-NC 4.0.")]
    got = {r.path: (r.licence, r.declared_in, r.inherited)
           for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert len(got) == len(rows)
    assert got["lib/pkg/f3.py"] == ("MIT", "lib/LICENSE", True)
    assert got["lib/gpl.c"] == ("GPL-3.0-only", "lib/gpl.c", False)
    assert got["lib/deep/er/still/a.txt"] == ("CC-BY-NC-4.0", "lib/deep/er/COPYING.txt", True)
    assert got["other/a.txt"][0] is got["b.txt"][0] is got[None][0] is None
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


GPL3_HEADER = """/*
 * Tidy Boats, a game made up for the test
 * Copyright (C) 2021  Some Person
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <https://www.gnu.org/licenses/>.
 */
int main(void) { return 0; }
"""


@pytest.fixture(scope="module")
def prose():
    """Ordinary files, made up for the test, that give common words their weight."""
    return [(f"prose/{i}.txt", "the {} of a work is to be used in this and that or any other way by all".format(w))
            for i, w in enumerate("point aim law end use rule art name time text".split() * 6)]


def test_standard_texts_and_headers_are_named(spark, prose):
    full = {licence: text for text, licence in standard_texts() if len(text) > 700 and "is free software; you" not in text[:80]}
    named = {licence: re.sub("<copyright holders>", "Some Person", re.sub("<year>", "2021", text)) for licence, text in full.items()}
    apache = "\n".join("# " + line for text, licence in standard_texts() if licence == "Apache-2.0" and len(text) < 1000
                       for line in text.splitlines())
    gpl2 = GPL3_HEADER.replace("version 3", "version 2")
    rows = prose + [(f"{licence}/LICENSE", text) for licence, text in named.items()] + [
        ("a.c", GPL3_HEADER), ("b.c", gpl2), ("c/COPYING", GPL3_HEADER), ("d.py", "#!/usr/bin/python\n" + apache + "\nimport os\n"),
        ("e.c", "/*\n" + named["MIT"] + "*/\n#include <stdio.h>\n"), ("f.txt", "Copyright 2020 Some Person. All rights reserved."),
        ("g.txt", "the seats were all reserved and human rights were discussed"),
        ("h/LICENSE", "You must have a license to drive this car, and a copy of it shall be in the car at any time.")]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {licence: got[f"{licence}/LICENSE"] for licence in named} == {licence: licence for licence in named}
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only"} <= set(named)
    assert [got[p] for p in ("a.c", "b.c", "c/COPYING", "d.py", "e.c", "f.txt", "g.txt", "h/LICENSE", "prose/0.txt")] == [
        "GPL-3.0-or-later", "GPL-2.0-or-later", "GPL-3.0-or-later", "Apache-2.0", "MIT", "proprietary", None, None, None]


def test_scores_equal_a_plain_cosine(spark, prose):
    # Files made up for the test; each is a licence file, so that its whole text is compared.
    texts = [text for text, _ in standard_texts()][::4]
    rows = prose + [(f"{i}/LICENSE", "a foreword by nobody in particular " * (i % 3) + text[: len(text) * 4 // 5]) for i, text in enumerate(texts)]
    got = {r.path: (r.licence, r.score) for r in scan_licences(
        spark.createDataFrame(rows, "path string, text string"), notices=[("no such notice", "none")]).collect()}

    split = lambda text: re.findall("[a-z0-9]+", text.lower())
    templates = [(licence, Counter(split(text))) for text, licence in standard_texts()]
    vocabulary = {w for _, counts in templates for w in counts} | {"no", "such", "notice"}
    holding = Counter(w for _, text in rows for w in set(split(text)))
    rarity = {w: math.log((1 + len(rows)) / (1 + holding[w])) + 1 for w in vocabulary}
    other = sum(rarity.values()) / len(rarity)
    vector = lambda counts: {w: (1 + math.log(n)) * rarity.get(w, other) for w, n in counts.items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    for path, text in rows[len(prose):]:
        mine = vector(Counter(split(text)))
        score, licence = min((-sum(x * mine.get(w, 0) for w, x in v.items()) / length(v) / length(mine), licence)
                             for licence, v in ((licence, vector(counts)) for licence, counts in templates))
        assert got[path][0] == licence and abs(got[path][1] + score) < 1e-5, path


def test_repeated_paths_and_clashing_columns(spark):
    # Files made up for the test.
    rows = [("a/LICENSE", "Released under the MIT License", 1, "x"), ("a/LICENSE", "Released under the MIT License", 2, "y"),
            ("a/b.txt", None, None, None), ("a/c.txt", "", 3, "z")]
    files = spark.createDataFrame(rows, "path string, text string, score int, licence string")
    got = sorted((r.path, r.licence, r.inherited) for r in scan_licences(files).collect())
    assert got == [("a/LICENSE", "MIT", False)] * 2 + [("a/b.txt", "MIT", True), ("a/c.txt", "MIT", True)]
    assert len(short_notices()) > 10
