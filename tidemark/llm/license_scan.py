"""Licences of files: notices matched to templates by TF-IDF cosine, then inherited down the folders.

Three kinds of passages count: the whole of a licence file, the comment that a
file begins with, and single sentences, which end with their line. The first two are
compared with standard licence texts and headers, sentences with short notices.
Words that no template holds lengthen a passage, so prose with a few legal words
resembles none. Of all sentences, only those with a word that a good match cannot do without are scored;
that bound is exact. Files without a notice take the licence declared nearest
above them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The notice that reserves all rights; it counts only where no licence is found.
RESERVED = "proprietary"

#: Short notices, and the SPDX identifiers of their licences.
NOTICES = [
    ("Licensed under the Apache License, Version 2.0", "Apache-2.0"),
    ("Released under the MIT License", "MIT"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0"),
    ("Use of this source code is governed by a BSD-style license", "BSD-3-Clause"),
    ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ("All rights reserved", RESERVED),
]

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

#: The header of the GNU licences; {later} and {source} have two wordings each.
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {family}
as published by the Free Software Foundation; {later}. This {work} is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {family} for more details. You should have received a copy of the GNU {family} along with this {work}; if not, {source}."""

#: Licence, version, name and the word for what is licensed.
GNU_LICENCES = [
    ("GPL-2.0", "2", "General Public License", "program"), ("GPL-3.0", "3", "General Public License", "program"),
    ("LGPL-2.1", "2.1", "Lesser General Public License", "library"),
    ("LGPL-3.0", "3", "Lesser General Public License", "library"),
    ("AGPL-3.0", "3", "Affero General Public License", "program"),
]
GNU_SOURCES = [
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
]

GNU_NOTICES = ["This work is licensed under the GNU {family}, version {version}",
               "This {work} is free software under the terms of the GNU {family}, version {version}"]

#: Names of files that declare the licence of their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-_.].*)?$"

#: The comments that a file begins with, in the usual marks of programming languages.
OPENING_COMMENT = (r"(?s)^(?:\s++|//[^\n]*+|#(?!include|define|if|pragma)[^\n]*+|--[^\n]*+|;[^\n]*+|%[^\n]*+"
                   r"|/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?''')*+")

#: Where a sentence or a line ends.
SENTENCE_END = r"\n|[.!?] "

# Places of the passages of a file; sentences come after these two.
OPENING, WHOLE = 0, 1


def standard_texts() -> list[tuple[str, str]]:
    """(text, licence) of full licences and of the headers that they recommend."""
    files = (resources.files("tidemark.llm") / "licence_texts").iterdir()
    texts = sorted((file.read_text("utf-8"), file.name.removesuffix(".txt")) for file in files if file.name.endswith(".txt"))
    texts += [(APACHE_HEADER, "Apache-2.0"), (MOZILLA_HEADER, "MPL-2.0")]
    for licence, version, family, work in GNU_LICENCES:
        for source in GNU_SOURCES:
            for ending, later in [("only", f"version {version} of the License"), (
                    "or-later", f"either version {version} of the License, or (at your option) any later version")]:
                texts.append((GNU_HEADER.format(work=work, family=family, later=later, source=source), f"{licence}-{ending}"))
    return texts


def short_notices() -> list[tuple[str, str]]:
    """(text, licence) of notices of one sentence."""
    return NOTICES + [(notice.format(work=work, family=family, version=version), f"{licence}-only")
                      for licence, version, family, work in GNU_LICENCES for notice in GNU_NOTICES]


def words_of(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def unit_vector(text: str, rarity: dict[str, float]) -> dict[str, float]:
    """Weights of a template's words: one plus the logarithm of their count, times their rarity."""
    weights = {w: (1 + math.log(n)) * rarity[w] for w, n in Counter(words_of(text)).items()}
    length = math.sqrt(sum(x * x for x in weights.values()))
    return {w: x / length for w, x in weights.items()}


def needed_words(vectors: list[dict[str, float]], threshold: float) -> list[str]:
    """Words of which every notice that reaches the threshold for some template has at least one."""
    needed = set()
    for weights in vectors:
        rest = 0.0
        for word, weight in sorted(weights.items(), key=lambda item: (item[1], item[0])):
            rest += weight * weight
            if math.sqrt(rest) >= threshold:
                needed.add(word)
    return sorted(needed)


def _array(words: list[str]) -> str:
    return "array({})".format(", ".join(f"'{w}'" for w in words))


def word_rarity(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of the listed words over all rows of ``texts`` (text)."""
    present = F.expr(f"array_intersect(split(lower(text), '[^a-z0-9]+'), {_array(vocabulary)})")
    # One row per template word at most, whatever the corpus holds.
    frequency = texts.select(F.explode(F.array_union(present, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in frequency.collect()}
    return {w: math.log((1 + seen.get("", 0)) / (1 + seen.get(w, 0))) + 1 for w in vocabulary}


def scan_licences(files: DataFrame, threshold: float = 0.75, notices: list[tuple[str, str]] | None = None,
                  texts: list[tuple[str, str]] | None = None, path_column: str = "path",
                  text_column: str = "text") -> DataFrame:
    """(path, licence, score, declared_in, inherited) for every row of ``files``.

    ``notices`` are compared with sentences, ``texts`` with opening comments and licence
    files; both are (text, licence) and default to the standard ones. A file's own
    notice counts first: that of the whole licence file before that of the opening
    comment, and this before that of a sentence; then the best score; then the licence
    first in the alphabet. "All rights reserved" counts only without any of these.
    ``declared_in`` is the file that holds the notice. Files without one inherit
    from the nearest folder above, their own included, that has a licence file with a
    notice. Without either, and for rows without a path, the licence is null. Rows with
    the same path share one answer. A word that no template holds is as rare as the
    templates' words are on average.
    """
    spark = files.sparkSession
    notices = short_notices() if notices is None else notices
    texts = standard_texts() if texts is None else texts
    rows = files.select(F.col(path_column).alias("path"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    vocabulary = sorted({w for text, _ in notices + texts for w in words_of(text)})
    rarity = word_rarity(rows.select("text"), vocabulary)
    other = sum(rarity.values()) / len(rarity)
    vectors = [(short, licence, unit_vector(text, rarity))
               for short, listed in ((True, notices), (False, texts)) for text, licence in listed]
    weights = spark.createDataFrame(
        [(short, w, number, licence, x) for number, (short, licence, v) in enumerate(vectors) for w, x in v.items()],
        "short boolean, word string, template int, licence string, weight double").groupBy("short", "word").agg(
        F.collect_list(F.struct("template", "licence", "weight")).alias("weights"))
    rarities = spark.createDataFrame(list(rarity.items()), "word string, rarity double")

    needed = _array(needed_words([v for short, _, v in vectors if short], threshold))
    name = F.element_at(F.split("path", "/"), -1)
    whole = rows.where("path IS NOT NULL").select(
        "path", F.lower("text").alias("lowered"), name.rlike(LICENCE_FILE).alias("declares"))
    passages = whole.select("path", "declares", F.posexplode(F.concat(
        F.array(F.regexp_extract("lowered", OPENING_COMMENT, 0), F.when(F.col("declares"), F.col("lowered"))),
        F.split("lowered", SENTENCE_END))).alias("place", "passage"))
    scanned = passages.select("path", "declares", "place", F.split("passage", "[^a-z0-9]+").alias("words")).where(
        f"place <= {WHOLE} OR arrays_overlap(words, {needed})")
    counted = scanned.select("path", "declares", "place", F.explode("words").alias("word")).where("word <> ''").groupBy(
        "path", "declares", "place", "word").agg(F.count(F.lit(1)).alias("times"))
    valued = counted.join(F.broadcast(rarities), "word", "left").select(
        "path", "declares", "place", "word", (F.col("place") > WHOLE).alias("short"),
        ((1 + F.log("times")) * F.coalesce("rarity", F.lit(other))).alias("value"))
    # The passage's own squared length travels as a share of no template.
    shares = valued.join(F.broadcast(weights), ["short", "word"], "left").select("path", "declares", "place", F.explode(F.expr(
        "concat(array(struct(-1 AS template, '' AS licence, value * value AS share)), transform(coalesce(weights, array()), "
        "t -> struct(t.template AS template, t.licence AS licence, value * t.weight AS share)))")).alias("s"))
    sums = shares.groupBy("path", "declares", "place", "s.template", "s.licence").agg(F.sum("s.share").alias("share"))
    best = sums.groupBy("path", "declares", "place").agg(
        F.max(F.when(F.col("template") < 0, F.sqrt("share"))).alias("length"),
        F.min(F.when(F.col("template") >= 0, F.struct(F.round(-F.col("share"), 9).alias("product"), "licence"))).alias("best"))
    scored = best.select("path", "declares", "place", "best.licence", F.round(
        -F.col("best.product") / F.col("length"), 6).alias("score")).where(F.col("score") >= threshold)
    reserved = (F.col("licence") == RESERVED).alias("reserved")
    rank = F.when(F.col("place") == WHOLE, 0).when(F.col("place") == OPENING, 1).otherwise(2).alias("rank")
    own = scored.groupBy("path").agg(
        F.min(F.struct(reserved, rank, (-F.col("score")).alias("negative"), "licence")).alias("best"),
        F.max("declares").alias("declares")).select(
        "path", F.col("best.licence").alias("licence"), (-F.col("best.negative")).alias("score"), "declares")

    folder = F.regexp_replace("path", "[^/]*$", "")
    declared = own.where("declares").select(folder.alias("above"), reserved, "path", "licence", "score").groupBy("above").agg(
        F.min(F.struct("reserved", "path", "licence", "score")).alias("declared"))
    folders = rows.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    ancestors = folders.select("folder", F.explode(F.expr(
        "transform(sequence(0, size(split(folder, '/')) - 1), n -> "
        "array_join(slice(split(folder, '/'), 1, n), '/') || if(n = 0, '', '/'))")).alias("above"))
    inherited = ancestors.join(declared, "above").groupBy("folder").agg(
        F.max_by("declared", F.length("above")).alias("declared"))
    placed = rows.select("path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
    return placed.select(
        "path", F.coalesce("licence", "declared.licence").alias("licence"), F.coalesce("score", "declared.score").alias("score"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("declared.path")).alias("declared_in"),
        (F.col("licence").isNull() & F.col("declared").isNotNull()).alias("inherited"))
