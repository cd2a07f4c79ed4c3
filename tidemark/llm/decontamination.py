"""Benchmark items in documents, also with other numbers, names and units, by template windows.

Every word becomes a template word: numbers, names and units turn into typed
placeholders, all else into plain lower-case letters. Documents and benchmark
items share a template where windows of eight template words are equal. What
stood in the placeholders must then change consistently: equal values of the
item correspond to equal values of the document, and different ones to different
ones, as in a question asked again with other names. Numbers are free to coincide or
part, as other figures may. Names and numbers of several
words match those of one word, and windows of little but placeholders match by
their literal words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

#: Units of measure that stand after a number.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "lb", "oz", "ml", "l", "s", "min", "h", "hours",
         "days", "weeks", "years", "dollars", "euros", "percent", "usd", "eur", "meters", "miles", "minutes", "seconds")

#: What marks a name, a number and a unit in a template.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"

#: What marks a word that goes on with the name or number before it.
NEXT = "\x04"

#: Most window rows of the benchmark that are sent to every executor; beyond it both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000


def _marked(text: F.Column) -> F.Column:
    """The text with a mark before each name, without punctuation."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},] )(?=\p{Lu}\p{Ll})", NAME)
    return F.trim(F.regexp_replace(F.regexp_replace(named, rf"[^\p{{L}}\p{{N}}\s{NAME}]+", ""), r"\s+", " "))


def _template(marked: F.Column) -> F.Column:
    """Template words of a marked text, one for each of its words."""
    numbered = F.regexp_replace(F.lower(marked), r"\p{N}+", NUMBER)
    units = F.regexp_replace(numbered, rf"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?= |$)", UNIT)
    return F.regexp_replace(units, rf"{NAME}\p{{L}}+", NAME)


def template_windows(texts: DataFrame, id_column: str, text_column: str, words: int, name: str) -> DataFrame:
    """(name, windows, position, window, values): every window of a text's template, hashed.

    ``values`` holds the window's own words if it has placeholders; all but the
    first word of a name or number begin with a mark. ``windows`` is how
    many positions the text has. A shorter text is one window, and a text without words has none.
    A window with fewer than ``words`` characters outside placeholders says nothing
    about its source, so its literal words are hashed, and ``values`` is null.
    Where a name or number has several words, a second window counts them as one.
    """
    marked = texts.select(F.col(id_column).alias(name), _marked(F.col(text_column)).alias("marked"))
    shaped = marked.where("marked != ''").select(name, "marked", _template(F.col("marked")).alias("template"))
    # Each pattern begins with what it replaces, which is rare, and looks around only there.
    runs = F.regexp_replace("template",
                            f"{NAME}(?<=(?: |^){NAME} {NAME})(?= |$)|{NUMBER}(?<=(?: |^){NUMBER} {NUMBER})(?= |$)", NEXT)
    placeholders = F.regexp_replace(runs, f"[^{NAME}{NUMBER}{UNIT}{NEXT} ]+", "")
    own = F.regexp_replace("marked", rf"{NAME}(?<={NAME}\p{{L}}{{1,40}} {NAME})", NEXT)
    own = F.regexp_replace(own, r" (?=\p{N}++(?: |$))(?<=(?: |^)\p{N}{1,40} )", f" {NEXT}")
    plain = F.translate("template", NAME + NUMBER + UNIT, "")
    split = shaped.select(name, F.split(F.lower(own), " ").alias("own"), F.split("template", " ").alias("template"),
                          F.split(placeholders, " ").alias("placeholders"), F.split(plain, " ").alias("plain"))
    # Each word is hashed once; a window's hash is taken over those of its words.
    split = split.withColumn("codes", F.transform("template", lambda word: F.xxhash64(word)))
    split = split.withColumn("starts", F.expr(f"""if(array_contains(placeholders, '{NEXT}'),
        filter(sequence(1, size(own)), k -> placeholders[k - 1] != '{NEXT}'), array())"""))
    literal = f"""xxhash64(transform(split(translate(array_join(slice(own, i, {words}), ' '), '{NAME}{NEXT}', ''), ' '),
        word -> xxhash64(word)))"""

    def shown(position: str, window: str, values: str) -> str:
        return f"named_struct('position', {position}, 'window', {window}, 'values', {values})"

    coded, no_values = f"xxhash64(slice(codes, i, {words}))", "CAST(NULL AS array<string>)"
    window = f"""transform(sequence(1, greatest(size(template) - {words - 1}, 1)), i ->
        if(array_max(slice(placeholders, i, {words})) = '', {shown("i", coded, no_values)},
        if(length(array_join(slice(plain, i, {words}), '')) < {words}, {shown("i", literal, no_values)},
            {shown("i", coded, f"slice(own, i, {words})")})))"""
    slots = f"slice(starts, j, {words})"
    joined = f"""transform(filter(if(size(starts) < {words}, array(), sequence(1, size(starts) - {words - 1})), j ->
            starts[j + {words - 2}] - starts[j - 1] >= {words}
            AND length(array_join(transform({slots}, k -> plain[k - 1]), '')) >= {words}), j ->
        {shown("starts[j - 1]", f"xxhash64(transform({slots}, k -> codes[k - 1]))", f"transform({slots}, k -> own[k - 1])")})"""
    every = F.expr(f"if(size(starts) = 0, {window}, concat({window}, {joined}))")
    return split.select(name, F.greatest(F.size("template") - (words - 1), F.lit(1)).alias("windows"),
                        F.explode(every).alias("w")).select(name, "windows", "w.*")


def _consistent(all_pairs: str) -> str:
    """SQL: whether equal names correspond to equal names, and different ones to different ones."""
    pairs = rf"filter({all_pairs}, p -> NOT (p.item_values RLIKE '^\\p{{N}}' AND p.values RLIKE '^\\p{{N}}'))"
    return (f"(size({pairs}) = size(array_distinct({pairs}.item_values)) AND "
            f"size({pairs}) = size(array_distinct({pairs}.values)))")


def _telling(items: DataFrame) -> DataFrame:
    """Windows of the benchmark without those that different items share, such as common instructions.

    An item that shares most of its windows is another version of an item, and keeps all.
    """
    wording = items.groupBy("item_id").agg(F.xxhash64(F.sort_array(F.collect_set(F.struct("position", "window")))).alias("wording"))
    known = items.join(wording, "item_id")
    shared = known.groupBy("window").agg((F.count_distinct("wording") > 1).alias("shared"))
    places = known.join(shared, "window").groupBy("item_id", "position").agg(F.max("shared").alias("shared"))
    own = places.groupBy("item_id").agg(F.count_if(~F.col("shared")).cast("int").alias("own"))
    found = items.join(places, ["item_id", "position"]).join(own, "item_id").withColumn("version", F.expr("2 * own < windows"))
    return found.where("version OR NOT shared").select(
        "item_id", F.when(F.col("version"), F.col("windows")).otherwise(F.col("own")).alias("windows"), "position", "window", "values")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 8, share: float = 0.3,
                      id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, matched, windows, reworded): the items that each document contains.

    A document contains an item if it holds at least ``share`` of the item's template
    windows in one passage, with consistent values; words may be added or missing
    between windows. ``reworded`` tells whether any value differs. Rows without an id or
    text match nothing, and a repeated row counts once. Items equal in text are
    reported one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = template_windows(benchmark.where(F.col(item_column).isNotNull()), item_column, item_text_column, words, "item_id")
    items = _telling(items.distinct()).checkpoint().withColumnsRenamed({"position": "item_position", "values": "item_values"})
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    found = template_windows(docs.where(F.col(id_column).isNotNull()), id_column, text_column, words, "doc_id").drop("windows")
    met = found.join(items, "window").withColumn("shift", F.col("position") - F.col("item_position"))
    placed = ["doc_id", "item_id", "shift", "windows"]
    # Values are compared over all windows of a match; an item's length bounds how many there are.
    pairs = F.flatten(F.collect_set(F.expr("coalesce(arrays_zip(item_values, values), array())")))
    pairs = F.filter(F.array_distinct(pairs), lambda p: ~(p["item_values"].startswith(NEXT) | p["values"].startswith(NEXT)))
    shifts = met.groupBy(*placed).agg(F.collect_set("item_position").alias("positions"), pairs.alias("pairs"))
    shifts = shifts.where(_consistent("pairs"))
    # Added or missing words move the shift. Stretches twice as long as the item overlap by half, so one holds the passage.
    stretch = F.expr(f"explode(array(shift - pmod(shift, 2 * (windows + {words})), "
                     f"shift - pmod(shift + windows + {words}, 2 * (windows + {words}))))")
    passages = shifts.withColumn("stretch", stretch).groupBy("doc_id", "item_id", "windows", "stretch").agg(
        F.sum(F.size("positions")).alias("most"),
        F.sort_array(F.collect_list(F.struct(F.size("positions").alias("matched"), "shift", "positions", "pairs")), False).alias("found"))
    # The shift with most windows comes first; others join it as long as all values stay consistent.
    joined = F.expr(f"""aggregate(found, named_struct('positions', slice(found[0].positions, 1, 0), 'pairs', slice(found[0].pairs, 1, 0)),
        (passage, s) -> transform(array(array_union(passage.pairs, s.pairs)), pairs -> if({_consistent("pairs")},
            named_struct('positions', array_union(passage.positions, s.positions), 'pairs', pairs), passage))[0])""")
    matches = passages.where(F.col("most") >= share * F.col("windows")).select("doc_id", "item_id", "windows", joined.alias("passage"))
    matches = matches.select("doc_id", "item_id", "windows", F.size("passage.positions").alias("matched"), "passage.pairs")
    return matches.where(F.col("matched") >= share * F.col("windows")).groupBy("doc_id", "item_id").agg(
        F.max("matched").cast("bigint").alias("matched"), F.max("windows").alias("windows"),
        F.min(F.expr("exists(pairs, p -> p.item_values != p.values)")).alias("reworded"))
