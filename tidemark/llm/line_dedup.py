"""Lines that repeat an earlier line of the corpus, exactly or within a few edits.

Near matches come from a segment-partition join. A line is cut into one segment
more than edits are allowed, so a line within that distance still holds one
segment unchanged, moved by at most as many places as lengths and edits allow.
Segments are indexed by number, line length and content; every line probes
the index with the few substrings that can match. Pairs that meet are verified by
a banded edit distance whose band lies in the bits of one number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

#: Letters counted to tell lines apart before their texts are compared; an edit changes two counts at most.
_COUNTED = "entahorsildum"

#: Most lines whose texts are looked up by sending their codes to every executor; beyond it texts are shuffled.
BROADCAST_LINES = 1_000_000


def within_edits(a: str, b: str, edits: int) -> str:
    """SQL: whether two strings are at most ``edits`` (up to 3) insertions, deletions or substitutions apart.

    Row k of the state says which diagonals of the band are reached with k edits;
    all rows lie side by side in one number and advance together by a character.
    """
    width = 3 * edits + 2
    band = (1 << 2 * edits + 1) - 1
    copies = sum(1 << k * width for k in range(edits + 1))
    start = sum(1 << k * width + edits + j for k in range(edits + 1) for j in range(k + 1))
    equal = " + ".join(f"if(get(p.y, i + {d - edits}) <=> get(p.x, i), {1 << d}L, 0L)" for d in range(2 * edits + 1))
    # A match keeps its diagonal; a substitution too, and a deletion moves one back, for one edit more.
    step = f"(s & (m * {copies}L)) | shiftleft(s, {width}) | shiftleft(s, {width - 1})"
    inserted = " | ".join(f"shiftleft(t & {band * copies}L, {k * (width + 1)})" for k in range(edits + 1))
    advance = f"transform(array({step}), t -> ({inserted}) & {band * copies}L)[0]"
    reached = f"aggregate(transform(sequence(0, size(p.x) - 1), i -> {equal}), {start}L, (s, m) -> {advance})"
    last = f"{edits * width + edits} + size(p.y) - size(p.x)"
    characters = ", ".join(f"regexp_extract_all({text}, '(?s).', 0) AS {name}" for text, name in ((a, "x"), (b, "y")))
    return (f"abs(length({a}) - length({b})) <= {edits} AND (length({a}) = 0 OR "
            f"exists(array(struct({characters})), p -> shiftright({reached}, {last}) & 1 = 1))")


def _segment(length: str, i: int, edits: int) -> tuple[str, str]:
    """SQL for the first character and the length of segment i of a line."""
    begin = f"({i} * ({length}) DIV {edits + 1})"
    return begin, f"({i + 1} * ({length}) DIV {edits + 1} - {begin})"


def segment_keys(edits: int) -> str:
    """SQL: (key, own) for all substrings of ``line`` that can equal a segment of a line no longer than it.

    ``own`` marks the line's own segments: two lines meet where one of them holds its own.
    """
    keys = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            begin, length = _segment(f"size - {shorter}", i, edits)
            left, right = i, edits - i
            for moved in range(max(-left, shorter - right), min(left, shorter + right) + 1):
                substring = f"substring(line, {begin} + {moved} + 1, {length})"
                own = 1 if shorter == moved == 0 else 0
                keys.append(f"struct(xxhash64({i}, size - {shorter}, {substring}) AS key, {own}L AS own)")
    return f"array({', '.join(keys)})"


def _document_key(id_column: str, text_column: str) -> F.Column:
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every line that isn't blank, with its place."""
    lines = docs.where(F.col(text_column).isNotNull()).select(
        _document_key(id_column, text_column).alias("doc"), F.posexplode(F.split(text_column, "\n")).alias("number", "line"))
    lines = lines.where(F.col("line").rlike(r"\S"))
    return lines.select(F.struct("doc", "number").alias("place"), "line", F.length("line").alias("size"),
                        F.xxhash64("line").alias("code"))


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """(code, other): all pairs of different lines at most ``edits`` apart, from (line, size, code)."""
    # The last three bits of the length and of each count do: they never make lines seem further apart.
    measures = ["size", *(f"(size - length(replace(line, '{c}', '')))" for c in _COUNTED)]
    mark = " + ".join(f"shiftleft({measure} & 7L, {3 * k + 1})" for k, measure in enumerate(measures))
    marked = lines.select("line", "size", "code", F.expr(mark).alias("mark"))
    keys = marked.select("code", "mark", F.explode(F.expr(segment_keys(edits))).alias("segment")).select(
        F.col("segment.key").alias("key"), "code", (F.col("mark") + F.col("segment.own")).alias("mark"))
    # Counting letters costs most, so both sides of the join read the same shuffled rows.
    probes = keys.repartition("key").distinct()
    index = probes.select("key", F.col("code").alias("other"), F.col("mark").alias("other_mark"))
    apart = [f"((shiftright(mark, {3 * k + 1}) - shiftright(other_mark, {3 * k + 1})) & 7)" for k in range(len(measures))]
    counts = " + ".join(f"least({d}, 8 - {d})" for d in apart[1:])
    # Keys hold the length they aim at, so of two lines that differ in length the shorter one's segment is met.
    met = probes.join(index, "key").where(f"(mark | other_mark) & 1 = 1 AND code != other AND "
                                          f"({apart[0]} > 0 OR code > other) AND {counts} <= {2 * edits}")
    pairs = met.select(F.greatest("code", "other").alias("code"), F.least("code", "other").alias("other")).distinct().checkpoint()
    codes = pairs.select(F.explode(F.array("code", "other")).alias("code")).distinct()
    if codes.count() <= BROADCAST_LINES:
        codes = F.broadcast(codes)
    texts = lines.join(codes, "code", "left_semi").select("code", "line").dropDuplicates(["code"]).checkpoint()
    compared = pairs.join(texts, "code").join(
        texts.select(F.col("code").alias("other"), F.col("line").alias("other_line")), "other")
    # Pairs are small but take long to compare: deal them to all tasks, or they end up in one.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = compared.repartition(tasks).checkpoint()
    return dealt.where(within_edits("line", "other_line", edits)).select("code", "other")


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 40, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document with a line that an earlier line of the corpus equals or nearly equals.

    Returns (doc_id, text_hash, repeats); ``repeats`` lists the line number (from
    0), and the document and line number of the earliest line within ``edits``.
    Lines are in the order of document id and line number, and the first of equal
    lines stays. Lines under ``min_chars`` characters only repeat equal lines, as
    a few edits make another line of them. Blank lines never count as repeats. Rows
    alike in id and text are one document; null and empty texts have no lines.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, id_column, text_column)
    long = F.col("size") >= min_chars
    known = lines.groupBy("code").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"),
                                      F.max(long).alias("long")).checkpoint()
    total = known.where("long").agg(F.sum("times")).first()[0] or 0
    # At most 10,000 lines can each make up over a ten-thousandth of all; of these only the first is searched.
    common = known.where("long").where(F.col("times") * 10_000 > total).where("times > 1").select("code", "first")
    searched = lines.where(long).join(F.broadcast(common), "code", "left").where("first IS NULL OR first = place")
    near = near_lines(searched.select("line", "size", "code"), edits).checkpoint()
    either = near.unionByName(near.select(F.col("other").alias("code"), F.col("code").alias("other")))
    earliest = either.join(known.select(F.col("code").alias("other"), F.col("first").alias("near")), "other").groupBy(
        "code").agg(F.min("near").alias("near"))
    repeated = known.join(earliest, "code", "left").where("times > 1 OR near < first").select(
        "code", "first", F.least("first", "near").alias("origin"))
    found = lines.select("place", "code").join(repeated, "code").where("place != first OR origin < first")
    return found.groupBy("place.doc").agg(F.sort_array(F.collect_set(F.struct(
        F.col("place.number").alias("line"), F.col("origin.doc.id").alias("first_doc"),
        F.col("origin.number").alias("first_line")))).alias("repeats")).select(
        F.col("doc.id").alias("doc_id"), F.col("doc.text_hash").alias("text_hash"), "repeats")


def without_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 40, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """``docs`` without repeated lines; a document of which all lines repeat is left out.

    Lines under ``min_chars`` characters go only with their whole document: closing
    brackets, headings and list marks occur everywhere, and what stays needs its own.
    All columns stay, and documents without repeats, among them null and empty
    texts, come back unchanged.
    """
    repeats = repeated_lines(docs, edits, min_chars, id_column, text_column).select(
        F.struct(F.col("doc_id").alias("id"), "text_hash").alias("doc"), F.col("repeats.line").alias("gone"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), _document_key(id_column, text_column).alias("doc"))
    joined = rows.join(repeats, rows["doc"].eqNullSafe(repeats["doc"]), "left").select("row", "gone")
    text = F.col(f"row.{text_column}")
    lines = f"split(row.`{text_column}`, '\\n')"
    fresh = F.expr(rf"size(filter({lines}, l -> l RLIKE '\\S')) > size(gone)")
    kept = F.expr(f"array_join(filter({lines}, (l, i) -> length(l) < {min_chars} OR NOT array_contains(gone, i)), '\\n')")
    cleaned = joined.where(F.col("gone").isNull() | fresh)
    cleaned = cleaned.withColumn("rest", F.when(F.col("gone").isNull(), text).otherwise(kept))
    return cleaned.select(*[(F.col("rest") if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
