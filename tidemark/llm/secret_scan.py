"""Secrets in whole texts: exact patterns, and a character network that judges every other candidate.

The patterns find assignments of credentials, access keys and long hexadecimal
strings. Every other long run of credential characters that holds a digit is a
candidate. A convolutional network reads each candidate with the text around it.
It learns from all labelled findings of the scan itself: those that a pattern
confirms, and those that none does. There are two such networks, so that each finding
is judged by one that never learnt it, also when the threshold is set.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_network import ByteNetwork, Training
from tidemark.session import ensure_checkpoint_dir

#: Kinds of findings in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_DIGIT = re.compile(r"[0-9]")

BEFORE, AFTER = 48, 16


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def in_context(text: str, start: int, end: int) -> str:
    """A candidate between markers, with the text around it."""
    return f"{text[max(0, start - BEFORE):start]}\x01{text[start:end]}\x02{text[end:end + AFTER]}"


def half_of(context: str) -> int:
    """Which half of all candidates one belongs to, 0 or 1."""
    return zlib.crc32(context.encode("utf-8", "replace")) & 1


def candidates(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, end, label) of every candidate; label 1 where a pattern match overlaps it."""
    at, reach = 0, 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if not _DIGIT.search(text, start, end):
            continue
        while at < len(found) and found[at][0] < end:
            reach = max(reach, found[at][2])
            at += 1
        yield start, end, int(reach > start)


def _span_columns(found: list[list[tuple[int, int, int]]]) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in row] for row in found], kind)


_SPANS = "array<struct<start: int, kind: int, end: int>>"
_CANDIDATES = "array<struct<start: int, end: int, label: int, context: string, half: int>>"


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, found, candidates) for every row: pattern matches, and all candidates in context."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), ("context", pa.string()),
                             ("half", pa.int32())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, judged = [], []
            for cell in batch.column("text"):
                text = cell.as_py() or ""
                spans.append(base_findings(text))
                judged.append([{"start": s, "end": e, "label": label, "context": context, "half": half_of(context)}
                               for s, e, label in candidates(text, spans[-1]) for context in [in_context(text, s, e)]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _span_columns(spans), pa.array(judged, kind)],
                                             ["doc_id", "found", "candidates"])

    return rows.mapInArrow(
        read, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, found {_SPANS}, candidates {_CANDIDATES}")


@dataclass
class Judge:
    """Two networks, each for the candidates of one half, and the log-odds from which one counts as a secret."""

    networks: list[ByteNetwork]
    threshold: float
    #: How many different candidates the networks learnt from.
    learnt: int

    def odds(self, contexts: list[str], halves: list[int]) -> np.ndarray:
        """Log-odds of each candidate, from the network that didn't learn from its half."""
        found, halves = np.empty(len(contexts)), np.asarray(halves)
        for half, network in enumerate(self.networks):
            mine = np.flatnonzero(halves == half)
            found[mine] = network.log_odds([contexts[i] for i in mine])
        return found


def _read(trainings: list[Training], rates: list[float], rows: DataFrame) -> int:
    """Let every task read its rows once for each rate, and go on from the averages of the tasks; how many rows were read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [row for batch in batches for row in batch.to_pylist()]
        for half, training in enumerate(trainings):
            mine = [row for row in table if row["half"] != half]
            if not mine:
                continue
            texts = [row["context"].encode("utf-8", "replace") for row in mine]
            labels = np.array([row["label"] for row in mine], np.float32)
            for rate in rates:
                rng = np.random.default_rng(int(training.steps))
                kinds = [rng.permutation(np.flatnonzero(labels == label)) for label in (0, 1)]
                # The rarer kind is read again until both are read equally often.
                order = np.concatenate([np.resize(kind, max(map(len, kinds))) for kind in kinds if len(kind)])
                training.read(texts, labels, rng.permutation(order), rate)
            yield pa.RecordBatch.from_arrays([pa.array([half]), pa.array([training.state.tolist()]), pa.array([len(mine)])],
                                             ["half", "state", "rows"])

    states = rows.mapInArrow(read, "half bigint, state array<double>, rows bigint")
    numbers = states.select("half", "rows", F.posexplode("state"))
    # Sums of sorted numbers don't depend on which task ends first.
    total = F.aggregate(F.array_sort(F.collect_list("col")), F.lit(0.0), lambda a, b: a + b)
    means = numbers.groupBy("half", "pos").agg((total / F.count("col")).alias("mean"), F.sum("rows").alias("rows")).toArrow()
    means = means.sort_by([("half", "ascending"), ("pos", "ascending")])
    half, mean, read_rows = (means[name].to_numpy() for name in ("half", "mean", "rows"))
    for at, training in enumerate(trainings):
        training.state = mean[half == at]
    return int(sum(read_rows[half == at][0] for at in range(len(trainings))))


def train_judge(scanned: DataFrame, share: int = 12_000, steps: int = 1000, recall: float = 0.99) -> Judge | None:
    """Learn from all different candidates, labelled by whether a pattern confirms them.

    Unconfirmed ones may be secrets all the same, so none is judged by a network that learnt it
    as harmless: there are two, and each judges the half that the other learns from. A task
    reads about ``share`` candidates; if there are several, all go on from the average of their
    networks after every reading. There are eight readings, or more until each task has made
    about ``steps`` steps. The threshold finds the share ``recall`` of all confirmed candidates. If all but
    a hundredth of the unconfirmed ones lie below that, it is halfway between. None without enough of both kinds.
    """
    every = scanned.select(F.explode("candidates").alias("c")).select("c.context", "c.label", "c.half").distinct().checkpoint()
    counts = {(r["label"], r["half"]): r["count"] for r in every.groupBy("label", "half").count().collect()}
    if len(counts) < 4 or min(counts[label, 0] + counts[label, 1] for label in (0, 1)) < 8:
        return None
    shares = -(-sum(counts.values()) // share)
    readings = max(8, -(-steps // max(1, sum(counts.values()) // shares // 64)))
    rows = every.repartition(shares, "context").sortWithinPartitions("context", "label").checkpoint()
    trainings = [Training(ByteNetwork(seed=1)) for _ in range(2)]
    rates = [3e-3 * (1 - reading / readings) for reading in range(readings)]
    for some in [rates] if shares == 1 else [[rate] for rate in rates]:
        learnt = _read(trainings, some, rows)
    judge = Judge([training.network for training in trainings], 0.0, learnt)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = judge.odds(batch.column("context").to_pylist(), batch.column("half").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(odds)], ["label", "odds"])

    # Rounded odds have few different values, so their exact percentiles need little memory.
    ends = every.mapInArrow(check, "label int, odds double").groupBy("label").agg(
        F.percentile(F.round("odds", 2), [1 - recall, 0.99]).alias("odds")).collect()
    ends = {r["label"]: r["odds"] for r in ends}
    judge.threshold = min((ends[0][1] + ends[1][0]) / 2, ends[1][0])
    return judge


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of every row: (doc_id, found, base), arrays of (start, kind, end) in code points.

    ``base`` holds the pattern matches and ``found`` also what the network adds. A
    null text counts as empty; a repeated row gets the same answer each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scanned = scan(docs, id_column, text_column).checkpoint()
    judge = train_judge(scanned)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(s["start"], s["kind"], s["end"]) for s in row] for row in batch.column("found").to_pylist()]
            open_cases = [(row, c) for row, held in enumerate(batch.column("candidates").to_pylist()) for c in held
                          if not c["label"]]
            if judge and open_cases:
                odds = judge.odds([c["context"] for _, c in open_cases], [c["half"] for _, c in open_cases])
                for (row, c), odd in zip(open_cases, odds):
                    if odd >= judge.threshold:
                        found[row].append((c["start"], KINDS.index("model"), c["end"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _span_columns([sorted(row) for row in found]), batch.column("found")],
                ["doc_id", "found", "base"])

    kind = scanned.schema["doc_id"].dataType.simpleString()
    return scanned.mapInArrow(decide, f"doc_id {kind}, found {_SPANS}, base {_SPANS}")


def listed(spans: str) -> F.Column:
    """Findings as text, ``kind:start:end`` joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat(array({names})[s.kind], ':', s.start, ':', s.end)), ',')")


def counted(spans: str, kind: str) -> F.Column:
    """How many findings are of a kind."""
    return F.expr(f"size(filter({spans}, s -> s.kind = {KINDS.index(kind)}))").cast("bigint")
