"""Repairs the structure of conversations with the fewest edits, by weighted interval parsing.

A good conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Its automaton gives a grammar in Chomsky normal form: the symbol (p, q)
covers all turns that lead from state p to state q, and (p, q) -> (p, r) (r, q) joins two
spans for any r. A cell holds the cheapest edits of a span for one symbol, with insertions
already closed in. Every split of a span gives the same cells, so spans are combined
bottom-up by halves. Conversations longer than one partition meet as a few finished spans.

Edits are written K (keep), R (give another role), D (delete) and I (insert an empty turn).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import new_work_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
STATES = range(4)  # nothing yet, after a system, user or assistant turn
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
LEGAL = ("su", "ua", "au")

Cells = tuple[tuple[int, str] | None, ...]  # by 4 * p + q; None where no edits lead from p to q


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together: least cost first, then the least text of edits."""
    out = []
    for p in STATES:
        for q in STATES:
            ways = [(a[0] + b[0], a[1] + b[1]) for r in STATES
                    if (a := left[4 * p + r]) is not None and (b := right[4 * r + q]) is not None]
            out.append(min(ways, default=None))
    return tuple(out)


def _steps(moves: list[tuple[int, int, int, str]]) -> Cells:
    cells: list[tuple[int, str] | None] = [None] * 16
    for p, q, cost, edit in moves:
        cells[4 * p + q] = min(cells[4 * p + q] or (cost, edit), (cost, edit))
    return tuple(cells)


@lru_cache
def insertions() -> Cells:
    """The fewest inserted turns, none included, that lead from one state to another."""
    moves = [(p, p, 0, "") for p in STATES] + [(p, q, INSERT, "I") for (p, initial), q in NEXT.items() if initial != "s"]
    once = _steps(moves)
    twice = combine(once, once)
    return combine(twice, twice)


@lru_cache
def turn_cells(kind: str) -> Cells:
    """Cells of one turn, given as the initial of its role and its fault (b, d, t or a blank)."""
    initial, fault = kind
    moves = [(p, p, DELETE, "D") for p in STATES]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for (p, role), q in NEXT.items():
            if role == initial:
                moves.append((p, q, KEEP + extra, "K"))
            if role != "s":
                moves.append((p, q, REROLE + extra, "R"))
    return combine(combine(insertions(), _steps(moves)), insertions())


@lru_cache(50_000)
def _short_span(kinds: str) -> Cells:
    return combine_all([turn_cells(kinds[i:i + 2]) for i in range(0, len(kinds), 2)])


def combine_all(spans: list[Cells]) -> Cells:
    """Combines neighbours until one span is left."""
    while len(spans) > 1:
        spans = [combine(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


def span_cells(kinds: str) -> Cells:
    """Cells of a span of turns, each given by two characters; short spans are remembered."""
    return combine_all([_short_span(kinds[i:i + 16]) for i in range(0, len(kinds), 16)])


def _illegal(initials: str) -> int:
    return sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Stores the turns in order: ``conv_id``, ``at`` (grows with the order), ``turn``, ``role``, ``text``, ``copies``.

    Turns are ordered by number, nulls first, then by role and text. Equal rows become one with
    their number. Null roles and texts are empty. A long conversation spreads over many partitions.
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    path = new_work_dir(spark, "ordered-turns")
    (rows.groupBy(*order).agg(F.count("*").alias("copies")).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path)


def find_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``at``, ``turn``, ``copies``, role ``initial`` and first ``fault`` of each of :func:`ordered_turns`.

    Faults are b (blank), d (a turn with this role and text came before) and t (truncated: the text
    does not end with a full stop, exclamation or question mark), or a blank where there is none.
    """
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = ordered.select(
        "conv_id", "at", "turn", "copies", said.alias("said"), F.substring("role", 1, 1).alias("initial"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise(" ").alias("fault"))
    first = rows.groupBy("conv_id", "said").agg(F.min("at").alias("first"))
    again = (F.col("at") > F.col("first")) & (F.col("fault") != "b")
    return rows.join(first, ["conv_id", "said"]).select(
        "conv_id", "at", "turn", "copies", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
        .alias("initial"), F.when(again, "d").otherwise(F.col("fault")).alias("fault"))


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``conv_id``, the ``cost`` and text (``audit``) of its cheapest edits, and the number of ``illegal`` neighbours."""
    more = F.when(F.col("fault") == "b", "b").otherwise("d")
    kinds = F.concat("initial", "fault", F.repeat(F.concat("initial", more), F.col("copies").cast("int") - 1))
    part = F.shiftright("at", 33)  # the partition that monotonically_increasing_id has put there
    spans = (faults.select("conv_id", part.alias("part"), F.struct("at", kinds.alias("kinds")).alias("k"))
             .groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("k")).alias("k"))
             .select("conv_id", "part", F.array_join("k.kinds", "").alias("kinds")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.struct([("cost", pa.int64()), ("audit", pa.string())])
        for batch in batches:
            rows = []
            for kinds in batch.column(2).to_pylist():
                cells = [c and {"cost": c[0], "audit": c[1]} for c in span_cells(kinds)]
                rows.append((cells, kinds[0] + kinds[-2], _illegal(kinds[::2])))
            cells, ends, illegal = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cells, pa.list_(cell)), pa.array(ends, pa.string()),
                 pa.array(illegal, pa.int64())], ["conv_id", "part", "cells", "ends", "illegal"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column(1).to_pylist():
                whole = combine_all([tuple(c and (c["cost"], c["audit"]) for c in s["cells"]) for s in spans])
                between = sum(a["ends"][1] + b["ends"][0] not in LEGAL for a, b in zip(spans, spans[1:]))
                rows.append((*min(whole[q] for q in COMPLETE if whole[q]), between + sum(s["illegal"] for s in spans)))
            cost, audit, illegal = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(illegal, pa.int64())],
                ["conv_id", "cost", "audit", "illegal"])

    parsed = spans.mapInArrow(
        parse, "conv_id bigint, part bigint, cells array<struct<cost: bigint, audit: string>>, ends string, illegal bigint")
    return (parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "cells", "ends", "illegal"))))
            .mapInArrow(finish, "conv_id bigint, cost bigint, audit string, illegal bigint"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str, str]]:
    """Repaired turns as (conv_id, edit, role, text), from rows in which a conversation's edits come before its turns.

    Each conversation begins with a row without an edit, so that emptied ones are seen as well.
    """
    conv = None
    for batch in batches:
        for conv_id, _, role, text, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conv:
                conv, audit, done, state = conv_id, text, 0, 0
                yield conv, "", "", ""
                continue
            while copies or audit[done:done + 1] == "I":
                edit = audit[done]
                done += 1
                copies -= edit != "I"
                if edit != "D":
                    new_role = role if edit == "K" else "assistant" if state == 2 else "user"
                    state = NEXT[state, new_role[0]]
                    yield conv, edit, new_role, "" if edit == "I" else text


def _with_edits(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """Every conversation's turns in order, behind a row with its edits."""
    first = edits.select("conv_id", F.lit(-1).cast("bigint").alias("at"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit(0).cast("bigint").alias("copies"))
    return (ordered.select("conv_id", "at", "role", "text", "copies").unionByName(first)
            .repartition("conv_id").sortWithinPartitions("conv_id", "at"))


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that are left after the edits: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))

        rows, place, size = [], 0, 0
        for conv_id, edit, role, text in _edited(batches):
            if not edit:
                place = 0
                continue
            rows.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text})
            place, size = place + 1, size + len(text) + 100
            if size > 4_000_000:
                yield batch()
                rows, size = [], 0
        yield batch()

    return _with_edits(ordered, edits).mapInArrow(
        write, "conv_id bigint, place bigint, edit string, role string, text string")


def repaired_digests(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its repaired ``role:text`` lines, which are read once and never held together."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(done[0::2], pa.int64()), pa.array(done[1::2], pa.string())], ["conv_id", "repaired_sha256"])

        done, conv, own, between = [], None, None, ""
        for conv_id, edit, role, text in _edited(batches):
            if edit:
                own.update(f"{between}{role}:{text}".encode())
                between = "\n"
                continue
            if own is not None:
                done += [conv, own.hexdigest()]
            if len(done) > 20_000:
                yield batch()
                done = []
            conv, own, between = conv_id, hashlib.sha256(), ""
        if own is not None:
            done += [conv, own.hexdigest()]
        yield batch()

    return _with_edits(ordered, edits).mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their first
    fault, ``illegal`` neighbours whose roles may not follow each other. Blank and repeated turns are always
    deleted. Columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored; an empty table gives none.
    """
    ordered = ordered_turns(turns)
    path = new_work_dir(turns.sparkSession, "turn-faults")
    find_faults(ordered).write.parquet(path)
    faults = turns.sparkSession.read.parquet(path)
    # Only the first of equal rows can have a fault other than being a repeat.
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("fault") == "b", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == "d", F.col("copies")).when(F.col("fault") == "b", 0).otherwise(F.col("copies") - 1))
        .alias("duplicate"),
        F.count_if(F.col("fault") == "t").alias("truncated"))
    path = new_work_dir(turns.sparkSession, "turn-edits")
    cheapest_edits(faults).write.parquet(path)
    edits = turns.sparkSession.read.parquet(path)
    return counts.join(edits, "conv_id").join(repaired_digests(ordered, edits), "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
