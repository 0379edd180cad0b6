"""Repair of the turn structure of chat conversations, at the least cost.

A good conversation has an optional system row, then user and assistant rows in turn, and ends with
the assistant: its role initials read ``(s?(ua)+)?``.  Rows may be kept (K, costs 0), given the role
user or assistant (R, 1) or deleted (D, 2), and empty rows may be inserted (I, 5).  Blank rows and
repeated ones must go; a truncated row that stays costs 5 more.

The cheapest edits come from weighted CYK parsing.  A nonterminal ``(p, q)`` stands for the spans that
lead the wanted pattern from state ``p`` to state ``q``; its rules in Chomsky normal form are
``(p, q) -> (p, r) (r, q)``.  A cell of the chart holds the least ``(cost, audit)``, where the audit
lists the initials of the edits; insertions are closed over at the ends of every row.  As all states
are nonterminals, every split of a span gives the same cell, so one split is enough: cells are combined
bottom-up over spans of 1, 2, 4, ... rows.

Rows are taken by ``turn`` (null first; equal turns by role and a digest of the text).  Null roles and
texts count as one space.  A null ``conv_id`` is a conversation of its own; an empty table has none.
Columns other than ``conv_id, turn, role, text`` are ignored.

Faults are found by aggregation and joins, and a conversation comes together only as a string of two
characters per row.  Its repaired rows are written by one task, which reads them in order and holds
none of them: the digest of a conversation cannot be computed in parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.runs import slices
from shelfmark.session import materialize

RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: States of the pattern: nothing yet, after the system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a row of each role initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

FINE, BLANK, DUPLICATE, TRUNCATED = "-bdt"
_SPACE = r"\x20\x09-\x0D"
_FIRST = -(2 ** 63)

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of a span from the cells of its two parts."""
    found: Cell = {}
    for ((p, r), (cost, audit)), q in product(left.items(), STATES):
        if (more := right.get((r, q))) is not None:
            option = cost + more[0], audit + more[1]
            found[p, q] = min(found.get((p, q), option), option)
    return found


def _insertions() -> Cell:
    """What it takes to get from state to state by inserted rows alone."""
    nothing = {(p, p): (0, "") for p in STATES}
    once = nothing | {(p, q): (INSERT_COST, "I") for (p, role), q in NEXT.items() if role != "s"}
    return joined(once, joined(once, once))


INSERTED = _insertions()


def row_cell(row: str) -> Cell:
    """The cell of one row, given as its role initial (o: another) and its fault."""
    initial, fault = row
    edits = {(p, p): (DELETE_COST, "D") for p in STATES}
    if fault in (FINE, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (p, role), q in NEXT.items():
            options = [(extra, "K")] if role == initial else []
            options += [(RETYPE_COST + extra, "R")] if role != "s" else []
            if options:
                edits[p, q] = min(options)
    return joined(joined(INSERTED, edits), INSERTED)


@lru_cache(1 << 14)
def _short_span(rows: str) -> Cell:
    return _span(rows)


def _span(rows: str) -> Cell:
    if len(rows) == 2:
        return row_cell(rows)
    half = 1 << (len(rows) // 2 - 1).bit_length()  # characters of the largest power of two of rows below all
    parse = _short_span if half <= 32 else _span
    return joined(parse(rows[:half]), parse(rows[half:]))


def cheapest(rows: str) -> tuple[int, str]:
    """Least ``(cost, audit)`` that repairs a conversation of two characters per row."""
    cells = (_short_span if len(rows) <= 32 else _span)(rows) if rows else INSERTED
    return min(cells[START, q] for q in (START, ASSISTANT) if (START, q) in cells)


def illegal_pairs(rows: str) -> int:
    """Neighbouring rows whose role initials are not su, ua or au."""
    initials = rows[::2]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


def ordered(turns: DataFrame) -> DataFrame:
    """The rows with nulls replaced: ``conv_id, at, role, digest, text, turn``; ``at, role, digest`` order them."""
    text = F.coalesce(turns["text"], F.lit(" "))
    return turns.select("conv_id", F.coalesce(turns["turn"], F.lit(_FIRST)).cast("long").alias("at"),
                        F.coalesce(turns["role"], F.lit(" ")).alias("role"), F.sha2(text, 256).alias("digest"),
                        text.alias("text"), turns["turn"].cast("long").alias("turn"))


def _coded(rows: DataFrame) -> DataFrame:
    """``conv_id, at, role, digest, code`` with two characters for each of equal rows of a turn."""
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK)
             .when(F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), FINE).otherwise(TRUNCATED))
    facts = rows.select("conv_id", "at", "role", "digest", fault.alias("fault"))
    alike = materialize(facts.groupBy("conv_id", "at", "role", "digest", "fault").agg(F.count("*").cast("int").alias("n")))
    first = (alike.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first_at"), F.count("*").alias("turns"))
             .filter("turns > 1").select(*[F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "digest")], "first_at"))
    seen = alike.join(first, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role"))
                      & (F.col("digest") == F.col("_digest")), "left")
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("o")
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    one = F.when(F.col("at") > F.col("first_at"), again).otherwise(F.col("fault"))
    return seen.select("conv_id", "at", "role", "digest",
                       F.concat(initial, one, F.repeat(F.concat(initial, again), F.col("n") - 1)).alias("code"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the codes of neighbouring rows of a conversation, in sorted batches."""
    for batch in batches:
        ids = batch.column("conv_id")
        changes = pc.invert(pc.fill_null(pc.equal(ids[1:], ids[:-1]), False))
        both_null = pc.and_(pc.is_null(ids[1:]), pc.is_null(ids[:-1]))
        starts = [0, *(pc.indices_nonzero(pc.and_(changes, pc.invert(both_null))).to_numpy() + 1).tolist()] if len(ids) else []
        codes = batch.column("code").to_pylist()
        ends = [*starts[1:], len(codes)]
        yield pa.record_batch([*(batch.column(c).take(pa.array(starts, pa.int64())) for c in ("conv_id", "at", "role", "digest")),
                               pa.array(["".join(codes[a:b]) for a, b in zip(starts, ends, strict=False)], pa.string())],
                              ["conv_id", "at", "role", "digest", "code"])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("code").to_pylist()
        repairs = [cheapest(r) for r in rows]
        counts = [pa.array([r[1::2].count(fault) for r in rows], pa.int64()) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        yield pa.record_batch([batch.column("conv_id"), batch.column("gaps"), *counts,
                               pa.array([illegal_pairs(r) for r in rows], pa.int64()),
                               pa.array([c for c, _ in repairs], pa.int64()), pa.array([a for _, a in repairs], pa.string())],
                              ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing turn numbers, rows by
    their first fault, neighbours whose roles do not follow each other, and the edits.
    """
    rows = ordered(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "at", "role", "digest"]
    pieces = (materialize(_coded(rows)).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_pieces, f"conv_id {kind}, at long, role string, digest string, code string"))
    # A piece covers a part of a sorted partition, so there are few for any conversation.
    parts = F.sort_array(F.collect_list(F.struct("at", "role", "digest", "code")))
    codes = pieces.groupBy("conv_id").agg(F.array_join(parts["code"], "").alias("code"))
    numbers = rows.groupBy(F.col("conv_id").alias("id")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    both = codes.join(numbers, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "code")
    return both.mapInArrow(_reports, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                                     "illegal long, cost long, audit string")


class _Editor:
    """Applies the edits of an audit to the rows of a conversation as they pass."""

    def __init__(self, conv_id, audit: str):
        self.conv_id, self.audit, self.at, self.position, self.last = conv_id, audit, 0, 0, ""

    def _put(self, edit: str, turn, role: str | None, text: str) -> tuple:
        role = role if role is not None else "assistant" if self.last == "u" else "user"
        self.position, self.last = self.position + 1, role[:1]
        return self.conv_id, self.position, edit, turn, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.audit.startswith("I", self.at):
            self.at += 1
            yield self._put("I", None, None, "")

    def row(self, turn, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit != "D":
            yield self._put(edit, turn, role if edit == "K" else None, text)


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of the repaired conversations: ``conv_id, position, edit, turn, role, text``.

    ``position`` counts from 1; inserted rows have no ``turn``.  A conversation is in one partition, in order.
    """
    kind = turns.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, position long, edit string, turn long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, types = None, None
        for batch in slices(batches, "text"):
            types = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("position", pa.int64()), ("edit", pa.string()),
                               ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            out = []
            for conv_id, audit, turn, role, text in zip(*(batch.column(c).to_pylist() for c in
                                                          ("conv_id", "audit", "turn", "role", "text")), strict=True):
                if audit is None:
                    out += editor.row(turn, role, text)
                    continue
                out += editor.inserted() if editor else ()
                editor = _Editor(conv_id, audit)
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, r, strict=True)) for r in out], types)
        if editor:
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, r, strict=True)) for r in editor.inserted()], types)

    rows = ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", F.lit(None).cast("long").alias("at"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("digest"), F.lit(None).cast("string").alias("text"),
                         F.lit(None).cast("long").alias("turn"), "audit")
    # Nulls sort first, so the audit comes before the rows it applies to.
    return (rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "at", "role", "digest")
            .mapInArrow(run, schema))


def digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the repaired ``role:text`` rows joined by line breaks."""
    rows = repaired(turns, plans)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, ids = None, None, None
        for batch in batches:
            done, ids = [], batch.column("conv_id").type
            for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in
                                                       ("conv_id", "position", "role", "text")), strict=True):
                if position == 1:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield pa.record_batch([pa.array([i for i, _ in done], ids), pa.array([d for _, d in done], pa.string())],
                                  ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.record_batch([pa.array([current], ids), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    # No shuffle comes between, so the rows still pass in order.
    found = rows.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "id")
    return plans.select("conv_id").join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def repair_reports(turns: DataFrame) -> DataFrame:
    """:func:`repair_plans` with the digest of every repaired conversation."""
    plans = materialize(repair_plans(turns))
    found = digests(turns, plans).withColumnRenamed("conv_id", "id")
    return plans.join(found, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
