"""Cheapest repair of conversations to an optional system turn followed by user-assistant pairs.

Each row may be kept, given another role or deleted, and empty turns may be
inserted. A repair is a derivation: from "the first i rows are repaired and the
last role is r" follows the same for row i + 1, at the price of one edit. Following
Knuth's generalisation of shortest paths, an agenda holds derived items by cost and
then by the letters of their edits; both only grow along a derivation, so the first
complete repair taken from the agenda is the cheapest, with the least letters among
equals. Sound conversations cost nothing and take one step per row.

Rows reach a task in order and are repaired in blocks, so that a conversation of any
length needs memory for its edits only.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANKS = " \t\n\x0b\x0c\r"
# The role that may follow each last role; "" is the start, where a system turn may stand too.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
BLOCK_ROWS = 1000
ROWS_AT_ONCE = 500


@dataclass
class Turn:
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or none


def fault_of(text: str, seen: bool) -> str:
    """The first fault of a row: no visible character, a repeated row, or no closing punctuation."""
    visible = text.rstrip(BLANKS)
    if not visible:
        return "blank"
    if seen:
        return "duplicate"
    return "" if visible[-1] in ".!?" else "truncated"


def edits(turn: Turn, last: str) -> Iterator[tuple[int, str, str]]:
    """``(cost, letter, last role afterwards)`` of every way to deal with a row after role ``last``."""
    yield DELETE_COST, DELETE, last
    if turn.fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if turn.fault == "truncated" else 0
    initial = turn.role[:1]
    if initial == FOLLOWS[last] or (initial, last) == ("s", ""):
        yield extra, KEEP, initial
    yield REROLE_COST + extra, REROLE, FOLLOWS[last]


def lightest_repairs(turns: Sequence[Turn], entries: dict[str, tuple[int, str]], final: bool) -> dict[str, tuple[int, str]]:
    """Cheapest repairs of a block of rows, by last role.

    ``entries`` are the repairs so far: by last role, their cost and letters. With
    ``final``, only the cheapest complete repair is returned.
    """
    agenda = [(cost, letters, 0, last, False) for last, (cost, letters) in entries.items()]
    heapq.heapify(agenda)
    settled: set[tuple] = set()
    found: dict[str, tuple[int, str]] = {}
    while agenda:
        cost, letters, row, last, inserted = heapq.heappop(agenda)
        if (row, last, inserted) in settled:
            continue
        settled.add((row, last, inserted))
        if row == len(turns):
            if not final:
                found[last] = (cost, letters)
                continue
            if last in COMPLETE:
                return {last: (cost, letters)}
        else:
            for price, letter, after in edits(turns[row], last):
                heapq.heappush(agenda, (cost + price, letters + letter, row + 1, after, False))
        heapq.heappush(agenda, (cost + INSERT_COST, letters + INSERT, row, FOLLOWS[last], True))
    return found


def repaired(turns: Sequence[Turn], letters: str, last: str) -> Iterator[tuple[str, str]]:
    """Role and text of every row that a repair leaves, from the role before the first row."""
    rows = iter(turns)
    for letter in letters:
        turn = next(rows) if letter != INSERT else None
        if letter == DELETE:
            continue
        role = turn.role if letter == KEEP else ROLES[FOLLOWS[last]]
        last = role[:1]
        yield role, turn.text if turn else ""


@dataclass
class Conversation:
    """What is known of a conversation while its rows pass by."""

    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    first_turn: int | None = None
    last_turn: int | None = None
    distinct_turns: int = 0
    last_initial: str | None = None
    waiting: list[Turn] = field(default_factory=list)
    # By last role: cost, letters, digest of the repaired rows, and whether there is any.
    repairs: dict[str, tuple] = field(default_factory=lambda: {"": (0, "", hashlib.sha256(), False)})

    def add(self, number: int | None, turn: Turn) -> None:
        if number is not None and number != self.last_turn:
            self.first_turn = number if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = number, self.distinct_turns + 1
        if turn.fault:
            self.counts[turn.fault] += 1
        initial = turn.role[:1]
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_initial = initial
        self.waiting.append(turn)
        if len(self.waiting) == BLOCK_ROWS:
            self.settle(final=False)

    def settle(self, final: bool) -> None:
        # Letters so far are replaced by their rank, which compares like them and stays short.
        before = sorted(self.repairs.items(), key=lambda entry: entry[1][1])
        entries = {last: (repair[0], str(rank)) for rank, (last, repair) in enumerate(before)}
        after = {}
        for last, (cost, letters) in lightest_repairs(self.waiting, entries, final).items():
            start, (_, earlier, digest, any_row) = before[int(letters[0])]
            digest = digest.copy()
            for role, text in repaired(self.waiting, letters[1:], start):
                digest.update((("\n" if any_row else "") + f"{role}:{text}").encode())
                any_row = True
            after[last] = (cost, earlier + letters[1:], digest, any_row)
        self.repairs, self.waiting = after, []

    def report(self) -> dict:
        self.settle(final=True)
        (cost, letters, digest, _), = self.repairs.values()
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": letters, "repaired_sha256": digest.hexdigest()}


def in_order(conv_col: str, turn_col: str, role_col: str, text_col: str) -> list[Column]:
    """Rows of a conversation by turn, null first; equal turns by role and text."""
    return [F.col(conv_col), F.col(turn_col).asc_nulls_first(), F.col(role_col), F.col(text_col)]


def repair_conversations(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", lost: Column | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    One row per ``conv_col``, null being a conversation of its own: ``gaps`` in the
    turn numbers, ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal``
    neighbours, ``cost``, ``audit`` (a letter per edit) and ``repaired_sha256``, the
    digest of the repaired ``role:text`` lines. A null role or text counts as one
    space. Rows for which ``lost`` holds take no part, but their conversation is
    reported even if nothing else is left of it. Other columns are ignored.
    """
    rows = df.select(F.col(conv_col).alias("c"), F.col(turn_col).cast("long").alias("n"),
                     F.coalesce(role_col, F.lit(" ")).alias("r"), F.coalesce(text_col, F.lit(" ")).alias("t"),
                     (F.coalesce(lost, F.lit(False)) if lost is not None else F.lit(False)).alias("lost"))
    # One shuffle brings a conversation together; both orders below are sorted within it.
    same = Window.partitionBy("c", "lost", "r", "t").orderBy(F.col("n").asc_nulls_first())
    ordered = (rows.repartition("c").withColumn("seen", F.row_number().over(same) > 1)
               .sortWithinPartitions(*in_order("c", "n", "r", "t")))

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    id_type = rows.schema["c"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, conversation, types = None, False, Conversation(), None

        def emit(reports: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([r["c"] for r in reports], types)]
            columns += [pa.array([r[n] for r in reports], pa.int64() if n not in names[-2:] else pa.string()) for n in names]
            return pa.RecordBatch.from_arrays(columns, names=["c", *names])

        for batch in batches:
            types, reports = batch.schema.field("c").type, []
            for at in range(0, len(batch), ROWS_AT_ONCE):
                for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                    if not known or row["c"] != current:
                        if known:
                            reports.append({"c": current, **conversation.report()})
                        current, known, conversation = row["c"], True, Conversation()
                    if not row["lost"]:
                        conversation.add(row["n"], Turn(row["r"], row["t"], fault_of(row["t"], row["seen"])))
            if reports:
                yield emit(reports)
        if known:
            yield emit([{"c": current, **conversation.report()}])

    counts = ", ".join(f"{n} long" for n in names[:-2])
    return ordered.mapInArrow(repair, f"c {id_type}, {counts}, audit string, repaired_sha256 string").withColumnRenamed("c", conv_col)
