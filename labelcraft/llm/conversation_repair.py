"""Repair of conversations so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns are kept, given another role, deleted or
inserted, at the least total cost.

The turns of a conversation pass through one task from the last to the first.
Four numbers are carried from turn to turn, whatever batch a turn comes in: what
the rest costs, for each role that may stand before it. One byte for each turn
records the best edit from each of these states. Once the first turn is
reached, the edits are read off from there. Long conversations wait in a file
of the task, like rows that Spark itself spills.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Costs of the edits; a turn that breaks off and is not deleted costs INCOMPLETE more.
INSERT, GIVE_ROLE, DELETE, INCOMPLETE = 3, 3, 4, 3

# What stands before the next turn: nothing, or a turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after an inserted turn or one with a new role, whose role follows from the state before it.
AFTER_NEW = (USER, USER, ASSISTANT, USER)
AFTER_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Cost of ending a conversation in each state.
ENDING = (0, 2 * INSERT, INSERT, 0)
LEGAL_PAIRS = {"su", "ua", "au"}
# Edits in the order in which equally cheap ones are taken.
EDITS = "DIKR"

EDIT_SCHEMA = "conv_id {}, turn long, edit string, role string, text string, fault string, illegal boolean"
REPORT_SCHEMA = (
    "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
ROWS_AT_ONCE = 10_000
CHARACTERS_AT_ONCE = 1 << 24


@lru_cache(maxsize=1 << 16)
def _before(rest: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """What the rest of a conversation costs with one more turn in front of it.

    ``rest`` holds that cost for each state before the turn, up to a constant.
    Returns it with the new turn, less the smallest so that few different values
    occur, and the best edit from each state in two bits each.
    """
    deleted, kept, given = [DELETE + cost for cost in rest], [None] * 4, [None] * 4
    if fault not in ("blank", "duplicate"):
        extra = INCOMPLETE if fault == "truncated" else 0
        for state in range(4):
            given[state] = GIVE_ROLE + extra + rest[AFTER_NEW[state]]
            if state in AFTER_KEPT.get(initial, {}):
                kept[state] = extra + rest[AFTER_KEPT[initial][state]]
    own = [min(x for x in costs if x is not None) for costs in zip(deleted, kept, given)]
    # Two insertions in a row lead back to the same state, or from the start to a full pair.
    once = [min(own[s], INSERT + own[AFTER_NEW[s]]) for s in range(4)]
    best = [min(own[s], INSERT + once[AFTER_NEW[s]]) for s in range(4)]
    edits = 0
    for state in range(4):
        costs = deleted[state], INSERT + best[AFTER_NEW[state]], kept[state], given[state]
        edits |= costs.index(best[state]) << 2 * state
    return tuple(cost - min(best) for cost in best), edits


class _Conversation:
    """The turns of one conversation, added from the last to the first."""

    def __init__(self) -> None:
        self.rest = ENDING
        self.block, self.characters, self.file, self.offsets = [], 0, None, []

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.rest, edits = _before(self.rest, role[:1], fault)
        self.block.append((turn, role, text, fault, edits))
        self.characters += len(text)
        if len(self.block) == ROWS_AT_ONCE or self.characters > CHARACTERS_AT_ONCE:
            self.file = self.file or tempfile.TemporaryFile()
            self.offsets.append(self.file.tell())
            pickle.dump(self.block, self.file, pickle.HIGHEST_PROTOCOL)
            self.block, self.characters = [], 0

    def _turns(self) -> Iterator[tuple]:
        yield from reversed(self.block)
        for offset in reversed(self.offsets):
            self.file.seek(offset)
            yield from reversed(pickle.load(self.file))

    def edits(self) -> Iterator[tuple]:
        """``turn, edit, role, text, fault, illegal`` of all edits, in the order of the turns."""
        state, previous = START, None
        for turn, role, text, fault, edits in self._turns():
            initial = role[:1]
            illegal = previous is not None and previous + initial not in LEGAL_PAIRS
            previous = initial
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                state = AFTER_NEW[state]
                yield None, "I", ROLE[state], "", None, False
            if edit == "K":
                state = AFTER_KEPT[initial][state]
            elif edit == "R":
                state = AFTER_NEW[state]
                role = ROLE[state]
            yield turn, edit, role, text, fault, illegal
        while ENDING[state]:
            state = AFTER_NEW[state]
            yield None, "I", ROLE[state], "", None, False
        if self.file:
            self.file.close()


def _batches(rows: Iterator[tuple], schema: pa.Schema, longest: str) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size, given the name of the column with the ``longest`` texts."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    some, characters, at = [], 0, schema.get_field_index(longest)
    for row in rows:
        some.append(row)
        characters += len(row[at])
        if len(some) == ROWS_AT_ONCE or characters > CHARACTERS_AT_ONCE:
            yield batch()
            some, characters = [], 0
    if some:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema(
        [("conv_id", first.schema.field(0).type), ("turn", pa.int64())]
        + [(name, pa.string()) for name in ("edit", "role", "text", "fault")]
        + [("illegal", pa.bool_())]
    )

    def edits() -> Iterator[tuple]:
        conversation = current = None
        for conv_id, *turn in _rows(chain([first], batches)):
            if conversation is None or conv_id != current:
                if conversation:
                    yield from ((current, *edit) for edit in conversation.edits())
                conversation, current = _Conversation(), conv_id
            conversation.add(*turn)
        if conversation:
            yield from ((current, *edit) for edit in conversation.edits())

    yield from _batches(edits(), schema, "text")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """All edits that repair ``conversations(conv_id, turn, role, text)``.

    One row per edit, ``conv_id, turn, edit, role, text, fault, illegal``, with
    the edits of a conversation next to each other and in order. ``edit`` is K
    (kept), R (new role), D (deleted) or I (inserted, without text and turn);
    the repaired conversation is all but the deleted rows. Of equally cheap
    repairs the one whose edits come first in the alphabet is taken.

    ``fault`` is ``blank`` for a turn without text, ``duplicate`` for one whose
    role and text an earlier turn has, ``truncated`` for one that does not end
    in a full stop, question or exclamation mark; the first two are always
    deleted. ``illegal`` marks a turn whose role may not follow the one before.

    Turns are taken by ``turn``, nulls first, then by role and text. A null role
    or text counts as one space. Rows with a null ``conv_id`` are one
    conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    # This window and the order below both keep the partitions made above.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turns = turns.withColumn("copy", F.row_number().over(same))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    last_first = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    turns = turns.withColumn("fault", fault).sortWithinPartitions("conv_id", *last_first)
    return turns.select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repair, EDIT_SCHEMA.format(conversations.schema["conv_id"].dataType.simpleString()))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema(
        [("conv_id", first.schema.field(0).type)]
        + [(name, pa.int64()) for name in counts]
        + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    )
    price = {"K": 0, "R": GIVE_ROLE, "D": DELETE, "I": INSERT}

    def reports() -> Iterator[tuple]:
        current, seen = None, None

        def finished() -> tuple:
            gaps = high - low + 1 - distinct if distinct else 0
            return current, gaps, *(faults[k] for k in counts[1:5]), cost, audit.decode(), text_hash.hexdigest()

        for conv_id, turn, edit, role, text, fault, illegal in _rows(chain([first], batches)):
            if seen is None or conv_id != current:
                if seen:
                    yield finished()
                current, seen = conv_id, True
                low = high = None
                distinct = cost = 0
                faults, audit, text_hash, separator = dict.fromkeys(counts, 0), bytearray(), hashlib.sha256(), b""
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
            if fault:
                faults[fault] += 1
            faults["illegal"] += illegal
            audit += edit.encode()
            cost += price[edit]
            if edit != "D":
                cost += INCOMPLETE if fault == "truncated" else 0
                text_hash.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
        if seen:
            yield finished()

    yield from _batches(reports(), schema, "audit")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``, which :func:`repaired_turns` returned.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` pairs of neighbours, the
    ``cost`` of the repair, its edits as one text (``audit``) and a SHA-256
    digest of the repaired conversation, written as ``role:text`` lines. Rows
    must still be in the order in which they were returned.
    """
    return turns.mapInArrow(_report, REPORT_SCHEMA.format(turns.schema["conv_id"].dataType.simpleString()))
