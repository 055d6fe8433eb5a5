"""Repair of conversations whose turns are damaged, at the least cost, by depth-first branch and bound.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message, or nothing.  Messages can be kept, given another
role, deleted or inserted.  The search walks through a conversation with a
stack of its own.  It leaves a branch when its cost and a lower bound for the
remaining messages exceed the best repair known, or when the same place was
reached in the same state by a better way.  It ends when no branch is left,
which proves the best repair.

Rows stream through the search.  A long conversation is searched in spans, at
whose ends the best way to every state is kept, so memory follows the span
and not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SPACES = " \t\n\x0b\f\r"
SPAN_ROWS = 12
BATCH_ROWS = 2000
# What was said last: nothing, the system message, a user's or an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
# No state is worse than another by more than this, whatever follows.
STATE_GAP = 12


def _next_state(state: int) -> int:
    """The state after the one message that every state allows."""
    return ASSISTANT if state == USER else USER


def _after_keeping(state: int, initial: str) -> int | None:
    if initial == "s":
        return SYSTEM if state == START else None
    after = _next_state(state)
    return after if initial == ROLES[after][0] else None


def _row_code(role: str, fault: str | None) -> str:
    """One letter for all that the search must know of a row; upper case for truncated ones, ``-`` for deletions."""
    if fault in ("blank", "duplicate"):
        return "-"
    code = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return code.upper() if fault == "truncated" else code


def _least_cost(code: str) -> int:
    if code == "-":
        return DELETE_COST
    return min(DELETE_COST, (REROLE_COST if code in "xX" else 0) + (TRUNCATED_COST if code.isupper() else 0))


@lru_cache(maxsize=100_000)
def cheapest_edits(entries: tuple[tuple[int, int, str], ...], codes: str, last: bool) -> dict[int, tuple[int, str]]:
    """The least (cost, edits) that leads through all rows to each state, from (state, cost, edits) before them.

    Of equal costs the edits that come first in ASCII order win.  For the ``last``
    rows only the best complete repair is returned.  Edits of equal cost never
    begin with one another, because every insertion costs something, so
    comparing beginnings is enough to drop the worse.
    """
    bound = [0]
    for code in reversed(codes):
        bound.append(bound[-1] + _least_cost(code))
    bound.reverse()
    stack = [(0, state, cost, edits) for state, cost, edits in entries]
    best_at: dict[tuple[int, int], tuple[int, str]] = {}
    best: tuple[int, str] | None = None
    slack = 0 if last else STATE_GAP
    while stack:
        i, state, cost, edits = stack.pop()
        if best is not None:
            excess = cost + bound[i] - best[0] - slack
            if excess > 0 or (last and excess == 0 and edits > best[1][:len(edits)]):
                continue
        known = best_at.get((i, state))
        if known is not None and known <= (cost, edits):
            continue
        best_at[i, state] = cost, edits
        if i == len(codes) and (not last or state in (START, ASSISTANT)) and (best is None or (cost, edits) < best):
            best = cost, edits
        ways = [(i, _next_state(state), cost + INSERT_COST, edits + INSERT)]
        if i < len(codes):
            code = codes[i]
            ways.append((i + 1, state, cost + DELETE_COST, edits + DELETE))
            if code != "-":
                base = cost + (TRUNCATED_COST if code.isupper() else 0)
                ways.append((i + 1, _next_state(state), base + REROLE_COST, edits + REROLE))
                after = _after_keeping(state, code.lower())
                if after is not None:
                    ways.append((i + 1, after, base, edits + KEEP))
        stack += ways
    if last:
        return {ASSISTANT: best}
    return {state: best_at[len(codes), state] for state in range(4) if (len(codes), state) in best_at}


class _Repair:
    """The repair of one conversation while its rows arrive."""

    def __init__(self):
        self.entries: tuple[tuple[int, int, str], ...] = ((START, 0, ""),)
        self.state, self.rows, self.searched = START, [], 0

    def advance(self, last: bool) -> Iterator[tuple]:
        """Searches the new rows and returns (turn, role, fault, edit, new role, new text) of all settled edits."""
        codes = "".join(_row_code(role, fault) for _, role, _, fault in self.rows[self.searched:])
        found = cheapest_edits(self.entries, codes, last)
        settled = commonprefix([edits for _, edits in found.values()])
        least = min(cost for cost, _ in found.values())
        self.entries = tuple((state, cost - least, edits[len(settled):]) for state, (cost, edits) in found.items())
        used = 0
        for edit in settled:
            if edit == INSERT:
                self.state = _next_state(self.state)
                yield None, None, None, edit, ROLES[self.state], ""
                continue
            turn, role, text, fault = self.rows[used]
            used += 1
            if edit == DELETE:
                yield turn, role, fault, edit, None, None
                continue
            self.state = _next_state(self.state) if edit == REROLE else _after_keeping(self.state, role[:1])
            yield turn, role, fault, edit, ROLES[self.state] if edit == REROLE else role, text
        self.rows = self.rows[used:]
        self.searched = len(self.rows)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, BATCH_ROWS).columns))


def _batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def marked_faults(table: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                  text_column: str = "text") -> DataFrame:
    """(conv, turn, role, text, fault) of every row: ``blank``, else ``duplicate``, else ``truncated``, else null.

    A duplicate repeats role and text of an earlier row of its conversation.  A
    truncated text doesn't end in a full stop, exclamation or question mark.
    """
    rows = table.select(F.col(id_column).alias("conv"), F.col(turn_column).cast("long").alias("turn"),
                        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(alias)
                          for name, alias in ((role_column, "role"), (text_column, "text"))))
    end = F.rtrim("text", F.lit(SPACES))
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    return rows.withColumn("copy", copy).select("conv", "turn", "role", "text", F.when(end == "", "blank").when(
        F.col("copy") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def repair_conversations(table: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The edits of the cheapest repair of every conversation: (conv, turn, role, fault, edit, new_role, new_text).

    ``edit`` is K (kept), R (given the role user or assistant), D (deleted) or I
    (inserted, without a text, turn or old role).  The messages that remain are the rows
    with a ``new_role``.  Partitions hold whole conversations, one after the
    other, with edits in order.  Rows are taken by turn, nulls first, then by
    role and text.  A null role or text counts as one space; rows with a null id
    are one conversation.  An empty table gives no rows.
    """
    marked = marked_faults(table, id_column, turn_column, role_column, text_column)
    schema = T.StructType([marked.schema["conv"], marked.schema["turn"]] + [
        T.StructField(name, T.StringType()) for name in ("role", "fault", "edit", "new_role", "new_text")])

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
                repair = _Repair()
                for row in rows:
                    if len(repair.rows) - repair.searched >= SPAN_ROWS:
                        yield from ((conv, *edit) for edit in repair.advance(False))
                    repair.rows.append(row[1:])
                yield from ((conv, *edit) for edit in repair.advance(True))

        yield from _batched(edits(), arrow_schema)

    arrow_schema = table.sparkSession.createDataFrame([], schema).toArrow().schema
    return marked.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").mapInArrow(repair, schema)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the cost, all edits and a hash of what remains.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other, both before the repair.  ``edits`` must come straight
    from ``repair_conversations``, whose order this relies on.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([edits.schema["conv"]] + [T.StructField(name, T.LongType()) for name in counts] + [
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched((_summary(conv, rows) for conv, rows in groupby(_rows(batches), key=lambda row: row[0])),
                            arrow_schema)

    arrow_schema = edits.sparkSession.createDataFrame([], schema).toArrow().schema
    return edits.mapInArrow(summarize, schema)


def _summary(conv, rows: Iterable[tuple]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = turn_before = initial = None
    turns = illegal = cost = 0
    audit, digest, joint = [], hashlib.sha256(), b""
    for _, turn, role, fault, edit, new_role, new_text in rows:
        audit.append(edit)
        cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if edit != INSERT:
            if turn is not None and turn != turn_before:
                first, turn_before, turns = turn if first is None else first, turn, turns + 1
            illegal += initial is not None and initial + role[:1] not in LEGAL_PAIRS
            initial = role[:1]
            if fault:
                faults[fault] += 1
                cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        if new_role is not None:
            digest.update(joint + f"{new_role}:{new_text}".encode())
            joint = b"\n"
    gaps = turn_before - first + 1 - turns if turns else 0
    return conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
