"""Repair the turns of conversations with the cheapest edits.

A sound conversation is empty, or has user and assistant by turns, the assistant last and
at most one system message in front. Turns that are blank or repeat an earlier one must go,
and a text that breaks off costs extra if it stays. A turn can be kept, given the role that
is due, or deleted, and empty turns can be inserted.

Every turn becomes one byte: who speaks and what is wrong. Sorted ranges of turns are
encoded in parallel, so a very long conversation is spread over many tasks. Costs of what
is still to come are then computed backwards, one vector of the four states per turn, but
only one vector in every square root of the conversation's length is stored. Walking
forward, the vectors of one block at a time are computed again, and the least letter among
the cheapest edits is taken.

Columns of other names are ignored. A null role or text counts as empty, null turns come
first, and a null id is a conversation of its own. Turns of the same number are ordered by
role and text. A table without rows gives none.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, BLANK, REPEATED, CUT_OFF = range(4)
#: What stands before a turn: nothing, or who spoke last. The role that is due next.
START = OTHER
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Who may speak after what stands before.
KEPT_AFTER = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,), OTHER: ()}
INSERT, CHANGE_ROLE, DELETE, STAY_CUT_OFF = 3, 3, 4, 3
NEVER = 1 << 60

REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Rows that a task puts out at once.
ROWS_OUT = 5_000

Costs = tuple[int, int, int, int]


def edits(turn: int) -> list[list[tuple[str, int, int]]]:
    """By the state before a turn (its byte given): the edits' letters, costs and next states, by letter."""
    who, fault = turn % 4, turn // 4
    extra = STAY_CUT_OFF if fault == CUT_OFF else 0
    out = []
    for state in range(4):
        found = [("D", DELETE, state)]
        if fault not in (BLANK, REPEATED):
            if state in KEPT_AFTER[who]:
                found.append(("K", extra, who))
            found.append(("R", CHANGE_ROLE + extra, DUE[state]))
        out.append(found)
    return out


EDITS = [edits(turn) for turn in range(16)]


def _with_inserts(costs: list[int]) -> Costs:
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


#: After the last turn: a conversation may be empty or end with the assistant.
AT_END = _with_inserts([0, NEVER, NEVER, 0])


def _before(turn: int, after: Costs) -> Costs:
    """The least costs from before a turn to the end, given those from behind it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in found) for found in EDITS[turn]])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing some turns, and the edits' initials, the least such text in ASCII."""
    block = math.isqrt(len(turns)) + 1
    stored, costs = [AT_END], AT_END
    for i in range(len(turns) - 1, 0, -1):
        costs = _before(turns[i], costs)
        if i % block == 0:
            stored.append(costs)
    total, out, state = None, [], START
    for first in range(0, max(1, len(turns)), block):
        here = turns[first : first + block]
        vectors = [stored.pop()]
        for turn in reversed(here):
            vectors.append(_before(turn, vectors[-1]))
        vectors.reverse()
        total = vectors[0][START] if total is None else total
        i = 0
        while i < len(here) or (first + block >= len(turns) and vectors[i][state]):
            left = vectors[i][state]
            tight = [(letter, to, i + 1) for letter, cost, to in (EDITS[here[i]][state] if i < len(here) else ())
                     if cost + vectors[i + 1][to] == left]
            if INSERT + vectors[i][DUE[state]] == left:
                tight.append(("I", DUE[state], i))
            letter, state, i = min(tight)
            out.append(letter)
    return total, "".join(out)


def _read(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with what they are ordered by."""
    rows = turns.select(
        F.col(conv_id).cast("string").alias("of"), F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    # Texts are ordered by their beginning and a hash, so that one order serves with and without them.
    return rows.withColumns({"begins": F.left("text", F.lit(64)), "hash": F.xxhash64("text")})


#: Null turns come first.
ORDER = ["turn", "role", "begins", "hash"]


def _encoded(rows: DataFrame) -> DataFrame:
    """Stretches of turns in order, with one byte per turn."""
    end = F.rtrim("text", F.lit(SPACES))
    fault = F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    initial = F.left("role", F.lit(1))
    who = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    # Copies within a turn are counted before anything is gathered by conversation.
    narrow = rows.select("of", "turn", "role", "begins", "hash", who.alias("who"), fault.alias("fault"))
    counted = narrow.groupBy(*narrow.columns).agg(F.count("*").alias("copies"))
    same = Window.partitionBy("of", "role", "begins", "hash").orderBy("turn")
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(REPEATED)
    flagged = counted.withColumns({
        "again": F.col("who") + 4 * again,
        "first": F.col("who") + 4 * F.when(F.row_number().over(same) == 1, F.col("fault")).otherwise(again)})
    ordered = flagged.repartitionByRange("of", *ORDER).sortWithinPartitions("of", *ORDER)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, b in enumerate(batches):
            copies = b["copies"].to_numpy()
            ends = np.cumsum(copies)
            codes = np.repeat(b["again"].to_numpy(np.uint8), copies)
            codes[ends - copies] = b["first"]
            ids, out = b["of"].tolist(), []
            borders = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
            for first, end in pairwise([0, *borders, len(ids)]):
                times = np.unique(b["time"][first:end][b["timed"][first:end]])
                out.append((ids[first], b["part"].iloc[0] << 32 | number, codes[ends[first] - copies[first] : ends[end - 1]].tobytes(),
                            *((times[0], times[-1]) if len(times) else (0, 0)), len(times)))
            yield pd.DataFrame(out, columns=["of", "at", "codes", "from", "to", "times"])

    read = ordered.select("of", "copies", "again", "first", F.coalesce("turn", F.lit(0)).alias("time"),
                          F.col("turn").isNotNull().alias("timed"), F.spark_partition_id().cast("long").alias("part"))
    return read.mapInPandas(encode, "of string, at long, codes binary, `from` long, `to` long, times long")


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].tolist() for c in batch.columns))


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def assess(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Returns the id, ``gaps`` (turn numbers missing between the first and the last), the
    numbers of ``blank``, ``duplicate`` and ``truncated`` turns (by their first fault) and
    of ``illegal`` changes of role, the ``cost`` and the ``audit``: the initials of the
    edits Keep, Rerole, Delete and Insert. ``conversations`` may name more ids, to be
    reported even if they have no turns.
    """
    blocks = _encoded(_read(turns, conv_id, turn, role, text))
    if conversations is not None:
        ids = conversations.select(F.col(conv_id).cast("string").alias("of")).distinct()
        blocks = blocks.unionByName(ids, allowMissingColumns=True).fillna(0)
    legal = np.zeros((4, 4), bool)
    legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for of, found in groupby(rows, itemgetter(0)):
            parts, first, last, n_times = [], None, None, 0
            for _, _, codes, start, end, times in found:
                parts.append(codes or b"")
                if times:
                    n_times += times - (start == last)
                    first, last = start if first is None else first, end
            codes = b"".join(parts)
            who, fault = np.frombuffer(codes, np.uint8) % 4, np.frombuffer(codes, np.uint8) // 4
            cost, audit = cheapest_edits(codes)
            yield (of, last - first + 1 - n_times if n_times else 0, *(int((fault == f).sum()) for f in (BLANK, REPEATED, CUT_OFF)),
                   int((~legal[who[:-1], who[1:]]).sum()), cost, audit)

    gathered = blocks.repartition("of").sortWithinPartitions("of", "at")
    reports = gathered.mapInPandas(
        lambda batches: _frames(report(_rows(batches)), ["of", *REPORT, "audit"]),
        f"of string, {', '.join(f'{c} long' for c in REPORT)}, audit string")
    return reports.select(F.col("of").cast(turns.schema[conv_id].dataType).alias(conv_id), *REPORT, "audit")


def _with_audits(
    turns: DataFrame, reports: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Each conversation's report and then its turns in order; a task reads them as a stream."""
    heads = reports.select(F.col(conv_id).cast("string").alias("of"), F.col("audit").alias("text"), F.array(*REPORT).alias("report"))
    rows = _read(turns, conv_id, turn, role, text).unionByName(heads, allowMissingColumns=True)
    ordered = rows.repartition("of").sortWithinPartitions("of", F.col("report").isNull(), *ORDER)
    return ordered.select("of", "role", "text", "report")


def _repaired(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """The turns of one conversation after its edits, with the edit's initial, role and text."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)[1:3]
        if edit == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        elif edit != "D":
            state = DUE[state]
            role = ROLES[state]
        if edit != "D":
            yield edit, role, text


def repaired_turns(turns: DataFrame, reports: DataFrame, **columns: str) -> DataFrame:
    """The turns that the edits of :func:`assess` lead to, numbered by ``place`` from 0 in each conversation."""
    conv_id = columns.get("conv_id", "conv_id")

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for of, found in groupby(rows, itemgetter(0)):
            for place, row in enumerate(_repaired(next(found)[2], found)):
                yield of, place, *row

    names = ["of", "place", "edit", "role", "text"]
    out = _with_audits(turns, reports, **columns).mapInPandas(
        lambda batches: _frames(repair(_rows(batches)), names), "of string, place long, edit string, role string, text string")
    return out.select(F.col("of").cast(turns.schema[conv_id].dataType).alias(conv_id), *names[1:])


def repaired_digests(turns: DataFrame, reports: DataFrame, **columns: str) -> DataFrame:
    """The reports with ``repaired_sha256``, of the repaired turns as lines ``role:text``.

    A digest is computed from front to back, so one task reads all turns of a
    conversation, but never holds more than a batch of them.
    """
    conv_id = columns.get("conv_id", "conv_id")

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for of, found in groupby(rows, itemgetter(0)):
            _, _, audit, report = next(found)
            sha, between = hashlib.sha256(), b""
            for _, role, text in _repaired(audit, found):
                sha.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield of, *map(int, report), audit, sha.hexdigest()

    names = ["of", *REPORT, "audit", "repaired_sha256"]
    out = _with_audits(turns, reports, **columns).mapInPandas(
        lambda batches: _frames(digest(_rows(batches)), names),
        f"of string, {', '.join(f'{c} long' for c in REPORT)}, audit string, repaired_sha256 string")
    return out.select(F.col("of").cast(turns.schema[conv_id].dataType).alias(conv_id), *names[1:])
