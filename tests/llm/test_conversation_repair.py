import hashlib
import heapq
import random
import re

import pytest

from quarry.llm.conversation_repair import assess, cheapest_edits, repaired_digests, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, cost long"
SOUND = re.compile("(s?(ua)+)?")
KINDS = "osua"


def plain_repair(turns):
    """Try all edits, the cheapest first; ``turns`` have an initial and a fault."""
    queue = [(0, "", "", 0)]
    while True:
        cost, audit, roles, i = heapq.heappop(queue)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", roles + role, i))
        if i < len(turns):
            who, fault = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", roles, i + 1))
            if fault not in (1, 2):
                stays = cost + 3 * (fault == 3)
                heapq.heappush(queue, (stays, audit + "K", roles + who, i + 1))
                for role in "ua":
                    heapq.heappush(queue, (stays + 3, audit + "R", roles + role, i + 1))


def plain_report(rows):
    """The same report by plain loops over one conversation's rows."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = 1 if not end else 2 if (role, text) in seen else 0 if end in ".!?" else 3
        seen.add((role, text))
        turns.append((role[:1] if role[:1] in "sua" and role else "o", fault))
    times = {t for timed, t, *_ in rows if timed}
    gaps = max(times) - min(times) + 1 - len(times) if times else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = plain_repair(turns)
    out, at, last = [], 0, ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at][2:]
        at += edit != "I"
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            out.append(f"{role}:{text}")
            last = role[0]
    faults = [sum(f == k for _, f in turns) for k in (1, 2, 3)]
    return (gaps, *faults, illegal, cost, audit), out


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(5)
    for _ in range(400):
        turns = [(chance.choice("uauaso"), chance.choice((0, 0, 0, 1, 2, 3))) for _ in range(chance.randrange(9))]
        codes = bytes(KINDS.index(who) + 4 * fault for who, fault in turns)
        assert cheapest_edits(codes) == plain_repair(turns), turns


def test_long_conversation_needs_no_long_table():
    cost, audit = cheapest_edits(bytes([2, 3] * 100_000 + [2]))
    assert cost == 3 and len(audit) == 200_002 and audit.count("I") == 1


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations with missing, blank, repeated and broken-off turns."""
    chance, rows = random.Random(6), []
    for conv in [None, *range(40)]:
        for turn in range(chance.randrange(8) if conv != 7 else 300):
            row = (conv, chance.choice([turn, turn, turn, None]), chance.choice(["user", "assistant", "system", "", None, "tool"][: chance.choice([2, 6])]),
                   chance.choice([None, "", " \n", "Yes.", "No!", f"a{turn}?", f"b{turn}", "\x1c", "é" * turn + ".\n"]), 1)
            rows += [row] * chance.choice([1, 1, 1, 2])
    return rows


def test_conversations_match_plain_loops(spark, conversations):
    turns = spark.createDataFrame(conversations, TURNS).repartition(5)
    ids = spark.createDataFrame([(99,), (3,), (99,), (None,)], "conv_id long")
    reports = assess(turns, ids)
    found = {r.conv_id: tuple(r)[1:] for r in repaired_digests(turns, reports).collect()}
    repaired = {}
    for r in sorted(repaired_turns(turns, reports).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    by_id = {99: [], None: [], 3: []}
    for conv, turn, role, text, _ in conversations:
        by_id.setdefault(conv, []).append((turn, role, text))
    assert found.keys() == by_id.keys()
    for conv, rows in by_id.items():
        if conv == 7:  # too long to try all edits
            continue
        report, lines = plain_report(rows)
        assert found[conv] == (*report, hashlib.sha256("\n".join(lines).encode()).hexdigest()), conv
        assert repaired.get(conv, []) == lines


def test_no_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repaired_digests(turns, assess(turns)).count() == 0
