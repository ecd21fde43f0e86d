"""Repairs against a search of all edits, and of conversations made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from skyledger.llm import conversation_repair
from skyledger.llm.conversation_repair import join_pieces, repair_report, solve

WORDS = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(rows):
    """(cost, audit, repaired rows) of one conversation, rows being (role, text, fault): prefixes in order of cost and audit."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, initials, out = heapq.heappop(queue)
        state = (i, initials[-1:] or "-")
        if state in seen:
            continue
        seen.add(state)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        steps = [(5, "I", i, r[0], ((r, ""),)) for r in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            steps.append((2, "D", i + 1, "", ()))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                steps.append((extra, "K", i + 1, role[:1] or "-", ((role, text),)))
                steps += [(1 + extra, "R", i + 1, r[0], ((r, text),)) for r in ("user", "assistant")]
        for price, letter, j, initial, more in steps:
            if not initial or re.fullmatch("s?(ua)*u?", initials + initial):
                heapq.heappush(queue, (cost + price, audit + letter, j, initials + initial, out + more))


def report(turns):
    """The expected report, conversation by conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv_id, rows in conversations.items():
        rows.sort()
        numbers = {turn for known, turn, _, _ in rows if known}
        judged, seen = [], set()
        for _, _, role, text in rows:
            words = WORDS.findall(text)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, out = cheapest(judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        faults = [sum(f == name for *_, f in judged) for name in ("blank", "duplicate", "truncated")]
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        yield conv_id, gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


@pytest.fixture(scope="module")
def made_up():
    """Random turns with all faults, null numbers, roles and texts, repeated rows, and one long conversation."""
    draw, rows = random.Random(11), []
    for conv_id in [None, *range(150)]:
        for turn in range(300 if conv_id == 7 else draw.randrange(1, 12)):
            role = draw.choices(["user", "assistant", "system", "tool", "", None], [8, 8, 2, 1, 1, 1])[0]
            text = draw.choices([f"Say {draw.randrange(99)}.", f"cut {turn}", "Yes!", " \n", "", None, "ends. \t"], [9, 2, 1, 1, 1, 1, 1])[0]
            rows += [(conv_id, None if draw.random() < 0.05 else turn + draw.randrange(2), role, text)] * draw.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("piece", [2, 64])
def test_conversations_are_repaired_at_the_least_cost(spark, made_up, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    turns = spark.createDataFrame([(*row, "x") for row in made_up], "conv_id long, turn long, role string, text string, at string")
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r[0]: tuple(r) for r in repair_report(turns).select(*names).collect()}
    expected = {r[0]: r for r in report(made_up)}
    assert got == expected
    assert repair_report(turns.where("false")).count() == 0


def test_pieces_join_to_the_same_answer():
    draw = random.Random(3)
    for _ in range(60):
        n = draw.randrange(2, 30)
        roles, faults = "".join(draw.choices("suax", k=n)), "".join(draw.choices(".tbd", [9, 2, 1, 1], k=n))
        cut = draw.randrange(1, n)
        assert join_pieces([solve(roles[:cut], faults[:cut]), solve(roles[cut:], faults[cut:])]) == solve(roles, faults)


def test_turns_are_put_in_where_deleting_costs_more(monkeypatch):
    monkeypatch.setattr(conversation_repair, "DELETE", 9)
    solve.cache_clear()
    assert solve("u", ".")[0, 3] == (5, "KI") and conversation_repair.new_turns("u", "KI") == ["kA"]
    assert solve("a", ".")[0, 3] == (5, "IK") and conversation_repair.new_turns("a", "IK") == ["Uk"]
    solve.cache_clear()
