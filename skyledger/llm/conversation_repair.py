"""Repairing the turns of conversations at the least cost.

A good conversation has an optional system turn and then pairs of a user's and an assistant's turn. A row may
be kept, given another role, deleted, or have a turn put before it. The edits are found by a depth-first
branch and bound: an explicit stack of prefixes, a lower bound for what each rest still costs, the best
complete repair so far, and for each place the best way to have come there, which rules out all worse ones.

A conversation of any length is cut into pieces of a few rows. Each piece is solved for every way the rows
before it can end, by itself; the pieces' answers are then joined. The text of the turns is not needed for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import written

PIECE = 64
SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # a truncated turn that stays adds the last of these
# Where a conversation stands: at its start, after the system's, a user's or an assistant's turn. By the next role's initial, where it gets.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
ENDS = (0, 3)
NEVER = 1 << 40


def _edits(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """What can be done with a row in this state: the edit's initial, its cost and the state after it, in the order of initials."""
    edits = [("D", DELETE, state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if role in NEXT[state]:
            edits.append(("K", KEEP + extra, NEXT[state][role]))
        edits.append(("R", REROLE + extra, NEXT[state][_due(state)]))
    return edits


def _due(state: int) -> str:
    """The role of a turn that is put in or changed here."""
    return "a" if state == 2 else "u"


@lru_cache(100_000)
def solve(roles: str, faults: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of a piece for each state before and after it, as (cost, initials); of equal costs the least initials.

    roles holds each row's initial (x for any but s, u, a), faults is b (blank), d (duplicate), t (truncated) or a dot.
    """
    return {(start, end): _search(roles, faults, start, end, bounds) for end in range(4) if (bounds := _bounds(roles, faults, end)) for start in range(4) if bounds[0][start] < NEVER}


def _bounds(roles: str, faults: str, end: int) -> list[list[int]]:
    """By row and state, what the rest costs at least if the initials are left out of account."""
    bounds = [[NEVER] * 4 for _ in range(len(roles) + 1)]
    bounds[-1][end] = 0
    for i in range(len(roles), -1, -1):
        here = bounds[i]
        if i < len(roles):
            for state in range(4):
                here[state] = min(cost + bounds[i + 1][after] for _, cost, after in _edits(state, roles[i], faults[i]))
        for _ in range(3):  # a turn put in leads to another state of the same row
            for state in range(4):
                here[state] = min(here[state], INSERT + here[NEXT[state][_due(state)]])
    return bounds


def _search(roles: str, faults: str, start: int, end: int, bounds: list[list[int]]) -> tuple[int, str]:
    best: tuple[int, str] = (NEVER, "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, i, state = stack.pop()
        least = cost + bounds[i][state]
        if least > best[0] or (least == best[0] and audit > best[1][: len(audit)]):
            continue  # whatever follows is worse than the best repair
        if reached.get((i, state), (NEVER, "")) <= (cost, audit):
            continue
        reached[i, state] = cost, audit
        if i == len(roles) and state == end:
            best = min(best, (cost, audit))
        edits = [(letter, price, i + 1, after) for letter, price, after in _edits(state, roles[i], faults[i])] if i < len(roles) else []
        edits.insert(1, ("I", INSERT, i, NEXT[state][_due(state)]))
        # The most promising prefix is looked at first, of equal ones that with the least initial.
        edits.sort(key=lambda e: (e[1] + bounds[e[2]][e[3]], e[0]), reverse=True)
        stack += [(cost + price, audit + letter, row, after) for letter, price, row, after in edits]
    return best


def join_pieces(pieces: list[dict[tuple[int, int], tuple[int, str]]]) -> dict[tuple[int, int], tuple[int, str]]:
    """The answers for all pieces in a row, joined two by two.

    Of two repairs of the same rows at the same cost, neither's initials begin the other's, as a turn that is
    put in costs something. So the least initials stay the least, whatever follows.
    """
    while len(pieces) > 1:
        joined = []
        for left, right in zip(pieces[::2], pieces[1::2]):
            both: dict[tuple[int, int], tuple[int, str]] = {}
            for (start, middle), (cost, audit) in left.items():
                for end in range(4):
                    if (middle, end) in right:
                        more, rest = right[middle, end]
                        if (found := both.get((start, end))) is None or cost + more <= found[0]:
                            both[start, end] = min(found or (NEVER, ""), (cost + more, audit + rest))
            joined.append(both)
        pieces = joined + pieces[len(joined) * 2 :]
    return pieces[0]


def new_turns(roles: str, audit: str) -> list[str]:
    """What each row becomes: k (kept), u or a (new role), d (deleted). Capital letters are turns put in beside it."""
    state, turns, ahead, rows = 0, [], "", iter(roles)
    for edit in audit:
        if edit == "D":
            next(rows)
            turns.append(ahead + "d")
        else:
            role = next(rows) if edit == "K" else _due(state)
            if edit == "I":
                ahead += role.upper()
            else:
                if edit == "R":
                    next(rows)
                turns.append(ahead + ("k" if edit == "K" else role))
            state = NEXT[state][role]
        if edit != "I":
            ahead = ""
    turns[-1] += ahead
    return turns


PATHS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
SOLVED = "conv_id {kind}, first long, roles string, faults string, paths array<struct<start int, end int, cost long, audit string>>"
REPAIRS = "conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<first long, turns string>>"


def place_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with their place `at` in the order of conversations, turns, roles and texts.

    A null turn comes first, a null role or text counts as one space. Also marks what is blank (b) or truncated (t), and
    adds a key that equal turns of a conversation share.
    """
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # Long texts are compared by their beginning when ranges are chosen, so that samples stay small.
    in_order = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    said = F.rtrim("text", F.lit(SPACES))
    fault = F.when(said == "", "b").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    key = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), F.length("role"), "role", "text")
    return written(in_order.select("*", fault.alias("fault"), F.unhex(F.md5(key)).alias("same"), F.monotonically_increasing_id().alias("at")), "placed-turns")


def find_repairs(placed: DataFrame) -> DataFrame:
    """The faults of each conversation, and the cheapest edits that repair it (the columns of REPAIRS)."""
    kind = placed.schema["conv_id"].dataType.simpleString()
    repeated = placed.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    initial = F.substring("role", 1, 1)
    faults = placed.join(repeated, "same", "left").select(
        "conv_id", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
        F.when((F.col("fault") != "b") & (F.col("at") > F.col("first")), "d").otherwise(F.col("fault")).alias("fault"),
    )
    rows = faults.groupBy("conv_id", F.floor(F.col("at") / PIECE).alias("piece")).agg(F.array_sort(F.collect_list(F.struct("at", "role", "fault"))).alias("rows"))
    pieces = rows.select("conv_id", F.col("rows")[0]["at"].alias("first"), F.array_join("rows.role", "").alias("roles"), F.array_join("rows.fault", "").alias("faults"))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [solve(roles, faults) for roles, faults in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([[(*key, *value) for key, value in x.items()] for x in answers], PATHS)], [*batch.schema.names, "paths"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for pieces in batch.column(1).to_pylist():
                whole = join_pieces([{(p["start"], p["end"]): (p["cost"], p["audit"]) for p in piece["paths"]} for piece in pieces])
                cost, audit = min(whole[0, end] for end in ENDS if (0, end) in whole)
                roles, faults = ("".join(piece[c] for piece in pieces) for c in ("roles", "faults"))
                illegal = sum(pair not in {("s", "u"), ("u", "a"), ("a", "u")} for pair in zip(roles, roles[1:]))
                turns, parts, at = new_turns(roles, audit), [], 0
                for piece in pieces:
                    parts.append({"first": piece["first"], "turns": " ".join(turns[at : at + len(piece["roles"])])})
                    at += len(piece["roles"])
                found.append({"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"), "illegal": illegal, "cost": cost, "audit": audit, "turns": parts})
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *pa.RecordBatch.from_pylist(found).columns], ["conv_id", *found[0]])

    answers = pieces.mapInArrow(solved, SOLVED.format(kind=kind))
    whole = answers.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "roles", "faults", "paths"))).alias("pieces"))
    return whole.mapInArrow(joined, REPAIRS.format(kind=kind))


def apply_repairs(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, at, role, text. A task holds a conversation's turns one after another, in their order."""
    kind = placed.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", F.explode("turns").alias("part")).select("conv_id", "part.first", F.posexplode(F.split("part.turns", " ")).alias("n", "edit"))
    # Each row's edit is sorted right before the row, so the texts are moved only once.
    rows = edits.select("conv_id", (F.col("first") + F.col("n")).alias("at"), "edit").unionByName(placed.select("conv_id", "at", "role", "text"), allowMissingColumns=True)
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("edit").isNull())

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, edit = {"u": "user", "a": "assistant"}, ""
        for batch in batches:
            out = []
            for conv_id, at, given, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if given is not None:
                    edit = given
                    continue
                for step in edit.replace("d", ""):
                    out.append((conv_id, at, role if step == "k" else names[step.lower()], "" if step.isupper() else text))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()])], ["conv_id", "at", "role", "text"])

    return in_order.select("conv_id", "at", "edit", "role", "text").mapInArrow(repaired, f"conv_id {kind}, at long, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """The hash of each conversation's repaired turns, read one by one: a hash needs its text in order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            if done:
                yield _rows(done, batch.schema.field(0).type)
        if digest is not None:
            yield _rows([(current, digest.hexdigest())], batch.schema.field(0).type)

    def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, hashes = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes)], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(hashed, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


@cache
def _nothing() -> str:
    return hashlib.sha256(b"").hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its cheapest repair does.

    Returns conv_id, gaps (turn numbers left out), blank, duplicate, truncated (rows by their first fault), illegal
    (neighbours whose roles don't follow each other), cost, audit (the edits' initials: Delete, Insert, Keep,
    Rerole) and repaired_sha256 (of role:text lines). Rows without a conversation count as one conversation,
    repeated rows as duplicates; other columns are not read. No rows give no conversations.
    """
    placed = place_turns(turns)
    repairs = written(find_repairs(placed), "repairs")
    numbers = placed.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    hashes = _digests(apply_repairs(placed, repairs))
    parts = repairs.drop("turns").unionByName(numbers, allowMissingColumns=True).unionByName(hashes, allowMissingColumns=True)
    whole = parts.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")))
    return whole.fillna({"repaired_sha256": _nothing()})
