"""Repair the structure of damaged conversations at least cost.

A whole conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Turns are kept, given another role or deleted, and empty
ones inserted, until that holds. The cheapest edits are found by depth-first branch and bound:
a stack of unfinished edits, a bound below which no rest can be finished, the best whole repair
so far, and for each place in the conversation the best way to have come there.

A conversation of any length streams through its task. It is solved in stretches, of which
only the best edits for each possible end are carried on, so no more than a stretch of
its texts is held at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tables import slices, written

WHITE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
FAULTS = {BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}
#: Costs of keeping a turn, another role, deletion, insertion, and a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
#: What a repaired conversation may hold next: from each state, the initial of a role and the state after it.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: States in which a conversation may end: it is empty, or an assistant had the last turn.
WHOLE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Turns of a conversation that are held and solved together.
STRETCH = 500
REPORT = dict.fromkeys(("conv_id", "gaps", *FAULTS.values(), "illegal", "cost"), "long") | {"edits": "string", "repaired_sha256": "string"}
TURNS = {"conv_id": "long", "position": "long", "role": "string", "text": "string"}

Edits = tuple[int, str]


def _steps(turn: str, state: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits possible before or at a turn (initial of its role, and fault): the edit's letter,
    its cost, the turns used up, and the state after it. ``turn`` is empty at the end."""
    role, fault = turn[:1], turn[1:]
    made = next(initial for initial in NEXT[state] if initial != "s")
    if turn:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, NEXT[state][made]
    if turn and fault not in (BLANK, DUPLICATE):
        stays = CUT_SHORT if fault == TRUNCATED else 0
        if role in NEXT[state]:
            yield "K", KEEP + stays, 1, NEXT[state][role]
        yield "R", REROLE + stays, 1, NEXT[state][made]


def _bounds(turns: tuple[str, ...], ends: tuple[str, ...]) -> list[dict[str, int]]:
    """For each number of turns used up, and each state, a cost that no way to an end undercuts."""
    never = 1 << 60
    rest = [{state: 0 if state in ends else never for state in NEXT}]
    for turn in ("", *reversed(turns)):
        after, here = rest[-1], {}
        for state in NEXT:
            used = [cost + after[to] for _, cost, n, to in _steps(turn, state) if n]
            here[state] = min(used, default=after[state] if not turn else never)
        for _ in NEXT:  # insertions lead from one state to the next
            for state in NEXT:
                here[state] = min([here[state], *(cost + here[to] for _, cost, n, to in _steps(turn, state) if not n)])
        rest.append(here)
    return rest[:0:-1]


@lru_cache(maxsize=100_000)
def cheapest(turns: tuple[str, ...], starts: tuple[tuple[str, Edits], ...] = (("", (0, "")),), ends: tuple[str, ...] = WHOLE) -> tuple[int, str, str, str] | None:
    """The least (cost, edits) that lead from one of ``starts`` (state, and cost and edits so far)
    through all turns to one of ``ends``, with the states at both ends; None if nothing does.

    Edits are letters: delete, insert, keep, rerole. Of equally cheap ones the first in ASCII order wins.
    """
    bounds = _bounds(turns, ends)
    best: tuple[int, str, str, str] | None = None
    reached: dict[tuple[int, str], Edits] = {}
    open_ = [(0, state, cost, edits, state) for state, (cost, edits) in sorted(starts, key=lambda s: s[1], reverse=True)]
    while open_:
        at, state, cost, edits, start = open_.pop()
        if best and (cost + bounds[at][state], edits) >= best[:2]:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(turns) and state in ends:
            best = min(best or (cost, edits, start, state), (cost, edits, start, state))
        steps = [
            (cost + more + bounds[at + n][to], letter, at + n, to, cost + more)
            for letter, more, n, to in _steps(turns[at] if at < len(turns) else "", state)
        ]
        for bound, letter, next_, to, spent in sorted(steps, reverse=True):  # the most promising is taken next
            if bound < 1 << 60:
                open_.append((next_, to, spent, edits + letter, start))
    return best


def _applied(edits: str, turns: Iterator[tuple[str, str]], state: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that edits leave, beginning in a state of the repaired conversation."""
    for letter in edits:
        role, text = next(turns) if letter != "I" else ("", "")
        if letter == "D":
            continue
        made = next(initial for initial in NEXT[state] if initial != "s")
        state = role[:1] if letter == "K" else made
        yield role if letter == "K" else ROLES[made], text


def _repair(turns: Iterator[tuple[int | None, str, str, str]], at_once: int) -> Iterator[dict]:
    """Count faults in the turns (turn, role, text, fault) of one conversation, and repair it."""
    row = dict.fromkeys(("gaps", *FAULTS.values(), "illegal"), 0)
    seen: set[bytes] = set()
    first = last = before = None
    distinct = 0
    ways = {"": (0, "", hashlib.sha256())}
    stretch = [*islice(turns, at_once)]
    while stretch:
        following = [*islice(turns, at_once)]
        facts = []
        for turn, role, text, fault in stretch:
            initial = role[:1]
            if turn is not None:
                first, distinct, last = (turn if first is None else first), distinct + (turn != last), turn
            said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            if fault != BLANK and said in seen:
                fault = DUPLICATE
            seen.add(said)
            if fault in FAULTS:
                row[FAULTS[fault]] += 1
            row["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            facts.append((initial if initial in ROLES or initial == "s" else " ") + fault)
        starts = tuple((state, way[:2]) for state, way in ways.items())
        reached = {}
        for ends in [(state,) for state in NEXT] if following else [WHOLE]:
            if way := cheapest(tuple(facts), starts, ends):
                cost, edits, start, end = way
                digest = ways[start][2].copy()
                kept = _applied(edits[len(ways[start][1]) :], ((role, text) for _, role, text, _ in stretch), start)
                lines = "\n".join(f"{role}:{text}" for role, text in kept)
                digest.update(("\n" * bool(start and lines) + lines).encode())
                reached[end] = cost, edits, digest
        ways, stretch = reached, following
    cost, edits, digest = min(ways.values(), key=lambda way: way[:2])
    if first is not None:
        row["gaps"] = last - first + 1 - distinct
    yield row | {"cost": cost, "edits": edits, "repaired_sha256": digest.hexdigest()}


def _each(solve: Callable[[Iterator[tuple]], Iterator[dict]], columns: dict[str, str]):
    """Run ``solve`` over the ordered rows of one conversation after the other."""
    schema = pa.schema([(c, pa.int64() if kind == "long" else pa.string()) for c, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for whole in batches for part in slices(whole, "text"))
        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        found = ({"conv_id": key} | row for key, turns in groupby(rows, itemgetter(0)) for row in solve(turn[1:] for turn in turns))
        while some := [*islice(found, 1000)]:
            yield pa.RecordBatch.from_pylist(some, schema)

    return run


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _turns(conversations: DataFrame) -> DataFrame:
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))


def repair(conversations: DataFrame, at_once: int = STRETCH) -> DataFrame:
    """One row for each conversation of a table (conv_id, turn, role, text; other columns are ignored).

    - gaps: numbers missing between the least and the greatest turn
    - blank, duplicate, truncated: turns by their first fault: only white space, role and text
      seen earlier, and no ``.``, ``!`` or ``?`` at the end
    - illegal: neighbours whose roles don't begin with su, ua or au
    - cost, edits: the cheapest repair, a letter for each edit (D, I, K, R)
    - repaired_sha256: of the repaired turns as lines ``role:text``

    ``at_once`` turns of a conversation are held and solved together; it doesn't change results.

    Ids and turns are whole numbers. Turns without a number come first, and those with equal
    numbers are ordered by role and text. Null roles and texts count as empty, and rows without
    a conv_id make one conversation.
    """
    said = F.rtrim("text", F.lit(WHITE))
    fault = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    return _in_order(_turns(conversations).withColumn("fault", fault)).mapInArrow(_each(partial(_repair, at_once=at_once), REPORT), ", ".join(f"{c} {k}" for c, k in REPORT.items()))


def repaired(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, position (from 0), role and text."""
    edits = written(repair(conversations).select("conv_id", "edits"), "edits")
    rows = _turns(conversations).unionByName(edits, allowMissingColumns=True)

    def apply(turns: Iterator[tuple]) -> Iterator[dict]:
        letters = next(turns)[-1]
        kept = _applied(letters, ((role, text) for _, role, text, _ in turns), "")
        for position, (role, text) in enumerate(kept):
            yield {"position": position, "role": role, "text": text}

    return _in_order(rows, F.col("edits").isNull()).mapInArrow(_each(apply, TURNS), ", ".join(f"{c} {k}" for c, k in TURNS.items()))
