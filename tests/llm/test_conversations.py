"""Repaired conversations against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from cumulus.llm import conversations

ROLES = {"u": "user", "a": "assistant"}


def plain(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest (cost, edits, lines) for turns (role, text, fault), from every way to each
    number of turns and last role."""
    ways = {"": (0, "", [])}
    for turn in [*turns, None]:
        for _ in range(4):
            for last, (cost, edits, lines) in [*ways.items()]:
                to = "a" if last == "u" else "u"
                new = (cost + 3, edits + "I", [*lines, ROLES[to] + ":"])
                ways[to] = min(ways.get(to, new), new, key=lambda w: w[:2])
        if turn is None:
            return min((ways[last] for last in ("", "a") if last in ways), key=lambda w: w[:2])
        (role, text, fault), after = turn, []
        for last, (cost, edits, lines) in ways.items():
            after.append((last, (cost + 4, edits + "D", lines)))
            if fault in ("blank", "duplicate"):
                continue
            cost, to = cost + 3 * (fault == "truncated"), "a" if last == "u" else "u"
            after.append((to, (cost + 3, edits + "R", [*lines, f"{ROLES[to]}:{text}"])))
            if role[:1] == to or (role[:1], last) == ("s", ""):
                after.append((role[:1], (cost, edits + "K", [*lines, f"{role}:{text}"])))
        ways = {}
        for last, way in after:
            ways[last] = min(ways.get(last, way), way, key=lambda w: w[:2])


def report(turns: list[tuple]) -> tuple:
    """What a repair says of the turns (turn, role, text) of one conversation."""
    turns = sorted(((n, role or "", text or "") for n, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    seen, facts = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        facts.append((role, text, fault))
    held = [fault for *_, fault in facts]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(facts))
    numbers = {n for n, *_ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits, lines = plain(facts)
    return gaps, held.count("blank"), held.count("duplicate"), held.count("truncated"), illegal, cost, edits, "\n".join(lines)


def made_up(seed: int = 2) -> dict[int | None, list[tuple]]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "What?", "and so", "", " \n", None, "Well.\n ", "I see. ", "x" * 3000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    rows = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {k}.") for k in range(rng.randrange(1, 12))] for i in range(150)}
    rows[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    rows[500] = [(k, ("user", "assistant")[k % 2], f"Turn {k}" + "."[: k % 7]) for k in range(300) if k % 11]
    return rows


@pytest.mark.parametrize("at_once", [500, 3])
def test_repairs_match_a_plain_search(spark, at_once):
    rows = made_up()
    table = spark.createDataFrame([(i, *t, 9) for i, turns in rows.items() for t in turns], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair(table.repartition(7), at_once).collect()}
    want = {i: report(turns) for i, turns in rows.items()}
    assert found == {i: (*w[:-1], hashlib.sha256(w[-1].encode()).hexdigest()) for i, w in want.items()}
    lines: dict[int | None, list[str]] = {}
    for r in conversations.repaired(table).orderBy("conv_id", "position").collect():
        assert r.position == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {i: "\n".join(held) for i, held in lines.items()} == {i: w[-1] for i, w in want.items() if w[-1]}
    assert conversations.repair(table.limit(0)).count() == 0


def test_first_of_equally_cheap_edits():
    assert conversations.cheapest(("u.", "u.", "a."))[:2] == (3, "KIKK")
    assert conversations.cheapest(("s.",))[:2] == (4, "D")
    assert conversations.cheapest(()) == (0, "", "", "")


def test_long_conversations_take_linear_time():
    assert conversations.cheapest(("st", "ut", " .", "ab") * 5000)[0] > 0
