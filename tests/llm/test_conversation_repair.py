"""Repairs against trying all edits, and reports against plain code. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from storepulse.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")
FAULTS = (cr.BLANK, cr.DUPLICATE, cr.TRUNCATED, cr.SOUND, cr.SOUND, cr.SOUND)


def all_repairs(turns: list[tuple[str, str]]):
    """(cost, initials) of every repair with up to two inserts in one place."""
    inserts = [(len(i) * 3, "I" * len(i), "".join(i)) for n in range(3) for i in itertools.product("ua", repeat=n)]
    choices = [inserts]
    for role, fault in turns:
        ways = [(4, "D", "")]
        if fault in (cr.TRUNCATED, cr.SOUND):
            more = 3 if fault == cr.TRUNCATED else 0
            ways += [(more, "K", role), (more + 3, "R", "u"), (more + 3, "R", "a")]
        choices += [ways, inserts]
    for edits in itertools.product(*choices):
        if SOUND.fullmatch("".join(e[2] for e in edits)):
            yield sum(e[0] for e in edits), "".join(e[1] for e in edits)


def test_repairs_are_the_least_of_all():
    rng = random.Random(3)
    for n in [0, 1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3]:
        turns = [(rng.choice("suax"), rng.choice(FAULTS)) for _ in range(n)]
        assert cr.cheapest_edits(turns) == min(all_repairs(turns)), turns


def test_long_conversations():
    turns = [("su"[k > 0] if k % 2 == 0 else "a", cr.SOUND) for k in range(3000)]
    assert cr.cheapest_edits(turns) == (3, "KI" + "K" * 2999)
    assert cr.cheapest_edits([("u", cr.BLANK)] * 1000) == (4000, "D" * 1000)


def plain_report(turns: list[tuple]) -> tuple:
    """Counts of a conversation's faults, and its repair, from turns in order."""
    seen, marked = set(), []
    for _, role, text in turns:
        left = text.rstrip(cr.WHITE_SPACE)
        fault = cr.BLANK if not left else cr.DUPLICATE if (role, text) in seen else cr.SOUND if left[-1] in ".!?" else cr.TRUNCATED
        seen.add((role, text))
        marked.append((role[:1], fault))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(marked))
    cost, audit = min(all_repairs(marked))
    lines, rest = [], iter(turns)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rest)
        if edit != "D":
            due = "assistant" if lines and lines[-1].startswith("u") else "user"
            lines.append(f"{role if edit == 'K' else due}:{text}")
    counts = [sum(f == kind for _, f in marked) for kind in (cr.BLANK, cr.DUPLICATE, cr.TRUNCATED)]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_plain_ones(spark):
    rng = random.Random(8)
    texts = ["Hello.", "And then?", "no end", "  \t", "", "Fine! \n", "é"]
    made = {None: [(2, "user", "Hello."), (2, "user", "Hello.")], 5: [(None, " ", "Hello."), (1, "user", "a\nb.")], 6: [(1, "user", " ")]}
    for conv in range(10, 40):
        made[conv] = [(k * rng.randint(1, 2) + 5 * k, rng.choice(["system", "user", "assistant"]), rng.choice(texts)) for k in range(rng.randint(1, 3))]
    rows = [(c, *t, "clash") for c, turns in made.items() for t in turns]
    rng.shuffle(rows)
    rows = [(c, n, None if r == " " else r, None if t == " " else t, x) for c, n, r, t, x in rows]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string")
    asked = spark.createDataFrame([(c,) for c in made] + [(99,)], "conv_id bigint")
    got = {r[0]: tuple(r)[1:] for r in cr.repair_report(turns, asked).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: plain_report(turns) for c, turns in made.items()}


@pytest.mark.parametrize("function", [cr.plan_repairs, cr.repair_report])
def test_no_conversations(spark, function):
    assert function(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
