"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns can be kept, given another role or deleted,
and empty turns inserted. Going through a conversation from its end, the best edits
from each turn on are kept as one integer for each role that may come next: its high
digits are the cost, and its low digits spell the edits' initials, first one
first, with zeros after the last. The smaller integer is the cheaper repair, and
among equally cheap ones the one whose initials come first in the alphabet.

A task holds a hash and a letter for each turn of one conversation; texts only pass through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4  # in the order of their initials
INITIALS = " DIKR"
BITS = 3
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
# What may follow: from the start, after a system turn, after a user's and after an assistant's.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
PAIRS = ("su", "ua", "au")
PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the edits that repair turns given as (role initial, fault)."""
    # Deleting all turns costs 4 each, so no best repair inserts more than 4/3 as many, and two at the end.
    digits = BITS * (len(turns) + 4 * len(turns) // 3 + 4)
    low = (1 << digits) - 1

    def first(edit: int, rest: int, more: int = 0) -> int:
        """The edit before all others: they move down by one digit."""
        return (rest & ~low) + ((rest & low) >> BITS) + ((COSTS[edit] + more) << digits) + (edit << digits - BITS)

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(v, *(first(INSERT, best[t]) for r, t in STEPS[s].items() if r != "s")) for s, v in enumerate(best)]
        return best

    never = (5 * len(turns) + 20) << digits
    best = with_inserts([0 if s in COMPLETE else never for s in range(len(STEPS))])
    for role, fault in reversed(turns):
        here = []
        for s, steps in enumerate(STEPS):
            ways = [first(DELETE, best[s])]
            if fault not in (BLANK, DUPLICATE):
                more = TRUNCATED_COST if fault == TRUNCATED else 0
                if role in steps:
                    ways.append(first(KEEP, best[steps[role]], more))
                ways += [first(REROLE, best[t], more) for r, t in steps.items() if r != "s"]
            here.append(min(ways))
        best = with_inserts(here)
    letters, audit = best[0] & low, []
    while letters:
        audit.append(INITIALS[letters >> digits - BITS])
        letters = letters << BITS & low
    return best[0] >> digits, "".join(audit)


def in_order(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and ``same``, equal for turns with equal role and text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    both = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), F.md5(both.cast("binary")).alias("same"))


def end_of(text: Column) -> Column:
    """The last character that is no white space; empty for a blank text."""
    return F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and initials (``audit``) of the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by number, null first; those with one number in the order
    of a hash, so that repeated rows stand together. Null roles and texts are one
    space. Turns without ``conv_id`` form a conversation. ``gaps`` counts the numbers
    missing between the first and the last, ``illegal`` the neighbours whose roles don't
    follow each other. Of a turn's faults the first counts: a blank text, a repeat of an
    earlier turn, no mark at the end of the last sentence.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, seen, numbers = [], None, set(), []

        def done() -> tuple:
            faults = [f for _, f in held]
            numbered = [n for n in numbers if n is not None]
            gaps = numbered[-1] - numbered[0] + 1 - len(numbered) if numbered else 0
            illegal = sum(a[0] + b[0] not in PAIRS for a, b in zip(held, held[1:], strict=False))
            return (conv, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(held))

        for batch in batches:
            out = []
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "end", "same")), strict=True):
                if held and row[0] != conv:
                    out.append(done())
                    held, seen, numbers = [], set(), []
                conv, turn, role, end, same = row
                fault = BLANK if not end else DUPLICATE if same in seen else SOUND if end in ".!?" else TRUNCATED
                seen.add(same)
                held.append((role, fault))
                if not numbers or numbers[-1] != turn:
                    numbers.append(turn)
            yield from plans(out, batch)
        if held:
            yield from plans([done()], batch)

    def plans(rows: list[tuple], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if rows:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()]
            names = ["conv_id", *(c.split()[0] for c in PLAN.split(", "))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    slim = in_order(turns).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), end_of(F.col("text")).alias("end"), "same")
    return slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "same").mapInArrow(plan, f"conv_id {id_type}, {PLAN}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the repaired conversations, places counted from 0.

    ``plans`` comes from :func:`plan_repairs` for the same turns. The rows of a
    conversation stand together and in order, which a step that follows without a
    shuffle may rely on.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conv, edits, at, place, last = None, "", 0, 0, ""

        def put(role: str | None, text: str) -> None:
            """Add a turn, with the role that has to come next unless it keeps its own."""
            nonlocal place, last
            role = role if role is not None else "assistant" if last == "u" else "user"
            out.append((conv, place, role, text))
            place, last = place + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                put(None, "")
                at += 1

        def written(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            if out:
                types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                out.clear()
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "role", "text"])

        for batch in batches:
            for own, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if audit is not None:
                    insert()  # at the end of the conversation before
                    conv, edits, at, place, last = own, audit, 0, 0, ""
                    continue
                insert()
                if edits[at] != "D":
                    put(role if edits[at] == "K" else None, text)
                at += 1
            yield from written(batch)
        insert()
        if out:
            yield from written(batch)

    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("turn", "bigint"), ("role", "string"), ("text", "string"), ("same", "string"))]
    rows = in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    rows = rows.unionByName(plans.select("conv_id", "audit", *nothing))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "same")
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(repair, f"conv_id {id_type}, place bigint, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plans of :func:`plan_repairs`, with ``repaired_sha256`` of the repaired turns as lines of role:text.

    ``conversations`` names the ``conv_id`` values to report; those without turns have
    nothing to repair. By default all that have turns are reported.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    plans = plan_repairs(turns).checkpoint(eager=True)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, kind = None, None, None
        for batch in batches:
            out, kind = [], batch.schema.field("conv_id").type
            for own, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
                if place == 0:
                    if running:
                        out.append((conv, running.hexdigest()))
                    conv, running = own, hashlib.sha256()
                running.update((("\n" if place else "") + f"{role}:{text}").encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], kind), [d for _, d in out]], ["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), [running.hexdigest()]], ["conv_id", "sha256"])

    digests = repaired_turns(turns, plans).mapInArrow(digest, f"conv_id {id_type}, sha256 string")
    asked = (plans if conversations is None else conversations).select("conv_id").distinct()
    found = asked.join(plans, asked.conv_id.eqNullSafe(plans.conv_id), "left").join(digests, asked.conv_id.eqNullSafe(digests.conv_id), "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select(asked.conv_id, *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", nothing).alias("repaired_sha256"))
