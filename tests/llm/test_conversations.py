"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

from tarmac.llm.conversations import repaired_conversations

SPACES = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn int, role string, text string, no int, edit string, codes string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(SPACES)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    return faults


def cheapest_repair(turns, faults):
    """Tries every edit of every turn with up to two insertions before each turn and at the end."""
    inserts = [(), *((r,) for r in "ua"), *itertools.product("ua", repeat=2)]
    states = {"": (0, "", [])}  # by the last role initials
    for (_, role, text), fault in zip([*turns, (None, None, None)], [*faults, "end"]):
        after = {}
        for initials, (cost, audit, lines) in states.items():
            for added in inserts:
                base = (cost + 3 * len(added), audit + "I" * len(added), initials + "".join(added), lines + [{"u": "user:", "a": "assistant:"}[r] for r in added])
                options = [] if fault == "end" else [(4, "D", "", [])]
                if fault == "end":
                    options = [(0, "", "", [])]
                elif fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    options.append((extra, "K", role[:1] or "?", [f"{role}:{text}"]))
                    options += [(3 + extra, "R", r[0], [f"{r}:{text}"]) for r in ("user", "assistant")]
                for more, letter, initial, line in options:
                    now = base[2] + initial
                    if not re.fullmatch("(s|s?(ua)*u?)?", now):
                        continue
                    # What may follow depends on the last role only.
                    key = "ua" if now[-1:] == "a" else now[-1:]
                    new = (base[0] + more, base[1] + letter, base[3] + line)
                    if key not in after or new[:2] < after[key][:2]:
                        after[key] = new
        states = after
    return min((states[k] for k in ("", "ua") if k in states), key=lambda s: s[:2])


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))
    faults = faults_of(turns)
    cost, audit, lines = cheapest_repair(turns, faults)
    numbers = {t[0] for t in turns} - {None}
    initials = [t[1][:1] for t in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_turns(rng):
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Well", "", " \n", "É?  ", "x" * 50, None, "a\nb."]
    start = rng.randint(0, 2)
    return [
        (None if rng.random() < 0.05 else start + k + (rng.random() < 0.1), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"turn {rng.random()}.")
        for k in range(rng.choice([1, 2, 3, 5, 9, 30]))
    ]


def check(spark, conversations, **options):
    rows = [(i, *t, 1, "x", "y") for i, turns in conversations.items() for t in turns]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["conv_id"]: tuple(r)[1:] for r in repaired_conversations(frame, **options).collect()}
    blanks = {i: [(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns] for i, turns in conversations.items()}
    assert got == {i: expected(turns) for i, turns in blanks.items()}


def test_repairs_match_a_full_search(spark):
    rng = random.Random(1)
    conversations = {i: made_up_turns(rng) for i in range(150)}
    conversations[None] = made_up_turns(rng)
    check(spark, conversations)


def test_conversations_longer_than_a_block(spark):
    rng = random.Random(2)
    conversations = defaultdict(list)
    for i in range(6):
        while len(conversations[i]) < 60:
            conversations[i] += made_up_turns(rng)
    check(spark, dict(conversations), block_turns=7)


def test_no_turns(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
