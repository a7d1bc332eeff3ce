"""Repair the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns are kept, given another role, deleted or inserted, each at a
cost; of equally cheap repairs the one whose edit letters sort first is taken.

Every edit has one whole-number weight: its cost in the high digits and its letters in
digits of its turn's own, low place, filled with zeros at the end.  Sums of weights then
compare like (cost, letters), so the repair is an ordinary shortest path through states
(nothing yet, or the role of the last turn) from turn to turn.

A conversation of any length is cut into blocks of turns.  Each block is reduced to the
cheapest way from every state to every other one, the path is sought over the blocks by
the same rule, and each block then fills in its own part, so no task holds more than a
block's turns or a conversation's blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranking import number_rows

BLOCK_TURNS = 1024
# Blocks whose solution a task remembers.
CACHED = 4096
SPACES = " \t\n\x0b\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
# States: nothing yet, after a system, a user or an assistant turn.
EMPTY, FINAL = "-", "-a"
STATES = "-sua"
# Edit letters by rank, as digits of DIGIT bits; a turn has room for an insertion and its own edit.
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
DIGIT = 3
PLACE = 2 * DIGIT
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
FAULTS = ("", "blank", "duplicate", "truncated")
# One letter per fault and role (system, user, assistant, other).
CODES = "ABCDEFGHIJKLMNOP"


class Step(NamedTuple):
    """One way past a turn or block: from a state to a state, at a cost, with its letters as a number and, for a turn, its edits."""

    source: str
    target: str
    cost: int
    letters: int
    edits: tuple[tuple[str, str], ...] = ()


class Repair(NamedTuple):
    """``conversations``: one row each, with what was wrong and the cost; ``edits``: one row per edit in order."""

    conversations: DataFrame
    edits: DataFrame


def may_follow(state: str, role: str) -> bool:
    return state == EMPTY and role in "su" or state + role in LEGAL_PAIRS


def step(source: str, target: str, edits: tuple[tuple[str, str], ...], extra: int = 0) -> Step:
    letters = 0
    for letter, _ in edits:
        letters = (letters << DIGIT) + LETTERS[letter]
    # A turn's place is filled from its high digit.
    letters <<= DIGIT * (2 - len(edits))
    return Step(source, target, extra + sum(COSTS[letter] for letter, _ in edits), letters, edits)


def ways_past(code: str) -> tuple[Step, ...]:
    """Steps past one coded turn (see :func:`turn_code`), from every state.

    One insertion before a turn is enough: two would be a pair that can be left out.
    """
    fault, role = divmod(CODES.index(code), 4)
    own = "sua-"[role]
    steps = []
    for source in STATES:
        for inserted in ("", *(r for r in "ua" if may_follow(source, r))):
            state = inserted or source
            before = (("I", inserted),) if inserted else ()
            steps.append(step(source, state, (*before, ("D", ""))))
            if FAULTS[fault] in ("blank", "duplicate"):
                continue
            extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
            if own in ROLES and may_follow(state, own):
                steps.append(step(source, own, (*before, ("K", own)), extra))
            steps += [step(source, r, (*before, ("R", r)), extra) for r in "ua" if may_follow(state, r)]
    return tuple(steps)


WAYS = {code: ways_past(code) for code in CODES}
# The end of a conversation: complete, or completed by an assistant turn.
ENDINGS = (*(Step(state, state, 0, 0) for state in FINAL), step("u", "a", (("I", "a"),)))


def cheapest(places: list[tuple[Step, ...]], source: str) -> tuple[dict[str, int], list[dict[str, Step]]]:
    """The least total weight from a state to every reachable one, and the last step into each state at each place."""
    high = PLACE * len(places)
    totals, taken = {source: 0}, []
    for k, steps in enumerate(places):
        low = PLACE * (len(places) - 1 - k)
        after: dict[str, int] = {}
        last: dict[str, Step] = {}
        for way in steps:
            if way.source in totals:
                weight = totals[way.source] + (way.cost << high) + (way.letters << low)
                if way.target not in after or weight < after[way.target]:
                    after[way.target], last[way.target] = weight, way
        totals = after
        taken.append(last)
    return totals, taken


def path(taken: list[dict[str, Step]], target: str) -> list[Step]:
    """The steps that lead to a state, in order."""
    steps = []
    for last in reversed(taken):
        steps.append(last[target])
        target = last[target].source
    return steps[::-1]


def block_ways(codes: str) -> list[list[int]]:
    """``[source, target, cost, rank]`` of the cheapest way past a block between any two states; equal ranks have equal letters."""
    places = [WAYS[c] for c in codes]
    high = PLACE * len(places)
    found = [(a, b, total) for a in STATES for b, total in cheapest(places, a)[0].items()]
    ranks = {letters: k for k, letters in enumerate(sorted({total & ((1 << high) - 1) for *_, total in found}))}
    return [[STATES.index(a), STATES.index(b), total >> high, ranks[total & ((1 << high) - 1)]] for a, b, total in found]


def path_over_blocks(blocks: list[list[list[int]]]) -> tuple[int, list[Step]]:
    """Cost of the best repair, and its step past each block and past the end."""
    places = [tuple(Step(STATES[a], STATES[b], cost, rank) for a, b, cost, rank in ways) for ways in blocks]
    totals, taken = cheapest([*places, ENDINGS], EMPTY)
    target = min(totals, key=totals.get)
    return totals[target] >> (PLACE * len(taken)), path(taken, target)


def block_edits(codes: str, source: str, target: str) -> list[tuple[int, str, str]]:
    """``(turn within the block, edit, role)`` of a block's edits."""
    steps = path(cheapest([WAYS[c] for c in codes], source)[1], target)
    return [(k, *edit) for k, way in enumerate(steps) for edit in way.edits]


def turn_code(first: Column) -> Column:
    """A turn's fault and role as one letter; ``first`` tells whether no earlier turn is equal."""
    body = F.btrim("text", F.lit(SPACES))
    fault = (
        F.when(body == "", 1).when(~first, 2).when(~F.substring(body, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.substring(F.lit(CODES), fault * 4 + role + 1, F.lit(1))


def ways_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Most conversations are short and alike.
    ways = lru_cache(CACHED)(block_ways)
    for batch in batches:
        yield batch.append_column("ways", pa.array([ways(c) for c in batch.column("codes").to_pylist()], pa.list_(pa.list_(pa.int64()))))


def states_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for blocks in batch.column("blocks").to_pylist():
            cost, steps = path_over_blocks([b["ways"] for b in blocks])
            for k, (block, way) in enumerate(zip(blocks, steps)):
                last = k == len(blocks) - 1
                out.append((block["start"], way.source, way.target, last and bool(steps[-1].edits), cost if last else 0))
        names = ("start", "source", "target", "completed", "cost")
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.int64())))))


def edits_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits_of = lru_cache(CACHED)(block_edits)
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [])
        for start, codes, source, target, completed in zip(*(batch.column(c).to_pylist() for c in ("start", "codes", "source", "target", "completed"))):
            edits = edits_of(codes, source, target) + ([(len(codes) - 1, "I", "a")] if completed else [])
            for place, (turn, edit, role) in enumerate(edits):
                for column, value in zip(columns, (start + turn, place, edit, ROLES.get(role))):
                    column.append(value)
        types = (pa.int64(), pa.int32(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["no", "place", "edit", "new_role"])


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> Repair:
    """What is wrong with each conversation, and the edits that repair it.

    Takes ``conv_id, turn, role, text``; other columns are ignored.  Turns are ordered by
    ``turn`` (null first), then role and text.  A null role or text counts as one space,
    turns without ``conv_id`` form one conversation, and repeated rows are duplicates.
    A turn is blank (no characters but white space), a duplicate of an earlier one, or
    truncated (no full stop, exclamation or question mark at its end); its first fault
    counts.  Blank and duplicate turns must go.  A role counts by its first letter.

    ``conversations`` has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost``:
    missing turn numbers, turns by fault, and neighbours whose roles may not follow each
    other.  ``edits`` has ``conv_id, no, place, edit, role, text`` in the order of ``no``
    and ``place``: D deletes, K keeps, R changes the role, I inserts a turn without text.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    rows = number_rows(rows, [(c, False) for c in rows.columns], "no", start=0)
    firsts = rows.groupBy("conv_id", F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role")).agg(F.min("no").alias("no"))
    coded = rows.join(firsts.select("no", F.lit(True).alias("first")), "no", "left").select(
        "conv_id", "no", turn_code(F.coalesce("first", F.lit(False))).alias("code")
    )
    in_order = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("no", "code"))), lambda t: t["code"]), "")
    blocks = coded.groupBy("conv_id", F.floor(F.col("no") / block_turns).alias("block")).agg(
        F.min("no").alias("start"), in_order.alias("codes")
    )
    blocks = blocks.drop("block").checkpoint()

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    ways = blocks.mapInArrow(ways_of_blocks, f"conv_id {conv_type}, start bigint, codes string, ways array<array<bigint>>")
    grouped = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "ways"))).alias("blocks"))
    chosen = grouped.select("blocks").mapInArrow(
        states_of_blocks, "start bigint, source string, target string, completed boolean, cost bigint"
    )
    chosen = blocks.join(chosen, "start").checkpoint()

    found = chosen.select("start", "codes", "source", "target", "completed").mapInArrow(
        edits_of_blocks, "no bigint, place int, edit string, new_role string"
    )
    inserted = F.col("edit") == "I"
    edits = rows.join(found, "no").select(
        "conv_id",
        "no",
        "place",
        "edit",
        F.when(F.col("edit").isin("I", "R"), F.col("new_role")).otherwise(F.col("role")).alias("role"),
        F.when(inserted, F.lit("")).otherwise(F.col("text")).alias("text"),
    )

    codes = F.col("codes")
    # Roles of the block's turns, after that of the turn before them.
    before = F.coalesce(F.lag(F.right(codes, F.lit(1))).over(Window.partitionBy("conv_id").orderBy("start")), F.lit(""))
    roles = F.translate(F.concat(before, codes), CODES, "sua-" * len(FAULTS))
    legal = F.regexp_count(roles, F.lit(f"(?={'|'.join(LEGAL_PAIRS)})"))
    counted = chosen.select("conv_id", "codes", "cost", (F.length(roles) - 1 - legal).alias("illegal"))
    of_fault = {
        fault: F.sum(F.regexp_count("codes", F.lit(f"[{CODES[4 * k : 4 * k + 4]}]"))).alias(fault) for k, fault in enumerate(FAULTS) if fault
    }
    faults = counted.groupBy("conv_id").agg(*of_fault.values(), F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    numbers = rows.groupBy(F.col("conv_id").alias("conversation")).agg(gaps.alias("gaps"))
    same = F.col("conv_id").eqNullSafe(F.col("conversation"))
    return Repair(faults.join(numbers, same).select("conv_id", "gaps", *of_fault, "illegal", "cost"), edits)


def repair_digests(repair: Repair) -> DataFrame:
    """Per conversation its edit letters, ``audit``, and the SHA-256 of its repaired ``role:text`` lines.

    A digest can only be taken in order, so each conversation is read by one task, turn by turn.
    """
    conv_type = repair.edits.schema["conv_id"].dataType.simpleString()
    ordered = repair.edits.select("conv_id", "no", "place", "edit", F.encode(F.concat_ws(":", "role", "text"), "UTF-8").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            values = (pa.array([key], conv), pa.array(["".join(letters)]), pa.array([sha.hexdigest()]))
            return pa.RecordBatch.from_arrays(list(values), ["conv_id", "audit", "repaired_sha256"])

        letters: list[str] = []
        key = conv = sha = None
        for batch in batches:
            conv = batch.schema.field("conv_id").type
            for this, edit, line in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "line"))):
                if letters and this != key:
                    yield result()
                    letters = []
                if not letters:
                    key, sha, separator = this, hashlib.sha256(), b""
                letters.append(edit)
                if edit != "D":
                    sha.update(separator)
                    sha.update(line)
                    separator = b"\n"
        if letters:
            yield result()

    ranged = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "no", "place")
    return ranged.mapInArrow(digest, f"conv_id {conv_type}, audit string, repaired_sha256 string")


def repaired_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The faults, cost, edit letters and digest of every conversation; see :func:`repair_conversations`."""
    repair = repair_conversations(turns, block_turns)
    digests = repair_digests(repair).withColumnRenamed("conv_id", "digested")
    return repair.conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("digested"))).drop("digested")
