"""Repair conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn and then user and assistant in
turn. The cheapest edits that make a conversation sound are found by divide
and conquer: costs counted forward from its start and backward from its end
meet in the middle, the best state to cross there splits the task in two, and
so on down to single turns. Only four costs are held at a time, one per state.

No conversation needs to fit in one task: all turns are cut into blocks of
equal length. A block that holds part of a conversation is summed up by its
costs between any two states, and these sums are crossed like single turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.running import running_totals
from dockflow.llm.storage import saved

BLOCK_ROWS = 20_000
SPACES = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
"""Costs of the edits, and of keeping a turn that breaks off."""
SPEAKERS = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
"""Who spoke last; a conversation may end at its start or after the assistant."""
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

Step = tuple[tuple[tuple[int, object] | None, ...], ...]
"""Cost and label of getting from each state to each other; labels of one state sort like the edits they stand for."""


def awaited(state: int) -> str:
    """The initial of the speaker whose turn it is; a system turn is never awaited."""
    return "a" if state == USER else "u"


def _step(finish) -> Step:
    """The best way between any two states: some inserted turns, then one of ``finish(state)``, as (cost, letter, next state)."""
    ways = [[None] * len(STATES) for _ in STATES]
    for start in STATES:
        state = start
        for inserted in range(3):
            for cost, letter, end in finish(state):
                way = (cost + INSERT * inserted, "I" * inserted + letter)
                ways[start][end] = way if ways[start][end] is None else min(way, ways[start][end])
            state = FOLLOWS[state, awaited(state)]
    return tuple(map(tuple, ways))


@lru_cache(None)
def turn_step(initial: str, cut_off: bool, removed: bool) -> Step:
    """What can be done about one turn: delete it, keep it, or give it to the awaited speaker."""

    def finish(state: int) -> Iterator[tuple[int, str, int]]:
        yield DELETE, "D", state
        if not removed:
            if (state, initial) in FOLLOWS:
                yield CUT_OFF * cut_off, "K", FOLLOWS[state, initial]
            yield RELABEL + CUT_OFF * cut_off, "R", FOLLOWS[state, awaited(state)]

    return _step(finish)


END = _step(lambda state: [(0, "", START)] if state in (START, ASSISTANT) else [])


@lru_cache(1 << 16)
def _forward(ahead: tuple, step: Step) -> tuple:
    """Cost and rank of the best edits up to each state, one step on. Of equally cheap edits the first by letter count; ranks order those of all states."""
    best = [min(((a[0] + step[s][end][0], a[1], step[s][end][1]) for s, a in enumerate(ahead) if a and step[s][end]), default=None) for end in STATES]
    ranks = {way: rank for rank, way in enumerate(sorted({b[1:] for b in best if b}))}
    return tuple(b and (b[0], ranks[b[1:]]) for b in best)


@lru_cache(1 << 16)
def _backward(behind: tuple, step: Step) -> tuple:
    return tuple(min((way[0] + b for way, b in zip(ways, behind, strict=True) if way and b is not None), default=None) for ways in step)


def _lowered(costs: tuple, least: int) -> tuple:
    return tuple(c and (c[0] - least, c[1]) for c in costs)


def summed_up(steps: list[Step]) -> Step:
    """All ``steps`` as one."""
    ways = []
    for start in STATES:
        ahead, spent = tuple((0, 0) if s == start else None for s in STATES), 0
        for step in steps:
            ahead = _forward(ahead, step)
            # Small numbers let steps that were seen before be looked up.
            least = min(a[0] for a in ahead if a)
            ahead, spent = _lowered(ahead, least), spent + least
        ways.append(_lowered(ahead, -spent))
    return tuple(ways)


def states_passed(steps: list[Step], start: int, end: int) -> list[int]:
    """The states between ``steps`` on the cheapest way from ``start`` to ``end``; of equal ones, that whose edits come first by letter."""
    passed = [start] + [end] * len(steps)
    open_parts = [(0, len(steps))]
    while open_parts:
        first, last = open_parts.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        ahead = tuple((0, 0) if s == passed[first] else None for s in STATES)
        for step in steps[first:middle]:
            ahead = _forward(ahead, step)
            ahead = _lowered(ahead, min(a[0] for a in ahead if a))
        behind = tuple(0 if s == passed[last] else None for s in STATES)
        for k in range(last - 1, middle - 1, -1):
            behind = _backward(behind, steps[k])
            least = min(b for b in behind if b is not None)
            behind = tuple(None if b is None else b - least for b in behind)
        passed[middle] = min((a[0] + b, a[1], s) for s, (a, b) in enumerate(zip(ahead, behind, strict=True)) if a and b is not None)[2]
        open_parts += [(first, middle), (middle, last)]
    return passed


def _ways(steps: list[Step], passed: list[int]) -> list[tuple[int, object]]:
    return [step[a][b] for step, (a, b) in zip(steps, pairwise(passed), strict=True)]


def _parts(block: pa.Table) -> list[tuple[int | None, list[dict], list[Step]]]:
    """Each conversation's turns in a block, in order."""
    rows = block.sort_by("turn_row_before").to_pylist()
    parts = [(conv, list(turns)) for conv, turns in groupby(rows, key=lambda r: r["conv_id"])]
    return [(conv, turns, [turn_step(r["initial"], r["cut_off"], r["blank"] or r["repeated"]) for r in turns]) for conv, turns in parts]


def _open_parts(block: pa.Table) -> pa.Table:
    """Sum up the first and last conversation of a block, which may go on in others."""
    parts = _parts(block)
    ends = parts[:1] + parts[1:][-1:]
    sums = [[-1 if way is None else n for ways in summed_up(steps) for way in ways for n in way or (-1, -1)] for *_, steps in ends]
    return pa.table({"conv_id": pa.array([conv for conv, *_ in ends], pa.int64()), "block": pa.array([block["block"][0].as_py()] * len(ends), pa.int64()), "sums": pa.array(sums, pa.list_(pa.int64()))})


def _cross_parts(parts: pa.Table) -> pa.Table:
    """The states in which a conversation enters and leaves each of its blocks, and the turns added at its end."""
    parts = parts.sort_by("block")
    steps = []
    for sums in parts["sums"].to_pylist():
        ways = [None if cost < 0 else (cost, rank) for cost, rank in zip(sums[::2], sums[1::2], strict=True)]
        steps.append(tuple(tuple(ways[4 * s : 4 * s + 4]) for s in STATES))
    passed = states_passed([*steps, END], START, START)
    endings = [""] * (len(steps) - 1) + [END[passed[-2]][START][1]]
    return pa.table({"conv_id": parts["conv_id"], "block": parts["block"], "enters": pa.array(passed[:-2], pa.int64()), "leaves": pa.array(passed[1:-1], pa.int64()), "ending": pa.array(endings, pa.string())})


PLAN = "conv_id long, block long, edits string, cost long, blank long, repeated long, cut_off long"


def _plan_block(block: pa.Table, borders: pa.Table) -> pa.Table:
    crossed, plans = {b["conv_id"]: b for b in borders.to_pylist()}, []
    for conv, turns, steps in _parts(block) if len(block) else []:
        if border := crossed.get(conv):
            ways = [*_ways(steps, states_passed(steps, border["enters"], border["leaves"])), (INSERT * len(border["ending"]), border["ending"])]
        else:
            ways = _ways([*steps, END], states_passed([*steps, END], START, START))
        faults = [(r["blank"], not r["blank"] and r["repeated"], not (r["blank"] or r["repeated"]) and r["cut_off"]) for r in turns]
        plans.append((conv, turns[0]["block"], "".join(w[1] for w in ways), sum(w[0] for w in ways), *map(sum, zip(*faults, strict=True))))
    columns = list(zip(*plans, strict=True)) or [()] * 7
    types = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in PLAN.split(", ")])


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with their content's hash; a null role or text counts as one space."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.withColumn("content", F.xxhash64("conv_id", "role", "text"))


def _order() -> list:
    return [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("content")]


def planned_edits(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns`` (conv_id, turn, role, text) sound.

    Turns count in the order of ``turn``, nulls first, ties by role. Blank
    turns and those whose role and text the conversation already had must go.
    There is one row per conversation and block of ``block_rows`` turns:
    ``edits`` has one letter per edit (D delete, I insert, K keep, R give to
    the speaker whose turn it is), ``cost`` their cost, and ``blank``,
    ``repeated`` and ``cut_off`` count the turns by their first fault. Null
    conversation ids count as one conversation.
    """
    stripped = F.rtrim("text", F.lit(SPACES))
    light = _keyed(turns).select(
        "conv_id", "turn", "role", "content", F.substring("role", 1, 1).alias("initial"), (stripped == "").alias("blank"), (~F.right(stripped, F.lit(1)).isin(*".!?")).alias("cut_off"), F.lit(1).cast("long").alias("turn_row")
    )
    placed = running_totals(light, _order(), ["turn_row"], "turns").drop("turn", "role", "turn_row")
    firsts = placed.groupBy("content").agg(F.min("turn_row_before").alias("first_row"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    marked = placed.join(firsts, "content", "left").drop("content").withColumn("repeated", F.coalesce(F.col("turn_row_before") > F.col("first_row"), F.lit(False))).drop("first_row")
    blocks = saved(marked.withColumn("block", F.expr(f"turn_row_before div {block_rows}")), "turn-blocks")
    parts = saved(blocks.groupBy("block").applyInArrow(_open_parts, "conv_id long, block long, sums array<long>"), "conversation-parts")
    split = parts.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1").select(F.col("conv_id").alias("split_id"))
    borders = parts.join(split, F.expr("conv_id <=> split_id"), "left_semi").groupBy("conv_id").applyInArrow(_cross_parts, "conv_id long, block long, enters long, leaves long, ending string")
    return saved(blocks.groupBy("block").cogroup(borders.groupBy("block")).applyInArrow(_plan_block, PLAN), "turn-edits")


EDITED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _batched(rows: Iterable[tuple], schema: pa.Schema, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``most`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's edits come first, then its turns in the order that the edits follow."""

    def rows() -> Iterator[tuple]:
        turns = (row for batch in batches for row in batch.to_pylist())
        for conv, group in groupby(turns, key=lambda r: r["conv_id"]):
            edits, at, state = [], 0, START
            for row in group:
                if row["edits"] is not None:
                    edits.append(row["edits"])
                    continue
                if len(edits) > 1:
                    edits = ["".join(edits)]
                while edits[0][at] == "I":
                    yield conv, None, None, "I", SPEAKERS[awaited(state)], ""
                    at, state = at + 1, FOLLOWS[state, awaited(state)]
                edit, role = edits[0][at], row["role"]
                at += 1
                if edit == "D":
                    yield conv, row["turn"], role, "D", None, None
                    continue
                said = awaited(state) if edit == "R" else role[0]
                state = FOLLOWS[state, said]
                yield conv, row["turn"], role, edit, SPEAKERS[said] if edit == "R" else role, row["text"]
            for _ in "".join(edits)[at:]:
                yield conv, None, None, "I", SPEAKERS[awaited(state)], ""
                state = FOLLOWS[state, awaited(state)]

    return _batched(rows(), EDITED)


def edited_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``turns`` with the edits of ``plan`` (see ``planned_edits``): conv_id, turn, old_role, edit, role, text.

    Deleted turns have no new role and text, inserted ones an empty text and
    no turn. Each partition holds whole conversations in order; they stream
    through it turn by turn.
    """
    edits = plan.select("conv_id", "block", "edits")
    both = _keyed(turns).unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions(_order()[0], F.col("block").asc_nulls_last(), *_order()[1:])
    return ordered.select("conv_id", "turn", "role", "text", "edits").mapInArrow(_apply_edits, "conv_id long, turn long, old_role string, edit string, role string, text string")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        turns = (row for batch in batches for row in batch.to_pylist())
        for conv, group in groupby(turns, key=lambda r: r["conv_id"]):
            digest, edits, kept, numbers, illegal, first, before, last = hashlib.sha256(), [], 0, 0, 0, None, None, None
            for row in group:
                edits.append(row["edit"])
                if row["edit"] != "D":
                    digest.update(f"{chr(10) if kept else ''}{row['role']}:{row['text']}".encode())
                    kept += 1
                if row["edit"] != "I":
                    illegal += before is not None and before[:1] + row["old_role"][:1] not in ("su", "ua", "au")
                    before = row["old_role"]
                    if row["turn"] is not None:
                        first = row["turn"] if first is None else first
                        numbers += row["turn"] != last
                        last = row["turn"]
            yield conv, 0 if first is None else last - first + 1 - numbers, illegal, "".join(edits), digest.hexdigest()

    schema = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return _batched(rows(), schema)


def repair_report(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per conversation of ``turns``: what was wrong with it, the edits that repair it and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours that may not follow each other, ``audit`` has one
    letter per edit. See ``planned_edits`` for the other columns. An empty
    table gives an empty report.
    """
    plan = planned_edits(turns, block_rows)
    faults = plan.groupBy(F.col("conv_id").alias("plan_id")).agg(*(F.sum(c).alias(c) for c in ("blank", "repeated", "cut_off", "cost")))
    found = edited_turns(turns, plan).mapInArrow(_describe, "conv_id long, gaps long, illegal long, audit string, repaired_sha256 string")
    return found.join(faults, F.expr("conv_id <=> plan_id")).drop("plan_id")
