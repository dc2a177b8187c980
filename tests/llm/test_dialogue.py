"""Conversation repair against all edits of short conversations. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from dockflow.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, letters and text of the best repair, by trying every edit of every turn with up to one insert before it."""
    seen, ways = set(), []
    for role, text in turns:
        gone = not re.search(r"[^\x20\x09-\x0D]", text) or (role, text) in seen
        seen.add((role, text))
        cut = 0 if gone else 3 * (text.rstrip()[-1] not in ".!?")
        ways.append([(4, "D", None)] + ([] if gone else [(cut, "K", (role, text)), (3 + cut, "R", ("user", text)), (3 + cut, "R", ("assistant", text))]))
    inserts = [(0, "", None), (3, "I", ("user", "")), (3, "I", ("assistant", ""))]
    steps = [way for turn in ways for way in (inserts, turn)] + [inserts]
    tried = []
    for chosen in product(*steps):
        kept = [turn for *_, turn in chosen if turn]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
            tried.append((sum(c for c, *_ in chosen), "".join(e for _, e, _ in chosen), "\n".join(f"{r}:{t}" for r, t in kept)))
    return min(tried)


def test_repairs_equal_every_edit_tried(spark):
    draw = random.Random(4)
    talks = {i: [(draw.choice(["user", "assistant", "system", "tool"]), draw.choice(["Yes.", "No", "Why? ", " ", "Go!"])) for _ in range(draw.randrange(1, 5))] for i in range(60)}
    # Turns are numbered in order, so that no ties arise.
    rows = [(i, 2 * k, role, text) for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    found = dialogue.repair_report(spark.createDataFrame(rows, SCHEMA), 7).collect()
    assert len(found) == len(talks)
    for r in found:
        cost, audit, text = cheapest(talks[r.conv_id])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert r.gaps == len(talks[r.conv_id]) - 1


def test_blocks_do_not_change_the_result(spark):
    draw = random.Random(5)
    rows = [(draw.choice([1, 1, 1, None, 2]), draw.choice([None, *range(200)]), draw.choice(["user", "assistant", "system", None, ""]), draw.choice(["a.", "b", "c!", "", None, "d?", "long " * 2000])) for _ in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, dialogue.repair_report(table, 3).collect())) == sorted(map(str, dialogue.repair_report(table).collect()))
    assert dialogue.repair_report(table.limit(0)).count() == 0


@pytest.mark.parametrize("ends", [(0, 0), (2, 3), (1, 2)])
def test_crossing_in_the_middle_equals_one_long_step(ends):
    draw = random.Random(sum(ends))
    steps = [dialogue.turn_step(draw.choice("sua-"), draw.random() < 0.3, draw.random() < 0.2) for _ in range(500)]
    passed = dialogue.states_passed(steps, *ends)
    cost = sum(step[a][b][0] for step, a, b in zip(steps, passed, passed[1:], strict=False))
    assert (passed[0], passed[-1]) == ends and cost == dialogue.summed_up(steps)[ends[0]][ends[1]][0]
