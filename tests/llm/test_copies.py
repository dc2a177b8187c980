"""Near copies against a comparison of every pair, on made-up texts."""

from __future__ import annotations

import random
import re

from dockflow.llm import copies


def groups(rows):
    """Smallest id reachable through pairs that share 80% of their 4-word shingles; ids are places in ``rows``."""
    sets = []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def family(draw, base, count, most_changes):
    """Copies of ``base`` with some words replaced; some change too much to be similar to all others."""
    for _ in range(count):
        words = list(base)
        for place in draw.sample(range(len(words)), draw.randrange(most_changes + 1)):
            words[place] = f"new{draw.randrange(10**6)}"
        yield " ".join(words)


def found(spark, rows):
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    result = copies.near_copies(table).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in result}


def test_near_copies_equal_every_pair_compared(spark):
    draw = random.Random(6)
    rows = [None, "", " \t", "one", "one", "ONE two", "x " * 5000]
    for _ in range(60):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(4, 150))]
        rows += family(draw, base, draw.randrange(1, 5), max(1, len(base) // 12))
    assert found(spark, rows) == groups(rows)


def test_large_families_and_shared_passages_lose_no_link(spark, monkeypatch):
    draw = random.Random(7)
    base = [f"w{i}" for i in range(100)]
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [*family(draw, base, 250, 5), *(f"{passage} {' '.join(f'u{draw.randrange(10**6)}' for _ in range(60))}" for _ in range(150))]
    # Small limits make these few rows branch and be cut into pieces.
    monkeypatch.setattr(copies, "STRAYS", 30)
    monkeypatch.setattr(copies, "PIECE_SETS", 20)
    assert found(spark, rows) == groups(rows)


def test_odd_ids_and_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 1), (None, text + " more", 1), (5, "another text of some words", 1), (5, text + " end", 1), (7, "quite a different text", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    result = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in copies.near_copies(table).collect()), key=str)
    assert result == [(0, 5, False), (0, 5, False), (5, 5, True), (5, 5, True), (7, 7, True)]
    assert copies.near_copies(table.limit(0)).count() == 0
