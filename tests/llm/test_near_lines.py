"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random
from collections.abc import Sequence

from dockflow.llm.lines import EDITS, LEAST_LENGTH, WORD_EDITS, _line_keys, without_repeated_lines


def distance(a: Sequence[str], b: Sequence[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a: str, b: str) -> bool:
    if a == b or (min(len(a), len(b)) >= LEAST_LENGTH and abs(len(a) - len(b)) <= EDITS and distance(a, b) <= EDITS):
        return True
    words = a.split(" "), b.split(" ")
    allowed = max((edits for least, edits in WORD_EDITS.items() if min(map(len, words)) >= least), default=-1)
    return abs(len(words[0]) - len(words[1])) <= allowed and distance(*words) <= allowed


def edited(line: Sequence[str], edits: int, new: Sequence[str], rng: random.Random) -> list[str]:
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line))
        line[at : at + 1] = rng.choice([[], [rng.choice(new)], [rng.choice(new), line[at]]])
    return line


def left_over(docs: list[tuple]) -> dict:
    """What each document keeps, by comparing each line with every earlier one."""
    seen, kept = [], {}
    for doc_id, text in sorted(docs):
        kept[doc_id] = []
        for line in text.split("\n"):
            if not line.strip() or not any(near(line, other) for other in seen):
                kept[doc_id].append(line)
            if line.strip():
                seen.append(line)
    return {doc_id: "\n".join(lines) for doc_id, lines in kept.items()}


def test_lines_go_if_an_earlier_one_is_within_the_edits(spark):
    rng = random.Random(7)
    # Made up for the test: crowds of variants of a few lines, around each least length, one of them beyond ASCII.
    bases = ["the quick brown fox jumps over the lazy dog, 10 times", "größere Straßen führen über die Brücke 東京 zum Bahnhof", "abcdefghij" * (LEAST_LENGTH // 10), "x" * LEAST_LENGTH]
    lines = ["".join(edited(base, rng.randrange(5), "aeö 1,", rng)) for base in bases for _ in range(30)]
    for least in WORD_EDITS:
        base = [f"w{rng.randrange(500)}" for _ in range(least + 1)]
        lines += [" ".join(edited(base, rng.randrange(8), ["new", "other", "ö"], rng)) for _ in range(25)]
    lines += ["", " ", "short", "short", "shorn"]
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i::40])) for i in range(40)]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == left_over(docs)


def test_lines_of_many_words_repeat_without_some_spaces(spark):
    """Each lost space changes two words, also where one of two lines is too short for that many to differ."""
    lines = [[f"w{n}x{k}" for k in range(n)] for n in range(max(WORD_EDITS) - 3, max(WORD_EDITS) + 6)]
    joined = [" ".join([*words[:5], "".join(words[5:7]), *words[7:-9], "".join(words[-9:-7]), *words[-7:]]) for words in lines]
    docs = [(1, "\n".join(map(" ".join, lines))), (2, "\n".join(joined))]
    found = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_repeated for r in found} == {1: 0, 2: len(lines)}


def test_lines_of_many_words_are_cut_for_the_most_edits_only(spark):
    line = " ".join(f"w{k}" for k in range(100))
    assert _line_keys(spark.createDataFrame([(1, line)], "line_id long, line string")).count() == 1 + 3 + 5 + 3 + 1


def test_texts_under_one_id_lose_only_their_own_repeats(spark):
    first = "a line that both documents of this test have in common"
    docs = [(1, first), (2, f"{first}\nleft"), (2, f"right\n{first}"), (None, "apart"), (None, None)]
    found = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.n_lines, r.n_repeated) for r in found} == {(1, first, 1, 0), (2, "left", 2, 1), (2, "right", 2, 1), (None, "apart", 1, 0), (None, None, 0, 0)}


def test_no_documents_give_no_rows(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
