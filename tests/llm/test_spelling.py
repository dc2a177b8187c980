"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from dockflow.llm import spelling


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_variants_equal_every_pair_compared(spark):
    draw = random.Random(3)
    words = {}
    for _ in range(40):
        word = "".join(draw.choice("abcéts") for _ in range(draw.randrange(5, 9)))
        for _ in range(8):
            words[word] = draw.choice([3, 4, 6, 12, 25, 50])
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("abcs") + word[at:], word[:at] + "x" + word[at + 1 :]])
    near = {a: [b for b in words if one_apart(a, b)] for a in words}
    form = {a: min(near[a], key=lambda b: (-words[b], b), default=a) for a in words}
    form = {a: b if words[b] >= 2 * words[a] else None for a, b in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    assert found == {a: (form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()}
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Étage étage ÉTAGE, docks' DOCKS-docks x", None, "", "docks " * 3000, "naïve1naïve naïve a_b"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert dict(Counter({r.word: r.n for r in spelling.word_counts(table).collect()})) == {"docks": 3003, "naïve": 3}
