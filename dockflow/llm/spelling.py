"""Group the spelling variants of a corpus: words one letter apart, each led to its most common form.

A word's letters are a binary vector with one place for the first, second and
further use of each letter, whatever their order. A replaced letter changes
two places of it, an inserted or deleted one changes one. So if all letters
are split into ``PARTS`` parts, words one letter apart agree on the whole of
all parts but two, or but one. Each word is listed under every such choice of
parts, equal listings are joined, and the words that meet are compared letter
by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import saved

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = 7


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The words of all texts in ``docs`` (text) and how often each occurs, as (word, n).

    A word is a maximal run of Latin letters, with A-Z in lower case. Shorter
    and rarer words are left out; null and empty texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))).alias("run"))
    by_run = runs.groupBy("run").agg(F.count("*").alias("uses"))
    lowered = F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")
    return by_run.groupBy(lowered).agg(F.sum("uses").alias("n")).where(F.col("n") >= least_count)


def letter_parts(words: DataFrame) -> list[str]:
    """All letters of ``words``, dealt into ``PARTS`` parts from common to rare, so that each part tells words apart about as well.

    The driver gets one row per letter of the alphabet.
    """
    uses = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    ranked = [r.letter for r in sorted(uses.collect(), key=lambda r: (-r["count"], r.letter)) if r.letter]
    return ["".join(ranked[k::PARTS]) for k in range(PARTS)]


def _keys(changed: int, length: Column) -> list[Column]:
    """Hashes of a word's ``length`` and its letters in all parts but ``changed``, for each choice of parts."""
    return [F.xxhash64(F.lit(k), length, *(f"part_{i}" for i in kept)) for k, kept in enumerate(combinations(range(PARTS), PARTS - changed))]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) exactly one inserted, deleted or replaced letter apart, each once, as (word, n, other, other_n)."""
    parts = letter_parts(words)
    ordered = F.array_join(F.array_sort(F.split("word", "")), "")
    other_letters = ("".join(parts[:i] + parts[i + 1 :]) for i in range(PARTS))
    cut = words.withColumns({f"part_{i}": F.translate(ordered, letters, "") for i, letters in enumerate(other_letters)})
    length = F.char_length("word")
    replaced, longer, shorter = _keys(2, length), _keys(1, length), _keys(1, length + 1)
    listed = cut.select("word", "n", F.explode(F.array(*replaced, *longer)).alias("key"))
    others = cut.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(*replaced, *shorter)).alias("key"))
    # Words of equal length meet from both sides, others with the longer one first.
    once = (F.char_length("word") > F.char_length("other")) | (F.col("word") < F.col("other"))
    close = F.levenshtein("word", "other", 1) == 1
    return listed.join(others, (listed["key"] == others["key"]) & once & close).select("word", "n", "other", "other_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last one, as (word, root). Each pass doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per row of ``words`` (word, n): ``form``, ``root``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one letter apart. ``form`` is the most common
    of them (of equally common ones the first by code point), if it is at
    least twice as common as the word; else null. ``root`` is where the forms
    lead in the end, the word itself if it has none. Words must be unique and
    not null; an empty table gives an empty one.
    """
    words = saved(words.select("word", "n"), "words")
    pairs = saved(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    found = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.rank") >= 2 * F.col("n")
    found = saved(found.select("word", "n_near", F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")), "word-forms")
    named = words.join(found, "word", "left").join(_roots(found.where("form is not null")), "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
