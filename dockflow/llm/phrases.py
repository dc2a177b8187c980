"""Find phrases of test items in a corpus by way of a positional inverted index.

The index holds where each rare term of the items occurs in the corpus. A
phrase is looked up by its rarest terms: their positions, each moved back by
the term's place in the phrase, must agree. Only where they do is the whole
phrase compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import saved

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANCHORS = 3
"""Terms of a phrase, from the rarest on, whose positions are intersected."""
BROADCAST_TERMS = 200_000
"""Up to so many distinct terms are sent to every task; more are joined by a shuffle."""


def split_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case: runs of ASCII letters, digits and characters beyond ASCII.

    An empty string may come first or last, where the text begins or ends
    with other characters.
    """
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.split(lower, BETWEEN_WORDS)


def item_phrases(items: DataFrame, length: int) -> DataFrame:
    """Each distinct phrase of ``length`` words (phrase_id, phrase) with the ``item_id`` that has it; shorter items are one phrase."""
    words = items.select("item_id", F.array_remove(split_words(F.col("text")), "").alias("w")).where("size(w) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1))))
    phrase = words.withColumn("at", starts).select("item_id", F.slice("w", F.col("at"), F.lit(length)).alias("phrase"))
    return phrase.distinct().withColumn("phrase_id", F.xxhash64("phrase"))


def _where_term(words: DataFrame, terms: DataFrame) -> DataFrame:
    return words.join(F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms, "term")


def corpus_words(docs: DataFrame) -> DataFrame:
    """Every word with its place in the document; places may begin at 0 or 1, alike for all words of a text."""
    return docs.select("doc_id", F.posexplode(split_words(F.col("text"))).alias("pos", "term")).where("term != ''")


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase's rarest terms in the corpus as (phrase_id, turn, place, term); phrases with a term the corpus lacks are left out."""
    terms = saved(phrases.select(F.explode("phrase").alias("term")).distinct(), "phrase-terms")
    counts = saved(_where_term(corpus_words(docs), terms).groupBy("term").count(), "term-counts")
    placed = phrases.select("phrase_id", "phrase").distinct().select("phrase_id", F.size("phrase").alias("n"), F.posexplode("phrase").alias("place", "term"))
    known = placed.join(counts, "term").groupBy("phrase_id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias("terms"))
    rarest = known.where("size(terms) = n").select("phrase_id", F.posexplode(F.slice("terms", 1, ANCHORS)).alias("turn", "t"))
    return rarest.select("phrase_id", "turn", "t.place", "t.term")


def phrase_matches(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Where phrases of ``items`` occur in ``docs``: doc_id, phrase_id, start, length, exact.

    With ``slack``, places count too where the rarest terms of a phrase lie
    within that many words of their places, though the phrase differs;
    ``exact`` is then false. Rows that share a doc_id are searched as
    versions of one document; a null doc_id matches nothing.
    """
    phrases = saved(item_phrases(items, length), "phrases")
    rarest = saved(rarest_terms(docs, phrases), "rarest-terms")
    postings = saved(_where_term(corpus_words(docs), saved(rarest.select("term").distinct(), "index-terms")), "postings")

    first = postings.join(rarest.where("turn = 0"), "term").select("doc_id", "phrase_id", (F.col("pos") - F.col("place")).alias("start")).where(f"start >= -{slack}")
    others = rarest.where("turn > 0").select("phrase_id", "turn", "place", "term")
    counts = rarest.groupBy("phrase_id").agg((F.count("*") - 1).alias("needed"))
    moves = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    asked = first.join(others, "phrase_id").withColumn("move", moves).withColumn("pos", F.expr("start + place + move"))
    agreed = asked.join(postings, ["doc_id", "pos", "term"]).groupBy("doc_id", "phrase_id", "start").agg(F.count_distinct("turn").alias("agreed"))
    near = first.join(counts.where("needed = 0"), "phrase_id").select("doc_id", "phrase_id", "start").distinct()
    near = near.unionByName(agreed.join(counts, "phrase_id").where("agreed = needed").select("doc_id", "phrase_id", "start"))
    near = saved(near, "near-matches")

    whole = phrases.select("phrase_id", "phrase").distinct()
    wanted = near.join(whole, "phrase_id").select("doc_id", "phrase_id", "start", F.size("phrase").alias("length"), F.posexplode("phrase").alias("place", "term"))
    wanted = wanted.withColumn("pos", F.col("start") + F.col("place"))
    # The ids found grow with the corpus, so they are joined by a shuffle at every size.
    there = corpus_words(docs.select("doc_id", "text").join(near.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")).distinct()
    exact = wanted.join(there, ["doc_id", "pos", "term"]).groupBy("doc_id", "phrase_id", "start", "length").agg(F.count("*").alias("same")).where("same = length")
    exact = exact.select("doc_id", "phrase_id", "start", "length", F.lit(True).alias("exact"))
    if not slack:
        return exact
    sizes = whole.select("phrase_id", F.size("phrase").alias("length"))
    return near.join(sizes, "phrase_id").join(exact.drop("length"), ["doc_id", "phrase_id", "start"], "left").withColumn("exact", F.coalesce("exact", F.lit(False)))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_words``, ``n_hit`` (words inside any phrase of ``items``) and the ``items`` found, sorted as text.

    Texts that are null or have no words hit nothing. Items without words or
    without an id are never found.
    """
    matches = saved(phrase_matches(docs, items, length), "matches")
    hits = matches.select("doc_id", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("pos")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    owners = item_phrases(items, length).select("phrase_id", F.col("item_id").cast("string").alias("item"))
    found = matches.select("doc_id", "phrase_id").distinct().join(owners, "phrase_id").groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), "")).cast("long")
    per_doc = docs.select("doc_id", words.alias("n_words")).join(hits, "doc_id", "left").join(found, "doc_id", "left")
    return per_doc.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
