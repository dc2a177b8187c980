"""Drop lines that repeat an earlier line of the corpus, up to a few typing differences.

Lines are cut into one segment more than edits are allowed, so that one
segment stays whole, and one of those has no more edits before it than it has
segments before it. It is therefore looked for only as far from its place as
edits on its nearer side can move it: segments in the first half of a line are
placed from its beginning, all others from its end. Long lines may also differ
in whole words, in more of them the longer they are; their segments are words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.similar import mostly_listed
from dockflow.llm.storage import saved

EDITS = 2
LEAST_LENGTH = 30
"""Shorter lines repeat only if they are equal."""
WORD_EDITS = {30: 2, 80: 4}
"""By the least number of words of both lines: how many words may differ."""
COUNTED = ("abcdefghijklmnop", "qrstuvwxyz ,.-01")
"""Characters whose counts rule out most pairs before their lines are compared; 16 fill one signature."""
RING = (0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000)
"""Counts from 0 to 7 in bits: each step, also that from 7 back to 0, turns one bit."""


def _signature(line: Column, characters: str) -> Column:
    """64 bits that tell how often a line has each character; one edit turns at most two of them."""
    signature = F.lit(0).cast("long")
    for k, c in enumerate(characters):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))
        code = F.element_at(F.array(*(F.lit(r).cast("long") for r in RING)), count % len(RING) + 1)
        signature = signature.bitwiseOR(F.shiftleft(code, 4 * k))
    return signature


def _rounded(length: Column) -> Column:
    """``length`` cut to its three leading bits: lines of about the same length have equally long segments."""
    rest = F.greatest(F.length(F.bin(length)) - 3, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", length, rest), rest)


def _places(edits: int) -> Column:
    """Where segments are cut: at their own places and at those where a similar line may have them."""
    places = []
    for i in range(edits + 1):
        after = edits - i
        for shift in range(-min(i, after), min(i, after) + 1):
            places.append(F.struct(F.lit(i if i <= after else -after - 1).alias("ahead"), F.lit(shift).alias("shift")))
    return F.array(*places)


def _cuts(length: Column, n_words: Column) -> Column:
    """How a line is cut: by characters and, for long lines, by words; null items where it is not.

    A line just above a step of ``_rounded`` is also cut like lines just below
    it. An edit of a character changes two words at most. Where that many may
    differ, cuts for fewer edits would only find the same lines again; they are
    left to lines that can be near one too short for it.
    """
    enough = min((least for least, edits in WORD_EDITS.items() if edits >= 2 * EDITS), default=None)
    cuts = []
    for least, edits, words in [(LEAST_LENGTH, EDITS, False), *((least, edits, True) for least, edits in WORD_EDITS.items())]:
        units = n_words if words else length
        cut = units >= least
        if enough is not None and edits < 2 * EDITS:
            cut &= n_words < enough + edits
        own, below = _rounded(units), _rounded(units - edits)
        for rounded, holds in ((own, cut), (below, cut & (own != below))):
            size = F.call_function("div", rounded, F.lit(edits + 1)).cast("int")
            values = {"edits": F.lit(edits), "words": F.lit(words), "end": units, "rounded": rounded, "size": size}
            cuts.append(F.when(holds, F.struct(*(value.alias(name) for name, value in values.items()))))
    return F.array(*cuts)


def _line_keys(lines: DataFrame) -> DataFrame:
    """A row for each segment of each line (line_id, line): line_id, key, and whether it is at its own place.

    Places become rows before segments are cut, since Spark compiles work on rows but not on items of arrays.
    """
    sized = lines.select("line_id", "line", F.split("line", " ").alias("units"), F.char_length("line").alias("length"))
    cut = sized.select("line_id", "line", "units", F.inline(_cuts(F.col("length"), F.size("units")))).where("edits is not null")
    places = F.coalesce(*(F.when(F.col("edits") == edits, _places(edits)) for edits in {EDITS: None, **dict.fromkeys(WORD_EDITS.values())}))
    placed = cut.select("*", F.inline(places))
    start = F.col("ahead") * F.col("size") + F.col("shift") + F.when(F.col("ahead") < 0, F.col("end")).otherwise(0) + 1
    key = lambda segment: F.xxhash64("edits", "rounded", "ahead", segment)
    key = F.when(F.col("words"), key(F.slice("units", start, F.col("size")))).otherwise(key(F.substr("line", start, F.col("size"))))
    return placed.select("line_id", key.alias("key"), (F.col("shift") == 0).alias("own"))


def _word_codes(line: Column, seed: int) -> Column:
    """One of a million characters for each word, so that an edit of the result is an edit of a whole word.

    Lines with too few words to be compared by them have none.
    """
    words = F.split(line, " ")
    # Codes from 0x10000 to 0xFFFFF have five digits; UTF-32 takes eight.
    code = lambda word: F.hex(F.pmod(F.xxhash64(F.lit(seed), word), F.lit(0xF0000)) + 0x10000)
    codes = F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(F.transform(words, code), "000"))), "UTF-32")
    return F.when(F.size(words) >= min(WORD_EDITS), codes).otherwise("")


def _near() -> Column:
    """Whether ``line`` and ``other_line`` are within the edits allowed for both.

    Words are compared by two independent codes, the second only where the first agree.
    """
    apart = F.expr(" + ".join(f"bit_count(sign_{k} ^ other_sign_{k})" for k in range(len(COUNTED))))
    long_enough = F.least(F.char_length("line"), F.char_length("other_line")) >= LEAST_LENGTH
    near = long_enough & (apart <= 2 * EDITS) & (F.levenshtein("line", "other_line", EDITS) >= 0)
    n_words = F.least(F.char_length("codes"), F.char_length("other_codes"))
    for least, edits in WORD_EDITS.items():
        near |= (n_words >= least) & (F.levenshtein("codes", "other_codes", edits) >= 0) & (F.levenshtein("more_codes", "other_more_codes", edits) >= 0)
    return near


def near_earlier(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """The line_id of each line that is near a different one with an earlier first place.

    ``lines`` has row, line_no, line_id and line, ``firsts`` the first place
    (doc_id, row, line_no) of each line_id as first_at. Few lines share a key
    with another, so only ids and keys are dealt out at first. Lines that do
    share one look for an earlier line where their keys meet and stop at the
    first, so no pairs are listed. Joins are of one kind at every size.
    """
    same_key = Window.partitionBy("key")
    met = {"a": F.min("line_id").over(same_key), "b": F.max("line_id").over(same_key), "owned": F.max("own").over(same_key)}
    shared = _line_keys(lines).withColumns(met).where("a != b and owned")
    sharing = shared.groupBy("line_id").agg(F.collect_set(F.struct("key", "own")).alias("keys"))
    sharing = sharing.join(firsts.hint("merge"), "line_id").select("line_id", "keys", "first_at", "first_at.row", "first_at.line_no")
    signatures = {f"sign_{k}": _signature(F.col("line"), c) for k, c in enumerate(COUNTED)}
    codes = (_word_codes(F.col("line"), seed).alias(name) for seed, name in enumerate(("codes", "more_codes")))
    sharing = saved(sharing, "line-ids")
    close = mostly_listed(lines, sharing, "line_id").join(sharing.hint("merge"), ["row", "line_no", "line_id"]).dropDuplicates(["line_id"])
    close = saved(close.select("line_id", "first_at", "line", "keys", *codes).withColumns(signatures), "close-lines")

    probes = close.select("*", F.explode("keys.key").alias("key")).drop("keys")
    index = close.select("*", F.explode(F.expr("filter(keys, k -> k.own).key")).alias("key")).drop("keys")
    index = index.select(*(F.col(c).alias(f"other_{c}") for c in index.columns))
    earlier = (F.col("key") == F.col("other_key")) & (F.col("other_first_at") < F.col("first_at"))
    return probes.join(index.hint("merge"), earlier & _near(), "left_semi").select("line_id").distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without lines that repeat an earlier one: doc_id, text, ``n_lines``, ``n_repeated``.

    Earlier means a smaller doc_id (null first), or the same and a smaller
    line number; different texts under one doc_id are taken one after the
    other, rows equal in both as one. Lines of at least ``LEAST_LENGTH``
    characters also repeat an earlier one that differs by at most ``EDITS``
    insertions, deletions or replacements of characters, or as many of words
    as ``WORD_EDITS`` has for their length, even if that one goes for being
    near a still earlier line. Blank lines stay; null texts stay null, with
    0 lines. An empty table stays empty.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    at = F.struct("doc_id", "row", "line_no")
    lines = docs.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.trim("line") != "")
    lines = lines.withColumn("line_id", F.xxhash64("line"))
    places = saved(lines.select("doc_id", "row", "line_no", "line_id"), "line-places")
    firsts = saved(places.groupBy("line_id").agg(F.min(at).alias("first_at"), F.max(at).alias("last_at")), "first-lines")
    near = near_earlier(lines, firsts.select("line_id", "first_at")).withColumn("near", F.lit(True))
    gone = firsts.join(near.hint("merge"), "line_id", "left").where("near or first_at != last_at")
    repeated = places.join(gone.hint("merge"), "line_id").where(F.col("near").isNotNull() | (at != F.col("first_at")))
    dropped = saved(repeated.groupBy("row").agg(F.collect_set("line_no").alias("dropped")), "repeated-lines")
    marked = docs.join(dropped.hint("merge"), "row", "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    rest = F.array_join(F.expr("filter(split(text, '\\n'), (x, i) -> not array_contains(dropped, i))"), "\n")
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return marked.select("doc_id", F.when(F.size("dropped") == 0, F.col("text")).otherwise(rest).alias("text"), F.greatest(n_lines, F.lit(0)).alias("n_lines"), F.size("dropped").alias("n_repeated"))
