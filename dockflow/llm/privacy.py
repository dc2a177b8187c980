"""Find personal data, and the names that give it away, in whole texts.

Addresses and numbers are found by their form. A name is hidden too if it
tells whose data a document holds: over the whole corpus, it occurs so often
together with one address or number that seeing the name yields most of the
information that the address or number itself would. Most addresses occur
only once, together with every word of their text; there, only names close
to the address count.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "name": "[NAME]"}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c)[0] == "M")
_NAME = re.compile(rf"(?:[^\W\d_]++[{_MARKS}]*+)++")
"""Any word may be a name; the corpus tells which are."""
NEAR = 10
"""So many words before and after an address or number are close to it."""
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of mail addresses, found from their @ signs so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of mail and network addresses, card and phone numbers, by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def _names(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """All (name, start, end) outside ``spans``, names in lower case."""
    parts, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if end > done:
            parts += [text[done:start], "\n" * (end - max(start, done))]
            done = end
    return [(m[0].casefold(), *m.span()) for m in _NAME.finditer("".join([*parts, text[done:]]))]


def _close(text: str, spans: list[tuple[str, int, int]], names: list[tuple[str, int, int]]) -> set[tuple[str, str]]:
    """Pairs (entity, name) that stand close together."""
    starts, found = [start for _, start, _ in names], set()
    for kind, start, end in spans:
        at = bisect_left(starts, start)
        found.update((f"{kind}:{text[start:end]}", name) for name, *_ in names[max(0, at - NEAR) : at + NEAR])
    return found


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t or "" for t in frame["text"]]
        spans = [personal_spans(t) for t in texts]
        names = [_names(t, s) if s else [] for t, s in zip(texts, spans, strict=True)]
        yield pd.DataFrame({
            "doc_id": frame["doc_id"],
            "text_key": [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts],
            "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans],
            "entities": [sorted({f"{k}:{t[a:b]}" for k, a, b in s}) for t, s in zip(texts, spans, strict=True)],
            "names": [[{"name": name, "start": a, "end": b} for name, a, b in n] for n in names],
            "close": [[{"entity": e, "name": n} for e, n in sorted(_close(*x))] for x in zip(texts, spans, names, strict=True)],
        })


def _count_names(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each name occurs, and in how many of them with a capital or in letters that have none."""
    for frame in frames:
        texts, capital = Counter(), Counter()
        for text in frame["text"]:
            forms = set(_NAME.findall(text or ""))
            texts.update({f.casefold() for f in forms})
            capital.update({f.casefold() for f in forms if f[0] != f[0].lower() or f[0] == f[0].upper()})
        yield pd.DataFrame({"name": list(texts), "texts": list(texts.values()), "capital": [capital[n] for n in texts]})


def revealing_names(rows: DataFrame, names: DataFrame, share: float, least_texts: int) -> DataFrame:
    """Pairs (entity, name) where the name yields at least ``share`` of the entity's information.

    ``rows`` has row, text_key, entities, names and close; ``names`` has name
    and of_name, the rows it occurs in. Both are measured in bits: what the
    name tells, log(p(entity | name) / p(entity)), against the whole,
    log(1 / p(entity)). They must stand close together somewhere, or meet in
    ``least_texts`` different texts.
    """
    total = rows.count()
    entities = rows.select("row", "text_key", F.explode("entities").alias("entity"))
    by_entity = entities.groupBy("entity").agg(F.count("*").alias("of_entity"), (F.min("text_key") != F.max("text_key")).alias("varied"))
    close = rows.select(F.explode("close").alias("c")).select("c.entity", "c.name").distinct()
    # Where all texts with an entity are equal, it meets each of their names every time.
    always = close.join(by_entity.where("not varied"), "entity").select("entity", "of_entity", "name", F.col("of_entity").alias("both"))
    within = rows.where("size(entities) > 0").select("row", F.explode(F.array_distinct(F.expr("names.name"))).alias("name"))
    met = entities.join(by_entity.where("varied"), "entity").join(within, "row").groupBy("entity", "of_entity", "name").agg(F.count("*").alias("both"), F.count_distinct("text_key").alias("texts"))
    met = met.join(close.withColumn("is_close", F.lit(True)), ["entity", "name"], "left").where((F.col("texts") >= least_texts) | F.col("is_close"))
    counted = always.unionByName(met.select(always.columns)).join(names, "name")
    told = F.log(F.col("both") * total / (F.col("of_name") * F.col("of_entity")))
    return counted.where(told >= share * F.log(total / F.col("of_entity"))).where(F.col("of_entity") < total).select("entity", "name")


def personal_data(docs: DataFrame, share: float = 0.8, least_texts: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``spans`` found by form and ``name_spans`` that give them away.

    Both are arrays of (kind, start, end) in characters, ends exclusive.
    Null texts count as empty; repeated rows are searched one by one.
    """
    schema = "doc_id long, text_key binary, spans array<struct<kind:string,start:long,end:long>>, entities array<string>, names array<struct<name:string,start:long,end:long>>, close array<struct<entity:string,name:string>>"
    found = docs.select("doc_id", "text").mapInPandas(_scan, schema)
    rows = saved(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    names = docs.select("text").mapInPandas(_count_names, "name string, texts long, capital long").groupBy("name").agg(F.sum("texts").alias("of_name"), F.sum("capital").alias("capital"))
    # Words that most texts write small are no names, also where they begin a sentence.
    pairs = revealing_names(rows, names.where("2 * capital >= of_name").drop("capital"), share, least_texts)
    pairs = saved(pairs, "revealing-names")
    # Only names that a document holds itself are looked up, however many others share its address.
    own = rows.select("row", F.array_distinct(F.expr("names.name")).alias("own"), F.explode("entities").alias("entity"))
    own = own.join(pairs.select("entity").distinct(), "entity", "left_semi").select("row", "entity", F.explode("own").alias("name"))
    told = own.join(pairs, ["entity", "name"], "left_semi").groupBy("row").agg(F.collect_set("name").alias("told"))
    places = F.expr("transform(filter(names, n -> array_contains(told, n.name)), n -> struct('name' as kind, n.start as start, n.end as end))")
    hidden = rows.where("size(entities) > 0").select("row", "names").join(told, "row").select("row", places.alias("name_spans"))
    empty = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    return rows.join(hidden, "row", "left").select("doc_id", "spans", F.coalesce("name_spans", empty).alias("name_spans"))


def generalised(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with every span replaced by its kind's label; of overlapping spans, the first and longest counts."""
    if text is None:
        return None
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], LABELS[kind]]
            done = end
        elif end > done:
            done = end
    return "".join([*parts, text[done:]])


def sanitised(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with their texts generalised by the spans that ``personal_data`` found; doc_id must be unique."""

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[(s["kind"], s["start"], s["end"]) for s in (a if a is not None else [])] for a in frame.pop("found_spans")]
            yield frame.assign(text=[generalised(t, s) for t, s in zip(frame["text"], spans, strict=True)])

    marks = found.select("doc_id", F.concat("spans", "name_spans").alias("found_spans"))
    return docs.join(marks, "doc_id", "left").mapInPandas(rewrite, docs.select("doc_id", *[c for c in docs.columns if c != "doc_id"]).schema)
