"""Count the tokens of whole documents without tokenizing whole documents.

A byte-level BPE tokenizer first splits a text into pre-tokens (words,
numbers, signs, white space) and then cuts each pre-token into pieces on its
own. So the pre-tokens of each document are counted, equal ones of the whole
corpus are brought together and cut once, and the products of pieces and
counts are summed by document. No ids are ever kept.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import slices, text_bytes

SLICE_BYTES = 6_000_000
SLICE_ROWS = 1 << 15
COMMON = 16
"""A pre-token that more documents of a slice share is cut there and then, so that no task has to gather every use of a common word."""

#: Letters, numbers and spaces of these ranges never changed between Unicode
#: versions; a text with any other character is split by the tokenizer itself.
SETTLED = ((0x0000, 0x052F), (0x2010, 0x205E), (0x3041, 0x3094), (0x30A1, 0x30FE), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))


def _members(kind: str) -> str:
    """The settled characters of a general category, as ranges of a pattern's class."""
    points = [c for a, b in SETTLED for c in range(a, b + 1) if unicodedata.category(chr(c))[0] == kind]
    breaks = np.flatnonzero(np.diff(points) != 1)
    firsts, lasts = [points[0], *(points[i + 1] for i in breaks)], [*(points[i] for i in breaks), points[-1]]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts, lasts, strict=True))


@lru_cache(maxsize=1)
def _patterns() -> tuple[re.Pattern, re.Pattern]:
    letter, number = _members("L"), _members("N")
    space = r"\t-\r \x85\xa0\u2028\u2029\u202f\u3000"
    # The published split pattern of byte-level BPE vocabularies.
    split = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    unsettled = "[^" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in SETTLED) + "]"
    return re.compile(split), re.compile(unsettled)


def pre_token_splitter(tokenizer) -> Callable[[str], list[str]]:
    """A function that splits a text as ``tokenizer`` does; special strings stay whole."""
    split, unsettled = _patterns()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cut = re.compile("|".join(f"({re.escape(s)})" for s in sorted(special, key=len, reverse=True)) or r"(?!)")

    def plain(text: str) -> list[str]:
        if text.isascii() or not unsettled.search(text):
            return split.findall(text)
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def pre_tokens(text: str) -> list[str]:
        if not any(s in text for s in special):
            return plain(text)
        found, at = [], 0
        for m in cut.finditer(text):
            found += [*plain(text[at : m.start()]), m[0]]
            at = m.end()
        return found + plain(text[at:])

    return pre_tokens


@lru_cache(maxsize=2)
def _loaded(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


_USES = pa.schema([("pre_token", pa.string()), ("part", pa.int64()), ("uses", pa.binary())])
_SUMS = pa.schema([("part", pa.int64()), ("place", pa.int64()), ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])
_USE = np.dtype([("place", "<u2"), ("times", "<u4")])
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_bytes", "<i8"), ("n_tokens", "<i8")])


def _pieces(tokenizer, pre_tokens: pa.Array) -> np.ndarray:
    return np.array([len(c) for c in tokenizer.encode_batch_fast(pre_tokens.to_pylist(), add_special_tokens=False)], np.int64)


def _packed(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of ``records``, which begin at ``starts`` and the last of which ends there, as one binary value each."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts * records.itemsize).astype(np.int32)), pa.py_buffer(records.tobytes())])


def _document_uses(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per slice of documents and pre-token: which documents have it, and how often.

    One more row of each slice, without a pre-token, holds its documents'
    ids, byte sizes and tokens from common pre-tokens.
    """

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _loaded(definition), TaskContext.get().partitionId() << 32
        split = pre_token_splitter(tokenizer)
        for batch in (b.slice(k, SLICE_ROWS) for b in batches for k in range(0, len(b), SLICE_ROWS)):
            ids, texts = batch.column(0), batch.column(1)
            _, offsets = text_bytes(texts)
            for first, last in slices(offsets, SLICE_BYTES):
                count, part = last - first, part + 1
                found = [split(t or "") for t in texts[first:last].to_pylist()]
                document = np.repeat(np.arange(count), [len(f) for f in found])
                coded = pa.array([t for f in found for t in f], pa.string()).dictionary_encode()
                del found
                pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) * count + document, return_counts=True)
                word, place = pairs // count, pairs % count
                shared = np.bincount(word, minlength=len(coded.dictionary))
                common = shared > COMMON
                pieces = np.zeros(len(common), np.int64)
                pieces[common] = _pieces(tokenizer, coded.dictionary.filter(pa.array(common)))

                documents = np.zeros(count, _DOCUMENT)
                documents["id"] = ids[first:last].fill_null(0).to_numpy()
                documents["has_id"] = ids[first:last].is_valid().to_numpy(zero_copy_only=False)
                documents["n_bytes"] = np.diff(offsets[first : last + 1])
                np.add.at(documents["n_tokens"], place, pieces[word] * times)
                yield pa.record_batch([pa.array([None], pa.string()), pa.array([part]), pa.array([documents.tobytes()])], schema=_USES)

                rare = ~common[word]
                records = np.zeros(int(rare.sum()), _USE)
                records["place"], records["times"] = place[rare], times[rare]
                lists = _packed(records, np.append(0, np.cumsum(shared[~common])))
                yield pa.record_batch([coded.dictionary.filter(pa.array(~common)), pa.array(np.full(len(lists), part)), lists], schema=_USES)

    return uses


def _document_sums(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each pre-token once and deal its pieces out to the documents that use it.

    Rows come sorted by pre-token, so equal ones are met together; only one
    that spans two batches is cut again.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(definition)
        for batch in batches:
            listed = batch.filter(batch.column(0).is_null())
            for part, packed in zip(listed.column(1), listed.column(2), strict=True):
                documents = np.frombuffer(packed.as_py(), _DOCUMENT)
                ids = pa.array(documents["id"], mask=~documents["has_id"])
                columns = [np.full(len(documents), part.as_py()), np.arange(len(documents)), ids, documents["n_bytes"].copy(), documents["n_tokens"].copy()]
                yield pa.record_batch([pa.array(c) for c in columns], schema=_SUMS)

            used = batch.filter(batch.column(0).is_valid())
            if not len(used):
                continue
            coded = used.column(0).dictionary_encode()
            packed = used.column(2).to_pylist()
            row = np.repeat(np.arange(len(packed)), [len(p) // _USE.itemsize for p in packed])
            records = np.frombuffer(b"".join(packed), _USE)
            tokens = _pieces(tokenizer, coded.dictionary)[coded.indices.to_numpy()][row] * records["times"]
            key = pa.table({"part": used.column(1).to_numpy()[row], "place": records["place"].astype(np.int64), "n_tokens": tokens})
            total = key.group_by(["part", "place"]).aggregate([("n_tokens", "sum")])
            none = pa.nulls(len(total), pa.int64())
            yield from pa.table([total["part"], total["place"], none, none, total["n_tokens_sum"]], schema=_SUMS).to_batches()

    return sums


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_json`` is the definition of a byte-level BPE tokenizer, as
    its file holds it. No begin or end tokens are added. A null text counts
    as empty, with 0 tokens; repeated rows and null ids are counted row by
    row; other columns are not read. Rows are told apart by their place in
    ``docs``, so pass a stored table, which a repeated task reads alike.
    """
    table = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    uses = table.mapInArrow(_document_uses(tokenizer_json), "pre_token string, part long, uses binary")
    together = uses.repartition(F.coalesce("pre_token", F.col("part").cast("string"))).sortWithinPartitions("pre_token")
    sums = together.mapInArrow(_document_sums(tokenizer_json), "part long, place long, id long, n_bytes long, n_tokens long")
    totals = sums.groupBy("part", "place").agg(F.max("id").alias(id_column), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    return totals.select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
