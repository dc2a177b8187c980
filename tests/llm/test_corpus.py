"""Corpus operators against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockflow.llm import archives, lines, mixing, neighbours, phrases, privacy, quality, sharding, similar, token_counts, words
from dockflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, extra string, size long, shard string"
WORDS = ["the", "of", "bike", "dock", "lane", "Rain", "été", "hub", "42", "über", "wheel", "park", "route", "map", "city"]


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null, empty, blank, short, repeated, nearly equal and very long texts."""
    draw = random.Random(5)
    long, base = sentence(draw, 30_000), sentence(draw, 120).split(" ")
    near = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in (3, 60, 110)]
    texts = [None, "", " \n\t ", "one", "one", "ONE", long, long, " ".join(base), *near, *(sentence(draw, 80) for _ in range(20)), "<|endoftext|>a  b<|endoftext|>'s ١٢  x"]
    return [(i, t, (None, "b", "a", "c")[i % 4], "x", i, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_tokenizer(docs, no_docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_file(path)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t, *_ in rows}
    found = token_counts.token_counts(docs, definition, 100).collect()
    assert {r.doc_id: r.n_tokens for r in found} == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)
    assert token_counts.token_counts(no_docs, definition, 100).count() == 0


def test_quality_learns_shouting_from_text(spark, no_docs):
    draw = random.Random(1)
    good = [sentence(draw, draw.randrange(20, 200)) + "." for _ in range(120)]
    texts = pa.array([*good, *(t.upper().replace(" ", "!! ") for t in good)])
    labels = np.repeat([1.0, 0.0], len(good))
    network = quality.fit(texts.take(pa.array(range(0, 240, 2))), labels[::2], steps=200)
    assert ((network.scores(texts)[1::2] >= 0.5) == labels[1::2]).mean() > 0.95
    odd = network.scores(pa.array([None, "", "a", "b" * 100_000]))
    assert len(odd) == 4 and ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1]
    table = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert table.select(quality.quality_score(network, F.col("text")).alias("s")).where("s between 0 and 1").count() == 2


def test_chunks_cover_every_byte():
    data = np.arange(1, 2001, dtype=np.int64).astype(np.uint8)
    found, firsts = quality.chunks(data, np.array([0, 0, 700, 2000]))
    assert firsts.tolist() == [0, 1, 3]
    assert bytes(found[1]) == bytes(data[:512]) and bytes(found[2][:192]) == bytes(data[508:700]) and not found[2][192:].any()


def test_archives_return_every_payload(spark):
    large = "é" * 700
    pages = [(1, "http://a.example/ x\r\n", large), (2, None, large), (3, "u", None), (4, "v", ""), (5, "w", large), (6, "w", "small"), (7, "w", "small")]
    found = {r.page_id: r for r in archives.archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[page].payload is None if page in (1, 2) else bytes(found[page].payload) == payload
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 5, 2: 5}


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_zip_members_are_found_with_and_without_wide_records(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.comment = b"a note"
        package.writestr("first", b"1" * 50)
        package.writestr("packed", b"2" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("last", b"3" * 60)
    found = archives.zip_members(file, len(file.getvalue()))
    assert {k: file.getvalue()[a : a + n] for k, (a, n) in found.items()} == {"first": b"1" * 50, "last": b"3" * 60}


def test_similar_documents_equal_brute_force(docs, no_docs, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = similar.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert similar.similar_documents(no_docs).count() == 0


def test_rows_are_filtered_by_listed_keys_before_they_are_dealt_out(spark):
    listed = spark.range(0, 200_000, 100).select(F.col("id").alias("doc_id"))
    found = {r.doc_id for r in similar.mostly_listed(spark.range(200_000).select(F.col("id").alias("doc_id")), listed, "doc_id").collect()}
    assert found >= set(range(0, 200_000, 100))
    assert len(found) < 20_000


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_nearest_vectors_equal_brute_force_with_ties(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=8).round(2).tolist() for i in range(120)}
    vectors |= {i: vectors[0] for i in range(120, 150)}
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_by_product(table, F.col("vec_id") % 20 == 0, 5).collect()
    for query in range(0, 150, 20):
        scores = {i: float(np.dot(vectors[query], v)) for i, v in vectors.items() if i != query}
        expected = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == expected
    assert neighbours.nearest_by_product(table.where("vec_id > 899"), F.lit(True), 5).count() == 0


def test_recall_holds_where_most_leaves_are_not_visited(spark):
    vectors = np.random.default_rng(4).normal(size=(8000, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    near = neighbours.nearest_by_product(table, F.col("vec_id") % 20 == 0, 10, leaf_rows=16).select("query_id", "vec_id").collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    expected = {(20 * q, int(i)) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :10]) for i in best}
    assert len(near) == 4000 and len(expected & {tuple(r) for r in near}) >= 0.9 * 4000
    forest = spark.sparkContext.broadcast(neighbours.fit_forest(vectors, 10, 16))
    places = table.select(F.col("vec_id").alias("place"), F.col("embedding").alias("vector"), (F.col("vec_id") % 20 == 0).alias("is_query"))
    assert 100 < neighbours.leaves_for_recall(places, forest, 10, 0.95) < forest.value.leaves / 2


def test_repeated_lines_go_up_to_two_edits(spark):
    line = "the quick bike lane closes at nine on every second friday"
    texts = [(1, f"{line}\nshort"), (2, f"{line[:20]}X{line[21:]}!\nshort\nown"), (3, None), (4, ""), (5, line.replace("nine", "noon x")), (6, f"\n\n{line}")]
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: texts[0][1], 2: "own", 3: None, 4: "", 5: texts[4][1], 6: "\n"}


def test_long_lines_repeat_with_replaced_words(spark):
    draw = random.Random(8)
    line = sentence(draw, 100).split(" ")
    changed = lambda places: " ".join("replacement" if i in places else w for i, w in enumerate(line))
    texts = [(1, " ".join(line)), (2, changed({50})), (3, changed({5, 30, 60, 99})), (4, changed(set(range(0, 100, 8)))), (5, sentence(draw, 100))]
    found = {r.doc_id: r.n_repeated for r in lines.without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_mix_comes_near_its_targets(spark, docs, no_docs):
    draw = random.Random(3)
    table = spark.createDataFrame([(i, sentence(draw, 1 + i % 50), "abcd"[min(3, i % 7)]) for i in range(700)], "doc_id long, text string, source string")
    found = mixing.mix_sources(table, (5, 2, 1), 3).toPandas()
    by_source = found.assign(taken=found["size"] * found["copies"]).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 50).all()
    assert by_source["target"].sum() == pytest.approx(found["size"].sum()) and (by_source["target"] <= 3 * by_source["source_size"]).all()
    odd = mixing.mix_sources(docs, (5, 2, 1), 3)
    assert odd.count() == docs.count() and odd.where("copies not between 0 and 3").count() == 0
    assert mixing.mix_sources(no_docs, (5, 2, 1), 3).count() == 0


def test_phrases_are_found_where_they_occur(spark, rows):
    draw = random.Random(9)
    item = sentence(draw, 14).split(" ")
    texts = [(1, "x " + " ".join(item).upper() + " y"), (2, " ".join(item[:9])), (3, None), (4, "short; ITEM"), (5, f"-- {' '.join(item[2:12])}"), (6, " ".join(item[:5] + ["gap"] + item[5:14]))]
    items = spark.createDataFrame([(10, " ".join(item)), (9, "short item"), (8, None), (7, "?!")], "item_id long, text string")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrases.contamination(table, items).collect()}
    assert found == {1: (16, 14, ["10"]), 2: (9, 0, []), 3: (0, 0, []), 4: (2, 2, ["9"]), 5: (10, 10, ["10"]), 6: (15, 0, [])}
    near = phrases.phrase_matches(table, items, slack=1).where("not exact").select("doc_id").distinct().collect()
    assert {r.doc_id for r in near} >= {6}


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a.b@c.example, x@y @z.w q@r.s@t.u", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.4", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999. or +12", None, "", "9" * 50_000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for text in texts[:4]:
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, text) if kind != "ip" or max(map(int, m[0].split("."))) <= 255]
            assert [(a, b) for k, a, b in privacy.personal_spans(text) if k == kind] == [s for s in expected if kind != "phone" or s[1] - s[0] > 8]
    assert [s for s in privacy.personal_spans(texts[2]) if s[0] == "card"] == [("card", 5, 24)]
    people = [(i, f"mail, Zelda wrote to z@k.example on day {i}, Paris again") for i in range(5)] + [(i, f"we saw, Paris {i}") for i in range(5, 60)]
    table = spark.createDataFrame([*people, *((100 + i, t) for i, t in enumerate(texts))], "doc_id long, text string")
    found = privacy.personal_data(table)
    clean = {r.doc_id: r.text for r in privacy.sanitised(table, found).collect()}
    assert clean[0] == "mail, [NAME] wrote to [EMAIL] on day 0, Paris again" and clean[7] == "we saw, Paris 7" and clean[104] is None


def test_names_beside_an_address_seen_once_are_hidden(spark):
    # Made-up people and addresses.
    texts = ["we wrote to Zelda Quill at z@k.example about, Paris", "please call Orlo, Finch on +1 (555) 010-9999 " + "and so on " * 20 + "with Berta"]
    table = spark.createDataFrame(list(enumerate([*texts, *(f"we saw, Paris {i}" for i in range(60))])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised(table, privacy.personal_data(table)).collect()}
    assert clean[0] == "we wrote to [NAME] [NAME] at [EMAIL] about, Paris"
    assert clean[1].startswith("please call [NAME], [NAME] on [PHONE] and so on")


def test_names_are_hidden_in_any_script_and_place(spark):
    # Made-up people and addresses.
    texts = ["Zelda wrote to z@k.example. ZELDA again\nZelda", "Łucja wrote to l@k.example", "to Ольга, o@k.example", "Ελένη, e@k.example"]
    table = spark.createDataFrame(list(enumerate([*texts, *(f"Again we wrote to Paris, and again {i}" for i in range(60))])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised(table, privacy.personal_data(table)).collect()}
    assert [clean[i] for i in range(4)] == ["[NAME] wrote to [EMAIL]. [NAME] again\n[NAME]", "[NAME] wrote to [EMAIL]", "to [NAME], [EMAIL]", "[NAME], [EMAIL]"]


def test_shards_are_contiguous_and_balanced(docs, no_docs, spark):
    table = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 90 as int))").alias("text")).union(spark.sql("select null, null"))
    found = sharding.shard_by_size(table, 7).toPandas().sort_values(["shard", "slot"])
    sizes = found.groupby("shard")["shard_size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 98
    assert found["doc_id"].dropna().is_monotonic_increasing and (found.groupby("shard").cumcount() == found["slot"]).all()
    assert sharding.shard_by_size(docs, 24).count() == docs.count() and sharding.shard_by_size(no_docs, 24).count() == 0


def test_last_rows_of_a_large_corpus_stay_in_the_last_shard(spark):
    sizes = [10**9] * 30 + [300]
    table = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, bytes long")
    found = {r.doc_id: r.shard for r in sharding.shard_by_size(table, 24, size=F.col("bytes")).collect()}
    assert found[30] == 23 and set(found.values()) == set(range(24))
    empty = sharding.shard_by_size(table, 24, size=F.lit(0).cast("long")).collect()
    assert {r.shard for r in empty} == {0}


def test_a_shared_address_only_hides_names_beside_it(spark):
    # Made-up people who share one made-up address.
    texts = [f"{name} wrote to help@k.example" for name in ("Zelda", "Orlo", "Berta", "Quill")] + [f"we saw Paris {i}" for i in range(60)]
    found = privacy.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("doc_id < 4").select(F.max(F.size("name_spans"))).first()[0] == 1


def test_word_hashes_ignore_batch_borders():
    texts = pa.array(["a b c d e f", None, "A B C D E F", "f", ""])
    whole = list(words.shingle_sets(texts, 5))
    assert [len(s) for s in whole] == [2, 0, 2, 1, 0] and (whole[0] == whole[2]).all()
    assert all((a == b).all() for a, b in zip(whole[1:], words.shingle_sets(texts[1:], 5), strict=True))
