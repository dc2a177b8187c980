"""Every pipeline stage on made-up documents with null and repeated ids, clashing columns and no rows at all."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, part int, copy string, size string, quality_score double"


def sentence(draw, n):
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    return [sentence(draw, 60) for _ in range(12)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, texts[1] + " and some more of it"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    draw = random.Random(3)
    good = [sentence(draw, 80) for _ in range(60)]
    labelled = [(1000 + i, t, 1) for i, t in enumerate(good)] + [(2000 + i, "$$ " + t.upper().replace(" ", "!!"), 0) for i, t in enumerate(good)]
    spark.createDataFrame([(i, q, 0) for i, _, q in labelled] + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    table(spark, [(i, t) for i, t, _ in labelled]).write.parquet(f"{path}/documents.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, t, "ab"[(i or 0) % 2] if i != 7 else None, 3, "c", "s", 0.5) for i, t in rows], SCHEMA)


def kept(spark, stage, rows, folder):
    found = stage(spark, table(spark, rows), folder)
    assert found.columns[: len(SCHEMA.split(","))] == [c.split()[0] for c in SCHEMA.split(", ")]
    assert found.where("part = 3 and copy = 'c' and size = 's' and quality_score = 0.5").count() == found.count()
    return sorted(((r.doc_id or -1, r.text) for r in found.collect()), key=str)


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_empty_tables_stay_empty(spark, folder, stage):
    assert kept(spark, stage, [], folder) == []


def test_one_of_each_similar_group_stays(spark, folder, texts):
    rows = [(None, texts[0]), (None, texts[2]), (4, texts[3]), (4, texts[4]), (5, texts[5]), (5, texts[5]), (6, texts[5] + " end"), (7, None), (8, "")]
    found = kept(spark, pipeline.keep_one_of_similar, rows, folder)
    assert len(found) == 7 and {t and t[:99] for _, t in found} == {t and t[:99] for _, t in rows}


def test_benchmark_passages_go_whatever_their_id(spark, folder, texts):
    rows = [(None, "x " + texts[1]), (None, texts[2]), (4, texts[1]), (4, texts[3]), (5, None)]
    assert kept(spark, pipeline.drop_contaminated, rows, folder) == sorted([(-1, texts[2]), (4, texts[3]), (5, None)], key=str)


def test_bad_text_goes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = pipeline.keep_good(spark, docs, folder)
    assert found.columns == docs.columns
    good, bad = found.where("doc_id < 2000").count(), found.where("doc_id >= 2000").count()
    assert good >= 55 and bad <= 5


def test_mixing_and_sharding_keep_rows_whole(spark, folder, texts):
    rows = [(i, texts[i]) for i in range(12)] + [(None, None), (3, texts[3])]
    assert set(kept(spark, pipeline.mix, rows, folder)) <= {(i or -1, t) for i, t in rows}
    assert kept(spark, pipeline.shard, rows, folder) == sorted(((i or -1, t) for i, t in rows), key=str)
