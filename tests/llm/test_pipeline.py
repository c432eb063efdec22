"""Every stage of the corpus pipeline on odd rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import BASE, sentence

SCHEMA = "doc_id long, text string, source string, n_chars int, kept boolean, rows int, digest string, size long, _cut string, _times int, _place int, _turn int"
"""The last eight columns share names with what stages compute on the way."""

REPEATED = sentence(220, 60)
TEXTS = [
    (1, BASE, "a"),
    (2, BASE, None),
    (2, BASE, None),
    (3, None, "a"),
    (4, "", "b"),
    (5, sentence(11, 50) + "\n" + REPEATED, "b"),
    (6, sentence(81, 70) + "\n" + REPEATED, "b"),
    (7, "y" * 200_000, None),
    (None, "a row without id", "a"),
    (8, "filthy rotten scum " * 5, "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    toxic = [(100 + i, f"filthy rotten scum number {i} {sentence(i, 9)}", "a") for i in range(40)]
    clean = [(200 + i, sentence(3 * i, 25), "b") for i in range(120)]
    rows = [(i, t, s, None if t is None else len(t), False, 7, "d", 7, "c", 7, 7, 7) for i, t, s in TEXTS + toxic + clean]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i, _, _ in toxic] + [(i, 0, 1) for i, _, _ in clean] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_hand_on_whole_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names, name
        docs = spark.createDataFrame(out.toPandas().astype(object).where(lambda d: d.notna(), None), docs.schema)
        assert docs.where("_cut <> 'c' OR _times + _place + _turn + rows + size <> 35").count() == 0, name
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    ids = {name: [i for i, _ in rows] for name, rows in kept.items()}
    assert 8 not in ids["toxicity"] and {1, 2, 3, 4, 5, 6, 7, None} <= set(ids["toxicity"])
    assert 2 not in ids["near_duplicates"] and {1, 3, 4, 5, 6, 7, None} <= set(ids["near_duplicates"])
    texts = dict(kept["repeated_passages"])
    assert REPEATED in texts[5] and REPEATED not in texts[6] and sentence(81, 70) in texts[6]
    assert max(ids["source_mix"].count(i) for i in ids["source_mix"]) <= 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.where(F.length("ids") > 0).count() == len(ids["source_mix"])


def test_different_texts_under_one_id_stay(spark, folder):
    longest = BASE + " and more"
    rows = [(1, BASE), (5, longest), (5, sentence(150, 60)), (5, sentence(150, 60)), (None, sentence(33, 30)), (None, sentence(90, 30)), (None, BASE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, BASE), (5, sentence(150, 60)), (0, sentence(33, 30)), (0, sentence(90, 30))])


def test_stages_take_empty_tables(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0, name
