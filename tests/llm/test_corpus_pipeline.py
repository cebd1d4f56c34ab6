"""The stages of the corpus pipeline that filter, on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, n_chars long, score string"
LINE = "one repeated line with seven plain words"


def test_toxic_documents_go_and_own_columns_stay(spark, scratch):
    good, bad = "a calm note about the hill and the lake", "you vile snarkle go away"
    rows = [(i, bad if i % 3 == 0 else f"{good} {i}", 1, "own") for i in range(90)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.score) for r in kept.collect()} == {(i, "own") for i in range(90) if i % 3}


def test_documents_of_repeated_lines_alone_go(spark, scratch):
    rows = [(1, LINE, 1, None), (2, f"{LINE}\n\t\n", 1, None), (3, f"{LINE}\nnew", 1, None), (4, "", 0, None)]
    kept = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, DOCS), scratch)
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {(1, LINE, 1), (3, "new", 3), (4, "", 0)}


def test_one_of_each_group_of_near_duplicates_stays(spark, scratch):
    words = [f"word{i}" for i in range(80)]
    rows = [(1, " ".join(words), 1, None), (2, " ".join([*words, "more"]), 1, None), (3, "quite another text", 1, None), (4, None, 0, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), scratch)
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4}
