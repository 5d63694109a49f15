"""Stages of the corpus pipeline on rows with odd columns and repeated ids."""

from __future__ import annotations

import corpus_pipeline

TEXT = " ".join(f"word{i}" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _rows int, row string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 3, "x") for i, t in rows], SCHEMA)


def test_duplicates_keep_the_text_they_were_judged_by(spark):
    rows = [(1, "b " + TEXT), (1, "a " + TEXT), (1, None), (2, "a " + TEXT), (3, None), (4, "other words"), (None, TEXT)]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")
    assert kept.columns == table(spark, []).columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, "a " + TEXT), (3, None), (4, "other words"), (None, TEXT)], key=str
    )


def test_passages_are_cut_from_later_documents(spark):
    rows = [(1, TEXT), (2, "before " + TEXT + " after"), (3, TEXT), (4, None), (None, TEXT)]
    kept = {r.doc_id: (r.text, r.n_chars, r._rows) for r in corpus_pipeline.cut_repeated_passages(spark, table(spark, rows), "").collect()}
    assert kept == {1: (TEXT, len(TEXT), 3), 2: ("before after", 12, 3), 4: ("", 0, 3), None: (TEXT, len(TEXT), 3)}
