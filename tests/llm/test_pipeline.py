"""The stages one after another on a small corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from cardwarden.llm import suffixes
from tests.llm.corpus import DOCUMENTS, documents


def test_every_stage_takes_effect(spark):
    docs = spark.createDataFrame(documents(11, 200), DOCUMENTS)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"]: r["text"] for r in docs.collect()}
        docs = corpus_pipeline.saved(stage(spark, docs, ""), name)
        after = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r["doc_id"] for r in after} <= set(before)
        sizes.append(len(after))
        if name == "cut_repeated_passages":
            assert len(after) == len(before) and any(r["text"] != before[r["doc_id"]] for r in after)
            assert all(r["n_chars"] == len(r["text"]) for r in after if r["text"] != before[r["doc_id"]])
        else:
            assert all(r["text"] == before[r["doc_id"]] for r in after)
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] != sizes[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}


def test_stages_take_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_stages_keep_columns_whatever_their_names(spark):
    names = ["_id", "_text", "_at", "taken_id", "taken_at", "Cut_ID", "cut_text", "size", "bucket", "fingerprint", "component_id", "block", "failed"]
    docs = spark.createDataFrame(documents(12, 60), DOCUMENTS).withColumns({n: F.col("doc_id") for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""), name)
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *names]
        assert rows and all(r[n] == r["doc_id"] for r in rows for n in names)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len({r["doc_id"] for r in rows})


def test_cut_characters_leave_no_fragments(spark):
    # é and ĩ end in the same byte, so the repeated bytes begin inside a character.
    shared = "".join(chr(97 + i * i % 26) for i in range(300))
    rows = [(1, f"start é{shared} end"), (2, f"other ĩ{shared} tail")]
    got = {r["doc_id"]: r["text"] for r in suffixes.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "start end", 2: "other tail"}
