"""Every stage of the document pipeline on odd rows, clashing column names and no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.session import work_folder

# Names that the operators use for columns of their own.
CLASHING = ("profile", "found", "encoded", "deduplicated", "doc", "key", "set", "n", "spans", "component", "component_id", "n_words", "signature")


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    """Null, empty, long, copied and repeated rows, one without a number, and columns named like the operators' own."""
    rows = docs.unionByName(docs.where("doc_id in (1, 3)")).unionByName(docs.where("doc_id = 11").withColumn("doc_id", F.lit(None).cast("bigint")))
    named = rows.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s"), "n_chars": F.length("text").cast("bigint")})
    folder = work_folder(spark, "odd-docs")
    named.withColumns({name: F.lit(name) for name in CLASHING}).write.parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents")


@pytest.fixture(scope="module")
def folder(spark, texts):
    """A benchmark of one item, which some documents contain."""
    folder = work_folder(spark, "odd-benchmark")
    spark.createDataFrame([(1, texts[7]), (None, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_columns_and_takes_odd_rows(spark, odd_docs, folder, name, stage):
    out = stage(spark, odd_docs, folder)
    last = name == corpus_pipeline.STAGES[-1][0]
    assert out.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert last or out.columns == odd_docs.columns
    rows = out.collect()
    assert rows and all(r[c] == c for r in rows for c in CLASHING)
    assert stage(spark, odd_docs.limit(0), folder).count() == 0
    found = sorted(r.doc_id for r in rows if r.doc_id is not None)
    if name == "near duplicates":
        assert len(found) == len({*found}) and 3 in found and not {4, 5} & {*found}
        assert sum(r.doc_id is None for r in rows) == 1
    if name == "benchmark text":
        assert 7 not in found and 8 not in found and {1, 3, 11} <= {*found}
    if name in ("repeated text", "tokens"):
        assert len(rows) == odd_docs.count()


def test_clean_documents_pass_whole(spark, folder):
    """Different texts without repeats go through all stages unchanged."""
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(60)), "en", "s", None) for i in range(20)]
    made = work_folder(spark, "clean-docs")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{made}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{made}/benchmark.parquet")
    out = corpus_pipeline.run(spark, made)
    assert {r.doc_id: r.text for r in out.collect()} == {r[0]: r[1] for r in rows}


def test_documents_similar_by_four_fifths_are_near_duplicates(spark, folder):
    # Made-up texts of 96 five-word runs each, 86 of them in both: a similarity of 0.81.
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:90] + [f"other{i}" for i in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, folder).collect()] == [1]


def test_repeated_passages_stay_in_one_document(spark, folder):
    passage = " ".join(f"é{i}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{'ab'[i]} {passage} ö{i}") for i in range(2)], "doc_id bigint, text string").coalesce(1)
    found = {r.doc_id: r.text for r in corpus_pipeline.repeated_text(spark, docs, folder).collect()}
    assert found == {0: f"a {passage} ö0", 1: "b1"}
