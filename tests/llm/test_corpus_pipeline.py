"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from farebox.llm import simhash
from farebox.llm.files import stored
from tests.llm.test_documents import corpus


def test_near_duplicates_are_dropped_though_the_input_is_split_anew(spark, monkeypatch):
    # Made-up texts, each of them twice.
    texts = [f"{word} number {i} stands alone among {word} others" for i, word in enumerate(["river", "stone", "light", "cloud"] * 5)]
    docs = stored(spark.createDataFrame(list(enumerate(texts * 2)), "_row long, text string").selectExpr("_row as doc_id", "text", "_row", "1 as row")
                  .repartition(8), "documents")
    want = simhash.near_duplicates(docs).select("component_id").distinct().count()
    find = simhash.near_duplicates

    def find_then_lose_cores(*args, **kwargs):
        groups = find(*args, **kwargs)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")  # files are split as for a single core from here on
        return groups

    monkeypatch.setattr(simhash, "near_duplicates", find_then_lose_cores)
    try:
        found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert found.columns == docs.columns
        kept = [r.text for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(kept) == len(set(kept)) == want


def test_classifier_rejects_the_few_bad_documents_that_earlier_stages_left(spark, tmp_dir):
    docs, labels = corpus(spark)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    labels.write.parquet(f"{tmp_dir}/labels.parquet")
    good = docs.where("doc_id < 300").crossJoin(spark.range(10).select()).coalesce(4)
    left = stored(good.union(docs.where("doc_id = 301")), "left")
    ids = [r.doc_id for r in corpus_pipeline.apply_quality_classifier(spark, left, tmp_dir).collect()]
    assert 301 not in ids and len(ids) >= 2970
