"""The corpus pipeline over sample documents and a few planted ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

STORY = " ".join(f"The keeper of lighthouse number{i} wrote about weather{i * i} and ships{i * 7} in a small book." for i in range(40))


def test_each_stage_takes_effect_and_clean_documents_reach_the_mix(spark, data_root, tmp_path):
    sample = os.path.join(data_root, "sf0.001")
    benchmark = spark.read.parquet(f"{sample}/benchmark.parquet")
    passage = benchmark.where(F.size(F.split("text", r"\s+")) >= 20).first().text
    # Made-up documents: two near copies, a benchmark passage, one without letters, an invented address, and no text.
    planted = [(-1, STORY), (-2, STORY + " End."), (-3, f"As they say: {passage}"), (-4, "12 34 !! 56"),
               (-5, "Please write to jane.roe@mail.example when the train from the north arrives at the station."), (-6, None)]
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    rows = spark.createDataFrame(planted, "doc_id long, text string").withColumn("lang", F.lit("en")).withColumn("source", F.lit("planted"))
    docs.unionByName(rows, allowMissingColumns=True).select(docs.columns).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(apply(spark, kept, str(tmp_path)), name)
        assert set(docs.columns) <= set(kept.columns)
    texts = {r.doc_id: r.text for r in kept.where("doc_id < 0").collect()}
    assert -5 in texts and len({-1, -2} & set(texts)) == 1 and not {-3, -4, -6} & set(texts)
    assert "jane.roe" not in texts[-5] and texts[-5].startswith("Please write to ")

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mix.select("doc_id").distinct().collect()} <= {r.doc_id for r in kept.select("doc_id").collect()}
    assert {r.source for r in mix.select("source").distinct().collect()} == {r.source for r in kept.select("source").distinct().collect()}
    assert mix.where(F.col("text").contains("jane.roe")).count() == 0
