"""The stages one after the other on small rows."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_the_columns_and_the_clean_documents(spark, folder, docs, texts):
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.mode("ignore").parquet(f"{folder}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert set(range(2, 30)) <= ids
    result = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in result.select("doc_id").collect()} == ids
