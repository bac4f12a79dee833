"""The corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from quarry.llm.stored import stored


def test_stages_keep_columns_and_clean_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        columns, counts = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, folder), "tested-stage")
            assert docs.columns == columns, name
            counts.append(docs.count())
        assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
        packed = corpus_pipeline.pack_sequences(spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
