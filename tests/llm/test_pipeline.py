"""The corpus pipeline on odd rows and on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from rows import odd_rows

from parcelvault.llm.tables import documents


def test_stages_keep_columns_and_take_odd_rows(spark, small):
    docs = documents(spark, small)
    for table in (spark.createDataFrame([r[:5] for r in odd_rows()], docs.schema), docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, small)
            assert out.columns == docs.columns, name
            assert (out.count() > 0) == (table.count() > 0), name


def test_pipeline_returns_tokens(spark, small):
    found = corpus_pipeline.run(spark, small).collect()
    ids = {r["doc_id"] for r in documents(spark, small).collect()}
    assert len(found) > 50 and {r["doc_id"] for r in found} <= ids
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in found)
