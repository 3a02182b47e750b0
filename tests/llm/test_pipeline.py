"""The whole pipeline over made-up documents."""

from __future__ import annotations

import corpus_pipeline
from eventide.session import new_run_dir


def test_every_stage_takes_effect(spark, documents, odd_rows, prose):
    passage, copied = prose(80, 900), prose(200, 901)
    rows = [*odd_rows, *((100 + k, prose(150, 100 + k)) for k in range(50)),
            (200, f"{prose(60, 902)} {passage}"), (201, f"{passage} {prose(60, 903)}"),
            (202, f"{prose(60, 904)} password: hunter22"), (203, copied), (204, copied)]
    docs, kept = documents(rows), {}
    for name, stage in corpus_pipeline.STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, "").write.parquet(path)
        docs, before = spark.read.parquet(path), docs.columns
        if name != "packing":
            assert docs.columns == before
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {100 + k for k in range(50)} | {200, 201, 202, 203, 1, 6}
    assert clean <= set(kept["secrets"])
    assert not {2, 3, 4, 8} & set(kept["languages"])
    assert 204 in kept["languages"] and 204 not in kept["near_duplicates"]
    assert len(kept["passages"][201].split()) < 100 < len(kept["near_duplicates"][201].split())
    assert "hunter22" in kept["passages"][202] and "hunter22" not in kept["secrets"][202]
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(kept["secrets"])


def test_no_documents(spark, documents):
    docs = documents([])
    for name, stage in corpus_pipeline.STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() == 0
