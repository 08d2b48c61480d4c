"""The whole pipeline over a table with nulls, repeated rows and repeated ids, stopped once on the way."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stopped_run_goes_on_after_its_last_stage(spark, data_root, monkeypatch):
    folder, stages, seen = os.path.join(data_root, "odd"), list(corpus_pipeline.STAGES), []

    def watched(title, stage, fails=False):
        def call(spark, docs, sf_dir):
            if fails:
                raise RuntimeError("stopped")
            seen.append((title, docs))
            return stage(spark, docs, sf_dir)

        return title, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s, fails=s[0] == "near dedup") for s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, "nightly")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in stages])
    pieces = corpus_pipeline.run(spark, folder, "nightly").collect()
    assert [title for title, _ in seen] == [title for title, _ in stages]  # none ran twice

    docs = {title: d.collect() for title, d in seen}  # what each stage was given
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert all(d.columns == columns for _, d in seen)
    assert len(docs["toxicity"]) > len(docs["exact dedup"]) > len(docs["near dedup"]) >= len(docs["source mix"]) > 0
    texts = [(r.text or "").encode().lower() for r in docs["near dedup"]]  # bytes: only A-Z are lower-cased
    assert len(set(texts)) == len(texts) and set(texts) == {(r.text or "").encode().lower() for r in docs["exact dedup"]}
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs["packing"]}
    whole = [p.doc_tokens for p in pieces if p.start == 0]
    assert len(whole) == len(docs["packing"]) and sum(whole) == sum(p.length for p in pieces)


def test_empty_table_gives_no_sequences(spark, data_root, scratch):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/odd/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
