"""Edited texts and next documents of fingerprints, against plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from shoplytics.llm import fingerprints

# Made up for this test: one id far from all others, texts of odd and even length, characters of several bytes.
TEXTS = {10**15: "the last one, far away", **{i: ("", "ü€x", "one two three four five six seven", None, "a" * i)[i % 5] for i in range(-3, 200)}}


def test_edited_text_takes_its_end_from_the_next_document(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(5)
    ids = sorted(TEXTS)
    for chunks in (1, 7):
        got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs, chunks).collect()}
        assert sorted(got) == ids
        for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
            text, after = TEXTS[i] or "", TEXTS[following] or ""
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            if text == after:
                assert got[i].near_next == 1


def test_an_outlying_id_does_not_gather_the_others_in_one_range(spark):
    borders = [5, 10, 20]
    found = spark.createDataFrame([(None,), (4,), (5,), (19,), (20,), (10**15,)], "id long").select(fingerprints.range_of(F.col("id"), borders)).collect()
    assert [r[0] for r in found] == [0, 0, 1, 2, 3, 3]
    docs = spark.createDataFrame([(i, "x") for i in [*range(1000), 10**15]], "doc_id long, text string")
    dealt = fingerprints.range_of(F.col("doc_id"), fingerprints.range_borders(docs, 10))
    sizes = docs.groupBy(dealt.alias("range")).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) < 150


def test_rows_that_repeat_an_id_follow_each_other(spark):
    docs = spark.createDataFrame([(1, "aa"), (1, "bb"), (None, "cc"), (2, "dd")], "doc_id long, text string")
    got = fingerprints.with_next(docs, 3).collect()
    assert sorted(r.text for r in got) == sorted(r.next_text for r in got) == ["aa", "bb", "cc", "dd"]
    assert {r.text: r.next_text for r in got}["dd"] == "cc"
