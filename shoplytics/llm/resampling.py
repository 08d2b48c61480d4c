"""Choosing documents that read like a target text collection, by importance resampling.

Word runs are hashed to buckets and counted over the documents and over the
target. A bucket's gain is the logarithm of how much more common it is in the
target; a document weighs the sum of its runs' gains. Gumbel noise, worked out
from the doc_id, turns the highest scores into a weighted random draw without
replacement that any rerun repeats.

Counting runs works on whole Arrow batches: texts are lower-cased, split and
dictionary-encoded, longer runs are pairs of dictionary indices, and only
distinct words and pairs are ever hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm import words
from shoplytics.llm.tables import keep_rows, row_id, save, text_or_empty

BUCKETS = 10_000
#: Everything but digits, letters and non-ASCII characters, in lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Gains and scores are whole thousandths.
SCALE = 1000


def word_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of 1 to `longest` words, and the number of words of each text."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    found = pc.list_flatten(split)
    filled = pc.greater(pc.binary_length(found), 0)  # texts may begin or end between words
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[filled.to_numpy(zero_copy_only=False)]
    encoded = found.filter(filled).dictionary_encode()
    word, spelled = encoded.indices.to_numpy().astype("i8"), encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.array([zlib.crc32(w) for w in spelled], dtype="i8")
    texts_of, runs, run = [text], [hashes[word]], word
    for n in range(2, longest + 1):
        # A run of n words is the run of n - 1 that begins there and the word after it.
        inside = text[: len(text) - n + 1] == text[n - 1 :]
        pairs = run[: len(inside)] * len(spelled) + word[n - 1 :]
        distinct, kind = np.unique(pairs[inside], return_inverse=True)
        hashes = np.array([zlib.crc32(b" " + spelled[p % len(spelled)], int(hashes[p // len(spelled)])) for p in distinct.tolist()], dtype="i8")
        run = np.zeros(len(inside), dtype="i8")
        run[inside] = kind
        texts_of.append(text[: len(inside)][inside])
        runs.append(hashes[kind])
    return np.concatenate(texts_of), np.concatenate(runs) % buckets, np.bincount(text, minlength=len(texts))


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of bounded size."""
    for first, _, ends in words.blocks(texts):
        yield texts.slice(first, len(ends) - 1)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Word runs in each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype="i8")
        for batch in batches:
            for part in parts(batch["text"]):
                total += np.bincount(word_runs(part, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    counts = np.zeros(buckets, dtype="i8")
    found = texts.select(text_or_empty(F.col("text")).alias("text")).mapInArrow(count, "bucket long, runs long")
    for row in found.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():  # one row per bucket at most
        counts[row["bucket"]] = row["runs"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target, in thousandths of a natural logarithm."""
    n = len(raw)
    ratio = (target + 1) * float(raw.sum() + n) / ((raw + 1) * float(target.sum() + n))
    return np.floor(SCALE * np.log(ratio)).astype("i8")


def weighed(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, id, n_words, n_features, weight) for each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part in parts(batch["text"]):
                text, bucket, n_words = word_runs(part, longest, len(gains))
                by_text = np.argsort(text, kind="stable") if longest > 1 else slice(None)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(part)))])
                sums = np.concatenate([[0], np.cumsum(gains[bucket][by_text])])
                out.append(np.stack([n_words, np.diff(ends), np.diff(sums[ends])]))
            n_words, n_features, weight = np.concatenate(out, axis=1) if out else np.zeros((3, 0), dtype="i8")
            columns = [batch["doc_id"], batch["id"], *map(pa.array, (n_words, n_features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "id", "n_words", "n_features", "weight"])

    text = text_or_empty(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long"), row_id(F.col("doc_id"), text).alias("id"), text.alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Score all documents by likeness to `target` (text) and draw `percent` of those with `least_words` or more.

    Features are runs of 1 to `longest` words; ASCII case is ignored. Returns one
    row per input row: doc_id, id, n_features, weight, score and rank (1 for the
    highest score drawn; null if not drawn; ties go to the smaller doc_id). Null
    texts count as empty and weigh 0. Rows without doc_id share one noise and come
    last among equal scores; repeated rows compete each for themselves. Other
    columns are ignored; an empty table gives an empty result; with an empty
    target, documents of rare words score highest.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-SCALE * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32))))
    scored = save(weighed(docs, gains, longest).withColumn("score", F.col("weight") + noise), "weights")
    drawn = scored.filter(F.col("n_words") >= least_words).count() * percent // 100

    # Ranks come from a sort by ranges: each range's rows are numbered on from those of the ranges before it.
    in_order = [F.when(F.col("n_words") >= least_words, 0).otherwise(1), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = save(scored.repartitionByRange(*in_order).withColumn("part", F.spark_partition_id()), "score-ranges")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(*in_order)) + F.col("before")
    return ranges.join(starts, "part").withColumn("rank", rank).select(
        "doc_id", "id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = 10) -> DataFrame:
    """The documents drawn by `resample`, with all their columns; one row per doc_id."""
    chosen = resample(docs, target, percent).filter("rank IS NOT NULL").select("id")
    return keep_rows(docs, chosen, {"id": row_id(F.col("doc_id"), F.col("text"))})
