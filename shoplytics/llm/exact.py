"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each new batch of
documents is reduced to one row per text, a sort-merge anti-join finds the
texts that the index lacks, and those are appended. Decisions shuffle digests
only; texts move when the documents that stay are picked out. A text that fills a
third of the batch is folded into one row before the shuffle.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import keep_rows, new_folder, save, text_or_empty


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased; null counts as empty."""
    folded = F.translate(text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded.cast("binary"), 256)


class DigestIndex:
    """Digests of every text accepted so far, with the document that carries each.

    `path` holds the table; `buckets` is fixed for the life of the index and
    should keep a bucket within a task's memory at its final size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        one_task_per_bucket = fresh.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")
        one_task_per_bucket.write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for each document of a batch whether it stays, and extend the index.

    Returns one row per input row: doc_id, keep_id (the document that stays for
    this text), group_size (rows of the batch with this text), kept, text_sha256.
    Texts are equal if they are identical after lower-casing A-Z; null counts as
    empty. Of equal texts in a batch the largest doc_id stays, unless the index
    already holds the text, in which case the indexed document stays. Running
    the same batch again gives the same decisions. Null doc_ids lose against any
    other; rows that repeat both doc_id and text are marked alike. Other columns
    are ignored, and an empty batch gives an empty result.
    """
    digests = save(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256")), "digests")
    # Saved, or else the planner would move the anti-join below this aggregation, onto every copy.
    texts = save(
        digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "texts"
    )
    index.append(texts.join(index.entries().hint("merge"), "text_sha256", "left_anti"))
    # Read back as a plain table, the decisions join like any other: a text with
    # very many copies is then split over several tasks.
    decided = save(texts.drop("keep_id").join(index.entries().hint("merge"), "text_sha256"), "decided")
    return digests.join(decided, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared work folder, with a bucket per shuffle partition."""
    return DigestIndex(spark, new_folder(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def distinct_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns: one row for each text new to the index."""
    no_id = F.lit(-(1 << 63))
    kept = deduplicate(docs, index).filter("kept").select("text_sha256", F.coalesce("doc_id", no_id).alias("id"))
    keys = {"text_sha256": text_digest(F.col("text")), "id": F.coalesce(F.col("doc_id").cast("long"), no_id)}
    return keep_rows(docs, kept, keys)
