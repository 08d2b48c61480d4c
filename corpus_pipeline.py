"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the stage before it kept, written as Parquet
and read again, so an executor lost later doesn't cause an earlier stage to run
again. A named run that was stopped goes on after the last stage it finished.

Null texts count as empty, so one of them stays at most. Rows that repeat a doc_id
are judged by their own texts. Columns beyond doc_id, text and source are carried
along up to the last stage, and an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.llm import exact, jobs, mixing, near_duplicates, packing, toxicity
from shoplytics.llm.tables import new_folder
from shoplytics.plans.storage import VersionedTable, job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the folder's `labels` doesn't find toxic."""
    return toxicity.harmless_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.distinct_documents(docs, exact.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target sizes."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the folder's `documents` table; returns what the last one returns.

    A run with a `name` records each stage that it finishes. Started again with the
    same name and folder, it goes on after the last of these.
    """
    record = None if name is None else VersionedTable(spark, job_dir(spark, "llm", "runs", name, source=sf_dir))
    finished = record.snapshot() if record else None
    folders = {} if finished is None else {row["stage"]: row["folder"] for row in finished.collect()}  # one row a stage
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for title, stage in STAGES[:-1]:
        if title not in folders:
            folders[title] = new_folder(spark, title.replace(" ", "-"))
            stage(spark, docs, sf_dir).write.parquet(folders[title])
            if record:
                record.commit(spark.createDataFrame(list(folders.items()), "stage string, folder string"))
        docs = spark.read.parquet(folders[title])
    return STAGES[-1][1](spark, docs, sf_dir)
