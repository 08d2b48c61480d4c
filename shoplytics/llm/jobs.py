"""Runnable corpus jobs: each applies one operator to a folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import exact, fingerprints, jaccard, lines, mixing, near_duplicates, packing, resampling, substrings, toxicity, warc


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text; see `exact.deduplicate`."""
    return exact.deduplicate(read(spark, data_dir, "documents"), exact.new_index(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed to weights; see `mixing.mix`."""
    mixed = mixing.mix(read(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents; see `packing.pack`."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to; see `near_duplicates.classes`."""
    return near_duplicates.classes(read(spark, data_dir, "documents")).select("doc_id", "class_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labels that aren't held out; see `toxicity.score_documents`."""
    return toxicity.score_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC files and read back; see `warc.archive_round_trip`."""
    return warc.archive_round_trip(spark, read(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and an edited copy; see `fingerprints.fingerprint_documents`."""
    chunks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.fingerprint_documents(read(spark, data_dir, "documents"), chunks)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier one; see `lines.repeated_lines`."""
    return lines.repeated_lines(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without passages of earlier ones; see `substrings.without_repeats`."""
    return substrings.without_repeats(read(spark, data_dir, "documents")).drop("kept")


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts; see `resampling.resample`."""
    drawn = resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents linked by their shingles; see `jaccard.linked_documents`."""
    return jaccard.linked_documents(read(spark, data_dir, "documents"))
