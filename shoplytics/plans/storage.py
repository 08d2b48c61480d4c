"""Where jobs write, and tables that change by merge instead of by rewrite.

Output goes under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never a machine-local temporary folder, so any
executor can read what another wrote and a restarted job finds its state.

`VersionedTable` gives upsert semantics on plain Parquet: each merge writes
a complete new snapshot under a new version folder and then appends one row
to a small commit log. Readers only see committed versions, so a job that
dies mid-write leaves the table as it was, and rerunning the merge writes
the same version again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A folder for one job's outputs under the shared work root.

    With `source` (the input folder), outputs and checkpoints of runs over
    different inputs never share a folder.
    """
    tail = list(parts)
    if source is not None:
        digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
        tail.append(f"src-{digest}")
    return "/".join([work_root(spark), "shoplytics", *tail])


def write_result(df: DataFrame, path: str) -> None:
    """Write a result as Parquet, replacing what a previous run wrote there."""
    df.write.mode("overwrite").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class VersionedTable:
    """A Parquet table updated by whole-snapshot commits, with an optional ledger.

    The ledger holds the rows each commit merged (for example refund ids), so
    that a replayed batch can be recognised and ignored.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def version(self) -> int:
        """The latest committed version; 0 for a table never written."""
        if not _exists(self.spark, self._commits):
            return 0
        row = self.spark.read.parquet(self._commits).agg(F.max("version")).first()
        return int(row[0] or 0)

    def snapshot(self, schema_df: DataFrame | None = None) -> DataFrame | None:
        """The committed snapshot, or None (or an empty frame like `schema_df`)."""
        v = self.version()
        if v == 0:
            return None if schema_df is None else schema_df.limit(0)
        return self.spark.read.parquet(f"{self.root}/snapshot/v={v}")

    def ledger(self) -> DataFrame | None:
        """Every ledger row of committed versions, or None before the first commit."""
        v = self.version()
        if v == 0 or not _exists(self.spark, f"{self.root}/ledger"):
            return None
        return self.spark.read.parquet(f"{self.root}/ledger").filter(F.col("v") <= v).drop("v")

    def commit(self, snapshot: DataFrame, ledger_rows: DataFrame | None = None) -> int:
        """Write a new snapshot (and ledger rows) and make them visible together."""
        v = self.version() + 1
        snapshot.write.mode("overwrite").parquet(f"{self.root}/snapshot/v={v}")
        if ledger_rows is not None:
            ledger_rows.write.mode("overwrite").parquet(f"{self.root}/ledger/v={v}")
        self.spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(self._commits)
        return v

    def merge(
        self,
        updates: DataFrame,
        key: list[str],
        combine: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
        ledger_rows: DataFrame | None = None,
    ) -> int:
        """Upsert `updates` by `key`: rows with a new key are inserted, others replaced.

        `combine(old_rows_of_updated_keys, updates)` may compute the new rows
        from the old ones (an incremental merge); by default updates win.
        """
        old = self.snapshot()
        # Cut the lineage to the old snapshot before overwriting anything.
        updates = updates.checkpoint(eager=True)
        if old is None:
            new_rows = updates if combine is None else combine(None, updates)
            return self.commit(new_rows, ledger_rows)
        keys = updates.select(*key).distinct()
        kept = old.join(keys, key, "left_anti")
        if combine is None:
            changed = updates
        else:
            changed = combine(old.join(keys, key, "left_semi"), updates)
        return self.commit(kept.unionByName(changed.select(*old.columns)), ledger_rows)
