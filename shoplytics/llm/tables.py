"""Intermediate tables and row identity shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.plans.storage import work_root

#: Deletes a query's shuffle files when it ends, not only when the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most bytes that a task hands to Python at once, and the setting for it. Spark and the Python worker
#: both hold such a batch, and the worker holds what it makes of it, in every task that runs on a machine.
BATCH_BYTES, MOST_BYTES = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"
#: Folders of the tables that were saved on the way to the one that `save_last` is after.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def new_folder(spark, name: str) -> str:
    """A path under the cluster's shared work folder that no other run uses."""
    return f"{work_root(spark)}/shoplytics/llm/{name}-{uuid.uuid4().hex}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared work folder and return the table read back.

    This cuts the lineage, so an executor lost later costs no recomputation, and
    gives the planner the table's true size. Its shuffle files are deleted at once:
    an operator of many steps needs disk for the largest of them, not for all. Python
    functions in it get batches of BATCH_BYTES, however long the rows are.
    """
    path, conf = new_folder(df.sparkSession, name), df.sparkSession.conf
    settings = {CLEAN_UP: "true", MOST_BYTES: str(BATCH_BYTES)}
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_last(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Save what `build` returns, then delete the tables that it saved on the way.

    Steps that are repeated would otherwise fill the disk with many small files.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        df = build()
        result = save(df, name)
    finally:
        _on_the_way.reset(outer)
    *passed, kept = made
    for folder in passed:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
    if (around := _on_the_way.get()) is not None:
        around.append(kept)
    return result


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def row_id(doc_id: Column, text: Column) -> Column:
    """The document's id; rows without one get a negative id derived from their text."""
    return F.coalesce(doc_id.cast("long"), -F.abs(F.xxhash64(text_or_empty(text)) % (1 << 62)) - 1)


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct, so that working columns can't clash with the input's."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def keep_rows(docs: DataFrame, chosen: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of `docs` whose keys occur in `chosen`, one row per combination of keys.

    `keys` names each column of `chosen` and says how to compute it from `docs`;
    no key may be null. The semi-join leaves rows hashed and sorted by the keys,
    so dropping repeated rows needs no further shuffle.
    """
    rows = docs.select(*[key.alias(name) for name, key in keys.items()], whole_row(docs).alias("doc"))
    return rows.join(chosen, list(keys), "left_semi").dropDuplicates(list(keys)).select("doc.*")
