"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target divided by its size. Laid out in a row, those expectations are summed,
one random offset per source is added, and a document is emitted once for each
whole number that the running sum crosses. Documents lie in order of size, so
the words taken stay within about one document's size of the target.

Only built-in expressions are used. The running sum never needs a whole source
in one task: documents are counted per size and per slice of a size, and those
counts give each slice its starting rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import whole_row

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Slices of each (source, size) group; bounds the rows ranked in one task.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], most: float) -> DataFrame:
    """Words to take from each source: adds `target` to (name, source_size).

    The sources share `share` times all words by weight. A target stops at
    `most` times its source's size; what exceeds it goes to the others by
    weight. Sources fill up in order of their room per weight. Were a source the
    first that doesn't fill up, `level` words per weight would be left for it
    and those after it; the true level is the highest of these.
    """
    everyone = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "name")
    fuller, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy("name")) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("room", F.col("source_size") * F.lit(float(most)))
        .withColumn("left", F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum("room").over(fuller), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("target", F.least("room", F.max("level").over(everyone) * F.col("weight")))
        .select("name", "source_size", "target")
    )


def mix(
    docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: doc_id, size (words), source_size and target
    (of its source, in words), copies, and doc (the whole input row).

    A null text has size 0; null sources form one source, which comes last.
    Documents of equal size are ordered by a hash of doc_id and then doc_id, so
    reruns agree. Repeated rows count as separate documents. No document has
    more than `most` copies, rounded up. An empty table gives an empty result.
    """
    # Names sort by code point, null after all others.
    name = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))
    sized = docs.select(
        "doc_id", name.alias("name"), word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES)).alias("slice"), whole_row(docs).alias("doc"),
    )
    slices = sized.groupBy("name", "size", "slice").agg(F.count("*").alias("rows"))
    per_size = slices.groupBy("name", "size").agg(F.sum("rows").alias("rows"))
    targets = source_targets(
        per_size.groupBy("name").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")), share, weights, most
    )

    def rows_before(*group: str, order: str) -> Column:
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("rows").over(earlier), F.lit(0))

    starts = (
        slices.withColumn("in_size", rows_before("name", "size", order="slice"))
        .join(per_size.select("name", "size", rows_before("name", order="size").alias("in_source")), ["name", "size"])
        .join(targets, "name")
        .select("name", "size", "slice", (F.col("in_source") + F.col("in_size")).alias("start"), "source_size", "target")
    )
    rank = F.col("start") + F.col("n")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(offset + rate * rank) - F.floor(offset + rate * (rank - 1))
    place = F.row_number().over(Window.partitionBy("name", "size", "slice").orderBy("doc_id"))
    return (
        sized.withColumn("n", place)
        .join(starts, ["name", "size", "slice"])
        .select("doc_id", "size", "source_size", "target", F.least(crossed, F.ceil(rate)).cast("int").alias("copies"), "doc")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as `mix` takes it, with its own columns."""
    taken = mix(docs, **settings)
    return taken.select(F.explode(F.array_repeat(F.lit(1), F.col("copies"))), "doc").select("doc.*")
