"""Comparing the members of many overlapping groups without going through all pairs.

Similar texts are found among those that share a key. Such groups overlap, and one
may hold a third of all texts. The helpers here pick texts by bit map where they
are read, and cut large groups into parts that meet in tasks of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a bit map, in words of 64 bits.
MAP_WORDS = 1 << 18
#: Members of a group that are compared at once, on average.
PART = 256


def bit_map(ids: DataFrame) -> np.ndarray:
    """A map of fixed size with the bit of each `id` set; other ids may share a bit."""
    word = F.shiftright("id", 6).bitwiseAND(F.lit(MAP_WORDS - 1))
    bit = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    found = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()  # at most one row per word
    bits = np.zeros(MAP_WORDS, dtype="i8")
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def in_map(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each id's bit is set."""
    return (bits[(ids >> 6) & (MAP_WORDS - 1)] >> (ids & 63) & 1).astype(bool)


def cut_groups(members: DataFrame, group: list[str], size: int | None = None) -> DataFrame:
    """Deals members of different components of a group to pairs of parts (adds low, high, part).

    `members` has the columns of `group`, `node` and `component`. Groups with one
    component are left out. Parts have `size` members on average, PART if not given.
    Components of that many members or more get parts of their own, and parts of the
    same component don't meet, so members that are linked already aren't copied for
    each other's sake.
    """
    size = size or PART
    large = F.when(F.col("n") >= size, F.struct("component", F.ceil(F.col("n") / size).cast("int").alias("parts")))
    small = F.coalesce(F.sum(F.when(F.col("n") < size, F.col("n"))), F.lit(0))
    sizes = members.groupBy(*group, "component").agg(F.count("*").alias("n")).groupBy(*group).agg(
        F.count("*").alias("components"), F.collect_list(large).alias("large"), F.ceil(small / size).cast("int").alias("shared")
    ).filter("components > 1")

    def parts(component: Column, n: Column) -> Column:
        numbers = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda k: F.struct(component.alias("of"), k.alias("number")))

    everyone = F.concat(parts(F.lit(None).cast("long"), F.col("shared")), F.flatten(F.transform("large", lambda c: parts(c["component"], c["parts"]))))
    dealt = members.join(sizes.select(*group, "large", "shared", everyone.alias("all_parts")), group)
    own = F.get(F.filter("large", lambda c: c["component"] == F.col("component")), F.lit(0))
    part = F.when(own.isNull(), F.struct(F.lit(None).cast("long").alias("of"), F.pmod(F.xxhash64("component"), F.col("shared")).cast("int").alias("number"))).otherwise(
        F.struct(F.col("component").alias("of"), F.pmod(F.xxhash64("node"), own["parts"]).cast("int").alias("number"))
    )
    others = F.explode(F.filter("all_parts", lambda p: p["of"].isNull() | ~p["of"].eqNullSafe(F.col("part")["of"])))
    return dealt.withColumn("part", part).withColumn("other", others).select(
        *members.columns, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part"
    )
