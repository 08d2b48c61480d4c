"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the SIZE lowest hashes of a text's shingles of five words. The
sketch of two texts together is the lowest hashes of both sketches, so sketches
can be merged in any order. Resemblance, containment and the number of distinct
shingles are estimated from sketches alone. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import text_or_empty

SIZE = 256
WORDS = 5
#: Shingles are hashed to 32 bits.
RANGE = float(1 << 32)


def _with(value: Column, use) -> Column:
    """`use(value)`, working `value` out only once however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def lowest(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def sketch(text: Column) -> Column:
    """Sketch of a text; a text of fewer than five words is one shingle, one without words has none."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        runs = F.sequence(F.lit(1), F.greatest(F.size(hashes) - WORDS + 1, F.lit(1)))
        at = lambda i, k: F.try_element_at(hashes, (i + k).cast("int"))
        found = F.transform(runs, lambda i: F.shiftrightunsigned(F.xxhash64(*[at(i, k) for k in range(WORDS)]), 32))
        return F.when(F.size(hashes) > 0, found).otherwise(F.array().cast("array<bigint>"))

    return lowest(_with(F.transform(words, lambda w: F.xxhash64(w)), shingles))


def merged(a: Column, b: Column) -> Column:
    """Sketch of two texts, or parts of a text, together."""
    return lowest(F.concat(a, b))


def shared(a: Column, b: Column) -> Column:
    """Hashes of the merged sketch that both texts have."""
    return F.size(F.array_intersect(merged(a, b), F.array_intersect(a, b)))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    size = F.size(merged(a, b))
    return F.when(size == 0, F.lit(1.0)).otherwise(shared(a, b) / size)


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below SIZE."""
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) * RANGE / F.element_at(a, -1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    both = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(both / distinct_shingles(a), F.lit(1.0)))


def written(a: Column) -> Column:
    """A sketch as text: eight hexadecimal digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def range_of(value: Column, borders: list[int]) -> Column:
    """How many of the sorted `borders` lie at or below a value, by binary search; 0 for null."""
    sorted_borders = F.split(F.lit(",".join(map(str, borders))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(sorted_borders, at + step - 1) <= value, at + step).otherwise(at))


def range_borders(ids: DataFrame, ranges: int) -> list[int]:
    """Sorted borders of ranges of `doc_id` that hold about as many rows each."""
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    found = ids.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 100 * ranges)).first()[0]  # one number a range
    return sorted(set(found or [0]))


def with_next(docs: DataFrame, chunks: int) -> DataFrame:
    """(doc_id, text, next_text), the next document in order of doc_id; after the last comes the first.

    Documents are dealt by ranges of doc_id that hold about as many documents
    each, and only the first document of each range is passed on to the range
    before it.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))
    rows = rows.withColumn("chunk", range_of(F.col("doc_id"), range_borders(docs, chunks)))
    place = ["doc_id", F.xxhash64("text")]  # the text orders rows that repeat a doc_id
    heads = rows.groupBy("chunk").agg(F.min_by("text", F.struct(*place)).alias("text"))
    in_order = Window.orderBy("chunk")  # one row per range
    following = heads.select(
        "chunk", F.coalesce(F.lead("text").over(in_order), F.first("text").over(in_order)).alias("head")
    )
    return rows.withColumn("next_text", F.lead("text").over(Window.partitionBy("chunk").orderBy(*place))).join(
        following, "chunk", "left"
    ).select("doc_id", "text", F.coalesce("next_text", "head").alias("next_text"))


def fingerprint_documents(docs: DataFrame, chunks: int = 64) -> DataFrame:
    """Fingerprint every text and an edited copy, to show how far an edit moves a fingerprint.

    The edit replaces the last half of the characters (rounded down) by as many
    from the start of the next document. Returns one row per input row: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (estimated resemblance to the edited text and to the next one).
    A null text counts as empty; rows without doc_id come first; rows that
    repeat a doc_id follow each other; other columns are ignored; an empty table
    gives an empty result. `chunks` sets into how many ranges documents are dealt.
    """
    n_chars, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n_chars - half).cast("int")), F.substring("next_text", F.lit(1), half))
    return (
        with_next(docs, chunks)
        .select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next_text")
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("new"), sketch(F.col("next_text")).alias("next"))
        .select("doc_id", "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"),
                written(F.col("new")).alias("edited_fingerprint"),
                resemblance(F.col("own"), F.col("new")).alias("near_edited"), resemblance(F.col("own"), F.col("next")).alias("near_next"))
    )
