"""Near-duplicate detection by consistent weighted sampling of TF-IDF shingles.

1. Shingles of five words are weighted by how often they occur in the text times
   the mean inverse document frequency of their words. Frequencies are counted
   over all documents in a table of fixed size, indexed by word hash. They are
   taken from words, not shingles, so that a text copied a thousand times keeps
   its weight.
2. Each text draws SAMPLES shingles by improved consistent weighted sampling:
   two texts draw the same one with a probability equal to their weighted
   Jaccard similarity. Runs of ROWS draws are hashed to a bucket; texts with a
   similarity of 0.8 meet in at least one bucket with a probability of 0.9998.
3. In each bucket, texts are first compared with a few leaders by exact weighted
   Jaccard similarity, which joins most copies at little cost. Then all texts of
   a bucket that are still in different groups are compared with each other, so
   every two similar texts that share a bucket are linked, directly or through
   others. An upper bound of the similarity spares most exact comparisons.
4. Linked texts form classes.

A text is known by a 64-bit number that its copies share, and worked on once: at the
row with the lowest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm import words
from shoplytics.llm.components import connected_components
from shoplytics.llm.groups import bit_map, cut_groups, in_map
from shoplytics.llm.tables import keep_rows, row_id, save, text_or_empty

SAMPLES, ROWS = 64, 4
#: How many leaders each bucket gets before the rest is compared.
ROUNDS = 2
#: Slots of the summed weights that bound a similarity from above.
BOUND_SLOTS = 512
#: Slots of the document frequencies and of the random values, both 2^16.
SLOT_BITS = 16
#: A text and the row that stands for it.
TEXT = "struct<node:long,id:long>"


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency for each slot of word hashes, counted over all texts."""
    slots = 1 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, dtype="i8")
        for batch in batches:
            for _, data, ends in words.blocks(batch["text"]):
                hashes, at = words.hash_words(data, ends)
                document = np.repeat(np.arange(len(at) - 1), np.diff(at)) << SLOT_BITS
                seen = np.unique(document | (hashes >> np.uint64(64 - SLOT_BITS)).astype("i8"))
                total += np.bincount(seen & (slots - 1), minlength=slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "texts"])

    found = texts.select("text").mapInArrow(count, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    frequency = np.zeros(slots)
    for row in found.collect():  # at most one row per slot
        frequency[row["slot"]] = row["texts"]
    return np.log1p(frequency.max(initial=1) / np.maximum(frequency, 1)).astype("f4")


def weighted_shingles(hashes: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in order, and their TF-IDF weights."""
    found = words.shingles(hashes)
    word_idf = idf[hashes >> np.uint64(64 - SLOT_BITS)]
    mean = np.zeros(len(found), dtype="f4")
    for place in range(min(len(words.PLACES), len(hashes))):
        mean += word_idf[place : place + len(found)]
    distinct, at, times = np.unique(found, return_index=True, return_counts=True)
    return distinct, mean[at] * times.astype("f4") / np.float32(len(words.PLACES))


class Sampler:
    """Improved consistent weighted sampling with tabulated random values."""

    def __init__(self, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        n = 1 << SLOT_BITS
        self.r = random.gamma(2, 1, n).astype("f4")
        self.log_c = np.log(random.gamma(2, 1, n)).astype("f4")
        self.beta = random.random(n, dtype="f4")
        self.spread = random.integers(1 << 63, size=(SAMPLES, 1), dtype="u8") * np.uint64(2) + np.uint64(1)

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The text's buckets, one for each run of ROWS draws."""
        least, drawn = np.full(SAMPLES, np.inf, dtype="f4"), np.zeros(SAMPLES, dtype="u8")
        log_weights, draws = np.log(weights), np.arange(SAMPLES)
        for i in range(0, len(shingles), 1024):
            part = shingles[i : i + 1024]
            slot = (part * self.spread) >> np.uint64(64 - SLOT_BITS)
            r, beta = self.r[slot], self.beta[slot]
            step = np.floor(log_weights[i : i + 1024] / r + beta)
            rank = self.log_c[slot] - r * (step - beta + np.float32(1))
            best = rank.argmin(axis=1)
            lowest = rank[draws, best]
            better = lowest < least
            least[better] = lowest[better]
            sample = part[best] ^ words.mix(step[draws, best].astype("i8").view("u8"))
            drawn[better] = sample[better]
        runs = words.mix(drawn).reshape(-1, ROWS) * words.PLACES[:ROWS]
        return words.mix(runs.sum(axis=1, dtype="u8") + np.arange(SAMPLES // ROWS, dtype="u8")).view("i8")


def bucketed(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Adds each text's buckets, in place of the text; none if it has no words."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            out = []
            for _, data, ends in words.blocks(batch["text"]):
                hashes, at = words.hash_words(data, ends)
                for a, b in zip(at[:-1], at[1:], strict=True):
                    out.append(sampler.buckets(*weighted_shingles(hashes[a:b], idf)) if b > a else [])
            columns = [batch["doc_id"], batch["id"], batch["node"], pa.array(out, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "id", "node", "buckets"])

    return texts.mapInArrow(draw, "doc_id long, id long, node long, buckets array<long>")


def vectors_of(texts: DataFrame, idf: np.ndarray, members: DataFrame) -> DataFrame:
    """(text, shingles, weights): the weighted shingles of each member's text as packed arrays.

    Few texts have a candidate, and a bit map picks them where they are read, so no
    text is shuffled. Rows that only share a bit with one are weighed in vain.
    """
    wanted = bit_map(members.select(F.col("text.node").bitwiseXOR(F.col("text.id")).alias("id")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_map(batch["node"].to_numpy() ^ batch["id"].to_numpy(), wanted)))
            out = []
            for _, data, ends in words.blocks(batch["text"]):
                hashes, at = words.hash_words(data, ends)
                out += [weighted_shingles(hashes[a:b], idf) for a, b in zip(at[:-1], at[1:], strict=True)]
            # Half of each hash tells the shingles of two texts apart.
            packed = [pa.array(v, pa.binary()) for v in ([(h >> np.uint64(32)).astype("u4").tobytes() for h, _ in out], [w.tobytes() for _, w in out])]
            text = pa.StructArray.from_arrays([batch["node"], batch["id"]], ["node", "id"])
            yield pa.RecordBatch.from_arrays([text, *packed], ["text", "shingles", "weights"])

    return texts.select("node", "id", "text").mapInArrow(weigh, f"text {TEXT}, shingles binary, weights binary")


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of lower weights over sum of higher weights."""
    _, i, j = np.intersect1d(a[0], b[0], return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype="f8"))
    total = float(a[1].sum(dtype="f8") + b[1].sum(dtype="f8")) - shared
    return shared / total if total else 1.0


def similar(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b: nodes) between the pairs (text, leader) whose weighted Jaccard similarity reaches the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [np.frombuffer(v.as_py(), dtype=kind) for v in batch[name]]
                for name, kind in (("shingles", "u4"), ("weights", "f4"), ("l_shingles", "u4"), ("l_weights", "f4"))
            ]
            close = [weighted_jaccard((a, b), (c, d)) >= threshold for a, b, c, d in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    leaders = vectors.toDF("leader", "l_shingles", "l_weights")
    return pairs.join(vectors, "text").join(leaders, "leader").select(
        F.col("text.node").alias("a"), F.col("leader.node").alias("b"), "shingles", "weights", "l_shingles", "l_weights"
    ).mapInArrow(verify, "a long, b long")


def close_pairs(vectors: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, sides: np.ndarray | None, threshold: float) -> Iterator[tuple[int, int]]:
    """Pairs of texts whose similarity reaches the threshold, as many as it takes to join the groups of all such pairs.

    With `sides`, only texts of different sides are compared. Weights summed by
    slot share at least as much as the weights themselves, so a pair whose sums
    share too little needs no exact comparison.
    """
    sums = np.stack([np.bincount(h & (BOUND_SLOTS - 1), w, BOUND_SLOTS) for h, w in vectors]).astype("f4")
    totals, groups = sums.sum(axis=1), groups.copy()
    for i in range(len(vectors) - 1):
        # J >= t needs shared * (1 + t) >= t * (sum of both totals); the factor allows for rounding.
        others = np.flatnonzero((groups[i + 1 :] != groups[i]) & (True if sides is None else sides[i + 1 :] != sides[i])) + i + 1
        most = np.minimum(totals[others], totals[i])
        others = others[most * (1 + threshold) * 1.0001 >= threshold * (totals[others] + totals[i])]
        shared = np.minimum(sums[others], sums[i]).sum(axis=1)
        for j in others[shared * (1 + threshold) * 1.0001 >= threshold * (totals[others] + totals[i])]:
            if groups[i] != groups[j] and weighted_jaccard(vectors[i], vectors[j]) >= threshold:
                groups[groups == groups[j]] = groups[i]
                yield i, int(j)


def remaining_links(grouped: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b: nodes) between all similar texts that share a bucket but no component (grouped: bucket, text, component).

    A large bucket is cut into parts, and each two parts of different components meet in a task of their own.
    """
    spread = cut_groups(grouped.withColumn("node", F.col("text.node")), ["bucket"])
    spread = spread.select("bucket", "low", "high", (F.col("part") == F.col("low")).alias("first"), "node", "text", "component")

    def compare(table: pa.Table) -> pa.Table:
        nodes, first = table["node"].to_numpy(), table["first"].to_numpy()
        both = [[np.frombuffer(v.as_py(), dtype=kind) for v in table[name]] for name, kind in (("shingles", "u4"), ("weights", "f4"))]
        found = np.array(list(close_pairs(list(zip(*both, strict=True)), table["component"].to_numpy(), None if first.all() else first, threshold)), dtype="i8").reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return save(spread, "parts").join(vectors, "text").groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def links_between(texts: DataFrame, members: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Components (node, component) of similar texts among those that share a bucket (members: bucket, text)."""
    vectors = save(vectors_of(texts, idf, members), "vectors")
    groups, grouped = None, members.withColumn("component", F.col("text.node"))

    def joined(found: DataFrame) -> DataFrame:
        # What is linked already is one link a text.
        return connected_components(found if groups is None else found.unionByName(groups.toDF("a", "b")))

    for turn in range(ROUNDS):
        leaders = (
            grouped.groupBy("bucket")
            .agg(F.min(F.struct(F.xxhash64("text", F.lit(turn)), "text", "component")).alias("first"),
                 F.min("component").alias("low"), F.max("component").alias("high"))
            .filter("low < high")
            .select("bucket", F.col("first.text").alias("leader"), F.col("first.component").alias("led"))
        )
        leaders = save(leaders, "leaders")
        pairs = save(grouped.join(leaders, "bucket").filter("component != led").select("text", "leader").distinct(), "pairs")
        groups = save(joined(save(similar(pairs, vectors, threshold), "links")), "components")
        grouped = members.withColumn("node", F.col("text.node")).join(groups, "node", "left")
        grouped = save(grouped.select("bucket", "text", F.coalesce("component", "node").alias("component")), "grouped")
    return joined(save(remaining_links(grouped, vectors, threshold), "links"))


def text_node(text: Column) -> Column:
    """The number that stands for a text and all its copies."""
    return F.xxhash64(F.md5(text.cast("binary")))


def classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate class of every document.

    Returns one row per input row: doc_id, class_id (the smallest id in the
    class), kept (whether this row stands for its class), id and node (of the
    text). Documents with the same text (null counts as empty) are in one class;
    so are those linked by a similarity of at least `threshold`, directly or
    through others. A text without words is only like its exact copies. Rows
    without doc_id get a negative id from their text. Rows that repeat a doc_id
    are judged by their own texts; two classes may then have the same class_id, and
    each keeps a row. Other columns are ignored; an empty table gives an empty result.
    """
    text = text_or_empty(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long"), row_id(F.col("doc_id"), text).alias("id"), text_node(text).alias("node"), text.alias("text"))
    idf = inverse_frequencies(texts)
    drawn = save(bucketed(texts, idf), "buckets")
    firsts = save(drawn.groupBy("node").agg(F.min("id").alias("id")), "texts")
    entries = drawn.join(firsts, ["id", "node"], "left_semi").select(F.struct("node", "id").alias("text"), F.explode("buckets").alias("bucket"))
    entries = save(entries.distinct(), "entries")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    groups = links_between(texts, save(entries.join(shared, "bucket", "left_semi"), "members"), idf, threshold)
    named = save(firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped-texts")
    lowest = named.groupBy("component").agg(F.min(F.struct("id", "node")).alias("first"))
    named = save(named.join(lowest, "component").select("node", "first"), "classes")
    return drawn.drop("buckets").join(named, "node").select(
        "doc_id", F.col("first.id").alias("class_id"), (F.struct("id", "node") == F.col("first")).alias("kept"), "id", "node"
    )


def distinct_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest doc_id."""
    chosen = classes(docs, threshold).filter("kept").select("id", "node")
    text = text_or_empty(F.col("text"))
    return keep_rows(docs, chosen, {"id": row_id(F.col("doc_id"), text), "node": text_node(text)})
