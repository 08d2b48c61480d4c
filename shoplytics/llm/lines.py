"""Line deduplication that also catches lines with one word changed.

Repeated lines are found by digest. For lines of at least NEAR_WORDS words, a
deletion neighbourhood joins those that differ by one word put in, left out or
replaced: each line emits a key for every way to leave out one word, lines with
an equal key are compared word by word, and the earliest stays.

Of two such lines, either the first or the second half is the same in both. So
only lines that share a half with a different line emit their keys, which spares
the rest of the corpus without losing a pair.

All keys are read off running sums over the word hashes of a run of texts, so no
Python code runs per line until lines are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm import words
from shoplytics.llm.groups import bit_map, in_map
from shoplytics.llm.tables import row_id, save, text_or_empty

#: In shorter lines one word is more than a fifth, too large a difference for a near copy.
NEAR_WORDS = 5
STEP = words.BASE
BACK = pow(STEP, -1, 1 << 64)
#: What a key stands for: a line with one word replaced, one word left out, or a whole line.
REPLACED, SHORTER, WHOLE = range(3)
SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\v\f", dtype="u1"))
SPACED = bytes(int(b) or 32 for b in words.WORD_BYTE)


class WordRuns:
    """Hashes of runs of words, wherever in a block they begin."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.sums = np.concatenate([np.zeros(1, dtype="u8"), np.cumsum(hashes * words.powers(STEP, len(hashes))[: len(hashes)], dtype="u8")])
        self.back = words.powers(BACK, len(hashes) + 1)

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.back[first]

    def digests(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return words.mix(self.between(first, end) + (end - first).astype("u8")).view("i8")

    def halves(self, first: np.ndarray, end: np.ndarray) -> pa.Array:
        """Keys of each line's beginning and end; lines whose lengths differ by one word share a length of half."""
        n = end - first
        keys = [k for half in (n // 2, np.maximum(n - 1, 0) // 2) for k in (
            self.between(first, first + half) + half.astype("u8"), self.between(end - half, end) - half.astype("u8")
        )]
        given = np.stack([n >= NEAR_WORDS] * 2 + [(n >= NEAR_WORDS) & (n % 2 == 0)] * 2, axis=1)
        offsets = np.concatenate([[0], np.cumsum(given.sum(axis=1))]).astype("i4")
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.mix(np.stack(keys, axis=1)[given]).view("i8")))

    def without_one(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, key and kind of each key under which lines within one word of each other meet.

        A replaced word leaves the same rest at the same place. A word put in
        leaves the whole of the shorter line.
        """
        n = end - first
        line = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
        a, b = first[line], end[line]
        rest = self.between(a, a + place) + (self.sums[b] - self.sums[a + place + 1]) * self.back[a + 1]
        keys = words.mix(np.concatenate([rest + place.astype("u8") + np.uint64(1), rest, self.between(first, end)]))
        return np.concatenate([line, line, np.arange(len(n))]), keys.view("i8"), np.repeat([REPLACED, SHORTER, WHOLE], [len(line), len(line), len(n)])


def lines_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and place of each line of a block of texts, and the lines' offsets (one more than lines)."""
    breaks = np.flatnonzero(data == ord("\n")) + 1
    counts = np.diff(np.searchsorted(breaks, ends, side="right")) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts), np.sort(np.concatenate([ends, breaks]))


def line_digests(runs: WordRuns, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Digest of each line's words, or of its signs if it has no words; null for a blank line."""
    wordless = np.diff(at) == 0
    signs = np.flatnonzero(np.repeat(wordless, np.diff(offsets)) & ~SPACE[data])
    edges = np.searchsorted(signs, offsets)
    of_signs = ~WordRuns(data[signs].astype("u8")).digests(edges[:-1], edges[1:])
    return pa.array(np.where(wordless, of_signs, runs.digests(at[:-1], at[1:])), mask=wordless & (np.diff(edges) == 0))


def line_places(texts: DataFrame) -> DataFrame:
    """Every line: id, place, digest (null if blank) and halves (keys; none if shorter than NEAR_WORDS)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in words.blocks(batch["text"]):
                text, place, offsets = lines_of(data, ends)
                hashes, at = words.hash_words(data, offsets)
                runs = WordRuns(hashes)
                digest = line_digests(runs, at, data, offsets)
                columns = [batch["id"].take(pa.array(text + first)), pa.array(place.astype("i4")), digest, runs.halves(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "place", "digest", "halves"])

    return texts.mapInArrow(emit, "id long, place int, digest long, halves array<long>")


def long_lines(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(first: id and place, digest, line) for each of the `wanted` lines (first, digest)."""
    marks = bit_map(wanted.select(F.col("digest").bitwiseXOR(F.col("first.id")).alias("id")))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in words.blocks(batch["text"]):
                text, place, offsets = lines_of(data, ends)
                hashes, at = words.hash_words(data, offsets)
                ids, digest = batch["id"].take(pa.array(text + first)), WordRuns(hashes).digests(at[:-1], at[1:])
                kept = np.flatnonzero((np.diff(at) >= NEAR_WORDS) & in_map(digest ^ ids.to_numpy(), marks))
                lines = pa.StringArray.from_buffers(len(text), pa.py_buffer(offsets.astype("i4")), pa.py_buffer(data))
                where = pa.StructArray.from_arrays([ids.take(pa.array(kept)), pa.array(place[kept].astype("i4"))], ["id", "place"])
                yield pa.RecordBatch.from_arrays([where, pa.array(digest[kept]), lines.take(pa.array(kept))], ["first", "digest", "line"])

    # The map lets a few others pass.
    return texts.mapInArrow(emit, "first struct<id:long,place:int>, digest long, line string").join(wanted, ["first", "digest"], "left_semi")


def deletion_keys(lines: DataFrame, shared: np.ndarray | None = None) -> DataFrame:
    """(first, digest, key, kind) for each key of each line, or for those in the bit map `shared`."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in words.blocks(batch["line"]):
                hashes, at = words.hash_words(data, ends)
                line, key, kind = WordRuns(hashes).without_one(at[:-1], at[1:])
                if shared is not None:
                    kept = in_map(key, shared)
                    line, key, kind = line[kept], key[kept], kind[kept]
                rows = pa.array(line + first)
                columns = [batch["first"].take(rows), batch["digest"].take(rows), pa.array(key), pa.array(kind.astype("i4"))]
                yield pa.RecordBatch.from_arrays(columns, ["first", "digest", "key", "kind"])

    return lines.select("first", "digest", "line").mapInArrow(emit, "first struct<id:long,place:int>, digest long, key long, kind int")


def sharing_a_half(firsts: DataFrame) -> DataFrame:
    """(digest) of distinct lines that have a half in common with another."""
    common = firsts.select(F.explode("halves").alias("id")).groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id")
    common = save(common, "shared-halves")
    marks = bit_map(common)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, key = pc.list_parent_indices(batch["halves"]), batch["halves"].flatten()
            kept = pa.array(in_map(key.to_numpy(), marks))
            yield pa.RecordBatch.from_arrays([batch["digest"].take(row.filter(kept)), key.filter(kept)], ["digest", "id"])

    return firsts.select("digest", "halves").mapInArrow(pick, "digest long, id long").join(common, "id", "left_semi").select("digest").distinct()


def within_one_word(a: str, b: str) -> bool:
    """Whether two lines are equal but for one word put in, left out or replaced."""
    x, y = (line.encode().translate(SPACED).split() for line in (a, b))
    same = next((i for i, (v, w) in enumerate(zip(x, y, strict=False)) if v != w), min(len(x), len(y)))
    return x[same + 1 :] == y[same + 1 :] or x[same:] == y[same + 1 :] or x[same + 1 :] == y[same:]


def earlier_neighbours(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """(digest) of lines within one word of a line that occurs earlier in the corpus.

    `firsts` has where each distinct line occurs first, and its halves.
    """
    candidates = save(sharing_a_half(firsts), "candidates")
    wanted = save(firsts.join(candidates, "digest", "left_semi").select("first", "digest"), "wanted-lines")
    lines = save(long_lines(texts, wanted), "candidate-lines")
    # Few keys occur twice. Bare keys are counted first, so that the rest never travels with its line's place.
    repeated = deletion_keys(lines).groupBy(F.col("key").alias("id")).agg(F.count("*").alias("n")).filter("n > 1").select("id")
    keys = save(deletion_keys(lines, bit_map(save(repeated, "repeated-keys"))), "line-keys")
    # Each line meets one other a key, so a line with thousands of variants costs as many comparisons, not their square.
    leaders = keys.groupBy("key").agg(
        F.min(F.when(F.col("kind") == WHOLE, F.col("first"))).alias("whole"),
        F.min(F.when(F.col("kind") != WHOLE, F.col("first"))).alias("changed"),
        F.count("*").alias("n"),
    )
    leaders = save(leaders.filter("n > 1").drop("n"), "line-leaders")
    earliest = F.when(F.col("kind") == SHORTER, F.col("whole")).otherwise(F.col("changed"))
    pairs = keys.join(leaders, "key").withColumn("earliest", earliest).filter("earliest < first").select("digest", "earliest").distinct()
    earlier = lines.select(F.col("first").alias("earliest"), F.col("line").alias("earlier_line"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [within_one_word(a, b) for a, b in zip(batch["line"].to_pylist(), batch["earlier_line"].to_pylist(), strict=True)]
            yield batch.select(["digest"]).filter(pa.array(close, pa.bool_()))

    return (
        save(pairs, "line-pairs").join(lines.select("digest", "line"), "digest").join(earlier, "earliest")
        .select("digest", "line", "earlier_line").mapInArrow(verify, "digest long").distinct()
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus.

    Lines are ordered by doc_id and place. A line goes if an earlier one has the
    same words, or, from NEAR_WORDS words on, all but one. Words are those of
    `words.hash_words`; lines without words are compared by their signs. Returns
    one row per document: doc_id, n_lines and removed_lines (places from 0, in
    order). Blank lines always stay. Null texts have one empty line. Rows without doc_id get a
    negative id from their text, so they come first; rows that repeat a doc_id
    count as one document. Other columns are ignored; an empty table gives an
    empty result.
    """
    text = text_or_empty(F.col("text"))
    texts = docs.select(row_id(F.col("doc_id"), text).alias("id"), text.alias("text"))
    places = save(line_places(texts), "line-places")
    first = F.min(F.struct("id", "place", "halves"))
    firsts = places.filter("digest IS NOT NULL").groupBy("digest").agg(first.alias("f"), F.count("*").alias("n"))
    firsts = save(firsts.select("digest", F.struct("f.id", "f.place").alias("first"), "f.halves", "n"), "first-lines")
    near = save(earlier_neighbours(texts, firsts).withColumn("near", F.lit(True)), "near-lines")
    repeated = save(firsts.drop("halves").join(near, "digest", "left").filter("near OR n > 1").drop("n"), "repeated-lines")
    goes = F.coalesce(F.col("near"), F.struct("id", "place") > F.col("first"))
    gone = places.drop("halves").join(repeated, "digest").filter(goes).groupBy("id").agg(F.sort_array(F.collect_set("place")).alias("removed_lines"))
    counted = places.groupBy("id").agg((F.max("place") + 1).alias("n_lines"))
    return counted.join(gone, "id", "left").select(
        F.col("id").alias("doc_id"), "n_lines", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")
    )
