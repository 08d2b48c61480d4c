"""Removing passages that repeat across documents, byte for byte.

Every string of LENGTH bytes belongs to its anchor: the run of GRAM bytes in it
with the lowest hash. Equal strings have equal anchors, so strings only need to
be compared with others of the same anchor, and neighbouring strings with the
same anchor travel as one fragment. Anchors found in a single document are
dropped before any text is moved. So are those of exact copies of whole texts:
nothing of a copy stays, and what it shares with others, the first one shares too.

Within a task, the suffixes of all fragments are sorted the deep-shallow way:
multikey quicksort, eight bytes to a key, down to SHALLOW bytes, then a blind
trie for each group of suffixes that still agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm import words
from shoplytics.llm.tables import row_id, save, text_or_empty

LENGTH, GRAM, SHALLOW = 50, 16, 24
BACK = pow(words.BASE, -1, 1 << 64)
#: Fragments sorted together, if no anchor alone has more.
AT_ONCE = 50_000


def fragments(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first byte and last byte + 1 of each fragment of a text."""
    n = len(text)
    if n < LENGTH:
        return np.zeros(0, dtype="i8"), np.zeros(0, dtype="i8"), np.zeros(0, dtype="i8")
    sums = np.concatenate([np.zeros(1, dtype="u8"), np.cumsum((text.astype("u8") + 1) * words.powers(words.BASE, n)[:n], dtype="u8")])
    grams = words.mix((sums[GRAM:] - sums[:-GRAM]) * words.powers(BACK, n)[: n - GRAM + 1])
    # The position in the low half breaks ties by the leftmost.
    low = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype="u8")
    reach, width = 1, LENGTH - GRAM + 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: n - LENGTH + 1], low[width - reach :][: n - LENGTH + 1])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype("i8")
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    # 48 bits keep shuffled rows short; anchors that are equal by chance cost a comparison, no more.
    return (grams[anchor[first]] >> np.uint64(16)).view("i8"), first, np.append(first[1:], len(anchor)) + LENGTH - 1


def copied_texts(docs: DataFrame) -> DataFrame:
    """(id, end: length in bytes) of texts that a document with a smaller id has too."""
    texts = save(docs.select("id", "digest", F.octet_length("text").cast("long").alias("end")), "text-digests")
    firsts = texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = texts.join(save(firsts, "first-texts"), "digest").filter("id > first").select("id", "end")
    # An id with several texts is searched like any other.
    one_text = texts.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a = b")
    return save(copies.join(one_text, "id", "left_semi"), "copied-texts")


def anchors_of(docs: DataFrame) -> DataFrame:
    """(id, anchor) for each distinct anchor of each text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                found = [np.unique(fragments(np.frombuffer(t.as_py().encode(), dtype="u1"))[0]) for t in part["text"]]
                ids = np.repeat(part["id"].to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found))], ["id", "anchor"])

    return docs.select("id", "text").mapInArrow(emit, "id long, anchor long")


FRAGMENT = "anchor long, id long, start long, bytes binary"


def shared_fragments(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Fragments of texts whose anchor also occurs in another document, copies left out."""
    by_anchor = Window.partitionBy("anchor").orderBy("id")
    elsewhere = F.lag("id").over(by_anchor).isNotNull() | F.lead("id").over(by_anchor).isNotNull()
    shared = save(
        anchors_of(docs).withColumn("shared", elsewhere).filter("shared").groupBy("id").agg(F.collect_list("anchor").alias("anchors")),
        "shared-anchors",
    )
    # Copies are left out here, not from `docs`, as that would shuffle all texts once more.
    shared = shared.join(copies.select("id"), "id", "left_anti")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch["text"][row].as_py().encode()
                anchor, first, last = fragments(np.frombuffer(text, dtype="u1"))
                kept = np.flatnonzero(np.isin(anchor, batch["anchors"][row].values.to_numpy()))
                parts = [text[a:b] for a, b in zip(first[kept].tolist(), last[kept].tolist(), strict=True)]
                ids = np.full(len(kept), batch["id"][row].as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[kept]), pa.array(ids), pa.array(first[kept]), pa.array(parts, pa.binary())], ["anchor", "id", "start", "bytes"]
                )

    return docs.select("id", "text").join(shared, "id").mapInArrow(emit, FRAGMENT)


class BlindTrie:
    """Orders strings of equal length: inner nodes know only where their strings differ, leaves hold the strings."""

    def __init__(self) -> None:
        self.root: list | None = None

    def insert(self, text: bytes, item: int) -> None:
        if self.root is None:
            self.root = [len(text), text, [item]]
            return
        leaf = self.root
        while isinstance(leaf[1], dict):  # blindly down to some leaf
            leaf = leaf[1].get(text[leaf[0]]) or next(iter(leaf[1].values()))
        if leaf[1] == text:
            leaf[2].append(item)
            return
        differ = next(i for i, (a, b) in enumerate(zip(text, leaf[1], strict=True)) if a != b)
        other, node, above = leaf[1][differ], self.root, None
        while node[0] < differ:
            above, node = node, node[1][text[node[0]]]
        if node[0] == differ and isinstance(node[1], dict):
            node[1][text[differ]] = [len(text), text, [item]]
            return
        inner = [differ, {other: node, text[differ]: [len(text), text, [item]]}]
        if above is None:
            self.root = inner
        else:
            above[1][text[above[0]]] = inner

    def leaves(self) -> Iterator[list[int]]:
        """Items of each distinct string, in order of the strings."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node[1], dict):
                open_nodes += [node[1][c] for c in sorted(node[1], reverse=True)]
            else:
                yield node[2]


def equal_suffixes(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Suffixes (indexes into `at`) that agree in their first LENGTH bytes, in sorted order, if there are several."""
    padded = np.concatenate([data, np.zeros(8, dtype="u1")]).astype("u8")
    eight = np.zeros(len(data), dtype="u8")
    for i in range(8):
        eight = eight << np.uint64(8) | padded[i : i + len(data)]
    order, group = np.arange(len(at)), np.zeros(len(at), dtype="i8")
    for depth in range(0, SHALLOW, 8):
        key = eight[at[order] + depth]
        by_key = np.lexsort((key, group))
        order, group, key = order[by_key], group[by_key], key[by_key]
        begins = np.ones(len(order), dtype=bool)
        begins[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(begins)
        alone = begins & np.append(begins[1:], True)  # sorted already
        order, group = order[~alone], group[~alone]
    raw = data.tobytes()
    for members in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
        trie = BlindTrie()
        for i, start in zip(members.tolist(), at[members].tolist(), strict=True):
            trie.insert(raw[start + SHALLOW : start + LENGTH], i)
        yield from (np.array(same) for same in trie.leaves() if len(same) > 1)


def repeated_ranges(ids: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, start, end) of runs in which every string of LENGTH bytes also occurs under a smaller id."""
    distinct: dict[bytes, int] = {}
    which = np.array([distinct.setdefault(t, len(distinct)) for t in texts])
    lowest = np.full(len(distinct), np.iinfo("i8").max)
    np.minimum.at(lowest, which, ids)
    sizes = np.array([len(t) for t in distinct])
    strings = sizes - LENGTH + 1  # in each fragment
    begin = np.concatenate([[0], np.cumsum(strings)])
    inside = np.arange(begin[-1]) - np.repeat(begin[:-1], strings)
    at = np.repeat(np.concatenate([[0], np.cumsum(sizes)[:-1]]), strings) + inside
    first_id = np.repeat(lowest, strings)
    for same in equal_suffixes(np.frombuffer(b"".join(distinct), dtype="u1"), at):
        first_id[same] = first_id[same].min()
    # Back from distinct fragments to all of them.
    n = strings[which]
    row = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    gone = first_id[begin[which][row] + place] < ids[row]
    before = np.concatenate([[False], gone[:-1]]) & (place > 0)
    after = np.concatenate([gone[1:], [False]]) & (place < n[row] - 1)
    first, last = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after)
    return ids[row[first]], starts[row[first]] + place[first], starts[row[last]] + place[last] + LENGTH


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(id, start, end) of passages to remove from texts (id, digest, text), in bytes; they may overlap."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results(rows: pa.Table) -> pa.RecordBatch:
            found = repeated_ranges(rows["id"].to_numpy(), rows["start"].to_numpy(), rows["bytes"].to_pylist())
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "start", "end"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= AT_ONCE:
                rows = pa.Table.from_batches(held)
                anchor = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if whole:
                    yield results(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if sum(map(len, held)):
            yield results(pa.Table.from_batches(held))

    copies = copied_texts(docs)
    fragment_rows = shared_fragments(docs, copies).repartition("anchor").sortWithinPartitions("anchor")
    whole_texts = copies.filter(F.col("end") >= LENGTH).select("id", F.lit(0).cast("long").alias("start"), "end")
    return fragment_rows.mapInArrow(sort, "id long, start long, end long").unionByName(whole_texts)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages that a document with a smaller doc_id has too.

    A byte goes if it lies in a string of LENGTH bytes (UTF-8) that also starts in
    a document with a smaller doc_id; repeats within a document stay, and what
    has gone from the other document still counts. Returns one row per input
    row: doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and kept
    (the remaining bytes). Null texts count as empty. Rows without doc_id get a
    negative id from their text, so they come first; rows that repeat a doc_id
    count as one document, each losing what either repeats. Other columns are
    ignored; an empty table gives an empty result.
    """
    text = text_or_empty(F.col("text"))
    texts = docs.select("doc_id", row_id(F.col("doc_id"), text).alias("id"), F.md5(text.cast("binary")).alias("digest"), text.alias("text"))
    spans = save(
        repeated_passages(texts.drop("doc_id")).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")),
        "repeated-passages",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                data, kept, end, runs = text.encode(), [], 0, 0
                for span in spans or []:
                    if span["start"] > end or not runs:
                        kept.append(data[end : span["start"]])
                        runs += 1
                    end = max(end, span["end"])
                kept = b"".join([*kept, data[end:]])
                out.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in KEPT.split(", ")])

    return texts.join(spans, "id", "left").select(F.col("doc_id").cast("long"), "text", "spans").mapInArrow(cut, KEPT)
