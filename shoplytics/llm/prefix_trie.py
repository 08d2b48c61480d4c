"""The trie of shared conversation beginnings, for reusing work on common prefixes.

Conversations that begin with the same turns share the path of those turns. The
trie says how many follow each path, where they part, and how many words need
processing only once.

Conversations are sorted by their turns' digests and dealt out by range. Each
shard numbers its turns through a dictionary, inserts the middle conversation
first, then the middles of both halves and so on, which balances a ternary search
tree, and sums up subtrees in one pass over its nodes, deepest first. Only nodes
on the paths of a shard's first and last conversation can go on in a
neighbouring shard; these few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.mixing import word_count
from shoplytics.llm.tables import save, text_or_empty

DIGEST = 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: A node that may go on in other shards. `ends` lists the conversations that end there, from `first_end` on.
SHARED = f"{NODE}, node string, parent string, words long, first_end long, ends string"


class TernaryTree:
    """Paths of turn numbers in a ternary search tree. Node 0 is the root, and nodes come after their parents."""

    def __init__(self) -> None:
        self.turn, self.parent = [-1], [-1]
        self.lower, self.higher, self.onward = [0], [0], [0]

    def insert(self, path: list[int]) -> list[int]:
        """The nodes along a path, added where they are missing."""
        nodes = [0]
        for turn in path:
            links, last = self.onward, nodes[-1]
            while links[last] and self.turn[links[last]] != turn:
                last = links[last]
                links = self.lower if turn < self.turn[last] else self.higher
            if not links[last]:
                links[last] = len(self.turn)
                for column, value in ((self.turn, turn), (self.parent, nodes[-1]), (self.lower, 0), (self.higher, 0), (self.onward, 0)):
                    column.append(value)
            nodes.append(links[last])
        return nodes


def middles_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(rows: pa.Table) -> pa.Table:
    """Nodes of the trie of conversations (conv_id, path: digests, words) sorted by path and conv_id."""
    ids, paths = rows["conv_id"].to_numpy(), rows["path"].to_pylist()
    ends = np.cumsum([0, *(len(p) // DIGEST for p in paths)])
    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), int(ends[-1]), [None, pa.py_buffer(b"".join(paths))]).dictionary_encode()
    order = np.argsort(np.array(digests.dictionary.cast(pa.binary()).to_pylist() or [b""], dtype=object), kind="stable")
    turns = np.argsort(order)[digests.indices.to_numpy()]
    words = rows["words"].combine_chunks().flatten().to_numpy()

    first = [i for i, p in enumerate(paths) if not i or p != paths[i - 1]]
    last = [*first[1:], len(paths)]
    tree, members, lowest, own_words, ended = TernaryTree(), [0], [int(ids.min())], [0], {}
    for k in middles_first(len(first)):
        a, b = first[k], last[k]
        nodes = tree.insert(turns[ends[a] : ends[a + 1]].tolist())
        new = len(tree.turn) - len(members)
        members += [0] * new
        lowest += [int(ids[a])] * new
        own_words += words[ends[a + 1] - new : ends[a + 1]].tolist()
        for node in nodes:
            members[node] += b - a
            lowest[node] = min(lowest[node], int(ids[a]))
        ended[nodes[-1]] = (a, b)

    # Names of the nodes that may go on in other shards.
    names = {}
    for row in (0, len(paths) - 1):
        name = hashlib.sha256()
        for depth, node in enumerate(tree.insert(turns[ends[row] : ends[row + 1]].tolist())):
            name.update(paths[row][DIGEST * (depth - 1) : DIGEST * depth] if depth else b"")
            names[node] = name.hexdigest()

    n, parent = len(members), tree.parent
    children, leaves, saved, depth = [0] * n, [0] * n, [0] * n, [0] * n
    for node in range(1, n):
        depth[node] = depth[parent[node]] + 1
    for node in range(n - 1, -1, -1):
        if node not in names:
            saved[node] += (members[node] - 1) * own_words[node]
            leaves[node] = leaves[node] or 1
            children[parent[node]] += 1
            leaves[parent[node]] += leaves[node]
            saved[parent[node]] += saved[node]
    nothing = hashlib.sha256(b"").hexdigest()
    out = []
    for node in range(n):
        name, above, (a, b) = names.get(node), parent[node], ended.get(node, (0, 0))
        out.append({
            "conv_id": lowest[node], "depth": depth[node], "parent_conv_id": None if above < 0 or above in names else lowest[above],
            "n_convs": members[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
            "ends_sha256": None if name else hashlib.sha256(joined(ids[a:b]).encode()).hexdigest() if b else nothing,
            "node": name, "parent": names.get(above), "words": own_words[node],
            "first_end": int(ids[a]) if name and b else None, "ends": joined(ids[a:b]) if name and b else None,
        })
    return pa.Table.from_pylist(out, SHARED_SCHEMA)


def schema_of(columns: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in columns.split(", "))])


SHARED_SCHEMA = schema_of(SHARED)


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if len(b)]
    if held:
        yield from shard_nodes(pa.Table.from_batches(held)).to_batches(max_chunksize=10_000)


def merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from what several shards know of it; rows come deepest first, a node's together and in order of `first_end`."""
    below: dict[str, list[int]] = {}
    out, node, text = [], None, hashlib.sha256()

    def finish() -> None:
        children, leaves, saved = below.pop(node["node"], (0, 0, 0))
        node["n_children"] += children
        node["n_leaves"] = node["n_leaves"] + leaves or 1
        node["saved_tokens"] += saved + (node["n_convs"] - 1) * node["words"]
        node["ends_sha256"] = text.hexdigest()
        above = below.setdefault(node["parent"], [0, 0, 0])
        for i, more in enumerate((1, node["n_leaves"], node["saved_tokens"])):
            above[i] += more
        out.append(node)

    for batch in batches:
        for row in batch.to_pylist():
            ends = row.pop("ends")
            if node and node["node"] == row["node"]:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[total] += row[total]
            else:
                if node:
                    finish()
                node, text, begun = row, hashlib.sha256(), False
            if ends:
                text.update(("," if begun else "").encode() + ends.encode())
                begun = True
    if node:
        finish()
    yield from pa.Table.from_pylist([{**n, "ends": None} for n in out], SHARED_SCHEMA).to_batches()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first, and equal if role and text are; null
    counts as empty there. Conversations without turns can be given by their
    conv_id in `conversations`. Returns one row per node: conv_id (the smallest
    of those that begin so), depth (turns; the root has 0), parent_conv_id,
    n_convs, n_children, n_leaves (ends of the subtree that nothing goes on
    from), saved_tokens (words of the subtree that repeat another
    conversation's) and ends_sha256 (of the ids of conversations that end there, in order,
    parted by commas). Repeated rows are turns of their own. Rows without conv_id
    belong to no conversation and are ignored, as are other columns; without any
    conversation there is no node. A conversation travels as one row of about 20
    bytes a turn, whatever the length of its texts.
    """
    role, text = text_or_empty(F.col("role")), text_or_empty(F.col("text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), word_count(text).alias("words")).alias("turn"))
    if conversations is not None:  # null turns aren't collected
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    told = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = told.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    sorted_rows = save(rows, "conversations").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = save(sorted_rows.mapInArrow(build_shards, SHARED), "trie-nodes")

    shared = nodes.filter("node IS NOT NULL").repartition(1)  # two paths per shard
    merged = save(shared.sortWithinPartitions(F.desc("depth"), "node", F.asc_nulls_first("first_end")).mapInArrow(merge_shared, SHARED), "shared-nodes")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return nodes.filter("node IS NULL").unionByName(merged).join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "of_parent")
    ).select(columns)
