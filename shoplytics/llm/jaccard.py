"""Linking documents whose word shingles overlap, exactly and without comparing all pairs.

1. Each set is cut into a few more parts than there can be shingles that only one of
   two linked sets has, so linked sets have whole parts in common. A part of several
   shingles is seldom the same by chance, so texts that merely share a phrase don't
   meet. Parts are put in one order for all documents: rare ones first, by a table of
   document frequencies of fixed size. The first few in that order are a set's keys.
   Linked sets always share one, and large ones several, so sets with fewer shared
   keys are left out. Only sets that share a key are compared.
2. Sets that share a key get a bitmap of their hashed shingles. Bits that only one of
   two sets has are shingles that the other lacks, which bounds their overlap from
   above and spares most exact comparisons.
3. Sets that share a key are first compared with one of them, a leader, and then
   with their likeliest partner in one of their large groups. This joins most copies
   without going through all pairs. Rounds go on while they link many.
4. Sets that share a key and aren't in one component yet meet in tiles of
   neighbouring size bands. Pairs that the bitmaps let pass are compared by exact
   intersection of their sorted shingles. No pair that could be linked is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm import words
from shoplytics.llm.components import connected_components
from shoplytics.llm.groups import bit_map, cut_groups, in_map
from shoplytics.llm.tables import row_id, save, save_last, text_or_empty

SHINGLE = 4
#: Below this percentage, linked sets may have no part in common, and each shingle is a part of its own.
LEAST_FOR_PARTS = 70
#: Slots of the table of document frequencies: 2^16.
SLOT_BITS = 16
#: In groups of more sets, most are joined by their likeliest partners before all pairs are looked at.
LARGE = 64
#: Sets of a group whose bitmaps are compared at once, on average. Each set is copied once for each
#: such part of its group; bitmaps are short, so parts can be large and copies few.
PART = 2048
#: Leaders are taken as long as a round links this share of the sets that share a key.
WORTH_A_ROUND = 0.01
SET = "struct<node:long,id:long>"
#: Two sets and the component with which their pair is compared.
PAIR = f"set {SET}, leader {SET}, home long"
#: Pairs compared at once, on average.
BATCH = 4096


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, hashed."""
    for _, data, ends in words.blocks(texts):
        hashes, at = words.hash_words(data, ends, words.SPACED_WORD_BYTE)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield np.unique(words.shingles(hashes[a:b], SHINGLE))


def node_of(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(words.mix(words.mix(shingles ^ np.uint64(words.BASE)).sum(dtype="u8", keepdims=True) + np.uint64(len(shingles))).view("i8")[0])


def most_apart(n: int, percent: int) -> int:
    """The most shingles that only one of two linked sets has, if one of them has `n`."""
    return (n + 100 * n // percent) * (100 - percent) // (100 + percent)


def spare(n: int, percent: int) -> int:
    """Keys of a set of `n` shingles beyond those that it needs to share one with each linked set; it shares as many more."""
    return most_apart(n, percent) // 8 if percent >= LEAST_FOR_PARTS else 0


def part_bits(n: int, percent: int) -> int:
    """Sets whose larger partner has `n` shingles are cut into two to the power of this many parts."""
    return (3 * most_apart(n, percent) // 2 + 3).bit_length()


def set_parts(shingles: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Hashes of a set's parts, and how many of them a linked set may lack, for each number of parts that a linked set may have."""
    n = len(shingles)
    if percent < LEAST_FOR_PARTS:
        yield shingles, n + percent * n // -100
        return
    mixed, apart = words.mix(shingles), most_apart(n, percent)
    for bits in range(part_bits(n, percent), part_bits(100 * n // percent, percent) + 1):
        part = shingles >> np.uint64(64 - bits)
        begins = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1])
        parts = words.mix(np.add.reduceat(mixed, begins) + np.uint64(bits))
        # Sets with too few parts that aren't empty, which are very rare, all meet.
        yield parts if len(parts) > apart + spare(n, percent) else np.append(parts, np.uint64(bits)), apart


def slots(parts: np.ndarray) -> np.ndarray:
    return (parts >> np.uint64(64 - SLOT_BITS)).astype("i8")


def document_frequencies(texts: DataFrame, percent: int) -> np.ndarray:
    """In how many documents the parts of each slot occur."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype="i8")
        for batch in batches:
            found = [slots(parts) for s in shingle_sets(batch["text"]) if len(s) for parts, _ in set_parts(s, percent)]
            if found:
                total += np.bincount(np.concatenate(found), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    frequency = np.zeros(1 << SLOT_BITS, dtype="i8")
    for row in texts.select("text").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():  # one row per slot
        frequency[row["slot"]] = row["n"]
    return frequency


def set_keys(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest parts of a set, and how many of these it shares at least with any set that is linked by `percent`."""
    n, keys, least = len(shingles), [], 1 + spare(percent * len(shingles) // 100, percent)
    for parts, lacking in set_parts(shingles, percent):
        wanted = lacking + 1 + spare(n, percent)
        keys.append(parts[np.argsort(frequency[slots(parts)], kind="stable")[:wanted]])
        if len(parts) <= wanted:
            least = 1
    return np.concatenate(keys), least


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each hashed shingle, in a map of 4 to 8 bits a shingle."""
    bits = np.zeros(max(64, 4 << len(shingles).bit_length()), dtype="u1")
    bits[(words.mix(shingles) & np.uint64(len(bits) - 1)).astype("i8")] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def folded(maps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, all folded to the shortest one's size."""
    width = min(map(len, maps))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(m, dtype="u8").reshape(-1, width // 8), axis=0) for m in maps])


def most_percent(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """The most, in percent of their union, that sets can have in common, going by their sizes and the bits that only one of them has."""
    most = np.minimum(a_size - np.bitwise_count(a & ~b).sum(axis=-1, dtype="i8"), b_size - np.bitwise_count(b & ~a).sum(axis=-1, dtype="i8"))
    return 100 * most // (a_size + b_size - most)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def sketched(texts: DataFrame, frequency: np.ndarray, percent: int) -> DataFrame:
    """(doc_id, id, node, size, least, keys) for each document; node is null and keys are empty without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"]):
                keys, least = set_keys(s, frequency, percent) if len(s) else (s, 0)
                rows.append((node_of(s) if len(s) else None, len(s), least, keys.view("i8")))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["id"], *columns], ["doc_id", "id", "node", "size", "least", "keys"])

    return texts.mapInArrow(sketch, "doc_id long, id long, node long, size long, least long, keys array<long>")


def sharing_sets(sketches: DataFrame) -> DataFrame:
    """(key, set, size) of distinct sets that share a key with a different one, once for each combination of sets."""
    keys = sketches.select("node", F.explode("keys").alias("id"))
    shared = save(keys.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b").select("id"), "shared-keys")
    wanted = bit_map(shared)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, key = pc.list_parent_indices(batch["keys"]), batch["keys"].flatten()
            kept = in_map(key.to_numpy(), wanted)
            shared_by = np.bincount(row.to_numpy()[kept], minlength=len(batch))
            kept = pa.array(kept & (shared_by >= batch["least"].to_numpy())[row.to_numpy()])
            columns = batch.select(["node", "id", "size", "least"]).take(row.filter(kept)).columns
            yield pa.RecordBatch.from_arrays([key.filter(kept), *columns], ["key", "node", "id", "size", "least"])

    found = sketches.select("node", "id", "size", "least", "keys").mapInArrow(pick, "key long, node long, id long, size long, least long")
    # Copies of a set are folded here, before the shuffle; the first stands for all.
    found = found.groupBy("key", "node").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("least").alias("least"))
    found = save(found.join(shared.withColumnRenamed("id", "key"), "key", "left_semi"), "found-keys")
    enough = found.groupBy("node").agg(F.count("*").alias("n"), F.first("least").alias("least")).filter("n >= least")
    found = save(found.join(enough, "node", "left_semi").select("key", F.struct("node", "id").alias("set"), "size"), "sharing-sets")
    same = found.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("a"), F.bit_xor(F.xxhash64("set", F.lit(1))).alias("b"))
    once = same.groupBy("n", "a", "b").agg(F.min("key").alias("key")).select("key")
    return found.join(once, "key", "left_semi")


def packed_sets(texts: DataFrame, sets: DataFrame, pack: Callable[[np.ndarray], bytes]) -> DataFrame:
    """(set, packed) of the documents that stand for `sets`; a few others may be among them."""
    wanted = bit_map(sets.select("set.id"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_map(batch["id"].to_numpy(), wanted)))
            rows = [(node_of(s), pack(s)) if len(s) else (None, b"") for s in shingle_sets(batch["text"])]
            node, packed = pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([node, batch["id"]], ["node", "id"]), packed], ["set", "packed"])

    return texts.select("id", "text").mapInArrow(collect, f"set {SET}, packed binary")


def likely_pairs(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (set, size, leader, led: the leader's size, home) that may be linked, going by their bitmaps."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [folded([a, b]) for a, b in zip(batch["bitmap"].to_pylist(), batch["leader_bitmap"].to_pylist(), strict=True)]
            sizes = zip(batch["size"].to_pylist(), batch["led"].to_pylist(), strict=True)
            kept = [bool(most_percent(m[0], m[1], a, b) >= percent) for m, (a, b) in zip(maps, sizes, strict=True)]
            yield batch.select(["set", "leader", "home"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(bitmaps, "set").join(bitmaps.toDF("leader", "leader_bitmap"), "leader")
    return both.select("set", "size", "bitmap", "leader", "led", "leader_bitmap", "home").mapInArrow(screen, PAIR)


def true_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b: nodes) among `pairs` (set, leader, home), by exact intersection.

    A set may be in thousands of pairs. Those with the same home have many sets in
    common, so they are compared in batches, and each set travels once a batch.
    """
    batches = pairs.groupBy("home").agg(F.ceil(F.count("*") / BATCH).cast("int").alias("batches"))
    dealt = save(pairs.join(batches, "home").withColumn("batch", F.pmod(F.xxhash64("leader"), F.col("batches"))).drop("batches"), "dealt-pairs")
    sets = save(dealt.select("home", "batch", F.explode(F.array("set", "leader")).alias("set")).distinct(), "dealt-sets")
    rows = sets.join(packed_sets(texts, sets, np.ndarray.tobytes), "set").select("home", "batch", F.col("set.node").alias("node"), "packed")

    def compare(wanted: pa.Table, rows: pa.Table) -> pa.Table:
        packed = {node: np.frombuffer(p, dtype="u8") for node, p in zip(rows["node"].to_pylist(), rows["packed"].to_pylist(), strict=True)}
        a, b = (wanted[c].combine_chunks().field("node") for c in ("set", "leader"))
        kept = [linked(packed[i], packed[j], percent) for i, j in zip(a.to_pylist(), b.to_pylist(), strict=True)]
        return pa.table({"a": a, "b": b}).filter(pa.array(kept, pa.bool_()))

    return dealt.groupBy("home", "batch").cogroup(rows.groupBy("home", "batch")).applyInArrow(compare, "a long, b long")


def leader_pairs(grouped: DataFrame, bitmaps: DataFrame, percent: int, turn: int) -> DataFrame:
    """Likely pairs (set, leader) of each set and one other that shares its key but not its component; another one each turn."""
    first = F.min(F.struct(F.xxhash64("set", F.lit(turn)), "set", "size", "component")).alias("first")
    leaders = grouped.groupBy("key").agg(first, F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    leaders = save(leaders.select("key", F.col("first.set").alias("leader"), F.col("first.size").alias("led"), F.col("first.component").alias("led_component")), "leaders")
    near = f"component != led_component AND 100 * least(size, led) >= {percent} * greatest(size, led)"
    pairs = save(grouped.join(leaders, "key").filter(near).select("set", "size", "leader", "led", F.col("leader.node").alias("home")).distinct(), "pairs")
    return likely_pairs(pairs, bitmaps, percent)


def tile_pairs(grouped: DataFrame, bitmaps: DataFrame, percent: int, nearest: bool, turn: int) -> DataFrame:
    """Likely pairs (set, leader) of sets that share a key but not their component (grouped: key, set, size, component).

    With `nearest`, each set only gets its likeliest partner in one of its large
    groups, another one each turn. Similar sets mostly go to the same group. This is
    enough to join most of them and doesn't grow with the square of a group's size.
    """
    member = F.struct("component", "set", "size")
    sizes = grouped.groupBy("key").agg(F.count("*").alias("n"), F.min(member).alias("a"), F.max(member).alias("b")).filter("a.component < b.component")
    sizes = save(sizes.filter(F.col("n") > (LARGE if nearest else 1)), "open-groups")
    # Two sets are a pair; they need no tile.
    couples = sizes.filter(f"n = 2 AND 100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)").select(
        F.col("a.set").alias("set"), F.col("a.size").alias("size"), F.col("b.set").alias("leader"), F.col("b.size").alias("led"), F.col("a.component").alias("home")
    )
    couples = likely_pairs(couples.distinct(), bitmaps, percent)
    sizes = sizes.filter("n > 2").select("key", "n")
    # Groups too large for one tile are cut into size bands: linked sets lie in the same or in neighbouring ones. The margin is for rounding.
    band = F.floor(F.log(F.col("size").cast("double")) / (math.log(100 / percent) * (1 + 1e-9)))
    members = grouped.join(sizes, "key")
    if nearest:
        one = F.min(F.struct(F.xxhash64("key", F.lit(turn)), "key", "size", "component", "n")).alias("one")
        members = members.groupBy("set").agg(one).select("set", "one.key", "one.size", "one.component", "one.n")
    banded = (
        members.withColumn("node", F.col("set.node"))
        .withColumn("above", F.explode(F.when(F.col("n") > PART, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
        .withColumn("band", F.when(F.col("n") > PART, band - F.col("above").cast("int")).otherwise(0))
    )
    tiles = cut_groups(banded, ["key", "band"], PART).select("key", "band", "low", "high", (F.col("part") == F.col("low")).alias("first"), "set", "size", "component", "above")

    def screen(table: pa.Table) -> pa.Table:
        maps, size, component, above, first = folded(table["bitmap"].to_pylist()), *(table[c].to_numpy() for c in ("size", "component", "above", "first"))
        found = []
        for i in range(len(size)):
            allowed = (component != component[i]) & ~(above & above[i])  # those above meet in their own band
            if not first.all():
                allowed &= first != first[i]
            if not nearest:
                allowed[:i] = False
            others = np.flatnonzero(allowed)
            alike = most_percent(maps[i], maps[others], size[i], size[others])
            if nearest and len(others):
                others, alike = others[[alike.argmax()]], alike.max(keepdims=True)
            found += [(i, j) for j in others[alike >= percent].tolist()]
        # The larger component of a pair is its home, and the leader lies in it.
        names, which, members = np.unique(component, return_inverse=True, return_counts=True)
        pairs = np.array([(i, j) if (members[which[i]], names[which[i]]) < (members[which[j]], names[which[j]]) else (j, i) for i, j in found], dtype="i8").reshape(-1, 2)
        return pa.table({"set": table["set"].take(pa.array(pairs[:, 0])), "leader": table["set"].take(pa.array(pairs[:, 1])), "home": component[pairs[:, 1]]})

    found = save(tiles, "tiles").join(bitmaps, "set").groupBy("key", "band", "low", "high").applyInArrow(screen, PAIR)
    return found.unionByName(couples).distinct()


def linked_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The component of linked documents that each document belongs to.

    Two documents are linked if their distinct shingles of SHINGLE words (ASCII
    case ignored, parted by white space) have at least `percent` of their union
    in common. A shorter text is one shingle; one without words, or null, is linked
    with nothing. Returns one row per input row: doc_id, n_shingles and
    component_id, the smallest doc_id that can be reached by links. Rows without
    doc_id get a negative id from their text; rows that repeat a doc_id are judged
    by their own texts. Other columns are ignored; an empty table gives an empty
    result. Sets and shingles are told apart by 64-bit hashes.
    """
    text = text_or_empty(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long"), row_id(F.col("doc_id"), text).alias("id"), text.alias("text"))
    sketches = save(sketched(texts, document_frequencies(texts, percent), percent), "sketches")
    members = save_last(partial(sharing_sets, sketches), "members")
    sets = save(members.select("set").distinct(), "sets")
    bitmaps = save(packed_sets(texts, sets, bitmap).withColumnRenamed("packed", "bitmap").join(sets, "set", "left_semi").dropDuplicates(["set"]), "bitmaps")

    def new_links(grouped: DataFrame, step: str, turn: int) -> DataFrame:
        likely = leader_pairs(grouped, bitmaps, percent, turn) if step == "leaders" else tile_pairs(grouped, bitmaps, percent, step == "nearest", turn)
        return true_links(save(likely, "likely-pairs"), texts, percent)

    n_sets, components, grouped = bitmaps.count(), None, members.withColumn("component", F.col("set.node"))
    for step in ("leaders", "nearest", "all"):
        for turn in count():
            found = save_last(partial(new_links, grouped, step, turn), "links")
            # What is linked already is one link a set.
            links = found if components is None else found.unionByName(components.toDF("a", "b"))
            components = save_last(partial(connected_components, links), "components").toDF("node", "component")
            if step == "all":
                break
            grouped = save(members.withColumn("node", F.col("set.node")).join(components, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node"), "grouped")
            if found.count() <= WORTH_A_ROUND * n_sets:
                break

    named = sketches.filter("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("first_id")).join(components, "node", "left")
    named = save(named.withColumn("component", F.coalesce("component", "node")), "named")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = save(named.join(lowest, "component").select("node", "component_id"), "named-sets")
    return sketches.join(named, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
