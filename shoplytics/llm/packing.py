"""Packing tokenised documents into training sequences of a fixed capacity.

Harmonic packing: a piece of at most capacity/k tokens belongs to class k, and
each sequence of class k holds k pieces. The sequence that a piece falls into
then follows from its rank in its class alone, so workers fill sequences
independently of each other; ranks come from counts per slice of a class.

Documents may be cut, so most pieces get the exact length of a class: whole
sequences first, then halves, quarters and so on. Only the last piece of a
document has an odd length, and its class wastes less than one piece in k. The
incomplete last sequence of each class is packed again by first fit.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import save, text_or_empty

#: The last piece of a document is shorter than this.
LAST_PIECE = 128
#: Slices of each class; bounds the pieces ranked in one task.
SLICES = 1024
#: The id that ends each document.
END = 1

#: The tokenizer's own split of a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A coarser split at the same borders: words with the space before them, and white space.
#: To the tokenizer, the control characters 1C to 1F are no white space.
CHUNK = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")


class Encoder(dict):
    """Ids (little-endian unsigned 32-bit) of a byte-level BPE tokenizer file, remembered by chunk of text."""

    #: Workers live on after a task, and so does what they remember.
    MOST_CHUNKS = 200_000

    def __init__(self, spec: str) -> None:
        import tiktoken

        tokenizer = json.loads(spec)
        # In these files printable bytes stand for themselves, the others for U+0100 onwards.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in tokenizer["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        for text in self.special:
            ranks.pop(text.encode(), None)
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.MOST_CHUNKS:
            self.clear()
        ids = self[chunk] = np.array(self.bpe.encode_ordinary(chunk), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))


_encoders: dict[int, Encoder] = {}


def encoder(spec: str) -> Encoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    key = zlib.crc32(spec.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(spec)
    return _encoders[key]


def cut(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, halves, quarters..., and a last one of odd length."""
    pieces = [capacity] * (n_tokens // capacity)
    rest, size = n_tokens % capacity, capacity // 2
    while rest >= LAST_PIECE and size:
        if size <= rest:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces_of(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenise every document and cut it; one row per piece, without the ids themselves."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    end = np.array([END], dtype="<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec).encode
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end
                start = 0
                for n in cut(len(ids) // 4, capacity):
                    out.append((doc_id, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]), len(ids) // 4))
                    start += n
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text")).mapInArrow(tokenise, PIECES)


def first_fit(capacity: int, pieces: pd.DataFrame) -> pd.DataFrame:
    """Sequence and offset of each piece, longest first; for the few pieces that classes leave over."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
    filled = np.zeros(len(pieces), dtype="int64")
    sequence, offset = [], []
    for n in pieces["length"]:
        at = int(np.argmax(filled + n <= capacity))
        sequence.append(at)
        offset.append(filled[at])
        filled[at] += n
    return pieces.assign(sequence=np.array(sequence, dtype="int64"), offset=np.array(offset, dtype="int64"))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of `capacity` tokens (a power of two).

    Returns one row per piece: doc_id, start (tokens of its document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (where it lies in its sequence, without gaps). Each
    document ends with the id END, so a null or empty text has one token. Rows
    that repeat a doc_id are packed as separate documents; other columns are
    ignored; an empty table gives an empty result.
    """
    pieces = save(
        pieces_of(docs, tokenizer_path, capacity)
        .withColumn("per_sequence", F.floor(F.lit(capacity) / F.col("length")))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SLICES))),
        "pieces",
    )
    slices = pieces.groupBy("per_sequence", "slice").agg(F.count("*").alias("rows"))
    of_class = Window.partitionBy("per_sequence")
    earlier = of_class.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        "per_sequence", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(of_class).alias("in_class"),
    )
    place = F.row_number().over(Window.partitionBy("per_sequence", "slice").orderBy("doc_id", "start"))
    ranked = save(
        pieces.withColumn("place", place)
        .join(starts, ["per_sequence", "slice"])
        .withColumn("rank", F.col("before") + F.col("place") - 1)
        .withColumn("sequence", F.floor(F.col("rank") / F.col("per_sequence")))
        .withColumn("complete", (F.col("sequence") + 1) * F.col("per_sequence") <= F.col("in_class")),
        "ranked-pieces",
    )
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def numbered(per_sequence: Column) -> Column:
        return (F.col("sequence") * (2 * capacity) + per_sequence).alias("sequence_id")

    in_sequence = Window.partitionBy("per_sequence", "sequence").orderBy("rank")
    full = ranked.filter("complete").select(
        *columns, numbered(F.col("per_sequence")), (F.sum("length").over(in_sequence) - F.col("length")).alias("offset")
    )
    # Fewer than per_sequence pieces a class, however large the corpus.
    left_over = ranked.filter("not complete").select(*columns)
    packed = left_over.groupBy(F.lit("left over")).applyInPandas(
        lambda pdf: first_fit(capacity, pdf), f"{PIECES}, sequence long, offset long"
    )
    return full.unionByName(packed.select(*columns, numbered(F.lit(0)), "offset"))
