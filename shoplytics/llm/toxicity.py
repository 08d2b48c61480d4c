"""Toxicity scores that see through disguised words.

Toxic words are often written with look-alike signs, spaces or repeated letters
("1d10t", "i d i o t", "idiooot"). A noisy-channel decoder restores them: every
sign stands for one of a few letters, repeats may be dropped, a separator is
nothing or the border of two words, and Viterbi decoding picks the reading that
a character model of the corpus finds likeliest. Only known words and numbers
are taken as written. Restored words are then scored by a lexicon of words and word
beginnings learned from labelled documents, and a logistic model turns a
document's evidence into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shoplytics.llm.tables import save, text_or_empty

#: Letters that a sign may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = " .-_*·,'"
#: Cost of dropping a repeated letter, as a log probability.
REPEAT = -1.0
SIGNS = re.escape("".join(LOOKS_LIKE))
#: Amounts, dates and the like.
NUMBER = re.compile(r"[\d.,:;/%$€£+()_-]*")
#: At least four single characters with the same kind of gap.
SPACED = re.compile(rf"(?<!\S)(?:[\w{SIGNS}][ .*_-]){{3,}}[\w{SIGNS}](?![\w])")
#: Punctuation around words; an exclamation mark only ends them.
AROUND = ".,;:?\"'`()[]{}<>%&#*_-“”«»„"
#: How many words are known at most, and in how many labelled texts each occurs at least.
MOST_KNOWN, LEAST_KNOWN = 100_000, 3
BEGINNINGS = range(4, 9)
MOST_CACHED = 1_000_000


def symbols(text: str) -> np.ndarray:
    """Characters as 6-bit symbols: 0 outside words, 1 to 26 for a to z, the rest for other letters."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="u4").astype("i8")
    return np.where((code >= 97) & (code <= 122), code - 96, np.where(code >= 0xC0, 27 + code % 37, 0))


SYMBOL = {c: int(symbols(c)[0]) for c in " abcdefghijklmnopqrstuvwxyz"}


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a symbol after two others, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 18, dtype="i8")
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                s = symbols("  ".join(["", *batch["text"][i : i + 100].to_pylist(), ""]))
                total += np.bincount(s[:-2] << 12 | s[1:-1] << 6 | s[2:], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["symbols", "n"])

    found = docs.select(text_or_empty(F.col("text")).alias("text")).mapInArrow(count, "symbols long, n long")
    counts = np.full(1 << 18, 0.1)
    for row in found.groupBy("symbols").agg(F.sum("n").alias("n")).collect():  # 2^18 rows at most
        counts[row["symbols"]] += row["n"]
    counts = counts.reshape(64, 64, 64)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype("f4")


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a disguised word in lower case; words in it are parted by a space."""
    # The best path to each last two symbols: score, last letter, and the path before it.
    paths: dict[tuple[int, int], tuple[float, str, tuple | None]] = {(0, 0): (0.0, "", None)}
    for i, sign in enumerate(word):
        border = sign in SEPARATORS
        readings = " " if border else LOOKS_LIKE.get(sign, sign)
        ahead: dict[tuple[int, int], tuple[float, str, tuple | None]] = {}

        def offer(state: tuple[int, int], path: tuple[float, str, tuple | None]) -> None:
            if state not in ahead or ahead[state][0] < path[0]:
                ahead[state] = path

        for (a, b), path in paths.items():
            score, last, before = path
            if border:
                offer((a, b), path)
                if last in ("", " "):
                    continue
            elif i and sign == word[i - 1] and last and last in readings:
                offer((a, b), (score + REPEAT, last, before))
            for letter in readings:
                s = SYMBOL.get(letter)
                if s is None:
                    s = int(symbols(letter)[0])
                offer((b, s), (score + float(model[a, b, s]), letter, path))
        paths = ahead
    path = max(((path[0] + (float(model[a, b, 0]) if path[1] != " " else 0.0), path) for (a, b), path in paths.items()), key=lambda x: x[0])[1]
    letters = []
    while path is not None:
        letters.append(path[1])
        path = path[2]
    return "".join(reversed(letters)).strip()


def restored_words(token: str, model: np.ndarray, known: frozenset[str] = frozenset()) -> str:
    """A token in lower case without punctuation around it, and without its disguise unless it is a known word or a number."""
    word = token.lower().strip(AROUND).rstrip("!" + AROUND)
    if word in known or NUMBER.fullmatch(word):
        return word.strip("!$@+|")
    return restore(word, model)


def common_words(sample: DataFrame) -> frozenset[str]:
    """Words of letters only that occur in several texts of a bounded sample."""
    found = F.array_distinct(F.filter(F.split(F.lower("text"), r"[\s.,;:?!\"'()]+"), lambda w: w.rlike(r"^\p{L}+$")))
    counted = sample.select(F.explode(found).alias("word")).groupBy("word").count().filter(F.col("count") >= LEAST_KNOWN)
    return frozenset(r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(MOST_KNOWN).collect())


def tokens_of(text: str) -> list[str]:
    """Tokens between white space; a word written with gaps is one token."""
    tokens = text.split()
    if SPACED.search(text):
        tokens += [re.sub(r"[ .*_-]", "-", m[0]) for m in SPACED.finditer(text)]
    return tokens


def features(word: str) -> Iterable[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))] if word else []


class Evidence(dict):
    """How strongly each token suggests toxicity, worked out once per token."""

    def __init__(self, lexicon: dict[str, float], model: np.ndarray, known: frozenset[str]) -> None:
        self.lexicon, self.model, self.known = lexicon, model, known

    def __missing__(self, token: str) -> float:
        if len(self) >= MOST_CACHED:
            self.clear()
        found = max((self.lexicon.get(f, 0.0) for w in restored_words(token, self.model, self.known).split() for f in features(w)), default=0.0)
        self[token] = found
        return found

    def summary(self, text: str | None) -> tuple[float, float, float, float]:
        """Strongest evidence, summed evidence, and number of words with any, for a whole text."""
        found = list(map(self.__getitem__, tokens_of(text or "")))
        total = sum(found)
        hits = len(found) - found.count(0.0) if total else 0
        return 1.0, max(found, default=0.0), float(np.log1p(total)), hits / (len(found) + 10.0)


def learn_lexicon(sample: DataFrame, model: np.ndarray, known: frozenset[str], least_texts: int = 3, least_odds: float = 2.0) -> dict[str, float]:
    """Log odds of the features that occur far more often in toxic texts than in others.

    `sample` (text, toxic) is bounded, and so is the lexicon.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, restored = (Counter(), Counter()), lru_cache(MOST_CACHED)(lambda t: restored_words(t, model, known).split())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                words = {w for t in tokens_of(text.as_py()) for w in restored(t)}
                seen[toxic].update({f for w in words for f in features(w)})
        for toxic in (0, 1):
            rows = [list(seen[toxic]), [n if toxic else 0 for n in seen[toxic].values()], [0 if toxic else n for n in seen[toxic].values()]]
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.string()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.int64())], ["feature", "toxic", "clean"])

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    odds = F.log((F.col("toxic") + 0.5) / (size.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (size.get(0, 0) + 1))
    found = (
        sample.mapInArrow(count, "feature string, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= least_texts).select("feature", odds.alias("odds")).filter(F.col("odds") >= least_odds)
    )
    return {r["feature"]: r["odds"] for r in found.collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic model by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class Classifier:
    """Scores texts; `fit` learns it from labelled documents."""

    def __init__(self, model: np.ndarray, lexicon: dict[str, float], known: frozenset[str], weights: np.ndarray) -> None:
        self.model, self.lexicon, self.known, self.weights = model, lexicon, known, weights

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Classifier:
        """Learn from `labels` (doc_id, toxic) of documents in `docs`.

        The character model is counted over all documents. Lexicon and weights
        come from at most `most` labelled rows, drawn by a hash of doc_id, with
        copies of a text used once: three quarters for the lexicon, the rest for
        the weights. Rows without doc_id or label teach nothing. Without toxic
        examples every score is near 0.
        """
        model = character_model(docs)
        chosen = (
            labels.filter("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
            .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        )
        text = text_or_empty(F.col("text")).alias("text")
        sample = save(
            docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id")  # at most `most` rows of two numbers
            .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4))).dropDuplicates(["part", "text"]).drop("doc_id"),
            "labelled",
        )
        known = common_words(sample)
        lexicon = learn_lexicon(sample.filter("part > 0").select("text", "toxic"), model, known)

        def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            evidence = Evidence(lexicon, model, known)
            for batch in batches:
                rows = [evidence.summary(t.as_py()) for t in batch["text"]]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["toxic"]], ["x", "toxic"])

        rows = sample.filter("part = 0").select("text", "toxic").mapInArrow(summarise, "x array<double>, toxic int").collect()
        if not any(r["toxic"] for r in rows):
            return cls(model, lexicon, known, np.array([-5.0, 1.0, 0.0, 0.0]))
        return cls(model, lexicon, known, fit_logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])))

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that the text is toxic; null counts as empty."""
        model, lexicon, known, weights = self.model, self.lexicon, self.known, self.weights

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            evidence = Evidence(lexicon, model, known)
            for texts in batches:
                x = np.array([evidence.summary(t) for t in texts]).reshape(-1, len(weights))
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

        score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(score, DoubleType())(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


#: From this score on, a text counts as toxic.
TOXIC = 0.3


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a classifier that never saw the held-out labels.

    Returns one row per input row: doc_id, held_out, score and predicted (1 from
    a score of TOXIC on). Null texts are scored as empty ones, repeated rows
    alike; other columns are ignored; an empty table gives an empty result.
    """
    classifier = Classifier.fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), classifier.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def harmless_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that don't count as toxic, with all their columns."""
    classifier = Classifier.fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.filter(classifier.score(F.col("text")) < TOXIC)
