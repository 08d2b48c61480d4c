"""Finding leaked credentials without drowning in look-alikes.

Every long string is a candidate, and so is any string, however short, that is
assigned to a credential, stands for the password in an address, or follows a word
for credentials by three words or less. One token can hold several. A random forest
tells keys and passwords from checksums, identifiers, addresses and prose. It sees
the candidate's length and make-up, how usual its pairs of characters are in
dictionary words, how much of it is such words, the path it was found under and the
words around it. It is
trained on findings that people have labelled. Only built-in expressions are
used to find and describe candidates.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import text_or_empty

SHORTEST = 16
#: A run of value characters, after what parts it from the run before.
RUN = r"[^A-Za-z0-9+/_\-]*[A-Za-z0-9+/_\-]+(?:=*(?![A-Za-z0-9+/_\-]))?"
VALUE = r"([A-Za-z0-9+/_\-]+=*)$"
#: Runs of the same token that count as the text before a value.
RUNS_BEFORE = 6
CREDENTIAL = r"(?i)pass|pwd|token|secret|api|auth|bearer|credential|private|key"
ASSIGNED = rf"{CREDENTIAL.replace('(?i)', '(?i)(?:')})[\w\-]*[\"']?\s*[=:]+[\s\"']*$"
#: A word for credentials among whole words.
NEAR = r"(?i)(?:^|[^a-z])(?:pass(?:w|phrase|code|\b)|pwd|token|secret|api\b|api[_-]|auth(?!or)|bearer|credential|private|key(?!bo|no))"
#: Words after it that count as near.
REACH = 3
ADDRESS_USER = r"://[^\s/@:]*:$"
IDENTIFIER = r"(?i)commit|hash|sha|md5|checksum|digest|uuid|guid|\bid\b|order|build|etag|version|revision"
SAMPLE_PATH = r"(?i)test|example|sample|fixture|mock|doc"
#: Words in the dictionary: the most frequent of the corpus.
DICTIONARY = 1000
#: Kinds of characters in pairs: a to z, and any other.
KINDS = 27


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, place, value, before, after, path): strings that may be secrets, with the text around them.

    `place` counts words from 0. `path` names the column that says where a
    document lies; null counts as empty.
    """
    words = F.split(text_or_empty(F.col("text")), r"\s+")
    around = lambda w, i, k: F.coalesce(F.get(w, i + k), F.lit(""))

    def found(w: Column) -> Column:
        assigned = lambda x: F.contains(x, F.lit("=")) | F.contains(x, F.lit(":"))
        worth = lambda x, i: (F.length(x) >= SHORTEST) | assigned(x) | assigned(around(w, i, -1)) | assigned(around(w, i, -2))
        places = F.filter(F.transform(w, lambda x, i: F.when(worth(x, i), i)), lambda i: i.isNotNull())
        named = F.filter(F.transform(w, lambda x, i: F.when(x.rlike(NEAR), i)), lambda i: i.isNotNull())
        after = F.filter(F.flatten(F.transform(named, lambda i: F.sequence(i + 1, i + REACH))), lambda i: i < F.size(w))
        places = F.array_union(places, after)
        return F.transform(places, lambda i: F.struct(
            i.alias("place"), F.regexp_extract_all(F.get(w, i), F.lit(RUN), F.lit(0)).alias("runs"),
            F.concat_ws(" ", around(w, i, -3), around(w, i, -2), around(w, i, -1)).alias("before"), around(w, i, 1).alias("after"),
        ))

    def values(runs: Column) -> Column:
        return F.transform(runs, lambda run, k: F.struct(
            F.regexp_extract(run, VALUE, 1).alias("value"),
            F.concat(F.array_join(F.slice(runs, F.greatest(k - RUNS_BEFORE, F.lit(0)) + 1, F.least(k, F.lit(RUNS_BEFORE))), ""), F.regexp_replace(run, VALUE, "")).alias("lead"),
            F.coalesce(F.startswith(F.get(runs, k + 1), F.lit("@")), F.lit(False)).alias("at"),
        ))

    long_one, near = F.length("value") >= SHORTEST, F.col("near").rlike(NEAR)
    return (
        docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.inline(F.transform(F.array(words), lambda w: F.struct(found(w).alias("found")))))
        .select("doc_id", "path", F.explode("found").alias("c"))
        .select("doc_id", "path", "c", F.inline(values(F.col("c.runs"))))
        .select("doc_id", "c.place", "value", F.concat_ws(" ", "c.before", "lead").alias("before"), F.col("c.after").alias("after"), "path", "at", F.col("c.before").alias("near"))
        .filter(long_one | near | F.col("before").rlike(ASSIGNED) | (F.col("at") & F.col("before").rlike(ADDRESS_USER)))
        .drop("at", "near")
    )


def dictionary(docs: DataFrame) -> list[str]:
    """The corpus's most frequent words of four to twelve letters, by number of documents."""
    words = F.array_distinct(F.filter(F.split(F.lower(text_or_empty(F.col("text"))), r"\s+"), lambda w: w.rlike(r"^\p{L}{4,12}$")))
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]


def usual_pairs(known_words: list[str]) -> list[float]:
    """How likely each kind of character is after each other one in the dictionary, as logarithms, by KINDS * first + second."""
    kinds = [[ord(c) - 96 if "a" <= c <= "z" else 0 for c in word] for word in known_words]
    pairs = Counter(pair for word in kinds for pair in zip(word, word[1:]))
    firsts = Counter(first for word in kinds for first in word[:-1])
    return [math.log((pairs[a, b] + 1) / (firsts[a] + KINDS)) for a in range(KINDS) for b in range(KINDS)]


def described(found: DataFrame, known_words: list[str]) -> tuple[DataFrame, list[str]]:
    """Adds the forest's features to candidates; also returns their names."""
    value, n = F.col("value"), F.length("value")
    covered = F.aggregate(
        F.filter(F.array(*map(F.lit, known_words or [" "])), lambda w: F.contains(F.lower(value), w)), F.lit(0), lambda a, w: a + F.length(w)
    )
    kinds = F.transform(F.split(F.lower(value), ""), lambda c: F.when(c.between("a", "z"), F.ascii(c) - 96).otherwise(0))
    likely = F.array(*map(F.lit, usual_pairs(known_words)))
    pairs = F.zip_with(F.slice(kinds, F.lit(1), n - 1), F.slice(kinds, F.lit(2), n - 1), lambda a, b: F.get(likely, a * KINDS + b))
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / n
    features = {
        "length": n, "digits": share("[0-9]"), "capitals": share("[A-Z]"), "signs": share("[^A-Za-z0-9]"),
        "hexadecimal": value.rlike("^[0-9a-f]+$"), "changes": share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"),
        "transitions": F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + pair) / F.greatest(n - 1, F.lit(1)),
        "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"), "variety": F.size(F.array_distinct(F.split("value", ""))) / n,
        "dictionary": F.least(covered / n, F.lit(1.0)), "sample_path": F.col("path").rlike(SAMPLE_PATH), "path_depth": F.regexp_count("path", F.lit("/")),
        "credential_near": F.col("before").rlike(CREDENTIAL), "identifier_near": F.col("before").rlike(IDENTIFIER) | F.col("after").rlike(IDENTIFIER),
        "assigned": F.col("before").rlike("[=:]\\W*$"),
    }
    return found.withColumns({f"is_{k}": v.cast("double") for k, v in features.items()}), [f"is_{k}" for k in features]


def train(findings: DataFrame, known_words: list[str], trees: int = 40, depth: int = 8) -> PipelineModel:
    """A forest from labelled findings: columns of `candidates` plus `secret` (0 or 1).

    Secrets are rare among candidates, so both labels weigh the same in total.
    """
    labelled = findings.filter("secret IN (0, 1)").withColumn("secret", F.col("secret").cast("double"))
    sizes = {r["secret"]: r["count"] for r in labelled.groupBy("secret").count().collect()}  # two rows at most
    weight = F.when(F.col("secret") == 1, 1 / sizes.get(1.0, 1)).otherwise(1 / sizes.get(0.0, 1)) * (sum(sizes.values()) / 2)
    rows, names = described(labelled.withColumn("weight", weight), known_words)
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, findings: DataFrame, path: str = "source", least: float = 0.5) -> DataFrame:
    """Secrets in all documents: doc_id, place, value and probability (at least `least`).

    Null texts hold none; repeated rows are reported each; other columns than
    doc_id, text and `path` are ignored; an empty table gives an empty result.
    Without findings of secrets nothing is reported.
    """
    if findings.filter("secret = 1").isEmpty():
        return docs.limit(0).select("doc_id", F.lit(0).alias("place"), F.lit("").alias("value"), F.lit(0.0).alias("probability"))
    known_words = dictionary(docs)
    rows, _ = described(candidates(docs, path), known_words)
    scored = train(findings, known_words).transform(rows)
    return scored.select("doc_id", "place", "value", vector_to_array("probability")[1].alias("probability")).filter(F.col("probability") >= least)
