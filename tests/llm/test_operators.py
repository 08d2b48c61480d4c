"""Corpus operators against brute force and round trips, on small documents made up for the tests.

ODD has a null and an empty text, a null id, a repeated row, texts that differ
only in case, one long text, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import (
    components, exact, fingerprints, groups, lines, mixing, near_duplicates, packing, secret_scans, substrings, tables, toxicity, warc, words,
)
from shoplytics.llm.tables import new_folder

RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(3, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size int, doc string, copies int"


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


LONG, BASE = prose(20_000), prose(120)
EDITED = BASE.replace(BASE.split()[60], "changed", 1)
TEXTS = [
    (1, BASE), (2, EDITED), (3, BASE), (4, BASE.upper()), (5, None), (6, ""), (7, LONG), (7, LONG), (None, prose(30)),
    (8, prose(200) + "\n" + " ".join(BASE.split()[:60])), (9, "ü €\t <|endoftext|> x"), (10, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, None if k % 3 else "a", None, k, 1, "x", 2) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_dedup_keeps_the_largest_id_and_remembers(spark, odd, none):
    index = exact.new_index(spark)
    got = exact.deduplicate(odd, index).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        same = [i for i, t in TEXTS if hashlib.sha256(fold(t).encode()).hexdigest() == r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in same if i is not None), default=None), len(same))
        assert r.kept == (r.doc_id == r.keep_id)
    again = {r.doc_id: r.kept for r in exact.deduplicate(odd.filter("doc_id > 3"), index).collect()}
    assert again == {4: True, 5: False, 6: False, 7: True, 8: True, 9: True, 10: True}
    kept = exact.distinct_documents(odd, exact.new_index(spark))
    assert kept.columns == odd.columns
    assert sorted(fold(r.text) for r in kept.collect()) == sorted({fold(t) for _, t in TEXTS})
    assert exact.deduplicate(none, exact.new_index(spark)).count() == 0


def test_near_duplicates_find_edits_and_copies(odd, none):
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(odd).collect()}
    assert {found[i] for i in (1, 2, 3, 4)} == {1}
    assert len({found[i] for i in (1, 5, 7, 8, 9)}) == 5
    assert near_duplicates.distinct_documents(odd).count() == len({fold(t) for _, t in TEXTS}) - 1
    assert near_duplicates.classes(none).count() == 0


def test_all_near_duplicates_of_a_bucket_are_linked(spark, monkeypatch):
    # Every text is a near duplicate of one other only, and all lie in one bucket that is cut into parts.
    import numpy as np

    monkeypatch.setattr(groups, "PART", 16)
    template = [f"t{i}" for i in range(60)]
    rows = [(i, i, " ".join([*template, *(f"p{i // 2}w{k}" for k in range(30)), f"x{i}"])) for i in range(40)]
    texts = spark.createDataFrame(rows, "node long, id long, text string")
    members = texts.select(F.lit(1).cast("long").alias("bucket"), F.struct("node", "id").alias("text"))
    idf = np.ones(1 << near_duplicates.SLOT_BITS, dtype="f4")
    found = {r.node: r.component for r in near_duplicates.links_between(texts, members, idf, 0.8).collect()}
    assert found == {i: i - i % 2 for i in range(40)}


def test_a_repeated_id_loses_no_text(spark):
    other = prose(90)
    docs = spark.createDataFrame([(3, BASE), (9, EDITED), (9, other), (9, other), (12, prose(50))], "doc_id long, text string")
    kept = near_duplicates.distinct_documents(docs).collect()
    assert sorted(r.doc_id for r in kept) == [3, 9, 12]
    assert {r.text for r in kept if r.doc_id == 9} == {other}


def test_near_duplicates_of_all_pairs_are_found(spark):
    # Made-up texts with a few words changed; pairs count from a weighted similarity of 0.8 on.
    import pyarrow as pa

    texts = []
    for _ in range(500):
        base = prose(RANDOM.choice([60, 120, 300])).split()
        for edits in (0, 1, 2):
            copy = list(base)
            for _ in range(edits):
                copy[RANDOM.randrange(len(copy))] = f"n{RANDOM.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    idf = near_duplicates.inverse_frequencies(docs)
    vectors = []
    for _, data, ends in words.blocks(pa.array(texts)):
        hashes, at = words.hash_words(data, ends)
        vectors += [near_duplicates.weighted_shingles(hashes[a:b], idf) for a, b in zip(at[:-1], at[1:], strict=True)]
    # Texts of different origin share no shingle to speak of, so pairs of the same origin are all pairs.
    pairs = [(i, j) for k in range(0, len(texts), 3) for i, j in ((k, k + 1), (k, k + 2), (k + 1, k + 2)) if near_duplicates.weighted_jaccard(vectors[i], vectors[j]) >= 0.8]
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert len(pairs) > 500
    assert sum(found[i] == found[j] for i, j in pairs) >= 0.99 * len(pairs)
    assert all(i // 3 == c // 3 for i, c in found.items())


def test_sampled_buckets_follow_similarity():
    import numpy as np

    sampler, rng = near_duplicates.Sampler(), np.random.default_rng(0)
    met = 0
    for _ in range(100):  # a similarity of 0.8: 80 of 100 shingles shared
        pool = np.unique(rng.integers(1 << 63, size=100, dtype="u8"))
        ones = np.ones(90, dtype="f4")
        met += bool(set(sampler.buckets(pool[:90], ones)) & set(sampler.buckets(pool[10:], ones)))
    assert met >= 98


def test_saved_steps_hand_few_bytes_at_once_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get(tables.MOST_BYTES)
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 400).alias("text"))
    found = tables.save(texts.mapInArrow(sizes, "size long"), "sizes").agg(F.max("size"), F.sum("size")).first()
    assert found[0] <= 1.1 * tables.BATCH_BYTES and found[1] >= 9000 * 2000
    assert spark.conf.get(tables.MOST_BYTES) == before


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(odd, none):
    seen: set[bytes] = set()
    want = {}
    for i in sorted({i for i, _ in TEXTS if i is not None}):
        data = next((t or "") for j, t in TEXTS if i == j).encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + d for k, w in enumerate(own) if w in seen for d in range(50)}
        seen.update(own)
        want[i] = hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest()
    got = {r.doc_id: r.kept_sha256 for r in substrings.without_repeats(odd).collect() if r.doc_id is not None}
    assert got == want
    assert substrings.without_repeats(none).count() == 0


def test_blind_trie_sorts():
    texts = [bytes(RANDOM.choices(b"ab", k=6)) for _ in range(200)]
    trie = substrings.BlindTrie()
    for i, t in enumerate(texts):
        trie.insert(t, i)
    groups = list(trie.leaves())
    assert [texts[g[0]] for g in groups] == sorted(set(texts))
    assert all(len({texts[i] for i in g}) == 1 for g in groups)


def test_archives_round_trip_over_small_ranges(spark):
    pages = [(3, "u", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "a b", None), (4, "v", ""), (None, "w", LONG), (5, "x", "é" * 50)]
    written = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), new_folder(spark, "warc"))
    got = {r.page_id: r for r in warc.read_archives(written, split_bytes=97).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert r.payload_bytes == len(payload)
        assert r.refers_to == {3: 1, 4: 2}.get(page_id)
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        assert r.refers_to is not None or bytes(r.payload) == payload


def test_archives_keep_every_payload_of_a_repeated_page_id(spark):
    pages = spark.createDataFrame([(1, "u", "<p>same</p>"), (2, "v", "<p>same</p>"), (2, "v", "<p>other</p>")], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, new_folder(spark, "warc"))).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload)) for r in got) == [(1, 0, b"<p>same</p>"), (2, 0, b"<p>other</p>"), (2, 1, b"")]


def test_fingerprints_estimate_shared_shingles(odd, none, spark):
    a, b = LONG, " ".join(LONG.split()[:10_000]) + " " + prose(10_000)
    of = lambda t: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)}
    row = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    near, inside, n = row.select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")), fingerprints.distinct_shingles(F.col("a"))
    ).first()
    assert abs(near - len(of(a) & of(b)) / len(of(a) | of(b))) < 0.1
    assert abs(inside - 0.5) < 0.15
    assert abs(n / len(of(a)) - 1) < 0.25
    got = fingerprints.fingerprint_documents(odd, 4).collect()
    assert len(got) == len(TEXTS)
    assert len({r.fingerprint for r in got if r.doc_id in (1, 3)}) == 1
    assert fingerprints.fingerprint_documents(none, 4).count() == 0


def test_decoder_restores_disguised_words():
    import numpy as np

    counts = np.full((64, 64, 64), 0.1)
    for word in ["idiot", "stupid", "clown", "apple", "little", "a", "moron"] * 50:
        s = [0, 0, *toxicity.symbols(word), 0]
        for x in zip(s, s[1:], s[2:], strict=False):
            counts[x] += 1
    model = np.log(counts / counts.sum(axis=2, keepdims=True)).astype("f4")
    for disguised, plain in {"1d10t": "idiot", "i-d-i-o-t": "idiot", "stup1d": "stupid", "cl0wn!": "clown", "idiooot": "idiot", "apple": "apple"}.items():
        assert toxicity.restored_words(disguised, model) == plain
    # Disguises made up for this test: a doubled letter, a stretched word, and gaps that hide a word border.
    for disguised, plain in {"stuupid": "stupid", "idi" + "o" * 40 + "t": "idiot", "a-m-o-r-o-n": "a moron"}.items():
        assert toxicity.restored_words(disguised, model) == plain
    assert toxicity.restored_words("stuupid", model, frozenset(["stuupid"])) == "stuupid"
    assert toxicity.restored_words("455", model) == "455"
    assert "i-d-i-o-t" in toxicity.tokens_of("you i d i o t")


def test_toxicity_of_held_out_documents(spark, data_root, odd, none):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = toxicity.score_documents(docs, labels).filter("held_out").join(labels, "doc_id").collect()
    assert all((zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in held)
    right = sum(r.predicted == r.toxic for r in held) / len(held)
    assert right > 0.93
    assert toxicity.score_documents(odd, labels.limit(0)).filter("score between 0 and 1").count() == len(TEXTS)
    assert toxicity.score_documents(none, labels).count() == 0


def test_mix_meets_targets(spark, odd, none):
    docs = spark.createDataFrame([(i, prose(5 + i % 37), "abcd"[i % 4] if i % 5 else None) for i in range(3000)], "doc_id long, text string, source string")
    got = mixing.mix(docs).groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(got) == 5
    assert sum(r.target for r in got) == pytest.approx(1.5 * sum(r.source_size for r in got))
    assert all(abs(r.taken - r.target) < 50 and r.most <= 2 and r.target <= 2 * r.source_size for r in got)
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert mixed.count() == mixing.mix(odd).agg(F.sum("copies")).first()[0]
    assert mixing.mix(none).count() == 0


def test_packing_keeps_every_id_once(odd, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, want = Tokenizer.from_file(path), []
    pieces = packing.pack(odd, path, 256).toPandas()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS}
    for r in pieces.dropna(subset=["doc_id"]).itertuples():
        piece = ids[int(r.doc_id)][r.start : r.start + r.length]
        want.append(zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece)) == r.ids_crc32 and len(piece) == r.length)
    assert all(want)
    assert pieces["length"].sum() == sum(len(ids[i]) for i, _ in TEXTS)
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(s["offset"]) == [0, *s["length"].cumsum()[:-1]] and s["length"].sum() <= 256
    assert packing.pack(none, path).count() == 0


def test_repeated_lines(spark, odd, none):
    line = "one two three four five six seven eight nine ten more"
    docs = spark.createDataFrame([
        (1, line + "\nshort line"), (2, "short line\n" + line.upper() + "."), (3, line.replace("five", "5") + "\n" + prose(12)),
        (4, line.replace("three ", "")), (5, line + " eleven"), (6, line.replace("one", "1").replace("ten", "10")),
    ], "doc_id long, text string")
    got = {r.doc_id: r.removed_lines for r in lines.repeated_lines(docs).collect()}
    assert got == {1: [], 2: [0, 1], 3: [0], 4: [0], 5: [0], 6: []}
    assert lines.repeated_lines(odd).count() == len({i for i, _ in TEXTS})


def test_short_repeated_lines(spark):
    texts = ["All rights reserved.\n\n***\nlicensed under the usual terms", "all rights reserved\n\n* * *\n---\nlicensed under the same terms", "one\n \none two\none"]
    got = {r.doc_id: r.removed_lines for r in lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: [], 1: [0, 2, 4], 2: [3]}


def test_near_lines_equal_brute_force(spark):
    # Two word variants a line, so lines are equal, one edit apart, or one word moved.
    base = [prose(n).split() for n in (10, 11, 14)]
    texts = []
    for _ in range(60):
        rows = []
        for _ in range(RANDOM.randint(0, 4)):
            row = list(RANDOM.choice(base))
            for _ in range(RANDOM.randint(0, 2)):
                k = RANDOM.randrange(len(row))
                row[k : k + RANDOM.randint(0, 1)] = RANDOM.choice([[], ["new"], ["other"]])
            rows.append(" ".join(row))
        texts.append("\n".join(rows))
    earlier, want = [], {}
    for i, text in enumerate(texts):
        want[i] = []
        for place, line in enumerate(text.split("\n")):
            row = line.split()
            if row:
                near = lambda o: min(len(row), len(o)) >= lines.NEAR_WORDS and lines.within_one_word(line, " ".join(o))
                if any(row == o or near(o) for o in earlier):
                    want[i].append(place)
                earlier.append(row)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.removed_lines for r in lines.repeated_lines(docs).collect()} == want


def test_repeated_lines_of_an_empty_table(none):
    assert lines.repeated_lines(none).count() == 0


def test_secret_scan_tells_secrets_from_checksums(spark, none):
    # Credentials and checksums below are made up.
    code = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    docs = spark.createDataFrame(
        [(i, f"{prose(20)} password={code(i)[:20]} {prose(5)} commit {code(-i)} {prose(3)}" if i % 9 else None, "src/a") for i in range(1, 200)],
        "doc_id long, text string, source string",
    )
    findings = secret_scans.candidates(docs.filter("doc_id % 2 = 0")).withColumn("secret", F.col("before").endswith("password=").cast("int"))
    got = secret_scans.scan(docs.filter("doc_id % 2 = 1"), findings).collect()
    assert {(r.doc_id, r.value) for r in got} == {(i, code(i)[:20]) for i in range(1, 200, 2) if i % 9}
    assert secret_scans.scan(none, findings).count() == 0


def test_every_value_of_a_token_is_a_candidate(spark):
    # All credentials below are made up.
    texts = {
        '{"token":"a1b2c3d4e5f6g7h8i9","ttl":60}': "a1b2c3d4e5f6g7h8i9", "postgres://user:hunter@host/db": "hunter",
        "k9k8k7k6k5k4k3k2k1,plain": "k9k8k7k6k5k4k3k2k1", "password = swordfish": "swordfish", "see http://host:8080/a at noon: nothing": None,
        "the password: is swordfish": "is swordfish", "correcthorsebatterystaple": "correcthorsebatterystaple", "its author passed a keyboard": None,
    }
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.value) for r in secret_scans.candidates(docs).collect()}
    assert found == {(i, v) for i, values in enumerate(texts.values()) if values for v in values.split()}


def test_pairs_of_characters_tell_words_from_keys(spark):
    # The values are made up.
    rows = spark.createDataFrame([("stationary",), ("x7qz9kvw2j",), ("a",)], "value string").selectExpr("value", "'' AS before", "'' AS after", "'' AS path")
    described, _ = secret_scans.described(rows, ["station", "nation", "notary", "ration"])
    usual = {r.value: r.is_transitions for r in described.collect()}
    log = secret_scans.usual_pairs(["station", "nation", "notary", "ration"])
    pair = lambda a, b: log[(ord(a) - 96) * secret_scans.KINDS + ord(b) - 96]
    assert usual["stationary"] == pytest.approx(sum(map(pair, "stationar", "tationary")) / 9)
    assert usual["x7qz9kvw2j"] < usual["stationary"] and usual["a"] == 0


def test_word_hashes_ignore_case_and_punctuation():
    import pyarrow as pa

    texts = ["One, two", "", "one TWO", "three", "a" * 10]
    (_, data, ends), = words.blocks(pa.array(texts))
    hashes, at = words.hash_words(data, ends)
    assert list(at) == [0, 2, 2, 4, 5, 6]
    assert list(hashes[:2]) == list(hashes[2:4]) and len(set(hashes.tolist())) == 4
