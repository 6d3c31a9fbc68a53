"""Token ids, spelling variants and resampling against plain computations.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from visbag.llm import byte_pairs, jobs, resampling, spelling
from visbag.sources.tables import read_table

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n \n\t x",
    "a" * 5000,
    "ab" * 3000,
    " " * 3000 + "x",
    "it's we'll 1234567 ++--== naïve ÿÿ 漢字漢字 🙂🙂 <|endoftext|>",
    "the cat sat " * 30000,
    "the cat sat " * 2,
    "the cat sat " * 2,
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request) -> bytes:
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def library(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = byte_pairs._vocabulary(vocabulary).ranks
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_tokenizer_librarys_and_decode(spark, vocabulary):
    rng = random.Random(5)
    mixed = ["".join(rng.choices("aeiouthnsr' \n\t128é漢🙂·-_=ÿ", k=rng.choice([3, 20, 200]))) for _ in range(500)]
    texts = ODD_TEXTS + mixed
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode_texts(docs, vocabulary)
    known = library(vocabulary)
    assert {r.doc_id: list(r.ids) for r in encoded.collect()} == {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = byte_pairs.decode_ids(encoded, vocabulary).collect()
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_joined_encodings_follow_the_merge_rule(vocabulary):
    pairs, rng = byte_pairs._vocabulary(vocabulary), random.Random(9)
    for _ in range(2000):
        data = "".join(rng.choices(rng.choice(["ab", "aeiounrst", "=-_ ", "éè漢"]), k=rng.randint(1, 40))).encode()
        cut = rng.randint(1, max(len(data) - 1, 1))
        assert pairs.reduce(data) == pairs.merge(data)
        if cut < len(data):
            assert pairs.join(pairs.merge(data[:cut]), pairs.merge(data[cut:])) == pairs.merge(data)


def test_vocabularies_whose_tokens_merge_out_of_order():
    # Made-up ranks: "bc" comes after the longer "abc", and "xyz" is no merge of two tokens.
    strings = [bytes([b]) for b in range(256)] + [b"abc", b"bc", b"ab", b"cab", b"xyz", b"aa", b"aaaa"]
    pairs = byte_pairs.BytePairs({s: i for i, s in enumerate(strings)})
    known = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices("abcxyz", k=rng.randint(1, 60)))
        assert pairs.encode(text).tolist() == known.encode_ordinary(text)


def test_token_digests_of_the_documents(spark, sf0001):
    known = library(byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    want = {}
    for doc_id, text in read_table(spark, sf0001, "documents").select("doc_id", "text").collect():
        ids = known.encode_ordinary(text or "")
        digests = (",".join(map(str, ids)).encode(), (text or "").encode())
        want[doc_id] = (len(ids), *[hashlib.sha256(d).hexdigest() for d in digests])
    got = jobs.token_ids(spark, sf0001)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def edits(word: str, letters: str) -> set[str]:
    """Every string at one edit from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    less = {a + b[1:] for a, b in cuts if b}
    return (less | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def variants(counts: dict[str, int], letters: str, least_letters: int, least_n: int, factor: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_n}
    near = {w: [v for v in edits(w, letters) if v in words] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= factor * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("letters,longest,number", [("abcé", 9, 4000), ("ab", 12, 3000), ("aeiounrst", 7, 3000)])
def test_variants_equal_all_single_edits(spark, letters, longest, number):
    rng = random.Random(number)
    counts = {"".join(rng.choices(letters, k=rng.randint(1, longest))): int(5 * 6 ** rng.uniform(0, 5)) for _ in range(number)}
    rows = [*counts.items(), (None, 7), ("x" * 3000, 9), ("x" * 3001, 99)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long"), 3, 6, 5)
    counts |= {"x" * 3000: 9, "x" * 3001: 99}
    short = {w: n for w, n in counts.items() if len(w) < 100}
    want = variants(short, letters, 3, 6, 5) | {("x" * 3000, "x" * 3001, "x" * 3001, 9, 1, 99), ("x" * 3001, None, "x" * 3001, 99, 1, None)}
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Ábc abc ABC-abc", "ÀB×c 1a2b", "word " * 50000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    want = Counter(re.findall("[a-zÀ-ÿ]+", " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)))
    assert dict(map(tuple, spelling.count_words(docs).collect())) == want
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).collect() == []


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def drawn(docs: dict, target: list, longest: int, buckets: int, percent: int, least_words: int, seed: int) -> set[tuple]:
    def features(text):
        words = words_of(text)
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = Counter(), Counter()
    for text in docs.values():
        s.update(features(text))
    for text in target:
        t.update(features(text))
    all_s, all_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)}
    rows = []
    for doc_id, text in docs.items():
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if len(words_of(docs[r[0]])) >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest,buckets", [(1, 500), (3, 10_000)])
def test_resampling_equals_a_plain_computation(spark, longest, buckets):
    rng = random.Random(longest)
    texts = [" ".join(rng.choices("The cat_sat on Über42 mats, naïve\x00x a 漢字".split(" "), k=rng.randint(0, 60))) for _ in range(300)]
    docs = dict(enumerate([None, "", "a " * 90000, *texts, *texts[:50]]))
    target = [None, "", "the cat über42", "mats on mats"]
    got = resampling.resample(
        spark.createDataFrame([(i, t, 1.5) for i, t in docs.items()], "doc_id long, text string, rank double"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        resampling.Features(longest, buckets), percent=30, least_words=20, seed=7,
    )
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert set(map(tuple, got.collect())) == drawn(docs, target, longest, buckets, 30, 20, 7)


def test_resampling_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    one = resampling.resample(spark.createDataFrame([(None, "a b")], none.schema), none, percent=100, least_words=1).collect()
    assert one[0]["rank"] == 1


def test_jobs_cover_all_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    target = [r.text for r in read_table(spark, sf0001, "benchmark").collect()]
    assert set(map(tuple, jobs.target_resample(spark, sf0001).collect())) == drawn(texts, target, 1, 10_000, 10, 20, 2024)
    words = Counter(w for t in texts.values() for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    letters = "".join({c for w in words for c in w})
    assert set(map(tuple, jobs.spelling_variants(spark, sf0001).select("word", "form", "root", "n", "n_near", "form_n").collect())) == variants(words, letters, 6, 5, 5)
