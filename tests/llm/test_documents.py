"""Duplicate, mixing and sharding operators on small tables built here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from visbag.llm import bytewise, exact_dedup, mixing, near_dedup, repeats, sharding

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def build() -> list[tuple]:
    """Invented texts: copies, near copies, a hot group, odd and empty rows."""
    base = words(0, 120)
    texts = [None, "", " \t\n", "one", "One", "two words", "ß é x", "x" * 9000, "ab " * 3000, " ".join(base), "  ".join(base) + " "]
    for i in range(40):  # a large group of near copies, some too far apart
        some = list(base)
        for j in random.Random(i).sample(range(120), 1 + i % 4):
            some[j] = f"new{i}x{j}"
        texts.append(" ".join(some))
    texts += [" ".join(words(0, 12) + words(100 + i, 60)) for i in range(30)]  # one passage in many texts
    rows = [(i, t, None, [None, "a", "b", "c"][i % 4], 7, "old") for i, t in enumerate(texts)]
    return rows + [rows[9], (None, "without an id " * 5, "en", "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(build(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_a_plain_grouping(docs):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = Counter(plain(r[1]) for r in build())
    least = {}
    for r in build():
        if r[0] is not None:
            least[plain(r[1])] = min(r[0], least.get(plain(r[1]), r[0]))
    got = exact_dedup.find_copies(docs).collect()
    text = {r[0]: plain(r[1]) for r in build()}
    assert len(got) == len(build())
    for r in got:
        t = text[r["doc_id"]]
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
        assert (r["keep_id"], r["group_size"]) == (least.get(t), groups[t])
        assert r["kept"] == (r["doc_id"] == r["keep_id"])


def brute_components(rows, k, num, den):
    sets, parent = {}, {}
    for i, t, *_ in rows:
        if i is not None:
            w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
            sets[i] = {tuple(w[j : j + k]) for j in range(max(len(w) - k + 1, 1))} if w else set()
            parent[i] = i

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("like", [near_dedup.Likeness(4, 85, 100), near_dedup.Likeness(5, 80, 100), near_dedup.Likeness(5, 50, 100)])
def test_linked_sets_share_a_sketch_block(like):
    rng = np.random.default_rng(1)
    for trial in range(150):
        n = int(np.exp(rng.uniform(0, 7)))
        pool = rng.permutation(np.unique(rng.integers(1, 1 << 54, 3 * n + 20)))
        most = int(n * like.den / like.num)
        gone = int(rng.integers(0, n * (like.den - like.num) // like.den + 1))
        new = int(rng.integers(0, max(most - n, 0) + 1))
        while like.den * (n - gone) < like.num * (n + new):  # as different as linked sets can be
            new, gone = (new - 1, gone) if new else (0, gone - 1)
        if gone + new == 0:
            continue
        sets = [np.sort(pool[:n]), np.sort(pool[gone : n + new])]
        doc, shingle, sizes = np.repeat([0, 1], [len(s) for s in sets]), np.concatenate(sets), np.array([len(s) for s in sets])
        every = np.unique(near_dedup.sketch_blocks(doc, shingle, sizes, like, None)[1].view(np.uint64))
        common = every[:: 1 + trial % 4]
        owner, key = near_dedup.sketch_blocks(doc, shingle, sizes, like, (common, np.full(len(common), 5, np.uint8)))
        assert len(np.intersect1d(key[owner == 0], key[owner == 1])), (n, gone, new)


def test_closest_pairs_span_the_components():
    pairs = np.array([[1, 2], [2, 3], [1, 3], [4, 5]])
    kept = near_dedup._spanning(pairs, pairs, np.array([5, 1, 2, 9]))
    assert sorted(map(tuple, kept.tolist())) == [(1, 3), (2, 3), (4, 5)]
    assert len(near_dedup._spanning(pairs[:0], pairs[:0], np.zeros(0, int))) == 0


@pytest.mark.parametrize("few", [2, 16])
def test_near_copies_match_all_pairs(docs, monkeypatch, few):
    monkeypatch.setattr(near_dedup, "FEW", few)
    monkeypatch.setattr(near_dedup, "TILE", 8)
    want = brute_components(build(), 4, 85, 100)
    got = near_dedup.near_copies(docs, near_dedup.Likeness(4, 85, 100)).collect()
    assert len(got) == len(build())
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == want[r["doc_id"]]


@pytest.mark.parametrize("k", [4, 5])
@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_a_short_text_alone_has_one_shingle(n, k):
    data = np.frombuffer(" ".join(words(n, n)).encode(), np.uint8)
    doc, shingle = bytewise.shingle_sets(data, np.array([0, len(data)]), k)
    assert doc.tolist() == [0] * max(n - k + 1, 1) and len(shingle) == len(doc)


def test_near_copies_of_a_table_with_one_short_text(spark):
    got = near_dedup.near_copies(spark.createDataFrame([(7, "two words")], "doc_id long, text string"), near_dedup.Likeness(4, 85, 100))
    assert [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()] == [(7, 1, 7)]


def test_repeated_strings_match_a_window_count(docs):
    width = 40
    data = [(r[1] or "").encode() for r in build()]
    seen = Counter(b[i : i + width] for b in data for i in range(len(b) - width + 1))
    want = Counter()
    for r, b in zip(build(), data):
        gone = bytearray(len(b))
        for i in range(len(b) - width + 1):
            if seen[b[i : i + width]] > 1:
                gone[i : i + width] = b"\x01" * width
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[r[0], len(b), sum(gone), len(re.findall(b"\x01+", gone)), kept] += 1
    got = repeats.remove_repeats(docs, width).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == want


def test_pieces_of_a_long_text_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 300)
    data = np.frombuffer(" ".join(words(8, 700)).encode(), np.uint8)
    starts = []
    for start, piece, ends in repeats._pieces(data, np.array([0, len(data)]), 40):
        _, first, last, _, _ = repeats.anchored_runs(piece, ends, 40)
        starts += [start + i for a, b in zip(first, last) for i in range(a, b + 1)]
    assert sorted(starts) == list(range(len(data) - 40 + 1))


def test_shards_are_even_and_slots_gapless(docs):
    got = sharding.shard_documents(docs, 4).collect()
    assert sorted(str(r["text"]) for r in got) == sorted(str(r[1]) for r in build())
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 9001  # the longest text


def test_one_hot_text_is_cut_between_its_rows(spark):
    rows = spark.createDataFrame([(i, "same", None, "a", 1, None) for i in range(400)], SCHEMA)
    counts = Counter(r["shard"] for r in sharding.shard_documents(rows, 4).collect())
    assert sorted(counts) == [0, 1, 2, 3] and max(counts.values()) - min(counts.values()) <= 2


def test_capped_shares_pass_on_what_a_full_source_leaves():
    assert mixing.capped_shares([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 130 * 2 / 3, 130 / 3])


def test_mix_meets_targets_and_repeats_whole_documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(words(i, rng.randint(1, 60))), None, rng.choice(["a", "a", "a", "b", None]), 1, None) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.plan_mix(mixing.sized(docs).drop("text"))
    taken, copies = Counter(), Counter()
    for r in mixing.mix_documents(docs).collect():
        taken[r["source"]] += len(r["text"].split())
        copies[r["doc_id"]] += 1
    assert max(copies.values()) <= 2
    for source, target in mix.targets.items():
        assert abs(taken[source] - target) <= 60


def test_two_margins_are_balanced_together(spark):
    cells = spark.createDataFrame([("a", "x", 60), ("a", "y", 40), ("b", "x", 30), ("b", "y", 70)], "s string, l string, words long")
    tilt = mixing.balance(cells, {"s": {"a": 80.0, "b": 120.0}, "l": {"x": 100.0, "y": 100.0}})
    import math

    rate = lambda s, l: math.exp(tilt["s"][s] + tilt["l"][l])
    assert 60 * rate("a", "x") + 40 * rate("a", "y") == pytest.approx(80)
    assert 60 * rate("a", "x") + 30 * rate("b", "x") == pytest.approx(100)


def test_empty_tables_give_empty_results(none):
    assert exact_dedup.find_copies(none).isEmpty()
    assert near_dedup.near_copies(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert sharding.shard_documents(none).isEmpty()
    assert mixing.mix_documents(none).isEmpty()


def test_mix_keeps_clashing_columns(docs):
    assert mixing.mix_documents(docs).columns == docs.columns
