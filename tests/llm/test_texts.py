"""Classifiers, decontamination, personal data and web archives on small tables
built here. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random
import re
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from visbag.llm import decontamination, language_id, private_data, quality, sharding, warc
from visbag.operators.components import connected_components
from visbag.operators.ranking import rank_in_groups

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ver ein ich", "cc": "que oui eau tre ion"}


def text(lang: str, seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rows = [(i, text(lang, i, 30), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    model = language_id.fit_language_model(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    new = [(i, text(lang, 1000 + i, 8), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 10)] + [(100, None, "und"), (101, "12 !?", "und"), (102, "", "und")]
    got = language_id.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang_score string").withColumnRenamed("lang_score", "want"), model).collect()
    assert all(r["lang_pred"] == r["want"] and 0 <= r["lang_score"] <= 1 for r in got)


def test_texts_in_other_languages_are_foreign(spark):
    rows = [(i, text(lang, i, 60), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, text(lang, 1000 + i, n), lang == "cc") for i, (lang, n) in enumerate([(lang, n) for lang in ("aa", "bb", "cc") for n in (60, 200, 500)])]
    new += [(100 + n, text("aa", n, n), False) for n in range(1, 6)] + [(200, "", True), (201, None, True), (202, "12", True)]
    table = spark.createDataFrame(new, "doc_id long, text string, want boolean")
    got = language_id.identify_languages(table, model)
    assert got.where("(lang_likeness < 0.45) <> want").collect() == []
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.drop_foreign(labelled.unionByName(table.drop("want"), allowMissingColumns=True))
    assert {r["doc_id"] + (r["lang"] is None) * 1000 for r in kept.collect()} == {r[0] for r in rows} | {1000 + r[0] for r in new if not r[2]}
    assert language_id.drop_foreign(labelled.limit(0)).isEmpty()


def test_languages_without_any_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs)
    assert [r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()] == ["und"]


def test_codewords_stay_apart():
    for n in (2, 4, 9):
        code = language_id.codewords(n)
        assert len({tuple(c) for c in code.tolist()}) == n and (abs(code.sum(0)) < n).all()


def test_quality_learns_to_tell_junk(spark):
    rows = [(i, text("aa", i, 40), 1) for i in range(60)] + [(100 + i, "### ".join(text("aa", i, 40).split()), 0) for i in range(60)]
    docs = spark.createDataFrame([*rows, (999, None, None), (998, "", None)], "doc_id long, text string, label int")
    stats = quality.text_statistics(docs).join(docs.drop("text"), "doc_id")
    model = quality.fit_rules(stats.where("doc_id % 3 > 0"))
    for r in stats.select("doc_id", "label", model.score(stats["stats"]).alias("score")).collect():
        assert 0 <= r["score"] <= 1
        assert r["label"] is None or (r["score"] >= 0.5) == (r["label"] == 1)
    assert quality.fit_rules(stats.where("label = 1")).rules == []


def test_leaks_are_found_reworded_and_topics_left_alone(spark):
    items = [(i, text(["aa", "bb"][i % 2], 50 + i, 30)) for i in range(8)]
    benchmark = spark.createDataFrame([*items, (8, None), (9, "")], "item_id long, text string")
    other = items[3][1].split()
    for j in (4, 11, 17):
        other[j] = "changed"
    docs = [(i, text(["aa", "bb"][i % 2], 500 + i, 200)) for i in range(40)]
    docs += [(100, docs[0][1] + " " + items[2][1].upper() + ". " + docs[2][1]), (101, docs[1][1] + "\n" + ", ".join(other)), (102, None), (103, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert got == {(100, 2), (101, 3)}
    assert table.count() - decontamination.drop_leaks(table, benchmark).count() == 2
    assert decontamination.find_leaks(table, benchmark.limit(0)).isEmpty()
    assert decontamination.find_leaks(table.limit(0), benchmark).isEmpty()


def test_word_vectors_are_added_up_in_order():
    vectors = np.vstack([np.random.default_rng(3).normal(size=(20, 5)), np.zeros((1, 5))])
    for n in (1, 63, 64, 65, 300):
        rows, at = np.arange(n) * 7 % 21, np.arange(n + 1)
        sums = decontamination._running_sums(vectors, rows)[at % decontamination.STEP, at // decontamination.STEP]
        assert np.allclose(sums, np.vstack([np.zeros((1, 5)), np.cumsum(vectors[rows], 0)]))


def test_every_copy_is_found_in_a_large_benchmark(spark):
    items = [(i, text(["aa", "bb", "cc"][i % 3], 5000 + i, 20 + i % 30)) for i in range(600)]
    docs = [(i, f"{text('aa', 7000 + i, 30)} {item} {text('bb', 8000 + i, 30)}") for i, item in items]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (600, items[0][1])], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(600)} | {(0, 600)}


def test_reworded_items_are_found_in_a_large_benchmark(spark):
    rng = random.Random(3)
    items = [(i, text("aa", 100 + i, 40)) for i in range(400)]
    docs = []
    for i, item in items:
        words = item.split()
        for j in rng.sample(range(40), 8):  # a fifth of the words: replaced, or moved by one
            words[j : j + 2] = words[j : j + 2][::-1] if j % 2 else [text("aa", 10_000 + 40 * i + j, 1), *words[j + 1 : j + 2]]
        docs.append((i, f"{text('aa', 7000 + i, 60)} {' '.join(words)} {text('aa', 9000 + i, 60)}"))
    docs += [(1000 + i, text("aa", 20_000 + i, 160)) for i in range(200)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert len(pairs & {(i, i) for i, _ in items}) >= 0.9 * len(items)
    assert not any(d >= 1000 for d, _ in pairs)


# The formats stated plainly, with every position tried.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(t: str) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(FORMATS.items()):
        for m in re.finditer(pattern, t):
            d = re.sub("[^0-9]", "", m[0])
            check = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, d[::-1]))) % 10 == 0
            ok = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(d) <= 19 and check, "phone": 10 <= len(d) <= 15}
            if ok[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_strict_spans_match_a_plain_scan(spark):
    rng = random.Random(5)
    texts = [None, "", "é a@b.c_d@e.f.g 1.2.3.4.5.6.7.8 300.1.1.1 007.0.0.1", "4111 1111 1111 1111 x 4111-1111-1111-1112", "+1 (555) 010-0000, +12 3", "a" * 5000 + "@", "1 " * 3000]
    texts += ["".join(rng.choices("a1.@+- (49é", k=60)) for _ in range(300)]
    texts += [f"mail me{i}@example.org or call +1 (555) 010-{i:04d} from 10.0.{i}.{i * 3}" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in private_data.find_private_data(docs).collect():
        want = plain_spans(texts[r["doc_id"]] or "")
        assert r["base"] == want
        assert set(want.split(",")) - {""} <= set(r["spans"].split(","))
    assert private_data.find_private_data(docs.limit(0)).isEmpty()


def test_threshold_rests_on_all_candidates_set_aside(spark, monkeypatch):
    rng = random.Random(9)

    def number(n: int) -> str:
        """Digits with a right check digit, less often so the longer they are."""
        d = [rng.randrange(10) for _ in range(n - 1)]
        check = -sum(x if i % 2 else 2 * x - 9 * (x > 4) for i, x in enumerate(d[::-1])) % 10
        return "".join(map(str, [*d, (check + (rng.random() < (n - 14) / 30)) % 10]))

    docs = [(i, " and ".join(number(rng.randint(14, 19)) for _ in range(10))) for i in range(400)]
    calls, fit = [], private_data.fit_scorer
    monkeypatch.setattr(private_data, "fit_scorer", lambda rows, **options: calls.append((rows, fit(rows, **options))) or calls[-1][1])
    private_data.find_private_data(spark.createDataFrame(docs, "doc_id long, text string"), sample=400)
    rows, (trees, weights, threshold) = calls[0]
    score = F.round(private_data._score(trees, weights, lambda i: F.get("x", F.lit(i))), 2)
    aside = private_data.labelled_candidates(rows).where("h % 5 = 0").select(score, "label").collect()
    assert len(aside) > 600
    share = {s: [label for other, label in aside if other >= s] for s, _ in aside}
    assert threshold == min(s for s, labels in share.items() if sum(labels) >= 0.95 * len(labels))


def test_archives_round_trip(spark, scratch):
    long_page = "<p>" + "é" * 900
    pages = [(1, "http://a/1", long_page), (2, None, long_page), (3, "http://a/\r\n3", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "a\r\n\r\nb" * 300)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_pages(spark, docs, scratch + "/out").collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data, r = (html or "").encode(), got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert bytes(r["payload"]) == (b"" if page_id == 1 else data)
    assert (got[1]["record_type"], got[1]["refers_to"]) == ("revisit", 2)
    assert {got[i]["record_type"] for i in (2, 3, 4, 5, 6)} == {"response"}
    assert warc.archive_pages(spark, docs.limit(0), scratch + "/none").isEmpty()


def test_archives_are_read_by_several_tasks_and_verified(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "RANGE", 20_000)
    docs = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(char(65 + id % 26), 1000 + id) AS html").coalesce(1)
    packages = warc.write_packages(warc.with_revisits(docs), scratch)
    assert warc.read_packages(packages).groupBy(F.spark_partition_id()).count().count() > 3
    path = packages.first()["path"]
    with open(path.removeprefix("file:"), "r+b") as file:
        data = file.read()
        assert b"WARC-Date: 2" in data
        file.seek(data.index(b"AAAAAA"))
        file.write(b"B")
    with pytest.raises(Exception, match="not what was archived"):
        warc.read_packages(packages).collect()


def test_zip_directory_with_wide_sizes_and_a_comment():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("é/b", b"second")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    members = warc.zip_members(file, len(file.getvalue()))
    assert {n: file.getvalue()[a : a + k] for n, (a, k) in members.items()} == {"a": b"first", "é/b": b"second"}
    with pytest.raises(ValueError):
        warc.zip_members(io.BytesIO(b"no archive"), 10)


def test_ranks_and_components(spark):
    rows = [(None if i % 3 == 0 else "hot", i) for i in range(200)]
    got = rank_in_groups(spark.createDataFrame(rows, "g string, v long"), ["g"], ["v"]).collect()
    for g in (None, "hot"):
        mine = sorted((r["v"], r["rank"]) for r in got if r["g"] == g)
        assert [k for _, k in mine] == list(range(len(mine)))
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 60), (60, 55), (7, 7)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 31)}, 50: 50, 55: 50, 60: 50}


def test_columns_named_like_helpers_stay_as_they_are(spark):
    names = ["_key", "_part", "_slot", "_text", "_known", "__KEY"]
    rows = [(i, text(["aa", "bb"][i % 2], i, 30), ["aa", "bb"][i % 2], *[f"{n}{i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    benchmark = spark.createDataFrame([(0, rows[3][1])], "item_id long, text string")
    model = language_id.fit_language_model(docs)
    for result, kept in [
        (sharding.shard_documents(docs, 2), rows),
        (decontamination.drop_leaks(docs, benchmark), rows[:3] + rows[4:]),
        (language_id.identify_languages(docs, model), rows),
    ]:
        assert sorted(map(tuple, result.select(docs.columns).collect())) == kept
