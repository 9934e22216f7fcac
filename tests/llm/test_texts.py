"""Corpus operators on texts against plain Python versions.  All texts,
credentials and messages here are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rubblemap.llm import licenses, mixing, packing, quality, quotes, secrets, simhash, urls

DOCS = "doc_id long, text string, source string, copy int"
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a  b   c \n\n d",
    "x" * 5000,
    "word " * 3000,
    f"password = 'abcdefghijkl01' and {KEY} 0123456789abcdef0 token: short",
    "ünï ÇÖDE 🙂 secret=token: abcdefghijklmnop api_key==zzzzzzzzzzzz9",
    "random kJ8s0Qz2LmN5vR7tYw3Xb9Pd here, f47ac10b-58cc-4372-a567-0e02b2c3d479 and wordsonlywordsonlywords",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], rows[7], (None, "no id", None, None)], DOCS)


def test_token_ids_are_those_of_the_tokenizer():
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    encode = packing.TextEncoder(path)
    marks = ["<|endoftext|>", "a<|endoftext|> b", "it's WE'LL  \u00a0\u3000x\r\n\t.\x00", " " * 400_000 + "x", "\n" * 400_000 + "x"]
    letters = ["".join(f"a{chr(c)}1 {chr(c)}{chr(c)}. " for c in range(s, s + 512)) for s in range(0, 0xD800, 512)]
    for text in [t or "" for t in TEXTS] + marks + letters:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_keeps_every_token_once(spark, docs):
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.piece_digests(docs.filter("doc_id <> 7"), path).collect()
    got, places = {}, {}
    for r in rows:
        got.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        if i == 7:
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(got[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in places.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packed_corpus_holds_the_token_ids(spark, docs):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    texts = {}
    for r in packing.pack_kept_documents(spark, docs.filter("doc_id <> 7"), "").orderBy("doc_id", "start").collect():
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + r["ids"]
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS) if i != 7}
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in texts.items()} == want


def _components(prints, most):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if bin(a ^ b).count("1") <= most and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_codeword_keys_meet_for_all_close_fingerprints():
    random = np.random.default_rng(1)
    a = random.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << random.integers(0, 64, len(b), dtype=np.uint64)
    keys = [{(r, k) for r, k in zip(*map(np.ndarray.tolist, simhash.segment_keys(x)))} for x in (a, b)]
    assert {r for r, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_dense_groups_in_small_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    random = np.random.default_rng(2)
    prints = sorted({5 ^ (1 << int(i)) ^ (1 << int(j)) for i, j in random.integers(0, 60, (150, 2))} | {1 << 61 | 0xFFFFF})
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"))
    from rubblemap.operators.components import connected_components

    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = _components(prints, 3)
    assert [found.get(p, p) for p in prints] == [prints[g] for g in want]


def test_near_duplicates_of_odd_texts(spark, docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {rows[i]["fingerprint"] for i in (0, 1, 2)} == {"0" * 16} and {rows[i]["component_id"] for i in (0, 1, 2)} == {0}
    assert int(rows[3]["fingerprint"], 16) == xxhash.xxh64_intdigest(b"one", 42)
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(["0", *map(str, range(3, 10)), "None"])


def test_different_documents_with_one_id_stay(spark):
    rows = [(1, "a b c d e f g"), (1, "quite another text than that"), (2, "A b c d e f g"), (1, "a b c d e f g")]
    kept = simhash.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:2])
    assert simhash.keep_one_of_each(spark, kept.limit(0), "").count() == 0


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(2000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "PART", 50)
    assert simhash.fingerprint(text) == whole


ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KNOWN = (("assign", ASSIGN, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))


def test_known_secrets_match_python_patterns(spark, docs):
    found = secrets.find_secrets(docs).select("doc_id", "text", "known_spans", "random_spans").collect()
    for r in found:
        spans = [(m.start(), k, n, m.end()) for k, (n, p, g, least) in enumerate(KNOWN) for m in p.finditer(r["text"] or "") if len(m[g]) >= least]
        assert [tuple(s) for s in r["known_spans"]] == sorted(spans)
    random = {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["random_spans"]] for r in found}
    assert random[9] == ["kJ8s0Qz2LmN5vR7tYw3Xb9Pd"]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(spark, docs, "").collect()}
    assert KEY not in masked[7] and masked[7].endswith("token: short") and masked[0] is None and masked[4] == TEXTS[4]


def test_random_keys_of_every_class_are_found(spark):
    # Made-up keys, drawn at random for the test.
    random = np.random.default_rng(3)
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    classes = {"hex": "0123456789ABCDEF", "lower": digits + lower, "upper": digits + lower.upper(), "mixed": digits + lower + lower.upper()}
    keys = [(f"{name} {n}", "".join(random.choice(list(letters), n))) for name, letters in classes.items() for n in (20, 32) for _ in range(500)]
    texts = spark.createDataFrame([(k, f"the key is {key}, keep it") for k, key in keys], "class string, text string")
    found = secrets.find_secrets(texts).groupBy("class").agg(F.avg((F.size("random_spans") > 0).cast("int")).alias("share")).collect()
    assert len(found) == 8 and min(r["share"] for r in found) > 0.94


def test_window_entropy_matches_direct_count(spark):
    words = ["", "aaaaaaaaaaaaaaaaaaaaaaaaa", "abcdefghijklmnopqrstuvwxyzabc", "aab1bbc0c" * 5, "short"]
    got = spark.createDataFrame([(w,) for w in words], "w string").select(secrets.peak_entropy(F.col("w"))).collect()

    def entropy(part):
        counts = np.array([part.count(c) for c in set(part)]) / len(part)
        return -(counts * np.log2(counts)).sum()

    want = [max([entropy(w[i : i + 20]) for i in range(len(w) - 19)], default=0) for w in words]
    assert [r[0] for r in got] == pytest.approx(want, abs=1e-9)
    least = spark.createDataFrame([(w,) for w in words], "w string").select(secrets.peak_entropy(F.col("w"), enough=2.0)).collect()
    assert [r[0] >= 2.0 for r in least] == [w >= 2.0 for w in want]


def test_mixing_reaches_its_weights(spark, docs):
    rows = [(i, "t" * 10, "big" if i % 10 else None, 0) for i in range(20_000)]
    many = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("unseen", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(many, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts[None] == pytest.approx(10_000, rel=0.05)
    copies = {r["copies"]: r["count"] for r in mixed.filter("source IS NULL").groupBy("doc_id").agg(F.count("*").alias("copies")).groupBy("copies").count().collect()}
    assert copies[5] == pytest.approx(2000 * 0.1755, rel=0.2)
    assert mixing.mix_kept_documents(spark, docs, "").columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_grades_of_unseen_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    grades = quality.grades_from_labels(labels)
    held = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    model = quality.fit_on_ratings(docs, grades.filter(~held))
    tested = quality.grade_documents(docs, model).join(grades.filter(held), "doc_id")
    rates = {r["grade"]: r["kept"] for r in tested.groupBy("grade").agg(F.avg((F.col("tail_probability") >= quality.LEAST_TAIL).cast("int")).alias("kept")).collect()}
    assert rates[2] > 0.97 and rates[0] < 0.15 and rates[1] < 0.3


def test_grading_without_ratings(spark, docs):
    model = quality.fit_on_ratings(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert quality.grade_documents(docs, model).count() == docs.count()


def test_license_notices(spark, docs):
    assert licenses.align("a x b c d".split(), "a b y c d".split()) == [(0, 0), (2, 1), (3, 3), (4, 4)]
    text = "Some words. Licensed under the\n  apache License, version 2.0. " + "more text " * 50 + "Released under the MIT License."
    rows = licenses.scan_licenses(docs.union(spark.createDataFrame([(50, text, "", 0)], DOCS))).collect()
    assert [(r["doc_id"], r["license"], r["coverage"]) for r in rows] == [(50, "Apache-2.0", 1.0), (50, "MIT", 1.0)]
    assert text[rows[1]["start"] : rows[1]["end"]] == "Released under the MIT License"


def test_licenses_are_told_apart():
    templates = [(name, licenses._words(text)) for name, text in licenses.NOTICES]
    notices = {
        "Released under the BSD License.": "BSD",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License v3.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Licensed under the Mozilla Public License, version 2.0": "MPL-2.0",
    }
    whole = {text: name for name, text in licenses.NOTICES if len(text) > 600}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1"} < set(whole.values())
    for text, name in (notices | whole).items():
        found = licenses.find_notices(f"Some words before. {text} And some after.", templates)
        assert [f[0] for f in found] == [name], text[:80]
    affero = next(t for t, name in whole.items() if name == "GPL-3.0").replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)
    assert "GPL-3.0" not in [f[0] for f in licenses.find_notices(affero, templates) if f[2] - f[1] > 9999]


def test_url_rules_and_list(spark):
    pages = spark.createDataFrame(
        [(1, "HTTP://Shop.Example.COM/a/b?q#f"), (2, "http://example.com/x"), (3, None), (4, "no url"), (5, "http://spam.test/p?x=1"), (5, "http://spam.test/p2"), (6, "http://notexample.com/a/")],
        "page_id long, url string",
    )
    rules = spark.createDataFrame([("com", "/", "block"), ("example.com", "/a", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("https://SPAM.test/p#top",), (None,)], "url string")
    rows = sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in urls.judge_urls(pages, rules, listed).collect())
    assert rows == [
        (1, "shop.example.com", "/a/b", "example.com/a", "allow"),
        (2, "example.com", "/x", "com/", "block"),
        (3, "", "", "", "allow"),
        (4, "", "", "", "allow"),
        (5, "spam.test", "/p", "", "block"),
        (5, "spam.test", "/p2", "", "allow"),
        (6, "notexample.com", "/a/", "com/", "block"),
    ]


def test_conversations_follow_quotes(spark):
    messages = [
        (1, "Shall we meet?\nAt noon"),
        (2, "> shall we  meet?\n> At noon\nYes"),
        (3, ">> Shall we meet?\n>> At noon\n> Yes\nGood"),
        (4, "> never said\nAlone"),
        (5, None),
        (6, ">> Shall we meet? At noon\n> lost reply\nLate"),
        (6, ">> Shall we meet? At noon\n> lost reply\nLate"),
        (None, "x"),
    ]
    rows = quotes.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, 1, None, "Shall we meet?\nAt noon"),
        (1, 1, 2, 1, "Yes"),
        (1, 2, 3, 2, "Good"),
        (1, 2, 6, 1, "Late"),
        (1, 2, 6, 1, "Late"),
        (4, 0, 4, None, "Alone"),
        (5, 0, 5, None, ""),
    ]


def test_short_messages_stay_in_their_conversations(spark):
    n = 50
    messages = [(i, f"Question {i} about the plan") for i in range(n)]
    messages += [(100 + i, f"> Question {i} about the plan\nThanks") for i in range(n)]
    messages += [(200 + i, f">> Question {i} about the plan\n> Thanks\nWelcome") for i in reversed(range(n))]
    messages += [(300, "Alone"), (301, "> Alone\nThanks"), (302, "> Thanks\nSure")]
    rows = quotes.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    parents = {r["message_id"]: r["parent_id"] for r in rows}
    assert parents == {i: None for i in range(n)} | {k + i: k + i - 100 for i in range(n) for k in (100, 200)} | {300: None, 301: 300, 302: 301}


def test_parts_of_messages_are_found(spark):
    messages = [
        (1, "The first paragraph\nof two lines.\n\nThe second one."),
        (2, "The second one, almost."),
        (3, "> The second one.\nI agree."),
        (4, "> The first paragraph of\n> two lines.\nNo.\n> The second one.\nYes.\n> The second one, almost."),
        (5, "Other words"),
        (5, "> The second one.\nWith the same id"),
    ]
    rows = quotes.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert sorted((r["message_id"], r["parent_id"], r["text"][:5]) for r in rows if r["message_id"] > 2) == [
        (3, 1, "I agr"),
        (4, 1, "No.\nY"),
        (5, 1, "Other"),
        (5, 1, "With "),
    ]
    assert quotes.build_conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_long_reply_chains(spark):
    messages = [(i, f"> note {i - 1}\nnote {i}" if i % 50 else f"note {i}") for i in range(120)]
    rows = quotes.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert [(r["conversation_id"], r["depth"], r["message_id"]) for r in rows] == [(i - i % 50, i % 50, i) for i in range(120)]
