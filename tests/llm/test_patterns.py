"""Repeated lines, periodic passages and spelling variants against plain Python
versions.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubblemap.llm import lines, repetition, spelling

DOCS = "doc_id long, text string, runs string, n_lines string"


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


# ------------------------------------------------------------------ lines

MENU = "Home | Products | Ünlü sayfalar | Contact and imprint"
LEGAL = "All rights reserved by the owners of this invented page"


def line_docs() -> list[tuple]:
    texts = [None, "", "\n\n", "short line", f"{MENU}\nown words {'x' * 40}", f"a\r\n\t {MENU.upper()} \x0b\n{LEGAL}"]
    texts += [f"{MENU}\npage {i} has a sentence of its own that is long enough\n{MENU}" for i in range(9)]
    texts += [f"{LEGAL}\n" + "tail\n" * i for i in range(3)]
    rows = [(i * 7 - 20, t, "kept", "old") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, MENU, "no id", None)]


def lines_dropped(rows: list[tuple], least_docs: int) -> list[tuple]:
    held = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            key = lowered(line.strip(lines.SPACE))
            if len(key) >= lines.LEAST_CHARS and doc_id is not None:
                held[key].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [
            x
            for x in own
            if doc_id is None
            or len(docs := held.get(lowered(x.strip(lines.SPACE)), ())) < least_docs
            or doc_id == max(docs)
        ]
        out.append((doc_id, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [1, 6])
@pytest.mark.parametrize("hot_lines", [1, 50_000])
def test_repeated_lines_stay_in_one_document(spark, monkeypatch, batches, hot_lines):
    monkeypatch.setattr(lines, "HOT_LINES", hot_lines)
    rows = line_docs()
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS), batches=batches)
    assert found.columns == ["doc_id", "runs", "text", "n_lines", "n_dropped"]
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()), key=str)
    assert got == lines_dropped(rows, lines.LEAST_DOCS)
    assert sum(r[3] for r in got) > 10


def test_line_runs_are_merged_and_find_what_they_hold(spark):
    def batch(numbers):
        return spark.createDataFrame([(n, -n, n) for n in numbers], "high long, low long, doc_id long")

    with lines.LineRuns(spark, fan_in=2) as runs:
        for start in range(0, 50, 10):
            new = runs.unseen(batch(range(start - 5, start + 10)))
            assert new.count() == (15 if start == 0 else 10)
            runs.add(new)
        assert [len(level) for level in runs.levels] == [1, 0, 1]
        held = [r["high"] for t in runs.tables() for r in t.collect()]
        assert sorted(held) == list(range(-5, 50))


def test_no_documents_have_no_lines(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


# ------------------------------------------------------------------ periodic passages


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by comparing all words at every distance."""
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        i = 0
        while i < n - period:
            start = i
            while i < n - period and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            part = words[start : start + length]
            if length >= max(24, 3 * period) and all(part[q:] != part[:-q] for q in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    n_found = 0
    for _ in range(400):
        n = rng.choice([0, 1, 23, 24, 60, 200, 350])
        words = [rng.randint(1, rng.choice([1, 2, 40])) for _ in range(n)]
        for _ in range(rng.randint(0, 3)):
            if n > 30:
                a, period = rng.randrange(n), rng.randint(1, n // 3)
                for i in range(a, rng.randint(a, n)):
                    words[i] = words[a + (i - a) % period]
        found = repetition.periodic_runs(np.array(words, np.int64))
        assert found == plain_runs(words)
        n_found += len(found)
    assert n_found > 40


def test_block_matches_count_every_difference():
    rng = np.random.default_rng(3)
    words = rng.integers(1, 3, 300)
    for size, after in ((8, 0), (8, 8), (16, 16)):
        starts = np.arange(0, 240, size)
        got = set(zip(*(x.tolist() for x in repetition.block_matches(words, starts, size, after))))
        want = {
            (int(s), d)
            for s in starts
            for d in range(after, after + size + 1)
            if words[s : s + size].tolist() == words[s + d : s + d + size].tolist()
        }
        assert got == want


def test_repeated_passages_are_cut(spark, monkeypatch):
    monkeypatch.setattr("rubblemap.llm.simhash.PART", 64)
    texts = [None, "", " \x0b ", "go " * 100, "a b c " * 20 + "end", "x " + "one two\tthree\n" * 9 + "ünd " * 30, "w" * 9000]
    rows = [(i, t, "old", "kept") for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[3], (None, "b " * 24, None, None)], DOCS)
    found = repetition.collapse_repetition(frame)
    assert found.columns == ["doc_id", "text", "n_lines", "runs", "collapsed"]
    digests = {r["doc_id"]: r for r in repetition.run_digests(frame).collect()}
    assert found.count() == 9
    for r in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs
        again = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        digest = digests[r["doc_id"]]
        assert (digest["start"], digest["length"], digest["period"]) == best
        assert digest["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert digest["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
    assert digests[3]["n_runs"] == 1 and digests[5]["n_runs"] == 2


def test_the_strongest_run_is_the_first_of_equal_ones(spark):
    kind = "runs array<struct<start: long, length: long, period: long>>"
    cases = [[(0, 30, 10), (5, 33, 11), (40, 31, 10)], [(9, 24, 8), (10, 27, 9)], []]
    frame = spark.createDataFrame([(c,) for c in cases], kind).select(repetition.strongest_run(F.col("runs")).alias("best"))
    assert [r["best"] and tuple(r["best"]) for r in frame.collect()] == [(40, 31, 10), (9, 24, 8), None]


# ------------------------------------------------------------------ spelling


def plain_variants(words: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if c >= 3 and len(w) >= 5}
    letters = {c for w in n for c in w}

    def near(w):
        cut = {w[:i] + w[i + 1 :] for i in range(len(w))}
        put = {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in letters}
        changed = {w[:i] + c + w[i + 1 :] for i in range(len(w)) for c in letters}
        return (cut | put | changed) & n.keys() - {w}

    form = {}
    for w in n:
        best = min(near(w), key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near(w)), n.get(form[w]))
    return out


@pytest.mark.parametrize("tile", [3, 1024])
def test_variants_equal_those_of_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(8)
    words = ["street"] * 90 + ["streets"] * 40 + ["treets"] * 9 + ["aaaaa"] * 7 + ["aaaaaa"] * 14 + ["aaaaaaa"] * 30 + ["tiny"] * 9
    for _ in range(400):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(4, 7)))
        words += [word] * rng.randint(1, 9)
    rows = [(w,) for w in words] + [(None,)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == plain_variants(words)
    assert got["treets"][:2] == ("streets", "street")


def test_words_are_runs_of_letters(spark):
    texts = ["Ünder THE É×÷ bridge's x1y", None, "", "ÀB-cd"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = [(i, lowered(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert [tuple(r) for r in spelling.words_in(frame).collect()] == want
    assert spelling.spelling_variants(spelling.words_in(frame)).count() == 0
