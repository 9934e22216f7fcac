"""Masked texts against a plain version; texts and spans are made up for the test."""

from __future__ import annotations

import random

from rubblemap.llm.secrets import SPANS, without_secrets


def plainly_masked(text, spans):
    at, out = 0, ""
    for start, _, _, end in spans:
        if start >= at and end > start:
            out += text[at:start] + "[secret]"
        at = max(at, end)
    return out + text[at:]


def test_masking_at_any_position(spark):
    rng = random.Random(1)
    rows = [("ab" * 1024, [(0, 0, "x", 2048)]), ("ab" * 2048, [(0, 0, "x", 3), (3, 0, "x", 5), (4094, 0, "x", 4096)]), ("", [])]
    for n in (1, 5, 2047, 2048, 2049, 4096, 9000):
        for k in (0, 1, 2, 17, 40):
            text = "".join(rng.choice("ab é😀\n") for _ in range(n))
            starts = sorted(rng.randrange(n) for _ in range(k))
            rows.append((text, sorted((a, 0, "x", min(n, a + rng.choice([1, 3, 30, 2500]))) for a in starts)))
    many = 5000
    rows.append((("x" * 40 + " y") * many, [(i * 42, 0, "x", i * 42 + 40) for i in range(many)]))
    df = spark.createDataFrame(rows, f"text string, spans {SPANS}")
    for r in df.select("text", "spans", without_secrets(df["text"], df["spans"]).alias("masked")).collect():
        assert r["masked"] == plainly_masked(r["text"], r["spans"])
    null = spark.createDataFrame([(None, [])], f"text string, spans {SPANS}")
    assert null.select(without_secrets(null["text"], null["spans"])).first()[0] is None
