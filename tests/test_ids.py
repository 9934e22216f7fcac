"""Surrogate ids and global ranks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rubblemap.operators.ids import assign_ids, global_row_number, number_stored_rows


def test_assign_ids_dense_unique_and_stable_with_many_copies(spark):
    # One row repeated many times stands for a hot group of copies.
    rows = [(i % 7, f"n{i % 3}", [1, i % 2]) for i in range(50)] + [(99, "hot", [0])] * 300 + [(None, None, None)] * 3
    df = spark.createDataFrame(rows, "k long, s string, a array<int>")
    first = assign_ids(df, ["k"], out="id", start=F.lit(10)).collect()
    again = assign_ids(df, ["k"], out="id", start=10).collect()
    assert sorted(r["id"] for r in first) == list(range(10, 10 + len(rows)))

    def key(r):
        return (r["k"], r["s"], tuple(r["a"]) if r["a"] is not None else None)

    assert Counter(map(key, first)) == Counter((k, s, tuple(a) if a is not None else None) for k, s, a in rows)
    assert sorted((r["id"], key(r)) for r in first) == sorted((r["id"], key(r)) for r in again)


def test_global_row_number_matches_sort(spark):
    rows = [(i, float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r["id"]: r["rank"] for r in global_row_number(df, [F.col("v").desc(), F.col("id").asc()], partitions=5).collect()}
    want = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_stored_rows_get_unique_repeatable_ids(spark, tmp_path):
    spark.range(100).selectExpr("id AS v", "id % 3 AS k").repartition(5).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    first = {r["v"]: r["id"] for r in number_stored_rows(table, start=7).collect()}
    assert sorted(first.values()) == list(range(7, 107))
    kept = {r["v"]: r["id"] for r in number_stored_rows(table.filter("k = 1"), start=7).collect()}
    assert len(kept) == 33 and len(set(kept.values())) == 33 and min(kept.values()) >= 7
    assert number_stored_rows(table.filter("v < 0")).count() == 0
