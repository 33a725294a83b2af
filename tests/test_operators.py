"""Operators on built rows: ids, dimension full joins, day-range sums, grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators.grids import explode_members, pad_missing
from riskloom.operators.joins import full_join_dimension
from riskloom.operators.rolling import sums_before_edges
from riskloom.operators.sequence import consecutive_ids, ordered_ids


def test_consecutive_ids_are_exact(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    out = consecutive_ids(df, "id", start=11)
    stats = out.agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.count("*")).first()
    assert tuple(stats) == (11, 1010, 1000, 1000)


def test_ordered_ids_with_hot_and_null_keys(spark):
    # Made-up keys: one key holds most rows, some keys are NULL.
    rows = [("b",)] * 500 + [("a",)] * 3 + [("c",)] * 2 + [(None,)] * 4
    df = spark.createDataFrame(rows, "k string").repartition(5)
    out = ordered_ids(df, F.col("k"), "id").collect()
    assert sorted(r.id for r in out) == list(range(1, len(rows) + 1))
    by_id = [r.k for r in sorted(out, key=lambda r: r.id)]
    assert by_id == ["c"] * 2 + ["b"] * 500 + ["a"] * 3 + [None] * 4


def test_full_join_dimension_equals_full_outer_join(spark):
    # Made-up facts and dimension with repeats, NULL keys and unmatched rows.
    facts = spark.createDataFrame(
        [(1, "x"), (1, "x"), (2, "y"), (None, "z"), (5, "w")], "fk int, fv string"
    )
    dim = spark.createDataFrame([(1, "one"), (1, "uno"), (3, "three"), (None, "nil")], "dk int, dv string")
    ours = full_join_dimension(facts, dim, "fk", "dk").select("fk", "fv", "dk", "dv")
    plain = facts.join(dim, facts["fk"] == dim["dk"], "full_outer").select("fk", "fv", "dk", "dv")

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(ours.collect(), key=key) == sorted(plain.collect(), key=key)


def test_sums_before_edges_brute_force(spark):
    # Made-up daily counts for two keys.
    base = dt.date(2025, 1, 1)
    rows = [("k1", base + dt.timedelta(days=i), i % 3 + 1) for i in range(0, 40, 2)]
    rows += [("k2", base + dt.timedelta(days=i), 5) for i in (3, 10, 11, 30)]
    rows += [("k2", None, 7)]
    daily = spark.createDataFrame(rows, "key string, d date, v long")
    start, end = base + dt.timedelta(days=5), base + dt.timedelta(days=25)
    got = sums_before_edges(daily, ["key"], "d", ["v"], start, end, {"a": 7, "b": 14}).collect()
    assert len(got) == 2 * 21
    for r in got:
        facts = [x for x in rows if x[0] == r.key and x[1] is not None]
        assert r.v_total == sum(x[2] for x in facts)
        for edge, off in (("a", 7), ("b", 14)):
            cut = r.as_of - dt.timedelta(days=off)
            assert r[f"v_before_{edge}"] == sum(x[2] for x in facts if x[1] < cut)


def test_grid_and_padding(spark):
    months = spark.createDataFrame([(2024, 1), (2024, 2)], "y int, m int")
    grid = explode_members(months, ["A", "B", "C"], "name")
    assert grid.count() == 6
    scored = spark.createDataFrame([("A", 1.0), ("A", 2.0)], "name string, s double")
    padded = pad_missing(scored, "name", ["A", "B", "C"])
    assert padded.count() == 4
    assert padded.where("name = 'B' AND s IS NULL").count() == 1
