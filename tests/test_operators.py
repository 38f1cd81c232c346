"""Generic operators on small frames built here, odd rows included."""

from hirelake.operators import (
     paginate, top_k, top_k_per_group, with_industry_labels,
)


def test_top_k_breaks_ties_by_keys_nulls_last(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 1), ("d", None)], "k string, m bigint")
    assert [tuple(r) for r in top_k(df, "m", ["k"], 4).collect()] == [("a", 2), ("b", 2), (None, 2), ("c", 1)]


def test_top_k_per_group_keeps_null_group_and_limits(spark):
    rows = [("g1", "t%d" % i, i) for i in range(15)] + [(None, "x", 1), (None, "y", 1)]
    df = spark.createDataFrame(rows, "g string, t string, m bigint")
    got = top_k_per_group(df, "g", "m", ["t"], 10).collect()
    g1 = sorted((r.rank, r.t) for r in got if r.g == "g1")
    assert len(g1) == 10 and g1[0] == (1, "t14")
    assert sorted((r.rank, r.t) for r in got if r.g is None) == [(1, "x"), (2, "y")]


def test_paginate_past_the_end_is_empty(spark):
    df = spark.createDataFrame([(str(i),) for i in range(7)] + [(None,)], "k string")
    assert [tuple(r) for r in paginate(df, ["k"], 1, 5).collect()] == [("5", 6), ("6", 7), (None, 8)]
    assert paginate(df, ["k"], 2, 5).count() == 0


def test_labels_inner_and_left(spark):
    df = spark.createDataFrame([("IND001",), ("ind001",), (None,), ("IND002 ",)], "industry_id string")
    assert [r.industry_name for r in with_industry_labels(df).collect()] == ["Technologie"]
    left = with_industry_labels(df, how="left").collect()
    assert len(left) == 4 and sum(r.industry_name is not None for r in left) == 1


def _hinted(df) -> bool:
    plan = df._jdf.queryExecution().analyzed().toString()
    return "ResolvedHint" in plan and "broadcast" in plan
