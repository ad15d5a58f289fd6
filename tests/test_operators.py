"""Operators on small frames built here, with nulls, copies and ties, checked
against brute-force Python or numpy."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloop.functions.features import band, cut, first_item, keyword_category, parse_number, split_type_and_name
from tabloop.functions.similarity import lcs_ratio_py
from tabloop.operators.clean import coerce_types, drop_duplicates, duplicate_report, filter_rows, normalize_columns
from tabloop.operators.impute import fill_cascade, fill_group_median
from tabloop.operators.profile import column_profile
from tabloop.operators.relational import complete_keys, crosstab, first_last, keep_groups, merge_all, outer_merge
from tabloop.operators.sampling import oversample, stratified_folds, stratified_split, undersample
from tabloop.operators.sequence import ordered_cumsum, row_numbers, top_k_per_group
from tabloop.operators.stats import ols_by_group


def test_ordered_cumsum_matches_python(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    summed = ordered_cumsum(df, [F.col("v").desc(), F.col("id")], ["v"], by=["g"], total_suffix="_all").collect()
    got = {r.id: r.v_cum for r in summed}
    for g in {r[1] for r in rows}:
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))
        total = 0
        for r in members:
            total += r[2]
            assert got[r[0]] == total
        assert {r.v_all for r in summed if r.g == g} == {total}


def test_row_numbers_global(spark):
    df = spark.range(0, 500).withColumn("k", (F.col("id") * 7919) % 500)
    got = row_numbers(df, [F.col("k")]).select("k", "row_number").collect()
    assert all(r.row_number == r.k + 1 for r in got)


def test_top_k_per_group_keeps_best_rows(spark):
    rows = [(g, i, float((i * 37) % 101)) for g in ("x", "y") for i in range(400)]
    df = spark.createDataFrame(rows, "g string, i long, v double").repartition(7)
    got = top_k_per_group(df, ["g"], [("v", False), ("i", True)], 5).collect()
    for g in ("x", "y"):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        assert sorted((r.i for r in got if r.g == g)) == sorted(r[1] for r in want)


def _brute_sweep(rows, t):
    tp = sum(1 for y, p in rows if y == 1 and p >= t)
    fp = sum(1 for y, p in rows if y != 1 and p >= t)
    fn = sum(1 for y, p in rows if y == 1 and p < t)
    return tp, fp, fn


def test_stratified_split_folds_and_balancing(spark):
    rows = [(i, None if i % 11 == 0 else i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, label int")
    split = stratified_split(df, "id", "label", 0.25, seed=1).collect()
    for lab in {r[1] for r in rows}:
        n = sum(1 for r in rows if r[1] == lab)
        h = sum(1 for r in split if r.label == lab and r.split == "holdout")
        assert h in (math.floor(0.25 * n), math.ceil(0.25 * n))
    again = {r.id: r.split for r in stratified_split(df, "id", "label", 0.25, seed=1).collect()}
    assert again == {r.id: r.split for r in split}
    folds = stratified_folds(df, "id", "label", 5, seed=1).collect()
    for lab in {r[1] for r in rows}:
        sizes = [sum(1 for r in folds if r.label == lab and r.fold == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    under = undersample(df.filter("label is not null"), "id", "label").groupBy("label").count().collect()
    assert len({r["count"] for r in under}) == 1
    over = oversample(df.filter("label is not null"), "id", "label").groupBy("label").count().collect()
    assert len({r["count"] for r in over}) == 1


def test_fill_cascade_levels(spark):
    rows = [(1, "a", "x", 10.0), (2, "a", "x", None), (3, "a", "y", 30.0), (4, "a", "z", None), (5, "b", None, None),
            (6, None, None, None), (7, "b", "x", 50.0)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string, v double")
    got = {r.id: (r.filled, r.fill_level) for r in fill_cascade(df, "v", ["k1", "k2"]).collect()}
    assert got[2] == (10.0, 1)
    # level 2 sees row 2 as filled at level 1: median of 10, 10, 30
    assert got[4] == (10.0, 2)
    assert got[5] == (50.0, 2)
    # overall median of 10, 10, 30, 10, 50, 50
    assert got[6] == (20.0, 3)
    assert got[1] == (10.0, 0)
    med = {r.id: r.v for r in fill_group_median(df, "v", ["k1"]).collect()}
    assert med[2] == 20.0 and med[6] is None


def test_ols_by_group_matches_numpy(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g in range(3):
        x = rng.normal(size=(200, 2))
        y = 1 + g + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.1, size=200)
        rows += [(g, float(a), float(b), float(c)) for (a, b), c in zip(x, y)]
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    got = {r.g: r for r in ols_by_group(df, "y", ["a", "b"], ["g"]).collect()}
    for g in range(3):
        sub = np.array([r[1:] for r in rows if r[0] == g])
        X = np.c_[np.ones(len(sub)), sub[:, :2]]
        beta, *_ = np.linalg.lstsq(X, sub[:, 2], rcond=None)
        assert np.allclose([got[g].intercept, got[g].coef_a, got[g].coef_b], beta)


def test_lcs_ratio_and_similar_values(spark):
    from tabloop.plans.marketing import similar_values
    assert lcs_ratio_py("unsubscribe", "unsubscribed") == pytest.approx(200 * 11 / 23)
    values = ["unsubscribe", "unsubscribed", "open", "opens", "Open", None, "click", "click "]
    df = spark.createDataFrame([(v,) for v in values], "event string")
    got = {(r.value_a, r.value_b) for r in similar_values(df, "event", 95).collect()}
    vals = sorted({v for v in values if v is not None})
    want = {(a, b) for a, b in itertools.combinations(vals, 2) if lcs_ratio_py(a, b) >= 95}
    assert got == want and ("unsubscribe", "unsubscribed") in got


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "Id long, Name string")
    assert normalize_columns(df, "snake").columns == ["id", "name"]
    rep = duplicate_report(df).first()
    assert (rep.rows, rep.distinct_rows, rep.surplus, rep.duplicate_groups) == (5, 3, 2, 2)
    firsts = drop_duplicates(df.withColumn("o", F.monotonically_increasing_id()), ["Id"], "o").count()
    assert firsts == 3
    assert filter_rows(df, ranges={"Id": (2, None)}, exclude={"Name": ["c"]}).count() == 2
    typed = coerce_types(spark.createDataFrame([("1.9",), ("x",)], "v string"), {"v": "double"}).collect()
    assert typed[0].v == 1.9 and typed[1].v is None


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k long, v long")
    b = spark.createDataFrame([(1, 100), (4, 400)], "k long, v long")
    m = merge_all([a, b], ["k"], "inner", ["", "_b"]).collect()
    assert m[0].v == 10 and m[0].v_b == 100
    o = outer_merge(a.withColumnRenamed("k", "ka"), b.withColumnRenamed("k", "kb"), "ka", "kb").collect()
    assert sorted((r.ka, r.kb) for r in o) == [(-1, 4), (1, 1), (2, -1), (3, -1)]
    assert keep_groups(a.union(a), ["k"], min_rows=2).count() == 6
    c = complete_keys(b.select("k"), a, ["k"]).collect()
    assert {r.k: r.v for r in c} == {1: 10, 4: 0}
    ev = spark.createDataFrame([(1, "email", "open"), (1, "email", "open"), (2, "push", "send")],
                               "id long, ch string, ev string")
    ct = {r.id: r for r in crosstab(ev, "id", ["ch", "ev"], "n_").collect()}
    assert ct[1].n_email_open == 2 and ct[2].n_email_open == 0
    fl = first_last(spark.createDataFrame([(1, 1, 5.0), (1, 2, 7.0), (2, 1, 3.0)], "g long, t long, v double"),
                    ["g"], "t", ["v"]).collect()
    assert len(fl) == 1 and (fl[0].first_v, fl[0].last_v) == (5.0, 7.0)


def test_feature_expressions(spark):
    df = spark.createDataFrame([(25000.0, "97%", "а b, c", "wedding car Big Name"), (None, "12 тыс", None, None),
                                (2e6, None, "x", "flat")], "v double, r string, l string, t string")
    got = df.select(band("v", [30000, 50000, 200000, 1000000], ["E", "D", "C", "B", "A"]).alias("b"),
                    cut("v", [0, 30000, 1e6], include_lowest=True).alias("c"), parse_number("r").alias("n"),
                    first_item("l").alias("f"), keyword_category("t", [("car", "auto"), ("flat", "home")], "other")
                    .alias("k"), *split_type_and_name("t")).collect()
    assert [r.b for r in got] == ["E", None, "A"]
    assert [r.c for r in got] == [0, None, None]
    assert got[0].n == pytest.approx(9.7) and got[1].n == 12.0
    assert got[0].f == "а b" and got[2].k == "home" and got[0].k == "auto"


def test_quantiles_match_numpy(spark):
    from tabloop.operators.quantiles import quantiles
    rnd = random.Random(0)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, float(rnd.randint(0, 50)), rnd.random()]))
            for _ in range(3000)] + [("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0, 0.1, 0.25, 0.5, 0.99, 1]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in quantiles(df, "v", probs, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert np.allclose(got[g], np.quantile(vals, probs))


def test_quantiles_without_values_are_null(spark):
    from tabloop.operators.quantiles import quantiles
    df = spark.createDataFrame([("a", None), ("b", 2.0)], "g string, v double")
    assert {r.g: r.q0 for r in quantiles(df, "v", [0.5], ["g"]).collect()} == {"a": None, "b": 2.0}
    assert [r.q0 for r in quantiles(df.where("false"), "v", [0.5]).collect()] == [None]


@pytest.mark.parametrize("most", [2, 3])
def test_group_figures_reach_rows_without_moving_them(spark, monkeypatch, most):
    from tabloop.operators import group_join
    monkeypatch.setattr(group_join, "BROADCAST_GROUPS", most)
    rows = spark.range(300).withColumn("g", F.least(F.col("id"), F.lit(2)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the groups' size were unknown
    try:
        joined = group_join.join_groups(rows, rows.groupBy("g").agg(F.count("id").alias("n")), ["g"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (most == 3)
        assert {(r.g, r.n) for r in joined.collect()} == {(0, 1), (1, 1), (2, 298)} and joined.count() == 300
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_column_profile_counts_each_column_by_itself(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (None, None)], "number int, word string")
    profiled = column_profile(rows, "t")
    found = {tuple(row) for row in profiled.collect()}
    assert found == {("t", "number", "int", 4, 3, 2), ("t", "word", "string", 4, 2, 2)}
    assert {tuple(row)[3:] for row in column_profile(rows.where("number > 9"), "t").collect()} == {(0, 0, 0)}
    profiled.explain()
    assert "Expand" not in capsys.readouterr().out  # no copy of each row per column
