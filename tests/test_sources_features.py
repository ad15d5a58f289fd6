"""Readers and writers (exact round trips), encoders, VIF pruning and phi-K on small frames built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloop.functions.features import one_hot, ordinal_encode, row_time_span
from tabloop.operators.relational import missing_levels, stack
from tabloop.plans.steel import centered_gram, vif_pruning_steps
from tabloop.sources.store import materialize, read_delimited, read_first_available, write_table


def test_delimited_round_trip_with_decimal_comma(spark):
    folder = tempfile.mkdtemp(prefix="tabloop-test-csv-")
    path = os.path.join(folder, "flats.tsv")
    with open(path, "w") as fh:
        fh.write("\tprice\tarea\tfirst_day\n0\t100\t3,5\t2019-01-02T00:00:00\n1\t\tx\tnot a date\n")
    df = read_delimited(spark, path, sep="\t", decimal_comma=["area"], date_columns=["first_day"]).collect()
    assert "_c0" not in df[0].asDict()
    assert df[0].area == 3.5 and df[0].first_day == dt.datetime(2019, 1, 2)
    assert df[1].area is None and df[1].first_day is None


def test_write_table_round_trips(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, None)], "id long, s string, v double")
    for fmt in ("parquet", "csv", "json"):
        out = os.path.join(tempfile.mkdtemp(prefix="tabloop-test-out-"), fmt)
        write_table(df, out, fmt)
        reader = spark.read.schema(df.schema)
        back = reader.option("header", "true").csv(out) if fmt == "csv" else reader.format(fmt).load(out)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_first_available_and_materialize(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="tabloop-test-"), "absent")
    df = read_first_available([lambda: spark.read.parquet(missing), lambda: spark.range(3)])
    assert df.count() == 3
    target = os.path.join(tempfile.mkdtemp(prefix="tabloop-test-"), "stored")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert materialize(spark, build, target).count() == 5
    assert materialize(spark, build, target).count() == 5
    assert len(calls) == 1


def test_encoders(spark):
    df = spark.createDataFrame([(1, "b", 10), (2, "a", 5), (3, "c", 7), (4, None, 1)], "id long, c string, t long")
    enc, levels = one_hot(df, ["c"], drop_first=True)
    assert levels == {"c": ["a", "b", "c"]} and "c_a" not in enc.columns
    rows = {r.id: (r.c_b, r.c_c) for r in enc.collect()}
    assert rows[1] == (1, 0) and rows[2] == (0, 0) and rows[4] == (0, 0)
    new = spark.createDataFrame([(9, "z", 0)], "id long, c string, t long")
    assert one_hot(new, ["c"], levels=levels)[0].first().c_b == 0
    coded, codes = ordinal_encode(df, ["c"])
    assert {r.id: r.c_code for r in coded.collect()} == {1: 1, 2: 0, 3: 2, 4: -1}
    first_seen, _ = ordinal_encode(df, ["c"], order="appearance", by="t")
    assert {r.id: r.c_code for r in first_seen.collect()} == {4: -1, 2: 0, 3: 1, 1: 2}


def test_row_time_span(spark):
    t0 = dt.datetime(2020, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([(t0, t0 + dt.timedelta(seconds=30), None, t0 + dt.timedelta(seconds=90))],
                               "a timestamp, b timestamp, c timestamp, d timestamp")
    r = df.select(*[v.alias(k) for k, v in row_time_span(["a", "b", "c", "d"]).items()]).first()
    assert r.span_sec == 90 and r.mean_gap_sec == 45


def test_stack_and_missing_levels(spark):
    a = spark.createDataFrame([(1, 2.0, "x")], "k long, v double, s string")
    b = spark.createDataFrame([(3, 4.0)], "k long, v double")
    tagged = stack([a, b], tag="source", tags=["a", "b"]).collect()
    assert [r.source for r in tagged] == ["a", "b"] and tagged[1].s is None
    numeric = stack([a, b], common_numeric=True)
    assert numeric.columns == ["k", "v"]
    gaps = missing_levels(spark, spark.createDataFrame([(1,), (3,), (3,)], "age long"), "age", 0, 4)
    assert sorted(r.age for r in gaps.collect()) == [0, 2, 4]


def test_vif_pruning_against_numpy(spark):
    rng = np.random.default_rng(2)
    x1 = rng.normal(size=400)
    x2 = rng.normal(size=400)
    x3 = x1 * 2 + x2 + rng.normal(scale=0.01, size=400)
    x4 = rng.normal(size=400)
    const = np.ones(400)
    cols = ["x1", "x2", "x3", "x4", "const"]
    df = spark.createDataFrame([tuple(map(float, r)) for r in np.c_[x1, x2, x3, x4, const]],
                               ", ".join(f"{c} double" for c in cols))
    gram, n = centered_gram(df, cols)
    steps = vif_pruning_steps(gram, cols)
    X = np.c_[x1, x2, x3, x4]

    def vif(j, keep):
        others = [k for k in keep if k != j]
        A = np.c_[np.ones(400), X[:, others]]
        beta, *_ = np.linalg.lstsq(A, X[:, j], rcond=None)
        r2 = 1 - ((X[:, j] - A @ beta) ** 2).sum() / ((X[:, j] - X[:, j].mean()) ** 2).sum()
        return 1 / (1 - r2)

    assert n == 400 and steps[0][1] == "x3" and steps[0][2] == pytest.approx(vif(2, [0, 1, 2, 3]), rel=1e-6)
    assert len(steps) == 1


def test_generic_repairs_trims_scalers_and_series(spark):
    from tabloop.ml.scaling import apply_scaler, fit_scaler, invert_scaler
    from tabloop.operators.clean import repair_by_ratio, trim_quantiles
    from tabloop.operators.profile import target_correlations
    from tabloop.operators.timeseries import add_lags, resample, rolling_mean
    df = spark.createDataFrame([(1, 10.0, 5.0), (2, 20.0, -1.0), (3, 30.0, 10.0), (4, 40.0, None)],
                               "id long, a double, r double")
    k = (25.0 / ((5.0 - 1.0 + 10.0) / 3)) - 1
    fixed = {row.id: row.r for row in repair_by_ratio(df, "r", "a").collect()}
    assert fixed[2] == pytest.approx(20.0 * k) and fixed[1] == 5.0
    assert trim_quantiles(df, ["a"], 0.5).count() == 2
    stats = fit_scaler(df, ["a"], "standard")
    assert stats["a"] == pytest.approx((25.0, float(np.std([10, 20, 30, 40]))))
    scaled = apply_scaler(df, stats).withColumnRenamed("a", "p")
    back = invert_scaler(scaled, "p", stats["a"]).orderBy("id").collect()
    assert [row.p for row in back] == pytest.approx([10.0, 20.0, 30.0, 40.0])
    corr = target_correlations(df.withColumn("t", F.col("a") * 2), "t", ["a", "r"]).collect()
    assert corr[0].feature == "a" and corr[0].strength == "very strong"
    t0 = dt.datetime(2020, 1, 1)
    ts = spark.createDataFrame([(1, t0, 2), (1, t0 + dt.timedelta(minutes=10), 3), (1, t0 + dt.timedelta(hours=2), 4)],
                               "z int, ts timestamp, n int")
    hourly = resample(ts, "ts", "n", "hour", ["z"]).orderBy("period").collect()
    assert [row.n for row in hourly] == [5, 0, 4]
    lagged = rolling_mean(add_lags(resample(ts, "ts", "n", "hour", ["z"]), "n", "period", 1, ["z"]),
                          "n", "period", 2, ["z"]).orderBy("period").collect()
    assert [row.lag_1 for row in lagged] == [None, 5, 0] and lagged[2].rolling_mean == 2.5
