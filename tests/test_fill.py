"""The tree-scan forward fill equals one running window, at any fan-out."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionlog.operators import fill
from sessionlog.operators.fill import forward_fill, key_ranges
from sessionlog.plans.storage import write_table


def fill_plain(df, values, order, scope=()):
    """The same fill as one running window over each scope group."""
    w = Window.partitionBy(*scope).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in values else F.col(c) for c in df.columns])


def _rows(seed: int, n: int, wide: bool = True):
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        f = rnd.choice([1, 2, 3, 7, 1000, 2**40 if wide else 300, -5])
        line = rnd.choice([rnd.randrange(0, 40), rnd.randrange(0, 2**33 if wide else 5000)])
        if (f, line) in seen:
            continue
        seen.add((f, line))
        scope = rnd.choice([0, 1, 2])
        v = rnd.choice([None, None, None, "", "a", "b", " c"])
        d = rnd.choice([None, None, 5, 6])
        rows.append((f, line, scope, v, d))
    return rows


@pytest.mark.parametrize(("fan_bits", "wide"), [(3, False), (12, True), (20, True)])
@pytest.mark.parametrize("scoped", [False, True])
def test_tree_fill_equals_window(spark, fan_bits, wide, scoped):
    df = spark.createDataFrame(_rows(fan_bits * 7 + scoped, 300, wide), "f long, l long, s int, v string, d int")
    scope = ["s"] if scoped else []
    want = sorted(fill_plain(df, ["v", "d"], ["f", "l"], scope=scope).collect())
    measured = key_ranges(df, ["f", "l"])
    for ranges in (measured, None):
        got = forward_fill(df, ["v", "d"], ["f", "l"], scope=scope, fan_bits=fan_bits, ranges=ranges)
        assert got.columns == df.columns
        assert sorted(got.collect()) == want


def test_fill_within_session_scope(spark):
    df = spark.createDataFrame(_rows(11, 200, wide=False), "f long, l long, s int, v string, d int")
    got = forward_fill(df, ["v"], ["l"], scope=["f"], fan_bits=2, ranges=list(key_ranges(df, ["l"])))
    want = fill_plain(df, ["v"], ["l"], scope=["f"])
    assert sorted(got.collect()) == sorted(want.collect())


def test_fill_empty_input(spark):
    df = spark.createDataFrame([], "f long, l long, v string")
    assert forward_fill(df, ["v"], ["f", "l"]).count() == 0


def test_tree_depth_follows_key_ranges():
    from sessionlog.operators.fill import _steps

    assert len(_steps([16], 20)) == 1
    assert len(_steps([37, 16], 20)) == 3
    assert len(_steps([63, 63], 20)) == 8


def test_small_inputs_take_the_tree_too(spark, monkeypatch):
    monkeypatch.setattr(fill, "write_table", lambda df, name: df)
    df = spark.createDataFrame([(1, 1, "a"), (2**40, 2**40, None)], "f long, l long, v string")
    plan = forward_fill(df, ["v"], ["f", "l"])._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_loc_v" in line]
    assert windows and all("_L1_" in line for line in windows)


def test_input_is_read_once(spark, monkeypatch, tmp_path):
    steps = []

    def written(df, name):
        steps.append(df)
        return write_table(df, name)

    monkeypatch.setattr(fill, "write_table", written)
    spark.createDataFrame(_rows(3, 200), "f long, l long, s int, v string, d int").write.parquet(str(tmp_path / "input"))
    df = spark.read.parquet(str(tmp_path / "input"))
    for fan_bits in (3, 20):
        steps.clear()
        steps.append(forward_fill(df, ["v"], ["f", "l"], fan_bits=fan_bits, ranges=[(-5, 2**40), (0, 2**33)]))
        reading = [step for step in steps if any("/input/" in file for file in step.inputFiles())]
        assert len(reading) == 1
        assert reading[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_rows_that_lack_no_value_are_not_joined(spark):
    df = spark.createDataFrame([(f, i, "a" if i % 3 else None) for f in range(9) for i in range(9)], "f long, i long, v string")
    filled = forward_fill(df, ["v"], ["f", "i"], fan_bits=2)
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(_loc_v)" in plan and "PushedFilters: [IsNotNull(_loc_v)" in plan
    assert sorted(map(str, filled.collect())) == sorted(map(str, fill_plain(df, ["v"], ["f", "i"]).collect()))
