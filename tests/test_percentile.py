"""The radix-selection percentile equals Spark's exact percentile, whatever the grouping."""

import random

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headroom.operators.percentile import exact_percentile


def builtin(df, p):
    return sorted(
        df.groupBy("g").agg(F.percentile("x", p).alias("v")).where("v is not null").collect(),
        key=lambda r: (r.g is None, r.g),
    )


def ours(df, p):
    return sorted(exact_percentile(df, ["g"], "x", p, "v").collect(), key=lambda r: (r.g is None, r.g))


def test_worked_example(spark):
    df = spark.createDataFrame([("a", v) for v in (1, 2, 3, 10)], "g string, x long")
    assert exact_percentile(df, ["g"], "x", 0.95, "v").collect()[0].v == pytest.approx(8.95)


def test_odd_groups(spark):
    random.seed(3)
    rows = []
    for g in ["a", "b", None, "c"]:
        for _ in range(random.choice([1, 2, 7, 400])):
            rows.append((g, random.choice([0, 1, 10**12, -3, None, random.randint(0, 10**10)])))
    rows += [("empty", None), ("hot", 5)] + [("hot", random.randint(0, 2**40)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, x long")
    for p in (0.0, 0.5, 0.95, 0.99, 1.0):
        assert ours(df, p) == builtin(df, p)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-(2**40), 2**40)), min_size=1, max_size=60),
    st.sampled_from([0.0, 0.25, 0.95, 1.0]),
)
def test_matches_builtin(spark, rows, p):
    df = spark.createDataFrame(rows, "g string, x long")
    assert ours(df, p) == builtin(df, p)
