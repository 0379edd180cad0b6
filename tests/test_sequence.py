"""The skew-safe running count and neighbour lookups against plain windows, with slices far
smaller than a key so that every key spans many slices."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.operators.sequence import neighbours, running_count


def _data(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", "c"]), i, rnd.random() < 0.4) for i in range(600)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "k string, o long, flag boolean")


def test_running_count_matches_window(spark):
    df = _data(spark)
    got = running_count(df, ["k"], [F.col("o")], "n", weight=F.col("flag"), total="t",
                        slice_col=F.floor(F.col("o") / 17), also={"all_before": None})
    w = Window.partitionBy("k").orderBy("o")
    ref = df.select("k", "o",
                    F.coalesce(F.sum(F.col("flag").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0)).alias("n"),
                    (F.row_number().over(w) - 1).alias("all_before"),
                    F.sum(F.col("flag").cast("int")).over(Window.partitionBy("k")).alias("t"))
    a = sorted(tuple(r) for r in got.select("k", "o", "n", "all_before", "t").collect())
    b = sorted(tuple(r) for r in ref.collect())
    assert a == b


def test_running_count_of_copies(spark):
    df = _data(spark)
    counted = [running_count(rows, ["k"], [F.col("o")], "n", total="t", slice_col=F.floor(F.col("o") / 17), once=once)
               for rows, once in ((df, False), (df.unionByName(df.filter("flag")), True))]
    a, b = (sorted(tuple(r) for r in found.select("k", "o", "n", "t").collect()) for found in counted)
    assert a == b and len(a) == 600


def test_neighbours_match_lag_and_lead(spark):
    df = _data(spark)
    got = neighbours(df, ["k"], [F.col("o")], ["o"], slice_col=F.floor(F.col("o") / 13))
    w = Window.partitionBy("k").orderBy("o")
    ref = df.select("k", "o", F.lag("o").over(w).alias("p"), F.lead("o").over(w).alias("n"))
    a = sorted((r["k"], r["o"], r["_prev"] and r["_prev"]["o"], r["_next"] and r["_next"]["o"]) for r in got.collect())
    b = sorted(tuple(r) for r in ref.collect())
    assert a == b
