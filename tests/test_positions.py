"""Distributed positions against brute-force definitions."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.operators.positions import number_rows, order_statistics


def test_number_rows_matches_row_number(spark):
    rnd = random.Random(3)
    # A hot key: a third of the rows share key 0, told apart by the second column.
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 50), i, None if i % 17 == 0 else f"t{i % 7}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int, s string").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("v")]
    got = {(r.k, r.v): (r.rn, r.n) for r in number_rows(df, order, "rn", "n").collect()}
    want = {(r.k, r.v): (r.rn, 3000) for r in
            df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, ["k"]).count() == 0


def test_order_statistics_with_repeats(spark):
    rnd = random.Random(5)
    values = [Decimal(rnd.choice(["0.01", "5.00", "5.00", "5.00", "19.99", "250.10", "-3.50",
                                  "1000000.00", str(rnd.randint(1, 10**6) / 100)]))
              for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "amount decimal(18,2)").repartition(5)
    ks = [1, 2, 500, 1000, 1999, 2000, 2001, 0]
    stats = order_statistics(df, "amount", lambda n: {f"k{k}": F.lit(k) for k in ks}).first()
    ordered = sorted(values)
    for k in ks:
        want = ordered[k - 1] if 1 <= k <= len(ordered) else None
        assert stats[f"k{k}"] == want, k
    assert stats.n == 2000
