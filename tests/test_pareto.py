import random
from decimal import Decimal

from pyspark.sql import functions as F

from stockpareto.operators import pareto


def test_running_sums_match_brute_force_with_a_hot_partition(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        part = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randint(-50, 500)) / 4
        rows.append((part, i, amount))
    df = spark.createDataFrame(rows, "p string, k int, v decimal(25,5)")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {(r.p, r.k): r.v_running for r in
           pareto.running_sums(df, ["p"], order, ["v"], n_blocks=7).collect()}
    exp = {}
    for p in {r[0] for r in rows}:
        part_rows = sorted((r for r in rows if r[0] == p),
                           key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        acc = Decimal(0)
        for r in part_rows:
            acc += r[2] or 0
            exp[(p, r[1])] = acc
    assert got == exp


def test_classify_golden_shares(spark):
    rows = [("x", 1, Decimal(500), Decimal(100)), ("x", 2, Decimal(300), Decimal(200)),
            ("x", 3, Decimal(150), Decimal(-50)), ("x", 4, Decimal(50), Decimal(50)),
            ("x", 5, None, None)]
    df = spark.createDataFrame(rows, "p string, k int, amount decimal(25,5), profit decimal(25,5)") \
              .withColumn("t_amount", F.lit(Decimal(1000))).withColumn("t_profit", F.lit(Decimal(300)))
    out = pareto.classify(df, ["p"], [F.col("amount").desc(), F.col("k")], F.col("amount").isNotNull(),
                          [("amount", "t_amount", "sales_percentage", "sold"),
                           ("profit", "t_profit", "profit_percentage", "profit")], n_blocks=3)
    got = {r.k: (r.acc_sales_percentage, r.sold_abc, r.acc_profit_percentage, r.profit_abc)
           for r in out.collect()}
    assert got == {1: (50.0, "A", 33.33333, "A"), 2: (80.0, "A", 100.0, "C"),
                   3: (95.0, "B", 83.33333, "B"), 4: (100.0, "C", 100.0, "C"),
                   5: (100.0, "C", 100.0, "C")}


def test_non_positive_total_makes_every_seller_a(spark):
    df = spark.createDataFrame([("x", 1, Decimal(5)), ("x", 2, Decimal(3))], "p string, k int, v decimal(25,5)") \
              .withColumn("t", F.lit(Decimal(-1)))
    out = pareto.classify(df, ["p"], [F.col("v").desc(), F.col("k")], F.lit(True),
                          [("v", "t", "share", "v")])
    assert {r.k: (r.share, r.acc_share, r.v_abc) for r in out.collect()} == {1: (0.0, 0.0, "A"), 2: (0.0, 0.0, "A")}
