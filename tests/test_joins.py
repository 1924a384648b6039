from stockpareto.operators import joins


def test_tasks_of_a_large_lookup_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    lines = spark.range(2000).selectExpr("id AS line", "IF(id % 10 = 0, NULL, id % 700) AS k")
    names = spark.range(600).selectExpr("id AS k", "CAST(id AS string) AS name")
    spread = joins.spread(lines, ["k"], 2000)
    assert spread.rdd.getNumPartitions() == 20
    assert joins.spread(lines, ["k"], 300) is lines
    found = joins.left_lookup(lines, names, ["k"], 2000).collect()
    assert sorted((r.line, r.name) for r in found) == [
        (i, str(i % 700) if i % 10 and i % 700 < 600 else None) for i in range(2000)]
