"""Connected components: results, and joins that keep growing tables away from the driver."""

from stockpareto.llm import components, simhash


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_no_links(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 110)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(k, 0) for k in range(21)] + [(k, 100) for k in range(100, 110)]
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_no_table_that_grows_is_broadcast(spark):
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    assert "Broadcast" not in _plan(components._small_star(components._large_star(links)))
    docs = spark.createDataFrame([(k, f"made up words of text {k % 3}") for k in range(9)], "doc_id long, text string")
    assert "Broadcast" not in _plan(simhash.near_duplicates(docs))
    assert "Broadcast" not in _plan(simhash.drop_near_duplicates(docs))
