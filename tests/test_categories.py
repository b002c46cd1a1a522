"""Which text columns count as categories, on values made up for the test."""

from visitflow.operators.clean import category_columns


def test_exact_counts_are_never_estimates(spark):
    rows = [(str(i % 19), str(i % 20), str(i), None) for i in range(3000)]
    table = spark.createDataFrame(rows, "few string, limit string, many string, none string")
    found = {r["column"]: (r["distinct_values"], r["normalized"]) for r in category_columns(table, table.columns).collect()}
    assert found == {"few": (19, True), "limit": (20, False), "many": (None, False), "none": (0, True)}
