"""Column roles and distinct values. All rows are made up for the tests."""

from caseflow.operators import prep as P


def test_distinct_values_of_columns_of_any_type(spark):
    rows = spark.createDataFrame(
        [(1, 0.0, "a", None), (1, -0.0, "b", None), (2, float("nan"), "A", None), (None, float("nan"), None, None)],
        "whole int, part double, word string, never string")
    found = {row.column_name: (row.kind, row.distinct_values, row.selected)
             for row in P.low_cardinality(rows, rows.columns, limit=3).collect()}
    assert found == {"whole": ("numeric", 2, True), "part": ("numeric", 2, True),
                     "word": ("categorical", 3, False), "never": ("categorical", 0, True)}


def test_roles_keep_other_columns_without_a_join(spark):
    tickets = spark.createDataFrame([(1, "It fails", "Bug", "Low", "Router")], "ticket_id long, description string, category string, priority string, product string")
    assert P.project_roles(tickets, others=["product"]).collect() == [(1, "It fails", "Bug", "Low", "Router")]
