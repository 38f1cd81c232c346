"""Loads neither lose nor alter text, and a failed load changes no table. All export text here is made up."""

import pytest

from hirelake.plans import rebuild
from hirelake.sources import  tables


def lines(spark, name, text):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_a_failed_rebuild_leaves_every_table_and_a_rerun_succeeds(spark):
    def exports(count):
        csv = lines(spark, "employee_counts/a.csv", f"company_id,employee_count,follower_count,time_recorded\n7,{count},1,1700000000")
        return csv, lines(spark, "companies/a.json", '[{"company_id": "7", "name": "Made Up Ltd"}]')

    database = "safe_loads"
    before = {r.table_name: r.row_count for r in rebuild.rebuild_from_lines(spark, *exports(5), database).collect()}
    assert before["companies"] == before["employee_counts"] == 1 and before["industries"] == 10
    with pytest.raises(Exception, match="cannot read"):
        rebuild.rebuild_from_lines(spark, *exports("many"), database)
    assert {name: spark.table(f"{database}.{name}").count() for name in before} == before
    rebuild.rebuild_from_lines(spark, *exports(6), database)
    assert spark.table(f"{database}.employee_counts").first().employee_count == 6


def test_a_failed_write_keeps_the_stored_table(spark):
    kept = tables.stored_as(spark.range(3).toDF("n"), "safe_loads", "numbers")
    assert kept.count() == 3
    with pytest.raises(Exception):
        tables.stored_as(spark.range(3).selectExpr("raise_error('made to fail') n"), "safe_loads", "numbers")
    assert spark.table("safe_loads.numbers").count() == 3


def test_a_table_switches_to_its_new_version_in_place(spark):
    """Readers that began with the earlier version finish with it; other columns replace the table."""
    first = tables.stored_as(spark.range(3).toDF("n"), "safe_loads", "versions")
    second = tables.stored_as(spark.range(5).toDF("n"), "safe_loads", "versions")
    assert (first.count(), second.count(), spark.table("safe_loads.versions").count()) == (3, 5, 5)
    third = tables.stored_as(spark.createDataFrame([("it's",)], "word string"), "safe_loads", "versions")
    assert third.first().word == spark.table("safe_loads.versions").first().word == "it's"
    assert not [t.name for t in spark.catalog.listTables("safe_loads") if "__" in t.name]
