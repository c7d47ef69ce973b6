"""Extracts of several sites in one table. All rows are made up for the test."""

from __future__ import annotations

from quaylake.plans.sites import combine_sites, common_schema


def test_a_third_site_with_new_and_wider_columns_loses_no_value(spark):
    extracts = {
        "A": spark.createDataFrame([(1, 5, None)], "gkey int, weight int, note void"),
        "B": spark.createDataFrame([(2**40, 1.5, "x")], "GKEY bigint, weight double, note string"),
        "C": spark.createDataFrame([("K7", 2.5, True)], "gkey string, weight float, hazard boolean"),
    }
    assert common_schema(extracts) == [("gkey", "string"), ("weight", "double"), ("note", "string"), ("hazard", "boolean")]
    rows = [tuple(r) for r in combine_sites(extracts).collect()]
    assert rows == [("A", "1", 5.0, None, None), ("B", str(2**40), 1.5, "x", None), ("C", "K7", 2.5, None, True)]
