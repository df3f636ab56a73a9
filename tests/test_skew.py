"""Test that the salted lookup join returns the same rows as a plain join."""

import pytest

from holdfast.operators.skew import lookup_join, salted_join
from tests.support.compare import assert_same_table, broadcast_columns


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("row_count", [None, "n"])
def test_salted_lookup_join_matches_plain_join(
    spark, table, as_if_large, how, row_count
):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = table(
        "key bigint, value string, n int",
        (0, "a", 1000),
        (0, "b", 1000),
        (4, "c", 1),
        (None, "d", None),
    )
    assert_same_table(
        lookup_join(df, lookup_df, ["key"], ["id"], how, row_count),
        df.join(lookup_df, "key", how),
    )


def test_only_lookup_join_broadcasts_small_table(spark):
    df = spark.range(100)
    lookup_df = spark.range(3).selectExpr("id", "string(id) AS value")
    assert "value" in broadcast_columns(lookup_join(df, lookup_df, ["id"], ["id"]))
    assert "value" not in broadcast_columns(salted_join(df, lookup_df, ["id"], ["id"]))
