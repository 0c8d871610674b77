"""Months published beside the old ones: readers see one version or the other. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from billtide.schemas import USAGE_TABLE_COLUMNS
from billtide.sinks.usage_table import EmptyBatchError, UsageTable


@pytest.fixture()
def table(spark, scratch):
    return UsageTable(spark, f"{scratch}/usage").create_if_absent()


def rows_for(table, *rows):
    kinds = {field.name: field.dataType for field in table.read().schema}
    made = table.spark.createDataFrame(list(rows) or [("2024-07-01", "x")], "month string, customer string")
    if not rows:
        made = made.limit(0)
    known = {"billing_month": F.col("month"), "CustomerId": F.col("customer")}
    return made.select(*[known.get(name, F.lit(None)).cast(kinds[name]).alias(name) for name in USAGE_TABLE_COLUMNS])


def held(df):
    return sorted((str(row["billing_month"]), row["CustomerId"]) for row in df.select("billing_month", "CustomerId").collect())


JUNE, JULY = "2024-06-01", "2024-07-01"


def test_readers_keep_the_version_they_began_with(table):
    table.replace(rows_for(table, (JUNE, "a"), (JULY, "b")))
    table.publish(rows_for(table, (JULY, "b")))
    planned = table.read().select(F.col("billing_month").cast("string"), "CustomerId")
    before = sorted(map(tuple, planned.collect()))
    assert before == [(JUNE, "a"), (JULY, "b")]
    table.publish(rows_for(table, (JULY, "c"), (JULY, "c")))
    assert sorted(map(tuple, planned.collect())) == before  # reads the files it was planned over
    assert held(table.read()) == [(JUNE, "a"), (JULY, "c"), (JULY, "c")]


def test_failed_and_empty_batches_change_nothing(table):
    table.publish(rows_for(table, (JULY, "b")))
    with pytest.raises(EmptyBatchError):
        table.publish(rows_for(table))
    broken = rows_for(table, (JULY, "c"), (JULY, "d")).withColumn(
        "CustomerId", F.when(F.col("CustomerId") == "d", F.raise_error(F.lit("made to fail"))).otherwise(F.col("CustomerId"))
    )
    with pytest.raises(Exception, match="made to fail"):
        table.publish(broken)
    assert held(table.read()) == [(JULY, "b")]


def test_published_months_are_found_again_and_can_be_changed(spark, table):
    def reopened():
        spark.sql(f"DROP TABLE `{table.name}`")  # a catalog that forgets; the files stay
        return held(UsageTable(spark, table.location).create_if_absent().read())

    table.replace(rows_for(table, (JUNE, "a"), (JULY, "b")))
    table.publish(rows_for(table, (JULY, "c")))
    table.publish(rows_for(table, (JULY, "d")))
    assert reopened() == [(JUNE, "a"), (JULY, "d")]
    table.append(rows_for(table, (JULY, "e")))
    assert reopened() == held(table.read()) == [(JUNE, "a"), (JULY, "d"), (JULY, "e")]
    table.replace(rows_for(table, (JULY, "f")))
    assert reopened() == [(JUNE, "a"), (JULY, "f")]
    table.delete_month(JULY)
    assert reopened() == held(table.read()) == [(JUNE, "a")]
