"""Inputs slightly off the expected form must neither vanish nor pass unnoticed. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from billtide.functions.dates import parse_charge_start
from billtide.functions.jsontext import is_json_object
from billtide.functions.money import exact_sum, money
from billtide.functions.urls import account_url, container_path, url_path_key
from billtide.sources.exports import usage_records


def test_large_amounts_are_summed_and_larger_ones_stop_the_job(spark):
    amounts = spark.createDataFrame([(1e19,), (5.0,), (float("nan"),), (None,)], "amount double")
    assert amounts.agg(money(exact_sum(F.col("amount")))).first()[0] == 1e19 + 5
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1e20,)], "amount double").agg(exact_sum(F.col("amount"))).collect()


@pytest.mark.parametrize(
    ("line", "expected"),
    [('{"a":1}', True), (' {"a":{"b":[1]}} ', True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False), ('{"a":', False), ("[1]", False), ("3", False), (None, False)],
)
def test_only_exactly_one_json_object_counts(spark, line, expected):
    assert spark.createDataFrame([(line,)], "line string").select(is_json_object(F.col("line"))).first()[0] is expected


def test_a_corrupt_line_fails_even_a_count(spark):
    schema = "snapshot string, blob_path string, line_no long, line string"
    good = ("202407200000", "https://x.example/f", 1, '{"CustomerId":"c"}')
    cut = ("202407200000", "https://x.example/f", 2, '{"CustomerId":"c"')
    assert usage_records(spark.createDataFrame([good], schema)).count() == 1
    with pytest.raises(Exception, match="corrupt usage export line"):
        usage_records(spark.createDataFrame([good, cut], schema)).count()


def test_paths_keep_characters_that_url_parsers_refuse(spark):
    url = F.lit("http://acct.example:80/root/a file|1.json.gz")
    row = spark.range(1).select(url_path_key(url), account_url(url), container_path(url), account_url(F.lit("root/a"))).first()
    assert tuple(row) == ("root/a file|1.json.gz", "https://acct.example:80", "root/a file|1.json.gz", None)


def test_a_charge_date_with_a_trailing_newline_is_rejected(spark):
    texts = spark.createDataFrame([("2024-07-01T00:00:00Z\n",), ("2024-07-01T00:00:00Z",)], "t string")
    assert [row[0] is None for row in texts.select(parse_charge_start(F.col("t"))).collect()] == [True, False]
