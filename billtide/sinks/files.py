"""CSV, Parquet and text outputs.

Partitioned outputs are written with dynamic partition overwrite, so a rerun
replaces only the partitions it writes and leaves the others in place.
Before a partitioned write the rows are rebalanced on the partition columns:
adaptive execution then merges small pieces and splits a hot partition (one
huge invoice or month) across several tasks instead of one.

The CSV dialect keeps text intact: quotes are escaped by doubling, leading and
trailing spaces are kept, and values with commas, quotes or newlines are
quoted. A null is an empty field and empty text a pair of quotes, so both can be
read back. Doubles are written as plain decimal text (``41606828.14``, not
``4.160682814E7``) where 18 places hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# What an empty pair of quotes is read as at first: a private character, as Spark takes empty text for null.
_QUOTED_NOTHING = "\ue000"


def _prepare(df: DataFrame, partition_by: Sequence[str], single_file: bool, rebalance: bool) -> DataFrame:
    if single_file:
        return df.coalesce(1)
    if partition_by and rebalance:
        return df.hint("rebalance", *partition_by)
    return df


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str], single_file: bool, rebalance: bool = True):
    writer = _prepare(df, partition_by, single_file, rebalance).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    return writer


def plain_number(value: Column) -> Column:
    """A double as plain decimal text: its shortest digits, no exponent.

    Values beyond 20 integer digits or 18 places, NaN and infinities keep Spark's own text.
    """
    plain = value.try_cast(T.DecimalType(38, 18))
    text = F.when(plain.cast("double") == value, plain.cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(value.isNull(), F.lit(None)).otherwise(F.coalesce(trimmed, value.cast("string")))


def _plain_doubles(df: DataFrame) -> DataFrame:
    kinds = (T.DoubleType, T.FloatType)
    return df.select(
        *[
            plain_number(F.col(f.name)).alias(f.name) if isinstance(f.dataType, kinds) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    single_file: bool = False,
) -> str:
    """Write ``df`` as CSV with a header; nested columns must be text already.

    ``single_file`` is for small reports only (it funnels rows through one
    task).
    """
    _writer(_plain_doubles(df), mode, partition_by, single_file).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV output written by :func:`write_csv` (multi-line values allowed)."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", _QUOTED_NOTHING)
    df = (reader if schema is None else reader.schema(schema)).csv(path)
    return df.select(
        *[F.when(F.col(f"`{f.name}`") == _QUOTED_NOTHING, "").otherwise(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema]
    )


def written_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as CSV and return it as read back from there, with its own columns and types."""
    write_csv(df, path, partition_by)
    return read_csv(df.sparkSession, path, df.schema).select(df.columns)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    rebalance: bool = True,
) -> str:
    """Write ``df`` as Parquet; partitioned writes replace only their partitions.

    Pass ``rebalance=False`` when ``df`` is already distributed and sorted
    the way the files should be laid out.
    """
    _writer(df, mode, partition_by, False, rebalance).parquet(path)
    return path


def write_text(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    rebalance: bool = True,
) -> str:
    """Write the single text column of ``df`` (plus partition columns) as plain text.

    Pass ``rebalance=False`` when ``df`` is already distributed and sorted
    the way the files should be laid out.
    """
    _writer(df, mode, partition_by, False, rebalance).text(path)
    return path
