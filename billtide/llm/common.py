"""Helpers shared by the text operators: words, staged tables, column clashes.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). On UTF-8
bytes that is exactly what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from billtide.session import run_dir

ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for a null or empty text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    jobs that use the rows twice compute them once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns that a result is about to add (compared as Spark does, ignoring case)."""
    taken = {name.lower() for name in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def extended(schema: StructType, fields: list[StructField]) -> StructType:
    """A schema with ``fields`` appended."""
    return StructType([*schema.fields, *fields])


def replaced(batch: pa.RecordBatch, values: dict[str, pa.Array], drop: Iterable[str] = ()) -> pa.RecordBatch:
    """A batch with columns replaced or appended by name, and others dropped."""
    columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in set(drop)}
    columns.update(values)
    return pa.RecordBatch.from_pydict(columns)
