"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is
stored and read again as the next stage's ``docs``. All but the last keep the
columns of ``documents``, whatever else they hold and are called.

Rows are documents of their own even if they share an id or have none. Null and
empty texts go through every stage: they are scored like any text, lose no lines,
are near duplicates of nothing and take no room in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm import jobs, line_dedup, mixing, near_duplicates, packing, quality_classifier
from billtide.llm.common import stage
from billtide.session import run_dir


def with_own_ids(docs: DataFrame) -> DataFrame:
    """doc_id, text, source and ``given``, a struct of all columns but the text.

    Here doc_id tells every row from all others. The documents' own ids serve
    where they do that; otherwise rows are numbered, and stored so that they keep
    their numbers.
    """
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("given")
    clashing = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
    if clashing.isEmpty():
        return docs.select("doc_id", "text", "source", given)
    return stage(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", "source", given), "numbered-documents")


def as_given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows with the columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c == "text" else F.col("given")[c].alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality classifier does not reject."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("given")
    scored = quality_classifier.score(docs.select("text", given), model)
    return as_given(scored.where(F.col("score") >= jobs.LEAST_QUALITY), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that an earlier document has; the stated length follows the text."""
    cleaned = as_given(line_dedup.deduplicate_lines(with_own_ids(docs), run_dir(spark, "line-index")), docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    rows = with_own_ids(docs)
    dropped = near_duplicates.near_duplicates(rows).where("not kept").select("doc_id")
    return as_given(rows.join(dropped, "doc_id", "left_anti"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mix the sources by their weights; documents come in the order of the mix, some more than once."""
    rows = with_own_ids(docs)
    sizes = jobs.sized(rows)
    return as_given(mixing.mixed_documents(rows, mixing.mix(sizes, mixing.source_targets(mixing.weights_in_turn(sizes)))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.default_tokenizer(), length=2048)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.documents(spark, tables)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables), name.replace(" ", "-"))
    return docs
