"""Stage billed usage pages in a table as they arrive.

Each micro-batch adds its pages to the staging table under its batch id with
partition overwrite, so a batch replayed after a restart replaces itself.
Copies of a page may arrive in any order; readers take the copy fetched last,
so the staged records do not depend on the order, the batches or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.plans.common import output_dir_for, periods_of
from billtide.plans.usage_pages import page_records
from billtide.session import apply_sql_defaults
from billtide.sinks.files import write_parquet
from billtide.sources.lines import unique_line_pages
from billtide.streaming.row_counts import read_parquet_stream


def stage_usage_pages(
    spark: SparkSession, tables_dir: str, source: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Stage all usage pages that have arrived; returns one row per staged usage item.

    ``source`` is the folder that pages land in (the ``usage_pages`` table by
    default). A rerun with the same ``output_dir`` resumes from its checkpoint.
    """
    apply_sql_defaults(spark)
    out = output_dir_for(spark, "stage_usage_pages", output_dir)
    source = source or f"{tables_dir.rstrip('/')}/usage_pages.parquet"
    schema = spark.read.parquet(source).schema
    table = f"{out}/staged_pages"

    def add(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_parquet(stamped, table, partition_by=["batch_id"], rebalance=False)

    writer = read_parquet_stream(spark, schema, source).writeStream.foreachBatch(add)
    writer.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    staged = spark.read.schema(schema).parquet(table)
    return page_records(unique_line_pages(staged), periods_of(spark, tables_dir))
