"""The usage table: daily usage records partitioned by billing month.

The table is a Parquet table registered in the session catalog over a shared
location. Its operations mirror how the usage loads maintain it:

- ``create_if_absent``: create it with the 53-column schema; never alter it.
- ``append``: add a batch as it is, without deduplication.
- ``replace``: swap in the batch's partitions (month, or month and currency)
  with dynamic partition overwrite. Files are staged and only committed when
  the whole job succeeds, so a failure (for instance a corrupt export line)
  leaves the table unchanged. An empty batch is refused before anything is
  touched.
- ``publish``: write the batch's partitions to new folders, then point the table
  at them. Readers see a partition as it was or as it is now, never a mix, as no
  file they may be reading is touched. Older versions stay until someone deletes them.
- ``delete_month``: remove one month's partition; other months are untouched.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from billtide.schemas import USAGE_FIELDS, USAGE_TABLE_COLUMNS
from billtide.session import make_folder, move_path, path_exists, sql_conf

#: Folder of published partitions, under the table's own; Spark's listings skip it.
VERSIONS = "_versions"


class EmptyBatchError(ValueError):
    """Raised when a load has no records; the table is left as it was."""


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class UsageTable:
    """A usage table at ``location``, partitioned by ``partition_columns``.

    ``partition_columns`` is ``("billing_month",)`` for the batch loads. The
    streaming load also partitions by the export ``currency`` so that one
    month and currency can be replaced on its own; that extra column is not
    part of the rows returned by :meth:`read`. Without a ``name`` the catalog
    name follows from the location, so every run over a table uses one entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        partition_columns: Sequence[str] = ("billing_month",),
    ) -> None:
        self.spark = spark
        self.location = location
        self.name = name or f"billtide_usage_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"invalid table name: {self.name!r}")
        self.partition_columns = list(partition_columns)

    @property
    def columns(self) -> list[str]:
        extra = [c for c in self.partition_columns if c not in USAGE_TABLE_COLUMNS]
        return USAGE_TABLE_COLUMNS + extra

    def create_if_absent(self) -> "UsageTable":
        """Create the table over its location if the catalog lacks it."""
        fields = ", ".join(f"`{name}` {kind.upper()}" for name, kind in USAGE_FIELDS)
        extra = "".join(
            f", `{c}` STRING" for c in self.partition_columns if c not in USAGE_TABLE_COLUMNS
        )
        parts = ", ".join(f"`{c}`" for c in self.partition_columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.name}` ({fields}, `billing_month` DATE{extra}) "
            f"USING parquet PARTITIONED BY ({parts}) LOCATION '{_quote_path(self.location)}'"
        )
        self.recover()
        return self

    def recover(self) -> None:
        """Find all partitions again, published ones in their newest version, where the catalog doesn't know them."""
        if path_exists(self.spark, self.location):
            self.spark.sql(f"ALTER TABLE `{self.name}` RECOVER PARTITIONS")
        for values, path in self._published().items():
            self._point(values, path)

    def _published(self, version: str = "*") -> dict[tuple[str, ...], str]:
        """Newest published folder of each partition, by its values."""
        pattern = "/".join([self.location, VERSIONS, version, *[f"{name}=*" for name in self.partition_columns]])
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = sorted(status.getPath().toString() for status in files.globStatus(path) or [])
        parts = len(self.partition_columns)
        return {tuple(unquote(part.partition("=")[2]) for part in folder.split("/")[-parts:]): folder for folder in found}

    def _partition(self, values: Sequence[str]) -> str:
        pairs = zip(self.partition_columns, values, strict=True)
        return ", ".join(f"`{c}` = DATE '{v}'" if c == "billing_month" else f"`{c}` = '{_quote_path(v)}'" for c, v in pairs)

    def _point(self, values: Sequence[str], path: str) -> None:
        partition = self._partition(values)
        self.spark.sql(f"ALTER TABLE `{self.name}` ADD IF NOT EXISTS PARTITION ({partition}) LOCATION '{_quote_path(path)}'")
        self.spark.sql(f"ALTER TABLE `{self.name}` PARTITION ({partition}) SET LOCATION '{_quote_path(path)}'")

    def _ordered(self, batch: DataFrame) -> DataFrame:
        """Table column order; rows rebalanced on the partition columns so each
        partition is written by few tasks (a hot month is still split)."""
        return batch.select(*[F.col(c) for c in self.columns]).hint("rebalance", *self.partition_columns)

    def append(self, batch: DataFrame) -> None:
        """Append the batch as it is; repeated appends store rows repeatedly."""
        self._ordered(batch).write.insertInto(self.name)

    def replace(self, batch: DataFrame) -> None:
        """Replace the partitions present in ``batch`` with its rows.

        The batch is computed once: its rows are counted while they are
        written. Dynamic overwrite only swaps partitions that received rows,
        so an empty batch changes nothing and then raises
        :class:`EmptyBatchError`.
        """
        observation = Observation(f"usage_batch_{uuid.uuid4().hex[:8]}")
        observed = self._ordered(batch).observe(observation, F.count(F.lit(1)).alias("rows"))
        with sql_conf(self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            observed.write.insertInto(self.name, overwrite=True)
        if not observation.get.get("rows"):
            raise EmptyBatchError("usage batch has no records; the table was not changed")

    def publish(self, batch: DataFrame) -> None:
        """Replace the partitions present in ``batch`` by new folders that hold its rows.

        The folders are written aside and moved into place together once the whole
        batch is complete. A batch that fails or is empty changes nothing; an empty
        one raises :class:`EmptyBatchError`.
        """
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        written = f"{self.location}/_unfinished/{version}"
        observation = Observation(f"usage_batch_{uuid.uuid4().hex[:8]}")
        observed = self._ordered(batch).observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.partitionBy(*self.partition_columns).parquet(written)
        if not observation.get.get("rows"):
            raise EmptyBatchError("usage batch has no records; the table was not changed")
        move_path(self.spark, written, f"{self.location}/{VERSIONS}/{version}")
        for values, path in self._published(version).items():
            self._point(values, path)

    def delete_month(self, month: str) -> None:
        """Remove every row of ``month`` (``yyyy-MM-dd``, day 1); absent months are a no-op."""
        if self.partition_columns != ["billing_month"]:
            raise ValueError("delete_month needs a table partitioned by billing_month only")
        self.clear_partition({"billing_month": str(month)[:10]})

    def clear_partition(self, values: dict[str, str]) -> None:
        """Empty one partition, e.g. ``{"billing_month": "2024-07-01"}``.

        A static-partition overwrite with no rows: Spark removes that
        partition's files and leaves every other partition alone.
        """
        if sorted(values) != sorted(self.partition_columns):
            raise ValueError(f"partition values must name {self.partition_columns}")
        chosen = [str(values[c]) for c in self.partition_columns]
        spec, published = self._partition(chosen), self._published().get(tuple(chosen))
        empty_name = f"billtide_empty_{uuid.uuid4().hex[:8]}"
        schema = self.spark.table(self.name).drop(*self.partition_columns).schema
        self.spark.createDataFrame([], schema).createOrReplaceTempView(empty_name)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE `{self.name}` PARTITION ({spec}) SELECT * FROM `{empty_name}`")
        finally:
            self.spark.catalog.dropTempView(empty_name)
        if published:
            make_folder(self.spark, published)  # stays the newest version, with nothing in it

    def read(self) -> DataFrame:
        """The table's rows, 53 usage columns."""
        return self.spark.table(self.name).select(*USAGE_TABLE_COLUMNS)

    def refresh(self) -> None:
        """Pick up partitions written by other jobs or earlier sessions."""
        self.recover()
        self.spark.catalog.refreshTable(self.name)
