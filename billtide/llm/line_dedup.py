"""Reversible line deduplication: cuckoo filters in front of exact reference counts.

The index keeps, for every batch of documents added or removed, an exact table
of which document holds which line (by a 128-bit key), and a cuckoo filter of
the batch's keys, split into shards by key. Filters answer "surely not there"
from a few bytes a key, so a later batch looks up only its possibly known lines
in the tables of earlier ones. Removing documents writes their references with
the opposite sign and deletes keys nobody holds any more from the filters, after
which everything reads as if those documents had never come.

A line's key is the line without outer ASCII white space, A-Z in lower case.
Keys of fewer than ``MIN_KEY_LENGTH`` characters never count as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from billtide.llm.common import ASCII_SPACE, extended, replaced, stage, without
from billtide.session import path_exists

MIN_KEY_LENGTH = 10
KEYS_PER_SHARD = 250_000
FILTER_COLUMNS = "shards long, shard long, filter binary"


class CuckooFilter:
    """Set of 64-bit hashes in buckets of four 16-bit fingerprints; supports deletion.

    May say yes to a hash that was never added (about 1 in 8,000), never no to
    one that was. Fingerprints that find no slot go to a short overflow list.
    """

    SLOTS = 4
    MOST_MOVES = 200

    def __init__(self, capacity: int = 0, stored: bytes | None = None) -> None:
        if stored is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / (0.9 * self.SLOTS)))))
            self._slots = [0] * (buckets * self.SLOTS)
            self._overflow: list[int] = []
        else:
            size, extra = np.frombuffer(stored, "<u4", 2)
            self._slots = np.frombuffer(stored, "<u2", int(size), 8).tolist()
            self._overflow = np.frombuffer(stored, "<u8", int(extra), 8 + 2 * int(size)).tolist()
        self._mask = len(self._slots) // self.SLOTS - 1

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self._slots), len(self._overflow)], "<u4").tobytes()
        return sizes + np.array(self._slots, "<u2").tobytes() + np.array(self._overflow, "<u8").tobytes()

    def _places(self, value: int) -> tuple[int, int, int]:
        mark = (value >> 48) or 1
        first = value & self._mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self._mask)

    def add(self, value: int) -> None:
        mark, first, second = self._places(value)
        slots, size = self._slots, self.SLOTS
        at = first
        for move in range(self.MOST_MOVES):
            for bucket in (at, second) if not move else (at,):
                for slot in range(bucket * size, bucket * size + size):
                    if not slots[slot]:
                        slots[slot] = mark
                        return
            slot = at * size + move % size
            mark, slots[slot] = slots[slot], mark
            at ^= mark * 0x5BD1E995 & self._mask
        self._overflow.append(mark << 48 | at)

    def _find(self, value: int) -> int | None:
        mark, first, second = self._places(value)
        for bucket in (first, second):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self._slots[slot] == mark:
                    return slot
        return None

    def _spilled(self, value: int) -> int | None:
        mark, first, second = self._places(value)
        return next((x for x in (mark << 48 | first, mark << 48 | second) if x in self._overflow), None)

    def __contains__(self, value: int) -> bool:
        return self._find(value) is not None or bool(self._overflow) and self._spilled(value) is not None

    def remove(self, value: int) -> None:
        """Remove a hash that was added."""
        slot = self._find(value)
        if slot is not None:
            self._slots[slot] = 0
        else:
            self._overflow.remove(self._spilled(value))


def line_key(line: str) -> bytes | None:
    """128-bit key of a line, or None if the line is too short to count."""
    core = line.strip(ASCII_SPACE)
    if len(core) < MIN_KEY_LENGTH:
        return None
    return blake2b(core.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()


def line_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The distinct keys of each document's lines: key, doc_id. Rows without an id have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = {line_key(line) for line in (text or "").split("\n")} - {None}
                keys.extend(own)
                ids.extend([doc] * len(own))
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], names=["key", "doc_id"])

    narrow = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(find, "key binary, doc_id long")


class LineIndex:
    """Who holds which line, over batches of documents; lives in a shared folder.

    A batch is one call of ``add`` or ``remove``. A write that fails leaves a batch
    without rows or without filters, both of which read correctly.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._references, self._filters, self._forgotten = f"{folder}/references", f"{folder}/filters", f"{folder}/forgotten"
        self._batches, self._removals = 0, []
        while path_exists(spark, f"{self._references}/batch={self._batches}"):
            if path_exists(spark, f"{self._references}/batch={self._batches}/change=-1"):
                self._removals.append(self._batches)
            self._batches += 1

    def _rows(self) -> DataFrame:
        return self._spark.read.schema("key binary, doc_id long, batch int, change int").parquet(self._references)

    def _write(self, rows: DataFrame, change: int) -> int:
        batch = self._batches
        rows.write.parquet(f"{self._references}/batch={batch}/change={change}")
        self._batches += 1
        return batch

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add a batch of documents; ids must not be in the index already."""
        number = self._write(line_keys(docs, id_col, text_col), 1)
        keys = self._rows().where(F.col("batch") == number).select("key").distinct()
        shards = max(1, -(-keys.count() // KEYS_PER_SHARD))

        def build(table: pa.Table) -> pa.Table:
            hashes = _hashes(table.column("key"))
            cuckoo = CuckooFilter(len(hashes))
            for value in hashes:
                cuckoo.add(value)
            return pa.table({"shards": [shards], "shard": table.column("shard")[:1], "filter": [cuckoo.to_bytes()]})

        filters = keys.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, FILTER_COLUMNS)
        filters.write.parquet(f"{self._filters}/batch={number}/version={number}")

    def remove(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take documents out again; pass them as they were added."""
        number = self._write(line_keys(docs, id_col, text_col), -1)
        self._removals.append(number)
        rows = self._rows()
        touched = rows.join(rows.where(F.col("batch") == number).select("key").distinct(), "key", "left_semi")
        held = touched.groupBy("key", "doc_id").agg(F.sum("change").alias("held"))
        unheld = held.groupBy("key").agg(F.max("held").alias("most")).where("most <= 0").select("key")
        unheld.write.parquet(f"{self._forgotten}/removal={number}")
        forgotten = self._spark.read.schema("key binary, removal int").parquet(self._forgotten)
        now = forgotten.where(F.col("removal") == number).select("key")
        for batch in range(number):
            filters = None if batch in self._removals else self._filters_of(batch)
            if filters is not None:
                # Only keys that the filter still has may be deleted, or others with the same fingerprint would go.
                before = forgotten.where((F.col("removal") > batch) & (F.col("removal") < number)).select("key")
                own = rows.where(F.col("batch") == batch).select("key").distinct()
                gone = own.join(now, "key", "left_semi").join(before, "key", "left_anti")
                _without_keys(filters, gone).write.parquet(f"{self._filters}/batch={batch}/version={number}")

    def _filters_of(self, batch: int) -> DataFrame | None:
        """The latest complete filters of an added batch."""
        for version in [*reversed(self._removals), batch]:
            path = f"{self._filters}/batch={batch}/version={version}"
            if version >= batch and path_exists(self._spark, f"{path}/_SUCCESS"):
                return self._spark.read.schema(FILTER_COLUMNS).parquet(path)
        return None

    def maybe_known(self, keys: DataFrame, batch: int) -> DataFrame:
        """Those of ``keys`` (distinct) that documents added in a batch may still hold."""
        filters = self._filters_of(batch)
        if filters is None:
            return keys
        first = filters.select("shards").first()
        if first is None:
            return keys.limit(0)

        def probe(wanted: pa.Table, stored: pa.Table) -> pa.Table:
            if not stored.num_rows:
                return pa.table({"key": pa.array([], pa.binary())})
            cuckoo = CuckooFilter(stored=stored.column("filter")[0].as_py())
            found = [value in cuckoo for value in _hashes(wanted.column("key"))]
            return wanted.select(["key"]).filter(pa.array(found, pa.bool_()))

        sharded = keys.withColumn("shard", _shard(first["shards"]))
        return sharded.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(probe, "key binary")

    def holders(self, batch: int | None = None) -> DataFrame:
        """Exact references (key, doc_id) for the keys of one batch, the latest unless named.

        Keys that no other batch's filters know have references in this batch only,
        less those that later removals took back.
        """
        latest = self._batches - 1 if batch is None else batch
        rows = self._rows()
        own = rows.where(F.col("batch") == latest)
        if self._batches == 1:
            return own.select("key", "doc_id")
        keys = own.select("key").distinct()
        known = keys.limit(0)
        for other in range(self._batches):
            if other != latest and other not in self._removals:
                known = known.unionByName(self.maybe_known(keys, other))
        known = stage(known.distinct(), "known-lines")
        others = rows.where(F.col("batch") != latest)
        taken_back = others.where((F.col("batch") > latest) & (F.col("change") < 0)).join(known, "key", "left_anti").join(keys, "key", "left_semi")
        related = own.unionByName(others.join(known, "key", "left_semi")).unionByName(taken_back)
        return related.groupBy("key", "doc_id").agg(F.sum("change").alias("held")).where("held > 0").drop("held")

    def repeats(self, batch: int | None = None) -> DataFrame:
        """Lines to drop: (key, doc_id) of every holder but the one with the smallest id."""
        holders = self.holders(batch)
        firsts = holders.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        # Stored, so that Spark can split the join where one line has very many holders; it can't below an aggregate.
        firsts = stage(firsts.select("key", "first"), "repeated-lines")
        return holders.join(firsts, "key").where(F.col("doc_id") > F.col("first")).select("key", "doc_id")


def drop_lines(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without their repeated lines; adds n_lines (before) and n_dropped.

    Keeps all columns of ``docs`` but older ones called n_lines or n_dropped. The
    other lines stay as they are, joined by line feeds. Null and empty texts have
    one empty line and stay as they are.
    """
    by_doc = repeats.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("key").alias("__keys"))
    kept = without(docs, ["n_lines", "n_dropped", "__doc", "__keys"])
    joined = kept.join(by_doc, kept[id_col] == by_doc["__doc"], "left").drop("__doc")
    fields = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch.column(text_col).to_pylist(), batch.column("__keys").to_pylist(), strict=True):
                lines = (text or "").split("\n")
                before.append(len(lines))
                if keys:
                    gone = set(keys)
                    lines = [line for line in lines if line_key(line) not in gone]
                    text = "\n".join(lines)
                texts.append(text)
                dropped.append(before[-1] - len(lines))
            counts = {"n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield replaced(batch, {text_col: pa.array(texts, pa.string())} | counts, drop=["__keys"])

    return joined.mapInArrow(clean, extended(kept.schema, fields))


def deduplicate_lines(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add documents to the line index in ``folder`` and return them without repeated lines.

    A line found in several documents, earlier batches included, stays only in
    the one with the smallest id. Documents without an id are left whole.
    """
    index = LineIndex(docs.sparkSession, folder)
    index.add(docs, id_col, text_col)
    return drop_lines(docs, index.repeats(), id_col, text_col)


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")


def _without_keys(filters: DataFrame, gone: DataFrame) -> DataFrame:
    """Filters of a batch after deleting keys that they hold."""

    def delete(stored: pa.Table, keys: pa.Table) -> pa.Table:
        if not stored.num_rows or not keys.num_rows:
            return stored
        cuckoo = CuckooFilter(stored=stored.column("filter")[0].as_py())
        for value in _hashes(keys.column("key")):
            cuckoo.remove(value)
        return pa.table({"shards": stored.column("shards"), "shard": stored.column("shard"), "filter": [cuckoo.to_bytes()]})

    first = filters.select("shards").first()
    if first is None:
        return filters
    sharded = gone.withColumn("shard", _shard(first["shards"]))
    return filters.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInArrow(delete, FILTER_COLUMNS)


def _hashes(keys: pa.ChunkedArray) -> list[int]:
    return [int.from_bytes(key[:8], "little") for key in keys.to_pylist()]
