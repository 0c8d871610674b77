"""Training data as flat token files: unsigned integer ids plus 64-bit document offsets.

A dataset is a folder with one set of files per shard, in document order:

- ``ids-<shard>.bin``: the token ids of all its documents, back to back, as
  little-endian unsigned integers (16 bits where the vocabulary fits, else 32);
- ``offsets-<shard>.bin``: where each document begins in the shard, and the end
  of the last one, as little-endian unsigned 64-bit integers;
- ``documents-<shard>.arrow``: the documents' ids (an Arrow file, as they may be null).

Readers map the files into memory. A shard's base, the number of ids before it,
is the prefix sum of the earlier shards' sizes. A task writes under a name of its
own and renames the finished file, so a repeated task leaves the same shard.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm.tokens import END_ID, encoder

ENCODE_ROWS = 512
SHARD_COLUMNS = "shard int, documents long, tokens long"


#: What pyarrow calls the file systems that Spark knows under other names.
_OTHER_NAMES = {"s3a": "s3", "s3n": "s3"}


def located(spark: SparkSession, folder: str) -> str:
    """The folder as a URI that every executor reads alike.

    A path without a scheme lies on the file system that Spark takes for its
    default, not on each machine's own disk.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    scheme, _, rest = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().partition(":")
    uri = f"{_OTHER_NAMES.get(scheme, scheme)}:{rest if rest.startswith('//') else '//' + rest}"
    try:
        file_system(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        raise ValueError(f"token files can't be written to {folder!r}: no file system for {scheme!r} outside Spark") from error
    return uri


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, shards: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write documents as token files in ascending id order; returns one row per shard.

    Each document is its token ids and the end id; null and empty texts are just
    the end id. Null ids come first, and rows that share an id are ordered by
    their text. ``folder`` must be reachable from every executor. Running the
    returned plan writes the files; run it once.
    """
    spark = docs.sparkSession
    parts = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        shard = first.column(2)[0].as_py()
        store, path = file_system(folder)
        encoding = encoder(tokenizer_file)
        kind = "<u2" if encoding.vocabulary_size <= 1 << 16 else "<u4"
        end = END_ID.to_bytes(4, "little")
        attempt = uuid.uuid4().hex
        doc_schema = pa.schema([("doc_id", pa.int64())])
        lengths, documents = [], []
        with store.open_output_stream(f"{path}/.ids-{shard:06d}-{attempt}") as out:
            while first is not None:
                for at in range(0, first.num_rows, ENCODE_ROWS):
                    part = first.slice(at, ENCODE_ROWS)
                    coded = [ids + end for ids in encoding.encode(part.column(1).to_pylist())]
                    out.write(np.frombuffer(b"".join(coded), "<u4").astype(kind).tobytes())
                    lengths.append(np.array([len(ids) // 4 for ids in coded], np.uint64))
                documents.append(pa.record_batch([first.column(0)], schema=doc_schema))
                first = next(batches, None)
        offsets = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.concatenate(lengths), dtype=np.uint64)])
        with store.open_output_stream(f"{path}/.offsets-{shard:06d}-{attempt}") as out:
            out.write(offsets.astype("<u8").tobytes())
        with store.open_output_stream(f"{path}/.documents-{shard:06d}-{attempt}") as out, pa.ipc.new_file(out, doc_schema) as table:
            for batch in documents:
                table.write_batch(batch)
        for name, suffix in (("documents", "arrow"), ("offsets", "bin"), ("ids", "bin")):
            store.move(f"{path}/.{name}-{shard:06d}-{attempt}", f"{path}/{name}-{shard:06d}.{suffix}")
        yield pa.record_batch(
            [pa.array([shard], pa.int32()), pa.array([len(offsets) - 1], pa.int64()), pa.array([int(offsets[-1])], pa.int64())],
            names=["shard", "documents", "tokens"],
        )

    folder = located(spark, folder)
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = narrow.repartitionByRange(parts, F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    return ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(write, SHARD_COLUMNS)


def read_token_files(spark: SparkSession, folder: str, shards: list[tuple[int, int]]) -> DataFrame:
    """One row per document read back from the files, with its place in the whole dataset.

    ``shards`` lists (shard, number of ids); their prefix sums are the bases.
    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    folder = located(spark, folder)
    bases, total = [], 0
    for shard, tokens in sorted(shards):
        bases.append((shard, total, tokens))
        total += tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for shard, base, tokens in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                offsets = _mapped(store, f"{path}/offsets-{shard:06d}.bin", "<u8").astype(np.int64)
                ids_file = f"{path}/ids-{shard:06d}.bin"
                width = store.get_file_info(ids_file).size // max(tokens, 1)
                ids = _mapped(store, ids_file, f"<u{width}")
                with store.open_input_file(f"{path}/documents-{shard:06d}.arrow") as source:
                    documents = pa.ipc.open_file(source).read_all().column(0).combine_chunks()
                for at in range(0, len(documents), 10_000):
                    some = documents.slice(at, 10_000)
                    bounds = offsets[at : at + len(some) + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    columns = [some, pa.array(bounds[:-1] + base), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
                    yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(bases, "shard int, base long, tokens long")
    return table.repartition(max(1, len(bases)), "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where it lies on a mounted file system, read otherwise."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), kind)
