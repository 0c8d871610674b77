"""Best-fit packing of documents into training sequences of a fixed length.

Documents longer than a sequence are cut; nothing else is. Pieces are dealt at
random over tasks, each large enough that its last, part-filled sequences do not
matter, and each task places its pieces from the longest to the shortest into
the tightest open sequence that still takes them. A segment tree over the
remaining capacities finds that sequence in a number of steps that grows with
the logarithm of the sequence length. Sorting spills, and a task holds only the
sequences that still have room, so no group of equal documents is too large.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from billtide.llm.common import extended, stage
from billtide.llm.tokens import END_ID, encoder

PIECES_PER_TASK = 65_536
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
ENCODE_ROWS = 512


class OpenBins:
    """Open sequences by remaining capacity, found through a segment tree.

    Leaf ``c`` counts the open sequences with capacity ``c``; an inner node holds
    the sum of its children, so the smallest capacity of at least ``size`` is
    found by one walk up and one walk down.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._made = 0

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += change
            node >>= 1

    def _tightest(self, size: int) -> int | None:
        """Smallest capacity of at least ``size`` that an open sequence has."""
        node = size + self._leaves
        if self._count[node]:
            return size
        while node > 1:
            if not node & 1 and self._count[node + 1]:
                node += 1
                while node < self._leaves:
                    node *= 2
                    node += not self._count[node]
                return node - self._leaves
            node >>= 1
        return None

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the tightest open sequence or a new one: (sequence, offset)."""
        room = self._tightest(size)
        if room is None:
            room, sequence = self.capacity, self._made
            self._made += 1
        else:
            sequence = self._bins[room].pop()
            self._add(room, -1)
        left = room - size
        if left:
            self._bins[left].append(sequence)
            self._add(left, 1)
        return sequence, self.capacity - room


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document: where it starts, how long it is, a checksum of its ids.

    A document is its token ids and the end id. If it is longer than ``length``,
    every piece but the first has exactly ``length`` ids. Null and empty texts
    are just the end id. A null document id stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = END_ID.to_bytes(4, "little")
        encode = encoder(tokenizer_file).encode
        for whole in batches:
            for at in range(0, whole.num_rows, ENCODE_ROWS):
                batch = whole.slice(at, ENCODE_ROWS)
                rows = []
                for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    start, piece = 0, 0
                    while start < total:
                        size = (total - start) % length or length
                        rows.append((doc, piece, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)])))
                        start, piece = start + size, piece + 1
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids_crc32")
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=list(names))

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(cut, PIECE_COLUMNS)


def pack(pieces: DataFrame, length: int, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Give every piece a sequence and a place in it, leaving no gaps.

    ``pieces`` has a ``length`` column (1 to ``length``) and is read twice, so
    pass a stored table. Adds ``sequence_id`` and ``offset``; a table without
    rows gives none.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    columns = pieces.columns
    schema = extended(pieces.schema, [StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(length)
        for batch in batches:
            base = batch.column(len(columns)).to_pylist()
            spots = [bins.place(size) for size in batch.column(columns.index("length")).to_pylist()]
            added = [
                pa.array([(task << 40) + spot[0] for task, spot in zip(base, spots, strict=True)], pa.int64()),
                pa.array([spot[1] for spot in spots], pa.int64()),
            ]
            kept = [batch.column(i) for i in range(len(columns))]
            yield pa.record_batch(kept + added, names=[*columns, "sequence_id", "offset"])

    # Equal pieces must not meet in one task, so a piece's own place in the table takes part in the deal.
    dealt = pieces.withColumn("__row", F.monotonically_increasing_id())
    dealt = dealt.repartition(tasks, F.xxhash64("__row"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), *[c for c in columns if c != "length"], "__row")
    return ordered.drop("__row").withColumn("__task", F.spark_partition_id().cast("long")).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, cut and pack documents; one row per piece (see ``token_pieces`` and ``pack``).

    Texts are encoded once: only the narrow piece rows are stored and dealt.
    """
    return pack(stage(token_pieces(docs, tokenizer_file, length, id_col, text_col), "token-pieces"), length)
