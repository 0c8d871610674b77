"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

An item of a benchmark is cut into windows of ``window`` consecutive words, and
each window into short shingles. A document can hold a window only if it holds all
of its shingles, so it is enough to join documents on one of them: the one that
is rarest in the documents. The place of that shingle in the window then fixes where
the window would have to start and end; what fits there is compared as a whole.

Only document shingles that pass a bitmap of all item shingles are kept, so a
clean text leaves next to nothing. The bitmap has a fixed largest size; a larger
benchmark fills it more, lets more shingles through and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.llm.common import stage
from billtide.llm.shingles import run_hashes, word_hashes

WINDOW_WORDS, SHINGLE_WORDS = 10, 4
#: Bits of the bitmap: this many for each item shingle, up to 16 MB in all.
BITS_PER_SHINGLE, MOST_BITS = 256, 1 << 27

# Digits, letters in lower case and everything beyond ASCII belong to words; other bytes part them.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_HITS = "hits array<struct<size: int, at: int, shingle: long, passage: long>>"


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters (A-Z in lower case) and characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split() if text else []


def _passages(hashes: np.ndarray, size: int, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a text and, for each that starts a passage of ``size`` words, of that passage."""
    starts = run_hashes(hashes, min(shingle, size))
    whole = np.zeros(len(starts), np.uint64)
    passages = run_hashes(hashes, size)
    whole[: len(passages)] = passages
    return starts, whole


def item_windows(items: DataFrame, window: int, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """item_id, size (in words), passage (hash of the whole window) and its shingles, in order.

    An item with fewer words than a window is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                hashes = word_hashes(plain_words(text))
                size = min(window, len(hashes))
                if size:
                    starts, whole = (part.view(np.int64).tolist() for part in _passages(hashes, size, shingle))
                    inside = size - min(shingle, size) + 1
                    rows += [(item, size, whole[at], starts[at : at + inside]) for at in range(len(hashes) - size + 1)]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            types = (pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["item_id", "size", "passage", "shingles"])

    narrow = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(cut, "item_id string, size int, passage long, shingles array<long>")


def shingle_bitmap(windows: DataFrame) -> np.ndarray:
    """Bitmap with a bit set for each item shingle, as 64-bit words; its length is a power of two."""
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    bits = 1 << 16
    wanted = min(MOST_BITS, BITS_PER_SHINGLE * shingles.count())
    while bits < wanted:
        bits *= 2
    place = F.col("shingle").bitwiseAND(bits - 1)
    flags = shingles.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shingle & {bits - 1} & 63 as int))")).alias("flags"))
    found = flags.toArrow()  # at most bits / 64 rows
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[found.column("word").to_numpy()] = found.column("flags").to_numpy().view(np.uint64)
    return bitmap


def document_hits(docs: DataFrame, bitmap: np.ndarray, sizes: list[int], shingle: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_words and the hits of each document: places whose shingle may be one of an item's.

    A hit also carries the hash of the passage of ``size`` words that starts there (0 if the text ends before).
    """
    mask = np.uint64(len(bitmap) * 64 - 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends, found = [], [0], [np.zeros((4, 0), np.int64)]
            for text in batch.column(1).to_pylist():
                hashes = word_hashes(plain_words(text))
                counts.append(len(hashes))
                ends.append(ends[-1])
                for size in sizes:
                    starts = run_hashes(hashes, min(shingle, size))
                    place = starts & mask
                    at = np.flatnonzero((bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1))
                    if len(at):
                        _, whole = _passages(hashes, size, shingle)
                        found.append(np.stack([np.full(len(at), size), at, starts[at].view(np.int64), whole[at].view(np.int64)]))
                        ends[-1] += len(at)
            size, at, shingles, whole = np.concatenate(found, 1)
            columns = [pa.array(size.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(shingles), pa.array(whole)]
            hits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["size", "at", "shingle", "passage"]))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), hits], names=["doc_id", "n_words", "hits"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(probe, f"doc_id long, n_words long, {_HITS}")


def rarest_shingles(windows: DataFrame, hits: DataFrame) -> DataFrame:
    """The shingle to join each distinct window on: size, passage, shingle and its offset in the window.

    Windows with a shingle that no document has can't occur and are left out.
    """
    seen = hits.groupBy("size", "shingle").agg(F.count("*").alias("seen"))
    tokens = windows.select("size", "passage", "shingles").dropDuplicates(["size", "passage"])
    tokens = tokens.select("size", "passage", F.posexplode("shingles").alias("offset", "shingle"))
    ranked = tokens.join(seen, ["size", "shingle"], "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    first = ranked.groupBy("size", "passage").agg(F.min(F.struct("seen", "shingle", "offset")).alias("rarest"))
    return first.where("rarest.seen > 0").select("size", "passage", "rarest.shingle", "rarest.offset")


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Say of each document which benchmark items share a window with it, and how many of its words that covers.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items and item_ids (distinct ids as strings, sorted) and contaminated
    (n_hit > 0), one row per input row: rows that share an id or have none are
    judged one by one. Null and empty texts have no words. Windows of an item
    without an id count in n_hit but name no item; an id on several items counts once.
    """
    windows = stage(item_windows(items, window, shingle, item_id_col, item_text_col), "item-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # at most `window` rows
    probed = document_hits(docs, shingle_bitmap(windows), sizes, shingle, id_col, text_col)
    probed = stage(probed.withColumn("row", F.monotonically_increasing_id()), "document-hits")
    hits = probed.select("row", "n_words", F.inline("hits"))

    prefixes = stage(rarest_shingles(windows, hits), "rarest-shingles").withColumnRenamed("passage", "wanted")
    start = F.col("at") - F.col("offset")
    bounded = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    candidates = hits.drop("passage").join(prefixes, ["size", "shingle"]).where(bounded)
    candidates = candidates.select("row", "size", start.alias("at"), F.col("wanted").alias("passage"))
    found = stage(candidates.join(hits.select("row", "size", "at", "passage"), ["row", "size", "at", "passage"], "left_semi"), "found-windows")

    earlier = Window.partitionBy("row").orderBy("at", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("size")
    new_words = F.greatest(F.lit(0), end - F.greatest("at", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    covered = found.select("row", new_words.alias("words")).groupBy("row").agg(F.sum("words").alias("n_hit"))
    named = windows.where("item_id is not null").select("size", "passage", "item_id").distinct()
    held = found.select("row", "size", "passage").distinct().join(named, ["size", "passage"])
    held = held.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    judged = probed.select("row", "doc_id", "n_words").join(covered.join(held, "row", "left"), "row", "left")
    return judged.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
